"""Dashboard jobs over an extract. They write to ``output``, defaulting to the shared workspace."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillflow.dashboard import panels
from tillflow.dashboard.refresh import DashboardRefresh
from tillflow.dashboard.service import DOCUMENT_NAMES, Dashboard, write_document
from tillflow.functions.clock import timestamp_literal
from tillflow.operators.frames import union_labelled
from tillflow.schemas import FEEDS, SALES, Feed
from tillflow.session import run_concurrently
from tillflow.sinks.catalog import temporary_namespace
from tillflow.sinks.tables import Store
from tillflow.sources.extract import PAUSED_AT, EXTRACTED_AT, Extract
from tillflow.workspace import materialize, make_unique_path


def sales_hourly_24h(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACTED_AT
) -> DataFrame:
    """Report hourly units sold and revenue for the last 24 hours."""
    return panels.hourly_sales(Extract(spark, folder).sales(), as_of)


def stock_by_product_7d(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACTED_AT
) -> DataFrame:
    """Report every product's incoming and outgoing stock over the last week."""
    return panels.aggregate_stock_by_product(Extract(spark, folder).movements(), as_of)


def stock_top5_7d(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACTED_AT
) -> DataFrame:
    """List the five products with the most stock moved over the last week."""
    return panels.top_products(Extract(spark, folder).movements(), as_of)


def recent_sales_10(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACTED_AT
) -> DataFrame:
    """List the ten latest sales, formatted for display."""
    return panels.format_sale_records(
        panels.latest_sales(Extract(spark, folder).sales(), as_of)
    )


def sales_series_24h(
    spark: SparkSession,
    folder: str,
    as_of: datetime = EXTRACTED_AT,
    output: str | None = None,
) -> DataFrame:
    """Write the sales chart's labels, units and revenue as one JSON document."""
    series = panels.build_sales_series(
        panels.aggregate_hourly_sales(Extract(spark, folder).sales(), as_of)
    )
    return write_document(series, output or make_unique_path(spark, "sales-chart"))


def stock_series_7d(
    spark: SparkSession,
    folder: str,
    as_of: datetime = EXTRACTED_AT,
    output: str | None = None,
) -> DataFrame:
    """Write the stock chart's products, units in and units out as one JSON document."""
    series = panels.build_stock_series(stock_top5_7d(spark, folder, as_of))
    return write_document(series, output or make_unique_path(spark, "stock-chart"))


def system_status(spark: SparkSession, folder: str) -> DataFrame:
    """Check that both tables exist, count their rows and report whether there is data to show."""
    with _open_extract_dashboard(Extract(spark, folder), FEEDS) as dashboard:
        return dashboard.status()


def dashboard_documents(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACTED_AT
) -> DataFrame:
    """Build the four JSON documents served to the front end."""
    with _open_extract_dashboard(Extract(spark, folder), FEEDS) as dashboard:
        documents = {name: dashboard.document(name, as_of) for name in DOCUMENT_NAMES}
        return materialize(union_labelled("name", documents), "documents")


def dashboard_without_data(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACTED_AT
) -> DataFrame:
    """Report dashboard status and panel row counts with no tables, empty tables, one and both."""
    extract = Extract(spark, folder)
    feeds_by_stage = {"none": (), "empty": (), "sales_only": (SALES,), "full": FEEDS}

    def evaluate_stage(stage: str) -> tuple[str, DataFrame]:
        with _open_extract_dashboard(extract, feeds_by_stage[stage]) as dashboard:
            if stage == "empty":
                Store(
                    spark, make_unique_path(spark, "store"), dashboard.namespace
                ).set_up()
            results = {
                "hourly_rows": dashboard.hourly_sales(as_of),
                "stock_rows": dashboard.top_products(as_of),
                "recent_rows": dashboard.recent_sales(as_of),
            }
            row_counts = {
                name: lit(df.count()).cast("bigint") for name, df in results.items()
            }
            return stage, dashboard.status().drop("existing_tables").withColumns(
                row_counts
            )

    return union_labelled(
        "stage", dict(run_concurrently(spark, evaluate_stage, feeds_by_stage))
    )


def dashboard_as_shown(
    spark: SparkSession, folder: str, as_of: datetime = PAUSED_AT
) -> DataFrame:
    """Rebuild the dashboard at a past point in time, using only the rows loaded by then."""
    extract = Extract(spark, folder)
    was_loaded = col("processing_time") <= timestamp_literal(as_of)
    return panels.all_panels(
        *(extract.stored(feed).filter(was_loaded) for feed in FEEDS), as_of
    )


def refresh_dashboard(
    spark: SparkSession,
    folder: str,
    as_of: datetime = EXTRACTED_AT,
    output: str | None = None,
) -> DataFrame:
    """Read both tables as streams and return the latest snapshot of the three panels."""
    extract = Extract(spark, folder)
    table_paths = {feed: extract.stored_path(feed) for feed in FEEDS}
    refresh = DashboardRefresh(
        spark, table_paths, output or make_unique_path(spark, "dashboard"), as_of
    )
    refresh.drain()
    return refresh.read()


@contextmanager
def _open_extract_dashboard(
    extract: Extract, feeds: Sequence[Feed]
) -> Iterator[Dashboard]:
    """Yield a dashboard backed directly by the extract's files, without copying data."""
    with temporary_namespace(extract.spark) as namespace:
        for feed in feeds:
            namespace.create_table(
                feed.table, feed.row_schema, extract.stored_path(feed)
            )
        deployed_tables = {
            feed: table for feed in feeds if (table := extract.deployed_table(feed))
        }
        yield Dashboard(namespace, deployed_tables)
