"""Maintenance jobs over an extract. They work on copies in ``output`` or the shared workspace."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit, when

from tillflow.feeds.load import FeedLoader
from tillflow.feeds.rules import LoadRules
from tillflow.functions.clock import WEEK, timestamp_literal, to_utc_month
from tillflow.functions.measures import row_count, sum_units, total_quantity
from tillflow.maintenance.months import compact, compare_months, describe_months
from tillflow.maintenance.products import StoredCatalog
from tillflow.maintenance.repeats import write_deduplicated
from tillflow.maintenance.summary import DailySummary
from tillflow.maintenance.upkeep import (
    archive_expired,
    compact_in_place,
    deduplicate_month,
)
from tillflow.operators.frames import union_all, union_labelled
from tillflow.schemas import BIGINT, FEEDS, INT, SALES, WAREHOUSE, Feed, struct
from tillflow.session import run_concurrently, create_literal_df
from tillflow.sinks.parquet import write_parquet
from tillflow.sinks.tables import EventTable, Store, get_job_store
from tillflow.sources.extract import (
    FIRST_ARCHIVED_AT,
    PAUSED_AT,
    REPAIRED_MONTH,
    EXTRACTED_AT,
    Extract,
)
from tillflow.streaming.live_table import get_checkpoint_path
from tillflow.streaming.totals import build_live_monthly_row_counts
from tillflow.workspace import materialize, make_unique_path

# These control how many small files each table is split into before compaction.
_LOADS_PER_TASK = 4
_MIN_LOAD_ROWS = 200


def rows_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly partition statistics for both tables without writing anything."""
    extract = Extract(spark, folder)
    month = to_utc_month("event_time")
    tables = {
        feed.table: extract.stored(feed).withColumn("event_month", month)
        for feed in FEEDS
    }
    return union_labelled(
        "table_name", {name: describe_months(tables[name]) for name in tables}
    )


def compact_months(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Land both tables as small files, compact them and return monthly partition statistics."""
    extract, output = Extract(spark, folder), output or make_unique_path(
        spark, "compaction"
    )
    num_loads = _LOADS_PER_TASK * spark.sparkContext.defaultParallelism

    def land_and_compact(feed: Feed) -> tuple[str, DataFrame]:
        landing_table = EventTable(spark, f"{output}/landed/{feed.table}", feed)
        if not landing_table.root.children():
            df = extract.stored(feed).withColumn(
                "event_month", to_utc_month("event_time")
            )
            rows_per_file = max(df.count() // num_loads, _MIN_LOAD_ROWS)
            write_parquet(
                df,
                landing_table.root.path,
                "event_month",
                maxRecordsPerFile=rows_per_file,
            )
        compacted = compact(landing_table, f"{output}/compacted/{feed.table}")
        return feed.table, describe_months(compacted.read())

    return union_labelled(
        "table_name", dict(run_concurrently(spark, land_and_compact, FEEDS))
    )


def compact_live_tables(
    spark: SparkSession, folder: str, cut: datetime = PAUSED_AT
) -> DataFrame:
    """Load and compact in place twice, comparing batch and streaming reads after each stage."""
    extract = Extract(spark, folder)
    store = Store(spark, make_unique_path(spark, "store"))
    store.set_up()
    is_before_cutoff, is_first_load = (
        col("processing_time") < timestamp_literal(end) for end in (cut, cut - WEEK)
    )

    def run_stages(feed: Feed) -> tuple[str, DataFrame]:
        table = store.tables[feed]
        path = f"{store.path}/live/{feed.table}"
        stage_stats = []

        def record_stage_stats() -> None:
            streaming_counts = build_live_monthly_row_counts(
                table.follow(get_checkpoint_path(path)), path
            )
            streaming_counts.drain()
            monthly_stats = _compare_reader_and_follower(
                table.read(), streaming_counts.read()
            )
            stage = lit(len(stage_stats) + 1).alias("stage")
            stage_stats.append(materialize(monthly_stats.select(stage, "*"), "stage"))

        for load_filters in (
            [is_first_load, is_before_cutoff & ~is_first_load],
            [~is_before_cutoff],
        ):
            for load_filter in load_filters:
                table.append(extract.stored(feed).filter(load_filter))
            record_stage_stats()
            compact_in_place(table)
            record_stage_stats()
        return feed.table, union_all(stage_stats)

    return union_labelled(
        "table_name", dict(run_concurrently(spark, run_stages, FEEDS))
    )


def archive_old_months(
    spark: SparkSession,
    folder: str,
    retention_days: int = 7,
    first_run: datetime = FIRST_ARCHIVED_AT,
    as_of: datetime = EXTRACTED_AT,
) -> DataFrame:
    """Archive expired partitions, load the later rows and archive again. Return monthly totals."""
    extract = Extract(spark, folder)
    store = Store(spark, make_unique_path(spark, "store"))
    is_first_load = col("processing_time") < timestamp_literal(first_run)
    runs = {
        "moved_first": (is_first_load, first_run),
        "moved_second": (~is_first_load, as_of),
    }

    def load_and_archive(feed: Feed) -> tuple[str, DataFrame]:
        table = store.tables[feed]
        path = f"{store.path}/archive/{feed.table}"
        run_stats = []
        for name, (load_filter, run_at) in runs.items():
            table.append(extract.stored(feed).filter(load_filter))
            archived_counts = archive_expired(
                table, path, timedelta(retention_days), run_at
            )
            report_schema = struct(event_month=INT).add(name, BIGINT)
            run_stats.append(
                create_literal_df(spark, report_schema, list(archived_counts.items()))
            )
        live = table.read().select("event_month", lit(1).alias("live_rows"))
        archived = (
            EventTable(spark, path, feed).read().withColumn("archived_rows", lit(1))
        )
        sums = (
            sum_units(name).alias(name)
            for name in (*runs, "live_rows", "archived_rows")
        )
        by_month = union_all([*run_stats, live, archived]).groupBy("event_month")
        return feed.table, by_month.agg(
            *sums, sum_units("quantity").alias("archived_quantity")
        )

    return union_labelled(
        "table_name", dict(run_concurrently(spark, load_and_archive, FEEDS))
    )


def dedup_sales(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Deduplicate sales into a new table, keeping each sale's first delivery and its copy count."""
    sales = Extract(spark, folder).sales()
    deduplicated = write_deduplicated(
        sales, SALES, output or make_unique_path(spark, "clean-sales")
    )
    return deduplicated.read().drop("event_month")


def merge_sales_backlog(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the sales topic into the stored sales, inserting only new events."""
    extract = Extract(spark, folder)
    store = get_job_store(spark, output, traced_by=["message_id"])
    extract.restore(store, [SALES])
    FeedLoader(
        SALES, extract.topic(SALES), store, LoadRules(unique_events=True)
    ).drain()

    origin = (
        when(col("message_id").isNull(), "stored").otherwise("backlog").alias("origin")
    )
    merged = store.tables[SALES].read()
    return merged.select(
        "event_id", "event_time", "product_id", "quantity", "total", origin
    )


def rewrite_one_month(
    spark: SparkSession,
    folder: str,
    month: int = REPAIRED_MONTH,
    output: str | None = None,
) -> DataFrame:
    """Deduplicate one month of stock movements and compare every month before and after."""
    extract = Extract(spark, folder)
    store = get_job_store(spark, output)
    extract.restore(store, [WAREHOUSE])
    deduplicate_month(store.tables[WAREHOUSE], month)
    before = extract.movements().withColumn("event_month", to_utc_month("event_time"))
    return compare_months(before, store.tables[WAREHOUSE].read())


def upsert_product_catalog(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the details from each product's latest sale into a stored copy of the catalog."""
    extract = Extract(spark, folder)
    catalog = StoredCatalog(spark, output or make_unique_path(spark, "catalog"))
    catalog.create(extract.catalog())
    catalog.upsert_from(extract.sales())
    return catalog.read()


def update_daily_summary(
    spark: SparkSession,
    folder: str,
    cut: datetime = PAUSED_AT,
    output: str | None = None,
) -> DataFrame:
    """Aggregate the sales loaded before the cutoff, then merge in the rest as one increment."""
    path = output or make_unique_path(spark, "daily-summary")
    sales = Extract(spark, folder).stored_stream(SALES, get_checkpoint_path(path))
    summary = DailySummary(sales, path, cut)
    summary.drain()
    return summary.outcomes_since(cut)


def _compare_reader_and_follower(
    batch_df: DataFrame, streaming_counts: DataFrame
) -> DataFrame:
    """Join monthly statistics from a batch read with a streaming consumer's row counts."""
    file_count = count_distinct("_metadata.file_name").alias("file_count")
    return (
        batch_df.groupBy("event_month")
        .agg(row_count(), total_quantity(), file_count)
        .join(
            streaming_counts.withColumnRenamed("row_count", "followed_rows"),
            "event_month",
            "full",
        )
        .select(
            "event_month", "row_count", "total_quantity", "followed_rows", "file_count"
        )
    )
