"""Dashboard queries over the tables of a catalog namespace, tolerating missing tables."""

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array, to_json, transform
from pyspark.sql.types import ArrayType, BooleanType

from tillflow.dashboard import panels
from tillflow.functions.clock import to_utc
from tillflow.schemas import BIGINT, FEEDS, SALES, TEXT, WAREHOUSE, Feed, struct
from tillflow.session import run_concurrently, create_literal_df
from tillflow.sinks.catalog import Namespace
from tillflow.sinks.tables import EventTable

log = logging.getLogger(__name__)

DOCUMENT_NAMES = ("sales", "stock", "recent_sales", "status")

READY = "ready"
WAITING = "waiting_for_data"
ERROR = "error"

STATUS_SCHEMA = struct(
    tables_exist=BooleanType(),
    existing_tables=ArrayType(TEXT),
    sales_count=BIGINT,
    stock_count=BIGINT,
    status=TEXT,
)


class Dashboard:
    """Runs the dashboard queries. All panels are empty while either table is missing.

    Live ``tables`` are read directly because the catalog is unaware of in-progress maintenance.
    """

    def __init__(
        self, namespace: Namespace, tables: Mapping[Feed, EventTable] | None = None
    ):
        self.spark = namespace.spark
        self.namespace = namespace
        self.tables = tables or {}

    def missing_tables(self) -> list[str]:
        """Return the names of required tables that are missing from the catalog."""
        existing_tables = self.namespace.tables()
        return [feed.table for feed in FEEDS if feed.table not in existing_tables]

    def hourly_sales(self, as_of: datetime | None = None) -> DataFrame:
        """Return units sold and revenue per hour for the last 24 hours."""
        as_of = to_utc(as_of)
        return panels.hourly_sales(
            self._rows(SALES, as_of - panels.SALES_WINDOW), as_of
        )

    def top_products(self, as_of: datetime | None = None) -> DataFrame:
        """The five products with the most stock moved over the last week."""
        as_of = to_utc(as_of)
        return panels.top_products(
            self._rows(WAREHOUSE, as_of - panels.STOCK_WINDOW), as_of
        )

    def recent_sales(self, as_of: datetime | None = None) -> DataFrame:
        """Return the ten latest sales, formatted for display."""
        return panels.format_sale_records(
            panels.get_latest_sales_with_lookback(partial(self._rows, SALES), as_of)
        )

    def all_panels(self, as_of: datetime | None = None) -> DataFrame:
        """Return all three panels in a single DataFrame."""
        as_of = to_utc(as_of)
        latest_df = panels.get_latest_sales_with_lookback(
            partial(self._rows, SALES), as_of
        )
        hourly_df = panels.aggregate_hourly_sales(
            self._rows(SALES, as_of - panels.SALES_WINDOW), as_of
        )
        return panels.combine_panels(hourly_df, self.top_products(as_of), latest_df)

    def status(self) -> DataFrame:
        """Return one row with table availability and row counts. Errors are reported, not raised."""
        try:
            existing_tables = self.namespace.tables()

            def count_rows(feed: Feed) -> int:
                return self._read(feed).count() if feed.table in existing_tables else 0

            sales_count, stock_count = run_concurrently(self.spark, count_rows, FEEDS)
            tables_exist = all(feed.table in existing_tables for feed in FEEDS)
            row = (
                tables_exist,
                existing_tables,
                sales_count,
                stock_count,
                READY if sales_count else WAITING,
            )
        except Exception:
            log.exception("the status check of %s failed", self.namespace.name)
            row = (False, [], 0, 0, ERROR)
        return create_literal_df(self.spark, STATUS_SCHEMA, [row])

    def document(self, name: str, as_of: datetime | None = None) -> DataFrame:
        """Return a front-end document listed in ``DOCUMENT_NAMES`` as one row of JSON text."""
        match name:
            case "sales":
                return to_json_document(
                    panels.build_sales_series(self.hourly_sales(as_of))
                )
            case "stock":
                return to_json_document(
                    panels.build_stock_series(self.top_products(as_of))
                )
            case "recent_sales":
                sorted_sales = sort_array(collect_list(F.struct("*")))
                records = transform(sorted_sales, lambda sale: sale.dropFields("rank"))
                return self.recent_sales(as_of).agg(_to_json(records))
            case "status":
                return to_json_document(self.status())
        raise ValueError(f"{name!r} is not one of {', '.join(DOCUMENT_NAMES)}")

    def _rows(self, feed: Feed, start: datetime | None) -> DataFrame:
        if missing := self.missing_tables():
            log.warning(
                "tables missing from %s: %s", self.namespace.name, ", ".join(missing)
            )
            return create_literal_df(self.spark, feed.table_schema)
        return self._read(feed, start)

    def _read(self, feed: Feed, start: datetime | None = None) -> DataFrame:
        table = self.tables.get(feed)
        return table.read(start) if table else self.namespace.read(feed.table)


def to_json_document(single_row_df: DataFrame) -> DataFrame:
    """Serialize a single-row DataFrame to a JSON string column named ``document``."""
    return single_row_df.select(_to_json(F.struct("*")))


def write_document(single_row_df: DataFrame, path: str) -> DataFrame:
    """Write a single-row DataFrame as a JSON document and read it back."""
    to_json_document(single_row_df).write.text(path)
    return single_row_df.sparkSession.read.schema(single_row_df.schema).json(
        path, mode="FAILFAST"
    )


def _to_json(value: Column) -> Column:
    return to_json(value, {"ignoreNullFields": "false"}).alias("document")
