"""Incremental dashboard refresh that avoids rescanning the full time windows.

Alongside the panels, each snapshot stores the state needed by the next refresh:

- ``sales_seconds``: units and revenue for each second of the sales window;
- ``latest_sales``: the ten latest sales;
- ``stock_totals``: each product's totals over the stock window;
- ``stock_seconds``: the movements added to those totals, aggregated by product and second.

Each refresh adds the new rows and evicts the per-second aggregates that have since expired. Late
rows therefore update their event-time hour, and cost scales with batch size, not window length.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from tillflow.dashboard import panels
from tillflow.dashboard.snapshots import read_snapshot, write_panels
from tillflow.functions.clock import EPOCH, to_utc, timestamp_literal, to_micros
from tillflow.functions.measures import (
    incoming,
    outgoing,
    row_count,
    sum_money,
    sum_units,
)
from tillflow.operators.frames import (
    filter_not_null,
    filter_since,
    union_all,
    union_labelled,
)
from tillflow.paths import SharedPath
from tillflow.schemas import (
    BIGINT,
    MONEY,
    MONEY_SUM,
    SALES,
    TEXT,
    TIMESTAMP,
    WAREHOUSE,
    Feed,
    struct,
)
from tillflow.session import cached, run_concurrently, create_literal_df
from tillflow.sinks.batches import Batch
from tillflow.sinks.parquet import write_parquet
from tillflow.sinks.tables import EventTable
from tillflow.sinks.versions import COMPACTION_THRESHOLD, VersionLog
from tillflow.streaming.control import StreamJob

_STOCK_MEASURES = {"incoming": BIGINT, "outgoing": BIGINT, "row_count": BIGINT}
_STATE_SCHEMAS = {
    "sales_seconds": struct(event_time=TIMESTAMP, quantity=BIGINT, total=MONEY_SUM),
    "latest_sales": struct(
        event_time=TIMESTAMP,
        event_id=TEXT,
        processing_time=TIMESTAMP,
        product_id=BIGINT,
        quantity=BIGINT,
        price=MONEY,
    ),
    "stock_totals": struct(product_id=BIGINT, **_STOCK_MEASURES),
    "stock_seconds": struct(product_id=BIGINT, event_time=TIMESTAMP, **_STOCK_MEASURES),
}
_INPUT_COLUMNS = {
    SALES: [*_STATE_SCHEMAS["latest_sales"].names, "total"],
    WAREHOUSE: ["event_time", "product_id", "quantity", "movement_type"],
}


class DashboardRefresh(StreamJob):
    """Streams new rows from both tables and publishes a snapshot on every trigger.

    Without ``as_of``, the windows advance with wall-clock time, even when no rows arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[Feed, str],
        path: str,
        as_of: datetime | None = None,
        fold_after: int = COMPACTION_THRESHOLD,
    ):
        super().__init__(f"{path}/progress")
        self.spark = spark
        self.tables = {
            feed: EventTable(spark, path, feed) for feed, path in tables.items()
        }
        self.as_of = as_of
        self.fold_after = fold_after
        self.snapshots = VersionLog(spark, f"{path}/snapshots")

    def read(self) -> DataFrame:
        """Return the panels from the latest snapshot."""
        return read_snapshot(self.spark, self.snapshots.root.path)

    def source(self) -> DataFrame:
        # Windows only move forward, so rows that have already expired can be skipped.
        as_of = to_utc(self.as_of)
        sources = {
            SALES.name: self._follow(SALES, self._oldest_sale_of_use(as_of)),
            WAREHOUSE.name: self._follow(WAREHOUSE, as_of - panels.STOCK_WINDOW),
        }
        # Spark skips micro-batches with no new rows, so a heartbeat emits one row per trigger.
        heartbeat = self.spark.readStream.format("rate-micro-batch")
        sources["heartbeat"] = heartbeat.load(rowsPerBatch=1, numPartitions=1).select()
        return union_labelled("origin", sources)

    def handle(self, rows: DataFrame, batch: Batch) -> None:
        if self.snapshots.has(batch):
            return
        previous_paths = [version.path for version in self.snapshots.current()]
        compact = not previous_paths or len(previous_paths) > self.fold_after
        with cached(rows) as batch_df:
            self.snapshots.publish(
                batch,
                lambda folder: self._refresh(batch_df, previous_paths, compact, folder),
                whole=compact,
            )

    def _oldest_sale_of_use(self, as_of: datetime) -> datetime | None:
        """Return the earliest event time that can affect the sales window or the latest ten sales.

        The cutoff only moves forward, and is ``None`` while there are fewer than ten sales. The
        table is queried for the latest sales only if no snapshot exists yet.
        """
        table = self.tables[SALES]
        if snapshots := self.snapshots.current():
            recent_sales = self._stored("latest_sales", [snapshots[-1].path])
        elif table.months():
            recent_sales = panels.get_latest_sales_with_lookback(table.read, as_of)
        else:
            stored_sales = self.spark.read.schema(SALES.row_schema).parquet(
                table.root.path
            )
            recent_sales = panels.latest_sales(stored_sales, as_of)
        count, oldest_micros = recent_sales.agg(
            F.count("*"), unix_micros(F.min("event_time"))
        ).head()
        if count < panels.RECENT_SALES_LIMIT:
            return None
        return min(
            EPOCH + timedelta(microseconds=oldest_micros), as_of - panels.SALES_WINDOW
        )

    def _follow(self, feed: Feed, start: datetime | None) -> DataFrame:
        return (
            self.tables[feed].follow(self.progress, start).select(_INPUT_COLUMNS[feed])
        )

    def _refresh(
        self, batch_df: DataFrame, previous_paths: list[str], compact: bool, folder: str
    ) -> None:
        last_as_of = self._stored_as_of(previous_paths[-1]) if previous_paths else None
        as_of = self._advance(last_as_of)
        sales, movements = (
            batch_df.filter(col("origin") == feed.name) for feed in _INPUT_COLUMNS
        )
        state = {
            **self._sales_state(sales, previous_paths, as_of),
            **self._stock_state(
                movements, previous_paths, last_as_of or as_of, as_of, compact
            ),
        }
        run_concurrently(
            self.spark,
            lambda state_name: write_parquet(
                state[state_name], f"{folder}/{state_name}"
            ),
            state,
        )
        (
            SharedPath(self.spark, folder) / "as_of" / str(to_micros(as_of - EPOCH))
        ).touch()

        hourly_totals = panels.aggregate_hourly_sales(
            self._stored("sales_seconds", [folder]), as_of
        )
        ranked_products = panels.rank_products_by_volume(
            self._stored("stock_totals", [folder])
        )
        recent_sales = panels.get_latest_sales(self._stored("latest_sales", [folder]))
        write_panels(
            panels.combine_panels(hourly_totals, ranked_products, recent_sales), folder
        )

    def _sales_state(
        self, sales: DataFrame, previous_paths: list[str], as_of: datetime
    ) -> dict[str, DataFrame]:
        sales_seconds, recent_sales = (
            self._stored(state_name, previous_paths[-1:]).unionByName(
                sales.select(*_STATE_SCHEMAS[state_name].names)
            )
            for state_name in ("sales_seconds", "latest_sales")
        )
        return {
            "sales_seconds": filter_since(sales_seconds, as_of - panels.SALES_WINDOW)
            .groupBy("event_time")
            .agg(
                sum_units("quantity").alias("quantity"),
                sum_money("total").alias("total"),
            ),
            "latest_sales": panels.get_latest_sales(recent_sales).drop("rank"),
        }

    def _stock_state(
        self,
        movements: DataFrame,
        previous_paths: list[str],
        last_as_of: datetime,
        as_of: datetime,
        compact: bool,
    ) -> dict[str, DataFrame]:
        start = as_of - panels.STOCK_WINDOW
        previous_window = filter_since(
            self._stored("stock_seconds", previous_paths),
            last_as_of - panels.STOCK_WINDOW,
        )
        additions = (
            filter_not_null(filter_since(movements, start), "product_id")
            .groupBy("product_id", "event_time")
            .agg(incoming(), outgoing(), row_count())
        )
        retractions = previous_window.filter(
            col("event_time") < timestamp_literal(start)
        ).withColumns({name: -col(name) for name in _STOCK_MEASURES})
        totals = (
            union_all(
                [
                    self._stored("stock_totals", previous_paths[-1:]),
                    additions,
                    retractions,
                ]
            )
            .groupBy("product_id")
            .agg(*(F.sum(name).alias(name) for name in _STOCK_MEASURES))
            .filter(col("row_count") > 0)
        )
        stock_seconds = (
            additions.unionByName(filter_since(previous_window, start))
            if compact
            else additions
        )
        # Sort by event time so that the scan for expired rows can skip most of each file.
        return {
            "stock_totals": totals,
            "stock_seconds": stock_seconds.sortWithinPartitions("event_time"),
        }

    def _advance(self, last_as_of: datetime | None) -> datetime:
        """Return the refresh time. It never moves back, as evicted rows cannot be restored."""
        as_of = to_utc(self.as_of)
        if self.as_of and last_as_of and as_of < last_as_of:
            raise ValueError(
                f"the dashboard stands at {last_as_of} and cannot go back to {as_of}"
            )
        return max(as_of, last_as_of or as_of)

    def _stored(self, state_name: str, folders: list[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, _STATE_SCHEMAS[state_name])
        return self.spark.read.schema(_STATE_SCHEMAS[state_name]).parquet(
            *(f"{path}/{state_name}" for path in folders)
        )

    def _stored_as_of(self, folder: str) -> datetime:
        [marker] = (SharedPath(self.spark, folder) / "as_of").children()
        return EPOCH + timedelta(microseconds=int(marker.name))
