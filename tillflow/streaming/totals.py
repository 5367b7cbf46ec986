"""Running aggregates held in Spark's state store. Each micro-batch upserts the changed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, window

from tillflow.functions.clock import HOUR, floor_timestamp, to_utc_month
from tillflow.functions.measures import (
    incoming,
    outgoing,
    revenue,
    row_count,
    total_quantity,
)
from tillflow.operators.frames import filter_not_null
from tillflow.sinks.batches import Batch
from tillflow.stock.levels import POSITION_KEYS
from tillflow.streaming.control import advance_state_store
from tillflow.streaming.live_table import LiveTable


class LiveAggregateTable(LiveTable):
    """A streaming aggregation materialized as a keyed table."""

    output_mode = "update"

    def __init__(self, aggregated_df: DataFrame, path: str, keys: Sequence[str]):
        super().__init__(aggregated_df, path, aggregated_df.schema, keys)

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        if not self.table.upsert(batch_df, batch):
            advance_state_store(batch_df)


def live_hourly_sales(sales: DataFrame, path: str) -> LiveAggregateTable:
    """Build a live table of hourly row counts, units and revenue. Late sales are never dropped."""
    by_hour = sales.groupBy(floor_timestamp("event_time", HOUR).alias("hour"))
    return LiveAggregateTable(
        by_hour.agg(row_count(), total_quantity(), revenue()), path, ["hour"]
    )


def build_live_monthly_row_counts(events: DataFrame, path: str) -> LiveAggregateTable:
    """Build a live table of row counts per event month."""
    by_month = events.groupBy(to_utc_month("event_time").alias("event_month"))
    return LiveAggregateTable(by_month.agg(row_count()), path, ["event_month"])


def live_stock_balances(movements: DataFrame, path: str) -> LiveAggregateTable:
    """Build a live table of the stock balance and last movement time per warehouse and product."""
    balances_df = (
        filter_not_null(movements, *POSITION_KEYS)
        .groupBy(*POSITION_KEYS)
        .agg(incoming(), outgoing(), F.max("event_time").alias("last_event_time"))
        .withColumn("balance", col("incoming") - col("outgoing"))
        .select(*POSITION_KEYS, "incoming", "outgoing", "balance", "last_event_time")
    )
    return LiveAggregateTable(balances_df, path, POSITION_KEYS)


def live_weekly_flows(movements: DataFrame, path: str) -> LiveAggregateTable:
    """Build a live table of incoming and outgoing units per warehouse.

    Uses seven-day sliding windows that start at every UTC midnight.
    """
    flows_df = (
        movements.groupBy("warehouse", window("event_time", "7 days", "1 day"))
        .agg(row_count(), incoming(), outgoing())
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .select(
            "warehouse",
            "window_start",
            "window_end",
            "row_count",
            "incoming",
            "outgoing",
        )
    )
    return LiveAggregateTable(flows_df, path, ["warehouse", "window_start"])
