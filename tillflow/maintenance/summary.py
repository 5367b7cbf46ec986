"""A daily sales summary per store, updated incrementally from newly loaded rows."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when

from tillflow.functions.clock import to_utc_date, timestamp_literal
from tillflow.functions.measures import revenue, row_count, total_quantity
from tillflow.operators.frames import union_labelled
from tillflow.schemas import BIGINT, DATE, MONEY_SUM, TIMESTAMP, struct
from tillflow.sinks.batches import Batch
from tillflow.streaming.live_table import LiveTable

_KEYS = ("event_date", "store_id")
_MEASURES = ("row_count", "total_quantity", "revenue")
_STORED_SCHEMA = struct(
    event_date=DATE,
    store_id=BIGINT,
    row_count=BIGINT,
    total_quantity=BIGINT,
    revenue=MONEY_SUM,
    first_loaded=TIMESTAMP,
    last_loaded=TIMESTAMP,
)


class DailySummary(LiveTable):
    """Row count, quantity and revenue by day and store. Late sales count toward their event date.

    Progress is tracked by file, so each row is counted once regardless of its processing time.
    Within each micro-batch, rows loaded before ``cut`` are merged first, followed by the rest.
    """

    def __init__(self, sales: DataFrame, path: str, cut: datetime | None = None):
        df = sales.select(
            "event_time", "store_id", "quantity", "total", "processing_time"
        )
        super().__init__(df, path, _STORED_SCHEMA, _KEYS)
        self.cut = cut

    def handle(self, df: DataFrame, batch: Batch) -> None:
        increments = [df]
        if self.cut:
            is_before_cutoff = col("processing_time") < timestamp_literal(self.cut)
            increments = [df.filter(is_before_cutoff), df.filter(~is_before_cutoff)]
        for step, increment in enumerate(increments):
            self.table.upsert(
                self._merged(increment), Batch(batch.writer, 2 * batch.number + step)
            )

    def read(self) -> DataFrame:
        """Return the summary as of the last committed update."""
        return self.table.read().select(*_KEYS, *_MEASURES)

    def outcomes_since(self, cut: datetime) -> DataFrame:
        """Return the summary, marking each row kept, updated or inserted by loads from ``cut`` on."""
        outcome = (
            when(col("last_loaded") < timestamp_literal(cut), "kept")
            .when(col("first_loaded") < timestamp_literal(cut), "updated")
            .otherwise("inserted")
        )
        return self.table.read().select(*_KEYS, *_MEASURES, outcome.alias("outcome"))

    def _merged(self, sales: DataFrame) -> DataFrame:
        """Return updated totals for the groups affected by ``sales``."""
        increment = sales.groupBy(
            to_utc_date("event_time").alias("event_date"), "store_id"
        ).agg(
            row_count(),
            total_quantity(),
            revenue(),
            F.min("processing_time").alias("first_loaded"),
            F.max("processing_time").alias("last_loaded"),
        )
        return (
            union_labelled("origin", {"stored": self.table.read(), "new": increment})
            .groupBy(*_KEYS)
            .agg(
                *(F.sum(name).alias(name) for name in _MEASURES),
                F.min("first_loaded").alias("first_loaded"),
                F.max("last_loaded").alias("last_loaded"),
                bool_or(col("origin") == "new").alias("touched"),
            )
            .filter("touched")
        )
