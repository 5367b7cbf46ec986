"""Sessionize sale lines into store visits for each customer."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillflow.functions.clock import DAY, to_utc_date, floor_timestamp, add_interval
from tillflow.functions.measures import has_customer, revenue, row_count
from tillflow.operators.frames import get_nearby_dates, filter_not_null, union_labelled
from tillflow.schemas import BIGINT, MONEY_SUM, TEXT, TIMESTAMP, struct
from tillflow.session import cached
from tillflow.sinks.batches import Batch
from tillflow.streaming.live_table import LiveTable

VISIT_GAP = timedelta(minutes=30)

VISITS_SCHEMA = struct(
    customer_id=TEXT,
    store_id=BIGINT,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    row_count=BIGINT,
    revenue=MONEY_SUM,
)

_VISITOR_KEY_COLUMNS = ["customer_id", "store_id"]
# Visits are partitioned by start date. The few that last longer than a day go in this partition.
_LONG = "long"


class CustomerVisits(LiveTable):
    """Visits that end after more than ``gap`` without a sale. Late sales can extend or merge them.

    Spark's session windows require a watermark, which would drop late rows, and shuffle all of a
    customer's rows to one task. Instead, each micro-batch is pre-aggregated to one interval per
    customer, store and time bucket of length ``gap``. This limits skew: even a customer card shared
    by all tills produces few intervals per day.
    """

    def __init__(self, sales: DataFrame, path: str, gap: timedelta = VISIT_GAP):
        identified_sales_df = filter_not_null(sales, "store_id").filter(has_customer())
        source_df = identified_sales_df.select(
            *_VISITOR_KEY_COLUMNS, "event_time", "total"
        )
        is_long = col("ended_at") > add_interval("started_at", DAY)
        partition_col = when(is_long, _LONG).otherwise(
            to_utc_date("started_at").cast(TEXT)
        )
        super().__init__(
            source_df,
            path,
            VISITS_SCHEMA,
            [*_VISITOR_KEY_COLUMNS, "started_at"],
            partition_col,
        )
        self.gap = gap

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        intervals_df = batch_df.groupBy(
            *_VISITOR_KEY_COLUMNS, floor_timestamp("event_time", self.gap)
        ).agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            row_count(),
            revenue(),
        )
        dfs_by_origin = {
            "new": intervals_df.select(*VISITS_SCHEMA.names),
            "stored": self._stored_near(batch_df),
        }
        with cached(
            self._with_visit_start(union_labelled("origin", dfs_by_origin))
        ) as sessionized_df:
            visits_df = sessionized_df.groupBy(
                *_VISITOR_KEY_COLUMNS, col("visit_start").alias("started_at")
            ).agg(
                F.max("ended_at").alias("ended_at"),
                F.sum("row_count").alias("row_count"),
                F.sum("revenue").alias("revenue"),
            )
            self.table.upsert(
                visits_df,
                batch,
                removed=sessionized_df.filter(col("origin") == "stored"),
            )

    def _stored_near(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored visits that the micro-batch could extend or merge.

        Only nearby date partitions and the long-visit partition are read.
        """
        if not self.table.folders():
            return self.table.read()
        stored_df = self.table.read(
            [_LONG, *get_nearby_dates(batch_df, DAY + self.gap, self.gap)]
        )
        return stored_df.join(
            batch_df.select(*_VISITOR_KEY_COLUMNS).distinct(),
            _VISITOR_KEY_COLUMNS,
            "semi",
        )

    def _with_visit_start(self, intervals_df: DataFrame) -> DataFrame:
        visitor_window = Window.partitionBy(*_VISITOR_KEY_COLUMNS).orderBy(
            "started_at", "origin"
        )
        max_previous_end = F.max("ended_at").over(
            visitor_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_visit = max_previous_end.isNull() | (
            col("started_at") > add_interval(max_previous_end, self.gap)
        )
        marked_df = intervals_df.withColumn(
            "visit_start", when(is_new_visit, col("started_at"))
        )
        return marked_df.withColumn(
            "visit_start", F.max("visit_start").over(visitor_window)
        )
