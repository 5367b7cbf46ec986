"""Top-N tables that are updated incrementally per micro-batch, without rescanning history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, desc, when, zeroifnull

from tillflow.dashboard.panels import RECENT_SALES_LIMIT, latest_sales_order
from tillflow.operators.frames import filter_not_null, union_all
from tillflow.operators.ranking import top, top_per_group
from tillflow.schemas import BIGINT, INT, MONEY, TEXT, TIMESTAMP, struct
from tillflow.sinks.batches import Batch
from tillflow.streaming.live_table import LiveTable

_RECENT_SALES_SCHEMA = struct(
    store_id=BIGINT,
    rank=INT,
    event_id=TEXT,
    event_time=TIMESTAMP,
    product_id=BIGINT,
    quantity=BIGINT,
    price=MONEY,
    processing_time=TIMESTAMP,
)


class RecentSalesPerStore(LiveTable):
    """The latest sales per store. A late-arriving older sale never displaces a newer one."""

    def __init__(self, sales: DataFrame, path: str, count: int = RECENT_SALES_LIMIT):
        columns = [name for name in _RECENT_SALES_SCHEMA.names if name != "rank"]
        source_df = filter_not_null(sales, "store_id").select(*columns)
        super().__init__(source_df, path, _RECENT_SALES_SCHEMA, ["store_id", "rank"])
        self.count = count

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        candidates_df = batch_df.unionByName(self.table.read().drop("rank"))
        latest_df = top_per_group(
            candidates_df, ["store_id"], latest_sales_order(), self.count
        )
        self.table.replace(latest_df, batch)

    def read(self) -> DataFrame:
        """Return the latest sales for each store, with their ``rank``."""
        return self.table.read().drop("processing_time")


class FrequentProducts(LiveTable):
    """The most frequent products by row count, estimated with a mergeable Misra-Gries summary.

    The summary tracks at most ``counters`` products, regardless of catalog size. It never
    overestimates a count, and underestimates by less than the total row count divided by
    ``counters`` (Agarwal et al., 2012). The row with a null ``product_id`` stores that total.
    """

    def __init__(
        self,
        sales: DataFrame,
        path: str,
        counters: int = 1000,
        min_share: float = 0.004,
    ):
        source_df = filter_not_null(sales, "product_id").select("product_id")
        super().__init__(
            source_df, path, struct(product_id=BIGINT, rows=BIGINT), ["product_id"]
        )
        self.counters = counters
        self.min_share = min_share

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        batch_counts_df = batch_df.rollup("product_id").agg(F.count("*").alias("rows"))
        merged_df = (
            union_all([batch_counts_df, self.table.read()])
            .groupBy("product_id")
            .agg(F.sum("rows").alias("rows"))
        )
        # The total row ranks first, then the retained counters, then the largest evicted counter.
        max_rank = self.counters + 2
        ranked_df = top(
            merged_df, [desc("rows"), asc_nulls_first("product_id")], max_rank
        )
        evicted_count = F.max(when(col("rank") == max_rank, col("rows"))).over(
            Window.partitionBy()
        )
        decrement = zeroifnull(when(col("product_id").isNotNull(), evicted_count))
        summary_df = ranked_df.withColumn("rows", col("rows") - decrement)
        self.table.replace(summary_df.filter(col("rows") > 0), batch)

    def read(self) -> DataFrame:
        """Return the products whose estimated count is at least ``min_share`` of all rows."""
        summary_df = self.table.read()
        total = summary_df.filter(col("product_id").isNull()).select("rows").scalar()
        frequent_df = filter_not_null(summary_df, "product_id").filter(
            col("rows") >= total * self.min_share
        )
        return frequent_df.withColumnRenamed("rows", "estimated_rows")
