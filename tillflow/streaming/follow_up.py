"""Join the sales and warehouse feeds to total a product's sales in the 24 hours after a supply."""

from datetime import timedelta
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, date_add, explode, lit

from tillflow.functions.clock import DAY, to_utc_date
from tillflow.functions.measures import is_supply, total_quantity
from tillflow.functions.money import from_cents, to_cents
from tillflow.operators.frames import filter_not_null, union_labelled
from tillflow.operators.scans import sum_following_window
from tillflow.schemas import BIGINT, MONEY_SUM, TEXT, TIMESTAMP, struct
from tillflow.session import cached, run_concurrently
from tillflow.sinks.batches import Batch
from tillflow.sinks.days import DailyTable
from tillflow.streaming.live_table import LiveTable

_COUNT_FIELDS = {"sale_rows": BIGINT, "total_quantity": BIGINT}
_SALES_PER_SECOND_SCHEMA = struct(
    product_id=BIGINT, event_time=TIMESTAMP, **_COUNT_FIELDS, cents=BIGINT, batch=BIGINT
)
_SUPPLY_COLUMNS = ["event_id", "product_id", "event_time"]
_KEY_COLUMNS = ["event_id", "product_id", "supply_time"]

SALES_AFTER_SUPPLY_SCHEMA = struct(
    event_id=TEXT,
    product_id=BIGINT,
    supply_time=TIMESTAMP,
    **_COUNT_FIELDS,
    revenue=MONEY_SUM,
)


class SalesAfterSupply(LiveTable):
    """Sales totals for the 24 hours starting at each supply, regardless of arrival order.

    A stream-stream join would pair every supply of a best seller with every one of its sales.
    Instead, sales are pre-aggregated by product and second, and each batch recomputes the supplies
    that are new or may be affected by its sales. Both tables are partitioned by day, and a batch
    reads only the partitions around its own event dates.
    """

    def __init__(self, sales: DataFrame, movements: DataFrame, path: str):
        streams = {
            "sale": sales.select("product_id", "event_time", "quantity", "total"),
            "supply": movements.filter(is_supply()).select(*_SUPPLY_COLUMNS),
        }
        events = filter_not_null(union_labelled("side", streams), "product_id")
        super().__init__(
            events,
            path,
            SALES_AFTER_SUPPLY_SCHEMA,
            _KEY_COLUMNS,
            to_utc_date("supply_time"),
        )
        event_date = to_utc_date("event_time")
        self.seconds = DailyTable(
            events.sparkSession,
            f"{path}/seconds",
            _SALES_PER_SECOND_SCHEMA,
            (),
            event_date,
        )

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        """Upsert both tables concurrently, since neither write depends on the other's output."""
        with cached(batch_df) as events:
            sales = events.filter(col("side") == "sale")
            sales_per_second = sales.groupBy("product_id", "event_time").agg(
                count("*").alias("sale_rows"),
                total_quantity(),
                F.sum(to_cents("total")).alias("cents"),
                lit(batch.number).alias("batch"),
            )
            writes = (
                lambda: self.seconds.upsert(sales_per_second, batch),
                lambda: self.table.upsert(
                    self._changed_totals(events, sales_per_second, batch), batch
                ),
            )
            run_concurrently(batch_df.sparkSession, call, writes)

    def _changed_totals(
        self, events: DataFrame, sales_per_second: DataFrame, batch: Batch
    ) -> DataFrame:
        """Recompute full sales totals for new supplies and those affected by new sales."""
        sales = events.filter(col("side") == "sale")
        new_supplies = events.filter(col("side") == "supply").select(*_SUPPLY_COLUMNS)

        # A sale cannot affect later supplies, and each supply needs a full 24 hours of sales.
        stored_supplies = (
            self.table.read_near(sales, DAY, timedelta())
            .select(*_KEY_COLUMNS)
            .toDF(*_SUPPLY_COLUMNS)
        )
        supplies = new_supplies.unionByName(
            _filter_by_day_offsets(stored_supplies, sales, (-1, 0))
        ).distinct()

        # A replayed batch may have already written its per-second totals, so exclude them.
        prior_sales = self.seconds.read_near(events, DAY, DAY).filter(
            col("batch") < batch.number
        )
        sales_totals = _filter_by_day_offsets(
            prior_sales.unionByName(sales_per_second).drop("batch"), supplies, (0, 1)
        )
        return sum_following_window(
            supplies, sales_totals, "product_id", DAY
        ).withColumns(
            {"supply_time": col("event_time"), "revenue": from_cents(col("cents"))}
        )


def _filter_by_day_offsets(
    df: DataFrame, events: DataFrame, offsets: tuple[int, ...]
) -> DataFrame:
    """Keep rows dated N days after an event for the same product, for any N in ``offsets``."""
    event_date = to_utc_date("event_time")
    offset_dates = explode(array(*(date_add(event_date, offset) for offset in offsets)))
    product_dates = events.select("product_id", offset_dates.alias("day")).distinct()
    return (
        df.withColumn("day", event_date)
        .join(product_dates, ["product_id", "day"], "semi")
        .drop("day")
    )
