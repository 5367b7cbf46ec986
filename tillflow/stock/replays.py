"""Reports that replay each product's movements in event order.

Movements can be heavily skewed towards one warehouse and product, so these reports use sliced
scans instead of a single window partition per product.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    lag,
    least,
    lit,
    when,
    zeroifnull,
)

from tillflow.functions.clock import to_utc_date, to_utc, timestamp_literal
from tillflow.functions.measures import is_supply, stock_change
from tillflow.operators.frames import filter_not_null, filter_until
from tillflow.operators.ranking import get_first_deliveries
from tillflow.operators.scans import SLICE_COLUMN, SlicedScan
from tillflow.stock.levels import POSITION_KEYS
from tillflow.workspace import materialize


def compute_remaining_lots(
    movements: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return the supply lots remaining in each warehouse under FIFO, with their age.

    All outflows are sorted before the lots, so the running balance at each lot determines its
    remaining quantity.
    """
    as_of = to_utc(as_of)
    events = filter_until(_get_stock_events(movements), as_of).filter(
        col("quantity") > 0
    )
    scan = SlicedScan(POSITION_KEYS, ["is_lot", "event_time", "event_id"])
    sliced_events = scan.cut(
        events.withColumn("is_lot", is_supply()),
        like=movements.withColumn("is_lot", is_supply()),
    )
    return (
        scan.running_sums(sliced_events, {"balance": col("change")})
        .filter(col("balance") > 0)
        .select(
            "event_id",
            *POSITION_KEYS,
            col("change").alias("supplied"),
            least("change", "balance").alias("remaining"),
            datediff(
                to_utc_date(timestamp_literal(as_of)), to_utc_date("event_time")
            ).alias("age_days"),
        )
    )


def find_stockouts(movements: DataFrame) -> DataFrame:
    """Return the stockout periods per warehouse and product, with stock floored at zero.

    A period runs from an event that leaves zero stock to the next event that leaves positive
    stock. Its ``shortfall`` is the outgoing quantity in excess of the available stock.
    """
    scan = SlicedScan(POSITION_KEYS, ["event_time", "event_id"])
    events = _get_stock_events(movements).select(
        *POSITION_KEYS, "event_time", "event_id", "change"
    )
    stock_levels = _with_floored_stock(scan.cut(events, like=movements), scan)

    # A segment is the part of a stockout and the following in-stock period within one slice.
    is_out_of_stock = col("stock") == 0
    is_stockout_start = is_out_of_stock & ~col("stock_before").eqNullSafe(0)
    segments = materialize(
        stock_levels.withColumn("begun", count_if(is_stockout_start).over(scan.so_far))
        .groupBy(*POSITION_KEYS, SLICE_COLUMN, "begun")
        .agg(
            F.min(when(is_out_of_stock, col("event_time"))).alias("started_at"),
            F.min(when(~is_out_of_stock, col("event_time"))).alias("ended_at"),
            F.sum("shortfall").alias("shortfall"),
        ),
        "spell-pieces",
    )
    stockouts_per_slice = scan.summarize(segments, {"spells": F.max("begun")})
    stockout_number = (zeroifnull("earlier_spells") + col("begun")).cast("int")
    return (
        scan.carry_in(
            segments, stockouts_per_slice, {"earlier_spells": F.sum("spells")}
        )
        .filter(stockout_number > 0)
        .groupBy(*POSITION_KEYS, stockout_number.alias("spell_no"))
        .agg(
            F.min("started_at").alias("started_at"),
            F.min("ended_at").alias("ended_at"),
            F.sum("shortfall").alias("shortfall"),
        )
    )


def _get_stock_events(movements: DataFrame) -> DataFrame:
    """Deduplicate movements, add the signed ``change`` and drop rows with null keys or change."""
    events = get_first_deliveries(
        movements, *POSITION_KEYS, "event_time", "movement_type", "quantity"
    )
    return filter_not_null(
        events.withColumn("change", stock_change()), *POSITION_KEYS, "change"
    )


def _with_floored_stock(events: DataFrame, scan: SlicedScan) -> DataFrame:
    """Add ``stock``, ``stock_before`` (null for the first event) and ``shortfall``.

    Stock floored at zero equals the running balance minus its running minimum, when that minimum
    is negative. Both the sum and the minimum can be carried across slices.
    """
    slice_balances = events.withColumn("balance", F.sum("change").over(scan.so_far))
    slice_stats = scan.summarize(
        slice_balances, {"net": F.sum("change"), "low": F.min("balance")}
    )
    opening_balance = zeroifnull(F.sum("net").over(scan.earlier_slices))
    with_opening = scan.carry_in(
        slice_balances,
        slice_stats.withColumn("low", opening_balance + col("low")),
        {"opening": F.sum("net"), "earlier_low": F.min("low")},
    )

    def apply_zero_floor(balance: Column, *min_balances: Column) -> Column:
        return balance - least(lit(0), col("earlier_low"), *min_balances)

    balance = zeroifnull("opening") + col("balance")
    previous_stock = coalesce(
        lag("stock").over(scan.in_slice), apply_zero_floor(col("opening"))
    )
    return (
        with_opening.withColumn(
            "stock", apply_zero_floor(balance, F.min(balance).over(scan.so_far))
        )
        .withColumn("stock_before", previous_stock)
        .withColumn(
            "shortfall", col("stock") - zeroifnull("stock_before") - col("change")
        )
    )
