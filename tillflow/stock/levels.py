"""Stock levels and movement volumes."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from tillflow.functions.clock import WEEK, to_utc_date, to_utc, timestamp_literal
from tillflow.functions.measures import (
    incoming,
    outgoing,
    safe_divide,
    stock_change,
    sum_units,
)
from tillflow.operators.frames import filter_not_null, union_all, filter_until
from tillflow.operators.ranking import get_first_deliveries, top_per_group

# Stock is tracked per warehouse and product.
POSITION_KEYS = ("warehouse", "product_id")


def compute_daily_flows(movements: DataFrame) -> DataFrame:
    """Sum units in and out for each warehouse, product and day with a movement of any type."""
    return (
        filter_not_null(movements, *POSITION_KEYS)
        .groupBy(*POSITION_KEYS, to_utc_date("event_time").alias("event_date"))
        .agg(incoming(), outgoing())
    )


def compute_daily_balances(movements: DataFrame) -> DataFrame:
    """Compute closing balances by event date from deduplicated movements, starting from 0.

    The running sum is over daily totals, so the window does not grow with a product's event count.
    """
    events = get_first_deliveries(
        movements, *POSITION_KEYS, "event_time", "movement_type", "quantity"
    )
    running_window = Window.partitionBy(*POSITION_KEYS).orderBy("event_date")
    balance = F.sum(col("incoming") - col("outgoing")).over(running_window)
    return compute_daily_flows(events).withColumn("closing_balance", balance)


def rank_most_moved_by_day(
    movements: DataFrame, top_n: int = 5, window_days: int = 7
) -> DataFrame:
    """Rank products by units moved over the trailing ``window_days``, per warehouse and day.

    A product's totals change only when a day enters or leaves the window, so they are represented
    as date ranges. Products that share a range keep the same relative order throughout it, so only
    the best ``top_n`` of them can appear in the result. Only those are exploded into daily rows.
    """
    window_boundaries = inline(
        array(
            struct(col("event_date").alias("first_day"), lit(1).alias("sign")),
            struct(
                date_add("event_date", window_days).alias("first_day"),
                lit(-1).alias("sign"),
            ),
        )
    )
    sign = col("sign")
    running_window = Window.partitionBy(*POSITION_KEYS).orderBy("first_day")
    date_ranges = (
        compute_daily_flows(movements)
        .select("*", window_boundaries)
        .select(
            *POSITION_KEYS,
            "first_day",
            date_sub(lead("first_day").over(running_window), 1).alias("last_day"),
            F.sum(sign).over(running_window).alias("days_in_window"),
            F.sum(sign * col("incoming")).over(running_window).alias("incoming"),
            F.sum(sign * col("outgoing")).over(running_window).alias("outgoing"),
        )
        .filter((col("days_in_window") > 0) & (col("last_day") >= col("first_day")))
    )
    order_by = [(col("incoming") + col("outgoing")).desc(), "product_id"]
    candidates = top_per_group(
        date_ranges, ["first_day", "last_day", "warehouse"], order_by, top_n
    )
    daily_totals = candidates.withColumn(
        "report_date", explode(sequence("first_day", "last_day"))
    )
    return top_per_group(
        daily_totals, ["report_date", "warehouse"], order_by, top_n
    ).select("warehouse", "report_date", "rank", "product_id", "incoming", "outgoing")


def compute_days_of_cover(
    movements: DataFrame, sales: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Compute how many days each product's stock will last at the trailing week's sales rate."""
    as_of = to_utc(as_of)
    recent_quantity = when(
        col("event_time") >= timestamp_literal(as_of - WEEK), col("quantity")
    )
    changes = [
        filter_until(movements, as_of).select(
            "product_id", stock_change().alias("change")
        ),
        filter_until(sales, as_of).select("product_id", recent_quantity.alias("sold")),
    ]
    balance, sold = col("balance"), col("sold_7d")
    state = (
        when(balance <= 0, "out").when(sold <= 0, "idle").when(balance < sold, "low")
    )
    cover_days = when(
        (balance > 0) & (sold > 0), safe_divide(balance * WEEK.days, sold)
    )
    return (
        filter_not_null(union_all(changes), "product_id")
        .groupBy("product_id")
        .agg(sum_units("change").alias("balance"), sum_units("sold").alias("sold_7d"))
        .withColumns({"cover_days": cover_days, "state": state.otherwise("ok")})
    )
