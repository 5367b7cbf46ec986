"""Revenue by period, category and store. Duplicate rows are counted, as on the dashboard."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count_distinct,
    explode,
    floor,
    grouping_id,
    lag,
    lead,
    lit,
    lower,
    nullif,
    sequence,
    timestamp_micros,
    trim,
    unix_date,
    unix_seconds,
    when,
    zeroifnull,
)

from tillflow.functions.clock import (
    EPOCH,
    HOUR,
    to_utc_date,
    to_utc,
    timestamp_literal,
    to_micros,
    to_utc_month,
)
from tillflow.functions.measures import (
    has_customer,
    safe_divide,
    revenue,
    row_count,
    sum_money,
    sum_units,
    total_quantity,
)
from tillflow.functions.money import from_cents, to_cents
from tillflow.operators.frames import filter_not_null, union_all
from tillflow.schemas import INT, MONEY_SUM, struct
from tillflow.session import create_literal_df

ROLLUP_LEVELS = ("event_month", "category", "store_id")
TRAILING_HOURS = 24


def rollup(sales_df: DataFrame) -> DataFrame:
    """Aggregate sales overall (``level`` 0), by month (1), then by category (2) and store (3).

    Sales are pre-aggregated to one row per customer at the finest grain. Only those rows are
    expanded for the four levels, and the exact distinct customer counts run across all tasks.
    """
    customer_id = when(has_customer(), col("customer_id")).alias("customer_id")
    customer_totals_df = sales_df.groupBy(
        to_utc_month("event_time").alias("event_month"),
        "category",
        "store_id",
        customer_id,
    ).agg(row_count(), total_quantity(), revenue())

    sum_exprs = [
        sum_units("row_count").alias("row_count"),
        sum_units("total_quantity").alias("total_quantity"),
        sum_money("revenue").alias("revenue"),
    ]
    level = len(ROLLUP_LEVELS) - bit_count(grouping_id())
    rollup_df = customer_totals_df.rollup(*ROLLUP_LEVELS).agg(
        level.alias("level"),
        *sum_exprs,
        count_distinct("customer_id").alias("customers")
    )
    # A rollup of empty input has no grand total, so add a placeholder that does not affect the sums.
    grand_total_df = create_literal_df(sales_df.sparkSession, struct(level=INT), [(0,)])
    return (
        union_all([rollup_df, grand_total_df])
        .groupBy("level", *ROLLUP_LEVELS)
        .agg(*sum_exprs, sum_units("customers").alias("customers"))
    )


def compute_trailing_day_by_store(
    sales_df: DataFrame, first_hour: datetime, last_hour: datetime
) -> DataFrame:
    """Compute each store's hourly sales and trailing 24-hour totals over the given period.

    Empty hours are zero-filled. Each store's window has one row per hour, regardless of sales
    volume. The trailing sum is incremental: it adds each new hour and subtracts the expired one.
    """
    first_hour_no, last_hour_no = (
        (to_utc(hour) - EPOCH) // HOUR for hour in (first_hour, last_hour)
    )
    lookback_start = first_hour_no - (TRAILING_HOURS - 1)
    hour_no = floor(unix_seconds("event_time") / HOUR.total_seconds())
    # Map out-of-range sales to a sentinel hour just after the period so their stores still appear.
    hour_no = when(hour_no.between(lookback_start, last_hour_no), hour_no).otherwise(
        last_hour_no + 1
    )
    hourly_df = (
        filter_not_null(sales_df, "store_id")
        .groupBy("store_id", hour_no.alias("sold_in"))
        .agg(
            F.sum("quantity").alias("quantity"), F.sum(to_cents("total")).alias("cents")
        )
    )

    # Fill gaps: each row generates the empty hours after it; the first also generates those before.
    gap_window = Window.partitionBy("store_id").orderBy("sold_in")
    fill_start = when(
        lag("sold_in").over(gap_window).isNull(), lookback_start
    ).otherwise(col("sold_in"))
    fill_end = lead("sold_in", default=last_hour_no + 2).over(gap_window) - 1
    zero_filled_cols = {
        name: zeroifnull(when(col("hour_no") == col("sold_in"), col(name)))
        for name in ("quantity", "cents")
    }
    filled_df = (
        hourly_df.withColumn("covered", sequence(fill_start, fill_end))
        .withColumn("hour_no", explode("covered"))
        .select(
            "store_id",
            "hour_no",
            *(value.alias(name) for name, value in zero_filled_cols.items())
        )
    )

    store_window = Window.partitionBy("store_id").orderBy("hour_no")
    cumulative_window = store_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def trailing_sum(name: str) -> Column:
        return F.sum(col(name) - lag(name, TRAILING_HOURS, 0).over(store_window)).over(
            cumulative_window
        )

    return filled_df.select(
        "store_id",
        timestamp_micros(col("hour_no") * to_micros(HOUR)).alias("hour"),
        col("quantity").alias("total_quantity"),
        from_cents(col("cents")).alias("revenue"),
        trailing_sum("quantity").alias("quantity_24h"),
        from_cents(trailing_sum("cents")).alias("revenue_24h"),
    ).filter(
        col("hour").between(
            timestamp_literal(EPOCH + first_hour_no * HOUR),
            timestamp_literal(EPOCH + last_hour_no * HOUR),
        )
    )


def compute_week_over_week(sales_df: DataFrame) -> DataFrame:
    """Compare each category's daily revenue with its revenue exactly seven days earlier.

    Categories are trimmed and lowercased; empty values are normalized to null.
    """
    raw_category_totals_df = sales_df.groupBy(
        "category", to_utc_date("event_time").alias("event_date")
    ).agg(F.sum("total").alias("total"))
    normalized_category = nullif(lower(trim("category")), lit("")).alias("category")
    daily_df = raw_category_totals_df.groupBy(normalized_category, "event_date").agg(
        revenue()
    )

    category_window = Window.partitionBy("category").orderBy(unix_date("event_date"))
    week_ago_revenue = zeroifnull(
        F.max("revenue").over(category_window.rangeBetween(-7, -7))
    ).cast(MONEY_SUM)
    previous = col("previous_revenue")
    return daily_df.withColumn("previous_revenue", week_ago_revenue).withColumn(
        "growth", when(previous > 0, safe_divide(col("revenue") - previous, previous))
    )
