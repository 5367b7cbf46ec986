"""Timeliness metrics: load latency, restatements of reported figures and sales gaps."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lead,
    unix_seconds,
    when,
)

from tillflow.functions.clock import (
    DAY,
    HOUR,
    to_utc_date,
    floor_timestamp,
    to_utc,
    timestamp_literal,
    add_interval,
)
from tillflow.functions.measures import sum_money, sum_units
from tillflow.operators.frames import filter_not_null, filter_until
from tillflow.operators.ranking import get_first_deliveries

DELAY_SLA_SECONDS = 2
DELAY_PERCENTILES = (50, 95, 99)


def compute_daily_delays(df: DataFrame) -> DataFrame:
    """Compute exact event-to-load latency statistics, in seconds, for each load date.

    Percentiles come from a histogram with one-second buckets, whose size depends on the range
    of delays rather than on the row count.
    """
    delay, frequency = col("delay"), col("count")
    histogram = df.groupBy(
        to_utc_date("processing_time").alias("load_date"),
        (unix_seconds("processing_time") - unix_seconds("event_time")).alias("delay"),
    ).count()
    day_window = Window.partitionBy("load_date")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum(frequency).over(day_window.orderBy(delay)),
            "of": F.sum(frequency).over(day_window),
        }
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = col("reached") * 100 >= col("of") * percent
        return F.min(when(reaches_percentile, delay)).alias(f"p{percent}")

    return cumulative.groupBy("load_date").agg(
        F.sum(frequency).alias("row_count"),
        sum_units(when(delay.between(0, DELAY_SLA_SECONDS), frequency)).alias(
            "on_time"
        ),
        sum_units(when(delay < 0, frequency)).alias("ahead"),
        *map(percentile, DELAY_PERCENTILES),
        F.max(delay).alias("max_delay"),
    )


def find_restated_hours(sales: DataFrame) -> DataFrame:
    """Return the hours whose revenue was restated by late events or duplicate deliveries.

    Duplicate figures are derived by subtracting first deliveries from the hourly totals, which
    avoids shuffling every copy of an event to one task to assign row numbers.
    """
    hour = floor_timestamp("event_time", HOUR)
    is_late = col("processing_time") >= add_interval(hour, HOUR)
    hourly_totals = sales.groupBy(hour.alias("hour")).agg(
        count("*").alias("rows"), sum_money("total").alias("revenue")
    )
    deduplicated_totals = (
        get_first_deliveries(sales, "event_time", "processing_time", "total")
        .groupBy(hour.alias("hour"))
        .agg(
            count("*").alias("events"),
            count_if(is_late).alias("late_events"),
            sum_money(when(~is_late, col("total"))).alias("timely_revenue"),
            sum_money(when(is_late, col("total"))).alias("late_revenue"),
        )
    )
    duplicate_revenue = col("revenue") - col("timely_revenue") - col("late_revenue")
    return (
        hourly_totals.join(deduplicated_totals, "hour", "left")
        .fillna(0)
        .select(
            "hour",
            "late_events",
            (col("rows") - col("events")).alias("repeat_rows"),
            "timely_revenue",
            "late_revenue",
            duplicate_revenue.alias("repeat_revenue"),
        )
        .filter((col("late_events") > 0) | (col("repeat_rows") > 0))
    )


def find_sales_gaps(
    sales: DataFrame, as_of: datetime | None = None, gap_threshold: timedelta = DAY
) -> DataFrame:
    """Return each store's sales gaps longer than ``gap_threshold``, including ongoing ones.

    Such a gap cannot fit inside one time bucket of length ``gap_threshold``, so only the first
    and last sale of each bucket are needed.
    """
    as_of = to_utc(as_of)
    periods = (
        filter_not_null(filter_until(sales, as_of), "store_id")
        .groupBy(
            "store_id", floor_timestamp("event_time", gap_threshold).alias("period")
        )
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    )
    next_sale = lead("first").over(Window.partitionBy("store_id").orderBy("period"))
    gaps = periods.select(
        "store_id",
        col("last").alias("silent_from"),
        coalesce(next_sale, timestamp_literal(as_of)).alias("silent_to"),
        next_sale.isNull().alias("ongoing"),
    )
    return gaps.filter(col("silent_to") > add_interval("silent_from", gap_threshold))
