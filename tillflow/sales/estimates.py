"""Approximate distinct counts and percentiles computed from bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    substring_index,
)

from tillflow.functions.clock import to_utc_date
from tillflow.functions.measures import has_customer, row_count
from tillflow.operators.frames import filter_not_null

# 2**14 registers take 8 KB and give a standard error of 0.8%.
SKETCH_BITS = 14
# A percentile's rank error is at most the row count divided by this value.
PERCENTILE_ACCURACY = 2000
AMOUNT_PERCENTILES = (50, 90, 99)


def build_daily_customer_sketches(sales_df: DataFrame) -> DataFrame:
    """Build a daily HyperLogLog sketch of known customers, with their sales row count."""
    return (
        sales_df.filter(has_customer())
        .groupBy(to_utc_date("event_time").alias("event_date"))
        .agg(row_count(), hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"))
    )


def estimate_customers_by_period(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct customers per day, per month and overall by merging daily sketches."""
    day = col("event_date").cast("string")
    period_by_grain = {
        "day": day,
        "month": substring_index(day, "-", 2),
        "all": lit("all"),
    }
    period_structs = (
        struct(lit(grain).alias("grain"), period.alias("period"))
        for grain, period in period_by_grain.items()
    )
    return (
        sketches_df.select("row_count", "sketch", inline(array(*period_structs)))
        .groupBy("grain", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
    )


def estimate_daily_amount_percentiles(sales_df: DataFrame) -> DataFrame:
    """Estimate the daily median and upper percentiles of ``total``; each is an observed value."""
    fractions = [percent / 100 for percent in AMOUNT_PERCENTILES]
    percentiles = percentile_approx("total", fractions, PERCENTILE_ACCURACY)
    return (
        filter_not_null(sales_df, "total")
        .groupBy(to_utc_date("event_time").alias("event_date"))
        .agg(
            row_count(),
            *(
                percentiles[i].alias(f"p{percent}")
                for i, percent in enumerate(AMOUNT_PERCENTILES)
            ),
        )
    )
