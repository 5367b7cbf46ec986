"""Daily sales count forecasts per store.

A single store's daily counts are too noisy to estimate trend or weekly seasonality, so both are
fitted on the whole chain. Each store contributes only its recency-weighted share of chain sales.
"""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    when,
    zeroifnull,
)

from tillflow.functions.clock import DAY, WEEK, to_utc_date
from tillflow.functions.measures import safe_divide, sum_units
from tillflow.operators.frames import filter_not_null, filter_since, filter_until
from tillflow.workspace import materialize

HALF_LIFE_DAYS = 56
METHODS = ("forecast", "store_mean", "last_week")


def forecast_daily_sales(
    sales: DataFrame, first_day: date, last_day: date, horizon: int = 14
) -> DataFrame:
    """Train on ``first_day`` through ``last_day`` and forecast the next ``horizon`` days.

    Each store with sales in the training period gets one row per forecast day, with the ``actual``
    count, the ``forecast`` and two baselines: ``store_mean`` and the seasonal naive ``last_week``
    (the same weekday of the final training week).
    """
    train_days = (last_day - first_day).days + 1
    start = datetime.combine(first_day, time(), UTC)
    day, sales_count = col("day"), col("count")
    daily_sales = materialize(
        filter_not_null(
            filter_until(
                filter_since(sales, start), start + (train_days + horizon) * DAY
            ),
            "store_id",
        )
        .groupBy(
            "store_id", datediff(to_utc_date("event_time"), lit(first_day)).alias("day")
        )
        .count(),
        "daily-sales",
    )
    training = daily_sales.filter(day < train_days)

    final_week = [
        sum_units(when(day == offset, sales_count))
        for offset in range(train_days - WEEK.days, train_days)
    ]
    store_stats = training.groupBy("store_id").agg(
        F.sum(_recency_weight(train_days) * sales_count).alias("volume"),
        (F.sum(sales_count) / train_days).alias("store_mean"),
        array(*final_week).alias("final_week"),
    )
    forecast_rows = store_stats.withColumn(
        "day", explode(sequence(lit(train_days), lit(train_days + horizon - 1)))
    )
    return (
        # The chain pattern has only one row per forecast day, so it is safe to broadcast.
        forecast_rows.join(
            broadcast(_estimate_chain_pattern(training, train_days, horizon)), "day"
        )
        .join(daily_sales.filter(day >= train_days), ["store_id", "day"], "left")
        .select(
            "store_id",
            date_add(lit(first_day), day).alias("event_date"),
            zeroifnull(sales_count).alias("actual"),
            zeroifnull(col("volume") * col("per_volume")).alias("forecast"),
            "store_mean",
            get("final_week", (day - train_days) % WEEK.days).alias("last_week"),
        )
    )


def sum_squared_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the sum of squared errors for the model and each baseline."""
    return forecasts.agg(
        *(F.sum((col(method) - col("actual")) ** 2).alias(method) for method in METHODS)
    )


def _recency_weight(train_days: int) -> Column:
    return F.pow(0.5, (train_days - col("day")) / HALF_LIFE_DAYS)


def _estimate_chain_pattern(
    training: DataFrame, train_days: int, horizon: int
) -> DataFrame:
    """Estimate each forecast day's sales per unit of recency-weighted training volume."""
    day, sales_count = col("day"), col("sold")
    is_training = day < train_days
    calendar = training.sparkSession.range(train_days + horizon).select(
        col("id").cast("int")
    )
    chain_sales = (
        calendar.toDF("day")
        .join(training.groupBy("day").agg(F.sum("count").alias("sold")), "day", "left")
        .withColumn("sold", when(is_training, zeroifnull(sales_count)))
    )

    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(day % WEEK.days)
    linear_fit = (
        regr_intercept(sales_count, day).over(global_window)
        + regr_slope(sales_count, day).over(global_window) * day
    )
    trend = col("trend")
    expected = col("expected")
    seasonality = safe_divide(
        F.sum(sales_count).over(weekday_window),
        F.sum(when(is_training, trend)).over(weekday_window),
    )
    weighted_volume = F.sum(
        when(is_training, _recency_weight(train_days) * expected)
    ).over(global_window)
    return (
        chain_sales.withColumn(
            "trend",
            greatest(
                coalesce(linear_fit, avg(sales_count).over(global_window)), lit(0)
            ),
        )
        .withColumn("expected", trend * coalesce(seasonality, lit(1)))
        .select("day", safe_divide(expected, weighted_volume).alias("per_volume"))
        .filter(~is_training)
    )
