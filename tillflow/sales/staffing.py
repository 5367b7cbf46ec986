"""Store workload metrics for shift planning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tillflow.functions.clock import HOUR, to_utc_date, floor_timestamp, hour_of_day
from tillflow.functions.measures import safe_divide, row_count
from tillflow.operators.frames import filter_not_null


def compute_weekly_workload(sales_df: DataFrame) -> DataFrame:
    """Count each store's sales and cashier hours by ``weekday`` (Monday is 1) and UTC hour.

    A cashier counts as working in every clock hour in which they recorded a sale. ``peak_rows``
    is the highest sales count in any single hour of the group. Sales with a null cashier count as
    sales but add no cashier hours; ``rows_per_cashier_hour`` is null if no cashier is known.
    """
    hourly_df = (
        filter_not_null(sales_df, "store_id")
        .groupBy("store_id", floor_timestamp("event_time", HOUR).alias("hour"))
        .agg(row_count(), count_distinct("cashier_id").alias("cashiers"))
    )
    weekday = (F.weekday(to_utc_date("hour")) + 1).alias("weekday")
    return hourly_df.groupBy(
        "store_id", weekday, hour_of_day("hour").alias("hour_of_day")
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.max("row_count").alias("peak_rows"),
        F.sum("cashiers").alias("cashier_hours"),
        safe_divide(F.sum("row_count"), F.sum("cashiers")).alias(
            "rows_per_cashier_hour"
        ),
    )
