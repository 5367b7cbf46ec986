"""Weekly customer cohort analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, datediff, first, weekday

from tillflow.functions.clock import to_utc_date
from tillflow.functions.measures import has_customer, revenue


def compute_weekly_cohorts(sales_df: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for customer cohorts defined by first purchase week.

    Weeks start on Monday. In both windows, each partition has at most one row per week.
    """
    event_date = to_utc_date("event_time")
    customer_weeks_df = (
        sales_df.filter(has_customer())
        .groupBy("customer_id", date_sub(event_date, weekday(event_date)).alias("week"))
        .agg(F.sum("total").alias("total"))
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
    )
    week_no = (datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    cohort_size = first("active").over(
        Window.partitionBy("cohort_week").orderBy("week_no")
    )
    return (
        customer_weeks_df.groupBy("cohort_week", week_no)
        .agg(count("*").alias("active"), revenue())
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active") / col("cohort_size"))
        .select(
            "cohort_week", "week_no", "cohort_size", "active", "retention", "revenue"
        )
    )
