"""Jobs that run sales reports against an extract."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillflow.sales.customers import compute_weekly_cohorts
from tillflow.sales.discounts import (
    find_high_discount_cashiers,
    regress_quantity_on_discount,
)
from tillflow.sales.estimates import (
    estimate_customers_by_period,
    estimate_daily_amount_percentiles,
    build_daily_customer_sketches,
)
from tillflow.sales.products import (
    assign_abc_classes,
    rank_best_sellers,
    compute_margins,
    build_price_history,
)
from tillflow.sales.revenue import (
    rollup,
    compute_trailing_day_by_store,
    compute_week_over_week,
)
from tillflow.sales.staffing import compute_weekly_workload
from tillflow.sources.extract import HISTORY_START, EXTRACTED_AT, Extract
from tillflow.workspace import make_unique_path, write_and_read_parquet


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Report sales by month, category and store, with subtotals and a grand total."""
    return rollup(Extract(spark, folder).sales())


def sales_rolling_24h(
    spark: SparkSession,
    folder: str,
    start: datetime = HISTORY_START,
    as_of: datetime = EXTRACTED_AT,
) -> DataFrame:
    """Backfill each store's hourly sales and trailing 24-hour totals, including empty hours."""
    return compute_trailing_day_by_store(Extract(spark, folder).sales(), start, as_of)


def category_week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each category's daily revenue with the same weekday a week earlier."""
    return compute_week_over_week(Extract(spark, folder).sales())


def top_products_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """List the five products with the most revenue in each store and month."""
    return rank_best_sellers(Extract(spark, folder).sales())


def product_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's gross margin from its sales and catalog cost."""
    extract = Extract(spark, folder)
    return compute_margins(extract.sales(), extract.catalog())


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes."""
    return assign_abc_classes(Extract(spark, folder).sales())


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild each product's price history from its sales."""
    return build_price_history(Extract(spark, folder).sales())


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Report retention and revenue for weekly cohorts of new customers."""
    return compute_weekly_cohorts(Extract(spark, folder).sales())


def store_busy_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Report each store's sales and cashier workload by weekday and hour, for shift planning."""
    return compute_weekly_workload(Extract(spark, folder).sales())


def cashier_discount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find cashiers whose mean discount is significantly above their store's mean."""
    return find_high_discount_cashiers(Extract(spark, folder).sales())


def discount_response(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear regression of quantity on discount for each catalog category."""
    extract = Extract(spark, folder)
    return regress_quantity_on_discount(extract.sales(), extract.catalog())


def approx_customers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate daily, monthly and total distinct customers."""
    sketches_df = build_daily_customer_sketches(Extract(spark, folder).sales())
    return estimate_customers_by_period(
        write_and_read_parquet(
            sketches_df, output or make_unique_path(spark, "sketches")
        )
    )


def approx_sale_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and the upper percentiles of each day's sale amounts."""
    return estimate_daily_amount_percentiles(Extract(spark, folder).sales())
