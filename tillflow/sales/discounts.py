"""Cashier discount outlier detection and regression of quantity on discount.

Both statistics are computed from exact sums, so they are independent of row order and
identical discounts have a variance of exactly zero.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt

from tillflow.functions.measures import safe_divide, row_count
from tillflow.operators.frames import filter_not_null


def find_high_discount_cashiers(
    sales_df: DataFrame, min_z_score: float = 3.0
) -> DataFrame:
    """Return cashiers whose mean discount exceeds the store mean with a z-score above ``min_z_score``."""
    discount = col("discount")
    cashier_sums_df = (
        filter_not_null(sales_df, "store_id", "cashier_id", "discount")
        .groupBy("store_id", "cashier_id")
        .agg(
            row_count(),
            F.sum(discount).alias("own"),
            F.sum(discount * discount).alias("xx"),
        )
    )
    store_sums_df = cashier_sums_df.groupBy("store_id").agg(
        F.sum("row_count").alias("n"), F.sum("own").alias("x"), F.sum("xx").alias("xx")
    )

    cashier_n, cashier_sum, store_n, store_sum = map(
        col, ("row_count", "own", "n", "x")
    )
    z_score = safe_divide(
        store_n * cashier_sum - cashier_n * store_sum,
        sqrt(cashier_n)
        * sqrt(_scaled_covariance(store_n, store_sum, store_sum, col("xx"))),
    )
    return (
        cashier_sums_df.drop("xx")
        .join(store_sums_df, "store_id")
        .select(
            "store_id",
            "cashier_id",
            "row_count",
            safe_divide(cashier_sum, cashier_n).alias("mean_discount"),
            safe_divide(store_sum, store_n).alias("store_mean"),
            z_score.alias("z_score"),
        )
        .filter(col("z_score") > min_z_score)
    )


def regress_quantity_on_discount(
    sales_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Fit a least-squares regression of quantity on discount for each catalog category.

    Sales are pre-aggregated to one row per product so that best sellers do not skew the join.
    """
    discount = col("discount")
    quantity = col("quantity").cast("decimal(19,0)")
    terms = {
        "n": lit(1),
        "x": discount,
        "y": quantity,
        "xx": discount * discount,
        "xy": discount * quantity,
    }
    category_sums_df = (
        filter_not_null(sales_df, "product_id", "quantity", "discount")
        .groupBy("product_id")
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
        .join(filter_not_null(catalog_df, "category"), "product_id")
        .groupBy("category")
        .agg(*(F.sum(name).alias(name) for name in terms))
    )
    n, sum_x, sum_y, sum_xx, sum_xy = map(col, terms)
    slope = safe_divide(
        _scaled_covariance(n, sum_x, sum_y, sum_xy),
        _scaled_covariance(n, sum_x, sum_x, sum_xx),
    )
    intercept = safe_divide(sum_y, n) - slope * safe_divide(sum_x, n)
    return category_sums_df.select(
        "category",
        n.alias("row_count"),
        slope.alias("slope"),
        intercept.alias("intercept"),
    )


def _scaled_covariance(
    count: Column, sum_a: Column, sum_b: Column, sum_ab: Column
) -> Column:
    """Return the population covariance of two variables, multiplied by ``count`` squared."""
    return count * sum_ab - sum_a * sum_b
