"""Product revenue, margin and price reports. Duplicate rows are counted, as on the dashboard."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from tillflow.functions.clock import to_utc_date, to_utc_month
from tillflow.functions.measures import safe_divide, revenue, total_quantity
from tillflow.functions.money import round_money
from tillflow.operators.frames import filter_not_null
from tillflow.operators.ranking import top_per_group
from tillflow.operators.scans import SlicedScan
from tillflow.schemas import MONEY_SUM
from tillflow.workspace import materialize

# A product gets the first class whose threshold exceeds the revenue share of higher-ranked products.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def rank_best_sellers(sales_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products by revenue per store and month, with their revenue share."""
    group_cols = ["store_id", "event_month"]
    sales_with_month_df = filter_not_null(
        sales_df, "store_id", "product_id"
    ).withColumn("event_month", to_utc_month("event_time"))
    product_totals_df = sales_with_month_df.groupBy(*group_cols, "product_id").agg(
        total_quantity(), revenue()
    )
    product_totals_df = materialize(product_totals_df, "monthly-products")
    store_totals_df = product_totals_df.groupBy(*group_cols).agg(
        F.sum("revenue").alias("store_revenue")
    )
    revenue_share = safe_divide(col("revenue"), col("store_revenue")).alias(
        "revenue_share"
    )
    return (
        top_per_group(
            product_totals_df, group_cols, [desc("revenue"), "product_id"], top_n
        )
        .join(store_totals_df, group_cols)
        .select(
            *group_cols,
            "rank",
            "product_id",
            "total_quantity",
            "revenue",
            revenue_share
        )
    )


def compute_margins(sales_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Compute each sold product's margin as revenue minus catalog cost; null if cost is unknown."""
    product_totals_df = (
        filter_not_null(sales_df, "product_id")
        .groupBy("product_id")
        .agg(total_quantity(), revenue())
    )
    cost = (col("total_quantity") * round_money(col("base_cost"))).cast(MONEY_SUM)
    return product_totals_df.join(
        catalog_df.withColumn("listed", lit(True)), "product_id", "left"
    ).select(
        "product_id",
        col("listed").isNotNull().alias("listed"),
        "category",
        "total_quantity",
        "revenue",
        cost.alias("cost"),
        (col("revenue") - cost).alias("margin"),
    )


def assign_abc_classes(sales_df: DataFrame) -> DataFrame:
    """Rank products with positive revenue and classify them as A, B or C by cumulative share."""
    product_totals_df = (
        filter_not_null(sales_df, "product_id").groupBy("product_id").agg(revenue())
    )
    positive_revenue_df = materialize(
        product_totals_df.filter(col("revenue") > 0), "product-revenues"
    )
    scan = SlicedScan(keys=[], order=[-col("revenue"), "product_id"])
    ranked_df = scan.running_sums(
        scan.cut(positive_revenue_df),
        {"rank": lit(1), "cumulative_revenue": col("revenue")},
    )

    total_revenue = positive_revenue_df.agg(F.sum("revenue")).scalar()
    preceding_revenue_x100 = (col("cumulative_revenue") - col("revenue")) * 100
    abc_class = (
        when(preceding_revenue_x100 < total_revenue * CLASS_A_PERCENT, "A")
        .when(preceding_revenue_x100 < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked_df.select(
        "product_id",
        "revenue",
        "rank",
        "cumulative_revenue",
        abc_class.alias("abc_class"),
    )


def build_price_history(sales_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per product, with ``valid_from`` and ``valid_to`` dates.

    The daily price is the mode (lowest on ties), so a mistyped price does not start a new period.
    The windows run over one row per product and day.
    """
    daily_prices_df = (
        filter_not_null(sales_df, "product_id")
        .groupBy("product_id", to_utc_date("event_time").alias("day"), "price")
        .count()
        .groupBy("product_id", "day")
        .agg(min_by("price", struct(-col("count"), "price")).alias("price"))
    )
    product_window = Window.partitionBy("product_id").orderBy("day")
    price_changes_df = daily_prices_df.select(
        "*",
        lag("price").over(product_window).alias("old_price"),
        row_number().over(product_window).alias("day_no"),
        count("*").over(Window.partitionBy("product_id")).alias("days"),
    ).filter(~col("price").eqNullSafe(col("old_price")))

    next_period_start = coalesce(lead("day_no").over(product_window), col("days") + 1)
    return price_changes_df.select(
        "product_id",
        col("day").alias("valid_from"),
        lead("day").over(product_window).alias("valid_to"),
        "price",
        (next_period_start - col("day_no")).alias("sale_days"),
    )
