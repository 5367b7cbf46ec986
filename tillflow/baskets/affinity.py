"""Product affinity: frequent pairs, frequent itemsets and co-purchase groups.

A basket is the set of products that one known customer bought in one store on one day.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    sha2,
    substring,
    unhex,
    unix_date,
)

from tillflow.functions.clock import to_utc_date
from tillflow.functions.measures import has_customer
from tillflow.operators.components import connected_components
from tillflow.operators.frames import filter_not_null
from tillflow.operators.itemsets import find_frequent_pairs, frequent_sets
from tillflow.operators.joins import skew_join
from tillflow.workspace import materialize


def basket_items(sales: DataFrame) -> DataFrame:
    """Return the distinct (``basket``, ``item``) pairs.

    The basket id is a SHA-256 digest truncated to 128 bits. It takes a quarter of the bytes of the
    natural key in downstream shuffles, with negligible collision risk at any realistic table size.
    """
    basket_key = concat_ws(
        "/", "store_id", unix_date(to_utc_date("event_time")), "customer_id"
    )
    basket_id = unhex(substring(sha2(basket_key, 256), 1, 32))
    valid_sales = filter_not_null(sales, "store_id", "product_id").filter(
        has_customer()
    )
    items = valid_sales.select(
        basket_id.alias("basket"), col("product_id").alias("item")
    )
    return materialize(items.distinct(), "basket-items")


def count_frequent_pairs(items: DataFrame, min_baskets: int) -> DataFrame:
    """Return pairs in at least ``min_baskets`` baskets, with pair and per-product basket counts."""
    pairs = find_frequent_pairs(items, min_baskets).toDF(
        "product_a", "product_b", "together"
    )
    item_counts = materialize(items.groupBy("item").count(), "item-counts")
    num_products = item_counts.count()
    for side, other_side in ("ab", "ba"):
        counts = item_counts.toDF(f"product_{side}", f"baskets_{side}")
        pairs = skew_join(
            pairs,
            counts,
            [f"product_{side}"],
            [f"product_{other_side}"],
            lookup_rows=num_products,
        )
    return pairs.select("product_a", "product_b", "together", "baskets_a", "baskets_b")


def compute_pair_lift(sales: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return frequent pairs with their lift: co-occurrence relative to independent purchases."""
    items = basket_items(sales)
    num_baskets = items.agg(count_distinct("basket").cast("double")).scalar()
    lift_denominator = col("baskets_a").cast("double") * col("baskets_b")
    lift = col("together") * num_baskets / lift_denominator
    return count_frequent_pairs(items, min_baskets).withColumn("lift", lift)


def find_frequent_itemsets(sales: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return all itemsets of three or more products found in at least ``min_baskets`` baskets."""
    itemsets = frequent_sets(basket_items(sales), min_baskets)
    return itemsets.filter(col("set_size") >= 3).withColumnRenamed("items", "products")


def find_product_components(
    sales: DataFrame, min_baskets: int = 3, max_union_ratio: int = 40
) -> DataFrame:
    """Return the connected components of the product co-purchase graph.

    Two products have an edge if they share at least ``min_baskets`` baskets and their Jaccard
    similarity is at least ``1 / max_union_ratio``. A component's id is its smallest product id.
    """
    intersection_size = col("together")
    union_size = col("baskets_a") + col("baskets_b") - intersection_size
    similar_pairs = count_frequent_pairs(basket_items(sales), min_baskets).filter(
        intersection_size * max_union_ratio >= union_size
    )
    edges = materialize(similar_pairs.select("product_a", "product_b"), "product-links")

    components = connected_components(edges, "product_a", "product_b").toDF(
        "product_id", "group_id"
    )
    component_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    degrees = (
        edges.select(explode(array("product_a", "product_b")).alias("product_id"))
        .groupBy("product_id")
        .agg(count("*").alias("links"))
    )
    return (
        skew_join(
            components,
            materialize(component_sizes, "group-sizes"),
            ["group_id"],
            ["product_id"],
        )
        .join(degrees, "product_id")
        .select("product_id", "group_id", "group_size", "links")
    )
