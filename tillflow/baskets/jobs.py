"""Market basket analysis jobs over an extract."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.baskets.affinity import (
    find_frequent_itemsets,
    find_product_components,
    compute_pair_lift,
)
from tillflow.sources.extract import Extract


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find the pairs of products that share three or more baskets, with their lift."""
    return compute_pair_lift(Extract(spark, folder).sales())


def frequent_product_sets(
    spark: SparkSession, folder: str, min_baskets: int = 5
) -> DataFrame:
    """Find all frequent itemsets of three or more products."""
    return find_frequent_itemsets(Extract(spark, folder).sales(), min_baskets)


def product_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group products connected by co-purchases, so they can be stocked and shelved together."""
    return find_product_components(Extract(spark, folder).sales())
