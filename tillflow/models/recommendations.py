"""Product recommendations from market basket association rules.

Each purchase adds to the scores of frequently co-purchased products, weighted by rule confidence.
A popularity prior boosts popular products and also fills every customer's list.

All rules contribute. The top N are taken only after summing scores and excluding products that
the customer has already purchased.

Products that appear in exactly the same baskets form a bundle (the ``kit`` column). They share the
same rules, which are computed once per bundle. A basket's cost is at most quadratic in its number
of bundles.

Candidates far outnumber purchases, so the candidate count determines how many partitions are used
to generate and aggregate them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    conv,
    count_if,
    desc,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    substring,
    zeroifnull,
)

from tillflow.baskets.affinity import basket_items, count_frequent_pairs
from tillflow.functions.measures import has_customer
from tillflow.operators.frames import filter_not_null, union_all, union_labelled
from tillflow.operators.joins import skew_join
from tillflow.operators.ranking import top_per_group
from tillflow.operators.scans import SlicedScan
from tillflow.operators.spreading import repartition_for_row_count
from tillflow.workspace import materialize

# Minimum support (in baskets) and minimum confidence of an association rule.
MIN_BASKETS = 2
MIN_CONFIDENCE = 0.05
# Pseudo-count added to the confidence denominator to damp the rules of rarely sold products.
DAMPING_BASKETS = 5
# The popularity prior is weighted by the customer's distinct product count plus this constant.
POPULARITY_WEIGHT = 10

_CUSTOMER_PRODUCT_KEYS = ["customer_id", "product_id"]
_RANKS_PER_ROW = 10_000


class Recommender:
    """Recommends to each customer in ``sales`` the top ``count`` products they have not bought."""

    def __init__(self, sales: DataFrame, count: int = 10):
        self.sales = sales
        self.count = count
        self.purchases = materialize(purchases(sales), "purchases")
        product_counts = self.purchases.groupBy("customer_id").agg(
            F.count("*").alias("products")
        )
        self.customers = materialize(product_counts, "customers")
        self.ranking = _rank_by_popularity(self.purchases)

    def recommend(self) -> DataFrame:
        """Return the recommendations as ``customer_id``, ``rank`` and ``product_id``."""
        rule_candidates, num_rule_rows = self._companions()
        popular_candidates, num_popular_rows = self._popular_candidates()
        candidates = union_all([rule_candidates, popular_candidates, self.purchases])
        scored = (
            repartition_for_row_count(
                candidates,
                _CUSTOMER_PRODUCT_KEYS,
                num_rule_rows + num_popular_rows + self.purchases.count(),
            )
            .groupBy(*_CUSTOMER_PRODUCT_KEYS)
            .agg(F.sum("score").alias("score"), F.count("times").alias("owned"))
            .filter(col("owned") == 0)
        )
        ranked = top_per_group(
            scored, ["customer_id"], [desc("score"), "product_id"], self.count
        )
        return ranked.select("customer_id", "rank", "product_id")

    def count_hits(
        self, recommendations: DataFrame, holdout_sales: DataFrame
    ) -> DataFrame:
        """Return one row counting recommendations later bought, for the ``model`` and a baseline.

        The ``most_popular`` baseline recommends the unpurchased products with the most buyers.
        """
        holdout_purchases = purchases(holdout_sales).select(*_CUSTOMER_PRODUCT_KEYS)
        hits = {
            "model": recommendations.join(
                holdout_purchases, _CUSTOMER_PRODUCT_KEYS, "semi"
            ),
            "most_popular": self._popular_hits(holdout_purchases),
        }
        counts = (count_if(col("method") == name).alias(name) for name in hits)
        return union_labelled("method", hits).agg(*counts)

    @property
    def _depth(self) -> Column:
        """The popularity rank cutoff that guarantees a customer ``count`` unpurchased products."""
        return col("products") + self.count

    def _companions(self) -> tuple[DataFrame, int]:
        """Compute the total association rule ``score`` per customer and candidate product.

        Also returns the estimated row count of the join fan-out.
        """
        items = basket_items(self.sales)
        bundles = assign_bundles(items)
        rules = _mine_association_rules(items, bundles)
        members = _get_bundled_products(bundles)
        estimated_rows = self._fan_out(rules, members)
        purchased = skew_join(
            self.purchases, members, ["product_id"], ["customer_id"], "left"
        )
        purchased = purchased.withColumn("bought", coalesce("kit", "product_id"))
        antecedents = (
            repartition_for_row_count(
                purchased, ["customer_id", "bought"], estimated_rows
            )
            .groupBy("customer_id", "bought", "times")
            .count()
        )

        score = col("count") * _to_fixed_point(col("times") * col("confidence"))
        matches = skew_join(antecedents, rules, ["bought"], ["customer_id"]).withColumn(
            "score", score
        )
        bundle_scores = (
            repartition_for_row_count(matches, ["customer_id", "kit"], estimated_rows)
            .groupBy("customer_id", "kit")
            .agg(F.sum("score").alias("score"))
        )
        candidates = skew_join(bundle_scores, members, ["kit"], ["customer_id"], "left")
        product_id = coalesce("product_id", "kit").alias("product_id")
        return candidates.select("customer_id", product_id, "score"), estimated_rows

    def _fan_out(self, rules: DataFrame, members: DataFrame) -> int:
        """Estimate the rows produced by joining purchases to rules and then to bundle members."""
        buyer_counts = self.ranking.select(col("product_id").alias("bought"), "buyers")
        bundle_stats = (
            skew_join(rules, buyer_counts, ["bought"], ["kit"])
            .groupBy("kit")
            .agg(F.sum("buyers").alias("matches"))
            .join(members.groupBy("kit").count(), "kit", "left")
        )
        num_candidates = least("matches", lit(self.customers.count())) * zeroifnull(
            "count"
        )
        return bundle_stats.agg(F.sum(col("matches") + num_candidates)).head()[0] or 0

    def _popular_candidates(self) -> tuple[DataFrame, int]:
        """Return popularity-scored candidates per customer and an upper bound on the row count."""
        depth_stats = self.customers.agg(F.sum(self._depth), F.max(self._depth)).head()
        max_rows, max_depth = (stat or 0 for stat in depth_stats)
        # Chunk and repartition the rank ranges before exploding them, to avoid skew from a loyalty
        # card that has bought most of the catalog.
        chunk_starts = sequence(lit(1), self._depth, lit(_RANKS_PER_ROW))
        chunk_end = least(col("first") + _RANKS_PER_ROW - 1, self._depth)
        chunks = self.customers.withColumn("first", explode(chunk_starts))
        ranks = explode(sequence("first", chunk_end))
        customer_ranks = repartition_for_row_count(
            chunks, ["customer_id", "first"], max_rows
        ).withColumn("popularity", ranks)
        score = _to_fixed_point((col("products") + POPULARITY_WEIGHT) * col("share"))
        top_products = self.ranking.filter(col("popularity") <= max_depth)
        candidates = skew_join(
            customer_ranks,
            top_products,
            ["popularity"],
            ["customer_id"],
            lookup_rows=max_depth,
        )
        return (
            candidates.select(*_CUSTOMER_PRODUCT_KEYS, score.alias("score")),
            max_rows,
        )

    def _popular_hits(self, holdout_purchases: DataFrame) -> DataFrame:
        """Find holdout purchases among a customer's ``count`` most popular unpurchased products."""
        pairs = union_all([self.purchases, holdout_purchases])
        pairs = skew_join(pairs, self.ranking, ["product_id"], ["customer_id"])
        popular_purchases = (
            skew_join(pairs, self.customers, ["customer_id"], ["product_id"])
            .filter(col("popularity") <= self._depth)
            .groupBy("customer_id", "popularity")
            .agg(F.count("times").alias("owned"))
        )
        scan = SlicedScan(["customer_id"], ["popularity"])
        sliced = scan.cut(materialize(popular_purchases, "popular-purchases"))
        return scan.running_sums(sliced, {"skipped": col("owned")}).filter(
            (col("owned") == 0) & (col("popularity") - col("skipped") <= self.count)
        )


def purchases(sales: DataFrame) -> DataFrame:
    """Count how many ``times`` each identified customer bought each product."""
    identified_sales = filter_not_null(sales, "product_id").filter(has_customer())
    return identified_sales.groupBy(*_CUSTOMER_PRODUCT_KEYS).agg(
        F.count("*").alias("times")
    )


def assign_bundles(items: DataFrame) -> DataFrame:
    """Return each product's basket count (``baskets``) and bundle id (``kit``).

    The bundle id is the smallest product id among products with an identical set of baskets.
    Basket ids are hash digests, so the sums of their two halves give an equally collision-resistant
    fingerprint of that set.
    """
    halves = (conv(substring(F.hex("basket"), start, 16), 16, 10) for start in (1, 17))
    high, low = (F.sum(half.cast("decimal(28,0)")) for half in halves)
    fingerprint_cols = ["baskets", "high", "low"]
    fingerprints = (
        items.groupBy("item")
        .agg(F.count("*"), high, low)
        .toDF("product_id", *fingerprint_cols)
    )
    products = materialize(fingerprints, "basket-sums")
    bundle_ids = products.groupBy(*fingerprint_cols).agg(
        F.min("product_id").alias("kit")
    )
    bundles = skew_join(products, bundle_ids, fingerprint_cols, ["product_id"])
    return materialize(bundles.select("product_id", "kit", "baskets"), "kits")


def collapse_to_bundles(items: DataFrame, bundles: DataFrame) -> DataFrame:
    """Collapse the products in each ``basket`` to one ``item`` per bundle."""
    bundle_ids = bundles.filter(col("product_id") == col("kit")).select(
        col("kit").alias("item")
    )
    return materialize(
        skew_join(items, bundle_ids, ["item"], ["basket"]), "basket-kits"
    )


def _get_bundled_products(bundles: DataFrame) -> DataFrame:
    """Return the members of multi-product bundles. Any other product's bundle id is its own id."""
    other_members = bundles.filter(col("product_id") != col("kit")).select(
        "product_id", "kit"
    )
    representatives = other_members.select(
        col("kit").alias("product_id"), "kit"
    ).distinct()
    return materialize(union_all([other_members, representatives]), "kit-members")


def _rank_by_popularity(customer_purchases: DataFrame) -> DataFrame:
    """Return each product's ``buyers``, ``share`` of purchases and 1-based ``popularity`` rank."""
    products = materialize(customer_purchases.groupBy("product_id").count(), "buyers")
    scan = SlicedScan(keys=[], order=[-col("count"), "product_id"])
    ranked = scan.running_sums(scan.cut(products), {"popularity": lit(1)})
    share = (col("count") / products.agg(F.sum("count")).scalar()).alias("share")
    buyers = col("count").alias("buyers")
    return materialize(
        ranked.select("popularity", "product_id", buyers, share), "popularity"
    )


def _mine_association_rules(items: DataFrame, bundles: DataFrame) -> DataFrame:
    """Mine bundle rules with antecedent ``bought``, consequent ``kit`` and their ``confidence``."""

    def build_rule(antecedent: str, consequent: str) -> Column:
        confidence = col("together") / (col(f"baskets_{antecedent}") + DAMPING_BASKETS)
        return struct(
            col(f"product_{antecedent}").alias("bought"),
            col(f"product_{consequent}").alias("kit"),
            confidence.alias("confidence"),
        )

    pairs = count_frequent_pairs(collapse_to_bundles(items, bundles), MIN_BASKETS)
    cross_bundle_rules = pairs.select(
        inline(array(build_rule("a", "b"), build_rule("b", "a")))
    )
    # A sale without a store is in no basket, so a customer may have bought only part of a bundle.
    basket_count = col("baskets")
    multi_product_bundles = bundles.filter(
        (col("product_id") != col("kit")) & (basket_count >= MIN_BASKETS)
    )
    intra_bundle_rules = multi_product_bundles.select(
        "kit", "kit", basket_count / (basket_count + DAMPING_BASKETS)
    )
    rules = union_all(
        [
            cross_bundle_rules,
            intra_bundle_rules.toDF(*cross_bundle_rules.columns).distinct(),
        ]
    )
    return materialize(rules.filter(col("confidence") >= MIN_CONFIDENCE), "rules")


def _to_fixed_point(score: Column) -> Column:
    """Convert a score to a fixed-point integer, so that summation order cannot change a ranking."""
    return (score * 1e6).cast("bigint")
