"""Exact frequent itemset mining, with minimum support given as a basket count.

Baskets are never collected into a single row, and large ones are not expanded into all pairs.
Two items that share ``n`` baskets also share one that is not among the ``n - 1`` largest of
either (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006). An item's largest baskets are thus
deferred if far larger than its others, and probed only for candidate pairs found elsewhere.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillflow.operators.frames import filter_not_null, union_all
from tillflow.operators.joins import skew_join
from tillflow.operators.ranking import top_per_group
from tillflow.workspace import materialize

# Each basket's self-join is split into tiles of about this many items per side.
TILE_SIZE = 64
# Approximate cost of probing a basket for one candidate, relative to generating one pair.
_LOOKUP_COST = 4

# A member row means that a basket contains the itemset prefix ``stem`` and a greater ``item``.
_MEMBER_KEYS = ["stem", "basket", "item"]
_GROUP_KEYS = ["basket", "stem"]
_PAIR_KEYS = ["stem", "first", "second"]


def find_frequent_pairs(
    items: DataFrame, min_baskets: int, tile: int = TILE_SIZE
) -> DataFrame:
    """Count ``baskets`` per frequent pair ``first`` < ``second``, given distinct basket-item rows."""
    members = items.withColumn("stem", lit(""))
    candidates = _generate_candidate_pairs(
        members, _find_large_groups(members, tile), min_baskets, tile
    )
    return _filter_by_support(candidates, min_baskets).drop("stem")


def frequent_sets(
    items: DataFrame, min_baskets: int, tile: int = TILE_SIZE
) -> DataFrame:
    """Return all frequent itemsets of size two or more, as ascending comma-separated ``items``.

    Itemsets grow by one item per iteration: within the baskets that contain a frequent prefix
    (``stem``), the prefix is extended with each frequent pair of greater items.
    """
    members = items.withColumn("stem", lit(""))
    large_groups = _find_large_groups(members, tile)
    levels = []
    while True:
        candidates = _generate_candidate_pairs(members, large_groups, min_baskets, tile)
        frequent = materialize(
            _filter_by_support(candidates, min_baskets), "frequent-sets"
        )
        levels.append(frequent.withColumn("set_size", lit(len(levels) + 2)))
        count = frequent.count()
        # Apriori property: a frequent itemset of size k + 1 needs k + 1 frequent subsets of size k.
        if count < len(levels) + 2:
            break
        occurrences = skew_join(
            candidates,
            frequent.select(*_PAIR_KEYS),
            _PAIR_KEYS,
            ["basket"],
            lookup_rows=count,
        )
        prefix = concat("stem", col("first").cast("string"), lit(","))
        members = materialize(
            occurrences.select(prefix, "basket", "second").toDF(*_MEMBER_KEYS),
            "set-members",
        )
        if large_groups is not None:
            large_groups = _find_large_groups(members, tile)

    itemset = concat("stem", concat_ws(",", "first", "second"))
    return union_all(levels).select(itemset.alias("items"), "set_size", "baskets")


def _filter_by_support(candidates: DataFrame, min_baskets: int) -> DataFrame:
    support_counts = candidates.groupBy(*_PAIR_KEYS).agg(F.count("*").alias("baskets"))
    return support_counts.filter(col("baskets") >= min_baskets)


def _find_large_groups(members: DataFrame, tile: int) -> DataFrame | None:
    """Return the (basket, stem) groups larger than one tile, or ``None`` if there are none."""
    sizes = members.groupBy(*_GROUP_KEYS).agg(F.count("*").alias("size"))
    large_groups = materialize(sizes.filter(col("size") > tile), "large-baskets")
    return None if large_groups.isEmpty() else large_groups


def _generate_candidate_pairs(
    members: DataFrame, large_groups: DataFrame | None, min_baskets: int, tile: int
) -> DataFrame:
    """Return one row per candidate pair and basket that contains it."""
    if large_groups is None:
        return _filter_ordered_pairs(_join_members(members, members, _GROUP_KEYS))

    with_sizes = skew_join(members, large_groups, _GROUP_KEYS, ["item"], "left")
    deferred = materialize(
        _select_deferred_baskets(filter_not_null(with_sizes, "size"), min_baskets),
        "deferred-members",
    )
    tile_count = coalesce(ceil(col("size") / tile), lit(1)).alias("tiles")
    eager = materialize(
        with_sizes.join(deferred, _MEMBER_KEYS, "anti").select(
            *_MEMBER_KEYS, tile_count
        ),
        "members",
    )
    return union_all(
        [
            _filter_ordered_pairs(_join_in_tiles(eager, eager)),
            _look_up_deferred(deferred, eager),
        ]
    )


def _select_deferred_baskets(
    large_group_members: DataFrame, min_baskets: int
) -> DataFrame:
    """Select those of each item's largest baskets that are cheaper to probe than to self-join."""
    size, item_keys = col("size"), ["item", "stem"]
    totals = large_group_members.groupBy(*item_keys).agg(F.sum(size).alias("total"))
    largest_baskets = top_per_group(
        large_group_members, item_keys, [size.desc(), "basket"], min_baskets - 1
    )
    estimated_candidates = col("total") - F.sum(size).over(
        Window.partitionBy(*item_keys)
    )
    with_estimates = largest_baskets.join(totals, item_keys).withColumn(
        "partners", estimated_candidates
    )
    return with_estimates.filter(size > col("partners") * _LOOKUP_COST).select(
        *_MEMBER_KEYS
    )


def _look_up_deferred(deferred: DataFrame, eager: DataFrame) -> DataFrame:
    """Probe the deferred baskets for pairs that also co-occur in a non-deferred basket."""
    deferred_item_members = eager.join(
        deferred.select("stem", "item").distinct(), ["stem", "item"], "semi"
    )
    candidates = (
        _join_in_tiles(deferred_item_members, eager).select(*_PAIR_KEYS).distinct()
    )
    deferred_baskets = deferred.withColumnRenamed("item", "first")
    probes = skew_join(candidates, deferred_baskets, ["stem", "first"], ["second"])

    def match_probes(members: DataFrame) -> DataFrame:
        return probes.join(
            members.withColumnRenamed("item", "second"),
            [*_GROUP_KEYS, "second"],
            "semi",
        )

    # If both items deferred a basket, the pair matches in both directions, so keep only one.
    ordered_pair = {
        "first": least("first", "second"),
        "second": greatest("first", "second"),
    }
    return union_all(
        [
            match_probes(eager).withColumns(ordered_pair),
            _filter_ordered_pairs(match_probes(deferred)),
        ]
    )


def _join_in_tiles(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join the members of each basket on a ``tiles`` by ``tiles`` grid of salted join keys."""
    tile_index = pmod(xxhash64("item"), col("tiles"))
    all_tile_indices = explode(sequence(lit(0).cast("bigint"), col("tiles") - 1))
    by_row = left.select(
        *_MEMBER_KEYS, tile_index.alias("row"), all_tile_indices.alias("column")
    )
    by_column = right.select(
        *_MEMBER_KEYS, tile_index.alias("column"), all_tile_indices.alias("row")
    )
    return _join_members(by_row, by_column, [*_GROUP_KEYS, "row", "column"])


def _join_members(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join members into pairs. Each join key should have at most about one tile of rows per side."""
    return (
        left.withColumnRenamed("item", "first")
        .join(right.withColumnRenamed("item", "second"), keys)
        .select(*_PAIR_KEYS, "basket")
    )


def _filter_ordered_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.filter(col("first") < col("second"))
