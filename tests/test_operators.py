"""Test the skew-resistant operators against simple single-machine reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, repeat, spark_partition_id

from tests.rows import NOW, create_df, in_order, get_physical_plan, collect_sorted
from tillflow.operators.components import connected_components
from tillflow.operators.itemsets import find_frequent_pairs, frequent_sets
from tillflow.operators.joins import (
    BROADCAST_ROWS_SETTING,
    TASK_ROWS_SETTING,
    fits_broadcast,
    skew_join,
)
from tillflow.operators.ranking import top_per_group
from tillflow.operators.scans import (
    SLICE_COLUMN,
    SlicedScan,
    as_of_join,
    sum_following_window,
)
from tillflow.schemas import BIGINT, TEXT, TIMESTAMP, struct

EVENT_SCHEMA = struct(key=BIGINT, event_time=TIMESTAMP, event_id=TEXT, amount=BIGINT)
ITEM_SCHEMA = struct(basket=BIGINT, item=BIGINT)


def generate_skewed_events(seed, num_events):
    """Generate events where about half share a hot key and half of those share a timestamp."""
    rng = random.Random(seed)
    return [
        (
            rng.choice([0, 0, rng.choice([1, None]), rng.randrange(60)]),
            NOW + timedelta(microseconds=rng.choice([0, 250 * rng.randrange(-40, 40)])),
            f"{seed}-{i}",
            rng.choice([None, -3, 1, 7]),
        )
        for i in range(num_events)
    ]


def test_few_rows_with_large_strings_are_not_broadcast(spark):
    def create_lookup_df(length):
        return spark.range(100).select(
            repeat(col("id").cast("string"), length).alias("key")
        )

    assert fits_broadcast(create_lookup_df(10), rows=100)
    assert not fits_broadcast(create_lookup_df(1_000_000), rows=100)


@pytest.fixture
def without_broadcasts(spark):
    settings = {
        BROADCAST_ROWS_SETTING: "0",
        TASK_ROWS_SETTING: "50",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_without_broadcast_spreads_hot_key_across_partitions(spark, how):
    events_df = create_df(spark, EVENT_SCHEMA, generate_skewed_events(1, 2000))
    labels_df = create_df(
        spark, struct(key=BIGINT, label=TEXT), zip([0, 0, 2, None], "abcd")
    )
    joined_df = skew_join(events_df, labels_df, ["key"], ["event_id"], how)

    assert collect_sorted(joined_df) == collect_sorted(
        events_df.join(labels_df, "key", how)
    )
    partition_sizes = Counter(
        partition
        for key, partition in collect_sorted(joined_df, "key", spark_partition_id())
        if key == 0
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_sums_accumulate_across_bounded_slices(spark, keys):
    events = generate_skewed_events(2, 3000)
    scan = SlicedScan(keys, ["event_time", "event_id"])
    sliced_df = scan.cut(create_df(spark, EVENT_SCHEMA, events))

    totals, expected = Counter(), {}
    for key, _, event_id, amount in sorted(events, key=lambda event: event[1:3]):
        group = key if keys else "all"
        totals[group] += amount or 0
        expected[event_id] = totals[group]
    sums_df = scan.running_sums(sliced_df, {"sum": col("amount")})
    assert dict(collect_sorted(sums_df, "event_id", "sum")) == expected
    assert (
        max(Counter(collect_sorted(sliced_df, *keys, SLICE_COLUMN)).values())
        < len(events) / 8
    )


def test_as_of_join_matches_latest_row_at_or_before_each_event(spark):
    events = generate_skewed_events(3, 1500)
    history = generate_skewed_events(4, 40)
    input_dfs = create_df(spark, EVENT_SCHEMA, events), create_df(
        spark, EVENT_SCHEMA, history
    )

    def find_latest_match(key, time):
        candidates = [row[1:3] for row in history if row[0] == key and row[1] <= time]
        return max(candidates)[1] if candidates and key is not None else None

    joined_df = as_of_join(*input_dfs, "key", "match")
    assert collect_sorted(
        joined_df, "event_id", col("match.event_id").alias("found")
    ) == in_order(
        (event_id, find_latest_match(key, time)) for key, time, event_id, _ in events
    )


def test_following_window_sum_includes_start_and_excludes_end(spark):
    starts = generate_skewed_events(5, 200)
    amounts = generate_skewed_events(6, 1000)
    duration = timedelta(milliseconds=5)
    sums_df = sum_following_window(
        create_df(spark, EVENT_SCHEMA, starts).drop("amount"),
        create_df(spark, EVENT_SCHEMA, amounts).drop("event_id"),
        "key",
        duration,
    )
    assert dict(collect_sorted(sums_df, "event_id", "amount")) == {
        event_id: sum(
            row[3] or 0
            for row in amounts
            if row[0] == key and start <= row[1] < start + duration
        )
        for key, start, event_id, _ in starts
    }


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_group(
        create_df(spark, EVENT_SCHEMA, generate_skewed_events(7, 50)),
        ["key"],
        ["event_id"],
        3,
    )
    assert "row_number(), 3, Partial" in get_physical_plan(top_df)


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    nodes = random.Random(8).sample(range(1000), 130)
    chain = nodes[:60]
    star = nodes[60:120]
    ring = nodes[120:]
    star_edges = [(star[0], leaf) for leaf in star]
    edges = [*pairwise(chain), *star_edges, *star_edges, *pairwise([*ring, ring[0]])]

    result_df = connected_components(
        create_df(spark, struct(a=BIGINT, b=BIGINT), edges), "a", "b"
    )
    components = chain, star, ring
    assert collect_sorted(result_df) == sorted(
        (node, min(component)) for component in components for node in component
    )


def create_items_df(spark, baskets):
    return create_df(
        spark,
        ITEM_SCHEMA,
        [
            (basket_id, item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ],
    )


@pytest.mark.parametrize("min_baskets", [1, 2, 3])
def test_pair_counts_are_exact_when_baskets_are_tiled_and_deferred(spark, min_baskets):
    rng = random.Random(9)
    baskets = [
        sorted(rng.sample(range(60), size)) for size in [60, 50, 40, 7, 6, 5, *[3] * 60]
    ]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))

    assert collect_sorted(
        find_frequent_pairs(create_items_df(spark, baskets), min_baskets, tile=4)
    ) == sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    )


def test_frequent_pairs_avoids_pair_explosion_on_large_baskets(spark):
    baskets = [range(50_000), range(50_000), [7, 8, 9], [8, 9]]
    pairs_df = find_frequent_pairs(create_items_df(spark, baskets), min_baskets=3)
    assert collect_sorted(pairs_df) == [(7, 8, 3), (7, 9, 3), (8, 9, 4)]


def test_finds_all_frequent_itemsets_of_every_size(spark):
    rng = random.Random(10)
    support_counts = defaultdict(int)
    baskets = [
        range(12),
        *[[1, 4, 7, 10]] * 2,
        *(rng.sample(range(12), 3) for _ in range(40)),
    ]
    for basket in baskets:
        for size in range(2, len(basket) + 1):
            for itemset in combinations(sorted(basket), size):
                support_counts[itemset] += 1

    assert collect_sorted(
        frequent_sets(create_items_df(spark, baskets), min_baskets=3, tile=4)
    ) == sorted(
        (",".join(map(str, itemset)), len(itemset), count)
        for itemset, count in support_counts.items()
        if count >= 3
    )
