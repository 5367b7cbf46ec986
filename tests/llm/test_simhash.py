import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_doc_ids,
    generate_text,
    with_conflicting_columns,
)
from tillflow.llm import gray_index, simhash
from tillflow.llm.corpus import read_table
from tillflow.llm.jobs import find_near_duplicates


def reference_simhash(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hash_counts = Counter(
        xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    )
    bit_counts = [
        sum(count for digest, count in hash_counts.items() if digest >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def brute_force_components(fingerprints, max_distance=3):
    """Return the lowest index in each fingerprint's connected component by comparing all pairs."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while (
        labels != (new_labels := np.where(adjacency, labels, len(values)).min(axis=1))
    ).any():
        labels = new_labels
    return labels.tolist()


def generate_clustered_fingerprints(seed):
    """Generate random values, a dense cluster, duplicates, and a chain of 3- or 4-bit flips."""
    rng = random.Random(seed)

    def flip_bits(value, num_bits, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    centre, chain = rng.getrandbits(64), [0]
    for _ in range(80):
        chain.append(flip_bits(chain[-1], rng.choice([3, 3, 3, 4])))
    cluster = [flip_bits(centre, rng.randint(0, 7), bit_width=24) for _ in range(250)]
    values = [
        *chain,
        *cluster,
        *[centre] * 50,
        *(rng.getrandbits(64) for _ in range(150)),
    ]
    return rng.sample(values, len(values))


@pytest.mark.parametrize("slice_bytes", [1, 9, 2**18])
def test_simhash_matches_reference_implementation(monkeypatch, slice_bytes):
    monkeypatch.setattr(simhash, "_SLICE_BYTES", slice_bytes)
    for text in [
        *EDGE_CASE_TEXTS[:-1],
        "A b C d",
        "a b a b a b a",
        generate_text("fr", 300, 1).title(),
    ]:
        assert simhash.simhash((text or "").encode()) == reference_simhash(text)


def test_gray_rank_inverts_gray_code(spark):
    ranks = np.array([0, 1, 2, 77, 2**63 - 1, 2**63, 2**64 - 1], np.uint64)
    codes_df = spark.createDataFrame(
        (ranks ^ ranks >> 1).view(np.int64).tolist(), "long"
    )
    actual = codes_df.select(simhash.gray_rank(col("value"))).collect()
    assert [rank + 2**63 for (rank,) in actual] == ranks.tolist()


@pytest.mark.parametrize("distance", [0, 3, 6])
def test_index_finds_exactly_the_pairs_within_hamming_distance_per_group(
    monkeypatch, distance
):
    monkeypatch.setattr(gray_index, "_PAIRS_PER_STEP", 100)
    values = np.sort(np.array(generate_clustered_fingerprints(1), np.uint64))
    groups = np.arange(len(values)) // 200
    adjacency = (np.bitwise_count(values[:, None] ^ values) <= distance) & (
        groups[:, None] == groups
    )
    edge_batches = gray_index.GrayIndex(values, groups).links(distance)
    actual = sorted([low, high] for batch in edge_batches for low, high in zip(*batch))
    assert actual == np.argwhere(np.triu(adjacency, 1)).tolist()


@pytest.mark.parametrize(
    ("any_size", "max_node_size"),
    [("small", 2**16), ("as if large", 60)],
    indirect=["any_size"],
)
def test_components_are_exact_when_oversized_nodes_are_split(
    spark, any_size, max_node_size
):
    values = generate_clustered_fingerprints(2)
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        list(enumerate(signed_values)), "doc_id long, fingerprint long"
    )
    actual = sorted(
        simhash.find_hamming_components(fingerprints_df, 3, max_node_size).collect()
    )
    assert [row.component_id for row in actual] == brute_force_components(values)


def test_keeps_one_unmodified_row_per_cluster(spark):
    long_text = generate_text("en", 20_000, 3)
    texts = [
        (4, long_text),
        (2, f"{long_text} more"),
        (2, f"{long_text} more"),
        (3, long_text.upper()),
        (None, "x y"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, (7, None), (8, " "), (9, "alone")])
    )
    deduplicated_df = simhash.without_near_duplicates(docs_df)
    assert collect_doc_ids(deduplicated_df) == [2, 7, 9, None]
    assert (
        deduplicated_df.columns == docs_df.columns
        and not deduplicated_df.exceptAll(docs_df).count()
    )


def test_job_matches_brute_force_components(spark, data_dir):
    sf_dir = data_dir / "sf0.001"
    input_rows = sorted(read_table(spark, sf_dir, "documents").collect())
    values = [reference_simhash(row.text) for row in input_rows]
    expected = [
        (row.doc_id, f"{value:016x}", input_rows[root_index].doc_id)
        for row, value, root_index in zip(
            input_rows, values, brute_force_components(values)
        )
    ]
    assert sorted(map(tuple, find_near_duplicates(spark, sf_dir).collect())) == expected
