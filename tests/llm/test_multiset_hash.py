import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillflow.llm.multiset_hash import (
    fingerprint,
    fingerprints,
    estimate_similarity,
    add_paragraphs,
    remove_paragraphs,
)

PARAGRAPHS = [generate_text("en", 8, seed) for seed in range(400)]


def reference_fingerprint(text):
    lanes = np.zeros(64, int)
    for paragraph in re.findall("[^\r\n]+", text or ""):
        lanes += 2 * np.array(list(hashlib.sha512(paragraph.encode()).digest())) - 255
    return lanes.astype(">u4").tobytes().hex()


def of(*paragraphs):
    return fingerprint(lit("\n".join(paragraphs)))


def values(spark, *columns):
    return list(spark.range(1).select(array(*columns)).head()[0])


def test_fingerprint_is_sum_of_paragraph_hashes(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "again\n" * 1_000)]
    actual = fingerprints(with_conflicting_columns(documents(spark, rows))).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, reference_fingerprint(text)) for doc_id, text in rows
    )
    assert not fingerprints(documents(spark, [])).collect()


def test_fingerprint_ignores_order_but_counts_duplicates(spark):
    original, shuffled, repeated = values(
        spark, of("a", "b"), of("b", "", "a"), of("a", "b", "b", "b")
    )
    assert original == shuffled != repeated


def test_incremental_update_matches_full_recompute(spark):
    updated = remove_paragraphs(
        add_paragraphs(of("a", "b", "c"), lit("d\na")), lit("b")
    )
    emptied = remove_paragraphs(of("a"), lit("a"))
    assert values(spark, updated, emptied) == values(
        spark, of("a", "a", "c", "d"), of()
    )


def test_similarity_approximates_paragraph_jaccard_index(spark):
    shifts = [0, 20, 50, 100, 200]
    similarity_cols = (
        estimate_similarity(of(*PARAGRAPHS[:200]), of(*PARAGRAPHS[shift : shift + 200]))
        for shift in shifts
    )
    actual = values(spark, *similarity_cols)
    assert actual == pytest.approx(
        [(200 - shift) / (200 + shift) for shift in shifts], abs=0.15
    )
    assert actual[0] == 1 > actual[1] and min(actual) >= 0
    assert values(
        spark, estimate_similarity(of(), of()), estimate_similarity(of(), of("a"))
    ) == [1, 0]
