import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_doc_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.stated import assert_matches_sql
from tillflow.llm.exact_dedup import mark_exact_duplicates, remove_exact_duplicates
from tillflow.llm.jobs import find_exact_duplicates
from tillflow.llm.quotient_filter import CountingQuotientFilter
from tillflow.llm.sql import EXACT_DUPLICATES

FINGERPRINTS = st.lists(
    st.integers(0, 40) | st.integers(0, 2**60 - 1), min_size=1, max_size=60
)


@given(st.lists(FINGERPRINTS, min_size=1, max_size=5))
def test_quotient_filters_of_any_size_merge_losslessly(partitions):
    filters = [
        CountingQuotientFilter.of(np.sort(part), np.ones(len(part), int))
        for part in partitions
    ]
    fingerprints, counts = CountingQuotientFilter.merged(filters).items()
    expected = Counter(fingerprint for part in partitions for fingerprint in part)
    assert list(zip(fingerprints, counts)) == sorted(expected.items())


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("fingerprint_bits", [3, 48])
def test_duplicate_groups_are_exact_despite_fingerprint_collisions(
    spark, fingerprint_bits
):
    whitespace_variants = [
        "a b",
        "a \t\n b",
        "a\x0bb",
        " a b",
        "a b ",
        "A b",
        "a\u00a0b",
        " ",
        "\n\n",
    ]
    texts = (
        EDGE_CASE_TEXTS * 2
        + whitespace_variants
        + ["hot"] * 100
        + [generate_text("en", 5, seed) for seed in range(60)]
    )
    rows = [
        *enumerate(texts),
        (3, "one"),
        (3, "other"),
        (None, "hot"),
        (None, "nameless"),
    ]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        keep_id = min(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update(
            (member_id, keep_id, len(ids), member_id == keep_id, digest)
            for member_id in ids
        )

    result_df = mark_exact_duplicates(
        with_conflicting_columns(documents(spark, rows)), fingerprint_bits
    )
    assert Counter(map(tuple, result_df.collect())) == expected


@pytest.mark.usefixtures("any_size")
def test_keeps_one_unmodified_row_per_text(spark):
    texts = [
        (5, "a  b"),
        (2, "a b"),
        (2, "a b"),
        (7, None),
        (8, ""),
        (9, "x"),
        (9, "y"),
    ]
    docs_df = with_conflicting_columns(documents(spark, [*texts, (None, "nameless")]))
    deduplicated_df = remove_exact_duplicates(docs_df)
    assert collect_doc_ids(deduplicated_df) == [2, 7, 9, 9, None]
    assert (
        deduplicated_df.columns == docs_df.columns
        and not deduplicated_df.exceptAll(docs_df).count()
    )


def test_job_matches_reference_sql(spark, sample_extract):
    result_df = find_exact_duplicates(spark, sample_extract)
    assert_matches_sql(result_df, EXACT_DUPLICATES, sample_extract, ["documents"])
