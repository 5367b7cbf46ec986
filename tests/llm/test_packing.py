import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import get_physical_plan
from tillflow.llm import tokenizing
from tillflow.llm.corpus import read_table, get_tokenizer_path
from tillflow.llm.differencing import balanced_partition, fill_windows
from tillflow.llm.jobs import WORD_VOCABULARY, pack_documents
from tillflow.llm.packing import Packer


@pytest.fixture(scope="module")
def vocabulary():
    return get_tokenizer_path(WORD_VOCABULARY)


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return Tokenizer.from_file(vocabulary)


@pytest.fixture(scope="module")
def word_encoder(tokenizer):
    return tokenizing.WordEncoder(tokenizer.to_str())


def encode_with_eos(tokenizer, text):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def covered(chunks, key_col, offset_col):
    """Return the token count per document or sequence, asserting its chunks are contiguous."""
    spans_by_key = defaultdict(list)
    for chunk in chunks:
        spans_by_key[chunk[key_col]].append((chunk[offset_col], chunk.length))
    totals = {}
    for key, spans in spans_by_key.items():
        starts, lengths = zip(*sorted(spans))
        *expected, totals[key] = accumulate(lengths, initial=0)
        assert list(starts) == expected and min(lengths) > 0
    return totals


def test_differencing_returns_expected_partition_sums():
    assert [total for total, _ in balanced_partition([8, 7, 6, 5, 4], 2)] == [14, 16]
    assert [total for total, _ in balanced_partition([8, 7, 6, 5, 4], 3)] == [8, 11, 11]


def test_window_count_increases_until_all_items_fit():
    assert len(fill_windows([8, 7, 6, 5, 4], 16, 9)) == 2
    assert len(fill_windows([8, 7, 6, 5, 4], 15, 9)) == 3


@given(st.lists(st.integers(1, 50), max_size=80))
def test_each_item_is_assigned_to_one_window_within_capacity(sizes):
    windows = fill_windows(sizes, 50, len(sizes))
    assert sorted(item for window in windows for item in window) == list(
        range(len(sizes))
    )
    assert all(sum(sizes[item] for item in window) <= 50 for window in windows)


@settings(deadline=None)
@given(
    st.lists(st.text() | st.text("aZ's.,<|> \n\u0301\u0338Σİ9"), min_size=1, max_size=5)
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, word_encoder, texts):
    texts = [*texts, "so<|endoftext|>On <|ENDOFTEXT|>."]
    ids, offsets = word_encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("by_words", [False, True])
def test_edge_case_documents_round_trip_through_packing(
    spark, vocabulary, tokenizer, by_words
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(generate_text("de", size, size) for size in range(40)),
    ]
    packer = Packer(capacity=64)
    chunks_df = packer.pack(
        with_conflicting_columns(documents(spark, texts)), vocabulary, by_words
    )
    chunks = sorted(chunks_df.collect())
    sequences = {
        row.sequence_id: row for row in packer.sequences(chunks_df, pad_id=7).collect()
    }

    for sequence_id, num_tokens in covered(chunks, "sequence_id", "offset").items():
        assert num_tokens == sum(sequences[sequence_id].piece_lengths) <= 64
        assert np.frombuffer(sequences[sequence_id].ids, "<u4")[
            num_tokens:
        ].tolist() == [7] * (64 - num_tokens)
    restored = defaultdict(bytes)
    for chunk in chunks:
        start = 4 * chunk.offset
        end = 4 * (chunk.offset + chunk.length)
        restored[chunk.doc_id] += sequences[chunk.sequence_id].ids[start:end]
    assert list(restored.values()) == [
        encode_with_eos(tokenizer, text).tobytes() for text in texts
    ]


def test_building_sequences_does_not_recompute_packing(spark, vocabulary):
    chunks_df = Packer().pack(documents(spark, ["a"]).repartition(2), vocabulary)
    assert "MapInArrow" in get_physical_plan(chunks_df)
    assert "MapInArrow" not in get_physical_plan(Packer().sequences(chunks_df))


def test_packs_rows_with_duplicate_or_null_ids(spark, vocabulary):
    docs_df = documents(spark, [(1, "a a"), (1, "a a"), (None, "a")])
    assert (
        sum(chunk.length for chunk in Packer().pack(docs_df, vocabulary).collect()) == 8
    )


def test_documents_just_over_half_capacity_pack_with_little_padding(spark, vocabulary):
    chunks = Packer(64).pack(documents(spark, ["a " * 32] * 600), vocabulary).collect()
    token_counts = covered(chunks, "sequence_id", "offset").values()
    assert max(token_counts) <= 64 and sum(token_counts) == 600 * 33 >= 0.96 * 64 * len(
        token_counts
    )


def test_job_packs_every_token_once_with_little_padding(
    spark, sample_extract, tokenizer
):
    input_rows = read_table(spark, sample_extract, "documents").collect()
    tokens_by_doc = {
        row.doc_id: encode_with_eos(tokenizer, row.text) for row in input_rows
    }
    chunks = pack_documents(spark, sample_extract).collect()

    assert covered(chunks, "doc_id", "start") == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    for chunk in chunks:
        token_ids = tokens_by_doc[chunk.doc_id]
        assert chunk.doc_tokens == len(token_ids)
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
    token_counts = covered(chunks, "sequence_id", "offset").values()
    assert max(token_counts) <= 2048 and sum(token_counts) >= 0.97 * 2048 * len(
        token_counts
    )
