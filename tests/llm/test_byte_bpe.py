import hashlib
import random

import pytest
import tiktoken
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import get_physical_plan
from tillflow.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from tillflow.llm.corpus import read_table, get_tokenizer_path
from tillflow.llm.jobs import BYTE_VOCABULARY, encode_and_decode

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_file(get_tokenizer_path(BYTE_VOCABULARY))


def build_tiktoken_encoding(vocabulary):
    return tiktoken.Encoding(
        "own",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def assert_matches_tiktoken(spark, vocabulary, texts, sampled):
    encoded_df = vocabulary.encode(
        with_conflicting_columns(documents(spark, texts)), sampled
    )
    rows = sorted(encoded_df.withColumn("decoded", vocabulary.decode("ids")).collect())
    reference_encoding = build_tiktoken_encoding(vocabulary)
    for row, text in zip(rows, texts, strict=True):
        assert row.ids == reference_encoding.encode_ordinary(text or ""), repr(text)[
            :80
        ]
        assert row.decoded == (text or "").encode()


@pytest.mark.usefixtures("any_size")
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("ab e'stl\n\t9.é€🙂ж\u00a0", k=80)) for _ in range(150)
    ]
    long_words = [
        generate_text("en", 9_000, 1).replace(" ", "")[:size]
        for size in (253, 254, 255, 30_000)
    ]
    recent_unicode_text = "a\U00031350's \x1c\x1c a \x85\x85a"
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *long_words,
        recent_unicode_text,
        "<|endoftext|>",
    ]
    assert_matches_tiktoken(spark, vocabulary, texts, sampled=40)


@pytest.mark.parametrize("sampled", [0, 1_000])
def test_merges_match_tiktoken_for_ties_and_unordered_ranks(spark, sampled):
    rng = random.Random(2)
    tokens = {"".join(rng.choices("ab", k=rng.randint(2, 6))): 0 for _ in range(50)}
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    sizes = [*range(1, 30)] * 6 + [200, 300, 900]
    texts = ["".join(rng.choices("aab", k=size)) for size in sizes]
    assert_matches_tiktoken(spark, ByteBpe(ranks), texts, sampled)


def test_encodes_every_row_without_shuffle(spark):
    encoded_df = ByteBpe(BYTE_RANKS).encode(
        documents(spark, [(1, "a"), (1, "a"), (None, "b")])
    )
    assert [tuple(row) for row in encoded_df.collect()] == [
        (1, [97]),
        (1, [97]),
        (None, [98]),
    ]
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_decode_preserves_partial_utf8_and_skips_unknown_ids(spark):
    decoded = (
        spark.range(1)
        .select(ByteBpe(BYTE_RANKS).decode(lit([0xF0, 999, -1, 0x9F])))
        .head()[0]
    )
    assert decoded == b"\xf0\x9f"


def test_job_checksums_match_tiktoken(spark, data_dir, vocabulary):
    sf_dir = data_dir / "sf0.001"
    reference_encoding = build_tiktoken_encoding(vocabulary)
    expected = []
    for row in read_table(spark, sf_dir, "documents").collect():
        ids = reference_encoding.encode_ordinary(row.text)
        hash_inputs = (",".join(map(str, ids)), row.text)
        checksums = (hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs)
        expected.append((row.doc_id, len(ids), *checksums))
    assert sorted(map(tuple, encode_and_decode(spark, sf_dir).collect())) == sorted(
        expected
    )
