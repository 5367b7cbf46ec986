import math
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    collect_doc_ids,
    generate_text,
    with_conflicting_columns,
)
from tillflow.llm import ppm
from tillflow.llm.corpus import is_held_out, read_table
from tillflow.llm.jobs import identify_languages
from tillflow.llm.language import filter_known_languages, train_language_model

TRAINING_ROWS = [
    (i, generate_text(lang, 60, i), lang) for i, lang in enumerate(list(SYLLABLES) * 8)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "en"), (90, "", "de"), (91, "never labelled", None)]
    return train_language_model(
        with_conflicting_columns(documents(spark, TRAINING_ROWS + invalid_rows)),
        order=3,
    )


def reference_code_length(training_texts, text, order):
    """Compute the PPM code length in bits, byte by byte, using escape method C with exclusion."""

    def iter_contexts(input_text):
        data = b"\xff" * order + input_text.encode()
        for i in range(order, len(data)):
            yield [data[i - depth : i] for depth in range(order, -1, -1)], data[i]

    context_counts = defaultdict(Counter)
    for suffixes, byte in (
        step for sample in training_texts for step in iter_contexts(sample)
    ):
        for context in suffixes:
            context_counts[context][byte] += 1
    bits = 0
    for suffixes, byte in iter_contexts(text):
        excluded = set()
        for context in suffixes:
            candidates = {
                symbol: count
                for symbol, count in context_counts[context].items()
                if symbol not in excluded
            }
            if candidates:
                total = sum(candidates.values()) + len(candidates)
                bits -= math.log2(candidates.get(byte, len(candidates)) / total)
            if byte in candidates:
                break
            excluded |= candidates.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("window", [13, 2**21])
def test_code_lengths_match_reference_ppm(model, monkeypatch, window):
    monkeypatch.setattr(ppm, "_WINDOW_BYTES", window)
    texts = [
        generate_text("de", 30, 100),
        *(text or "" for text in EDGE_CASE_TEXTS[:-2]),
    ]
    expected = [
        [
            reference_code_length(
                [sample for _, sample, lang in TRAINING_ROWS if lang == model_lang],
                text,
                3,
            )
            for model_lang in model.trees
        ]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("context", [b"sch", b"\xff\xff\xff", b"qqe", b"\x01\x02\x03"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = int.from_bytes(context) * 256 + np.arange(256)
    assert np.exp2(-model.trees["de"].code_lengths(ngrams)).sum() == pytest.approx(1)


@pytest.mark.usefixtures("any_size")
def test_identify_handles_edge_case_texts(spark, model):
    predictions_df = documents(spark, EDGE_CASE_TEXTS).select(
        "text", model.identify("text").alias("guess")
    )
    for text, prediction in predictions_df.collect():
        if any(map(str.isalpha, text or "")):
            assert prediction.lang_pred in SYLLABLES and 1 / 3 <= prediction.score <= 1
        else:
            assert tuple(prediction) == ("und", 0.0, None)


def test_long_text_is_scored_without_truncation(spark, model):
    text = f"{generate_text('en', 3_000, 1)} {generate_text('fr', 30_000, 2)}"
    assert (
        documents(spark, [text]).select(model.identify("text")["lang_pred"]).head()[0]
        == "fr"
    )


def test_tie_resolves_to_first_language_and_is_filtered_out(spark):
    docs_df = documents(spark, [(1, "same words", "zz"), (2, "same words", "aa")])
    tied_model = train_language_model(docs_df)
    assert {
        row[0][:2] for row in docs_df.select(tied_model.identify("text")).collect()
    } == {("aa", 0.5)}
    assert not filter_known_languages(docs_df, tied_model).count()


def test_filter_preserves_valid_rows_and_drops_unidentifiable_text(spark, model):
    valid_rows = [
        (1, generate_text("en", 20, 50)),
        (1, generate_text("en", 20, 50)),
        (None, generate_text("fr", 20, 51), None),
    ]
    unidentifiable_rows = [
        (2, None),
        (3, ""),
        (4, "1234 !!"),
        (5, "日本語のテキストです"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, valid_rows + unidentifiable_rows)
    )
    filtered_df = filter_known_languages(docs_df, model)
    assert collect_doc_ids(filtered_df) == [1, 1, None]
    assert (
        filtered_df.schema == docs_df.schema
        and not filtered_df.exceptAll(docs_df).count()
    )


def test_untrained_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs_df = documents(spark, ["some words", "123", None], lang=None)
    untrained_model = train_language_model(docs_df)
    assert (
        docs_df.select(untrained_model.identify("text")["lang_pred"]).head()[0] == "und"
    )
    assert collect_doc_ids(filter_known_languages(docs_df, untrained_model)) == [0]


def test_capped_training_sample_covers_every_language(spark):
    sampled_model = train_language_model(
        documents(spark, TRAINING_ROWS), max_documents=4
    )
    texts = pa.array([generate_text(lang, 50, 77) for lang in sampled_model.trees])
    assert sampled_model.code_lengths(texts).argmin(axis=1).tolist() == [0, 1, 2]


def test_counts_are_preserved_with_millions_of_distinct_ngrams(spark):
    # Synthetic random text in which nearly every n-gram is distinct.
    random_text = "".join(random.Random(1).choices(string.printable, k=2_200_000))
    full_model = train_language_model(
        documents(spark, [*TRAINING_ROWS, (99, random_text, "zz")])
    )
    german_texts = [text for _, text, lang in TRAINING_ROWS if lang == "de"]
    bits = dict(
        zip(
            full_model.trees,
            full_model.code_lengths(pa.array([german_texts[0], random_text])).T,
        )
    )
    assert bits["de"][0] == pytest.approx(
        reference_code_length(german_texts, german_texts[0], 4)
    )
    # A context's only observed next byte costs one bit, or several if its count was dropped.
    assert bits["zz"][1] < 1.1 * len(random_text)


def test_held_out_documents_are_identified_without_label_leakage(
    spark, sample_extract, tmp_path
):
    docs_df = read_table(spark, sample_extract, "documents")
    corrupted_lang = when(is_held_out(), "xx").otherwise(col("lang"))
    docs_df.withColumn("lang", corrupted_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    held_out = (
        identify_languages(spark, tmp_path)
        .filter("held_out")
        .join(docs_df, "doc_id")
        .collect()
    )
    assert len(held_out) > 200
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.98 * len(held_out)
