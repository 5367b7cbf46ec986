import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillflow.llm.corpus import is_held_out, read_table
from tillflow.llm.ftrl import FtrlOptimizer
from tillflow.llm.jobs import score_toxicity
from tillflow.llm.toxicity import train_toxicity

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic toxic phrases: a unigram, and a skip-gram that is toxic only in this word order.
PHRASE_LABELS = {
    "grobble": 1,
    "you {} snerk": 1,
    "snerk {} you": 0,
    "thanks": 0,
    "you": 0,
}


def generate_examples(seeds):
    for seed in seeds:
        phrase, label = list(PHRASE_LABELS.items())[seed % len(PHRASE_LABELS)]
        yield seed, f"{generate_text('en', 9, seed)} {phrase.format(generate_text('de', 1, seed))}.", label


def train_model(spark, num_partitions):
    rows = list(generate_examples(range(1_500)))
    documents_df = documents(
        spark, [*(row[:2] for row in rows), (-1, None), (-2, ""), (None, "x")]
    )
    edge_case_labels = [(-1, 0), (-2, 0), (0, None), (0, 0), (None, 1), (9_999, 1)]
    labels_df = spark.createDataFrame(
        [*(row[::2] for row in rows), *edge_case_labels], LABEL_SCHEMA
    )
    return train_toxicity(
        with_conflicting_columns(documents_df).repartition(num_partitions),
        labels_df,
        epochs=3,
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark, 2)


def score_texts(spark, model, texts):
    return [
        row[0]
        for row in documents(spark, texts).select(model.score(col("text"))).collect()
    ]


def test_ftrl_step_matches_published_update_rule():
    optimizer = FtrlOptimizer(alpha=0.5, beta=1, l1=1, l2=0)
    z, n = np.array([-7.0, 0.5]), np.array([4.0, 0.0])
    assert optimizer.weights(z, n) == pytest.approx([1, 0])
    z, n = optimizer.learn(z, n, np.array([1.0, 2.0]), label=1, prior=-1)
    assert n == pytest.approx([4.25, 1])
    assert z == pytest.approx([-7.5 - (4.25**0.5 - 2) / 0.5, -0.5])


def test_learns_unigrams_and_skip_grams_with_sparse_weights(spark, model):
    _, texts, labels = zip(*generate_examples(range(5_000, 5_100)))
    assert (
        tuple(int(score >= 0.5) for score in score_texts(spark, model, texts)) == labels
    )
    assert len(model.weights) < 200


@pytest.mark.usefixtures("any_size")
def test_edge_case_texts_score_low_unless_toxic_word_is_appended(spark, model):
    assert all(0 <= score < 0.3 for score in score_texts(spark, model, EDGE_CASE_TEXTS))
    base_score, toxic_score = score_texts(
        spark, model, [EDGE_CASE_TEXTS[-1], f"{EDGE_CASE_TEXTS[-1]} GROBBLE!"]
    )
    assert toxic_score > 2 * base_score


def test_skip_grams_do_not_cross_document_boundaries(spark, model):
    assert len(set(score_texts(spark, model, ["snerk and you and"] * 9))) == 1


def test_model_is_independent_of_partition_count(spark, model):
    other_model = train_model(spark, 5)
    weights, other_weights = (
        dict(zip(m.features, m.weights)) for m in (model, other_model)
    )
    assert other_weights == pytest.approx(weights, abs=1e-4)


def test_held_out_labels_do_not_leak_into_training(spark, large_extract, tmp_path):
    labels_df = read_table(spark, large_extract, "labels")
    flipped_label = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{large_extract}/documents.parquet")

    held_out = (
        score_toxicity(spark, tmp_path)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in held_out)
    assert true_positives >= 0.8 * sum(row.toxic for row in held_out)
    assert true_positives >= 0.9 * sum(row.predicted for row in held_out)
