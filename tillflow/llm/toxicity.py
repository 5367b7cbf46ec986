"""A toxicity classifier: sparse logistic regression over hashed unigrams, bigrams and skip-grams.

Training uses iterative parameter mixing (McDonald et al., 2010): in each epoch, every shard starts
from the shared optimizer state and Spark averages the results. L1 regularization leaves a few
hundred nonzero weights, which are shipped in the UDF closure, so scoring needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    shiftleft,
    substring,
    transform,
    xxhash64,
)

from tillflow.llm.arrays import split_balanced_slices, run_start_mask
from tillflow.llm.ftrl import FtrlOptimizer, sigmoid
from tillflow.session import cached

# Words, stems and pairs are hashed into separate feature index ranges. The bias comes last.
_HASH_BITS = 21
_WORD, _STEM, _PAIR = range(3)
_BIAS_INDEX = 3 << _HASH_BITS
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# The stem (word prefix) is a down-weighted feature that shares signal across inflected forms.
_STEM_LENGTH = 4
_STEM_VALUE = 0.5
# Pairs are bigrams, plus skip-grams that skip one or two words.
_PAIR_DISTANCES = (1, 2, 3)
# A document has three times as many pairs as words; down-weight pairs so they do not dominate.
_PAIR_VALUE = 0.3
# Scale down the features of longer documents slightly so that noise does not accumulate.
_MAX_UNSCALED_WORDS = 200
# Prior log odds: most documents are not toxic.
_PRIOR = -2.0
# Features whose sum of squared gradients is below this threshold are pruned between epochs.
_MIN_EVIDENCE = 0.01
_WORDS_PER_BATCH = 2**18


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model, stored as feature indices and their nonzero weights."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that a document is toxic. Null or empty text gets the base rate."""

        @arrow_udf("double")
        def toxicity(docs: pa.Array) -> pa.Array:
            weights = np.zeros(_BIAS_INDEX + 1, np.float32)
            weights[self.features] = self.weights
            margins = np.full(len(docs), _PRIOR + weights[_BIAS_INDEX], float)
            is_nonzero = weights != 0
            lengths = docs.value_lengths().to_numpy()
            for chunk in split_balanced_slices(lengths, _WORDS_PER_BATCH):
                rows, features = _extract_features(
                    docs[chunk].flatten().to_numpy(), lengths[chunk]
                )
                mask = is_nonzero[features]
                rows, features, values = _deduplicate_features(
                    rows[mask], features[mask], lengths[chunk]
                )
                np.add.at(margins, chunk.start + rows, weights[features] * values)
            return pa.array(sigmoid(margins))

        return toxicity(_word_hashes(text))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    epochs: int = 5,
    shards: int = 4,
    rule: FtrlOptimizer = FtrlOptimizer(),
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    At most ``max_examples`` labels are sampled, by a hash of the ID. Null labels are ignored,
    and a document with several labels is toxic if any is positive. The result does not depend on
    input partitioning. With no training examples, every document scores about 0.12.
    """
    sample_hash = xxhash64("doc_id")
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .dropna()
        .orderBy(sample_hash, "doc_id")
        .limit(max_examples)
    )
    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            sample_hash.alias("draw"), "toxic", _word_hashes(col("text")).alias("words")
        )
        .repartitionById(shards, pmod("draw", lit(shards)).cast("int"))
        .sortWithinPartitions("draw", "words")
    )
    state = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0))
    with cached(examples):
        for _ in range(epochs):
            train_epoch = partial(_train_shard, start=state, rule=rule)
            averaged = (
                examples.mapInArrow(train_epoch, "feature long, z float, n float")
                .groupBy("feature")
                .agg(
                    *(
                        (F.sum(name) / shards).cast("float").alias(name)
                        for name in ("z", "n")
                    )
                )
                .filter(col("n") >= _MIN_EVIDENCE)
            )
            state = tuple(column.to_numpy() for column in averaged.toArrow().columns)
    features, z, n = state
    weights = rule.weights(z, n)
    return ToxicityModel(features[weights != 0], weights[weights != 0])


def _train_shard(
    batches: Iterator[pa.RecordBatch],
    start: tuple[np.ndarray, ...],
    rule: FtrlOptimizer,
) -> Iterator[pa.RecordBatch]:
    z, n = np.zeros((2, _BIAS_INDEX + 1), np.float32)
    initial_features, initial_z, initial_n = start
    z[initial_features], n[initial_features] = initial_z, initial_n
    for batch in batches:
        for words, label in zip(batch["words"], batch["toxic"].to_pylist()):
            length = np.array([len(words)])
            _, features, values = _deduplicate_features(
                *_extract_features(words.values.to_numpy(), length), length
            )
            active = np.append(features, _BIAS_INDEX)
            values = np.append(values, 1.0)
            z[active], n[active] = rule.learn(
                z[active], n[active], values, label, _PRIOR
            )
    retained = np.flatnonzero(n >= _MIN_EVIDENCE)
    yield pa.record_batch({"feature": retained, "z": z[retained], "n": n[retained]})


def _word_hashes(text: Column) -> Column:
    """Encode each word as a long: the word hash in the high 32 bits, the stem hash in the low 32."""

    def hash_word(word: Column) -> Column:
        stem_hash = crc32(substring(word, 1, _STEM_LENGTH))
        return shiftleft(F.hash(word).cast("long"), 32) + stem_hash

    lowercased = lower(coalesce(text, lit("")))
    return transform(
        regexp_extract_all(lowercased, lit(r"[\p{L}\p{M}\p{N}]+"), 0), hash_word
    )


def _extract_features(
    hashes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and feature index of each word, stem and pair in the flattened documents."""

    def to_feature_index(feature_type: int, mixed_hashes: np.ndarray) -> np.ndarray:
        return (feature_type << _HASH_BITS) + (mixed_hashes >> (64 - _HASH_BITS))

    row_ids = np.repeat(np.arange(len(lengths)), lengths)
    words, stems = (
        half * _GOLDEN_RATIO for half in np.divmod(hashes.view(np.uint64), 2**32)
    )
    rows = [row_ids, row_ids]
    features = [to_feature_index(_WORD, words), to_feature_index(_STEM, stems)]
    for distance in _PAIR_DISTANCES:
        is_same_doc = row_ids[:-distance] == row_ids[distance:]
        left_hashes = (words[:-distance] + distance) * _GOLDEN_RATIO
        pairs = (left_hashes ^ words[distance:]) * _GOLDEN_RATIO
        rows.append(row_ids[distance:][is_same_doc])
        features.append(to_feature_index(_PAIR, pairs[is_same_doc]))
    return np.concatenate(rows), np.concatenate(features).view(np.int64)


def _deduplicate_features(
    rows: np.ndarray, features: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each document's distinct features and their values. Term frequency is ignored."""
    sorted_keys = np.sort(rows * _BIAS_INDEX + features)
    rows, features = np.divmod(sorted_keys[run_start_mask(sorted_keys)], _BIAS_INDEX)
    scale = (_MAX_UNSCALED_WORDS / np.maximum(lengths, _MAX_UNSCALED_WORDS)) ** 0.25
    values = np.array([1.0, _STEM_VALUE, _PAIR_VALUE])[features >> _HASH_BITS]
    return rows, features, values * scale[rows]
