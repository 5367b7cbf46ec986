"""Language identification: predict the language whose PPM model compresses the text best."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, map_from_arrays, pmod, xxhash64

from tillflow.functions.binding import bind_once
from tillflow.llm.ppm import MAX_ORDER, ContextTree, iter_ngram_windows

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_LETTER_PATTERN = r"\p{L}"
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


@dataclass(frozen=True)
class LanguageModel:
    """Language identifier with one context tree per language. Scoring never updates the trees."""

    trees: Mapping[str, ContextTree]
    order: int

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``bits_per_byte`` for each full text.

        The score is the predicted language's posterior probability under a uniform prior. Ties go
        to the language that sorts first. The result is (``und``, 0, null) if the text is null or
        has no letters, or if the model has no languages.
        """

        @arrow_udf(_PREDICTION_SCHEMA)
        def guess_language(texts: pa.Array) -> pa.Array:
            return self._guess(texts)

        return guess_language(text)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the exact code length in bits of each text (rows) for each language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for window in iter_ngram_windows(texts, self.order):
            for lang_index, tree in enumerate(self.trees.values()):
                costs = tree.code_lengths(window.distinct) * window.is_text
                bits[window.texts, lang_index] += np.add.reduceat(
                    costs[window.codes], window.starts
                )
        return bits

    def _guess(self, texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        bits_per_byte = np.full(len(texts), np.nan)
        if self.trees:
            has_letters = np.asarray(pc.match_substring_regex(texts, _LETTER_PATTERN))
            bits = self.code_lengths(texts)[has_letters]
            min_bits = bits.min(axis=1)
            languages[has_letters] = np.array(list(self.trees), object)[
                bits.argmin(axis=1)
            ]
            scores[has_letters] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            bits_per_byte[has_letters] = (
                min_bits / np.asarray(pc.binary_length(texts))[has_letters]
            )
        return pa.StructArray.from_arrays(
            [
                pa.array(languages, pa.string()),
                scores,
                pa.array(bits_per_byte, mask=np.isnan(bits_per_byte)),
            ],
            ["lang_pred", "score", "bits_per_byte"],
        )


def train_language_model(
    documents: DataFrame, order: int = 4, max_documents: int = 20_000
) -> LanguageModel:
    """Train on documents that have a ``lang`` and text, using contexts of up to ``order`` bytes.

    Languages with more than ``max_documents`` documents are downsampled by id hash to about that
    many full texts. The model keeps every n-gram in the sample, so its size grows with the number
    of distinct n-grams. Duplicate rows are each counted.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 0 and {MAX_ORDER}")
    labelled = documents.filter(col("lang").isNotNull())
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"the documents are labelled with more than {MAX_LANGUAGES} languages"
        )
    if not doc_counts:
        return LanguageModel({}, order)

    doc_count = map_from_arrays(lit(list(doc_counts)), lit(list(doc_counts.values())))[
        col("lang")
    ]
    sample = labelled.filter(pmod(xxhash64("doc_id"), doc_count) < max_documents)
    ngram_counts = (
        sample.select("lang", "text")
        .mapInArrow(
            partial(_count_ngrams, order=order), "lang string, gram long, count long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    trees = {}
    for language in sorted(ngram_counts["lang"].unique().to_pylist()):
        lang_ngrams = ngram_counts.filter(pc.equal(ngram_counts["lang"], language))
        trees[language] = ContextTree(
            lang_ngrams["gram"].to_numpy(), lang_ngrams["count"].to_numpy(), order
        )
    return LanguageModel(trees, order)


def filter_known_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the documents confidently identified as one of the model's languages, unchanged.

    Drops texts that have no letters, fit several languages about equally well, or do not compress
    even under the best model, such as those in a script not seen in training.
    If the model has no languages, only texts without letters are dropped.
    """
    if not model.trees:
        return documents.filter(col("text").rlike(_LETTER_PATTERN))

    def meets_thresholds(prediction: Column) -> Column:
        return (prediction["score"] >= min_score) & (
            prediction["bits_per_byte"] <= max_bits_per_byte
        )

    return documents.filter(bind_once(model.identify("text"), meets_thresholds))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for window in iter_ngram_windows(texts, order):
                ngrams = window.distinct[window.is_text]
                counts = np.bincount(window.codes)[window.is_text]
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )
