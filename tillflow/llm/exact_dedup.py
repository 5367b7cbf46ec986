"""Exact deduplication: find candidates by fingerprint, then verify them by comparing their text.

Each partition counts its fingerprints in quotient filters, one per shard of the fingerprint space.
Only the filters are shuffled and merged, so a partition's duplicates collapse into one counter.
A document whose fingerprint occurs once is unique. The others are compared byte for byte.
"""

from collections.abc import Iterator
from dataclasses import asdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    lit,
    regexp_replace,
    sha2,
    shiftright,
    substring,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.llm.arrays import run_start_mask
from tillflow.llm.corpus import filter_kept_documents, text_or_empty
from tillflow.llm.quotient_filter import FILTER_SCHEMA, CountingQuotientFilter
from tillflow.operators.joins import broadcast_if_small, skew_join
from tillflow.session import shuffle_partitions
from tillflow.workspace import materialize

MAX_FINGERPRINT_BITS = 60

_FINGERPRINTS_PER_SHARD = 2_000_000


def normalized_text() -> Column:
    """Collapse each run of ASCII whitespace in the text to one space. Null is treated as empty."""
    return regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def mark_exact_duplicates(
    documents: DataFrame, fingerprint_bits: int = 48
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Documents are grouped by normalized text, and the smallest id in each group is kept. Duplicate
    input rows are each counted and reported. A null id is kept only if its group has no other id.
    Lowering ``fingerprint_bits`` shrinks the filters but produces more false positives to verify;
    it never changes the result.
    """
    if not 1 <= fingerprint_bits <= MAX_FINGERPRINT_BITS:
        raise ValueError(f"fingerprints have between 1 and {MAX_FINGERPRINT_BITS} bits")
    digests = documents.select(
        "doc_id", sha2(normalized_text(), 256).alias("text_sha256")
    )
    leading_bits = conv(substring("text_sha256", 1, MAX_FINGERPRINT_BITS // 4), 16, 10)
    fingerprint = shiftright(
        leading_bits.cast("long"), MAX_FINGERPRINT_BITS - fingerprint_bits
    )
    digests = materialize(digests, "digests").withColumn("fingerprint", fingerprint)

    duplicate_fingerprints = materialize(
        find_duplicate_fingerprints(digests), "repeated"
    )
    candidates = skew_join(
        digests, duplicate_fingerprints, ["fingerprint"], ["doc_id"]
    ).select("doc_id")
    groups = materialize(
        _verify_duplicate_candidates(documents, materialize(candidates, "suspects")),
        "groups",
    )

    keep_id = coalesce("keep_id", "doc_id")
    return skew_join(digests, groups, ["text_sha256"], ["doc_id"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_sha256",
    )


def remove_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate by normalized text, keeping the document with the smallest id unchanged."""
    return filter_kept_documents(documents, mark_exact_duplicates(documents))


def find_duplicate_fingerprints(df: DataFrame) -> DataFrame:
    """Return each ``fingerprint`` that occurs more than once. Values must be non-negative."""
    num_shards = max(
        shuffle_partitions(df.sparkSession), df.count() // _FINGERPRINTS_PER_SHARD
    )
    schema = StructType.fromDDL(f"shard long, {FILTER_SCHEMA}")

    def merge_shard(filters: pa.Table) -> pa.Table:
        partial_filters = (
            CountingQuotientFilter(**row)
            for row in filters.drop_columns("shard").to_pylist()
        )
        local_keys, counts = CountingQuotientFilter.merged(partial_filters).items()
        shard = filters["shard"][0].as_py()
        return pa.table({"fingerprint": local_keys[counts > 1] * num_shards + shard})

    build_filters = partial(
        _build_filters, shards=num_shards, schema=to_arrow_schema(schema)
    )
    filters = df.select("fingerprint").mapInArrow(build_filters, schema)
    return filters.groupBy("shard").applyInArrow(merge_shard, "fingerprint long")


def _build_filters(
    batches: Iterator[pa.RecordBatch], shards: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Build one quotient filter for each shard that has fingerprints in this partition."""
    fingerprints = [
        batch["fingerprint"].to_numpy() for batch in batches if batch.num_rows
    ]
    if not fingerprints:
        return
    fingerprints, counts = np.unique(np.concatenate(fingerprints), return_counts=True)
    local_keys, shard_ids = np.divmod(fingerprints, shards)
    shard_order = np.argsort(shard_ids, kind="stable")
    filters = [
        asdict(CountingQuotientFilter.of(local_keys[indices], counts[indices]))
        | {"shard": shard_ids[indices[0]]}
        for indices in np.split(
            shard_order, np.flatnonzero(run_start_mask(shard_ids[shard_order]))[1:]
        )
    ]
    yield pa.RecordBatch.from_pylist(filters, schema)


def _verify_duplicate_candidates(
    documents: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Group candidates by normalized text. Partial aggregation shuffles one copy per partition."""
    candidates = broadcast_if_small(candidates)
    return (
        documents.join(
            candidates,
            documents["doc_id"].eqNullSafe(candidates["doc_id"]),
            "left_semi",
        )
        .select("doc_id", normalized_text().alias("normalized"))
        .groupBy("normalized")
        .agg(F.min("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .where(col("group_size") > 1)
        .select(sha2("normalized", 256).alias("text_sha256"), "keep_id", "group_size")
    )
