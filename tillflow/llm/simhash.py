"""Near-duplicate detection with SimHash (Charikar, 2002) and exact search in a Gray-order index.

Fingerprints are deduplicated first, so each is indexed once. The upper levels of the index are
distributed across the cluster: their nodes are masked bit patterns, chosen so that two close
fingerprints always share a node. Under each node, a task builds the lower levels in Gray order.
Tasks emit at most one edge per entry, regardless of the number of matching pairs.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_and,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    lit,
    shiftleft,
    shiftrightunsigned,
    when,
)
from xxhash import xxh64_intdigest

from tillflow.functions.binding import bind_once
from tillflow.llm.arrays import run_start_mask
from tillflow.llm.corpus import filter_kept_documents, text_or_empty
from tillflow.llm.gray_index import GrayIndex
from tillflow.operators.components import connected_components
from tillflow.operators.joins import skew_join
from tillflow.workspace import materialize

SEED = 42

_BITS = 64
_SLICE_BYTES = 2**18
_WHITESPACE = re.compile(rb"\s")
_NODE_KEYS = ["mask", "pattern"]


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of a text: the bits set in more than half of its shingle hashes.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. Every occurrence of a
    shingle counts. A text with too few words is one shingle, and one with no words hashes to zero.
    """
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    words: list[bytes] = []
    for chunk in _iter_word_chunks(text):
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk
        shingles = map(
            b" ".join, zip(*(words[shift:] for shift in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, _BITS).sum(0, np.int32)
        )
        num_shingles += len(hashes)
    if words and not num_shingles:
        return xxh64_intdigest(b" ".join(words), SEED)
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles).tobytes())


def simhash_fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a non-null text column as a bigint."""

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        hashes = np.fromiter(
            (simhash(text.as_py(), shingle_words) for text in texts), np.uint64
        )
        return pa.array(hashes.view(np.int64))

    return fingerprints(text.cast("binary"))


def gray_rank(code: Column) -> Column:
    """Return a 64-bit word's rank in the reflected Gray code, minus 2**63 to fit a bigint."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = bind_once(
            code, lambda bits, n=shift: bits.bitwiseXOR(shiftrightunsigned(bits, n))
        )
    return code.bitwiseXOR(lit(-(2**63)))


def near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (minimum connected id).

    Documents are connected, directly or transitively, if their fingerprints are within Hamming
    distance ``max_distance``. Null and blank texts have fingerprint zero and are matched as usual.
    """
    fingerprint = simhash_fingerprint(text_or_empty(), shingle_words).alias(
        "fingerprint"
    )
    fingerprints = materialize(documents.select("doc_id", fingerprint), "fingerprints")
    return find_hamming_components(fingerprints, max_distance)


def without_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the documents with the minimum id in each near-duplicate group, unchanged."""
    groups = near_duplicates(documents, shingle_words, max_distance)
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return filter_kept_documents(documents, groups.withColumn("kept", is_canonical))


def find_hamming_components(
    rows: DataFrame, max_distance: int = 3, max_node_size: int = 2**16
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``.

    Duplicate rows are preserved, and sharing an id does not connect two rows. A component with
    only null ids has a null ``component_id``. ``max_node_size`` limits how many fingerprints a
    task must hold in memory at once; it never changes the result.
    """
    if not 0 <= max_distance < _BITS or max_node_size < 2**max_distance:
        raise ValueError(
            "the distance must be 0 to 63, and a node must hold 2**distance entries"
        )
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    distinct = materialize(distinct, "distinct-fingerprints")
    edges = (
        _assign_upper_nodes(
            distinct.select("fingerprint"), max_distance + 1, max_node_size
        )
        .repartition(*_NODE_KEYS)
        .withColumn("rank", gray_rank(col("fingerprint")))
        .sortWithinPartitions(*_NODE_KEYS, "rank")
        .mapInArrow(
            partial(_find_spanning_edges, max_distance=max_distance),
            "one long, other long",
        )
    )
    components = connected_components(
        materialize(edges.distinct(), "links"), "one", "other"
    )
    members = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    members = materialize(members, "members")
    min_ids = members.groupBy("component").agg(F.min("least_id").alias("leader"))
    labeled = skew_join(
        members, materialize(min_ids, "leaders"), ["component"], ["fingerprint"]
    )
    component_ids = distinct.join(
        labeled.select("fingerprint", "leader"), "fingerprint", "left"
    ).select("fingerprint", coalesce("leader", "least_id").alias("component_id"))
    joined = skew_join(
        rows, component_ids, ["fingerprint"], ["doc_id"], lookup_rows=distinct.count()
    )
    return joined.select("doc_id", "fingerprint", "component_id")


def _assign_upper_nodes(
    fingerprints: DataFrame, num_blocks: int, max_node_size: int
) -> DataFrame:
    """Assign each fingerprint to index nodes (``mask``, ``pattern``) of bounded size.

    A node is split by dividing the bits in which its members vary into ``num_blocks`` blocks. Two
    members that differ in fewer bits than there are blocks agree on a whole block, so they share
    a child node. The root is always split; other nodes are split until they fit ``max_node_size``.
    """

    def assign_to_children(members: DataFrame, masks: Column) -> DataFrame:
        exploded = members.select("fingerprint", explode(masks).alias("mask"))
        return exploded.withColumn(
            "pattern", col("fingerprint").bitwiseAND(col("mask"))
        )

    entries = assign_to_children(
        fingerprints, _child_masks(lit(-1).cast("long"), num_blocks)
    )
    while True:
        varying = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        nodes = entries.groupBy(*_NODE_KEYS).agg(
            varying.alias("varying"), count("*").alias("size")
        )
        oversized_nodes = materialize(
            nodes.filter(col("size") > max_node_size), "crowded-nodes"
        )
        num_oversized = oversized_nodes.count()
        if not num_oversized:
            return entries
        joined = skew_join(
            entries, oversized_nodes, _NODE_KEYS, ["fingerprint"], "left", num_oversized
        )
        is_small = col("varying").isNull()
        masks = when(is_small, array("mask")).otherwise(
            _child_masks(col("varying"), num_blocks)
        )
        entries = materialize(
            assign_to_children(joined, masks).distinct(), "index-entries"
        )


def _child_masks(varying: Column, num_blocks: int) -> Column:
    """Return one mask per block of ``varying`` bits, covering that block and all constant bits."""
    bits = array(*(shiftleft(lit(1).cast("long"), bit) for bit in range(_BITS)))

    def build_mask(varying_bits: Column, block: int) -> Column:
        block_bits = F.filter(varying_bits, lambda _, i: i % num_blocks == block)
        return aggregate(
            block_bits, bitwise_not(varying), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return bind_once(
        F.filter(bits, lambda bit: varying.bitwiseAND(bit) != 0),
        lambda varying_bits: array(
            *(build_mask(varying_bits, block) for block in range(num_blocks))
        ),
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges linking fingerprints to their component's minimum within each upper node."""
    for entries, node_ids in _rebatch_by_node(batches):
        fingerprints = entries["fingerprint"].to_numpy()
        component = GrayIndex(fingerprints, node_ids).components(max_distance)
        minimums = fingerprints.copy()
        np.minimum.at(minimums, component, fingerprints)
        needs_edge = minimums[component] != fingerprints
        yield pa.record_batch(
            {"one": fingerprints[needs_edge], "other": minimums[component][needs_edge]}
        )


def _rebatch_by_node(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches to upper node boundaries and assign each entry a node id."""
    pending = []
    for batch in filter(len, batches):
        entries = pa.concat_batches([*pending, batch])
        node_ids = np.cumsum(
            run_start_mask(*(entries[name].to_numpy() for name in _NODE_KEYS))
        )
        last_node_start = int(np.searchsorted(node_ids, node_ids[-1]))
        yield entries[:last_node_start], node_ids[:last_node_start]
        pending = [entries[last_node_start:]]
    for entries in pending:
        yield entries, np.zeros(len(entries), np.int64)


def _iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Yield the lowercased words of a text in chunks of bounded length."""
    start = 0
    while start < len(text):
        separator = _WHITESPACE.search(text, start + _SLICE_BYTES)
        stop = separator.end() if separator else len(text)
        yield text[start:stop].lower().split()
        start = stop
