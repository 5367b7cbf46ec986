"""Byte-level BPE tokenization implemented with Spark higher-order functions.

The merge ranks are embedded in the query plan as a literal. Merging is expensive, so it runs only
on distinct words: first on the common words of a sample, whose token ids are broadcast, and then
on the remaining distinct words in each block of documents. An Arrow step pre-tokenizes the texts
and builds the blocks, so documents are never shuffled.
"""

import base64
import heapq
import json
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    crc32,
    explode,
    flatten,
    from_json,
    get,
    inline,
    lit,
    map_from_entries,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from tillflow.functions.binding import bind_once
from tillflow.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    split_balanced_slices,
    find_positions,
)
from tillflow.llm.corpus import text_or_empty

# Pre-tokenizer of the public 50k vocabularies: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*b"\t\n\v\f\r ", 0xC2, 0xE1, 0xE2, 0xE3]

# Each piece of a word is packed into one integer: the rank of its merge with the next piece in the
# high bits and its start position in the low bits. The minimum is the leftmost lowest-rank merge.
_MAX_POSITIONS = 256
_NO_MERGE_RANK = 2**22
_MAX_FOLD_WORD_LENGTH = _MAX_POSITIONS - 2

# Number of hash buckets in the rank map.
_NUM_BUCKETS = 2**16

# Common words are encoded in chunks. These three limits bound the size of their broadcast.
_COMMON_CHUNKS = 64
_COMMON_WORDS_PER_CHUNK = 18_000
_MAX_COMMON_WORD_LENGTH = 24

_BLOCK_BYTES = 2**22
_WORD_SCHEMA = pa.schema({"bytes": pa.binary(), "ids": pa.list_(pa.int32())})
# Each entry in `stretches` holds precomputed token ids, then an index into `new_words` or null.
_BLOCK_SCHEMA = (
    "documents array<struct<doc_id: long, stretches: array<struct<ids: array<int>, word: int>>>>, "
    "new_words array<binary>"
)


@dataclass(frozen=True)
class ByteBpe:
    """Byte-level BPE tokenizer in which a token's rank is both its id and its merge priority."""

    ranks: Mapping[bytes, int]

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("every single byte needs a rank")
        if max(self.ranks.values()) >= _NO_MERGE_RANK:
            raise ValueError(f"ranks must be below {_NO_MERGE_RANK}")

    @classmethod
    def from_file(cls, path: str) -> "ByteBpe":
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, documents: DataFrame, sample_size: int = 64_000) -> DataFrame:
        """Return each row's ``doc_id`` and token ``ids``, without truncation or special tokens.

        Null or empty text produces no ids. Rows with a null or duplicate id are encoded as usual.
        Common words are taken from about ``sample_size`` documents, which only affects performance.
        """
        fraction = min(sample_size / max(documents.count(), 1), 1.0)
        common_words = self._common_words(documents.sample(fraction=fraction, seed=0))

        def encode_documents(new_ids: Column) -> Column:
            def resolve_segment(segment: Column) -> Column:
                return array(
                    segment["ids"], coalesce(new_ids[segment["word"]], array())
                )

            def encode_document(document: Column) -> Column:
                parts = flatten(transform(document["stretches"], resolve_segment))
                return struct(document["doc_id"].alias("doc_id"), parts.alias("parts"))

            return transform("documents", encode_document)

        encoded = inline(bind_once(self._ids_of("new_words"), encode_documents))
        parts_df = self._in_blocks(documents, common_words).select(encoded)
        return parts_df.select("doc_id", flatten("parts").alias("ids"))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes, skipping out-of-vocabulary ids."""
        tokens = [""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = base64.b64encode(token).decode()
        # array_join only accepts strings. The casts preserve every byte, even invalid UTF-8.
        lookup = from_json(lit(json.dumps(tokens)), "array<binary>").cast(
            "array<string>"
        )
        return array_join(transform(ids, lambda rank: get(lookup, rank)), "").cast(
            "binary"
        )

    def _in_blocks(self, documents: DataFrame, known_words: pa.Table) -> DataFrame:
        sc = documents.sparkSession.sparkContext
        broadcast = sc.broadcast((known_words, dict(self.ranks)))
        texts = documents.select(
            col("doc_id").cast("long"), text_or_empty().alias("text")
        )
        return texts.mapInArrow(
            lambda batches: _build_blocks(batches, *broadcast.value), _BLOCK_SCHEMA
        )

    def _common_words(self, sample: DataFrame) -> pa.Table:
        """Collect ``bytes`` and ``ids`` for a bounded set of short words found in the most blocks."""
        by_frequency = sort_array(collect_list(struct("count", "bytes")), asc=False)[
            "bytes"
        ]
        return (
            self._in_blocks(sample, _WORD_SCHEMA.empty_table())
            .select(explode("new_words").alias("bytes"))
            .filter(F.length("bytes") <= _MAX_COMMON_WORD_LENGTH)
            .groupBy("bytes")
            .count()
            .groupBy(crc32("bytes") % _COMMON_CHUNKS)
            .agg(F.slice(by_frequency, 1, _COMMON_WORDS_PER_CHUNK).alias("words"))
            .select(inline(arrays_zip("words", self._ids_of("words"))))
            .toDF(*_WORD_SCHEMA.names)
            .toArrow()
            .cast(_WORD_SCHEMA)
        )

    def _ids_of(self, words_col: str) -> Column:
        """Return the token ids of each word in an array column."""
        return bind_once(
            self._rank_map(),
            lambda ranks: transform(
                words_col, lambda word: _apply_bpe_merges(word, ranks)
            ),
        )

    def _rank_map(self) -> Column:
        """Bucket the ranks by CRC32 into an array of small maps, as Spark map lookups are linear."""
        buckets: list[list[dict]] = [[] for _ in range(_NUM_BUCKETS)]
        for token, rank in self.ranks.items():
            entry = {"k": base64.b64encode(token).decode(), "v": rank}
            buckets[zlib.crc32(token) % _NUM_BUCKETS].append(entry)
        entries = from_json(
            lit(json.dumps(buckets)), "array<array<struct<k: binary, v: int>>>"
        )
        return transform(entries, lambda bucket: map_from_entries(bucket))


def _apply_bpe_merges(word: Column, rank_map: Column) -> Column:
    """Encode a word as one token if it is in the vocabulary, otherwise merge by ascending rank."""
    length = F.length(word)

    def lookup_rank(token: Column) -> Column:
        return rank_map[crc32(token).bitwiseAND(_NUM_BUCKETS - 1)][token]

    def pack_piece(start: Column, pair_length: Column | int) -> Column:
        rank = lookup_rank(substring(word, start, pair_length))
        return coalesce(rank, lit(_NO_MERGE_RANK)) * _MAX_POSITIONS + start

    def merge_pair(pieces: Column, start: Column, index: Column) -> Column:
        """Merge the piece at zero-based ``index`` with the next one and rank the two new pairs."""
        prev_start, end, next_end = (
            _piece_start(get(pieces, index + offset)) for offset in (-1, 2, 3)
        )
        merged = pack_piece(start, next_end - start)
        before = F.slice(pieces, 1, index - 1)
        after = F.slice(pieces, index + 3, _MAX_POSITIONS)
        parts = when(index == 0, array(array(merged), after)).otherwise(
            array(
                before, array(pack_piece(prev_start, end - prev_start), merged), after
            )
        )
        return flatten(parts)

    def merge_best_pair(pieces: Column, best: Column) -> Column:
        # Counting the preceding pieces is faster than array_position.
        index = size(
            F.filter(pieces, lambda piece: _piece_start(piece) < _piece_start(best))
        )
        merged = bind_once(index, partial(merge_pair, pieces, _piece_start(best)))
        return when(best < _NO_MERGE_RANK * _MAX_POSITIONS, merged).otherwise(pieces)

    def merge_step(pieces: Column, _: Column) -> Column:
        return bind_once(array_min(pieces), partial(merge_best_pair, pieces))

    def to_token_ids(pieces: Column) -> Column:
        def get_token_id(next_piece: Column, index: Column) -> Column:
            start = _piece_start(pieces[index])
            return lookup_rank(substring(word, start, _piece_start(next_piece) - start))

        return transform(F.slice(pieces, 2, _MAX_POSITIONS), get_token_id)

    def init_piece(start: Column) -> Column:
        return when(start < length, pack_piece(start, 2)).otherwise(
            _NO_MERGE_RANK * _MAX_POSITIONS + start
        )

    # An empty sentinel piece after the last byte marks the end of the word.
    initial_pieces = transform(sequence(lit(1), length + 1), init_piece)
    token_ids = aggregate(
        array_repeat(lit(0), length - 1), initial_pieces, merge_step, to_token_ids
    )
    return when(lookup_rank(word).isNull(), token_ids).otherwise(
        array(lookup_rank(word))
    )


def _piece_start(piece: Column) -> Column:
    return piece.bitwiseAND(_MAX_POSITIONS - 1)


def _build_blocks(
    batches: Iterator[pa.RecordBatch], known_words: pa.Table, ranks: Mapping[bytes, int]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in split_balanced_slices(
            pc.binary_length(batch["text"]).to_numpy(), _BLOCK_BYTES
        ):
            block = _build_block(batch[row_slice], known_words, ranks)
            pa.default_memory_pool().release_unused()
            yield block


def _build_block(
    documents: pa.RecordBatch, known_words: pa.Table, ranks: Mapping[bytes, int]
) -> pa.RecordBatch:
    """Build a single row holding the documents and their distinct words that still need encoding."""
    distinct_words, word_indices, text_offsets = _pretokenize(documents["text"])
    long_words = distinct_words.filter(
        pc.greater(pc.binary_length(distinct_words), _MAX_FOLD_WORD_LENGTH)
    )
    long_word_ids = [_merge_long_word(word, ranks) for word in long_words.to_pylist()]
    lookup = pa.concat_tables(
        [known_words, pa.table([long_words, long_word_ids], schema=_WORD_SCHEMA)]
    )
    positions = find_positions(distinct_words, lookup["bytes"])
    is_new = positions < 0
    ids = (
        lookup["ids"]
        .take(pa.array(positions, mask=is_new))
        .combine_chunks()
        .take(word_indices)
    )

    boundaries = np.union1d(text_offsets, np.flatnonzero(is_new[word_indices]) + 1)
    last_words = word_indices[boundaries[1:] - 1]
    segments = _build_struct_lists(
        np.searchsorted(boundaries, text_offsets),
        ids=pa.ListArray.from_arrays(ids.offsets.take(boundaries), ids.values),
        word=pa.array(
            np.cumsum(is_new, dtype=np.int32)[last_words] - 1, mask=~is_new[last_words]
        ),
    )
    document_list = _build_struct_lists(
        [0, len(documents)], doc_id=documents["doc_id"], stretches=segments
    )
    new_words = pa.ListArray.from_arrays(
        [0, is_new.sum()], distinct_words.filter(is_new)
    )
    return pa.record_batch({"documents": document_list, "new_words": new_words})


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into words and return the word dictionary, word indices and per-text offsets.

    A space followed by a non-whitespace character always starts a word. Texts are split there
    first, so the slower regex only runs on distinct chunks that may contain multiple words.
    """
    data, offsets = to_byte_buffer(texts)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    boundaries = np.sort(
        np.concatenate(
            [offsets, spaces[~np.isin(data[spaces + 1], _WHITESPACE_LEAD_BYTES)]]
        )
    )
    chunks = to_binary_array(data, boundaries).dictionary_encode()
    distinct_chunks = chunks.dictionary.cast(pa.string())
    is_word = np.asarray(pc.match_substring_regex(distinct_chunks, r"^ \p{L}+$"))
    matches = map(
        regex.compile(SPLIT_PATTERN).findall,
        np.asarray(distinct_chunks.filter(~is_word)),
    )
    word_lists = [
        pa.ListArray.from_arrays(
            np.arange(is_word.sum() + 1), distinct_chunks.filter(is_word)
        ),
        pa.array(matches, pa.list_(pa.string())),
    ]
    chunk_words = pa.concat_arrays(word_lists).take(
        np.argsort(np.argsort(~is_word, kind="stable"))
    )
    encoded = chunk_words.values.cast(pa.binary()).dictionary_encode()
    word_indices = pa.ListArray.from_arrays(chunk_words.offsets, encoded.indices).take(
        chunks.indices
    )
    text_offsets = word_indices.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
    return encoded.dictionary, word_indices.values.to_numpy(), text_offsets


def _build_struct_lists(offsets: Sequence[int], **fields: pa.Array) -> pa.Array:
    """Build a list array of structs from the given field arrays and list offsets."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, structs)


def _merge_long_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges using a heap, since ``_apply_bpe_merges`` is quadratic in word length."""
    if word in ranks:
        return [ranks[word]]
    ends = list(range(1, len(word) + 1))
    prev_starts = list(range(-1, len(word)))
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(start: int) -> None:
        if start >= 0 and (middle := ends[start]) < len(word):
            if (rank := ranks.get(word[start : ends[middle]])) is not None:
                heapq.heappush(heap, (rank, start, middle, ends[middle]))

    for start in range(len(word)):
        push_candidate(start)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            push_candidate(prev_starts[start])
            push_candidate(start)
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]
