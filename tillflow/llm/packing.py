"""Pack tokenized documents into fixed-length training sequences.

Each task tokenizes its documents and packs them in pools of a few hundred sequences, which is
enough for multiway differencing to balance them. Packing requires no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
)

from tillflow.llm.arrays import to_binary_array, split_balanced_slices, sizes_to_offsets
from tillflow.llm.corpus import text_or_empty
from tillflow.llm.differencing import fill_windows
from tillflow.llm.tokenizing import TextEncoder, WordEncoder
from tillflow.workspace import materialize

PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)

_TEXT_BYTES_PER_BATCH = 2**24
_SEQUENCES_PER_POOL = 256
_SEQUENCES_PER_PARTITION = 2**32


@dataclass(frozen=True)
class Packer:
    """Packs documents, each followed by ``end_id``, into sequences of ``capacity`` tokens.

    A document first fills as many whole sequences as it can. The remainders of all documents are
    assigned to sequences by multiway differencing, adding sequences while any exceeds capacity.
    Only if adding more would push a pool's padding ratio above ``max_padding`` is the overflow
    split off and moved to the sequences with the most free space.
    """

    capacity: int = 2048
    end_id: int = 1
    max_padding: float = 0.03

    def __post_init__(self):
        if self.capacity < 1 or not 0 <= self.max_padding < 1:
            raise ValueError(
                "the capacity must be positive and the padding a share below one"
            )

    def pack(
        self, documents: DataFrame, tokenizer_path: str, by_words: bool = False
    ) -> DataFrame:
        """Return one row per document piece, with its position in the document and the sequence.

        ``ids`` are little-endian unsigned 32-bit integers. ``start`` is the piece's token offset
        in the document and ``offset`` its token offset in the sequence. Sequence ids are unique
        but not consecutive. A null or empty text yields only ``end_id``. Every row is packed,
        including rows with a null or duplicate id. ``by_words`` is much faster, and gives the
        same ids for tokenizers that drop whitespace and encode each word independently.
        """
        definition = Path(tokenizer_path).read_text(encoding="utf-8")
        # Workers reuse their copy of a broadcast across tasks, which preserves the word cache.
        worker_state = documents.sparkSession.sparkContext.broadcast(
            {"definition": definition}
        )

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if "encoder" not in worker_state.value:
                encoder_cls = WordEncoder if by_words else TextEncoder
                worker_state.value["encoder"] = encoder_cls(
                    worker_state.value["definition"]
                )
            encoder = worker_state.value["encoder"]
            total_sequences = 0
            for batch in filter(len, batches):
                first_id = batch["partition"][0].as_py() * _SEQUENCES_PER_PARTITION
                for doc_ids, ids, offsets in self._pools(batch, encoder):
                    pieces, num_sequences = self._pack_pool(
                        doc_ids, ids, offsets, first_id + total_sequences
                    )
                    total_sequences += num_sequences
                    yield pieces

        return documents.select(
            col("doc_id").cast("long"),
            text_or_empty().alias("text"),
            spark_partition_id().alias("partition"),
        ).mapInArrow(pack_partition, PIECES_SCHEMA)

    def sequences(
        self, pieces: DataFrame, pad_id: int = 0, stored: bool = False
    ) -> DataFrame:
        """Assemble one row per ``sequence_id``, with its padded ``ids`` and ``piece_lengths``.

        A retried task may read its documents in a different order and produce a different layout.
        To avoid mixing layouts in a sequence, pieces are materialized unless already ``stored``.
        """
        pieces = pieces.select("sequence_id", "offset", "length", "ids")
        pieces = pieces if stored else materialize(pieces, "pieces")
        sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
        ids = aggregate(sorted_pieces["ids"], lit(b""), lambda acc, x: concat(acc, x))
        padded = rpad(ids, 4 * self.capacity, lit(pad_id.to_bytes(4, "little")))
        return pieces.groupBy("sequence_id").agg(
            padded.alias("ids"), sorted_pieces["length"].alias("piece_lengths")
        )

    def _pools(
        self, batch: pa.RecordBatch, encoder: TextEncoder
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Tokenize a batch and yield each pool's document ids, token ids and document offsets."""
        for chunk in split_balanced_slices(
            pc.binary_length(batch["text"]).to_numpy(), _TEXT_BYTES_PER_BATCH
        ):
            ids, offsets = encoder.encode(batch["text"][chunk])
            ids = np.insert(ids.astype("<u4", copy=False), offsets[1:], self.end_id)
            offsets = offsets + np.arange(len(offsets))
            for pool in split_balanced_slices(
                np.diff(offsets), _SEQUENCES_PER_POOL * self.capacity
            ):
                bounds = offsets[pool.start : pool.stop + 1]
                yield batch["doc_id"][chunk][pool], ids[
                    bounds[0] : bounds[-1]
                ], bounds - bounds[0]

    def _pack_pool(
        self,
        doc_ids: pa.Array,
        ids: np.ndarray,
        offsets: np.ndarray,
        first_sequence_id: int,
    ) -> tuple[pa.RecordBatch, int]:
        """Pack one pool and return its pieces and the number of sequences used."""
        windows = self._lay_out(offsets.tolist())
        placements = sorted(
            (piece.start, len(piece), sequence_id, offset)
            for sequence_id, window in enumerate(windows, first_sequence_id)
            for piece, offset in zip(window, accumulate(map(len, window), initial=0))
        )
        position, length, sequence_id, offset = np.array(placements).T
        doc_index = np.searchsorted(offsets, position, "right") - 1
        pieces = {
            "doc_id": doc_ids.take(doc_index),
            "start": position - offsets[doc_index],
            "length": length,
            "ids": to_binary_array(ids, sizes_to_offsets(length)),
            "doc_tokens": np.diff(offsets)[doc_index],
            "sequence_id": sequence_id,
            "offset": offset,
        }
        return pa.record_batch(pieces), len(windows)

    def _lay_out(self, offsets: list[int]) -> list[list[range]]:
        """Return the pieces of each sequence, as ranges of token positions in the pool."""
        pieces = [
            range(start, min(start + self.capacity, doc_end))
            for doc_start, doc_end in pairwise(offsets)
            for start in range(doc_start, doc_end, self.capacity)
        ]
        full_windows = [[piece] for piece in pieces if len(piece) == self.capacity]
        remainders = [piece for piece in pieces if len(piece) < self.capacity]
        min_windows = offsets[-1] / self.capacity
        max_windows = max(
            math.ceil(min_windows), math.floor(min_windows / (1 - self.max_padding))
        )
        bins = fill_windows(
            [len(piece) for piece in remainders],
            self.capacity,
            max_windows - len(full_windows),
        )
        return full_windows + self._without_overflow(
            [[remainders[i] for i in indices] for indices in bins]
        )

    def _without_overflow(self, windows: list[list[range]]) -> list[list[range]]:
        """Trim each window to capacity and move the overflow to those with the most free space."""
        trimmed = [_take_tokens(window, self.capacity) for window in windows]
        overflow = [piece for excess in windows for piece in excess]
        for window in sorted(trimmed, key=_count_tokens):
            window += _take_tokens(overflow, self.capacity - _count_tokens(window))
        return trimmed


def _count_tokens(window: list[range]) -> int:
    return sum(map(len, window))


def _take_tokens(pieces: list[range], token_budget: int) -> list[range]:
    """Pop up to ``token_budget`` tokens off the front of ``pieces``, splitting one if needed."""
    taken = []
    while pieces and token_budget:
        piece = pieces.pop(0)
        if len(piece) > token_budget:
            pieces.insert(0, piece[token_budget:])
        taken.append(piece[:token_budget])
        token_budget -= len(taken[-1])
    return taken
