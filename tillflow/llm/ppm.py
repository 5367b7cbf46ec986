"""Prediction by partial matching over bytes, with escape method C and exclusion (Moffat, 1990).

An n-gram is a byte and its preceding context, packed into one integer with the most recent byte
in the least significant position.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillflow.llm.arrays import to_byte_buffer

MAX_ORDER = 6

# This byte never occurs in UTF-8, so it can safely pad the context before the start of a text.
_PAD_BYTE = 0xFF
_PREFIX_PADDING = bytes([_PAD_BYTE] * 8)
_WINDOW_BYTES = 2**21


@dataclass(frozen=True)
class NgramWindow:
    """A window of dictionary-encoded n-grams, ``distinct[codes]``; texts begin at ``starts``."""

    texts: slice
    starts: np.ndarray
    distinct: np.ndarray
    codes: np.ndarray

    @property
    def is_text(self) -> np.ndarray:
        """Boolean mask of the distinct n-grams that end in a text byte rather than in padding."""
        return (self.distinct & 0xFF) != _PAD_BYTE


def iter_ngram_windows(texts: pa.Array, order: int) -> Iterator[NgramWindow]:
    """Yield the n-gram at every byte position, in windows sized independently of the texts."""
    padded = pc.binary_join_element_wise(
        _PREFIX_PADDING, texts.fill_null("").cast(pa.binary()), b""
    )
    data, offsets = to_byte_buffer(padded)
    for start in range(7, len(data), _WINDOW_BYTES):
        stop = min(start + _WINDOW_BYTES, len(data))
        strided_view = np.ndarray(stop - start, ">i8", data, start - 7, strides=(1,))
        ngrams = pa.array(strided_view & _ngram_mask(order)).dictionary_encode()
        first, last = np.searchsorted(offsets, [start, stop - 1], "right") - 1
        yield NgramWindow(
            texts=slice(first, last + 1),
            starts=np.maximum(offsets[first : last + 1] - start, 0),
            distinct=ngrams.dictionary.to_numpy(),
            codes=ngrams.indices.to_numpy().astype(np.intp),
        )


class ContextTree:
    """A static PPM model of one language, holding the next-byte counts for each context."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        """Build the tree from the highest-order n-gram counts, which determine all lower orders."""
        self._levels: list[_Level] = []
        for depth in range(order + 1):
            self._levels.append(
                _Level(ngrams, counts, depth, self._levels[-1] if depth else None)
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the arithmetic code length, in bits, of the last byte of each n-gram.

        Coding starts in the longest known context and escapes to shorter ones until one contains
        the byte. The escape count equals the number of candidate bytes in the context. Bytes
        already predicted by a longer context are excluded from the candidates.
        """
        bits = np.zeros(len(ngrams))
        pending = np.argsort(ngrams)
        excluded_count = excluded_bytes = np.zeros(len(ngrams))
        for level in reversed(self._levels):
            queries = ngrams[pending] & level.mask
            node, has_context = _search_sorted(level.contexts, queries >> 8)
            leaf, has_ngram = _search_sorted(level.grams, queries)

            num_candidates = np.where(
                has_context, level.bytes_seen[node] - excluded_bytes, 0
            )
            weight = np.where(has_ngram, level.counts[leaf], num_candidates)
            total = level.totals[node] - excluded_count + num_candidates
            has_candidates = num_candidates > 0
            bits[pending[has_candidates]] += np.log2(
                total[has_candidates] / weight[has_candidates]
            )

            excluded_count = np.where(has_context, level.count_in_parent[node], 0)[
                ~has_ngram
            ]
            excluded_bytes = np.where(has_context, level.bytes_seen[node], 0)[
                ~has_ngram
            ]
            pending = pending[~has_ngram]
        bits[pending] += np.log2(256 - excluded_bytes)
        return bits


class _Level:
    """The contexts of one length, as sorted arrays. A context's parent drops its first byte."""

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        depth: int,
        parent: "_Level | None",
    ):
        self.mask = _ngram_mask(depth)
        self.grams, ngram_indices = np.unique(ngrams & self.mask, return_inverse=True)
        self.counts = np.bincount(ngram_indices, counts)
        self.contexts, context_indices = np.unique(self.grams >> 8, return_inverse=True)
        self.totals = np.bincount(context_indices, self.counts)
        self.bytes_seen = np.bincount(context_indices)
        self.count_in_parent = np.zeros(len(self.contexts))
        if parent:
            parent_indices = np.searchsorted(parent.grams, self.grams & parent.mask)
            self.count_in_parent = np.bincount(
                context_indices, parent.counts[parent_indices]
            )


def _ngram_mask(order: int) -> int:
    return 256 ** (order + 1) - 1


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an in-bounds index for each query, and a boolean mask of the exact matches."""
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == queries
