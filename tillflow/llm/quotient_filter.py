"""A counting quotient filter in rank-and-select form (Pandey et al., 2017).

The filter is built in bulk and immutable, so it needs no spare slots.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tillflow.llm.arrays import run_start_mask

FILTER_SCHEMA = (
    "remainder_bits int, occupied binary, run_ends binary, remainders binary, "
    "counted binary, counters binary"
)


@dataclass(frozen=True)
class CountingQuotientFilter:
    """An exact multiset of fingerprints, each split into a quotient and a remainder.

    The quotient is not stored. The remainders of one quotient form a sorted run of slots, and the
    n-th set bit in ``occupied`` identifies the quotient whose run ends at the n-th set bit in
    ``run_ends``. Only slots with a count above one are flagged in ``counted`` and have a counter.
    """

    remainder_bits: int
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    counted: bytes
    counters: bytes

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, counts: np.ndarray
    ) -> "CountingQuotientFilter":
        """Build a filter, summing the counts of duplicate fingerprints.

        ``fingerprints`` must be non-empty, non-negative and sorted in ascending order.
        """
        run_starts = np.flatnonzero(run_start_mask(fingerprints))
        fingerprints = fingerprints[run_starts]
        counts = np.add.reduceat(counts, run_starts)
        # Use about as many quotients as fingerprints to keep the runs short and the filter small.
        remainder_bits = max(
            int(fingerprints[-1]).bit_length() - len(run_starts).bit_length(), 1
        )
        quotients, remainders = np.divmod(fingerprints, 2**remainder_bits)
        slots = remainders.astype("<i8").view(np.uint8).reshape(-1, 8)
        return cls(
            remainder_bits,
            occupied=_pack_bits(np.bincount(quotients) > 0),
            run_ends=_pack_bits(np.roll(run_start_mask(quotients), -1)),
            remainders=slots[:, : _bytes_for_bits(remainder_bits)].tobytes(),
            counted=_pack_bits(counts > 1),
            counters=counts[counts > 1].astype("<i8").tobytes(),
        )

    @classmethod
    def merged(
        cls, filters: Iterable["CountingQuotientFilter"]
    ) -> "CountingQuotientFilter":
        """Losslessly merge filters of any size, summing counts. Each input is already sorted."""
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.items() for cqf in filters))
        )
        sort_order = np.argsort(fingerprints, kind="stable")
        return cls.of(fingerprints[sort_order], counts[sort_order])

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        width = _bytes_for_bits(self.remainder_bits)
        slots = np.zeros((len(self.remainders) // width, 8), np.uint8)
        slots[:, :width] = np.frombuffer(self.remainders, np.uint8).reshape(-1, width)
        run_lengths = np.diff(_get_set_bit_indices(self.run_ends), prepend=-1)
        quotients = np.repeat(_get_set_bit_indices(self.occupied), run_lengths)
        counts = np.ones(len(slots), np.int64)
        counts[_get_set_bit_indices(self.counted)] = np.frombuffer(self.counters, "<i8")
        return (quotients << self.remainder_bits) | slots.view("<i8").ravel(), counts


def _bytes_for_bits(bits: int) -> int:
    return -(-bits // 8)


def _pack_bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def _get_set_bit_indices(packed: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8)))
