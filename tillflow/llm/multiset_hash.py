"""Document fingerprints that are independent of paragraph order and support incremental updates.

Each paragraph is hashed to a vector of 64 signed lanes, and a fingerprint is the sum of these
vectors modulo 2**32 (Bellare and Micciancio, 1997), encoded as 512 hexadecimal digits. Combining
two texts therefore adds their fingerprints, and removing paragraphs subtracts their fingerprints.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    conv,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    sha2,
    split,
    substring,
    transform,
    when,
    zip_with,
)

from tillflow.functions.binding import bind_once

NUM_LANES = 64
MODULUS = 2**32

_LANE_DIGITS = 8
_LINE_BREAK_PATTERN = r"[\r\n]+"


def fingerprint(text: Column) -> Column:
    """Compute the multiset hash of a text's paragraphs (its non-empty lines).

    Every occurrence of a duplicate paragraph counts. Null and empty texts hash to zero.
    """

    def add_paragraph_hash(acc: Column, paragraph: Column) -> Column:
        # Map each digest byte b to the odd number 2b - 255, which has zero mean.
        return bind_once(
            sha2(paragraph, 8 * NUM_LANES),
            lambda digest: transform(
                acc, lambda lane, i: lane + 2 * _parse_hex_group(digest, i, 2) - 255
            ),
        )

    paragraphs = array_remove(split(coalesce(text, lit("")), _LINE_BREAK_PATTERN), "")
    return aggregate(
        paragraphs,
        array_repeat(lit(0).cast("long"), NUM_LANES),
        add_paragraph_hash,
        _encode_lanes,
    )


def fingerprints(documents: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and text ``fingerprint`` of every row, including duplicates."""
    return documents.select("doc_id", fingerprint(col("text")).alias("fingerprint"))


def add_paragraphs(base_fingerprint: Column, text: Column) -> Column:
    """Update ``base_fingerprint`` for the insertion of ``text``'s paragraphs at any position."""
    return _combine_fingerprints(base_fingerprint, fingerprint(text), operator.add)


def remove_paragraphs(base_fingerprint: Column, text: Column) -> Column:
    """Update ``base_fingerprint`` for the deletion of ``text``'s paragraphs."""
    return _combine_fingerprints(base_fingerprint, fingerprint(text), operator.sub)


def estimate_similarity(left_hash: Column, right_hash: Column) -> Column:
    """Estimate the paragraph overlap of two texts, from 0 to 1, given their fingerprints.

    The vectors of different paragraphs are nearly orthogonal, so the Tanimoto coefficient of the
    sums estimates the Jaccard similarity, to within about 0.07. Only equal fingerprints give 1.
    """

    def dot(left: Column, right: Column) -> Column:
        products = zip_with(left, right, lambda a, b: a.cast("double") * b)
        return aggregate(products, lit(0.0), lambda total, product: total + product)

    def tanimoto(left: Column, right: Column) -> Column:
        dot_product = dot(left, right)
        similarity = dot_product / (dot(left, left) + dot(right, right) - dot_product)
        return when(left == right, 1.0).otherwise(greatest(similarity, lit(0.0)))

    return bind_once(
        _decode_lanes(left_hash),
        lambda left: bind_once(
            _decode_lanes(right_hash), lambda right: tanimoto(left, right)
        ),
    )


def _combine_fingerprints(
    left: Column, right: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    return _encode_lanes(
        zip_with(_decode_lanes(left), _decode_lanes(right), lambda a, b: combine(a, b))
    )


def _encode_lanes(lanes: Column) -> Column:
    def to_hex(lane: Column) -> Column:
        return lpad(F.hex(pmod(lane, lit(MODULUS))), _LANE_DIGITS, "0")

    return lower(array_join(transform(lanes, to_hex), ""))


def _decode_lanes(encoded: Column) -> Column:
    """Decode a hexadecimal fingerprint into an array of signed lanes."""

    def parse_signed_lane(digits: Column, index: Column) -> Column:
        return (
            _parse_hex_group(digits, index, _LANE_DIGITS) + MODULUS // 2
        ) % MODULUS - MODULUS // 2

    positions = sequence(lit(0), lit(NUM_LANES - 1))
    # Cast to binary for constant-time indexing; a string has to be scanned from the start.
    return bind_once(
        encoded.cast("binary"),
        lambda digits: transform(positions, lambda i: parse_signed_lane(digits, i)),
    )


def _parse_hex_group(digits: Column, index: Column, width: int) -> Column:
    """Parse the group of ``width`` hexadecimal digits at the zero-based group ``index``."""
    return conv(
        substring(digits, index * width + 1, width).cast("string"), 16, 10
    ).cast("long")
