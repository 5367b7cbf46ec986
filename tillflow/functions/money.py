"""Conversion of floating-point amounts to fixed-point decimals. Overflow returns null."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillflow.schemas import MONEY, MONEY_SUM

_CENT = Decimal("0.01")


def cut_money(amount: Column) -> Column:
    """Scale by 100 as a double and truncate toward zero, so 1.15 becomes 1.14.

    Historical data was converted this way, and new rows must stay consistent with it.
    """
    scaled = amount * 100.0
    # Spark orders NaN above every number, so the range check also rejects NaN.
    cents = when(F.abs(scaled) < 10.0**MONEY.precision, scaled.try_cast("int"))
    return (cents * lit(_CENT)).cast(MONEY)


def round_money(amount: Column) -> Column:
    """Round the amount's decimal representation half away from zero: 1.005 becomes 1.01."""
    return amount.try_cast(MONEY)


def to_cents(column_name: str) -> Column:
    """Convert money to integer cents, which are several times cheaper to sum than wide decimals."""
    return (col(column_name) * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert a total in cents to a ``MONEY_SUM`` decimal."""
    return (cents * lit(_CENT)).cast(MONEY_SUM)
