"""Measures shared across reports. Nulls count as 0, so sums are never null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from tillflow.schemas import MONEY_SUM

# Movement types, matched exactly. Any other type does not affect stock.
SUPPLY = "supply"
RELOCATION = "relocation"
WRITE_OFF = "write_off"


def sum_units(value: Column | str) -> Column:
    """Sum an integer column."""
    return coalesce(F.sum(value), lit(0))


def sum_money(value: Column | str) -> Column:
    """Sum a money column as an exact decimal."""
    return coalesce(F.sum(value), lit(0)).cast(MONEY_SUM)


def row_count() -> Column:
    """Count rows, including redelivered duplicates."""
    return count("*").alias("row_count")


def total_quantity() -> Column:
    """Sum the signed quantities."""
    return sum_units("quantity").alias("total_quantity")


def revenue() -> Column:
    """Sum the totals reported by the tills, which may not match price times quantity."""
    return sum_money("total").alias("revenue")


def is_supply() -> Column:
    """Return whether a stock movement is inbound."""
    return col("movement_type") == SUPPLY


def is_outflow() -> Column:
    """Return whether a stock movement is outbound. Relocations have no destination to credit."""
    return col("movement_type").isin(RELOCATION, WRITE_OFF)


def incoming() -> Column:
    """Sum the inbound units from supplies."""
    return sum_units(when(is_supply(), col("quantity"))).alias("incoming")


def outgoing() -> Column:
    """Sum the outbound units from relocations and write-offs."""
    return sum_units(when(is_outflow(), col("quantity"))).alias("outgoing")


def stock_change() -> Column:
    """Return a movement's signed stock delta, or null if its type or quantity is unknown."""
    quantity = col("quantity").cast("bigint")
    return when(is_supply(), quantity).when(is_outflow(), -quantity)


def has_customer() -> Column:
    """Return whether the customer is known. Tills send null or an empty string otherwise."""
    return col("customer_id") != ""


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
