"""Small building blocks for composing DataFrames."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, sequence
from pyspark.sql.types import StructType

from tillflow.functions.clock import (
    to_utc_date,
    timestamp_literal,
    to_utc_month,
    add_interval,
)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def union_labelled(label_col: str, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column that identifies each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in frames.items()
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    return df.select(*(col(field.name).cast(field.dataType) for field in schema))


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters do not re-evaluate it.

    Catalyst pushes a filter below a projection by inlining the projected expressions.
    It cannot inline generator output, so exploding a single-element array blocks the pushdown.
    """
    return df.withColumn(name, explode(array(expr)))


def filter_since(df: DataFrame, start: datetime | Column) -> DataFrame:
    """Keep events at or after ``start``, pruning earlier monthly partitions if present."""
    start = start if isinstance(start, Column) else timestamp_literal(start)
    if "event_month" in df.columns:
        df = df.filter(col("event_month") >= to_utc_month(start))
    return df.filter(col("event_time") >= start)


def filter_until(df: DataFrame, end: datetime | Column) -> DataFrame:
    """Keep events at or before ``end``, pruning later monthly partitions if present."""
    end = end if isinstance(end, Column) else timestamp_literal(end)
    if "event_month" in df.columns:
        df = df.filter(col("event_month") <= to_utc_month(end))
    return df.filter(col("event_time") <= end)


def get_nearby_dates(
    df: DataFrame, lookback: timedelta, lookahead: timedelta
) -> list[str]:
    """Collect the UTC dates in the window around any event. The date range bounds their number."""
    first_date, last_date = (
        to_utc_date(add_interval("event_time", offset))
        for offset in (-lookback, lookahead)
    )
    date_ranges = df.select(
        first_date.alias("first"), last_date.alias("last")
    ).distinct()
    days = date_ranges.select(explode(sequence("first", "last").cast("array<string>")))
    return sorted({day for (day,) in days.collect()})


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed to the scan."""
    return df.filter(
        reduce(lambda a, b: a & b, (col(name).isNotNull() for name in columns))
    )
