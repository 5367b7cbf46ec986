"""Top-N selection, overall or per group, and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct

Order = Sequence[Column | str]


def top(rows: DataFrame, order: Order, count: int) -> DataFrame:
    """Return the top ``count`` rows with their ``rank``. Each task emits at most that many."""
    top_rows = rows.orderBy(*order).limit(count)
    return top_rows.select(row_number().over(Window.orderBy(*order)).alias("rank"), "*")


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group with their ``rank``.

    Spark also applies the limit before the shuffle (``WindowGroupLimit``), so even the largest
    group shuffles at most ``count`` rows from each upstream task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= count)


def first_per_key(
    rows: DataFrame, key: str, order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order``, with any ``aggregates`` over all the key's rows.

    Partial aggregation deduplicates each key within a task before the shuffle. The remaining
    columns break ties, so the result is deterministic across task retries.
    """
    first_row = F.min(struct(*order, *rows.drop(key, *order).columns)).alias("_first")
    grouped = rows.groupBy(key).agg(first_row, *aggregates)
    first_row_cols = (
        col("_first")[name].alias(name) for name in rows.drop(key).columns
    )
    return grouped.select(key, *first_row_cols, *grouped.columns[2:])


def get_first_deliveries(rows: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate events, returning ``event_id`` and ``columns`` from the earliest loaded row."""
    projected = rows.select(*dict.fromkeys(("event_id", *columns, "processing_time")))
    return first_per_key(projected, "event_id", ["processing_time"]).select(
        "event_id", *columns
    )
