"""Equi-joins between a large, possibly skewed DataFrame and a lookup of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from tillflow.workspace import materialize

BROADCAST_ROWS_SETTING = "spark.tillflow.join.maxBroadcastRows"
BROADCAST_BYTES_SETTING = "spark.tillflow.join.maxBroadcastBytes"
TASK_ROWS_SETTING = "spark.tillflow.join.hotKeyRowsPerTask"

_DEFAULT_BROADCAST_ROWS = 1_000_000
_DEFAULT_BROADCAST_BYTES = 64 * 2**20
_DEFAULT_TASK_ROWS = 1_000_000
_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)
_MAX_HOT_KEYS = 10_000
# Salts can hash to the same partition. Using several salts per task evens out those collisions.
_SALTS_PER_TASK = 8


def fits_broadcast(lookup: DataFrame, rows: int | None = None) -> bool:
    """Return whether a lookup's row count and variable-width bytes are within broadcast limits.

    ``rows`` is a known upper bound on the row count. It avoids a scan if all columns are fixed-width.
    """
    conf = lookup.sparkSession.conf
    max_rows = int(conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS)))
    max_bytes = int(conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)))
    variable_width_cols = [
        col(field.name).cast("string")
        for field in lookup.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    if rows is not None and (rows > max_rows or not variable_width_cols):
        return rows <= max_rows
    rows, size_bytes = lookup.agg(
        count("*"), F.sum(octet_length(concat_ws("", *variable_width_cols)))
    ).head()
    return rows <= max_rows and (size_bytes or 0) <= max_bytes


def broadcast_if_small(lookup: DataFrame, rows: int | None = None) -> DataFrame:
    """Add a broadcast hint if the lookup fits the limits; otherwise leave it for a shuffle join."""
    return broadcast(lookup) if fits_broadcast(lookup, rows) else lookup


def skew_join(
    large: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Inner or left join ``large`` with a narrow ``lookup``, avoiding skew from hot keys.

    The lookup is broadcast if it is small; ``lookup_rows`` is a known upper bound on its row count.
    Otherwise both sides are shuffled: hot keys are salted with a hash of ``spread_by`` to spread
    them over several tasks, and only the lookup rows for those keys are replicated.
    """
    if fits_broadcast(lookup, lookup_rows):
        return large.join(broadcast(lookup), list(keys), how)

    conf = large.sparkSession.conf
    hot_keys = _find_hot_keys(
        large, keys, int(conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    )
    salt_count = coalesce(col("_tasks") * _SALTS_PER_TASK, lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_task_counts = df.withColumn("_key", xxhash64(*keys)).join(
            broadcast(hot_keys), "_key", "left"
        )
        return with_task_counts.withColumn("_salt", salt).drop("_key", "_tasks")

    salted_large = add_salt(large, pmod(xxhash64(*spread_by), salt_count))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), salt_count - 1)))
    return salted_large.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Return the hash and required task count of each hot key, including the null key.

    Any other key is joined unsalted: it either fits in one task or accounts for less than one
    ten-thousandth of the rows.
    """
    hot_keys = (
        rows.groupBy(xxhash64(*keys).alias("_key"))
        .agg(ceil(count("*") / rows_per_task).alias("_tasks"))
        .filter(col("_tasks") > 1)
        .orderBy(desc("_tasks"))
        .limit(_MAX_HOT_KEYS)
    )
    return materialize(hot_keys, "hot-keys")
