"""Repartitioning sized for the expected downstream row count.

Adaptive query execution coalesces shuffle partitions by byte size and cannot know that a later
step will multiply their rows. It does not coalesce a shuffle with an explicit partition count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_TASK_SETTING = "spark.tillflow.shuffle.rowsPerTask"

_DEFAULT_ROWS_PER_TASK = 500_000


def repartition_for_row_count(
    df: DataFrame, keys: Sequence[str], expected_rows: int
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions to hold ``expected_rows`` downstream."""
    spark = df.sparkSession
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK))
    )
    partition_count = max(
        math.ceil(expected_rows / rows_per_task), spark.sparkContext.defaultParallelism
    )
    return df.repartition(partition_count, *keys)
