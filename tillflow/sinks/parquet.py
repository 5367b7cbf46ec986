"""Parquet output that supports predicate pushdown on timestamps."""

from pyspark.sql import DataFrame

from tillflow.session import overriding


def write_parquet(
    df: DataFrame, path: str, *partition_by: str, **options: int | str
) -> None:
    """Write Parquet to a new directory with microsecond timestamps.

    Spark's default, INT96, has no min/max statistics, so readers could not skip row groups even
    in files sorted by time.
    """
    with overriding(
        df.sparkSession, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    ):
        df.write.options(**options).partitionBy(*partition_by).parquet(path)
