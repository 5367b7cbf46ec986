"""Dashboard snapshots. Each snapshot contains all three panels and is published atomically."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.dashboard.panels import PANELS_SCHEMA
from tillflow.session import create_literal_df
from tillflow.sinks.batches import Batch
from tillflow.sinks.parquet import write_parquet
from tillflow.sinks.versions import VersionLog


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest published snapshot, or return an empty DataFrame if there is none."""
    current_versions = VersionLog(spark, path).current()
    if not current_versions:
        return create_literal_df(spark, PANELS_SCHEMA)
    return (
        spark.read.schema(PANELS_SCHEMA)
        .parquet(f"{current_versions[-1].path}/panels")
        .select(*PANELS_SCHEMA.names)
    )


def publish_snapshot(panels_df: DataFrame, path: str) -> None:
    """Publish batch-computed panels as the next snapshot version."""
    version_log = VersionLog(panels_df.sparkSession, path)
    batch_number = max(
        (version.batch.number + 1 for version in version_log.current()), default=0
    )
    version_log.publish(
        Batch("on-request", batch_number),
        lambda snapshot_dir: write_panels(panels_df, snapshot_dir),
    )


def write_panels(panels_df: DataFrame, snapshot_dir: str) -> None:
    """Write the panels to an unpublished snapshot directory, partitioned by ``panel``."""
    write_parquet(panels_df, f"{snapshot_dir}/panels", "panel")
