"""Statistics, validation and compaction for the monthly partitions of an event table."""

import logging
import math
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, xxhash64

from tillflow.functions.measures import row_count, sum_units, total_quantity
from tillflow.operators.frames import union_all, union_labelled
from tillflow.paths import SharedPath
from tillflow.session import shuffle_partitions
from tillflow.sinks.tables import FILE_ORDER, EventTable

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 2**20
# Files can shrink to this size when a table is too small to give every task a full-size file.
MIN_FILE_BYTES = 32 * 2**20


def describe_months(rows: DataFrame) -> DataFrame:
    """Return the row count, total quantity and event time range for each ``event_month``."""
    return rows.groupBy("event_month").agg(
        row_count(),
        total_quantity(),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def compare_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return row counts per ``event_month`` for both snapshots, and the quantity in ``after``."""
    snapshots = {
        "before": before.select("event_month"),
        "after": after.select("event_month", "quantity"),
    }
    return (
        union_labelled("state", snapshots)
        .groupBy("event_month")
        .agg(
            *(
                count_if(col("state") == state).alias(f"rows_{state}")
                for state in snapshots
            ),
            sum_units("quantity").alias("quantity_after"),
        )
    )


def compact(
    source: EventTable, path: str, file_bytes: int = TARGET_FILE_BYTES
) -> EventTable:
    """Refresh the compacted copy of a table at ``path``, with a few large files per month.

    Only partitions that changed since the last run are rewritten, and they are published only
    after their row counts are verified. The source is not modified, so an interrupted run is safe
    to retry. Replaced partitions are backed up under ``_replaced``.
    """
    spark = source.spark
    target = EventTable(source.spark, path, source.feed)
    staging_root = target.root / "_compactions"
    if target.root.children() and not staging_root.exists():
        raise FileExistsError(f"{path} holds data that no compaction wrote")

    source.rewrites.finish_interrupted()
    sizes = {partition.name: partition.size() for partition in source.root.children()}
    markers = {name: f"_from-{size}-bytes" for name, size in sizes.items()}
    stale = [
        name for name in sizes if not (target.root / name / markers[name]).exists()
    ]
    if not stale:
        return target

    df = source.read_files([source.root / name for name in stale])
    staging_dir = staging_root / uuid4().hex
    total_bytes = sum(sizes[name] for name in stale)
    parallelism = min(shuffle_partitions(spark), total_bytes // MIN_FILE_BYTES)
    num_files = max(math.ceil(total_bytes / file_bytes), parallelism, 1)
    verify_months(
        df, source.write_to(staging_dir, repartition_by_time_range(df, num_files))
    )
    for partition in staging_dir.children():
        (partition / markers[partition.name]).touch()
        if (published := target.root / partition.name).exists():
            _back_up_replaced(target, published)
        partition.move_to(published)
    return target


def verify_months(expected: DataFrame, written: DataFrame) -> None:
    """Raise if the expected and written row counts differ for any month."""
    monthly_counts = compare_months(expected, written)
    if mismatch := monthly_counts.filter(
        col("rows_before") != col("rows_after")
    ).head():
        raise RuntimeError(f"row counts differ after the rewrite: {mismatch}")


def verify_rows(expected: DataFrame, written: DataFrame) -> None:
    """Raise if the row counts or the checksums over the expected columns differ."""
    checksum = F.sum(xxhash64(*expected.columns).cast("decimal(38,0)"))
    stats = (df.agg(count("*"), checksum) for df in (expected, written))
    expected_stats, written_stats = union_all(stats).collect()
    if expected_stats != written_stats:
        raise RuntimeError(
            f"rows and checksum differ after the rewrite: {expected_stats[:]} and {written_stats[:]}"
        )


def repartition_by_time_range(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition file-backed rows by time to write each month in parallel without overlap."""
    # Break ties by source position so that even heavily duplicated rows spread across partitions.
    tiebreaker = xxhash64("_metadata.file_path", "_metadata.row_index")
    with_tiebreaker = rows.withColumn("_place", tiebreaker)
    return with_tiebreaker.repartitionByRange(
        num_partitions, *FILE_ORDER, "_place"
    ).drop("_place")


def _back_up_replaced(table: EventTable, replaced: SharedPath) -> None:
    backup = table.root / "_replaced" / uuid4().hex
    backup.make_folder()
    replaced.move_to(backup / replaced.name)
    log.info("what was replaced in %s is kept in %s", table.root, backup)
