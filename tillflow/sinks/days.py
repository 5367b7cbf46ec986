"""A keyed table that grows with event volume, so it is read and compacted by daily partition."""

import json
from collections import deque
from collections.abc import Iterable, Sequence
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillflow.operators.frames import get_nearby_dates
from tillflow.paths import SharedPath
from tillflow.schemas import TEXT
from tillflow.sinks.batches import Batch
from tillflow.sinks.parquet import write_parquet
from tillflow.sinks.versions import COMPACTION_THRESHOLD, ChangeMerger, VersionLog


class DailyTable:
    """A table with one row per key and ``day``, updated by atomic upserts.

    ``day`` is the partition expression. An upsert adds a delta directory to each affected
    partition and compacts partitions with more than ``fold_after`` directories. Each version is a
    manifest of all partitions' directories. Without ``keys``, the table is append-only and reads
    are plain scans.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        day: Column,
        fold_after: int = COMPACTION_THRESHOLD,
    ):
        self.schema = schema
        self.keys = keys
        self.day = day
        self.fold_after = fold_after
        self.versions = VersionLog(spark, f"{path}/versions")
        self._rows = SharedPath(spark, f"{path}/rows")
        self._changes = ChangeMerger(
            spark, StructType([*schema]).add("_day", TEXT), [*keys, "_day"]
        )
        self._own: set[str] = set()
        self._folded: deque[set[str]] = deque()

    def read(self, days: Iterable[object] | None = None) -> DataFrame:
        """Read the latest version, scanning only the partitions for ``days`` if given."""
        manifest = self.folders()
        selected_days = (
            manifest.keys() if days is None else manifest.keys() & map(str, days)
        )
        return self._latest([manifest[day] for day in sorted(selected_days)]).select(
            *self.schema.names
        )

    def read_near(
        self, events_df: DataFrame, before: timedelta, after: timedelta
    ) -> DataFrame:
        """Read the partitions within a time window around the given events.

        ``events_df`` is not scanned if the table is empty.
        """
        return self.read(
            get_nearby_dates(events_df, before, after) if self.folders() else ()
        )

    def folders(self) -> dict[str, list[str]]:
        """Return the manifest, which maps each day to its base directory followed by its deltas."""
        versions = self.versions.current()
        if not versions:
            return {}
        return json.loads(SharedPath(self._rows.spark, versions[-1].path).read_text())

    def upsert(
        self, updates_df: DataFrame, batch: Batch, removed: DataFrame | None = None
    ) -> bool:
        """Delete the ``removed`` rows and upsert ``updates_df``. Idempotent per batch."""
        if self.versions.has(batch):
            return False
        removed = None if removed is None else removed.withColumn("_day", self.day)
        changes_df = self._changes.of(
            batch, updates_df.withColumn("_day", self.day), removed
        )

        manifest = self.folders()
        days_to_compact = [
            day for day, dirs in manifest.items() if len(dirs) > self.fold_after
        ]
        superseded_dirs = [manifest.pop(day) for day in days_to_compact]
        if days_to_compact:
            needs_compaction = col("_day").isin(days_to_compact)
            compacted_df = self._latest(
                superseded_dirs, changes_df.filter(needs_compaction)
            )
            changes_df = changes_df.filter(~needs_compaction).unionByName(compacted_df)

        output_dir = self._rows / uuid4().hex
        rebalanced_df = changes_df.withColumn("day", col("_day")).hint(
            "rebalance", "day"
        )
        write_parquet(rebalanced_df, output_dir.path, "day")
        for partition in output_dir.children():
            name = f"{output_dir.name}/{partition.name}"
            manifest.setdefault(partition.name.removeprefix("day="), []).append(name)
            self._own.add(name)
        manifest_json = json.dumps(manifest)
        self.versions.publish(
            batch,
            lambda path: SharedPath(output_dir.spark, path).write_text(manifest_json),
        )
        self._expire_own({name for dirs in superseded_dirs for name in dirs})
        return True

    def _latest(
        self, day_dirs: list[list[str]], pending_df: DataFrame | None = None
    ) -> DataFrame:
        base_paths = [(self._rows / dirs[0]).path for dirs in day_dirs]
        delta_paths = [
            (self._rows / name).path for dirs in day_dirs for name in dirs[1:]
        ]
        if self.keys:
            return self._changes.applied(base_paths, delta_paths, pending_df)
        stored_df = self._changes.applied([*base_paths, *delta_paths], [])
        return stored_df if pending_df is None else stored_df.unionByName(pending_df)

    def _expire_own(self, superseded_dirs: set[str]) -> None:
        """Delete this run's superseded directories after the grace period for in-flight reads."""
        self._folded.append(superseded_dirs & self._own)
        self._own -= superseded_dirs
        if len(self._folded) > self.versions.grace:
            for path in (self._rows / name for name in self._folded.popleft()):
                (path if len(path.parent.children()) > 1 else path.parent).remove()
