"""Versioned tables with atomic commits, so readers always see a consistent snapshot."""

from collections.abc import Callable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import BooleanType, StructType

from tillflow.operators.frames import conform_to_schema, union_all
from tillflow.paths import SharedPath
from tillflow.schemas import BIGINT, struct
from tillflow.session import create_literal_df
from tillflow.sinks.batches import Batch
from tillflow.sinks.parquet import write_parquet

# After this many delta versions, the next write compacts them into a full snapshot.
COMPACTION_THRESHOLD = 16
# Retain superseded versions for this many further commits so that in-flight reads can finish.
RETAINED_VERSIONS = 120

_CHANGE_METADATA_SCHEMA = struct(_removed=BooleanType(), _batch=BIGINT)


class Version(NamedTuple):
    """A committed version: a full snapshot if ``whole``, otherwise a delta on earlier versions."""

    path: str
    batch: Batch
    whole: bool


class VersionLog:
    """A single-writer log of versions, each committed by an empty marker file once complete."""

    def __init__(self, spark: SparkSession, path: str, grace: int = RETAINED_VERSIONS):
        self.root = SharedPath(spark, path)
        self.grace = grace
        self._markers = self.root / "_published"
        self._own: list[str] = []

    def current(self) -> list[Version]:
        """Return the latest full snapshot and subsequent deltas, oldest first."""
        versions = [self._version(marker.name) for marker in self._markers.children()]
        snapshot_indices = [i for i, version in enumerate(versions) if version.whole]
        return versions[snapshot_indices[-1] :] if snapshot_indices else []

    def has(self, batch: Batch) -> bool:
        """Return whether the batch has been committed."""
        versions = self.current()
        if versions and versions[-1].batch.writer != batch.writer:
            raise RuntimeError(
                f"{self.root} belongs to another writer; was its progress lost?"
            )
        return bool(versions) and versions[-1].batch.number >= batch.number

    def publish(
        self, batch: Batch, write_fn: Callable[[str], None], whole: bool = True
    ) -> None:
        """Call ``write_fn`` with a new path, then commit that path as the latest version."""
        kind = "whole" if whole else "changes"
        name = f"{batch.number:020d}.{kind}.{uuid4().hex}.{batch.writer}"
        write_fn((self.root / name).path)
        (self._markers / name).touch()
        self._own.append(name)
        self._expire_own()

    def _version(self, name: str) -> Version:
        number, kind, _, writer = name.split(".", 3)
        return Version(
            (self.root / name).path, Batch(writer, int(number)), kind == "whole"
        )

    def _expire_own(self) -> None:
        """Delete this run's superseded versions after the grace period."""
        candidates = self._own[: max(len(self._own) - self.grace, 0)]
        snapshot_indices = [
            i for i, name in enumerate(candidates) if self._version(name).whole
        ]
        for name in candidates[: max(snapshot_indices, default=0)]:
            (self._markers / name).remove()
            (self.root / name).remove()
            self._own.remove(name)


class ChangeMerger:
    """Builds upsert and delete records and merges them into a table. Key matching is null-safe."""

    def __init__(self, spark: SparkSession, schema: StructType, keys: Sequence[str]):
        self.spark = spark
        self.schema = schema
        self.keys = StructType([schema[name] for name in keys])

    def of(
        self, batch: Batch, updates_df: DataFrame, removed: DataFrame | None
    ) -> DataFrame:
        """Build a batch's change records. An upsert overrides a delete of the same key."""
        changes_df = conform_to_schema(updates_df, self.schema).withColumn(
            "_removed", lit(False)
        )
        if removed is not None:
            deletes_df = conform_to_schema(removed, self.keys).withColumn(
                "_removed", lit(True)
            )
            changes_df = union_all([changes_df, deletes_df])
        return changes_df.withColumn("_batch", lit(batch.number).cast(BIGINT))

    def applied(
        self,
        base_paths: Sequence[str],
        delta_paths: Sequence[str],
        pending_df: DataFrame | None = None,
    ) -> DataFrame:
        """Merge stored deltas and ``pending_df`` into the base and return the latest row per key.

        Only the changes are aggregated, never the large base table.
        """
        base_df = self._scan(base_paths)
        if not delta_paths and pending_df is None:
            return base_df
        changes_df = (
            self._scan(delta_paths)
            if pending_df is None
            else self._scan(delta_paths).unionByName(pending_df)
        )
        key = F.struct(*self.keys.names).alias("_key")
        precedence = F.struct("_batch", ~col("_removed"))
        unchanged_df = (
            base_df.select("*", key)
            .join(changes_df.select(key), "_key", "anti")
            .drop("_key")
        )
        latest_df = changes_df.groupBy(key).agg(
            max_by(F.struct("*"), precedence).alias("_row")
        )
        return unchanged_df.unionByName(
            latest_df.select("_row.*").filter(~col("_removed"))
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schema, *_CHANGE_METADATA_SCHEMA])
        if not paths:
            return create_literal_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)


class KeyedTable:
    """A moderately sized merge-on-read table with one row per key and atomic upserts.

    Upserts write deltas that are merged with the base snapshot at read time. Periodic compaction
    rewrites the full table to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        fold_after: int = COMPACTION_THRESHOLD,
    ):
        self.schema = schema
        self.fold_after = fold_after
        self.versions = VersionLog(spark, path)
        self._changes = ChangeMerger(spark, schema, keys)

    def read(self) -> DataFrame:
        """Read the latest committed version of the table."""
        paths = [version.path for version in self.versions.current()]
        return self._changes.applied(paths[:1], paths[1:]).select(*self.schema.names)

    def last_batch(self) -> Batch | None:
        """Return the last committed batch, if any."""
        versions = self.versions.current()
        return versions[-1].batch if versions else None

    def upsert(
        self, updates_df: DataFrame, batch: Batch, removed: DataFrame | None = None
    ) -> bool:
        """Delete the ``removed`` keys and upsert ``updates_df``, whose keys must be unique.

        Returns False without writing if the batch is already committed.
        """
        paths = [version.path for version in self.versions.current()]
        if not paths:
            return self.replace(updates_df, batch)
        changes_df = self._changes.of(batch, updates_df, removed)
        if len(paths) > self.fold_after:
            return self.replace(
                self._changes.applied(paths[:1], paths[1:], changes_df), batch
            )
        return self._publish(changes_df, batch, whole=False)

    def replace(self, df: DataFrame, batch: Batch) -> bool:
        """Overwrite the table with ``df``, unless the batch is already committed."""
        return self._publish(conform_to_schema(df, self.schema), batch, whole=True)

    def _publish(self, df: DataFrame, batch: Batch, whole: bool) -> bool:
        if self.versions.has(batch):
            return False
        self.versions.publish(batch, lambda path: write_parquet(df, path), whole)
        return True
