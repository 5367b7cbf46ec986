"""Ingestion tables: one month-partitioned event table per feed, plus the quarantine table."""

from collections.abc import Callable, Sequence
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tillflow.arrivals import build_numeric_range_glob, build_unread_hours_glob
from tillflow.functions.clock import to_utc_date, to_utc_month
from tillflow.operators.frames import conform_to_schema, filter_since
from tillflow.paths import SharedPath
from tillflow.schemas import FEEDS, MESSAGE, QUARANTINE, Feed
from tillflow.session import create_literal_df
from tillflow.sinks.batches import Batch, BatchFolder, land_files
from tillflow.sinks.catalog import Namespace
from tillflow.sinks.parquet import write_parquet
from tillflow.sinks.rewrites import RewriteManager
from tillflow.sources.files import ARRIVAL_DATED_OPTIONS, stream_files
from tillflow.workspace import make_unique_path

FILE_ORDER = ("event_time", "product_id")

_ARRIVALS_DIR = "_arrivals"


class AppendTable:
    """A plain partitioned Parquet table, readable by any engine, with exactly-once appends."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_column: str,
        sort_columns: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = SharedPath(spark, path)
        self.schema = schema
        self.partition_column = partition_column
        self.file_order = sort_columns
        self._batches = BatchFolder(self.root)

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later appends are not visible in the result."""
        if not self.root.exists():
            return create_literal_df(self.spark, self.schema)
        return self._reader().parquet(self.root.path)

    def read_files(self, paths: Sequence[SharedPath]) -> DataFrame:
        """Read the given files or partitions without listing the rest of the table."""
        if not paths:
            return create_literal_df(self.spark, self.schema)
        return (
            self._reader().option("basePath", self.root.path).parquet(*map(str, paths))
        )

    def partition(self, value: int | str) -> SharedPath:
        """Return the directory for a partition value."""
        return self.root / f"{self.partition_column}={value}"

    def has(self, batch: Batch) -> bool:
        """Return whether the batch has been committed."""
        return self._batches.has(batch)

    def append(
        self, df: DataFrame, batch: Batch | None = None, gather: bool = False
    ) -> bool:
        """Append rows idempotently. A replayed ``batch`` returns False without evaluating ``df``.

        Nearly all rows in a load belong to one partition, so by default each task sorts and writes
        its rows without a shuffle. If partitions are spread across all tasks, set ``gather`` to
        rebalance and avoid small files. Large partitions are still split.
        """
        df = self.gathered(df.select(*self.schema.names)) if gather else df
        return self._batches.add(
            batch or Batch.one_off(),
            lambda path: self._stage(SharedPath(self.spark, path), df),
            self._announce,
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to reduce the number of output files."""
        return df.hint("rebalance", self.partition_column)

    def write_to(self, output_dir: SharedPath, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new directory using this table's layout and read it back."""
        self._write(output_dir, df)
        return self._reader().parquet(output_dir.path)

    def _write(self, output_dir: SharedPath, df: DataFrame) -> None:
        sort_columns = self.partition_column, *self.file_order
        sorted_df = conform_to_schema(df, self.schema).sortWithinPartitions(
            *sort_columns
        )
        write_parquet(sorted_df, output_dir.path, self.partition_column)

    def _stage(self, staging_dir: SharedPath, df: DataFrame) -> None:
        self._write(staging_dir, df)

    def _announce(self, staging_dir: SharedPath) -> None:
        """Hook called after a batch's files are moved from ``staging_dir`` into the table."""

    def _reader(self):
        # Spark treats two reads of a directory as the same relation even if their file listings
        # differ, and would reuse one result for the other. A unique option keeps them distinct.
        return self.spark.read.schema(self.schema).option("listing", uuid4().hex)


class EventTable(AppendTable):
    """A feed's typed events, partitioned by month and sorted by time within each file.

    With the arrival log enabled, each appended batch is also copied to an hourly directory. Streams
    read these copies, so maintenance jobs can rewrite partitions without causing double counting.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        feed: Feed,
        namespace: Namespace | None = None,
        extra_columns: Sequence[StructField] = (),
    ):
        *data_fields, month_field = feed.table_schema
        schema = StructType([*data_fields, *extra_columns, month_field])
        super().__init__(spark, path, schema, month_field.name, FILE_ORDER)
        self.feed = feed
        self.namespace = namespace
        self.rewrites = RewriteManager(self.root)
        self._arrivals = self.root / _ARRIVALS_DIR

    def read(self, start: datetime | None = None) -> DataFrame:
        """Read a snapshot, pruning months before that of ``start`` without listing their files."""
        if start is None:
            return self.rewrites.settled(super().read)
        start_month = int(f"{start:%Y%m}")
        partitions = [
            path for month, path in self.months().items() if month >= start_month
        ]
        return self.rewrites.settled(lambda: self.read_files(partitions))

    def follow(
        self, checkpoint_dir: str | None = None, start: datetime | None = None
    ) -> DataFrame:
        """Stream appended rows, optionally limited to events at or after ``start``.

        Given the consumer's ``checkpoint_dir``, fully processed hours are not listed again. A table
        without an arrival log is streamed from its data files, so it must not be rewritten.
        """
        path, options = self.root, None
        if self._arrivals.exists():
            path = self._arrivals / build_unread_hours_glob(self.spark, checkpoint_dir)
            options = ARRIVAL_DATED_OPTIONS
        if start and (options or self.months()):
            path /= f"event_month={build_numeric_range_glob(f'{start:%Y%m}')}"
        df = stream_files(self.spark, path.path, self.schema[:-1], options=options)
        return filter_since(df, start) if start else df

    def keep_arrivals(self) -> None:
        """Enable the arrival log and backfill it with existing rows. Ingestion must be stopped."""
        if self._arrivals.exists():
            return
        staging_dir = self.root / f"_first-arrivals-{uuid4().hex}"
        (staging_dir / "hours").make_folder()
        if self.months():
            self._write(staging_dir / "rows", self.read())
            land_files(staging_dir / "rows", staging_dir / "hours")
        (staging_dir / "hours").move_to(self._arrivals)
        staging_dir.remove()

    def files_by_month(
        self, month_filter: Callable[[int], bool] = lambda month: True
    ) -> dict[int, list[SharedPath]]:
        """Finish any interrupted rewrites, then list data files by month for maintenance."""
        self.rewrites.finish_interrupted()
        return {
            month: path.children()
            for month, path in self.months().items()
            if month_filter(month)
        }

    def replace(
        self,
        files: Sequence[SharedPath],
        write_fn: Callable[[SharedPath], object],
        target: SharedPath | None = None,
    ) -> None:
        """Atomically replace ``files`` with those ``write_fn`` writes to a staging directory."""
        stored_columns = self.spark.read.parquet(
            *map(str, files), mergeSchema=True
        ).columns
        if unknown_columns := set(stored_columns) - set(self.schema.names):
            raise ValueError(
                f"rewriting {self.root} would lose the columns {sorted(unknown_columns)}"
            )
        self.rewrites.replace(files, write_fn, target)

    def append(
        self, df: DataFrame, batch: Batch | None = None, gather: bool = False
    ) -> bool:
        """Append rows to their event-month partitions, however late they arrive."""
        return super().append(
            df.withColumn("event_month", to_utc_month("event_time")), batch, gather
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by day so that each file in a large month covers a narrow time range."""
        return (
            df.withColumn("_day", to_utc_date("event_time"))
            .hint("rebalance", "_day")
            .drop("_day")
        )

    def months(self) -> dict[int, SharedPath]:
        """Return the partition directory for each month."""
        entries = ((path.name.partition("="), path) for path in self.root.children())
        return {
            int(month): path
            for (column, _, month), path in entries
            if column == "event_month"
        }

    def _stage(self, staging_dir: SharedPath, df: DataFrame) -> None:
        self._write(staging_dir, df)
        if self._arrivals.exists() and staging_dir.children():
            staged_df = self._reader().parquet(staging_dir.path)
            write_parquet(
                staged_df, (staging_dir / _ARRIVALS_DIR).path, self.partition_column
            )

    def _announce(self, staging_dir: SharedPath) -> None:
        land_files(staging_dir / _ARRIVALS_DIR, self._arrivals)
        if self.namespace and (
            partitions := [path.name for path in staging_dir.children()]
        ):
            self.namespace.add_partitions(self.feed.table, partitions)


class Store:
    """Both event tables, the quarantine table and the feed checkpoints under one root directory.

    ``traced_by`` lists message columns, such as ``message_id``, that are stored with each event
    to trace it back to its source topic. ``added`` defines additional event table columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        namespace: Namespace | None = None,
        traced_by: Sequence[str] = (),
        added: Sequence[StructField] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.namespace = namespace
        extra_columns = [*(MESSAGE[name] for name in traced_by), *added]
        self.tables = {
            feed: EventTable(
                spark, f"{self.path}/{feed.table}", feed, namespace, extra_columns
            )
            for feed in FEEDS
        }
        self.quarantine = AppendTable(
            spark, f"{self.path}/quarantine", QUARANTINE, "feed"
        )
        self.waiting = {
            feed: BatchFolder(
                SharedPath(spark, f"{self.path}/waiting/{feed.name}"), by_hour=True
            )
            for feed in FEEDS
        }

    def set_up(self) -> list[str]:
        """Initialize the store and list its tables, without accessing topics or modifying rows."""
        for table in self.tables.values():
            table.keep_arrivals()
        self.register()
        return (
            self.namespace.tables()
            if self.namespace
            else [feed.table for feed in FEEDS]
        )

    def register(self) -> None:
        """Register event tables that exist in storage but are missing from the catalog."""
        existing_tables = [
            table for table in self.tables.values() if table.root.exists()
        ]
        if self.namespace and existing_tables:
            self.namespace.create(f"{self.path}/namespace")
            for table in existing_tables:
                self.namespace.create_table(
                    table.feed.table,
                    table.schema,
                    table.root.path,
                    table.partition_column,
                )

    def progress(self, consumer: str) -> str:
        """Return the checkpoint directory for a streaming consumer."""
        return f"{self.path}/progress/{consumer}"


def get_job_store(
    spark: SparkSession, output: str | None, traced_by: Sequence[str] = ()
) -> Store:
    """Return the store at ``output``, initialized for streaming, or a temporary store if unset."""
    store = Store(
        spark, output or make_unique_path(spark, "store"), traced_by=traced_by
    )
    if output:
        store.set_up()
    return store
