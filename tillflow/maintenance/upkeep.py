"""In-place maintenance of a live table: compaction, deduplication, retention and backfills.

Each job rewrites only the files that existed when it started, so loads can run concurrently.
Rewrites are atomic for readers and invisible to incremental consumers. An interrupted job is
completed by the next one. Run only one maintenance job per table at a time.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, lit, struct, zeroifnull

from tillflow.feeds.added_fields import AddedFields
from tillflow.functions.clock import to_utc
from tillflow.maintenance.months import (
    TARGET_FILE_BYTES,
    repartition_by_time_range,
    verify_rows,
)
from tillflow.operators.frames import union_all
from tillflow.operators.ranking import first_per_key
from tillflow.paths import SharedPath
from tillflow.sinks.batches import move_all
from tillflow.sinks.tables import EventTable
from tillflow.workspace import materialize, scratch

# Compaction does not split a month into files with fewer rows than this.
MIN_FILE_ROWS = 100_000
# One task reads and sorts all rows of a file, and compressed size is a poor proxy for that cost.
TARGET_FILE_ROWS = 500_000

_COMPACTED_PREFIX = "merged-"


def compact_in_place(
    table: EventTable,
    file_bytes: int = TARGET_FILE_BYTES,
    file_rows: int = TARGET_FILE_ROWS,
) -> list[int]:
    """Compact newly loaded files into a few sorted files and return the rewritten months.

    Each output file is written by its own task and holds up to about ``file_bytes`` or
    ``file_rows``. Previously compacted files that are at least half full are skipped, so a
    late-arriving row does not trigger a rewrite of its whole month.
    """

    def is_compacted(file: SharedPath) -> bool:
        return file.name.startswith(_COMPACTED_PREFIX)

    candidates = {
        month: files
        for month, files in table.files_by_month().items()
        if not all(map(is_compacted, files))
    }
    if not candidates:
        return []
    row_counts = _count_rows_by_file(table.read_files(_flatten_files(candidates)))

    def should_skip(month: int, file: SharedPath) -> bool:
        has_enough_rows = row_counts[month, file.name] >= max(
            file_rows / 2, MIN_FILE_ROWS
        )
        return is_compacted(file) and (has_enough_rows or file.size() >= file_bytes / 2)

    to_compact = {
        month: [file for file in candidates[month] if not should_skip(month, file)]
        for month in candidates
    }

    def estimate_file_count(month: int) -> int:
        num_bytes = sum(file.size() for file in to_compact[month])
        num_rows = sum(row_counts[month, file.name] for file in to_compact[month])
        return math.ceil(
            min(
                max(num_bytes / file_bytes, num_rows / file_rows),
                num_rows / MIN_FILE_ROWS,
            )
        )

    def write_compacted(staging_dir: SharedPath) -> None:
        file_counts = {month: estimate_file_count(month) for month in to_compact}
        written = table.write_to(
            staging_dir, _repartition_by_output_file(table, to_compact, file_counts)
        )
        verify_rows(table.read_files(_flatten_files(to_compact)), written)
        files = (
            (month_dir, file)
            for month_dir in staging_dir.children()
            for file in month_dir.children()
        )
        move_all(
            [
                (file, month_dir / f"{_COMPACTED_PREFIX}{file.name}")
                for month_dir, file in files
            ]
        )

    table.replace(_flatten_files(to_compact), write_compacted)
    return list(to_compact)


def deduplicate_month(table: EventTable, month: int) -> None:
    """Rewrite one month partition, keeping only the first delivery of each event."""
    if files := table.files_by_month(lambda event_month: event_month == month).get(
        month
    ):
        deduplicated = first_per_key(
            table.read_files(files), "event_id", ["processing_time"]
        )
        table.replace(
            files, lambda staging_dir: table.write_to(staging_dir, deduplicated)
        )


def archive_expired(
    table: EventTable, path: str, retention: timedelta, as_of: datetime | None = None
) -> dict[int, int]:
    """Move the months that ended more than ``retention`` ago to the table at ``path``.

    Rows are removed from the live table only after their copies are verified. Late-arriving rows
    are appended to months that are already archived. Returns the number of rows moved per month.
    """
    cutoff_month = int(f"{to_utc(as_of) - retention:%Y%m}")
    expired_files = _flatten_files(
        table.files_by_month(lambda month: month < cutoff_month)
    )
    if not expired_files:
        return {}
    rows = table.read_files(expired_files)
    archived_counts = _count_rows_by_month(rows)
    writer = _make_verified_writer(table, table.gathered(rows), rows)
    table.replace(expired_files, writer, SharedPath(table.spark, path))
    return archived_counts


def backfill_fields(table: EventTable, messages: DataFrame, added: AddedFields) -> None:
    """Backfill the added columns in rows with an older schema version from their source messages.

    The table must store each row's ``message_id``, and its ``shard_id`` unless message ids are
    unique across shards. Only files in which a value changes are rewritten.
    """
    join_keys = ["message_id", *({"shard_id"} & set(table.schema.names))]
    files_by_month = table.files_by_month()
    files = {
        (month, file.name): file
        for month in files_by_month
        for file in files_by_month[month]
    }
    if not files or not added.paths:
        return
    old_schema_rows = (
        table.read_files(list(files.values()))
        .filter(zeroifnull("schema_version") < added.version)
        .select(*join_keys, *added.paths, "event_month", "_metadata.file_name")
    )
    source_values = struct(
        *(value.alias(name) for name, value in added.values().items())
    )
    needs_backfill = (
        col(name).isNull() & col("sent")[name].isNotNull() for name in added.paths
    )
    with scratch():
        updates = old_schema_rows.join(
            messages.select(*join_keys, source_values.alias("sent")), join_keys
        )
        updates = materialize(updates.filter(reduce(or_, needs_backfill)), "fills")
        file_keys = updates.select("event_month", "file_name").distinct()
        affected_files = [files[file_key] for file_key in file_keys.collect()]
        if not affected_files:
            return
        rows = table.read_files(affected_files)
        values = updates.groupBy(*join_keys).agg(F.min("sent").alias("sent"))
        backfilled = rows.join(values, join_keys, "left").withColumns(
            {name: coalesce(name, col("sent")[name]) for name in added.paths}
        )
        table.replace(
            affected_files,
            _make_verified_writer(table, backfilled, rows.drop(*added.paths)),
        )


def _repartition_by_output_file(
    table: EventTable,
    files_by_month: Mapping[int, Sequence[SharedPath]],
    file_counts: Mapping[int, int],
) -> DataFrame:
    """Read the given files and repartition each month into one partition per output file."""
    single_file_months = {
        month: files
        for month, files in files_by_month.items()
        if file_counts[month] <= 1
    }
    dfs = [
        repartition_by_time_range(table.read_files(files), file_counts[month])
        for month, files in files_by_month.items()
        if month not in single_file_months
    ]
    # Spark runs a union of single partitions as one task, so single-file months share a shuffle.
    if single_file_months:
        partition_id = (
            array_position(lit(list(single_file_months)), col("event_month")) - 1
        ).cast("int")
        dfs.append(
            table.read_files(_flatten_files(single_file_months)).repartitionById(
                len(single_file_months), partition_id
            )
        )
    return union_all(dfs)


def _make_verified_writer(
    table: EventTable, rows: DataFrame, expected: DataFrame
) -> Callable[[SharedPath], None]:
    return lambda staging_dir: verify_rows(expected, table.write_to(staging_dir, rows))


def _flatten_files(
    files_by_month: Mapping[int, Sequence[SharedPath]],
) -> list[SharedPath]:
    return [file for files in files_by_month.values() for file in files]


def _count_rows_by_month(rows: DataFrame) -> dict[int, int]:
    return dict(rows.groupBy("event_month").count().collect())


def _count_rows_by_file(rows: DataFrame) -> Counter[tuple[int, str]]:
    counts = rows.groupBy("event_month", "_metadata.file_name").count().collect()
    return Counter({(month, unquote(name)): count for month, name, count in counts})
