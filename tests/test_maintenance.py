import json
from datetime import timedelta
from itertools import pairwise
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import broadcast, col, spark_partition_id

from tests.faults import crash_in, drop_last_commit
from tests.rows import (
    NOW,
    append_parquet_file,
    create_df,
    message,
    movement,
    sale,
    sale_event,
    collect_sorted,
    utc,
    values,
)
from tests.stated import assert_matches_sql
from tillflow.feeds.added_fields import AddedFields
from tillflow.feeds.jobs import TILL_FIELDS
from tillflow.feeds.load import FeedLoader
from tillflow.feeds.rules import LoadRules
from tillflow.functions.clock import WEEK
from tillflow.maintenance import months, upkeep
from tillflow.maintenance.jobs import compact_live_tables, update_daily_summary
from tillflow.maintenance.products import StoredCatalog
from tillflow.maintenance.sql import MONTHLY_STATS_BY_STAGE
from tillflow.maintenance.summary import DailySummary
from tillflow.paths import SharedPath
from tillflow.schemas import MESSAGE, SALES, WAREHOUSE
from tillflow.sinks.tables import EventTable, Store
from tillflow.sources.extract import Extract
from tillflow.sources.topics import ArchivedTopic
from tillflow.streaming.totals import build_live_monthly_row_counts

# Crash a rewrite before its manifest exists, while moving in new files, at commit, and while
# moving out old files.
CRASH_POINTS = [("move_to", 0), ("move_to", 1), ("touch", 0), ("move_to", 4)]


@pytest.fixture
def table(spark, odd_extract, tmp_path):
    """Return a table of edge-case stock movements with several files per month partition."""
    movements = EventTable(spark, f"{tmp_path}/movements", WAREHOUSE)
    movements.append(Extract(spark, odd_extract).movements().repartition(4))
    return movements


def list_partition_files(table, month="*"):
    return sorted(Path(table.root.path).glob(f"event_month={month}/*.parquet"))


def test_compaction_preserves_data_and_writes_one_file_per_small_partition(
    table, tmp_path
):
    files_before = list_partition_files(table)
    compacted = months.compact(table, f"{tmp_path}/compacted")

    assert collect_sorted(compacted.read()) == collect_sorted(table.read())
    assert (
        len(list_partition_files(compacted))
        == len({file.parent for file in files_before})
        < len(files_before)
    )
    assert list_partition_files(table) == files_before
    with pytest.raises(FileExistsError):
        months.compact(table, table.root.path)


def test_recompaction_rewrites_only_partition_with_late_row(spark, table, tmp_path):
    compacted = months.compact(table, f"{tmp_path}/compacted")
    files_before = list_partition_files(compacted)
    assert (
        list_partition_files(months.compact(table, compacted.root.path)) == files_before
    )

    table.append(create_df(spark, WAREHOUSE.row_schema, [movement(utc("2024-12-24"))]))
    with crash_in(SharedPath, "move_to", after=1):
        months.compact(table, compacted.root.path)
    months.compact(table, compacted.root.path)
    rewritten_files = set(list_partition_files(compacted)) - set(files_before)
    assert [file.parent.name for file in rewritten_files] == ["event_month=202412"]
    assert collect_sorted(compacted.read()) == collect_sorted(table.read())


def test_large_partition_is_compacted_into_sorted_non_overlapping_files(
    table, tmp_path
):
    compacted = months.compact(table, f"{tmp_path}/compacted", file_bytes=10_000)
    times_per_file = sorted(
        pq.read_table(file)["event_time"].to_pylist()
        for file in list_partition_files(compacted, 202502)
    )
    assert len(times_per_file) > 1
    assert all(
        prev <= curr
        for prev, curr in pairwise(time for times in times_per_file for time in times)
    )


def test_compacted_table_is_not_published_when_verification_fails(table, tmp_path):
    with pytest.raises(RuntimeError, match="row counts differ"):
        months.verify_months(table.read(), table.read().distinct())
    with crash_in(months, "verify_months"):
        months.compact(table, f"{tmp_path}/compacted")
    assert EventTable(table.spark, f"{tmp_path}/compacted", WAREHOUSE).read().isEmpty()


@pytest.mark.parametrize("crash", CRASH_POINTS)
def test_interrupted_deduplication_is_atomic_and_retryable(table, crash):
    def get_february_ids():
        return values(table.read().filter("event_month = 202502"), "event_id")

    def list_other_files():
        return set(list_partition_files(table)) - set(
            list_partition_files(table, 202502)
        )

    ids_before = get_february_ids()
    other_files_before = list_other_files()
    unique_ids = sorted(set(ids_before))
    other_row_count = table.read().count() - len(ids_before)
    with crash_in(SharedPath, *crash):
        upkeep.deduplicate_month(table, 202502)
    assert get_february_ids() == (
        unique_ids if crash == CRASH_POINTS[-1] else ids_before
    )
    assert table.read().filter("event_month <> 202502").count() == other_row_count

    upkeep.deduplicate_month(table, 202502)
    assert (get_february_ids(), list_other_files()) == (unique_ids, other_files_before)


def test_reads_are_consistent_throughout_compaction(spark, tmp_path):
    table = EventTable(spark, str(tmp_path), WAREHOUSE)
    for _ in range(2):
        table.append(
            create_df(
                spark, WAREHOUSE.row_schema, [movement(), movement(utc("2024-05-05"))]
            )
        )
    expected_rows = collect_sorted(table.read())
    original_move = SharedPath.move_to

    def move_and_read(*paths):
        original_move(*paths)
        assert collect_sorted(table.read()) == expected_rows

    with patch("tillflow.sinks.batches._MOVES_AT_ONCE", 1):
        with patch.object(SharedPath, "move_to", move_and_read):
            assert upkeep.compact_in_place(table) == [202405, 202503]
    assert (
        len(list_partition_files(table)) == 2
        and collect_sorted(spark.read.parquet(str(tmp_path))) == expected_rows
    )


def test_row_appended_during_compaction_is_preserved_for_next_run(spark, table):
    count_before = table.read().count()
    original_verify = upkeep.verify_rows

    def append_and_verify(*dfs):
        table.append(
            create_df(spark, WAREHOUSE.row_schema, [movement(utc("2024-12-24"))])
        )
        original_verify(*dfs)

    with patch.object(upkeep, "verify_rows", append_and_verify):
        upkeep.compact_in_place(table)
    other_files = set(list_partition_files(table)) - set(
        list_partition_files(table, 202412)
    )
    assert (
        upkeep.compact_in_place(table) == [202412]
        and upkeep.compact_in_place(table) == []
    )
    assert table.read().count() == count_before + 1
    assert len(set(list_partition_files(table)) - other_files) == 1


def test_compacting_late_rows_does_not_rewrite_full_files(spark, tmp_path):
    table = EventTable(spark, str(tmp_path), WAREHOUSE)
    files_per_run = []
    for _ in range(2):
        table.append(
            create_df(
                spark, WAREHOUSE.row_schema, [movement(), movement()]
            ).repartition(2)
        )
        upkeep.compact_in_place(table, file_bytes=100)
        files_per_run.append(set(list_partition_files(table)))
    assert files_per_run[0] < files_per_run[1] and len(files_per_run[1]) == 2


def test_each_compaction_task_reads_single_month(table):
    original_write, task_months = table.write_to, []

    def record_tasks_and_write(output_dir, df):
        task_months.extend(
            set(collect_sorted(df.select(spark_partition_id(), "event_month")))
        )
        return original_write(output_dir, df)

    with patch.object(table, "write_to", record_tasks_and_write):
        compacted_months = upkeep.compact_in_place(table)
    assert (
        len({task for task, _ in task_months})
        == len(task_months)
        == len(compacted_months)
        > 1
    )


def test_compaction_splits_by_row_limit_and_keeps_full_files_after_late_row(
    spark, tmp_path
):
    table = EventTable(spark, str(tmp_path), WAREHOUSE)
    march_df, february_df = (
        create_df(spark, WAREHOUSE.row_schema, [movement(time)])
        for time in (NOW, NOW - WEEK)
    )
    replicated_df = spark.range(750_000).crossJoin(broadcast(march_df))
    table.append(
        replicated_df.withColumn("product_id", col("id") % 3)
        .drop("id")
        .union(february_df)
    )
    assert upkeep.compact_in_place(table) == [202502, 202503]
    full_files = list_partition_files(table, 202503)
    ids_per_file = sorted(
        pq.read_table(file)["product_id"].to_pylist() for file in full_files
    )
    assert max(map(len, ids_per_file)) <= 500_000
    assert ids_per_file[0] + ids_per_file[1] == sorted([0, 1, 2] * 250_000)

    table.append(march_df)
    assert upkeep.compact_in_place(table) == [202503]
    assert (
        set(full_files) < set(list_partition_files(table))
        and len(list_partition_files(table)) == 4
    )
    assert table.read().count() == 750_002


def test_compaction_raises_instead_of_dropping_unknown_columns(spark, tmp_path):
    df = create_df(spark, SALES.row_schema, [sale()]).selectExpr("*", "7 AS message_id")
    Store(spark, str(tmp_path), traced_by=["message_id"]).tables[SALES].append(df)
    with pytest.raises(ValueError, match="message_id"):
        upkeep.compact_in_place(Store(spark, str(tmp_path)).tables[SALES])


def test_maintenance_does_not_cause_double_counting_in_downstream_stream(
    spark, tmp_path
):
    table = EventTable(spark, f"{tmp_path}/sales", SALES)
    duplicate_sale = sale()

    def ingest_and_get_stream_counts(*sales):
        table.append(create_df(spark, SALES.row_schema, sales))
        table.keep_arrivals()
        upkeep.deduplicate_month(table, 202503)
        upkeep.compact_in_place(table)
        consumer = build_live_monthly_row_counts(
            table.follow(f"{tmp_path}/live/progress"), f"{tmp_path}/live"
        )
        consumer.drain()
        return collect_sorted(consumer.read())

    assert ingest_and_get_stream_counts(duplicate_sale, duplicate_sale, sale()) == [
        (202503, 3)
    ]
    assert ingest_and_get_stream_counts(sale()) == [(202503, 4)]
    assert table.read().count() == 3


def test_live_compaction_preserves_counts_and_writes_one_file_per_month(
    spark, odd_extract, empty_extract
):
    for data_dir in (odd_extract, empty_extract):
        stages_df = compact_live_tables(spark, data_dir)
        assert_matches_sql(
            stages_df.drop("file_count"), MONTHLY_STATS_BY_STAGE, data_dir
        )
        assert set(values(stages_df.filter("stage IN (2, 4)"), "file_count")) <= {1}


@pytest.mark.parametrize("crash", [("move_to", 0), ("move_to", 2), ("touch", 0)])
def test_interrupted_archiving_causes_no_data_loss_or_duplicates(
    spark, table, tmp_path, crash
):
    expected_rows = collect_sorted(table.read())
    archive = EventTable(spark, f"{tmp_path}/archive", WAREHOUSE)

    def run_archiving():
        return upkeep.archive_expired(
            table, archive.root.path, timedelta(7), utc("2025-02-08")
        )

    with crash_in(SharedPath, *crash):
        run_archiving()
    assert collect_sorted(table.read()) == expected_rows
    run_archiving()
    assert run_archiving() == {}
    assert collect_sorted(table.read().union(archive.read())) == expected_rows
    assert min(values(table.read(), "event_month")) == 202502
    assert max(values(archive.read(), "event_month")) == 202501


def test_rows_stay_in_live_table_when_archive_verification_fails(table, tmp_path):
    with pytest.raises(RuntimeError, match="differ"):
        months.verify_rows(table.read(), table.read().replace("supply", "write_off"))
    files_before = list_partition_files(table)
    with crash_in(upkeep, "verify_rows"):
        upkeep.archive_expired(table, f"{tmp_path}/archive", timedelta(7), NOW)
    assert (
        list_partition_files(table) == files_before
        and not (tmp_path / "archive").exists()
    )


def test_backfill_extracts_only_string_values_and_is_applied_once(spark, tmp_path):
    cases = {
        '"app_version": "1", "app_version": "2\\u00e9", "device": {"model": "X"}': (
            "2é",
            "X",
        ),
        '"app_version": 3, "device": {"model": 4}': (None, None),
        '"App_Version": "5", "device": "{\\"model\\": \\"Y\\"}"': (None, None),
        '"device": "z", "device": {"model": 1, "model": "Z"}': (None, "Z"),
        '"app_version": "", "device": [{"model": "W"}]': ("", None),
    }
    topic = ArchivedTopic(f"{tmp_path}/topic")
    payloads = (
        f"{json.dumps(sale_event())[:-1]}, {extra_json}}}" for extra_json in cases
    )
    append_parquet_file(topic.path, MESSAGE, map(message, payloads))

    def create_store(added_fields):
        return Store(
            spark,
            f"{tmp_path}/store",
            traced_by=["message_id"],
            added=added_fields.schema,
        )

    FeedLoader(
        SALES, topic, create_store(AddedFields()), LoadRules(added=AddedFields())
    ).drain()
    table = create_store(TILL_FIELDS).tables[SALES]
    rows_before = collect_sorted(table.read())
    with crash_in(SharedPath, "touch"):
        upkeep.backfill_fields(table, topic.read(spark), TILL_FIELDS)
    assert collect_sorted(table.read()) == rows_before and set(
        values(table.read(), "app_version")
    ) == {None}

    upkeep.backfill_fields(table, topic.read(spark), TILL_FIELDS)
    backfilled_rows = collect_sorted(table.read(), "message_id", *TILL_FIELDS.paths)
    assert [row[1:] for row in backfilled_rows] == list(cases.values())
    assert [row[:-3] for row in collect_sorted(table.read())] == [
        row[:-3] for row in rows_before
    ]
    assert (table.root / "_replaced").count() == 1


def test_daily_summary_counts_each_new_file_once_regardless_of_processing_time(
    spark, tmp_path
):
    def ingest_and_get_summary(*processing_times):
        sales = [sale(processing_time=time) for time in processing_times]
        append_parquet_file(tmp_path / "stored_sales.parquet", SALES.row_schema, sales)
        summary_df = update_daily_summary(
            spark, str(tmp_path), output=f"{tmp_path}/summary"
        )
        return collect_sorted(summary_df, "row_count", "outcome")

    assert ingest_and_get_summary(NOW) == [(1, "inserted")]
    assert ingest_and_get_summary(NOW) == [(2, "inserted")]
    assert ingest_and_get_summary(utc("2025-01-01"), NOW) == [(4, "updated")]
    drop_last_commit(
        DailySummary(Extract(spark, tmp_path).sales(), f"{tmp_path}/summary")
    )
    assert ingest_and_get_summary() == [(4, "updated")]


def test_catalog_upsert_is_idempotent(spark, odd_extract, tmp_path):
    extract = Extract(spark, odd_extract)
    catalog = StoredCatalog(spark, str(tmp_path))
    catalog.create(extract.catalog())
    catalog.upsert_from(extract.sales())
    first_run_rows = collect_sorted(catalog.read().drop("outcome"))

    catalog.create(extract.catalog())
    catalog.upsert_from(extract.sales())
    assert repr(collect_sorted(catalog.read().drop("outcome"))) == repr(first_run_rows)
