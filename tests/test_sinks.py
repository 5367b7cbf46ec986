import random
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from tests.faults import crash_in, corrupt_files
from tests.rows import create_df, in_order, sale, collect_sorted, utc, values
from tillflow.paths import SharedPath
from tillflow.schemas import BIGINT, SALES, TEXT, struct
from tillflow.session import overriding
from tillflow.sinks.batches import Batch, BatchFolder
from tillflow.sinks.catalog import temporary_namespace
from tillflow.sinks.days import DailyTable
from tillflow.sinks.tables import Store
from tillflow.sinks.versions import KeyedTable, VersionLog
from tillflow.workspace import get_shared_folder

ENTRY_SCHEMA = struct(key=TEXT, value=BIGINT)


def make_file_writer(*names):
    def write(folder):
        for name in names:
            (Path(folder) / name).parent.mkdir(parents=True, exist_ok=True)
            (Path(folder) / name).touch()

    return write


@pytest.mark.parametrize(
    ("step", "after", "survivor"),
    [
        ("touch", 0, "retry"),
        ("move_to", 0, "try"),
        ("move_to", 1, "try"),
        ("touch", 1, "try"),
    ],
)
def test_batch_is_committed_exactly_once_across_retries(
    spark, tmp_path, step, after, survivor
):
    def attempt_write(name):
        folder = BatchFolder(SharedPath(spark, str(tmp_path)))
        folder.add(
            Batch("writer", 3), make_file_writer(f"part=1/{name}", f"part=2/{name}")
        )

    with crash_in(SharedPath, step, after):
        attempt_write("try")
    attempt_write("retry")
    attempt_write("needless")
    assert [file.name for file in tmp_path.glob("part=*/*")] == [survivor] * 2


def test_batch_ids_are_tracked_per_writer(spark, tmp_path):
    folder = BatchFolder(SharedPath(spark, str(tmp_path)))
    for i, batch in enumerate(
        [Batch("a", 9), Batch("a", 10), Batch("b", 0), Batch("a", 9)]
    ):
        folder.add(batch, make_file_writer(f"file-{i}"))
    assert sorted(file.name for file in tmp_path.glob("file-*")) == [
        "file-0",
        "file-1",
        "file-2",
    ]


def test_keyed_table_matches_dict_semantics_across_compactions(spark, tmp_path):
    rng, expected = random.Random(4), {}
    table = KeyedTable(spark, str(tmp_path), ENTRY_SCHEMA, ["key"], fold_after=2)
    for batch_id in range(6):
        deleted_key, *keys = rng.sample(["a", "b", "c", "", None], 3)
        updates = dict.fromkeys(keys, batch_id)
        deletes_df = create_df(spark, ENTRY_SCHEMA, [(deleted_key, None)])
        assert table.upsert(
            create_df(spark, ENTRY_SCHEMA, updates.items()),
            Batch("w", batch_id),
            deletes_df,
        )
        expected |= updates
        expected.pop(deleted_key, None)
        assert collect_sorted(table.read()) == in_order(expected.items())
        assert len(table.versions.current()) <= 3


def test_uncommitted_replayed_and_other_writer_upserts_are_not_visible(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ENTRY_SCHEMA, ["key"])
    table.upsert(create_df(spark, ENTRY_SCHEMA, [("a", 1)]), Batch("w", 0))
    snapshot_df = table.read()
    updates_df = create_df(spark, ENTRY_SCHEMA, [("a", 2)])

    with crash_in(SharedPath, "touch"):
        table.upsert(updates_df, Batch("w", 1))
    assert not table.upsert(updates_df, Batch("w", 0))
    with pytest.raises(RuntimeError, match="another writer"):
        table.upsert(updates_df, Batch("stranger", 5))
    assert collect_sorted(table.read()) == [("a", 1)]

    table.upsert(updates_df, Batch("w", 1))
    assert (collect_sorted(snapshot_df), collect_sorted(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_daily_table_reads_and_compacts_only_relevant_partitions(spark, tmp_path):
    table = DailyTable(
        spark, str(tmp_path), ENTRY_SCHEMA, ["key"], col("value") % 10, fold_after=2
    )
    table.versions.grace = 1
    table.upsert(
        create_df(spark, ENTRY_SCHEMA, [("old", 1), ("kept", 2), ("moves", 2)]),
        Batch("w", 0),
    )
    untouched_folders = table.folders()["1"]
    corrupt_files(tmp_path.glob("rows/*/day=1/*.parquet"))

    moved_df, original_df = (
        create_df(spark, ENTRY_SCHEMA, [("moves", value)]) for value in (3, 2)
    )
    assert table.upsert(moved_df, Batch("w", 1), original_df) and not table.upsert(
        original_df, Batch("w", 1)
    )
    for batch_id in range(2, 7):
        updates_df = create_df(spark, ENTRY_SCHEMA, [(None, 10 * batch_id + 2)])
        table.upsert(updates_df, Batch("w", batch_id), removed=updates_df)
        assert len(table.folders()["2"]) <= 3
    assert collect_sorted(table.read([2, 3, 4])) == [
        (None, 62),
        ("kept", 2),
        ("moves", 3),
    ]
    assert table.folders()["1"] == untouched_folders
    assert len(list(tmp_path.glob("rows/*/day=2"))) < 7


def test_daily_table_without_keys_preserves_duplicates_across_compactions(
    spark, tmp_path
):
    table = DailyTable(
        spark, str(tmp_path), ENTRY_SCHEMA, (), col("value"), fold_after=2
    )
    for batch_id in range(5):
        table.upsert(
            create_df(spark, ENTRY_SCHEMA, [("again", 1)]), Batch("w", batch_id)
        )
    assert collect_sorted(table.read()) == [("again", 1)] * 5
    assert len(table.folders()["1"]) == 2


def test_run_expires_only_its_own_superseded_versions(spark, tmp_path):
    VersionLog(spark, str(tmp_path)).publish(Batch("w", 0), make_file_writer("data"))
    versions = VersionLog(spark, str(tmp_path), grace=1)
    for batch_id in range(1, 6):
        versions.publish(
            Batch("w", batch_id), make_file_writer("data"), whole=batch_id % 2 == 1
        )
    assert sorted(int(path.name[:20]) for path in tmp_path.glob("0*")) == [0, 3, 4, 5]


def test_new_catalog_discovers_existing_month_partitions(spark, tmp_path):
    path = f"{tmp_path}/it's a store"
    Store(spark, path).tables[SALES].append(
        create_df(spark, SALES.row_schema, [sale()])
    )
    with temporary_namespace(spark) as namespace:
        store = Store(spark, path, namespace)
        store.register()
        assert namespace.tables() == ["sales"]
        assert store.set_up() == ["sales", "stock_movements"]

        snapshot_df = store.tables[SALES].read()
        store.tables[SALES].append(
            create_df(spark, SALES.row_schema, [sale(utc("2024-05-05"))])
        )
        assert values(namespace.read("sales"), "event_month") == [202405, 202503]
        assert values(snapshot_df, "event_month") == [202503]
    assert store.tables[SALES].read().count() == 2


def test_append_with_gather_writes_one_file_for_small_partition(spark, tmp_path):
    repartitioned_df = create_df(
        spark, SALES.row_schema, [sale() for _ in range(40)]
    ).repartition(8)
    table = Store(spark, str(tmp_path)).tables[SALES]
    table.append(repartitioned_df, gather=True)
    assert len(table.partition(202503).children()) == 1


def test_shared_folder_uses_configured_checkpoint_dir(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")

    cluster_session = Mock(conf={})
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_overridden_setting_is_restored_after_last_context_exits(spark):
    setting = "spark.sql.files.maxRecordsPerFile"
    with overriding(spark, setting, "5"):
        with overriding(spark, setting, "5"):
            pass
        assert spark.conf.get(setting) == "5"
    assert spark.conf.get(setting) == "0"
