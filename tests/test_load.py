"""Tests for loading topics into tables. The malformed messages are synthetic."""

import json
import os
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.faults import crash_in, drop_last_commit, corrupt_files
from tests.rows import (
    append_parquet_file,
    create_df,
    message,
    sale,
    sale_event,
    collect_sorted,
    values,
    omit_fields,
)
from tillflow.feeds.halting import ALL, HaltingLoader
from tillflow.feeds.load import FeedLoader
from tillflow.feeds.replay import replay
from tillflow.feeds.rules import LoadRules, classify
from tillflow.feeds.strict import consume_strictly
from tillflow.functions.event_time import plain_time
from tillflow.paths import SharedPath
from tillflow.schemas import MESSAGE, SALES
from tillflow.sinks.tables import AppendTable, Store
from tillflow.sources.topics import ArchivedTopic, JsonLinesTopic


class SalesFeedHarness:
    """Test topic and store. Each loader starts from on-disk state to simulate a process restart."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir

    @property
    def store(self):
        return Store(self.spark, f"{self.folder}/store")

    def send(self, *payloads):
        append_parquet_file(self.folder / "topic", MESSAGE, map(message, payloads))

    def send_newest_file_first(self, *messages):
        """Write one file per message, with modification times in reverse message order."""
        for msg in messages:
            append_parquet_file(self.folder / "topic", MESSAGE, [msg])
        for age_minutes, file in enumerate(sorted((self.folder / "topic").iterdir())):
            os.utime(file, (0, 1_700_000_000 - 60 * age_minutes))

    def loader(self, **rules):
        topic = ArchivedTopic(f"{self.folder}/topic", {"maxFilesPerTrigger": "1"})
        loader_cls = (
            HaltingLoader if rules.get("on_malformed") == "halt" else FeedLoader
        )
        return loader_cls(SALES, topic, self.store, LoadRules(**rules))

    def stored(self, column="event_id"):
        return values(self.store.tables[SALES].read(), column)

    def quarantined(self, column="reason"):
        return values(self.store.quarantine.read(), column)


@pytest.fixture
def feed(spark, tmp_path):
    return SalesFeedHarness(spark, tmp_path)


def test_first_matching_rule_determines_outcome(spark):
    cases = [
        (sale_event(), "accepted"),
        (sale_event(total=None, event_id=None), "accepted"),
        (sale_event(quantity=-1, price=None), "malformed"),
        (sale_event(price=None, event_time="never"), "dropped"),
        (omit_fields(sale_event(), "price"), "dropped"),
        (sale_event(event_time="never", total=1e300), "event_time"),
        (sale_event(discount="NaN"), "money_overflow"),
        (sale_event(price=1e7), "money_overflow"),
    ]
    messages_df = create_df(spark, MESSAGE, [message(event) for event, _ in cases])
    outcomes = collect_sorted(classify(messages_df, SALES), "message_id", "outcome")
    assert [outcome for _, outcome in outcomes] == [outcome for _, outcome in cases]


def test_rows_of_any_age_are_partitioned_by_month_and_sorted(feed):
    started_at = datetime.now(UTC).replace(microsecond=0)
    feed.send(
        *(
            sale_event(event_time=f"2025-02-0{n % 3 + 1}", product_id=9 - n)
            for n in range(9)
        )
    )
    feed.send(
        sale_event(event_time="2024-01-31 23:59:59.9"),
        sale_event(event_time="2031-05-01"),
    )
    feed.loader().drain()

    files = sorted(
        Path(feed.store.tables[SALES].root.path).glob("event_month=*/*.parquet")
    )
    assert [file.parent.name[-6:] for file in files] == ["202401", "202502", "203105"]
    february = pq.read_table(files[1], columns=["event_time", "product_id"])
    assert february == february.sort_by(
        [(name, "ascending") for name in february.column_names]
    )
    assert pq.read_metadata(files[1]).row_group(0).column(2).statistics.has_min_max
    assert all(
        started_at <= time <= datetime.now(UTC)
        for time in feed.stored("processing_time")
    )


def test_paused_feed_consumes_nothing_and_resumes_from_checkpoint(feed):
    feed.send(sale_event(event_id="a"))
    loader = feed.loader()
    assert not loader.is_running and feed.stored() == []

    loader.resume("100 milliseconds").processAllAvailable()
    with pytest.raises(RuntimeError, match="running already"):
        loader.resume()
    loader.pause()
    feed.send(sale_event(event_id="a"), sale_event(event_id="b"), "{cut off")
    assert feed.stored() == ["a"]

    feed.loader().drain()
    assert (feed.stored(), feed.quarantined("payload")) == (
        ["a", "a", "b"],
        ["{cut off"],
    )


def test_outcome_metrics_count_each_message_once(feed):
    feed.send(sale_event(), sale_event(price=None), "{cut off")
    feed.send(sale_event(), sale_event(), sale_event(event_time="never"))
    loader = feed.loader()
    assert loader.recent_outcomes() == {}
    loader.drain()
    assert loader.recent_outcomes() == {"accepted": 3, "dropped": 1, "quarantined": 2}


def test_reprocessing_batch_is_idempotent(feed):
    feed.send(sale_event(event_id="a"), None)
    feed.loader().drain()
    drop_last_commit(feed.loader())
    feed.loader().drain()
    assert (feed.stored(), feed.quarantined()) == (["a"], ["malformed"])


@pytest.mark.parametrize(("unique_events", "moves"), [(False, 2), (True, 2), (True, 4)])
def test_mid_batch_crash_causes_no_data_loss_or_duplicates(feed, unique_events, moves):
    events = [
        sale_event(event_id=month, event_time=f"2025-0{month}-01") for month in "123"
    ]
    feed.send(*events, None)
    with crash_in(SharedPath, "move_to", after=moves):
        feed.loader(unique_events=unique_events).drain()
    feed.loader(unique_events=unique_events).drain()
    assert (feed.stored(), feed.quarantined()) == (["1", "2", "3"], ["malformed"])


def test_deduplicates_across_batches_restarts_and_months(feed):
    feed.send(
        sale_event(event_id="a", quantity=1), sale_event(event_id="a", quantity=2)
    )
    feed.loader(unique_events=True).drain()
    feed.send(sale_event(event_id="a", quantity=3, event_time="2020-01-01"))
    feed.send(sale_event(event_id="A", quantity=4), sale_event(event_id=""))
    feed.loader(unique_events=True).drain()
    assert (feed.stored("quantity"), feed.quarantined()) == ([1, 4], ["event_id"])


def test_dedup_keeps_lowest_message_id_across_backlog_batches(feed):
    feed.send_newest_file_first(
        *(message(sale_event(event_id="a", quantity=n)) for n in (1, 999))
    )
    loader = feed.loader(unique_events=True)
    loader.drain()
    assert len(loader.query.recentProgress) == 2
    assert feed.stored("quantity") == [1]


def test_dedup_keeps_lowest_message_id_when_resuming_after_interrupted_drain(feed):
    feed.send_newest_file_first(
        *(message(sale_event(event_id="a", quantity=n)) for n in (1, 999))
    )
    with crash_in(FeedLoader, "handle", after=1):
        feed.loader(unique_events=True).drain()
    loader = feed.loader(unique_events=True)
    loader.resume()
    loader.pause()
    assert feed.stored("quantity") == [1]


def test_deduplicates_events_of_any_age_without_rescanning_table(spark, feed):
    table = feed.store.tables[SALES]
    table.append(
        create_df(
            spark, SALES.row_schema, [sale(datetime(2001, 1, 9), event_id="old")] * 2
        )
    )
    feed.send(
        sale_event(event_id="a", event_time="2001-01-01"), sale_event(event_id="old")
    )
    feed.loader(unique_events=True).drain()
    drop_last_commit(feed.loader(unique_events=True).successor)

    corrupt_files(Path(table.root.path).glob("event_month=200101/*.parquet"))
    feed.send(
        *(sale_event(event_id=event_id) for event_id in ("old", "a", "new", "new"))
    )
    loader = feed.loader(unique_events=True)
    loader.resume("100 milliseconds").processAllAvailable()
    loader.successor.query.processAllAvailable()
    loader.pause()
    assert values(table.read(datetime(2002, 1, 1)), "event_id") == ["new"]


def test_caught_up_loader_lists_only_newer_hour_partitions_and_unpartitioned_files(
    spark, feed, tmp_path
):
    def ingest_and_get_ids(*names):
        for name in names:
            (tmp_path / "lines" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "lines" / name).write_text(
                json.dumps(sale_event(event_id=name[-1]))
            )
        FeedLoader(SALES, JsonLinesTopic(f"{tmp_path}/lines"), feed.store).drain()
        return "".join(feed.stored())

    assert ingest_and_get_ids("hour=2020010100/a", "b", "_hidden/x") == "ab"
    # Producers never write to a past hour's partition; this file only verifies it is not listed.
    current_partition = f"hour={datetime.now(UTC):%Y%m%d%H}"
    assert (
        ingest_and_get_ids(
            "hour=2020010100/x", f"{current_partition}/c", "hourly/d", "h"
        )
        == "abcdh"
    )


def send_two_shards(feed):
    shards = {0: ["a", None, "b", None, "c"], 1: ["d", "e"]}
    feed.send_newest_file_first(
        *(
            message(
                event_id and sale_event(event_id=event_id),
                shard_id=shard,
                message_id=offset,
            )
            for shard, event_ids in shards.items()
            for offset, event_id in enumerate(event_ids)
        )
    )


def run_halting_loader(feed, released):
    loader = feed.loader(on_malformed="halt", released={"sales": released})
    loader.drain()
    return "".join(feed.stored()), collect_sorted(loader.shards())


def test_halted_shard_waits_for_release_without_blocking_other_shards(feed):
    send_two_shards(feed)
    assert run_halting_loader(feed, [(1, 1)]) == (
        "ade",
        [(0, 1, 1, 0, 4), (1, None, 2, 0, 0)],
    )

    new_messages = [
        message(sale_event(event_id=event_id), shard_id=shard)
        for shard, event_id in enumerate("fg")
    ]
    append_parquet_file(
        feed.folder / "topic",
        MESSAGE,
        [msg | {"message_id": 9} for msg in new_messages],
    )
    assert run_halting_loader(feed, [(0, 1)]) == (
        "abdeg",
        [(0, 3, 3, 1, 3), (1, None, 3, 0, 0)],
    )
    assert collect_sorted(
        feed.loader(on_malformed="halt").halting_messages(), "message_id"
    ) == [(3,)]

    drop_last_commit(feed.loader())
    assert run_halting_loader(feed, ALL) == (
        "abcdefg",
        [(0, None, 6, 2, 0), (1, None, 3, 0, 0)],
    )
    assert feed.quarantined("message_id") == [1, 3]


@pytest.mark.parametrize("during_release", [False, True])
def test_releasing_more_messages_after_crash_causes_no_data_loss_or_duplicates(
    feed, during_release
):
    send_two_shards(feed)
    if during_release:
        run_halting_loader(feed, [])
    with crash_in(AppendTable, "append", after=2):
        run_halting_loader(feed, [(0, 1)])
    assert run_halting_loader(feed, ALL) == (
        "abcde",
        [(0, None, 5, 2, 0), (1, None, 2, 0, 0)],
    )
    assert feed.quarantined("message_id") == [1, 3]


def test_failed_batch_is_reprocessed_after_switching_to_skip_policy(feed):
    feed.send(sale_event(event_id="a"), "{cut off")
    with pytest.raises(Exception, match="malformed message .* of the sales feed"):
        feed.loader(on_malformed="fail").drain()
    assert feed.stored() == []

    feed.loader(on_malformed="skip").drain()
    assert (feed.stored(), feed.quarantined()) == (["a"], [])


def test_rejects_unknown_on_malformed_policy():
    with pytest.raises(ValueError, match="on_malformed"):
        LoadRules(on_malformed="ignore")


@pytest.mark.parametrize("moves_before_crash", [1, 2])
def test_interrupted_replay_completes_on_retry(feed, moves_before_crash):
    feed.send(
        sale_event(event_id="a"),
        sale_event(event_id="b", event_time="2025-02-01"),
        "42",
    )
    feed.loader(read_time=plain_time).drain()
    assert feed.quarantined() == ["event_time", "malformed"]

    with crash_in(SharedPath, "move_to", after=moves_before_crash):
        replay(feed.store, SALES)
    replay(feed.store, SALES)
    assert values(replay(feed.store, SALES), "outcome") == ["malformed"]
    assert (feed.stored(), feed.quarantined()) == (["a", "b"], ["malformed"])


def test_strict_policy_halts_only_shard_with_malformed_message(spark, tmp_path):
    shards = {
        0: [sale_event(event_time="never"), "[]", sale_event(), ""],
        1: [sale_event()],
    }
    messages = [
        message(payload, shard_id=shard, message_id=shard * 10 + offset)
        for shard, payloads in shards.items()
        for offset, payload in enumerate(payloads)
    ]
    report_df = consume_strictly(
        create_df(spark, MESSAGE, messages), SALES, str(tmp_path)
    )

    assert collect_sorted(report_df) == [(0, 1, 1, 3, 2), (1, None, 1, 0, 0)]
    assert values(spark.read.parquet(f"{tmp_path}/consumed"), "message_id") == [0, 10]
    assert values(spark.read.parquet(f"{tmp_path}/halted"), "payload") == ["[]"]
