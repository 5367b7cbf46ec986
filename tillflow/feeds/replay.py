"""Reprocess quarantined messages, for example after relaxing the timestamp parsing rules."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillflow.feeds.load import store_classified
from tillflow.feeds.rules import ACCEPTED, DEFAULT_RULES, LoadRules, classify
from tillflow.operators.frames import union_all
from tillflow.paths import SharedPath
from tillflow.schemas import QUARANTINE, Feed
from tillflow.sinks.batches import Batch
from tillflow.sinks.tables import Store

LOADED = "loaded"

_FINISHED = "_FINISHED"


def replay(store: Store, feed: Feed, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Reprocess a feed's quarantined messages; only those rejected again stay quarantined.

    The quarantine files are first moved to a per-replay staging directory, so the feed can keep
    appending files concurrently. That directory is loaded as a regular batch and retained as an
    audit trail. If a replay is interrupted, the next one completes it.

    Returns each replayed ``message_id`` with its ``first_reason``, its ``outcome`` and, if it
    was loaded, its ``event_time``.
    """
    replay_root = store.quarantine.root / "_replays" / feed.name
    staging_dir = replay_root / uuid4().hex
    staging_dir.make_folder()
    for file in store.quarantine.partition(feed.name).children():
        file.move_to(staging_dir / file.name)

    pending_dirs = [
        replay_dir
        for replay_dir in replay_root.children()
        if not (replay_dir / _FINISHED).exists()
    ]
    replayed_df = union_all(
        [_load(replay_dir, store, feed, rules) for replay_dir in pending_dirs]
    )
    is_loaded = col("outcome") == ACCEPTED
    return replayed_df.select(
        "message_id",
        "first_reason",
        when(is_loaded, LOADED).otherwise(col("outcome")).alias("outcome"),
        when(is_loaded, col("event_time")).alias("event_time"),
    )


def _load(
    replay_dir: SharedPath, store: Store, feed: Feed, rules: LoadRules
) -> DataFrame:
    messages_df = store.spark.read.schema(QUARANTINE).parquet(replay_dir.path)
    classified_df = classify(
        messages_df.withColumnRenamed("reason", "first_reason"), feed, rules
    )
    store_classified(
        classified_df, feed, store, rules, Batch(f"replay-{replay_dir.name}")
    )
    (replay_dir / _FINISHED).touch()
    return classified_df
