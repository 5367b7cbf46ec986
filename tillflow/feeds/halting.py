"""Streaming load in which a malformed message halts its shard until the message is released.

The streaming query keeps running. Messages from the halt position onward are buffered in a
separate table and replayed on release. Each step commits the shard state before writing any rows,
so a retry after a crash uses the same halt positions even if the released messages have changed.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillflow.feeds.load import FeedLoader, store_classified
from tillflow.feeds.rules import MALFORMED, LoadRules, classify
from tillflow.operators.frames import filter_not_null, union_all
from tillflow.operators.joins import skew_join
from tillflow.schemas import BIGINT, MESSAGE, Feed, struct
from tillflow.sinks.batches import Batch
from tillflow.sinks.tables import AppendTable, Store
from tillflow.sinks.versions import KeyedTable
from tillflow.sources.topics import JsonLinesTopic, Topic
from tillflow.streaming.control import DEFAULT_INTERVAL
from tillflow.workspace import materialize, scratch

log = logging.getLogger(__name__)

ALL = "all"

_COUNT_COLUMNS = ("consumed", "released", "waiting")
_SHARD_STATE_SCHEMA = struct(
    **dict.fromkeys(["shard_id", "halted_at", *_COUNT_COLUMNS, "resumed_from"], BIGINT)
)
# Step numbers reserved per micro-batch, leaving room for release steps between batches.
_STEPS_PER_BATCH = 2**20


class HaltingLoader(FeedLoader):
    """Loads each shard in ``message_id`` order, up to its first unreleased malformed message.

    Messages listed as released in the load rules are quarantined. Releases take effect when
    the load is resumed.
    """

    def __init__(self, feed: Feed, topic: Topic, store: Store, rules: LoadRules):
        super().__init__(feed, topic, store, rules)
        base_path = f"{store.path}/halts/{feed.name}"
        self._shards = KeyedTable(
            store.spark, f"{base_path}/shards", _SHARD_STATE_SCHEMA, ["shard_id"]
        )
        self._held = AppendTable(
            store.spark, f"{base_path}/held", MESSAGE, "shard_id", ["message_id"]
        )

    @property
    def needs_order(self) -> bool:
        return True

    def shards(self) -> DataFrame:
        """Return each shard's ``halted_at`` position, if any, and cumulative message counts."""
        return self._shards.read().drop("resumed_from")

    def halting_messages(self) -> DataFrame:
        """Return the message blocking each halted shard, including its payload."""
        halts_df = self.shards().select(
            "shard_id", col("halted_at").alias("message_id")
        )
        return self._held.read().join(halts_df, halts_df.columns, "semi")

    def resume(self, interval: str | None = DEFAULT_INTERVAL) -> StreamingQuery:
        if isinstance(self.topic, JsonLinesTopic):
            raise ValueError(
                f"the {self.feed.name} topic has no shards and message ids to halt at"
            )
        if not self.is_running:
            with scratch():
                self._release()
        return super().resume(interval)

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        step = Batch(f"{batch.writer}-halting", batch.number * _STEPS_PER_BATCH)
        classified_df = materialize(batch_df, "classified")
        is_retry = self._shards.versions.has(step)
        if not is_retry:
            self._decide(self.shards(), classified_df, step)
        self._carry_out(classified_df, step)
        if is_retry:
            self._release()

    def _release(self) -> None:
        """Finish any interrupted release, then resume shards whose blocking message is released."""
        last_step = self._shards.last_batch()
        if last_step is None:
            return
        if not self._held.has(last_step):
            if _is_from_stream(last_step):
                return
            self._carry_out(self._resumed_messages(self._shards.read()), last_step)

        is_halt_released = (
            self._is_released(col("halted_at")) & col("halted_at").isNotNull()
        )
        shards = self.shards().withColumns(
            {
                "resumed_from": when(is_halt_released, col("halted_at")),
                "halted_at": when(~is_halt_released, col("halted_at")),
                "waiting": when(is_halt_released, 0).otherwise(col("waiting")),
            }
        )
        if not filter_not_null(shards, "resumed_from").isEmpty():
            step = Batch(last_step.writer, last_step.number + 1)
            classified_df = self._resumed_messages(shards)
            self._decide(shards, classified_df, step)
            self._carry_out(classified_df, step)

    def _resumed_messages(self, shards: DataFrame) -> DataFrame:
        resumed_shards_df = filter_not_null(shards, "resumed_from").select(
            "shard_id", "resumed_from"
        )
        buffered_df = skew_join(
            self._held.read(), resumed_shards_df, ["shard_id"], ["message_id"]
        )
        pending_df = buffered_df.filter(col("message_id") >= col("resumed_from")).drop(
            "resumed_from"
        )
        return materialize(classify(pending_df, self.feed, self.rules), "classified")

    def _decide(self, shards: DataFrame, classified_df: DataFrame, step: Batch) -> None:
        """Commit the shard state that will result from consuming or buffering these messages."""
        is_malformed = col("outcome") == MALFORMED
        blocking_df = classified_df.filter(
            is_malformed & ~self._is_released(col("message_id"))
        )
        halts_df = (
            union_all(
                [
                    shards,
                    blocking_df.select(
                        "shard_id", col("message_id").alias("halted_at")
                    ),
                ]
            )
            .groupBy("shard_id")
            .agg(F.min("halted_at").alias("halted_at"))
        )
        increments_df = _with_halt_status(classified_df, halts_df).select(
            "shard_id",
            "halted_at",
            col("is_consumed").cast(BIGINT).alias("consumed"),
            (col("is_consumed") & is_malformed).cast(BIGINT).alias("released"),
            (~col("is_consumed")).cast(BIGINT).alias("waiting"),
            lit(None).cast(BIGINT).alias("resumed_from"),
        )
        position_aggs = (
            F.min(name).alias(name) for name in ("halted_at", "resumed_from")
        )
        count_aggs = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        self._shards.replace(
            union_all([shards, increments_df])
            .groupBy("shard_id")
            .agg(*position_aggs, *count_aggs),
            step,
        )
        for shard in filter_not_null(self.shards(), "halted_at").take(100):
            log.warning(
                "a shard of the %s feed is halted: %s", self.feed.name, shard.asDict()
            )

    def _carry_out(self, classified_df: DataFrame, step: Batch) -> None:
        """Write rows up to the committed halt positions. The buffer append completes the step."""
        flagged_df = _with_halt_status(classified_df, self.shards())
        consumed_df = flagged_df.filter("is_consumed")
        store_classified(
            consumed_df, self.feed, self.store, self.rules, step, gather=self.is_live
        )
        to_buffer_df = flagged_df.filter(
            ~col("is_consumed") & lit(_is_from_stream(step))
        )
        self._held.append(to_buffer_df, step, gather=self.is_live)

    def _is_released(self, message_id: Column) -> Column:
        released = self.rules.released.get(self.feed.name, ())
        if released == ALL:
            return lit(True)
        released_keys = [
            f"{shard_id}/{released_id}" for shard_id, released_id in released
        ]
        return concat_ws("/", "shard_id", message_id).isin(released_keys)


def _with_halt_status(messages_df: DataFrame, shards: DataFrame) -> DataFrame:
    halts_df = shards.select("shard_id", "halted_at")
    is_consumed = col("halted_at").isNull() | (col("message_id") < col("halted_at"))
    joined_df = skew_join(messages_df, halts_df, ["shard_id"], ["message_id"], "left")
    return joined_df.withColumn("is_consumed", is_consumed)


def _is_from_stream(step: Batch) -> bool:
    return step.number % _STEPS_PER_BATCH == 0
