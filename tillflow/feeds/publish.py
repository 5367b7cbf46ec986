"""Serialize producer events as JSON messages and route them to their topics."""

import logging
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, struct, to_json, when

from tillflow.schemas import FEEDS, OUTBOX, Feed
from tillflow.session import run_concurrently
from tillflow.sinks.batches import Batch
from tillflow.sources.files import stream_files
from tillflow.sources.topics import Topic
from tillflow.streaming.control import StreamJob

log = logging.getLogger(__name__)


def to_messages(events_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the ``event_id`` and single-line JSON ``payload`` of each event in ``feed``.

    Values are not validated or cleaned, null fields are omitted and non-ASCII text is not escaped.
    """
    payload = to_json(struct(*feed.fields), {"ignoreNullFields": "true"})
    return events_df.filter(_matches_feed(feed)).select(
        "event_id", payload.alias("payload")
    )


def count_events_by_topic(events_df: DataFrame) -> DataFrame:
    """Count events by type, with each type's ``topic`` (null if unroutable)."""
    topic = coalesce(*(when(_matches_feed(feed), feed.name) for feed in FEEDS))
    return events_df.groupBy("event_type").agg(
        topic.alias("topic"), count("*").alias("events")
    )


def publish(
    events_df: DataFrame, topics: Mapping[Feed, Topic], batch: Batch | None = None
) -> dict[str, int]:
    """Publish each event to the topic for its type and return message counts by feed."""
    batch = batch or Batch.one_off()

    def publish_feed(feed: Feed) -> tuple[str, int]:
        observation = Observation()
        messages_df = to_messages(events_df, feed).observe(
            observation, count("*").alias("messages")
        )
        return feed.name, (
            observation.get["messages"] if topics[feed].send(messages_df, batch) else 0
        )

    sent_counts = dict(run_concurrently(events_df.sparkSession, publish_feed, topics))
    log.info("messages sent: %s", sent_counts)
    return sent_counts


class OutboxPublisher(StreamJob):
    """Publishes outbox files incrementally, so a restart sends only new files."""

    def __init__(
        self,
        spark: SparkSession,
        outbox_path: str,
        topics: Mapping[Feed, Topic],
        checkpoint_path: str,
    ):
        super().__init__(checkpoint_path)
        self.spark = spark
        self.outbox = outbox_path
        self.topics = topics
        self.sent: Counter[str] = Counter()

    def source(self) -> DataFrame:
        return stream_files(self.spark, self.outbox, OUTBOX)

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        self.sent.update(publish(batch_df, self.topics, batch))


def _matches_feed(feed: Feed) -> Column:
    return col("event_type") == feed.event_type
