"""Load a topic into its target table and quarantine rejected messages."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import StreamingQuery

from tillflow.feeds.rules import (
    ACCEPTED,
    DEFAULT_RULES,
    DROPPED,
    LoadRules,
    accepted,
    classify,
    get_rejected_messages,
)
from tillflow.feeds.unique import Deduplicator
from tillflow.schemas import Feed
from tillflow.session import cached, run_concurrently
from tillflow.sinks.batches import Batch
from tillflow.sinks.tables import Store
from tillflow.sources.topics import ArchivedTopic, Topic
from tillflow.streaming.control import DEFAULT_INTERVAL, StreamJob


class FeedLoader(StreamJob):
    """Appends a feed's messages to a store exactly once, starting from the earliest offset.

    Each micro-batch reports the observed metric ``outcomes``, available to any query listener,
    with counts of accepted, dropped and quarantined messages.
    """

    def __init__(
        self, feed: Feed, topic: Topic, store: Store, rules: LoadRules = DEFAULT_RULES
    ):
        super().__init__(store.progress(feed.name))
        self.feed = feed
        self.topic = topic
        self.store = store
        self.rules = rules
        if rules.unique_events:
            self.successor = Deduplicator(feed, store)

    @property
    def needs_order(self) -> bool:
        """Whether batches must follow topic order. A drained backlog is deduplicated as a whole."""
        return self.rules.unique_events and self.is_live

    def resume(self, interval: str | None = DEFAULT_INTERVAL) -> StreamingQuery:
        if interval and self.successor and isinstance(self.topic, ArchivedTopic):
            # An archive's backlog may be partially staged and must be deduplicated as a whole.
            self.drain()
        return super().resume(interval)

    def source(self) -> DataFrame:
        outcome = col("outcome")
        messages_df = self.topic.stream(
            self.store.spark, self.progress, self.needs_order
        )
        return classify(messages_df, self.feed, self.rules).observe(
            "outcomes",
            count_if(outcome == ACCEPTED).alias(ACCEPTED),
            count_if(outcome == DROPPED).alias(DROPPED),
            count_if(~outcome.isin(ACCEPTED, DROPPED)).alias("quarantined"),
        )

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        # A live micro-batch is cheap to repartition into few files. A backlog keeps its partitioning.
        store_classified(
            batch_df, self.feed, self.store, self.rules, batch, gather=self.is_live
        )

    def recent_outcomes(self) -> dict[str, int]:
        """Sum the last run's outcome counts over the batches retained in ``recentProgress``."""
        totals: Counter[str] = Counter()
        for progress in self.query.recentProgress if self.query else []:
            if counts := progress.observedMetrics.get("outcomes"):
                totals.update(counts.asDict())
        return dict(totals)


def store_classified(
    classified_df: DataFrame,
    feed: Feed,
    store: Store,
    rules: LoadRules,
    batch: Batch,
    gather: bool = False,
) -> None:
    """Append the accepted rows to the table and the rejected messages to the quarantine.

    Messages are read and decoded once for both writes. Retrying a batch completes whichever
    append is missing. With ``unique_events``, accepted rows go to the deduplicator instead.
    """
    write_events = store.tables[feed].append
    if rules.unique_events:
        write_events = Deduplicator(feed, store).offer
    rejected_payload = when(col("outcome") != ACCEPTED, col("payload"))
    with cached(classified_df.withColumn("payload", rejected_payload)) as cached_df:
        dfs_by_writer = {
            write_events: accepted(cached_df),
            store.quarantine.append: get_rejected_messages(cached_df, feed),
        }
        run_concurrently(
            store.spark,
            lambda write: write(dfs_by_writer[write], batch, gather),
            dfs_by_writer,
        )
