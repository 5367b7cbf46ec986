"""Pipeline orchestration for the outbox, topics, tables and dashboard."""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillflow.dashboard.refresh import DashboardRefresh
from tillflow.dashboard.service import Dashboard
from tillflow.dashboard.snapshots import publish_snapshot, read_snapshot
from tillflow.feeds.halting import HaltingLoader
from tillflow.feeds.load import FeedLoader
from tillflow.feeds.publish import OutboxPublisher
from tillflow.functions.clock import HOUR
from tillflow.maintenance.upkeep import (
    archive_expired,
    compact_in_place,
    deduplicate_month,
)
from tillflow.plans.live_tables import open_live_table
from tillflow.plans.settings import Settings
from tillflow.schemas import FEEDS, Feed
from tillflow.sinks.catalog import Namespace
from tillflow.sinks.tables import Store
from tillflow.sources.topics import JsonLinesTopic
from tillflow.streaming.control import StreamJob, drain_all
from tillflow.streaming.live_table import LiveTable

log = logging.getLogger(__name__)


class Deployment:
    """Builds the pipeline components from the settings. All streams are initially paused."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings
        rules = settings.rules
        namespace = Namespace(spark, settings.namespace)
        added_fields = rules.added.schema if rules.added else ()
        self.store = Store(
            spark, settings.root, namespace, settings.traced_by, added_fields
        )
        self.dashboard = Dashboard(namespace, self.store.tables)

        root = self.store.path
        default_topics = {
            feed: JsonLinesTopic(f"{root}/topics/{feed.name}") for feed in FEEDS
        }
        self.topics = {**default_topics, **settings.topics}
        loader_cls = HaltingLoader if rules.on_malformed == "halt" else FeedLoader
        self.loaders = {
            feed: loader_cls(feed, self.topics[feed], self.store, rules)
            for feed in FEEDS
        }
        table_paths = {
            feed: table.root.path for feed, table in self.store.tables.items()
        }
        self._live = f"{root}/live"
        self.refresh = DashboardRefresh(spark, table_paths, f"{self._live}/dashboard")
        self.publisher = None
        if settings.outbox:
            progress = self.store.progress("outbox")
            self.publisher = OutboxPublisher(
                spark, settings.outbox, self.topics, progress
            )

    @cached_property
    def live_tables(self) -> dict[str, LiveTable]:
        """The configured live tables, keyed by name. Requires ``set_up`` to have run."""
        return {name: self._open_live_table(name) for name in self.settings.live_tables}

    @property
    def streams(self) -> list[StreamJob]:
        """All streams, ordered from upstream to downstream."""
        publishers = [self.publisher] if self.publisher else []
        return [
            *publishers,
            *self.loaders.values(),
            self.refresh,
            *self.live_tables.values(),
        ]

    def set_up(self) -> list[str]:
        """Create missing tables and return all table names. Works even if topics are unavailable."""
        table_names = self.store.set_up()
        log.info("tables in %s: %s", self.settings.namespace, ", ".join(table_names))
        return table_names

    def catch_up(self, feeds: Sequence[Feed] = FEEDS) -> None:
        """Load the full backlog of the given feeds, then leave their loaders paused."""
        drain_all(self.loaders[feed] for feed in feeds)
        for feed in feeds:
            log.info(
                "messages of the %s feed: %s",
                feed.name,
                self.loaders[feed].recent_outcomes(),
            )

    def snapshot(self, as_of: datetime | None = None) -> DataFrame:
        """Compute, publish and return the dashboard panels. Requires ``set_up`` to have run."""
        path = f"{self.store.path}/dashboard"
        publish_snapshot(self.dashboard.all_panels(as_of), path)
        return read_snapshot(self.spark, path)

    def run_once(self, as_of: datetime | None = None) -> DataFrame:
        """Process all new events from the outbox to the dashboard. Reruns add no duplicates."""
        self.set_up()
        if self.publisher:
            self.publisher.drain()
        self.catch_up()
        drain_all(self.live_tables.values())
        return self.snapshot(as_of)

    def compact(self, feed: Feed) -> list[int]:
        """Compact the small files in a feed's table and return the rewritten month partitions."""
        return compact_in_place(self.store.tables[feed])

    def repair(self, feed: Feed, month: int) -> None:
        """Deduplicate redelivered events in one month partition of a feed's table."""
        deduplicate_month(self.store.tables[feed], month)

    def archive(self, feed: Feed, as_of: datetime | None = None) -> dict[int, int]:
        """Move a feed's expired partitions to ``root/archive``; return their row counts by month."""
        path = f"{self.store.path}/archive/{feed.table}"
        retention = timedelta(self.settings.retention_days)
        return archive_expired(self.store.tables[feed], path, retention, as_of)

    def start(self) -> None:
        """Set up the tables and run all streams continuously in the background."""
        self.set_up()
        for stream in self.streams:
            self._resume(stream)

    def run(self, renew_every: timedelta = HOUR) -> None:
        """Run all streams, blocking until one fails or the caller is interrupted."""
        try:
            self.start()
            while True:
                self.spark.streams.resetTerminated()
                self._raise_any_failure()
                if self.spark.streams.awaitAnyTermination(
                    int(renew_every.total_seconds())
                ):
                    return
                self.renew()
        finally:
            self.stop()

    def renew(self) -> None:
        """Drain and restart each running stream to limit its file listing to recent hours."""
        name_by_table = {table: name for name, table in self.live_tables.items()}
        for stream in self.streams:
            stream.pause()
            stream.drain()
            if stream in name_by_table:
                # The paths a live table lists are fixed when its DataFrame is defined.
                stream.rows = self._open_live_table(name_by_table[stream]).rows
            self._resume(stream)

    def stop(self) -> None:
        """Pause all streams, upstream first."""
        for stream in self.streams:
            stream.pause()

    def _open_live_table(self, name: str) -> LiveTable:
        return open_live_table(name, self.store.tables, f"{self._live}/{name}")

    def _resume(self, stream: StreamJob) -> None:
        is_ingestion = isinstance(stream, (OutboxPublisher, FeedLoader))
        stream.resume(
            self.settings.load_interval if is_ingestion else self.settings.interval
        )

    def _raise_any_failure(self) -> None:
        for job in (
            job for stream in self.streams for job in (stream, stream.successor) if job
        ):
            if failure := job.query.exception():
                raise failure
