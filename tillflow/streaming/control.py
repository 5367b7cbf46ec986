"""Lifecycle management for streaming queries: start, pause and drain."""

import time
from abc import ABC, abstractmethod
from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillflow.arrivals import mark_caught_up
from tillflow.paths import SharedPath
from tillflow.sinks.batches import Batch
from tillflow.workspace import scratch

DEFAULT_INTERVAL = "5 seconds"

_PAUSE_TIMEOUT_SECONDS = 60


class StreamJob(ABC):
    """A checkpointed streaming query that passes each micro-batch to ``handle``.

    A job is created paused and does not access its source until it is resumed or drained. Jobs
    have no watermark, so late rows are never dropped. A job that feeds a downstream job sets it as
    its ``successor``, which is then started, paused and drained after this one.
    """

    output_mode = "append"

    def __init__(self, checkpoint_path: str):
        self.progress = checkpoint_path
        self.interval: str | None = None
        self.query: StreamingQuery | None = None
        self.successor: StreamJob | None = None
        self._is_paused = True
        self._started: tuple[SharedPath, datetime] | None = None

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the source streaming DataFrame."""

    @abstractmethod
    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        """Write one micro-batch. The last batch may be replayed after a restart.

        Anything written to new directories in the shared workspace is deleted afterwards.
        """

    @property
    def is_running(self) -> bool:
        return self.query is not None and self.query.isActive

    @property
    def is_live(self) -> bool:
        """Whether the job uses a processing-time trigger rather than draining a backlog."""
        return self.interval is not None

    def resume(self, interval: str | None = DEFAULT_INTERVAL) -> StreamingQuery:
        """Resume from the checkpoint. Without an interval, process the backlog and stop."""
        if self.is_running:
            raise RuntimeError(f"the stream at {self.progress} is running already")
        self.interval, self._is_paused = interval, False
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        source_df = self.source()
        self._started = SharedPath(source_df.sparkSession, self.progress), datetime.now(
            UTC
        )
        self.query = (
            source_df.writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
            .option("checkpointLocation", self.progress)
            .trigger(**trigger)
            .start()
        )
        if self.successor and interval:
            self.successor.resume(interval)
        return self.query

    def pause(self) -> None:
        """Stop the query. New data stays in the source until the job is resumed.

        A live job first finishes its current micro-batch; a draining job aborts it.
        """
        self._is_paused = True
        if self.is_running and self.is_live:
            self._await_batch()
        if self.is_running:
            self.query.stop()
        if self.successor:
            self.successor.pause()

    def drain(self) -> None:
        """Process all available data, then stop."""
        drain_all([self])

    def await_backlog(self) -> None:
        """Wait for a job resumed without an interval to finish, then drain its successor."""
        self.query.awaitTermination()
        if not self._is_paused:
            mark_caught_up(*self._started)
            if self.successor:
                self.successor.drain()

    def _await_batch(self) -> None:
        def get_progress_timestamp() -> str | None:
            progress = self.query.lastProgress
            return progress and progress.timestamp

        initial_timestamp = get_progress_timestamp()
        deadline = time.monotonic() + _PAUSE_TIMEOUT_SECONDS
        while (
            self.query.status["isTriggerActive"]
            and get_progress_timestamp() == initial_timestamp
        ):
            if time.monotonic() > deadline:
                return
            time.sleep(0.02)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so it is stable across restarts.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch():
            self.handle(batch_df, Batch(query_id, batch_id))


def advance_state_store(batch_df: DataFrame) -> None:
    """Force evaluation of an already written batch, as the state store won't advance otherwise."""
    batch_df.write.format("noop").mode("append").save()


def drain_all(jobs: Iterable[StreamJob]) -> None:
    """Drain several streams concurrently. If one fails, stop them all."""
    started_jobs = []
    try:
        for job in jobs:
            job.resume(interval=None)
            started_jobs.append(job)
        for job in started_jobs:
            job.await_backlog()
    finally:
        for job in started_jobs:
            job.pause()
