"""Event deduplication with no limit on how late a duplicate can arrive.

A load writes its events to a staging directory. A second stream reads them and keeps a count per
event ID in Spark's state store, so each micro-batch looks up only its own IDs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import StructType

from tillflow.arrivals import build_unread_hours_glob
from tillflow.operators.frames import conform_to_schema, union_all
from tillflow.operators.ranking import first_per_key
from tillflow.schemas import INT, MESSAGE, Feed
from tillflow.sinks.batches import Batch
from tillflow.sinks.parquet import write_parquet
from tillflow.sinks.tables import Store
from tillflow.sources.files import ARRIVAL_DATED_OPTIONS, stream_files
from tillflow.streaming.control import StreamJob, advance_state_store

_TOPIC_ORDER = ("message_id", "arrived_at", "shard_id")
# Row types that can share an event ID, in order of precedence.
_STORED, _SENT, _COUNTED = range(3)


class Deduplicator(StreamJob):
    """Appends the first message of each event that is not yet in the feed's table.

    Runs after the load has drained its backlog and processes all staged events in one batch, so
    the lowest ``message_id`` is kept regardless of how the backlog was batched. IDs already in
    the table at first start count as seen; after that, all new rows must go through this job.
    """

    output_mode = "update"

    def __init__(self, feed: Feed, store: Store):
        super().__init__(store.progress(f"{feed.name}-unique"))
        self.table = store.tables[feed]
        self.waiting = store.waiting[feed]
        *columns, _ = self.table.schema
        sort_keys = [
            MESSAGE[name]
            for name in _TOPIC_ORDER
            if name not in self.table.schema.names
        ]
        self.schema = StructType([*columns, *sort_keys]).add("kind", INT)

    def offer(self, events: DataFrame, batch: Batch, deduplicate: bool = False) -> None:
        """Stage accepted events. A live load must ``deduplicate`` within each batch."""
        events = conform_to_schema(events.withColumn("kind", lit(_SENT)), self.schema)
        if deduplicate:
            events = first_per_key(events, "event_id", _TOPIC_ORDER)
        self.waiting.add(batch, lambda path: write_parquet(events, path))

    def source(self) -> DataFrame:
        self.waiting.add(Batch("stored-ids"), self._write_stored_ids)
        spark = self.table.spark
        unread = self.waiting.root / build_unread_hours_glob(spark, self.progress)
        df = stream_files(
            spark, unread.path, self.schema, "parquet", ARRIVAL_DATED_OPTIONS, True
        )
        counts = df.groupBy("event_id").agg(count("*").alias("copies_ever"))
        return union_all([df, counts.withColumn("kind", lit(_COUNTED))])

    def handle(self, df: DataFrame, batch: Batch) -> None:
        is_new = count_if(col("kind") != _COUNTED) == F.max("copies_ever")
        deduped = first_per_key(
            df, "event_id", ["kind", *_TOPIC_ORDER], is_new.alias("is_new")
        )
        new_events = deduped.filter(col("is_new") & (col("kind") == _SENT))
        if not self.table.append(new_events, batch, gather=self.is_live):
            advance_state_store(df)

    def _write_stored_ids(self, path: str) -> None:
        write_parquet(
            self.table.read().select("event_id", lit(_STORED).alias("kind")), path
        )
