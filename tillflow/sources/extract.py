"""Reader for extracts: directories with Parquet copies of the topics, tables and product catalog.

A deployment's root directory also serves as an extract for jobs that only read its tables.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillflow.operators.frames import union_all
from tillflow.schemas import CATALOG, FEEDS, OUTBOX, SALES, WAREHOUSE, Feed
from tillflow.session import run_concurrently, create_literal_df
from tillflow.sinks.batches import Batch
from tillflow.sinks.tables import EventTable, Store
from tillflow.sources.topics import ArchivedTopic

# Reference dates for the sample extracts, used as defaults when a job is called from Python with
# only a path. The CLI never uses them: it reads the system clock and requires the other dates.
EXTRACTED_AT = datetime(2025, 3, 1, 14, 30, tzinfo=UTC)
PAUSED_AT = datetime(2025, 2, 22, tzinfo=UTC)
HISTORY_START = datetime(2024, 11, 1, tzinfo=UTC)
FIRST_ARCHIVED_AT = datetime(2025, 1, 8, tzinfo=UTC)
TRAINING_END = datetime(2025, 2, 15, tzinfo=UTC)
FIRST_TRAINING_DAY = date(2024, 11, 1)
LAST_TRAINING_DAY = date(2025, 2, 14)
REPAIRED_MONTH = 202501

_STORED_TABLE_NAMES = {SALES: "stored_sales", WAREHOUSE: "stock_movements"}


class Extract:
    """Read-only access to an extract's datasets using their declared schemas."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = str(path).rstrip("/")

    def sales(self) -> DataFrame:
        return self.stored(SALES)

    def movements(self) -> DataFrame:
        return self.stored(WAREHOUSE)

    def catalog(self) -> DataFrame:
        return self._read(self._path("product_catalog"), CATALOG)

    def outbox(self) -> DataFrame:
        """Read sales and warehouse events from the producer's outbox."""
        return self._read(self.outbox_path(), OUTBOX)

    def outbox_path(self) -> str:
        return self._path("outbox_events")

    def stored(self, feed: Feed) -> DataFrame:
        """Read a feed's typed rows, one per delivery, without deduplication."""
        if table := self.deployed_table(feed):
            return table.read()
        return self._read(self._path(_STORED_TABLE_NAMES[feed]), feed.row_schema)

    def deployed_table(self, feed: Feed) -> EventTable | None:
        """Return a feed's live table if this directory is a deployment root, otherwise None."""
        table = EventTable(self.spark, f"{self.folder}/{feed.table}", feed)
        return table if table.root.exists() else None

    def stored_path(self, feed: Feed) -> str:
        """Return the path to a feed's typed rows in the deployment or extract."""
        table = self.deployed_table(feed)
        return table.root.path if table else self._path(_STORED_TABLE_NAMES[feed])

    def stored_stream(self, feed: Feed, checkpoint_dir: str | None = None) -> DataFrame:
        """Stream a feed's typed rows for the consumer that uses ``checkpoint_dir``."""
        return EventTable(self.spark, self.stored_path(feed), feed).follow(
            checkpoint_dir
        )

    def topic(self, feed: Feed) -> ArchivedTopic:
        """Return a feed's raw backlog as a topic that ingestion jobs can consume."""
        return ArchivedTopic(self._path(f"{feed.name}_messages"))

    def messages(self, feed: Feed) -> DataFrame:
        """Read a feed's raw message backlog."""
        return self.topic(feed).read(self.spark)

    def restore(self, store: Store, feeds: Sequence[Feed] = FEEDS) -> None:
        """Copy stored rows into ``store`` idempotently, preserving duplicates and load times."""

        def restore_feed(feed: Feed) -> None:
            table = store.tables[feed]
            # Columns that exist only in the target table, such as message offsets, are left null.
            df = union_all(
                [self.stored(feed), create_literal_df(self.spark, table.schema)]
            )
            table.append(df, Batch("restore"))

        run_concurrently(self.spark, restore_feed, feeds)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, path: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path)
