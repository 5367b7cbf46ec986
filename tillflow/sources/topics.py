"""Topics for reading and writing a feed's messages.

Every topic exposes ``message_id``, ``shard_id``, ``arrived_at`` and ``payload``, so loaders work
the same way whether it is backed by a broker or a directory.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillflow.arrivals import build_non_partition_glob, build_unread_hours_glob
from tillflow.paths import SharedPath
from tillflow.schemas import BIGINT, MESSAGE, TEXT, struct
from tillflow.sinks.batches import Batch, BatchFolder
from tillflow.sources.files import stream_files


class Topic(ABC):
    """An append-only log of messages."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""

    @abstractmethod
    def stream(
        self,
        spark: SparkSession,
        checkpoint_path: str | None = None,
        preserve_order: bool = False,
    ) -> DataFrame:
        """Stream all messages, starting from the earliest.

        A topic may use the reader's ``checkpoint_path`` to avoid listing old, processed data. With
        ``preserve_order``, a pending message never lands in a later micro-batch than a message
        that follows it in the same shard.
        """

    @abstractmethod
    def send(self, messages: DataFrame, batch: Batch) -> bool:
        """Publish UTF-8 messages (``event_id``, ``payload``). Return False if already sent."""


@dataclass
class KafkaTopic(Topic):
    """A Kafka topic with at-least-once writes. Requires the Spark Kafka connector."""

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.from_records(
            spark.read.format("kafka").load(**self.reader_options())
        )

    def stream(
        self,
        spark: SparkSession,
        checkpoint_path: str | None = None,
        preserve_order: bool = False,
    ) -> DataFrame:
        return self.from_records(
            spark.readStream.format("kafka").load(**self.reader_options())
        )

    def send(self, messages: DataFrame, batch: Batch) -> bool:
        self.to_records(messages).write.format("kafka").save(**self.writer_options())
        return True

    def reader_options(self) -> dict[str, str]:
        """Return the Kafka source options. The topic's ``options`` override the defaults."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            # Cap the micro-batch size on a backlog and split hot partitions across tasks.
            "maxOffsetsPerTrigger": "1000000000",
            "maxRecordsPerPartition": "500000",
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        """Return the Kafka sink options, including ``kafka.*`` client settings from ``options``."""
        client_options = {
            key: value
            for key, value in self.options.items()
            if key.startswith("kafka.")
        }
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **client_options,
        }

    @staticmethod
    def from_records(records: DataFrame) -> DataFrame:
        """Convert Kafka records to the message schema."""
        return records.select(
            col("offset").alias("message_id"),
            col("partition").cast(BIGINT).alias("shard_id"),
            col("timestamp").alias("arrived_at"),
            col("value").cast(TEXT).alias("payload"),
        )

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        """Convert messages to Kafka records keyed by ``event_id``.

        This key balances partitions and orders a resent event after its original.
        """
        return messages.select(
            col("event_id").alias("key"), col("payload").alias("value")
        )


@dataclass
class JsonLinesTopic(Topic):
    """A directory of text files with one message per line. Messages have no offset or shard.

    ``send`` partitions files by hour. Other writers may put files anywhere else in the directory.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    _folder: BatchFolder | None = field(
        default=None, init=False, repr=False, compare=False
    )

    def read(self, spark: SparkSession) -> DataFrame:
        path = self._open(spark).root.path
        return self._messages(spark.read.text(path, recursiveFileLookup=True))

    def stream(
        self,
        spark: SparkSession,
        checkpoint_path: str | None = None,
        preserve_order: bool = False,
    ) -> DataFrame:
        path = f"{self._open(spark).root}/{{{build_unread_hours_glob(spark, checkpoint_path)},{build_non_partition_glob()}}}"
        return self._messages(
            stream_files(spark, path, struct(value=TEXT), "text", self.options)
        )

    def send(self, messages: DataFrame, batch: Batch) -> bool:
        return self._open(messages.sparkSession).add(
            batch, messages.select("payload").write.text
        )

    def _open(self, spark: SparkSession) -> BatchFolder:
        """Return the topic directory, creating it on first use like an auto-created Kafka topic."""
        if self._folder is None:
            self._folder = BatchFolder(SharedPath(spark, self.path), by_hour=True)
            self._folder.root.make_folder()
        return self._folder

    @staticmethod
    def _messages(lines: DataFrame) -> DataFrame:
        return lines.select(
            lit(None).cast(BIGINT).alias("message_id"),
            lit(None).cast(BIGINT).alias("shard_id"),
            col("_metadata.file_modification_time").alias("arrived_at"),
            col("value").alias("payload"),
        )


@dataclass
class ArchivedTopic(Topic):
    """A read-only Parquet archive of broker messages with their original offsets."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE).parquet(self.path)

    def stream(
        self,
        spark: SparkSession,
        checkpoint_path: str | None = None,
        preserve_order: bool = False,
    ) -> DataFrame:
        return stream_files(
            spark, self.path, MESSAGE, options=self.options, undivided=preserve_order
        )

    def send(self, messages: DataFrame, batch: Batch) -> bool:
        raise ValueError(
            f"{self.path} is an archive; only a broker gives out positions"
        )


TOPIC_FORMATS = {
    "kafka": KafkaTopic,
    "json_lines": JsonLinesTopic,
    "archive": ArchivedTopic,
}
