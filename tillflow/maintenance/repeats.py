"""Deduplicate events across a whole table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tillflow.operators.ranking import first_per_key
from tillflow.schemas import BIGINT, Feed, struct
from tillflow.sinks.tables import EventTable


def deduplicate_events(df: DataFrame) -> DataFrame:
    """Return the first-loaded row for each event, with the event's row count as ``copies``."""
    return first_per_key(
        df, "event_id", ["processing_time"], count("*").alias("copies")
    )


def write_deduplicated(df: DataFrame, feed: Feed, path: str) -> EventTable:
    """Write a feed's deduplicated rows to a new table partitioned by month."""
    table = EventTable(
        df.sparkSession, path, feed, extra_columns=struct(copies=BIGINT).fields
    )
    if table.root.children():
        raise FileExistsError(f"{path} holds data; the clean rows go to a new table")
    table.append(deduplicate_events(df), gather=True)
    return table
