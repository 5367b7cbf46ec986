"""Topic metrics: throughput, consumer lag, load outcomes and delivery reconciliation."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, octet_length, when
from pyspark.sql.types import VariantType

from tillflow.feeds.rules import DEFAULT_RULES, LoadRules, classify
from tillflow.functions.binding import bind_once
from tillflow.functions.clock import (
    HOUR,
    SECOND,
    to_utc_date,
    floor_timestamp,
    timestamp_literal,
)
from tillflow.functions.measures import sum_units
from tillflow.functions.payloads import as_string, parse_object
from tillflow.operators.frames import (
    with_column_computed_once,
    filter_not_null,
    union_labelled,
)
from tillflow.operators.joins import skew_join
from tillflow.schemas import FEEDS, Feed, struct
from tillflow.workspace import materialize


def compute_shard_lag(messages: DataFrame, paused_at: datetime) -> DataFrame:
    """Compute the last offset consumed before the pause and the backlog per ``feed`` and shard.

    Offsets are not contiguous, so lag is a message count rather than an offset difference.
    """
    shard_keys = ["feed", "shard_id"]
    consumed_id = when(
        col("arrived_at") < timestamp_literal(paused_at), col("message_id")
    )
    offsets = messages.groupBy(*shard_keys).agg(
        F.max(consumed_id).alias("last_consumed_id")
    )
    message_sizes = messages.withColumn("bytes", octet_length("payload")).drop(
        "payload"
    )

    last_consumed_id = col("last_consumed_id")
    is_pending = last_consumed_id.isNull() | (col("message_id") > last_consumed_id)
    return (
        skew_join(
            message_sizes,
            materialize(offsets, "positions"),
            shard_keys,
            spread_by=["message_id"],
        )
        .groupBy(*shard_keys, last_consumed_id)
        .agg(
            count_if(~is_pending).alias("consumed"),
            count_if(is_pending).alias("waiting"),
            sum_units(when(is_pending, col("bytes"))).alias("waiting_bytes"),
            F.min(when(is_pending, col("arrived_at"))).alias("oldest_waiting"),
        )
    )


def compute_hourly_traffic(messages: DataFrame) -> DataFrame:
    """Compute hourly message counts per ``feed``, payload bytes and peak messages per second."""
    feed_counts = {
        f"{feed.name}_count": count_if(col("feed") == feed.name) for feed in FEEDS
    }
    per_second = messages.groupBy(
        floor_timestamp("arrived_at", SECOND).alias("second")
    ).agg(
        *(count.alias(name) for name, count in feed_counts.items()),
        F.count("*").alias("messages"),
        F.sum(octet_length("payload")).alias("bytes"),
    )
    return per_second.groupBy(floor_timestamp("second", HOUR).alias("hour")).agg(
        *(F.sum(name).alias(name) for name in feed_counts),
        (F.sum("sales_count") / F.sum("messages")).alias("sales_share"),
        sum_units("bytes").alias("payload_bytes"),
        F.max("messages").alias("peak_per_second"),
    )


def compute_daily_outcomes(
    messages: DataFrame, feed: Feed, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Count messages by arrival date and load outcome, with the first message id of each group.

    Nothing is written, so this also serves as a dry run for new ``rules``.
    """
    arrival_date = to_utc_date("arrived_at").alias("arrival_date")
    daily_total = F.sum("messages").over(Window.partitionBy("arrival_date"))
    return (
        classify(messages, feed, rules)
        .groupBy(arrival_date, "outcome")
        .agg(
            F.count("*").alias("messages"),
            F.min("message_id").alias("first_message_id"),
        )
        .withColumn("share", col("messages") / daily_total)
    )


def reconcile(
    messages: Mapping[Feed, DataFrame],
    stored: Mapping[Feed, DataFrame],
    missing_events_path: str,
) -> DataFrame:
    """Count each feed's events by the number of times they were sent and stored.

    The ids of events that were sent but not stored are written to ``missing_events_path``.
    """
    deliveries = union_labelled(
        "feed",
        {
            feed.name: _count_deliveries(messages[feed], stored[feed])
            for feed in messages
        },
    )
    # Keep ids only for missing events, so one pass serves both outputs and materializes few rows.
    missing_id = when(col("times_stored") == 0, col("event_id")).alias("event_id")
    group_keys = ["feed", "times_sent", "times_stored"]
    event_counts = materialize(
        deliveries.groupBy(*group_keys, missing_id).count(), "deliveries"
    )

    missing_events = filter_not_null(event_counts, "event_id").select(
        "feed", "event_id", "times_sent"
    )
    missing_events.write.parquet(missing_events_path)
    return event_counts.groupBy(*group_keys).agg(F.sum("count").alias("events"))


def _count_deliveries(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Count sent and stored copies per event. Any JSON object with a string id counts as sent."""
    raw_event_id = parse_object(col("payload"), struct(event_id=VariantType()))[
        "event_id"
    ]
    sent = with_column_computed_once(
        messages, "event_id", bind_once(raw_event_id, as_string)
    )
    sides = {"sent": filter_not_null(sent, "event_id"), "stored": stored}
    return (
        union_labelled(
            "side", {side: df.select("event_id") for side, df in sides.items()}
        )
        .groupBy("event_id")
        .agg(*(count_if(col("side") == side).alias(f"times_{side}") for side in sides))
    )
