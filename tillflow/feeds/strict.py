"""Strict error policy: a malformed message halts its shard while the other shards continue."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from tillflow.feeds.decode import decode, with_decoded_fields
from tillflow.operators.frames import filter_not_null
from tillflow.operators.joins import skew_join
from tillflow.schemas import Feed
from tillflow.sinks.parquet import write_parquet
from tillflow.workspace import materialize

log = logging.getLogger(__name__)


def consume_strictly(messages: DataFrame, feed: Feed, output: str) -> DataFrame:
    """Consume each shard up to its first malformed message and report its progress.

    Decoded rows are written to ``output/consumed`` and the messages that halted a shard to
    ``output/halted``. Halt offsets come from an aggregation, avoiding an ordered scan per shard.
    Returns ``shard_id``, ``halted_at`` and the counts ``consumed``, ``waiting`` and ``malformed``.
    """
    is_malformed = col("fields").isNull()
    halt_offsets = materialize(
        with_decoded_fields(messages, feed)
        .groupBy("shard_id")
        .agg(
            F.min(when(is_malformed, col("message_id"))).alias("halted_at"),
            count_if(is_malformed).alias("malformed"),
        ),
        "halts",
    )
    joined = skew_join(messages, halt_offsets, ["shard_id"], spread_by=["message_id"])
    is_consumed = col("halted_at").isNull() | (col("message_id") < col("halted_at"))

    write_parquet(decode(joined.filter(is_consumed), feed), f"{output}/consumed")
    poison_pills = joined.filter(col("message_id") == col("halted_at")).select(
        *messages.columns
    )
    write_parquet(poison_pills, f"{output}/halted")
    if num_halted := filter_not_null(halt_offsets, "halted_at").count():
        log.warning(
            "%d shards of the %s feed halted; see %s/halted",
            num_halted,
            feed.name,
            output,
        )

    return (
        joined.groupBy("shard_id", "halted_at", "malformed")
        .agg(
            count_if(is_consumed).alias("consumed"),
            count_if(~is_consumed).alias("waiting"),
        )
        .select("shard_id", "halted_at", "consumed", "waiting", "malformed")
    )
