"""Type conversion and validation rules for accepting, dropping or quarantining messages."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    format_string,
    lit,
    raise_error,
    when,
)

from tillflow.feeds.added_fields import AddedFields
from tillflow.feeds.decode import with_decoded_fields
from tillflow.functions.clock import SECOND, floor_timestamp
from tillflow.functions.event_time import best_effort_time
from tillflow.functions.money import cut_money
from tillflow.operators.frames import with_column_computed_once
from tillflow.schemas import DOUBLE, MESSAGE, TEXT, Feed

ACCEPTED = "accepted"
DROPPED = "dropped"

# Quarantine reason codes.
MALFORMED = "malformed"
UNPARSEABLE_TIME = "event_time"
MONEY_OVERFLOW = "money_overflow"
MISSING_ID = "event_id"

MALFORMED_POLICIES = ("quarantine", "skip", "halt", "fail")


@dataclass(frozen=True)
class LoadRules:
    """Parsing and validation settings for loading a feed.

    Attributes:
        read_time: parses the ``event_time`` string into a timestamp, or null on failure.
        to_money: converts a double to a decimal amount, or null on failure.
        zero_defaults: fill missing numbers with 0 and missing strings with the empty string, as
            a table without nullable columns would. No sale is then dropped for a missing price.
        on_malformed: ``quarantine`` a malformed message, ``skip`` it, ``halt`` its shard or
            ``fail`` the load.
        released: malformed messages that no longer halt their shards, keyed by feed name, as
            ``(shard_id, message_id)`` pairs or ``all``.
        unique_events: deduplicate by ``event_id`` and quarantine messages without one.
        added: fields to store in addition to the declared ones.
    """

    read_time: Callable[[Column], Column] = best_effort_time
    to_money: Callable[[Column], Column] = cut_money
    zero_defaults: bool = False
    on_malformed: str = "quarantine"
    unique_events: bool = False
    released: Mapping[str, Sequence[Sequence[int]] | str] = field(default_factory=dict)
    added: AddedFields | None = None

    def __post_init__(self) -> None:
        if self.on_malformed not in MALFORMED_POLICIES:
            raise ValueError(f"on_malformed must be one of {MALFORMED_POLICIES}")


DEFAULT_RULES = LoadRules()


def classify(
    messages_df: DataFrame, feed: Feed, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Add typed fields, ``processing_time`` and ``outcome`` to batch or streaming messages.

    The outcome is ``accepted``, ``dropped`` or a quarantine reason. The first failed check sets
    it: malformed payload, missing required field, unparseable timestamp, amount overflow.
    """
    raw_fields = {name: col(f"fields.{name}") for name in feed.fields}
    if rules.zero_defaults:
        defaults = {
            name: lit("" if dtype == TEXT else 0) for name, dtype in feed.fields.items()
        }
        raw_fields = {
            name: coalesce(value, defaults[name]) for name, value in raw_fields.items()
        }
    money_columns = feed.fields_of(DOUBLE)
    typed_fields = raw_fields | {
        name: rules.to_money(raw_fields[name]) for name in money_columns
    }
    typed_fields["event_time"] = rules.read_time(raw_fields["event_time"])
    typed_fields["processing_time"] = floor_timestamp(current_timestamp(), SECOND)
    if rules.added:
        typed_fields |= {
            "schema_version": lit(rules.added.version),
            **rules.added.values(),
        }

    outcome = when(col("fields").isNull(), _malformed_outcome(feed, rules))
    for name in feed.required:
        outcome = outcome.when(raw_fields[name].isNull(), DROPPED)
    outcome = outcome.when(col("event_time").isNull(), UNPARSEABLE_TIME)
    for name in money_columns:
        outcome = outcome.when(
            raw_fields[name].isNotNull() & col(name).isNull(), MONEY_OVERFLOW
        )
    if rules.unique_events:
        outcome = outcome.when(coalesce("event_id", lit("")) == "", MISSING_ID)

    typed_df = with_decoded_fields(messages_df, feed).withColumns(typed_fields)
    return with_column_computed_once(
        typed_df, "outcome", outcome.otherwise(ACCEPTED)
    ).drop("fields")


def accepted(classified_df: DataFrame) -> DataFrame:
    """Return the accepted rows for the feed's table, including their topic offsets."""
    return classified_df.filter(col("outcome") == ACCEPTED).drop("payload", "outcome")


def get_rejected_messages(classified_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the messages to quarantine, with their original payloads."""
    return classified_df.filter(~col("outcome").isin(ACCEPTED, DROPPED)).select(
        *MESSAGE.names,
        col("outcome").alias("reason"),
        "processing_time",
        lit(feed.name).alias("feed"),
    )


def _malformed_outcome(feed: Feed, rules: LoadRules) -> Column:
    if rules.on_malformed == "fail":
        error_template = f"malformed message %s in shard %s of the {feed.name} feed"
        return raise_error(format_string(error_template, "message_id", "shard_id"))
    return lit(DROPPED if rules.on_malformed == "skip" else MALFORMED)
