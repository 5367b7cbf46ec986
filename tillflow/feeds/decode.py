"""Decode JSON payloads into a feed's declared fields."""

from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, when
from pyspark.sql.types import VariantType

from tillflow.functions.binding import bind_once
from tillflow.functions.payloads import as_number, is_absent, parse_object
from tillflow.operators.frames import with_column_computed_once, filter_not_null
from tillflow.schemas import BIGINT, TEXT, Feed, struct


def with_decoded_fields(messages_df: DataFrame, feed: Feed) -> DataFrame:
    """Add a ``fields`` struct to batch or streaming messages; it is null for malformed payloads.

    A payload is well formed if it is a single JSON object whose numeric fields are missing, null
    or of their declared type. Unknown fields are ignored, and duplicate keys use the last value.
    """
    return with_column_computed_once(
        messages_df, "fields", _parse_declared_fields(feed)
    )


def decode(messages_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the ``message_id`` and unconverted declared fields of each well-formed message."""
    return filter_not_null(with_decoded_fields(messages_df, feed), "fields").select(
        "message_id", "fields.*"
    )


@cache
def _parse_declared_fields(feed: Feed) -> Column:
    """Build the expression that parses ``payload`` into the feed's declared types.

    Nearly every payload parses directly. Only failures are reparsed with numeric fields as
    variants, to handle doubles encoded as "NaN" and invalid values overridden by a duplicate key.
    """
    payload = col("payload")
    fallback_types = {
        name: dtype if dtype == TEXT else VariantType()
        for name, dtype in feed.fields.items()
    }
    parsed = coalesce(
        parse_object(payload, struct(**feed.fields)),
        bind_once(
            parse_object(payload, struct(**fallback_types)),
            lambda fields: _cast_to_declared_types(fields, feed),
        ),
    )
    return bind_once(parsed, lambda fields: _validate_unsigned(fields, feed))


def _cast_to_declared_types(raw_fields: Column, feed: Feed) -> Column:
    """Cast the struct to the declared types, or return null if a numeric field has the wrong type."""
    values, checks = [], [raw_fields.isNotNull()]
    for name, dtype in feed.fields.items():
        value = raw_value = raw_fields[name]
        if dtype != TEXT:
            value = as_number(raw_value, dtype)
            checks.append(is_absent(raw_value) | value.isNotNull())
        values.append(value.alias(name))
    return when(reduce(and_, checks), F.struct(*values))


def _validate_unsigned(fields: Column, feed: Feed) -> Column:
    """Return the struct, or null if any unsigned field is negative."""
    min_value = least(lit(0), *(fields[name] for name in feed.fields_of(BIGINT)))
    return when(min_value == 0, fields)
