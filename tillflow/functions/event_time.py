"""Event timestamp parsing. Unparseable input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_replace,
    substring_index,
    timestamp_seconds,
    trim,
    unix_seconds,
    when,
)

# Timestamp formats used by tills and warehouse terminals.
_YEAR_PATTERN = r"(?!0000)\d{4}"
_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_CANONICAL_PATTERN = rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"
_UNZONED_PATTERN = rf"\A{_DATE_PATTERN}[ T]{_TIME_PATTERN}(\.\d{{1,9}})?\z"
_ZONED_PATTERN = (
    rf"\A{_DATE_PATTERN}[ T]{_TIME_PATTERN}(\.\d{{1,9}})?(Z|[+-]\d\d:\d\d)\z"
)
_DATE_ONLY_PATTERN = rf"\A{_DATE_PATTERN}\z"
_DAY_FIRST_PATTERN = rf"\A(\d\d)\.(\d\d)\.({_YEAR_PATTERN}) ({_TIME_PATTERN})\z"
_EPOCH_SECONDS_PATTERN = r"\A\d{9,10}\z"

# The first second of year 1 and the last second of year 9999.
_EPOCH_SECONDS_BOUNDS = (-62_135_596_800, 253_402_300_799)


def plain_time(text: Column) -> Column:
    """Parse only yyyy-MM-dd HH:mm:ss, with no surrounding whitespace, as UTC."""
    return when(text.rlike(_CANONICAL_PATTERN), _parse_as_utc(text))


def best_effort_time(text: Column) -> Column:
    """Parse any supported format, trimming spaces and dropping fractional seconds.

    Supports ISO datetimes with an optional fraction and time zone, ISO dates,
    dd.MM.yyyy HH:mm:ss and epoch seconds. Values without a time zone are treated as UTC.
    """
    return coalesce(plain_time(text), _parse_fallback_formats(trim(text)))


def _parse_fallback_formats(text: Column) -> Column:
    return (
        when(text.rlike(_UNZONED_PATTERN), _parse_as_utc(substring_index(text, ".", 1)))
        .when(
            text.rlike(_ZONED_PATTERN),
            on_calendar(unix_seconds(text.try_cast("timestamp"))),
        )
        .when(
            text.rlike(_EPOCH_SECONDS_PATTERN),
            timestamp_seconds(text.try_cast("bigint")),
        )
        .when(
            text.rlike(_DAY_FIRST_PATTERN),
            _parse_as_utc(regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1 $4")),
        )
        .when(
            text.rlike(_DATE_ONLY_PATTERN),
            _parse_as_utc(concat(text, lit(" 00:00:00"))),
        )
    )


def on_calendar(epoch_seconds: Column) -> Column:
    """Convert ``epoch_seconds`` to a timestamp, or null outside the years 1 to 9999."""
    min_seconds, max_seconds = _EPOCH_SECONDS_BOUNDS
    in_range = (epoch_seconds >= min_seconds) & (epoch_seconds <= max_seconds)
    return timestamp_seconds(when(in_range, epoch_seconds))


def _parse_as_utc(text: Column) -> Column:
    return concat(text, lit("Z")).try_cast("timestamp")
