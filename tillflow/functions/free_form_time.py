"""Parsing of free-form timestamps, such as manual input and email headers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    dayofmonth,
    format_string,
    get,
    length,
    lit,
    lower,
    pmod,
    regexp_replace,
    split,
    str_to_map,
    trim,
    try_element_at,
    unix_date,
    when,
)

from tillflow.functions.binding import bind_once
from tillflow.functions.clock import to_utc_date
from tillflow.functions.event_time import best_effort_time, on_calendar

# English and Russian month names, in calendar order.
_MONTH_NAMES = (
    "january jan январь января янв",
    "february feb февраль февраля февр фев",
    "march mar март марта мар",
    "april apr апрель апреля апр",
    "may май мая",
    "june jun июнь июня июн",
    "july jul июль июля июл",
    "august aug август августа авг",
    "september sept sep сентябрь сентября сент сен",
    "october oct октябрь октября окт",
    "november nov ноябрь ноября нояб ноя",
    "december dec декабрь декабря дек",
)
_MONTH_NUMBERS = {
    name: month for month, names in enumerate(_MONTH_NAMES, 1) for name in names.split()
}

# UTC offsets in hours: email header time zones, then European and Moscow time zones.
_ZONE_OFFSETS = (
    {"z": 0, "ut": 0, "utc": 0, "gmt": 0}
    | {
        "est": -5,
        "edt": -4,
        "cst": -6,
        "cdt": -5,
        "mst": -7,
        "mdt": -6,
        "pst": -8,
        "pdt": -7,
    }
    | {"cet": 1, "cest": 2, "eet": 2, "eest": 3, "msk": 3, "msd": 4, "мск": 3}
)

_WEEKDAY_PATTERN = (
    "monday|mon|tuesday|tues|tue|wednesday|wed|thursday|thurs|thu|friday|fri|saturday|sat|"
    "sunday|sun|понедельник|пн|вторник|вт|среда|ср|четверг|чт|пятница|пт|суббота|сб|воскресенье|вс"
)
_FILLER_WORD_PATTERN = "at|of|the|в|г|года"
_FULL_DATE_PATTERN = r"\d{4}[./-]\d\d?[./-]\d\d?|\d\d?[ ./-](?:\d\d?|\p{L}+)[ ./-]\d{4}"

# Regex replacements, applied in order, that reduce the input to a single-spaced date and time.
_NORMALIZATION_RULES = (
    (r"\([\p{L} ]*\)\s*\z", ""),  # full time zone name in parentheses
    (
        rf"(?=\p{{L}})(?<!\p{{L}})({_WEEKDAY_PATTERN}|{_FILLER_WORD_PATTERN})(?!\p{{L}})\.?",
        " ",
    ),
    (r"(?<=\d)(st|nd|rd|th)\b", ""),
    (r"(?<=\d:\d\d:\d\d)[.,]\d+", ""),  # fractional seconds
    (r"([ap])\.m\.?", "$1m"),
    (r"[\s\u00a0,]+", " "),
    (r"\A ?(\d{8})[t ]?(\d\d)(\d\d)(\d\d)(?!\d)", "$1 $2:$3:$4"),
    (r"(?<=\d)t(?=\d)", " "),
    (r"(?<=[./-]\d{4}):(?=\d\d:)", " "),  # date/time separator in web server logs
    (r"\A ?(\d\d?)(\p{L}{3,}) ?", "$1 $2 "),
    (r" (\d\d?) ?([ap]m)\b", " $1:00 $2"),
    (
        rf"\A ?({_FULL_DATE_PATTERN}) (\d\d?)(?![\d:.])",
        "$1 $2:00",
    ),  # hour without minutes
    (
        r" (\d\d?:\d\d(?::\d\d)?) (\d{4})\b",
        " $2 $1",
    ),  # year between the time and the time zone
)

# Capture groups: hour, minute, second, am/pm, zone name, and offset sign, hours and minutes.
_TIME_PATTERN = (
    r" (\d\d?):([0-5]\d)(?::([0-5]\d))?(?: ?([ap]m))?"
    rf"(?: ?({'|'.join(_ZONE_OFFSETS)}))?(?: ?([+-])([01]?\d)(?::?([0-5]\d))?)?(?= |\z)"
)

# Date formats in priority order; the first match is used. A space stands for any separator,
# and omitted components are captured as empty groups.
_DATE_PATTERNS = (
    r"(?<year>\d{4}) (?<month>\d\d?|\p{L}+) (?<day>\d\d?)",
    r"(?<day>\d\d?) (?<month>0?\d|1[0-2]|\p{L}+) (?<year>\d{4}|\d\d)",
    r"(?<month>\d\d?|\p{L}+) (?<day>\d\d?) (?<year>\d{4}|\d\d)",
    r"(?<year>\d{4})(?<month>\d\d)?(?<day>\d\d)?",
    r"(?<year>\d{4}) (?<month>\d\d?|\p{L}+)(?<day>)",
    r"(?<month>\d\d?|\p{L}+) (?<year>\d{4})(?<day>)",
    r"(?<day>\d\d?) (?<month>\p{L}+)(?<year>)",
    r"(?<month>\p{L}+) (?<day>\d\d?)(?<year>)",
)
_SEPARATOR_PATTERN = "[ ./'-]+"

_SUBSECOND_EPOCH_PATTERN = r"\A *\d{10}(\d{3}|\d{6}|\.\d+) *\z"
_TWO_DIGIT_YEAR_PIVOT = 1970


def free_form_time(text: Column, written_at: Column | str = "arrived_at") -> Column:
    """Parse a timestamp in any common format, returning null if it is unparseable or invalid.

    Extends ``best_effort_time`` with month names, email header and log dates, time zone
    abbreviations, am/pm, compact digits and epoch milliseconds. Ambiguous numeric dates are
    parsed day-first. Two-digit years map to 1970-2069. A missing day or month defaults to 1, and
    missing time components to 0. A date without a year resolves to its latest occurrence on or
    before the UTC date of ``written_at``, which for a message is its arrival time.
    """
    truncated_epoch = when(
        text.rlike(_SUBSECOND_EPOCH_PATTERN),
        trim(text).substr(1, 10).try_cast("bigint"),
    )
    parsed_epoch = bind_once(
        _split_date_and_time(_normalize_text(text)),
        lambda parts: _to_epoch_seconds(parts, to_utc_date(written_at)),
    )
    return coalesce(
        best_effort_time(text),
        bind_once(coalesce(truncated_epoch, parsed_epoch), on_calendar),
    )


def _normalize_text(text: Column) -> Column:
    text = lower(text)
    for pattern, replacement in _NORMALIZATION_RULES:
        text = regexp_replace(text, pattern, replacement)
    return trim(text)


def _split_date_and_time(normalized: Column) -> Column:
    """Return an array of the date text followed by the time components, if any."""
    replacement = "\n".join(["$1$10", *(f"${group}" for group in range(2, 10))])
    return split(
        regexp_replace(normalized, rf"\A(.*?){_TIME_PATTERN}(.*)", replacement), "\n"
    )


def _to_epoch_seconds(datetime_parts: Column, reference_date: Column) -> Column:
    date_text, *time_parts = (
        coalesce(get(datetime_parts, i), lit("")) for i in range(9)
    )
    date = bind_once(
        _extract_date_parts(date_text), lambda parts: _build_date(parts, reference_date)
    )
    return unix_date(date).cast("bigint") * 86_400 + _seconds_since_utc_midnight(
        time_parts
    )


def _extract_date_parts(text: Column) -> Column:
    """Extract the raw year, month and day strings, or null if no format matches."""
    patterns = [
        rf"\A{fmt.replace(' ', _SEPARATOR_PATTERN)}\.?\z" for fmt in _DATE_PATTERNS
    ]
    candidates = (
        when(
            text.rlike(pattern),
            regexp_replace(text, pattern, "${year};${month};${day}"),
        )
        for pattern in patterns
    )
    return split(coalesce(*candidates), ";")


def _build_date(parts: Column, reference_date: Column) -> Column:
    year, month, day = (parts[index] for index in range(3))
    month = coalesce(
        when(month == "", 1), _look_up(_MONTH_NUMBERS, month), month.try_cast("int")
    )
    day = when(day == "", 1).otherwise(_parse_int_or_zero(day))
    years_since_pivot = pmod(year.try_cast("int") - _TWO_DIGIT_YEAR_PIVOT, lit(100))
    year = (
        when(
            year == "",
            bind_once(
                month * 100 + day, lambda mmdd: _infer_year(mmdd, reference_date)
            ),
        )
        .when(length(year) == 2, _TWO_DIGIT_YEAR_PIVOT + years_since_pivot)
        .otherwise(year.try_cast("int"))
    )
    return format_string("%04d-%02d-%02d", year, month, day).try_cast("date")


def _infer_year(month_and_day: Column, reference_date: Column) -> Column:
    """Return the latest year in which an MMdd date occurs on or before ``reference_date``."""
    is_later_in_year = month_and_day > F.month(reference_date) * 100 + dayofmonth(
        reference_date
    )

    def floor_to_leap_year(year: Column) -> Column:
        candidate = year - year % 4
        return candidate - 4 * ((candidate % 100 == 0) & (candidate % 400 != 0)).cast(
            "int"
        )

    return bind_once(
        F.year(reference_date) - is_later_in_year.cast("int"),
        lambda year: when(month_and_day == 229, floor_to_leap_year(year)).otherwise(
            year
        ),
    )


def _seconds_since_utc_midnight(time_parts: list[Column]) -> Column:
    hour, minute, second, am_pm, zone, sign, offset_hours, offset_minutes = time_parts
    hour = _parse_int_or_zero(hour)
    hour = when((am_pm == "") & (hour < 24), hour).when(
        (am_pm != "") & hour.between(1, 12),
        hour % 12 + 12 * (am_pm == "pm").cast("int"),
    )
    offset = (
        _parse_int_or_zero(offset_hours) * 3600
        + _parse_int_or_zero(offset_minutes) * 60
    )
    utc_offset = coalesce(_look_up(_ZONE_OFFSETS, zone), lit(0)) * 3600
    utc_offset += when(sign == "-", -1).otherwise(1) * offset
    return (
        hour * 3600
        + _parse_int_or_zero(minute) * 60
        + _parse_int_or_zero(second)
        - utc_offset
    )


def _parse_int_or_zero(digits: Column) -> Column:
    """Parse a digit string as an integer, treating an empty string as 0."""
    return concat(lit("0"), digits).try_cast("int")


def _look_up(mapping: Mapping[str, int], lookup_key: Column) -> Column:
    lookup_map = str_to_map(
        lit(",".join(f"{key}:{value}" for key, value in mapping.items()))
    )
    return try_element_at(lookup_map, lookup_key).cast("int")
