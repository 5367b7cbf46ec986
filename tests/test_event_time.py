import random
from datetime import timedelta, timezone
from email.utils import format_datetime

import pytest
from pyspark.sql.functions import col, lit

from tests.rows import NOW, create_df, collect_sorted, utc
from tillflow.functions.clock import (
    HOUR,
    to_utc_date,
    floor_timestamp,
    hour_of_day,
    to_utc_month,
    format_utc,
)
from tillflow.functions.event_time import best_effort_time, plain_time
from tillflow.functions.free_form_time import free_form_time
from tillflow.schemas import TEXT, TIMESTAMP, struct

STANDARD_FORMAT_CASES = {
    "2025-01-31 23:59:59": "2025-01-31 23:59:59",
    "2025-01-31T23:59:59.999999999": "2025-01-31 23:59:59",
    "  2025-01-31 23:59:59.9Z ": "2025-01-31 23:59:59",
    "2025-02-01T02:59:59+03:00": "2025-01-31 23:59:59",
    "2025-01-31 20:29:59.5-03:30": "2025-01-31 23:59:59",
    "31.01.2025 23:59:59": "2025-01-31 23:59:59",
    "1738367999": "2025-01-31 23:59:59",
    "999999999": "2001-09-09 01:46:39",
    "2024-02-29": "2024-02-29 00:00:00",
    "1969-12-31 23:59:59.5Z": "1969-12-31 23:59:59",
    "1500-03-01 00:00:00": "1500-03-01 00:00:00",
    "2025-03-09 02:30:00": "2025-03-09 02:30:00",
}

FREE_FORM_CASES = {
    "Sat, 01 Mar 2025 17:30:00 +0300": "2025-03-01 14:30:00",
    "Sat, 1 Mar 2025 09:30:00 EST (Eastern)": "2025-03-01 14:30:00",
    "Sat Mar  1 14:30:00 2025": "2025-03-01 14:30:00",
    "March 1st, 2025 at 2:30 p.m.": "2025-03-01 14:30:00",
    "1 марта 2025 г. 17:30 МСК": "2025-03-01 14:30:00",
    "01-Mar-25 14:30": "2025-03-01 14:30:00",
    "2025/3/1 12am": "2025-03-01 00:00:00",
    "20250301143000": "2025-03-01 14:30:00",
    "1740839400123": "2025-03-01 14:30:00",
    "01/03/2025": "2025-03-01 00:00:00",
    "02/28/2025": "2025-02-28 00:00:00",
    "5.6.99": "1999-06-05 00:00:00",
    "February 2025": "2025-02-01 00:00:00",
    "2025": "2025-01-01 00:00:00",
    "28 Feb": "2025-02-28 00:00:00",
    "29 Feb": "2024-02-29 00:00:00",
    "2025-03-01 14": "2025-03-01 14:00:00",
    "2025-03-01T14": "2025-03-01 14:00:00",
    "2025-03-01T17+03": "2025-03-01 14:00:00",
    "01/Mar/2025:14:30:00 +0000": "2025-03-01 14:30:00",
    "1Mar2025": "2025-03-01 00:00:00",
    "1Mar 10:00": "2025-03-01 10:00:00",
    "Dec 31 23:00": "2024-12-31 23:00:00",
}

UNPARSEABLE_TIMES = [
    None,
    "",
    "   ",
    "вчера",
    "2025-02-30",
    "2025-02-29 10:00:00",
    "2025-03-01 24:00:00",
    "2025-03-01 10:60:00",
    "2025-03-01 10:00:60",
    "31.04.2025 10:00:00",
    "2025-03-01T10:00:00+25:00",
    "٢٠٢٥-٠٣-٠١",
    "12345678901",
    "1 Mar 2025 13:00 pm",
]


def read(spark, parser, texts):
    df = create_df(spark, struct(text=TEXT), zip(texts))
    return dict(collect_sorted(df, "text", parser(col("text")).alias("time")))


def free_form_now(text):
    return free_form_time(text, lit(NOW))


@pytest.mark.parametrize("reader", [best_effort_time, free_form_now])
def test_parses_standard_formats_and_returns_null_for_invalid_input(spark, reader):
    expected = {
        text: utc(time) for text, time in STANDARD_FORMAT_CASES.items()
    } | dict.fromkeys(UNPARSEABLE_TIMES)
    assert read(spark, reader, expected) == expected


def test_best_effort_time_rejects_nonstandard_formats(spark):
    near_misses = [
        "2025-3-1",
        "2025-03-01 14:30",
        "2025-03-01 14:30:00\n",
        "\t2025-03-01",
    ]
    assert set(
        read(spark, best_effort_time, [*FREE_FORM_CASES, *near_misses]).values()
    ) == {None}


def test_plain_time_accepts_only_canonical_format(spark):
    times = read(spark, plain_time, [*STANDARD_FORMAT_CASES, *UNPARSEABLE_TIMES])
    parseable = {text for text, time in times.items() if time}
    assert parseable == {
        text for text, time in STANDARD_FORMAT_CASES.items() if text == time
    }


def test_parses_free_form_timestamps(spark):
    expected = {text: utc(time) for text, time in FREE_FORM_CASES.items()}
    assert read(spark, free_form_now, expected) == expected


def test_infers_missing_year_from_message_arrival_time(spark):
    expected_years = {
        ("2 Mar 10:00", "2025-03-01 23:59:59"): 2024,
        ("2 Mar 10:00", "2025-03-02 00:00:00"): 2025,
        ("31 Dec 23:59", "2026-01-01 00:00:01"): 2025,
        ("1 Jan 00:00", "2025-12-31 23:59:59"): 2025,
        ("1 Jan 00:00", "2026-01-01 00:00:01"): 2026,
        ("29 Feb", "2024-02-28"): 2020,
        ("29 Feb", "2024-02-29"): 2024,
        ("29 Feb", "2001-01-01"): 2000,
        ("29 Feb", "2103-06-01"): 2096,
    }
    input_rows = [(text, utc(arrival)) for text, arrival in expected_years]
    messages_df = create_df(spark, struct(text=TEXT, arrived_at=TIMESTAMP), input_rows)
    parsed_rows = collect_sorted(
        messages_df, "*", free_form_time(col("text")).alias("time")
    )
    assert {row[:2]: row[2].year for row in parsed_rows} == dict(
        zip(input_rows, expected_years.values())
    )


def test_random_timestamps_round_trip_through_text_formats(spark):
    rng, expected = random.Random(1), {}
    formats = [
        "%d %B %Y %H:%M:%S",
        "%b %d, %Y %I:%M:%S %p",
        "%d/%m/%y %H:%M:%S",
        "%Y%m%dT%H%M%SZ",
    ]
    for _ in range(300):
        utc_time = utc("1971-01-01") + timedelta(seconds=rng.randrange(3 * 10**9))
        local_time = utc_time.astimezone(
            timezone(timedelta(minutes=30 * rng.randrange(-24, 28)))
        )
        texts = [
            *map(utc_time.strftime, formats),
            utc_time.ctime(),
            format_datetime(local_time),
        ]
        expected |= dict.fromkeys([*texts, local_time.isoformat()], utc_time)
    assert read(spark, free_form_now, expected) == expected


def test_calendar_functions_use_utc_before_and_after_epoch(spark):
    times = [
        utc("1969-12-31 23:59:59.5"),
        utc("2025-01-31 23:59:59"),
        utc("2025-02-01 00:00:00"),
    ]
    columns = (
        to_utc_date("t"),
        to_utc_month("t"),
        hour_of_day("t"),
        floor_timestamp("t", HOUR),
        format_utc("t"),
    )
    assert collect_sorted(
        create_df(spark, struct(t=TIMESTAMP), zip(times)), *columns
    ) == [
        (t.date(), t.year * 100 + t.month, t.hour, utc(f"{t:%F %H}"), f"{t:%F %T}")
        for t in times
    ]
