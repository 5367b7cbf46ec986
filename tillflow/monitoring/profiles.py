"""Data profiling for stored columns and raw payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    inline,
    lit,
    map_entries,
    replace,
    sort_array,
    substr,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DataType, MapType, NumericType

from tillflow.functions.binding import bind_once
from tillflow.functions.measures import sum_units
from tillflow.functions.payloads import parse_object
from tillflow.operators.frames import union_all
from tillflow.schemas import TEXT, Feed, struct
from tillflow.session import create_literal_df

_STRING_MARKER = " "
# JSON types keyed by the first character of a value's text. Everything else is a number.
_JSON_TYPES = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact null, blank, negative and distinct value counts for each column.

    Columns of the same type are unpivoted together and grouped by value, so every column is read
    once, values keep their type, and each column's values are distributed across all tasks.
    """
    value, frequency = col("value"), col("count")

    def count_by_value(data_type: DataType) -> DataFrame:
        columns = [field.name for field in df.schema if field.dataType == data_type]
        is_blank = trim(value) == "" if data_type == TEXT else lit(False)
        is_negative = value < 0 if isinstance(data_type, NumericType) else lit(False)
        issue = (
            when(value.isNull(), "null")
            .when(is_blank, "blank")
            .when(is_negative, "negative")
        )
        unpivoted = df.unpivot([], columns, "column_name", "value")
        return (
            unpivoted.groupBy(*unpivoted.columns)
            .count()
            .select("column_name", frequency, issue.alias("flaw"))
        )

    data_types = dict.fromkeys(field.dataType for field in df.schema)
    # Include every column in the result, even if the table is empty.
    column_names = create_literal_df(
        df.sparkSession, struct(column_name=TEXT), list(zip(df.columns))
    )
    issue = col("flaw")
    return (
        union_all([*map(count_by_value, data_types), column_names])
        .groupBy("column_name")
        .agg(
            sum_units(frequency).alias("row_count"),
            *(
                sum_units(when(issue == name, frequency)).alias(f"{name}_count")
                for name in ("null", "blank", "negative")
            ),
            count(when(~issue.eqNullSafe("null"), frequency)).alias("distinct_count"),
        )
    )


def profile_payload_fields(messages: DataFrame, feed: Feed) -> DataFrame:
    """Profile top-level payload fields by JSON type, with their first and last arrival times.

    Every payload that is a single JSON object is included, even if a load would reject it. Messages
    are first grouped by payload schema, so only the distinct schemas are exploded into fields.
    """
    fields = parse_object(_mark_json_strings(col("payload")), MapType(TEXT, TEXT))
    payload_schema = transform(
        map_entries(fields),
        lambda field, index: F.struct(
            field["key"].alias("name"),
            index.alias("place"),
            _infer_json_type(field["value"]),
        ),
    )
    schema_stats = messages.groupBy(payload_schema.alias("layout")).agg(
        count("*").alias("messages"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )
    field_name = substr("name", lit(len(_STRING_MARKER) + 1))
    return (
        schema_stats.select(
            "*", inline(bind_once(sort_array("layout"), _deduplicate_fields))
        )
        .groupBy(field_name.alias("field_name"), "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            field_name.isin(*feed.fields).alias("declared"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _mark_json_strings(json: Column) -> Column:
    """Prefix every JSON string with a space to distinguish "1" from the number 1 after parsing.

    Escaped backslashes and quotes are first rewritten as Unicode escapes, so each remaining quote
    opens or closes a string. The space added after a closing quote is insignificant whitespace.
    """
    for old, new in (
        (r"\\", r"\u005c"),
        (r"\"", r"\u0022"),
        ('"', f'"{_STRING_MARKER}'),
    ):
        json = replace(json, lit(old), lit(new))
    return json


def _infer_json_type(text: Column) -> Column:
    json_type = when(text.isNull(), "null")
    for first_character, name in _JSON_TYPES.items():
        json_type = json_type.when(text.startswith(first_character), name)
    return json_type.otherwise("number").alias("json_type")


def _deduplicate_fields(by_name: Column) -> Column:
    return F.filter(
        by_name,
        lambda field, index: ~field["name"].eqNullSafe(get(by_name, index + 1)["name"]),
    )
