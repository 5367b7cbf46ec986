"""Helpers for comparing a DataFrame with its reference SQL query in DuckDB."""

from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

from tests.odd_extract import TABLE_SCHEMAS


def assert_matches_sql(actual_df, sql, extract_dir, tables=TABLE_SCHEMAS):
    """Assert that the schema and rows match ``sql`` run on the tables in ``extract_dir``."""
    expected = _run_reference_sql(sql, extract_dir, tables)
    assert (
        actual_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert _as_multiset(actual_df.toArrow()) == _as_multiset(expected), extract_dir


def _run_reference_sql(sql, extract_dir, tables):
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in tables:
            conn.read_parquet(f"{extract_dir}/{table}.parquet").create_view(table)
        return conn.sql(sql).to_arrow_table()


def _as_multiset(table):
    """Return a multiset of normalized rows.

    Timestamps are compared as instants. Doubles are rounded to ten significant digits
    because floating-point sums may differ between engines.
    """

    def normalize_column(column):
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us"))
        values = column.to_pylist()
        return [
            f"{value:.10g}" if isinstance(value, float) else repr(value)
            for value in values
        ]

    return Counter(zip(*map(normalize_column, table.columns), strict=True))
