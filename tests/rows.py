"""Helpers for building small test inputs and collecting results. All values are synthetic."""

import json
from contextlib import redirect_stdout
from datetime import UTC, datetime
from decimal import Decimal
from io import StringIO
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillflow.session import overriding

NOW = datetime(2025, 3, 1, 14, 30, tzinfo=UTC)

_id_counter = count()


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def sale_event(**changes):
    """Build a raw sale event as sent by a point-of-sale terminal."""
    return {
        "event_id": f"sale-{next(_id_counter):06d}",
        "event_type": "sale",
        "event_time": "2025-03-01 12:00:00",
        "product_id": 1,
        "product_name": "чайник синий",
        "category": "Посуда",
        "quantity": 1,
        "price": 10.5,
        "discount": 0.0,
        "total": 10.5,
        "store_id": 1,
        "cashier_id": 1,
        "customer_id": "card-1",
    } | changes


def movement_event(**changes):
    """Build a raw stock movement event as sent by a warehouse."""
    return {
        "event_id": f"movement-{next(_id_counter):06d}",
        "event_type": "stock_movement",
        "event_time": "2025-03-01 12:00:00",
        "product_id": 1,
        "product_name": "чайник синий",
        "category": "Посуда",
        "warehouse": "Тверь",
        "quantity": 10,
        "movement_type": "supply",
        "source": "ООО Пример",
        "responsible": "кладовщик",
    } | changes


def sale(event_time=NOW, **changes):
    """Build a row of the sales table."""
    row = {"processing_time": event_time} | sale_event(event_time=event_time, **changes)
    for name in ("price", "discount", "total"):
        row[name] = None if row[name] is None else Decimal(str(row[name]))
    return row


def movement(event_time=NOW, **changes):
    """Build a row of the stock movements table."""
    return {"processing_time": event_time} | movement_event(
        event_time=event_time, **changes
    )


def message(payload, **changes):
    """Build a message from an event dict or a raw text payload."""
    if isinstance(payload, dict):
        payload = json.dumps(payload, ensure_ascii=False)
    metadata = {"message_id": next(_id_counter), "shard_id": 0, "arrived_at": NOW}
    return metadata | {"payload": payload} | changes


def omit_fields(event, *names):
    return {name: value for name, value in event.items() if name not in names}


def create_df(spark, schema, rows):
    """Create a DataFrame from dicts or tuples."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_parquet_atomically(path, schema, rows):
    """Write one Parquet file atomically so a running stream never reads a partial file."""
    path = Path(path)
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(_to_arrow_table(schema, rows), temp_path)
    temp_path.rename(path)


def append_parquet_file(directory, schema, rows):
    """Append rows to a directory as a new Parquet file."""
    write_parquet_atomically(
        Path(directory) / f"arrival-{next(_id_counter):06d}.parquet", schema, rows
    )


def records(df):
    """Collect a DataFrame as dicts with timestamps in UTC."""
    return [
        {
            name: value.astimezone(UTC) if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in df.toArrow().to_pylist()
    ]


def collect_sorted(df, *columns):
    """Collect a DataFrame, or the given columns, as sorted tuples with nulls first."""
    rows = records(df.select(*columns) if columns else df)
    return in_order(tuple(row.values()) for row in rows)


def values(df, column):
    return [value for (value,) in collect_sorted(df, column)]


def get_physical_plan(df):
    """Return the physical plan without truncating scan metadata."""
    with (
        overriding(df.sparkSession, "spark.sql.maxMetadataStringLength", "10000"),
        redirect_stdout(StringIO()) as buffer,
    ):
        df.explain()
    return buffer.getvalue()


def in_order(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _to_arrow_table(schema, rows):
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))
