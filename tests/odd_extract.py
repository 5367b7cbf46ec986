"""Small extracts that contain only edge cases. All rows are synthetic."""

import json
import math
import random
from datetime import timedelta

from tests.rows import (
    NOW,
    message,
    movement,
    movement_event,
    sale,
    sale_event,
    utc,
    omit_fields,
    write_parquet_atomically,
)
from tillflow.schemas import CATALOG, MESSAGE, OUTBOX, SALES, WAREHOUSE

TABLE_SCHEMAS = {
    "stored_sales": SALES.row_schema,
    "stock_movements": WAREHOUSE.row_schema,
    "sales_messages": MESSAGE,
    "warehouse_messages": MESSAGE,
    "outbox_events": OUTBOX,
    "product_catalog": CATALOG,
}

# Dashboard window, pause and month boundaries, plus one second before and after each.
_BOUNDARY_TIMES = [
    boundary + timedelta(seconds=offset)
    for boundary in (
        NOW,
        NOW - timedelta(1),
        NOW - timedelta(7),
        utc("2025-02-22"),
        utc("2025-02-01"),
    )
    for offset in (-1, 0, 1)
]
_PRODUCT_IDS = [1, 1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 2**40, None]
_CATEGORIES = ["Посуда", "ПОСУДА", " посуда ", "Hi-Fi", "", " ", None]
_PRODUCT_NAMES = ["чайник синий", 'лампа "Луч"\t\\', "две\nстроки 🎁", "", None]
_MOVEMENT_TYPES = [
    "supply",
    "supply",
    "supply",
    "relocation",
    "write_off",
    "Supply",
    "inventory",
    None,
]
_AMOUNTS = [
    1.15,
    10.5,
    4.0,
    21.0,
    -0.129,
    1.005,
    9999999.99,
    1e7,
    1e300,
    math.nan,
    -math.inf,
    None,
]
_TIMESTAMP_FORMATS = [
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%d %H:%M:%S",
    " %Y-%m-%dT%H:%M:%S.999+03:00 ",
    "%d.%m.%Y %H:%M:%S",
    "%Y-%m-%d",
    "1740800000",
    "%Y-02-30 %H:%M:%S",
    "вчера",
]


def write_empty_extract(extract_dir):
    return write_extract(extract_dir, **dict.fromkeys(TABLE_SCHEMAS, []))


def write_edge_case_extract(extract_dir):
    """Write an extract with nulls, ties, duplicates, conflicting rows per ID and product skew."""
    rng = random.Random(11)
    sales = _add_duplicates(rng, [_random_sale(rng) for _ in range(600)], _random_sale)
    movements = _add_duplicates(
        rng, [_random_movement(rng) for _ in range(400)], _random_movement
    )
    costs = [1.005, None, math.nan, 1e12, 2.5, 0.0]
    prices = [10.5, 8.0, None, math.inf, 0.0, 5.0]
    return write_extract(
        extract_dir,
        stored_sales=sales,
        stock_movements=movements,
        sales_messages=[
            _random_message(rng, _random_sale_event(rng), sales) for _ in range(300)
        ],
        warehouse_messages=[
            _random_message(rng, _random_movement_event(rng), movements)
            for _ in range(200)
        ],
        outbox_events=[
            rng.choice([_random_sale_event, _random_movement_event])(rng)
            for _ in range(300)
        ],
        product_catalog=[
            (product_id, f"товар {product_id}", rng.choice(_CATEGORIES), price, cost)
            for product_id, price, cost in zip(
                [1, 2, 3, 4, 5, 99], prices, costs, strict=True
            )
        ],
    )


def write_extract(extract_dir, **tables):
    for name, rows in tables.items():
        write_parquet_atomically(
            extract_dir / f"{name}.parquet", TABLE_SCHEMAS[name], rows
        )
    return str(extract_dir)


def _random_event_time(rng):
    recent = NOW - timedelta(minutes=30 * rng.randrange(-6, 100))
    return rng.choice(
        [
            recent,
            recent,
            rng.choice(_BOUNDARY_TIMES),
            NOW - timedelta(rng.randrange(130)),
        ]
    )


def _random_timestamps(rng):
    event_time = _random_event_time(rng)
    delay = timedelta(seconds=rng.choice([0, 1, 2, 3, -5, 1800, 4_000_000]))
    return {"event_time": event_time, "processing_time": event_time + delay}


def _random_product(rng):
    return {
        "product_id": rng.choice(_PRODUCT_IDS),
        "product_name": rng.choice(_PRODUCT_NAMES),
        "category": rng.choice(_CATEGORIES),
    }


def _random_sale(rng):
    cashier_id = rng.choice([1, 2, 3, 4, None])
    return sale(
        **_random_timestamps(rng),
        **_random_product(rng),
        quantity=rng.choice([1, 2, 5, 0, 3_000_000_000, None]),
        price=rng.choice(["10.50", "10.50", "11.00", "0"]),
        discount="0.3" if cashier_id == 4 else rng.choice(["0", "0", "0.1", None]),
        total=rng.choice(["10.50", "21", "-10.50", "9999999.99", "0", None]),
        store_id=rng.choice([1, 1, 1, 2, 3, None]),
        cashier_id=cashier_id,
        customer_id=rng.choice(
            ["house", "house", "house", "House", "a", "b", " ", "", None]
        ),
    )


def _random_movement(rng):
    return movement(
        **_random_timestamps(rng),
        **_random_product(rng),
        warehouse=rng.choice(["Тверь", "Тверь", "Тверь", "тверь ", "", None]),
        quantity=rng.choice([5, 5, 10, 20, -5, 0, 2**31 - 1, -(2**31), None]),
        movement_type=rng.choice(_MOVEMENT_TYPES),
        source=rng.choice(
            ["ООО Пример", " ооо  ПРИМЕР ", 'АО "Образец"', " ", "", None]
        ),
    )


def _add_duplicates(rng, rows, row_factory):
    """Add exact duplicates, redeliveries, and later rows that share only the event ID."""
    duplicates = [rows[0]] * 40
    for row in rng.sample(rows, 60):
        redelivery_fields = {
            "event_id": row["event_id"],
            "processing_time": row["processing_time"] + timedelta(hours=5),
        }
        duplicates.append(
            rng.choice(
                [row, row | redelivery_fields, row_factory(rng) | redelivery_fields]
            )
        )
    return rng.sample(rows + duplicates, len(rows) + len(duplicates))


def _random_sale_event(rng):
    return sale_event(
        **_random_product(rng),
        event_type=rng.choice(["sale"] * 9 + ["Sale"]),
        event_time=_random_event_time(rng).strftime(rng.choice(_TIMESTAMP_FORMATS)),
        quantity=rng.choice([1, 2, 3, 3_000_000_000, -1, None]),
        price=rng.choice(_AMOUNTS),
        total=rng.choice(_AMOUNTS + [10.5] * 12),
    )


def _random_movement_event(rng):
    return movement_event(
        **_random_product(rng),
        event_time=_random_event_time(rng).strftime(rng.choice(_TIMESTAMP_FORMATS)),
        quantity=rng.choice([5, 10, 20, -5, 3_000_000_000, None]),
        movement_type=rng.choice(_MOVEMENT_TYPES),
    )


def _random_message(rng, event, stored_rows):
    """Build a message that may have a duplicate event ID, a missing field or a corrupt payload."""
    event["event_id"] = rng.choice(
        [event["event_id"]] * 5
        + [rng.choice(stored_rows)["event_id"], "resent", "", None]
    )
    event = omit_fields(event, rng.choice([*event, *[None] * 30]))
    event |= rng.choice(
        [{}, {}, {"Price": "1"}, {"meta": {"price": [1]}, "tags": [], "new": True}]
    )
    for name, value in event.items():
        if isinstance(value, float) and not math.isfinite(value):
            event[name] = json.dumps(value)
    payload = json.dumps(
        event, ensure_ascii=rng.random() < 0.3, indent=rng.choice([None, 1])
    )
    corrupted = rng.choice(
        [payload[:-9], f"[{payload}]", payload + payload, "42", " ", None]
    )
    return message(
        payload if rng.random() < 0.93 else corrupted,
        shard_id=rng.choice([0, 0, 0, 1, 2]),
        arrived_at=_random_event_time(rng)
        + timedelta(milliseconds=rng.choice([0, 999])),
    )
