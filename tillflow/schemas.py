"""Explicit schemas for messages and tables. Schema inference is never used."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(9, 2)
MONEY_SUM = DecimalType(38, 2)


def struct(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True, eq=False)
class Feed:
    """Defines an event type's topic, payload fields and target table.

    In the payload, bigint fields are unsigned, ints are signed and doubles are monetary amounts.
    Events missing any of the ``required`` fields are unusable and are dropped.
    """

    name: str
    event_type: str
    table: str
    fields: dict[str, DataType]
    required: tuple[str, ...] = ()

    def fields_of(self, data_type: DataType) -> list[str]:
        """Return the names of the payload fields with the given data type."""
        return [
            name for name, field_type in self.fields.items() if field_type == data_type
        ]

    @property
    def row_schema(self) -> StructType:
        """The schema of a parsed event, including its ``processing_time``."""
        type_overrides = {"event_time": TIMESTAMP} | dict.fromkeys(
            self.fields_of(DOUBLE), MONEY
        )
        return struct(**(self.fields | type_overrides), processing_time=TIMESTAMP)

    @property
    def table_schema(self) -> StructType:
        """The row schema plus the ``event_month`` partition column."""
        return self.row_schema.add("event_month", INT)


SALES = Feed(
    name="sales",
    event_type="sale",
    table="sales",
    fields={
        "event_id": TEXT,
        "event_type": TEXT,
        "event_time": TEXT,
        "product_id": BIGINT,
        "product_name": TEXT,
        "category": TEXT,
        "quantity": BIGINT,
        "price": DOUBLE,
        "discount": DOUBLE,
        "total": DOUBLE,
        "store_id": BIGINT,
        "cashier_id": BIGINT,
        "customer_id": TEXT,
    },
    required=("price",),
)

WAREHOUSE = Feed(
    name="warehouse",
    event_type="stock_movement",
    table="stock_movements",
    fields={
        "event_id": TEXT,
        "event_type": TEXT,
        "event_time": TEXT,
        "product_id": BIGINT,
        "product_name": TEXT,
        "category": TEXT,
        "warehouse": TEXT,
        "quantity": INT,
        "movement_type": TEXT,
        "source": TEXT,
        "responsible": TEXT,
    },
)

FEEDS = (SALES, WAREHOUSE)

MESSAGE = struct(message_id=BIGINT, shard_id=BIGINT, arrived_at=TIMESTAMP, payload=TEXT)

QUARANTINE = StructType(
    MESSAGE.fields + struct(reason=TEXT, processing_time=TIMESTAMP, feed=TEXT).fields
)

# The producer stores both event types in one table, using the wider of the two quantity types.
OUTBOX = struct(**(SALES.fields | WAREHOUSE.fields | {"quantity": BIGINT}))

CATALOG = struct(
    product_id=BIGINT, product_name=TEXT, category=TEXT, price=DOUBLE, base_cost=DOUBLE
)
