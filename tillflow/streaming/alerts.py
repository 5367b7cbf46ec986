"""Streaming validation of sale prices against the product catalog."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillflow.feeds.decode import decode
from tillflow.operators.frames import filter_not_null
from tillflow.operators.joins import skew_join
from tillflow.schemas import BIGINT, DOUBLE, SALES, TEXT, struct
from tillflow.sinks.batches import Batch
from tillflow.sinks.tables import AppendTable
from tillflow.streaming.control import StreamJob

# Alert when a price is above or below the list price by at least this factor.
PRICE_FACTOR = 2

ALERTS_SCHEMA = struct(
    message_id=BIGINT, product_id=BIGINT, price=DOUBLE, list_price=DOUBLE, reason=TEXT
)


def price_alerts(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return alerts for decoded sales of unlisted products or at prices far from the list price."""
    price = col("price")
    list_price = col("list_price")
    valid_sales = filter_not_null(sales, "product_id").filter(_is_finite(price))
    catalog_prices = catalog.select(
        "product_id", price.alias("list_price"), lit(True).alias("listed")
    )
    has_valid_list_price = _is_finite(list_price) & (list_price > 0)
    reason = (
        when(col("listed").isNull(), "unlisted")
        .when(has_valid_list_price & (price <= list_price / PRICE_FACTOR), "too_low")
        .when(has_valid_list_price & (price >= list_price * PRICE_FACTOR), "too_high")
    )
    joined = skew_join(
        valid_sales, catalog_prices, ["product_id"], ["message_id"], "left"
    )
    return filter_not_null(joined.withColumn("reason", reason), "reason").select(
        *ALERTS_SCHEMA.names
    )


class PriceAlerts(StreamJob):
    """Streaming job that appends an alert for each anomalous sales message, exactly once."""

    def __init__(self, messages: DataFrame, catalog: DataFrame, path: str):
        super().__init__(f"{path}/progress")
        self.messages = messages
        self.catalog = catalog
        self.table = AppendTable(
            messages.sparkSession, f"{path}/table", ALERTS_SCHEMA, "reason"
        )

    def source(self) -> DataFrame:
        return decode(self.messages, SALES).select("message_id", "product_id", "price")

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        self.table.append(
            price_alerts(batch_df, self.catalog), batch, gather=self.is_live
        )

    def read(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self.table.read()


def _is_finite(amount: Column) -> Column:
    # Spark orders NaN above infinity, so this also excludes NaN.
    return F.abs(amount) < math.inf
