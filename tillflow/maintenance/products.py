"""Sync the product catalog with point-of-sale data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, nullif, struct
from pyspark.sql.types import StructField, StructType

from tillflow.operators.frames import filter_not_null
from tillflow.schemas import CATALOG, TEXT
from tillflow.sinks.batches import Batch
from tillflow.sinks.versions import KeyedTable

_WRITER_ID = "catalog"
_STORED_SCHEMA = StructType([*CATALOG, StructField("outcome", TEXT)])


def compute_catalog_changes(catalog: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the new catalog row for each sold product, with ``outcome`` inserted or updated.

    Name, category and price come from the product's latest sale. A null or empty name or category
    falls back to the catalog value. Cost always comes from the catalog, as sales do not carry it.
    """
    sale_fields = struct("product_name", "category", "price")
    recency = struct("event_time", "event_id", "processing_time")
    latest_sales = (
        filter_not_null(sales, "product_id")
        .groupBy("product_id")
        .agg(max_by(sale_fields, recency).alias("sale"))
    )

    def coalesce_with_catalog(name: str) -> Column:
        return coalesce(nullif(col(f"sale.{name}"), lit("")), col(name)).alias(name)

    existing_products = catalog.withColumn("outcome", lit("updated"))
    return latest_sales.join(existing_products, "product_id", "left").select(
        "product_id",
        coalesce_with_catalog("product_name"),
        coalesce_with_catalog("category"),
        col("sale.price").cast("double").alias("price"),
        "base_cost",
        coalesce("outcome", lit("inserted")).alias("outcome"),
    )


class StoredCatalog:
    """A product catalog with atomic upserts, so readers never see a partial update.

    A row's ``outcome`` is the result of the last upsert that affected it, or ``kept`` if none has.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _STORED_SCHEMA, ["product_id"])

    def read(self) -> DataFrame:
        """Return the catalog as of the last committed upsert."""
        return self.table.read()

    def create(self, catalog: DataFrame) -> None:
        """Write the initial snapshot unless one already exists."""
        self.table.upsert(catalog.withColumn("outcome", lit("kept")), Batch(_WRITER_ID))

    def upsert_from(self, sales: DataFrame) -> None:
        """Atomically upsert the details from each product's latest sale."""
        last_batch = self.table.last_batch()
        batch = Batch(_WRITER_ID, last_batch.number + 1 if last_batch else 0)
        self.table.upsert(compute_catalog_changes(self.read(), sales), batch)
