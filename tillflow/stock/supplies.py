"""Reports on supplier deliveries, supply attribution and write-off losses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    lag,
    lower,
    regexp_replace,
    trim,
    when,
)

from tillflow.functions.clock import to_utc_date, to_utc_month
from tillflow.functions.measures import (
    SUPPLY,
    WRITE_OFF,
    incoming,
    is_supply,
    outgoing,
    safe_divide,
    sum_money,
    sum_units,
    total_quantity,
)
from tillflow.functions.money import round_money
from tillflow.operators.frames import union_all
from tillflow.operators.ranking import get_first_deliveries
from tillflow.operators.scans import as_of_join


def compute_monthly_losses(movements: DataFrame, catalog: DataFrame) -> DataFrame:
    """Value each warehouse's monthly write-offs at catalog cost and compare them with supplies.

    Units are pre-aggregated, so the catalog join sees one row per warehouse, month and product.
    Units with an unknown cost are excluded from ``loss`` and reported as ``uncosted_units``.
    """
    group_keys = ["warehouse", "event_month"]
    product_totals = (
        movements.filter(col("movement_type").isin(SUPPLY, WRITE_OFF))
        .withColumn("event_month", to_utc_month("event_time"))
        .groupBy(*group_keys, "product_id")
        .agg(incoming(), outgoing())
    )
    costs = catalog.select(
        "product_id", round_money(col("base_cost")).alias("unit_cost")
    )
    units = col("outgoing")
    unit_cost = col("unit_cost")
    supplied = F.sum("incoming")
    written_off = F.sum(units)
    return (
        product_totals.join(costs, "product_id", "left")
        .groupBy(*group_keys)
        .agg(
            supplied.alias("supplied"),
            written_off.alias("written_off"),
            when(supplied > 0, safe_divide(written_off, supplied)).alias(
                "write_off_rate"
            ),
            sum_money(units * unit_cost).alias("loss"),
            sum_units(when(unit_cost.isNull(), units)).alias("uncosted_units"),
        )
    )


def compute_supplier_delivery_stats(movements: DataFrame) -> DataFrame:
    """Compute delivery volume and regularity per supplier, normalizing name case and spacing.

    Days and products are aggregated as separate grouping sets, each distributed across all tasks.
    The window that finds delivery gaps receives only one row per supplier and day.
    """
    events = get_first_deliveries(
        movements, "movement_type", "source", "product_id", "quantity", "event_time"
    )
    supplier = regexp_replace(lower(trim("source")), " {2,}", " ")
    deliveries = events.filter(is_supply() & (trim("source") != "")).withColumns(
        {"supplier": supplier, "day": to_utc_date("event_time")}
    )
    subtotals = deliveries.groupingSets(
        [["supplier", "day"], ["supplier", "product_id"]],
        "supplier",
        "day",
        "product_id",
    ).agg(count("*").alias("deliveries"), total_quantity())
    # Product subtotals have a null day, so they collapse into one row per supplier.
    is_daily_subtotal = col("day").isNotNull()
    daily_totals = subtotals.groupBy("supplier", "day").agg(
        F.sum(when(is_daily_subtotal, col("deliveries"))).alias("deliveries"),
        F.sum(when(is_daily_subtotal, col("total_quantity"))).alias("total_quantity"),
        count("product_id").alias("products"),
    )
    previous_delivery_date = lag("day").over(
        Window.partitionBy("supplier").orderBy("day")
    )
    return (
        daily_totals.withColumn("gap", datediff("day", previous_delivery_date))
        .groupBy("supplier")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("deliveries", "total_quantity", "products")
            ),
            F.max("day").alias("last_date"),
            F.max("gap").alias("longest_gap_days"),
        )
    )


def join_sales_with_latest_supply(sales: DataFrame, movements: DataFrame) -> DataFrame:
    """As-of join each deduplicated sale to the latest supply of its product in any warehouse."""
    deduplicated_movements = get_first_deliveries(
        movements, "product_id", "event_time", "warehouse", "source", "movement_type"
    )
    sales_with_supply = as_of_join(
        get_first_deliveries(sales, "product_id", "event_time"),
        deduplicated_movements.filter(is_supply()).drop("movement_type"),
        key="product_id",
        into="supply",
        like=union_all([sales, movements.filter(is_supply())]),
    )
    return sales_with_supply.select(
        "event_id",
        "product_id",
        "event_time",
        col("supply.event_id").alias("supply_event_id"),
        col("supply.event_time").alias("supply_time"),
        "supply.warehouse",
        "supply.source",
    )
