"""Batch jobs that build stock reports from an extract."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillflow.sources.extract import EXTRACTED_AT, Extract
from tillflow.stock.levels import (
    compute_days_of_cover,
    compute_daily_balances,
    rank_most_moved_by_day,
)
from tillflow.stock.reorders import find_products_to_reorder
from tillflow.stock.replays import compute_remaining_lots, find_stockouts
from tillflow.stock.supplies import (
    join_sales_with_latest_supply,
    compute_monthly_losses,
    compute_supplier_delivery_stats,
)


def stock_top5_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the top five products by units moved in the trailing week, per warehouse and day."""
    return rank_most_moved_by_day(Extract(spark, folder).movements())


def stock_balance_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Build a stock ledger with a closing balance per warehouse, product and day."""
    return compute_daily_balances(Extract(spark, folder).movements())


def stock_cover(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACTED_AT
) -> DataFrame:
    """Compute each product's days of cover from recent sales and flag low or idle stock."""
    extract = Extract(spark, folder)
    return compute_days_of_cover(extract.movements(), extract.sales(), as_of)


def reorder_points(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACTED_AT
) -> DataFrame:
    """List products below their reorder point for a one-week lead time, with order quantities."""
    extract = Extract(spark, folder)
    return find_products_to_reorder(extract.movements(), extract.sales(), as_of)


def write_off_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each warehouse's monthly write-off cost and write-off rate relative to supplies."""
    extract = Extract(spark, folder)
    return compute_monthly_losses(extract.movements(), extract.catalog())


def supplier_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise delivery volume and regularity per supplier."""
    return compute_supplier_delivery_stats(Extract(spark, folder).movements())


def sale_last_supply(spark: SparkSession, folder: str) -> DataFrame:
    """Join each sale to its likely origin: the product's latest supply as of the sale time."""
    extract = Extract(spark, folder)
    return join_sales_with_latest_supply(extract.sales(), extract.movements())


def stock_age_fifo(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACTED_AT
) -> DataFrame:
    """List the lots remaining in each warehouse under FIFO, with their age."""
    return compute_remaining_lots(Extract(spark, folder).movements(), as_of)


def stockout_spells(spark: SparkSession, folder: str) -> DataFrame:
    """List the stockout periods for each warehouse and product."""
    return find_stockouts(Extract(spark, folder).movements())
