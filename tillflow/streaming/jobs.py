"""Streaming jobs over an extract. Each processes all available input and returns its output table.

The table and checkpoint are stored in ``output``, so a later run with the same directory processes
only new files. Without ``output``, a job starts from scratch in the shared workspace.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillflow.feeds.load import FeedLoader
from tillflow.feeds.rules import LoadRules, accepted, classify
from tillflow.schemas import SALES, WAREHOUSE, Feed
from tillflow.sinks.tables import get_job_store
from tillflow.sources.extract import Extract
from tillflow.streaming.alerts import PriceAlerts
from tillflow.streaming.follow_up import SalesAfterSupply
from tillflow.streaming.leaders import FrequentProducts, RecentSalesPerStore
from tillflow.streaming.live_table import LiveTable, get_checkpoint_path
from tillflow.streaming.totals import (
    live_hourly_sales,
    live_stock_balances,
    live_weekly_flows,
)
from tillflow.streaming.visits import CustomerVisits
from tillflow.workspace import make_unique_path


def stream_hourly_sales(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally aggregate hourly units and revenue directly from the sales topic."""
    sales = accepted(classify(Extract(spark, folder).topic(SALES).stream(spark), SALES))
    return _drain_and_read(
        live_hourly_sales(sales, output or make_unique_path(spark, "hourly-sales"))
    )


def stream_dedup_movements(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the warehouse topic, deduplicating events no matter how late they are redelivered."""
    topic = Extract(spark, folder).topic(WAREHOUSE)
    store = get_job_store(spark, output)
    FeedLoader(WAREHOUSE, topic, store, LoadRules(unique_events=True)).drain()
    return store.tables[WAREHOUSE].read().select(*WAREHOUSE.fields)


def stream_stock_balance(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain the stock balance per warehouse and product as movements arrive."""
    path = output or make_unique_path(spark, "stock-balances")
    return _run_stream_job(live_stock_balances, Extract(spark, folder), path, WAREHOUSE)


def stream_stock_sliding_7d(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Aggregate each warehouse's units in and out over seven-day windows that slide daily."""
    path = output or make_unique_path(spark, "weekly-flows")
    return _run_stream_job(live_weekly_flows, Extract(spark, folder), path, WAREHOUSE)


def stream_price_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Raise alerts for incoming sales of unlisted products or at prices far from the list price."""
    extract = Extract(spark, folder)
    path = output or make_unique_path(spark, "price-alerts")
    return _drain_and_read(
        PriceAlerts(extract.topic(SALES).stream(spark), extract.catalog(), path)
    )


def stream_sales_after_supply(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream both feeds to aggregate a product's sales in the 24 hours after each supply."""
    extract = Extract(spark, folder)
    path = output or make_unique_path(spark, "sales-after-supply")
    return _run_stream_job(SalesAfterSupply, extract, path, SALES, WAREHOUSE)


def stream_customer_visits(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Sessionize incoming sale lines into store visits per customer."""
    path = output or make_unique_path(spark, "visits")
    return _run_stream_job(CustomerVisits, Extract(spark, folder), path, SALES)


def stream_recent_sales_per_store(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain each store's ten latest sales without rereading history."""
    path = output or make_unique_path(spark, "recent-sales")
    return _run_stream_job(RecentSalesPerStore, Extract(spark, folder), path, SALES)


def approx_frequent_products(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate the most frequently sold products using a fixed-size sketch."""
    path = output or make_unique_path(spark, "frequent-products")
    return _run_stream_job(FrequentProducts, Extract(spark, folder), path, SALES)


def _run_stream_job(
    job_factory: Callable[..., LiveTable], extract: Extract, path: str, *feeds: Feed
) -> DataFrame:
    streams = (extract.stored_stream(feed, get_checkpoint_path(path)) for feed in feeds)
    return _drain_and_read(job_factory(*streams, path))


def _drain_and_read(job: LiveTable | PriceAlerts) -> DataFrame:
    job.drain()
    return job.read()
