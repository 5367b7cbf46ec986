"""Registry of the live tables a deployment can maintain alongside its dashboard."""

from collections.abc import Mapping

from tillflow.maintenance.summary import DailySummary
from tillflow.schemas import SALES, WAREHOUSE, Feed
from tillflow.sinks.tables import EventTable
from tillflow.streaming.follow_up import SalesAfterSupply
from tillflow.streaming.leaders import FrequentProducts, RecentSalesPerStore
from tillflow.streaming.live_table import LiveTable, get_checkpoint_path
from tillflow.streaming.totals import (
    live_hourly_sales,
    live_stock_balances,
    live_weekly_flows,
)
from tillflow.streaming.visits import CustomerVisits

# Maps each table name to its factory and source feeds.
LIVE_TABLES = {
    "hourly_sales": (live_hourly_sales, [SALES]),
    "daily_summary": (DailySummary, [SALES]),
    "recent_sales_per_store": (RecentSalesPerStore, [SALES]),
    "frequent_products": (FrequentProducts, [SALES]),
    "customer_visits": (CustomerVisits, [SALES]),
    "stock_balances": (live_stock_balances, [WAREHOUSE]),
    "weekly_flows": (live_weekly_flows, [WAREHOUSE]),
    "sales_after_supply": (SalesAfterSupply, [SALES, WAREHOUSE]),
}


def open_live_table(
    name: str, tables: Mapping[Feed, EventTable], path: str
) -> LiveTable:
    """Build the named live table in a paused state. Its source event tables must already exist."""
    factory, feeds = LIVE_TABLES[name]
    return factory(
        *(tables[feed].follow(get_checkpoint_path(path)) for feed in feeds), path
    )
