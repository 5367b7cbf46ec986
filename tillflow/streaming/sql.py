"""Independent DuckDB reference queries for the streaming results after all input is processed."""

from tillflow.dashboard.sql import (
    STOCK_FLOW_AGGREGATES,
    NEWEST_FIRST,
    REVENUE,
    TOTAL_QUANTITY,
)
from tillflow.feeds.sql import DAY, HOUR, WELL_FORMED_SALES, loaded
from tillflow.schemas import SALES, WAREHOUSE
from tillflow.stock.sql import HAS_POSITION_KEYS

HOURLY_SALES_FROM_TOPIC = f"""
    SELECT {HOUR} AS hour, count(*) AS row_count, {TOTAL_QUANTITY}, {REVENUE}
    FROM ({loaded(SALES)}) GROUP BY hour"""

UNIQUE_MOVEMENTS = f"""
    SELECT * EXCLUDE (message_id) FROM ({loaded(WAREHOUSE)}) WHERE event_id <> ''
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY message_id) = 1"""

STOCK_BALANCES = f"""
    SELECT warehouse, product_id, {STOCK_FLOW_AGGREGATES}, incoming - outgoing AS balance,
        max(event_time) AS last_event_time
    FROM stock_movements WHERE {HAS_POSITION_KEYS} GROUP BY warehouse, product_id"""

SLIDING_WEEKLY_FLOWS = f"""
    SELECT warehouse, timezone('UTC', first_day::TIMESTAMP) AS window_start,
        window_start + INTERVAL 168 HOURS AS window_end, count(*) AS row_count, {STOCK_FLOW_AGGREGATES}
    FROM (SELECT *, {DAY} - unnest(range(7))::INT AS first_day FROM stock_movements)
    GROUP BY warehouse, first_day"""

PRICE_ALERTS = f"""
    SELECT message_id, product_id, sale.price, listed.price AS list_price, CASE
        WHEN listed.product_id IS NULL THEN 'unlisted'
        WHEN NOT isfinite(list_price) OR list_price <= 0 THEN NULL
        WHEN sale.price <= list_price / 2 THEN 'too_low'
        WHEN sale.price >= list_price * 2 THEN 'too_high' END AS reason
    FROM ({WELL_FORMED_SALES}) sale LEFT JOIN product_catalog listed USING (product_id)
    WHERE product_id IS NOT NULL AND isfinite(sale.price) AND reason IS NOT NULL"""

SALES_AFTER_SUPPLY = f"""
    SELECT supply.*, count(sale.event_id) AS sale_rows, {TOTAL_QUANTITY}, {REVENUE}
    FROM (
        SELECT DISTINCT event_id, product_id, event_time AS supply_time
        FROM stock_movements WHERE product_id IS NOT NULL AND movement_type = 'supply') supply
    LEFT JOIN stored_sales sale ON sale.product_id = supply.product_id
        AND event_time >= supply_time AND event_time < supply_time + INTERVAL 24 HOURS
    GROUP BY ALL"""

CUSTOMER_VISITS = f"""
    WITH marked AS (
        SELECT *, event_time > lag(event_time) OVER visitor + INTERVAL 30 MINUTES AS opens
        FROM stored_sales WHERE store_id IS NOT NULL AND customer_id <> ''
        WINDOW visitor AS (PARTITION BY customer_id, store_id ORDER BY event_time)),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER visitor AS visit FROM marked
        WINDOW visitor AS (PARTITION BY customer_id, store_id ORDER BY event_time))
    SELECT customer_id, store_id, min(event_time) AS started_at, max(event_time) AS ended_at,
        count(*) AS row_count, {REVENUE}
    FROM numbered GROUP BY customer_id, store_id, visit"""

LATEST_SALES_PER_STORE = f"""
    SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY {NEWEST_FIRST})::INT AS rank,
        event_id, event_time, product_id, quantity, price
    FROM stored_sales WHERE store_id IS NOT NULL QUALIFY rank <= 10"""
