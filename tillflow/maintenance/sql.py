"""Independent DuckDB SQL reference queries for the maintenance jobs."""

from tillflow.dashboard.sql import NEWEST_FIRST, REVENUE, TOTAL_QUANTITY
from tillflow.feeds.sql import DAY, MONTH, PAUSE_TIME, STORED_TABLES, loaded, union
from tillflow.schemas import FEEDS, SALES

DELIVERY_ROW_NUMBER = (
    "row_number() OVER (PARTITION BY event_id ORDER BY processing_time)"
)

MONTHLY_STATS_BY_TABLE = union(
    f"""SELECT '{feed.table}' AS table_name, {MONTH} AS event_month, count(*) AS row_count,
        {TOTAL_QUANTITY}, min(event_time) AS first_time, max(event_time) AS last_time
    FROM {STORED_TABLES[feed]} GROUP BY event_month"""
    for feed in FEEDS
)

# The file count is omitted because it depends on how the loads were split across tasks.
MONTHLY_STATS_BY_STAGE = union(
    f"""SELECT '{feed.table}' AS table_name, stage, {MONTH} AS event_month, count(*) AS row_count,
        {TOTAL_QUANTITY}, count(*) AS followed_rows
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS stage FROM {STORED_TABLES[feed]})
    WHERE stage > 2 OR processing_time < {PAUSE_TIME} GROUP BY stage, event_month"""
    for feed in FEEDS
)

ARCHIVED_MONTHS = union(f"""SELECT '{feed.table}' AS table_name, event_month,
        count(*) FILTER (moves_first) AS moved_first,
        count(*) FILTER (expires AND NOT moves_first) AS moved_second,
        count(*) FILTER (NOT expires) AS live_rows, count(*) FILTER (expires) AS archived_rows,
        coalesce(sum(quantity) FILTER (expires), 0)::BIGINT AS archived_quantity
    FROM (
        SELECT quantity, {MONTH} AS event_month, event_month < 202502 AS expires,
            event_month < 202501 AND processing_time < TIMESTAMPTZ '2025-01-08 00:00:00+00'
                AS moves_first
        FROM {STORED_TABLES[feed]})
    GROUP BY event_month""" for feed in FEEDS)

DEDUPLICATED_SALES = f"""
    SELECT *, count(*) OVER (PARTITION BY event_id) AS copies
    FROM stored_sales QUALIFY {DELIVERY_ROW_NUMBER} = 1"""

SALES_MERGED_WITH_BACKLOG = f"""
    SELECT event_id, event_time, product_id, quantity, total, 'stored' AS origin FROM stored_sales
    UNION ALL
    SELECT event_id, event_time, product_id, quantity, total, 'backlog' FROM ({loaded(SALES)})
    WHERE event_id <> '' AND event_id NOT IN (SELECT event_id FROM stored_sales)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY message_id) = 1"""

MONTHS_AFTER_REPAIR = f"""
    SELECT event_month, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after,
        coalesce(sum(quantity) FILTER (stays), 0)::BIGINT AS quantity_after
    FROM (
        SELECT {MONTH} AS event_month, quantity, event_month <> 202501 OR row_number() OVER (
            PARTITION BY event_month, event_id ORDER BY processing_time) = 1 AS stays
        FROM stock_movements)
    GROUP BY event_month"""

UPDATED_CATALOG = f"""
    SELECT product_id,
        coalesce(nullif(sale.product_name, ''), listed.product_name) AS product_name,
        coalesce(nullif(sale.category, ''), listed.category) AS category,
        coalesce(sale.price::DOUBLE, listed.price) AS price, base_cost,
        CASE WHEN listed.product_id IS NULL THEN 'inserted'
            WHEN sale.product_id IS NULL THEN 'kept' ELSE 'updated' END AS outcome
    FROM product_catalog listed FULL JOIN (
        SELECT * FROM stored_sales WHERE product_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY {NEWEST_FIRST}) = 1
    ) sale USING (product_id)"""

DAILY_SUMMARY = f"""
    SELECT {DAY} AS event_date, store_id, count(*) AS row_count, {TOTAL_QUANTITY}, {REVENUE},
        CASE WHEN bool_and(processing_time < {PAUSE_TIME}) THEN 'kept'
            WHEN bool_and(processing_time >= {PAUSE_TIME}) THEN 'inserted' ELSE 'updated' END AS outcome
    FROM stored_sales GROUP BY event_date, store_id"""
