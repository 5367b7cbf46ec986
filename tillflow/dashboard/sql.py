"""Independent DuckDB SQL reference queries for the dashboard jobs."""

from tillflow.feeds.sql import AS_OF, HOUR, PAUSE_TIME

TOTAL_QUANTITY = "coalesce(sum(quantity), 0)::BIGINT AS total_quantity"
REVENUE = "coalesce(sum(total), 0)::DECIMAL(38, 2) AS revenue"
STOCK_FLOW_AGGREGATES = """
    coalesce(sum(quantity) FILTER (movement_type = 'supply'), 0)::BIGINT AS incoming,
    coalesce(sum(quantity) FILTER (movement_type IN ('relocation', 'write_off')), 0)::BIGINT
        AS outgoing"""
NEWEST_FIRST = "event_time DESC, event_id DESC, processing_time DESC"

HOURLY_SALES = f"""
    SELECT {HOUR} AS hour, {TOTAL_QUANTITY}, {REVENUE}
    FROM stored_sales WHERE event_time >= {AS_OF} - INTERVAL 24 HOURS
    GROUP BY hour ORDER BY hour"""

WEEKLY_STOCK_BY_PRODUCT = f"""
    SELECT product_id, {STOCK_FLOW_AGGREGATES}, count(*) FILTER (
        coalesce(movement_type, '') NOT IN ('supply', 'relocation', 'write_off')
    ) AS unclassified_rows
    FROM stock_movements
    WHERE product_id IS NOT NULL AND event_time >= {AS_OF} - INTERVAL 168 HOURS
    GROUP BY product_id"""

MOST_MOVED_PRODUCTS = f"""
    SELECT row_number() OVER (ORDER BY incoming + outgoing DESC, product_id)::INT AS rank,
        product_id, incoming, outgoing
    FROM ({WEEKLY_STOCK_BY_PRODUCT}) QUALIFY rank <= 5"""

_LATEST_SALES = f"""
    SELECT row_number() OVER (ORDER BY {NEWEST_FIRST})::INT AS rank, *
    FROM stored_sales QUALIFY rank <= 10"""

LATEST_SALE_RECORDS = f"""
    SELECT rank, product_id, quantity, price::DOUBLE AS price,
        strftime(timezone('UTC', event_time), '%Y-%m-%d %H:%M:%S') AS event_time
    FROM ({_LATEST_SALES})"""

SALES_SERIES = f"""
    SELECT coalesce(list(strftime(timezone('UTC', hour), '%H:%M') ORDER BY hour), []) AS labels,
        coalesce(list(total_quantity ORDER BY hour), []) AS quantity,
        coalesce(list(revenue::VARCHAR::DOUBLE ORDER BY hour), []) AS revenue
    FROM ({HOURLY_SALES})"""

STOCK_SERIES = f"""
    SELECT coalesce(list('Товар ' || product_id ORDER BY rank), []) AS products,
        coalesce(list(incoming ORDER BY rank), []) AS incoming,
        coalesce(list(outgoing ORDER BY rank), []) AS outgoing
    FROM ({MOST_MOVED_PRODUCTS})"""

STATUS = """
    SELECT true AS tables_exist, ['sales', 'stock_movements'] AS existing_tables,
        count(*) AS sales_count, (SELECT count(*) FROM stock_movements) AS stock_count,
        if(count(*) > 0, 'ready', 'waiting_for_data') AS status
    FROM stored_sales"""

ANSWERS_BY_STAGE = f"""
    SELECT 'full' AS stage, * EXCLUDE (existing_tables),
        (SELECT count(*) FROM ({HOURLY_SALES})) AS hourly_rows,
        (SELECT count(*) FROM ({MOST_MOVED_PRODUCTS})) AS stock_rows,
        (SELECT count(*) FROM ({_LATEST_SALES})) AS recent_rows
    FROM ({STATUS})
    UNION ALL SELECT 'sales_only', false, sales_count, 0, status, 0, 0, 0 FROM ({STATUS})
    UNION ALL SELECT 'empty', true, 0, 0, 'waiting_for_data', 0, 0, 0
    UNION ALL SELECT 'none', false, 0, 0, 'waiting_for_data', 0, 0, 0"""

PANELS = f"""
    SELECT 'sales' AS panel, row_number() OVER (ORDER BY hour)::INT AS row_no, hour AS event_time,
        NULL::BIGINT AS product_id, total_quantity AS quantity, revenue AS amount,
        NULL::BIGINT AS incoming, NULL::BIGINT AS outgoing
    FROM ({HOURLY_SALES})
    UNION ALL SELECT 'stock', rank, NULL, product_id, NULL, NULL, incoming, outgoing
    FROM ({MOST_MOVED_PRODUCTS})
    UNION ALL SELECT 'recent', rank, event_time, product_id, quantity, price, NULL, NULL
    FROM ({_LATEST_SALES})"""

PANELS_AT_THE_PAUSE = f"""
    WITH stored_sales AS (SELECT * FROM stored_sales WHERE processing_time <= {PAUSE_TIME}),
        stock_movements AS (SELECT * FROM stock_movements WHERE processing_time <= {PAUSE_TIME})
    {PANELS.replace(AS_OF, PAUSE_TIME)}"""
