"""Independent DuckDB reference queries for the deployment jobs."""

from tillflow.dashboard.sql import PANELS
from tillflow.feeds.sql import STORED_TABLES, loaded, union
from tillflow.schemas import FEEDS, SALES, WAREHOUSE

TABLES_AFTER_SET_UP = union(f"""SELECT '{feed.table}' AS table_name,
        (SELECT string_agg(column_name, ',') FROM (DESCRIBE {STORED_TABLES[feed]})) || ',event_month'
            AS column_names,
        'event_month' AS partition_column, 0::BIGINT AS rows_when_created,
        count(*) AS rows_after_rerun
    FROM {STORED_TABLES[feed]}""" for feed in FEEDS)

# The JSON round trip is lossless, so outbox rows are cast directly.
_SALES = """
    SELECT *, NULL AS message_id, least(0, product_id, quantity, store_id, cashier_id) = 0
        AS well_formed
    FROM outbox_events WHERE event_type = 'sale'"""
_MOVEMENTS = """
    SELECT *, NULL AS message_id, least(0, product_id) = 0
        AND try_cast(quantity AS INT) IS NOT DISTINCT FROM quantity AS well_formed
    FROM outbox_events WHERE event_type = 'stock_movement'"""

OUTBOX_PANELS = f"""
    WITH stored_sales AS (SELECT *, 0 AS processing_time FROM ({loaded(SALES, _SALES)})),
        stock_movements AS ({loaded(WAREHOUSE, _MOVEMENTS)})
    {PANELS}"""
