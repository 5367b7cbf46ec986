"""Independent reference implementations of the stock reports in DuckDB SQL."""

from tillflow.dashboard.sql import STOCK_FLOW_AGGREGATES, TOTAL_QUANTITY
from tillflow.feeds.sql import AS_OF, DAY, MONTH, round_money_sql
from tillflow.maintenance.sql import DELIVERY_ROW_NUMBER

_CHANGE = """CASE WHEN movement_type = 'supply' THEN quantity::BIGINT
    WHEN movement_type IN ('relocation', 'write_off') THEN -quantity::BIGINT END"""
_EVENTS = f"SELECT *, {_CHANGE} AS change FROM stock_movements QUALIFY {DELIVERY_ROW_NUMBER} = 1"
HAS_POSITION_KEYS = "warehouse IS NOT NULL AND product_id IS NOT NULL"

MOST_MOVED_BY_DAY = f"""
    SELECT warehouse, report_date, row_number() OVER (
            PARTITION BY warehouse, report_date ORDER BY incoming + outgoing DESC, product_id
        )::INT AS rank, product_id, incoming, outgoing
    FROM (
        SELECT warehouse, report_date, product_id, {STOCK_FLOW_AGGREGATES}
        FROM (SELECT *, {DAY} + unnest(range(7))::INT AS report_date FROM stock_movements)
        WHERE {HAS_POSITION_KEYS} GROUP BY ALL)
    QUALIFY rank <= 5"""

DAILY_BALANCES = f"""
    SELECT *, sum(incoming - outgoing) OVER (
        PARTITION BY warehouse, product_id ORDER BY event_date)::BIGINT AS closing_balance
    FROM (
        SELECT warehouse, product_id, {DAY} AS event_date, {STOCK_FLOW_AGGREGATES}
        FROM ({_EVENTS}) WHERE {HAS_POSITION_KEYS} GROUP BY ALL)"""

STOCK_COVER = f"""
    WITH stocked AS (
        SELECT product_id, sum({_CHANGE}) AS units
        FROM stock_movements WHERE event_time <= {AS_OF} GROUP BY product_id),
    sold AS (
        SELECT product_id,
            sum(quantity) FILTER (event_time >= {AS_OF} - INTERVAL 168 HOURS) AS units
        FROM stored_sales WHERE event_time <= {AS_OF} GROUP BY product_id)
    SELECT product_id, coalesce(stocked.units, 0)::BIGINT AS balance,
        coalesce(sold.units, 0)::BIGINT AS sold_7d,
        CASE WHEN balance > 0 AND sold_7d > 0 THEN 7 * balance / sold_7d END AS cover_days,
        CASE WHEN balance <= 0 THEN 'out' WHEN sold_7d <= 0 THEN 'idle'
            WHEN balance < sold_7d THEN 'low' ELSE 'ok' END AS state
    FROM stocked FULL JOIN sold USING (product_id) WHERE product_id IS NOT NULL"""

REORDERS = f"""
    WITH daily AS (
        SELECT product_id, age, coalesce(sum(quantity), 0) AS sold
        FROM (SELECT DISTINCT product_id, unnest(range(28)) AS age FROM stored_sales)
        LEFT JOIN (
            SELECT *, floor((epoch({AS_OF}) - epoch(event_time)) / 86400) AS age FROM stored_sales
        ) USING (product_id, age)
        GROUP BY ALL),
    demand AS (
        SELECT product_id, avg(sold) AS daily_demand,
            ceil(daily_demand * 7 + stddev_pop(sold) * 1.65 * sqrt(7))::BIGINT AS reorder_point
        FROM daily GROUP BY product_id),
    stocked AS (
        SELECT product_id, sum({_CHANGE}) AS units
        FROM stock_movements WHERE event_time <= {AS_OF} GROUP BY product_id)
    SELECT product_id, coalesce(units, 0)::BIGINT AS balance, daily_demand, reorder_point,
        reorder_point - greatest(balance, 0) AS order_units
    FROM demand LEFT JOIN stocked USING (product_id) WHERE daily_demand > 0 AND order_units > 0"""

MONTHLY_LOSSES = f"""
    SELECT warehouse, event_month,
        coalesce(sum(quantity) FILTER (NOT lost), 0)::BIGINT AS supplied,
        coalesce(sum(quantity) FILTER (lost), 0)::BIGINT AS written_off,
        CASE WHEN supplied > 0 THEN written_off / supplied END AS write_off_rate,
        coalesce(sum(quantity::BIGINT * unit_cost) FILTER (lost), 0) AS loss,
        coalesce(sum(quantity) FILTER (lost AND unit_cost IS NULL), 0)::BIGINT AS uncosted_units
    FROM (
        SELECT warehouse, {MONTH} AS event_month, quantity, movement_type = 'write_off' AS lost,
            {round_money_sql("base_cost")} AS unit_cost
        FROM stock_movements LEFT JOIN product_catalog USING (product_id)
        WHERE movement_type IN ('supply', 'write_off'))
    GROUP BY warehouse, event_month"""

SUPPLIER_DELIVERY_STATS = f"""
    SELECT supplier, count(*) AS deliveries, {TOTAL_QUANTITY},
        count(DISTINCT product_id) AS products, max(day) AS last_date,
        nullif(max(gap), 0)::INT AS longest_gap_days
    FROM (
        SELECT *, regexp_replace(lower(trim(source, ' ')), ' +', ' ', 'g') AS supplier,
            {DAY} AS day, day - lag(day) OVER (PARTITION BY supplier ORDER BY day) AS gap
        FROM ({_EVENTS}) WHERE movement_type = 'supply' AND supplier <> '')
    GROUP BY supplier"""

SALES_WITH_LATEST_SUPPLY = f"""
    SELECT sale.event_id, sale.product_id, sale.event_time, supply.event_id AS supply_event_id,
        supply.event_time AS supply_time, warehouse, source
    FROM (SELECT * FROM stored_sales QUALIFY {DELIVERY_ROW_NUMBER} = 1) sale
    ASOF LEFT JOIN (
        SELECT * FROM ({_EVENTS}) WHERE movement_type = 'supply'
        QUALIFY row_number() OVER (PARTITION BY product_id, event_time ORDER BY event_id DESC) = 1
    ) supply ON supply.product_id = sale.product_id AND sale.event_time >= supply.event_time"""

REMAINING_LOTS = f"""
    SELECT event_id, warehouse, product_id, change AS supplied,
        least(change, supplied_so_far + coalesce(outflow, 0))::BIGINT AS remaining,
        (DATE '2025-03-01' - {DAY})::INT AS age_days
    FROM (
        SELECT *, sum(change) FILTER (change < 0) OVER place AS outflow,
            sum(change) FILTER (change > 0) OVER (place ORDER BY event_time, event_id)
                AS supplied_so_far
        FROM ({_EVENTS}) WHERE {HAS_POSITION_KEYS} AND quantity > 0 AND event_time <= {AS_OF}
        WINDOW place AS (PARTITION BY warehouse, product_id))
    WHERE change > 0 AND remaining > 0"""

STOCKOUT_PERIODS = f"""
    WITH RECURSIVE steps AS MATERIALIZED (
        SELECT warehouse, product_id, event_time, change, row_number() OVER in_order AS step,
            lead(event_time) OVER in_order AS next_time
        FROM ({_EVENTS}) WHERE {HAS_POSITION_KEYS} AND change IS NOT NULL
        WINDOW in_order AS (PARTITION BY warehouse, product_id ORDER BY event_time, event_id)),
    replayed AS (
        SELECT *, change AS unfloored, (change <= 0)::INT AS spell_no FROM steps WHERE step = 1
        UNION ALL
        SELECT steps.*, greatest(done.unfloored, 0) + steps.change,
            spell_no + (done.unfloored > 0 AND done.unfloored + steps.change <= 0)::INT
        FROM replayed done JOIN steps ON steps.warehouse = done.warehouse
            AND steps.product_id = done.product_id AND steps.step = done.step + 1)
    SELECT warehouse, product_id, spell_no, min(event_time) AS started_at,
        last(next_time ORDER BY step) AS ended_at, -sum(unfloored)::BIGINT AS shortfall
    FROM replayed WHERE unfloored <= 0 GROUP BY ALL"""
