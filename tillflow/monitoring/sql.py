"""Independent DuckDB SQL reference queries for the monitoring jobs."""

from pyspark.sql.types import NumericType

from tillflow.feeds.sql import (
    AS_OF,
    HOUR,
    PAUSE_TIME,
    STORED_TABLES,
    classified,
    json_objects_sql,
    union,
)
from tillflow.maintenance.sql import DELIVERY_ROW_NUMBER
from tillflow.schemas import FEEDS, TEXT

_MESSAGES = union(
    f"SELECT '{feed.name}' AS feed, * FROM {feed.name}_messages" for feed in FEEDS
)

SHARD_LAG = f"""
    SELECT feed, shard_id, last_consumed_id,
        count(*) FILTER (NOT waits) AS consumed, count(*) FILTER (waits) AS waiting,
        coalesce(sum(strlen(payload)) FILTER (waits), 0)::BIGINT AS waiting_bytes,
        min(arrived_at) FILTER (waits) AS oldest_waiting
    FROM (
        SELECT *, max(message_id) FILTER (arrived_at < {PAUSE_TIME}) OVER (PARTITION BY feed, shard_id)
            AS last_consumed_id, coalesce(message_id > last_consumed_id, true) AS waits
        FROM ({_MESSAGES}))
    GROUP BY feed, shard_id, last_consumed_id"""

HOURLY_TRAFFIC = f"""
    SELECT {HOUR} AS hour,
        count(*) FILTER (feed = 'sales') AS sales_count,
        count(*) FILTER (feed = 'warehouse') AS warehouse_count,
        sales_count / count(*) AS sales_share,
        coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
        max(in_second) AS peak_per_second
    FROM (
        SELECT *, arrived_at AS event_time,
            count(*) OVER (PARTITION BY date_trunc('second', arrived_at)) AS in_second
        FROM ({_MESSAGES}))
    GROUP BY hour"""

DAILY_OUTCOMES = union(
    f"""SELECT '{feed.name}' AS feed, timezone('UTC', arrived_at)::DATE AS arrival_date, outcome,
        count(*) AS messages, min(message_id) AS first_message_id,
        count(*) / sum(count(*)) OVER (PARTITION BY arrival_date) AS share
    FROM ({classified(feed)}) GROUP BY arrival_date, outcome"""
    for feed in FEEDS
)

EVENTS_SENT_AND_STORED = union(
    f"""SELECT '{feed.name}' AS feed, coalesce(sent.times, 0) AS times_sent,
        coalesce(kept.times, 0) AS times_stored, count(*) AS events
    FROM (
        SELECT object ->> '$.event_id' AS event_id, count(*) AS times FROM ({json_objects_sql(feed)})
        WHERE json_type(object, '$.event_id') = 'VARCHAR' GROUP BY ALL) sent
    FULL JOIN (SELECT event_id, count(*) AS times FROM {STORED_TABLES[feed]} GROUP BY ALL) kept
        USING (event_id)
    GROUP BY ALL""" for feed in FEEDS
)

DAILY_LOAD_DELAYS = union(
    f"""SELECT '{feed.table}' AS table_name, load_date, count(*) AS row_count,
        count(*) FILTER (delay BETWEEN 0 AND 2) AS on_time, count(*) FILTER (delay < 0) AS ahead,
        list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50,
        list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95,
        list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99,
        max(delay) AS max_delay
    FROM (
        SELECT timezone('UTC', processing_time)::DATE AS load_date,
            (floor(epoch(processing_time)) - floor(epoch(event_time)))::BIGINT AS delay
        FROM {STORED_TABLES[feed]})
    GROUP BY load_date""" for feed in FEEDS
)

RESTATED_HOURS = f"""
    SELECT hour, count(*) FILTER (kind = 'late') AS late_events,
        count(*) FILTER (kind = 'repeat') AS repeat_rows,
        coalesce(sum(total) FILTER (kind = 'timely'), 0) AS timely_revenue,
        coalesce(sum(total) FILTER (kind = 'late'), 0) AS late_revenue,
        coalesce(sum(total) FILTER (kind = 'repeat'), 0) AS repeat_revenue
    FROM (
        SELECT {HOUR} AS hour, total, CASE WHEN {DELIVERY_ROW_NUMBER} > 1 THEN 'repeat'
            WHEN processing_time >= hour + INTERVAL 1 HOUR THEN 'late' ELSE 'timely' END AS kind
        FROM stored_sales)
    GROUP BY hour HAVING late_events + repeat_rows > 0"""

STORE_SALES_GAPS = f"""
    SELECT store_id, silent_from, coalesce(next_sale, {AS_OF}) AS silent_to,
        next_sale IS NULL AS ongoing
    FROM (
        SELECT store_id, event_time AS silent_from,
            lead(event_time) OVER (PARTITION BY store_id ORDER BY event_time) AS next_sale
        FROM stored_sales WHERE store_id IS NOT NULL AND event_time <= {AS_OF})
    WHERE silent_to > silent_from + INTERVAL 24 HOURS"""

COLUMN_PROFILE = union(
    f"""SELECT '{feed.table}' AS table_name, '{column.name}' AS column_name, count(*) AS row_count,
        count(*) - count(cell) AS null_count,
        count(*) FILTER ({column.dataType == TEXT} AND trim(cell::VARCHAR, ' ') = '')
            AS blank_count,
        count(*) FILTER ({isinstance(column.dataType, NumericType)} AND cell::VARCHAR LIKE '-%')
            AS negative_count,
        count(DISTINCT cell) AS distinct_count
    FROM (SELECT {column.name} AS cell FROM {STORED_TABLES[feed]})"""
    for feed in FEEDS
    for column in feed.row_schema
)

PAYLOAD_FIELDS = union(f"""SELECT '{feed.name}' AS feed, field_name,
        CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
        count(*) AS messages, field_name IN {tuple(feed.fields)} AS declared,
        min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
    FROM (
        SELECT arrived_at, unnest(json_keys(object)) AS field_name,
            unnest(json_type(object, '$.*')) AS kind
        FROM ({json_objects_sql(feed)}))
    GROUP BY ALL""" for feed in FEEDS)
