"""Independent DuckDB SQL reference queries for the feed jobs, run over the tables of an extract."""

from collections.abc import Iterable

from tillflow.schemas import BIGINT, DOUBLE, FEEDS, INT, SALES, TEXT, WAREHOUSE, Feed


def read_time(text: str) -> str:
    """Return SQL that parses ``text`` as a timestamp, or null if no supported format matches."""
    text = f"trim({text}, ' ')"
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    iso_pattern = (
        rf"\d{{4}}-\d\d-\d\d([ T]{time_pattern}(\.\d{{1,9}})?(Z|[+-]\d\d:\d\d)?)?"
    )
    offset = rf"""CASE WHEN regexp_matches({text}, '[+-]\d\d:\d\d$')
        THEN if({text}[-6] = '-', -1, 1) * ({text}[-5:-4]::INT * 60 + {text}[-2:]::INT)
        ELSE 0 END"""
    return rf"""timezone('UTC', CASE
        WHEN regexp_full_match({text}, '{iso_pattern}')
            THEN try_cast({text}[:19] AS TIMESTAMP) - to_minutes({offset})
        WHEN regexp_full_match({text}, '\d\d\.\d\d\.\d{{4}} {time_pattern}')
            THEN try_strptime({text}, '%d.%m.%Y %H:%M:%S')
        WHEN regexp_full_match({text}, '\d{{9,10}}') THEN make_timestamp({text}::BIGINT * 1000000)
        END)"""


def cut(amount: str) -> str:
    """Return SQL that truncates a double to two decimal places, or null if it does not fit."""
    return f"""CASE WHEN isfinite({amount} * 100) AND abs({amount} * 100) < 1e9
        THEN (trunc({amount} * 100)::BIGINT * 0.01)::DECIMAL(9, 2) END"""


def round_money_sql(amount: str) -> str:
    """Return SQL that rounds a double's decimal string to cents, or null if it does not fit."""
    return f"try_cast(round(try_cast({amount}::VARCHAR AS DECIMAL(38, 24)), 2) AS DECIMAL(9, 2))"


MONTH = "strftime(timezone('UTC', event_time), '%Y%m')::INT"
DAY = "timezone('UTC', event_time)::DATE"
HOUR = "timezone('UTC', date_trunc('hour', timezone('UTC', event_time)))"
AS_OF = "TIMESTAMPTZ '2025-03-01 14:30:00+00'"
PAUSE_TIME = "TIMESTAMPTZ '2025-02-22 00:00:00+00'"
STORED_TABLES = {SALES: "stored_sales", WAREHOUSE: "stock_movements"}


def union(queries: Iterable[str]) -> str:
    """Combine the queries with UNION ALL."""
    return " UNION ALL ".join(f"({query})" for query in queries)


def json_objects_sql(feed: Feed) -> str:
    """Select a feed's messages with ``object``: the payload if it is a JSON object, else null."""
    return f"""
        SELECT *, CASE WHEN json_valid(payload)
            THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS object
        FROM {feed.name}_messages"""


def decoded(feed: Feed) -> str:
    """Select a feed's messages with their declared fields and a ``well_formed`` flag."""
    select_exprs, checks = [], ["object IS NOT NULL"]
    for name, data_type in feed.fields.items():
        text = f"(object ->> '$.{name}')"
        json_type = f"json_type(object, '$.{name}')"
        is_int = f"{json_type} IN ('BIGINT', 'UBIGINT')"
        value = {
            TEXT: text,
            INT: f"CASE WHEN {is_int} THEN try_cast({text} AS INT) END",
            BIGINT: f"CASE WHEN {is_int} AND {text}[1] <> '-' THEN try_cast({text} AS BIGINT) END",
            DOUBLE: f"""CASE WHEN {is_int} OR {json_type} = 'DOUBLE'
                OR {text} IN ('NaN', 'Infinity', '-Infinity') THEN {text}::DOUBLE END""",
        }[data_type]
        select_exprs.append(f"{value} AS {name}")
        checks.append(f"(coalesce({json_type}, 'NULL') = 'NULL' OR {name} IS NOT NULL)")
    return f"""
        SELECT *, {" AND ".join(checks)} AS well_formed
        FROM (SELECT *, {", ".join(select_exprs)} FROM ({json_objects_sql(feed)}))"""


def classified(
    feed: Feed, messages_sql: str | None = None, time: str | None = None
) -> str:
    """Select decoded messages with typed fields and their validation ``outcome``."""
    time = time or read_time("event_time")
    money_fields = feed.fields_of(DOUBLE)
    typed_exprs = [
        f"{time} AS event_time",
        *(f"{cut(name)} AS {name}" for name in money_fields),
    ]
    overflow_checks = [
        f"({name} IS NOT NULL AND {cut(name)} IS NULL)" for name in money_fields
    ]
    null_checks = [f"{name} IS NULL" for name in feed.required]
    return f"""
        SELECT * REPLACE ({", ".join(typed_exprs)}), CASE
            WHEN NOT well_formed THEN 'malformed'
            WHEN {" OR ".join(null_checks) or "false"} THEN 'dropped'
            WHEN {time} IS NULL THEN 'event_time'
            WHEN {" OR ".join(overflow_checks) or "false"} THEN 'money_overflow'
            ELSE 'accepted' END AS outcome
        FROM ({messages_sql or decoded(feed)})"""


def loaded(feed: Feed, messages_sql: str | None = None) -> str:
    """Select the ``message_id`` and typed fields of the accepted messages."""
    return f"""
        SELECT message_id, {", ".join(feed.fields)}
        FROM ({classified(feed, messages_sql)}) WHERE outcome = 'accepted'"""


EVENTS_BY_TOPIC = """
    SELECT event_type,
        CASE event_type WHEN 'sale' THEN 'sales' WHEN 'stock_movement' THEN 'warehouse' END
            AS topic,
        count(*) AS events
    FROM outbox_events GROUP BY event_type"""

WELL_FORMED_SALES = f"""
    SELECT message_id, {", ".join(SALES.fields)} FROM ({decoded(SALES)}) WHERE well_formed"""

WELL_FORMED_MOVEMENTS = f"""
    SELECT message_id, {", ".join(WAREHOUSE.fields)}
    FROM ({decoded(WAREHOUSE)}) WHERE well_formed"""

LOADED_SALES = (
    f"SELECT * EXCLUDE (message_id), {MONTH} AS event_month FROM ({loaded(SALES)})"
)

LOADED_MOVEMENTS = f"""
    SELECT * EXCLUDE (message_id), {MONTH} AS event_month FROM ({loaded(WAREHOUSE)})"""

_ZERO_DEFAULTS = ", ".join(
    f"coalesce({name}, {repr('') if data_type == TEXT else 0}) AS {name}"
    for name, data_type in SALES.fields.items()
)

SALES_WITH_ZERO_DEFAULTS = loaded(
    SALES, f"SELECT * REPLACE ({_ZERO_DEFAULTS}) FROM ({decoded(SALES)})"
)

OUTBOX_TIMES = f"""
    SELECT *, {MONTH} AS event_month
    FROM (SELECT event_id, {read_time("event_time")} AS event_time FROM outbox_events)"""

CUT_AND_ROUNDED_MONEY = f"""
    SELECT event_id,
        {cut("e.price")} AS price, {cut("e.discount")} AS discount, {cut("e.total")} AS total,
        {round_money_sql("e.price")} AS price_rounded,
        {round_money_sql("e.discount")} AS discount_rounded,
        {round_money_sql("e.total")} AS total_rounded,
        (e.price IS NOT NULL AND {cut("e.price")} IS NULL)
            OR (e.discount IS NOT NULL AND {cut("e.discount")} IS NULL)
            OR (e.total IS NOT NULL AND {cut("e.total")} IS NULL) AS overflow
    FROM outbox_events e WHERE event_type = 'sale'"""

QUARANTINED_MESSAGES = union(
    f"""SELECT '{feed.name}' AS feed, message_id, outcome AS reason, payload
    FROM ({classified(feed)}) WHERE outcome NOT IN ('accepted', 'dropped')"""
    for feed in FEEDS
)

HALTED_SHARDS = union(f"""SELECT '{feed.name}' AS feed, shard_id, halted_at,
        count(*) FILTER (halted_at IS NULL OR message_id < halted_at) AS consumed,
        count(*) FILTER (message_id >= halted_at) AS waiting,
        count(*) FILTER (NOT well_formed) AS malformed
    FROM (
        SELECT *, min(message_id) FILTER (NOT well_formed) OVER (PARTITION BY shard_id) AS halted_at
        FROM ({decoded(feed)}))
    GROUP BY shard_id, halted_at""" for feed in FEEDS)

SHARDS_AFTER_EACH_RELEASE = union(
    f"""SELECT '{feed.name}' AS feed, shard_id, run_no, halted_at,
        count(*) FILTER (taken) AS consumed,
        count(*) FILTER (taken AND NOT well_formed) AS released,
        count(*) FILTER (NOT taken) AS waiting,
        count(*) FILTER (taken AND outcome = 'accepted') AS stored_rows
    FROM (
        SELECT *, min(message_id) FILTER (blocks) OVER (PARTITION BY shard_id, run_no) AS halted_at,
            halted_at IS NULL OR message_id < halted_at AS taken
        FROM (
            SELECT *, NOT well_formed AND (run_no = 1 OR run_no = 2
                AND message_id > min(message_id) FILTER (NOT well_formed) OVER ()) AS blocks
            FROM (SELECT *, unnest([1, 2, 3]) AS run_no FROM ({classified(feed)}))))
    GROUP BY shard_id, run_no, halted_at""" for feed in FEEDS
)

SALES_WITH_TILL_FIELDS = f"""
    SELECT message_id, event_id, event_time, product_id, quantity, price, total,
        if(arrived_at < {PAUSE_TIME}, 1, 2) AS schema_version,
        CASE WHEN json_type(object, '$.app_version') = 'VARCHAR'
            THEN object ->> '$.app_version' END AS app_version,
        CASE WHEN json_type(object, '$.device.model') = 'VARCHAR'
            THEN object ->> '$.device.model' END AS device_model
    FROM ({classified(SALES)}) WHERE outcome = 'accepted'"""

_PLAIN_TIME = rf"""CASE WHEN regexp_full_match(event_time, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
    THEN {read_time("event_time")} END"""

REPLAYED_MESSAGES = union(
    f"""SELECT '{feed.name}' AS feed, message_id, narrow.outcome AS first_reason,
        if(wide.outcome = 'accepted', 'loaded', wide.outcome) AS outcome,
        if(wide.outcome = 'accepted', wide.event_time, NULL) AS event_time
    FROM ({classified(feed, time=_PLAIN_TIME)}) narrow
    JOIN ({classified(feed)}) wide USING (message_id)
    WHERE narrow.outcome NOT IN ('accepted', 'dropped')""" for feed in FEEDS
)

BACKFILLED_MONTHS = union(
    f"""SELECT '{feed.table}' AS table_name, {MONTH} AS event_month,
        count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
        count(*) AS rows_after, coalesce(sum(quantity), 0)::BIGINT AS quantity_after
    FROM (
        SELECT event_time, quantity, false AS added FROM {STORED_TABLES[feed]}
        UNION ALL SELECT event_time, quantity, true FROM ({loaded(feed)}))
    GROUP BY event_month""" for feed in FEEDS
)

ROWS_AFTER_EACH_RUN = union(f"""SELECT '{feed.name}' AS feed, run_no,
        count(*) FILTER (loaded_in = run_no) AS rows_added, count(loaded_in) AS total_rows,
        coalesce(sum(quantity), 0)::BIGINT AS total_quantity
    FROM (VALUES (1), (2), (3)) runs(run_no)
    LEFT JOIN (
        SELECT if(arrived_at < {PAUSE_TIME}, 1, 2) AS loaded_in, quantity
        FROM ({classified(feed)}) WHERE outcome = 'accepted') ON loaded_in <= run_no
    GROUP BY run_no""" for feed in FEEDS)
