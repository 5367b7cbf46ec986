"""Feed jobs that run on an extract.

Jobs write to ``output``, which defaults to a new directory in the shared workspace. Rerunning a
load with the same ``output`` resumes from its checkpoint.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    get_json_object,
    greatest,
    lit,
    zeroifnull,
)

from tillflow.feeds.added_fields import AddedFields
from tillflow.feeds.decode import decode
from tillflow.feeds.halting import ALL, HaltingLoader
from tillflow.feeds.load import FeedLoader
from tillflow.feeds.publish import OutboxPublisher, publish, count_events_by_topic
from tillflow.feeds.replay import replay
from tillflow.feeds.rules import DEFAULT_RULES, LoadRules
from tillflow.feeds.strict import consume_strictly
from tillflow.functions.clock import timestamp_literal, to_utc_month
from tillflow.functions.event_time import best_effort_time, plain_time
from tillflow.functions.free_form_time import free_form_time
from tillflow.functions.measures import sum_units
from tillflow.functions.money import cut_money, round_money
from tillflow.maintenance.months import compare_months
from tillflow.maintenance.upkeep import backfill_fields
from tillflow.operators.frames import filter_not_null, union_all, union_labelled
from tillflow.schemas import DOUBLE, FEEDS, SALES, WAREHOUSE, Feed
from tillflow.session import run_concurrently
from tillflow.sinks.tables import Store, get_job_store
from tillflow.sources.extract import PAUSED_AT, EXTRACTED_AT, Extract
from tillflow.sources.topics import ArchivedTopic, JsonLinesTopic
from tillflow.streaming.control import drain_all
from tillflow.workspace import make_unique_path

# Additional payload fields sent by newer tills.
TILL_FIELDS = AddedFields(
    2, {"app_version": "app_version", "device_model": "device.model"}
)


def publish_events(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the outbox to one topic per feed and return the messages in those topics."""
    extract = Extract(spark, folder)
    root = output or make_unique_path(spark, "topics")
    topics = {feed: JsonLinesTopic(f"{root}/{feed.name}") for feed in FEEDS}
    if output:
        OutboxPublisher(
            spark, extract.outbox_path(), topics, f"{root}/progress"
        ).drain()
    else:
        # The topic paths are unique to this run, so no checkpoint is needed.
        publish(extract.outbox(), topics)
    published_df = union_labelled(
        "topic", {feed.name: topics[feed].read(spark) for feed in FEEDS}
    )
    event_id = get_json_object("payload", "$.event_id").alias("event_id")
    return published_df.select(event_id, "topic", "payload")


def route_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Count outbox events by type and topic to identify unroutable events."""
    return count_events_by_topic(Extract(spark, folder).outbox())


def decode_sales_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode well-formed sales messages into their declared fields, before any conversion."""
    return decode(Extract(spark, folder).messages(SALES), SALES)


def decode_warehouse_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode well-formed warehouse messages into their declared fields, before any conversion."""
    return decode(Extract(spark, folder).messages(WAREHOUSE), WAREHOUSE)


def event_time_best_effort(spark: SparkSession, folder: str) -> DataFrame:
    """Parse outbox event times with the loaders' default parser; unparseable values become null."""
    parsed_time = best_effort_time(col("event_time")).alias("event_time")
    events_df = Extract(spark, folder).outbox().select("event_id", parsed_time)
    return events_df.withColumn("event_month", to_utc_month("event_time"))


def event_time_free_form(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACTED_AT
) -> DataFrame:
    """Parse free-form outbox event times and return them alongside the raw strings."""
    raw_time = col("event_time")
    parsed_time = free_form_time(raw_time, timestamp_literal(as_of)).alias("event_time")
    events_df = (
        Extract(spark, folder)
        .outbox()
        .select("event_id", raw_time.alias("written_as"), parsed_time)
    )
    return events_df.withColumn("event_month", to_utc_month("event_time"))


def money_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sale's truncated (as stored) and rounded amounts, with an overflow flag."""
    amounts = {name: col(name) for name in SALES.fields_of(DOUBLE)}
    overflow_flags = (
        amount.isNotNull() & cut_money(amount).isNull() for amount in amounts.values()
    )
    sales_df = (
        Extract(spark, folder).outbox().filter(col("event_type") == SALES.event_type)
    )
    return sales_df.select(
        "event_id",
        *(cut_money(amount).alias(name) for name, amount in amounts.items()),
        *(
            round_money(amount).alias(f"{name}_rounded")
            for name, amount in amounts.items()
        ),
        greatest(*overflow_flags).alias("overflow"),
    )


def ingest_sales(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream the sales topic into a month-partitioned table and return the stored rows."""
    store = _load_topics(spark, folder, output, [SALES])
    return store.tables[SALES].read().drop("processing_time")


def ingest_movements(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream the warehouse topic into a month-partitioned table and return the stored rows."""
    store = _load_topics(spark, folder, output, [WAREHOUSE])
    return store.tables[WAREHOUSE].read().drop("processing_time")


def ingest_sales_zero_defaults(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load sales, defaulting missing fields to 0 or ""; return the rows with ``message_id``."""
    store = get_job_store(spark, output, traced_by=["message_id"])
    topic = Extract(spark, folder).topic(SALES)
    FeedLoader(SALES, topic, store, LoadRules(zero_defaults=True)).drain()
    return store.tables[SALES].read().select("message_id", *SALES.fields)


def ingest_strict(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Consume each shard up to its first malformed message and return the shard state."""
    extract, output = Extract(spark, folder), output or make_unique_path(
        spark, "strict"
    )

    def consume_feed(feed: Feed) -> tuple[str, DataFrame]:
        return feed.name, consume_strictly(
            extract.messages(feed), feed, f"{output}/{feed.name}"
        )

    return union_labelled("feed", dict(run_concurrently(spark, consume_feed, FEEDS)))


def release_halted_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return shard metrics for three halting loads, releasing no halts, the first, then all."""
    extract = Extract(spark, folder)
    store = Store(spark, make_unique_path(spark, "store"), traced_by=["shard_id"])

    def run_load(
        feed: Feed, run_no: int, released: Sequence[Sequence[int]] | str
    ) -> DataFrame:
        rules = LoadRules(on_malformed="halt", released={feed.name: released})
        loader = HaltingLoader(feed, extract.topic(feed), store, rules)
        loader.drain()
        row_counts_df = store.tables[feed].read().groupBy("shard_id").count()
        return (
            loader.shards()
            .join(row_counts_df, "shard_id", "left")
            .withColumns({"run_no": lit(run_no), "stored_rows": zeroifnull("count")})
        )

    def run_release_scenario(feed: Feed) -> tuple[str, DataFrame]:
        first_run_df = run_load(feed, 1, [])
        halts_df = filter_not_null(first_run_df, "halted_at").select(
            "shard_id", "halted_at"
        )
        second_run_df = run_load(feed, 2, halts_df.orderBy("halted_at").take(1))
        return feed.name, union_all(
            [first_run_df, second_run_df, run_load(feed, 3, ALL)]
        )

    metrics_df = union_labelled(
        "feed", dict(run_concurrently(spark, run_release_scenario, FEEDS))
    )
    count_columns = "consumed", "released", "waiting", "stored_rows"
    return metrics_df.select("feed", "shard_id", "run_no", "halted_at", *count_columns)


def extend_sales_schema(
    spark: SparkSession, folder: str, cut: datetime = PAUSED_AT
) -> DataFrame:
    """Load sales up to a cutoff, resume with the extended schema, and backfill earlier rows."""
    messages_df = Extract(spark, folder).messages(SALES)
    path = make_unique_path(spark, "store")
    topic = ArchivedTopic(f"{path}/topics/sales")
    before_cutoff = col("arrived_at") < timestamp_literal(cut)
    for arrival_filter, added_fields in [
        (before_cutoff, AddedFields()),
        (~before_cutoff, TILL_FIELDS),
    ]:
        messages_df.filter(arrival_filter).write.mode("append").parquet(topic.path)
        store = Store(spark, path, traced_by=["message_id"], added=added_fields.schema)
        FeedLoader(SALES, topic, store, LoadRules(added=added_fields)).drain()
    backfill_fields(store.tables[SALES], topic.read(spark), TILL_FIELDS)

    base_columns = (
        "message_id",
        "event_id",
        "event_time",
        "product_id",
        "quantity",
        "price",
        "total",
    )
    return store.tables[SALES].read().select(*base_columns, *TILL_FIELDS.schema.names)


def quarantine_messages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load both topics and return the quarantined messages with their rejection reasons."""
    quarantine = _load_topics(spark, folder, output).quarantine
    return quarantine.read().select("feed", "message_id", "reason", "payload")


def replay_quarantine(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load with only the plain timestamp format, then replay the quarantine with default rules."""
    store = _load_topics(spark, folder, output, rules=LoadRules(read_time=plain_time))
    replay_results = run_concurrently(
        spark, lambda feed: (feed.name, replay(store, feed)), FEEDS
    )
    return union_labelled("feed", dict(replay_results))


def backfill_paused_feeds(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Drain both topics into the existing tables and report the rows added per month."""
    extract = Extract(spark, folder)
    store = get_job_store(spark, output)
    extract.restore(store)
    before_dfs = {feed: store.tables[feed].read() for feed in FEEDS}
    drain_all(FeedLoader(feed, extract.topic(feed), store) for feed in FEEDS)

    monthly_stats = {
        feed.table: compare_months(before_dfs[feed], store.tables[feed].read())
        for feed in FEEDS
    }
    rows_added = (col("rows_after") - col("rows_before")).alias("rows_added")
    return union_labelled("table_name", monthly_stats).select(
        "table_name",
        "event_month",
        "rows_before",
        rows_added,
        "rows_after",
        "quantity_after",
    )


def pause_and_resume_feeds(
    spark: SparkSession, folder: str, paused_at: datetime = PAUSED_AT
) -> DataFrame:
    """Return metrics for three loads: up to the pause, for the backlog, and with no new data."""
    extract = Extract(spark, folder)
    store = Store(spark, make_unique_path(spark, "store"))
    before_pause = col("arrived_at") < timestamp_literal(paused_at)

    def run_pause_scenario(feed: Feed) -> tuple[str, DataFrame]:
        topic = ArchivedTopic(f"{store.path}/topics/{feed.name}")
        table = store.tables[feed]
        run_metrics = []
        for run_no, arrival_filter in enumerate(
            [before_pause, ~before_pause, None], start=1
        ):
            if arrival_filter is not None:
                extract.messages(feed).filter(arrival_filter).write.mode(
                    "append"
                ).parquet(topic.path)
            before_df = table.read()
            FeedLoader(feed, topic, store).drain()
            run_metrics.append(
                _compute_table_growth(before_df, table.read()).select(
                    lit(run_no).alias("run_no"), "*"
                )
            )
        return feed.name, union_all(run_metrics)

    return union_labelled(
        "feed", dict(run_concurrently(spark, run_pause_scenario, FEEDS))
    )


def _load_topics(
    spark: SparkSession,
    folder: str,
    output: str | None,
    feeds: Sequence[Feed] = FEEDS,
    rules: LoadRules = DEFAULT_RULES,
) -> Store:
    """Drain the topics of an extract into a store."""
    extract = Extract(spark, folder)
    store = get_job_store(spark, output)
    drain_all(FeedLoader(feed, extract.topic(feed), store, rules) for feed in feeds)
    return store


def _compute_table_growth(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    sign = col("sign")
    negative_df = before_df.select(lit(-1).alias("sign"))
    positive_df = after_df.withColumn("sign", lit(1))
    return union_all([negative_df, positive_df]).agg(
        sum_units(sign).alias("rows_added"),
        count_if(sign == 1).alias("total_rows"),
        sum_units("quantity").alias("total_quantity"),
    )
