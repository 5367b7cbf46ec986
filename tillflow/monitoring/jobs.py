"""Monitoring jobs over an extract."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillflow.monitoring.profiles import profile_payload_fields, profile_columns
from tillflow.monitoring.timeliness import (
    compute_daily_delays,
    find_restated_hours,
    find_sales_gaps,
)
from tillflow.monitoring.traffic import (
    compute_daily_outcomes,
    compute_hourly_traffic,
    reconcile,
    compute_shard_lag,
)
from tillflow.operators.frames import union_labelled
from tillflow.schemas import FEEDS
from tillflow.sources.extract import PAUSED_AT, EXTRACTED_AT, Extract
from tillflow.workspace import make_unique_path


def consumer_lag(
    spark: SparkSession, folder: str, paused_at: datetime = PAUSED_AT
) -> DataFrame:
    """Report the consumer position and backlog for each shard of the paused feeds."""
    return compute_shard_lag(_union_feed_messages(Extract(spark, folder)), paused_at)


def feed_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Report hourly message volume, its breakdown by topic and the peak rate."""
    return compute_hourly_traffic(_union_feed_messages(Extract(spark, folder)))


def load_outcomes_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Report the daily share of messages accepted, dropped or quarantined, with the reasons."""
    extract = Extract(spark, folder)
    outcomes = {
        feed.name: compute_daily_outcomes(extract.messages(feed), feed)
        for feed in FEEDS
    }
    return union_labelled("feed", outcomes)


def reconcile_feeds(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Reconcile each topic with its table by event id, and write the ids missing from the table."""
    extract = Extract(spark, folder)
    return reconcile(
        {feed: extract.messages(feed) for feed in FEEDS},
        {feed: extract.stored(feed) for feed in FEEDS},
        output or make_unique_path(spark, "unstored-events"),
    )


def load_delay_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Check event-to-table latency against the SLA, per table and load date."""
    extract = Extract(spark, folder)
    delays = {feed.table: compute_daily_delays(extract.stored(feed)) for feed in FEEDS}
    return union_labelled("table_name", delays)


def hourly_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Report how late events and duplicates changed the revenue of closed hourly windows."""
    return find_restated_hours(Extract(spark, folder).sales())


def store_silences(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACTED_AT
) -> DataFrame:
    """Find gaps longer than a day in which a store reported no sales."""
    return find_sales_gaps(Extract(spark, folder).sales(), as_of)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls, blanks, negative numbers and distinct values in every stored column."""
    extract = Extract(spark, folder)
    profiles = {feed.table: profile_columns(extract.stored(feed)) for feed in FEEDS}
    return union_labelled("table_name", profiles)


def payload_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Detect schema drift by listing the fields producers send, their types and first arrival."""
    extract = Extract(spark, folder)
    fields = {
        feed.name: profile_payload_fields(extract.messages(feed), feed)
        for feed in FEEDS
    }
    return union_labelled("feed", fields)


def _union_feed_messages(extract: Extract) -> DataFrame:
    return union_labelled("feed", {feed.name: extract.messages(feed) for feed in FEEDS})
