"""Jobs that run a full deployment against an extract."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans.deployment import Deployment
from tillflow.plans.settings import Settings
from tillflow.schemas import BIGINT, TEXT, struct
from tillflow.session import create_literal_df
from tillflow.sinks.catalog import temporary_namespace
from tillflow.sources.extract import EXTRACTED_AT, Extract
from tillflow.workspace import make_unique_path

_TABLE_REPORT_SCHEMA = struct(
    table_name=TEXT,
    column_names=TEXT,
    partition_column=TEXT,
    rows_when_created=BIGINT,
    rows_after_rerun=BIGINT,
)


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create and populate the tables, rerun setup, and report catalog metadata and row counts."""
    with temporary_namespace(spark) as namespace:
        settings = Settings(
            make_unique_path(spark, "deployment"), namespace=namespace.name
        )
        deployment = Deployment(spark, settings)
        initial_counts = {
            name: namespace.read(name).count() for name in deployment.set_up()
        }
        Extract(spark, folder).restore(deployment.store)

        report_rows = []
        for name in deployment.set_up():
            table_df = namespace.read(name)
            column_info = ",".join(table_df.columns), ",".join(
                namespace.partition_columns(name)
            )
            report_rows.append(
                (name, *column_info, initial_counts[name], table_df.count())
            )
    return create_literal_df(spark, _TABLE_REPORT_SCHEMA, report_rows)


def events_to_dashboard(
    spark: SparkSession,
    folder: str,
    as_of: datetime = EXTRACTED_AT,
    output: str | None = None,
) -> DataFrame:
    """Set up the tables, publish the outbox, load both topics and return the three panels."""
    with temporary_namespace(spark) as namespace:
        outbox = Extract(spark, folder).outbox_path()
        settings = Settings(
            output or make_unique_path(spark, "deployment"), outbox, namespace.name
        )
        return Deployment(spark, settings).run_once(as_of)
