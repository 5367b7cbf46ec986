"""End-to-end tests driven through the settings file and the CLI."""

import json
import time
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from tests.faults import crash_in
from tests.rows import (
    append_parquet_file,
    message,
    movement_event,
    sale_event,
    collect_sorted,
    values,
)
from tillflow import cli
from tillflow.functions.money import cut_money
from tillflow.plans.deployment import Deployment
from tillflow.plans.live_tables import LIVE_TABLES
from tillflow.plans.settings import Settings
from tillflow.schemas import MESSAGE, OUTBOX, SALES, WAREHOUSE
from tillflow.sinks.catalog import temporary_namespace
from tillflow.stock.jobs import stock_cover

REPO_ROOT = Path(__file__).parents[1]


@pytest.fixture
def namespace(spark):
    with temporary_namespace(spark) as temp_namespace:
        yield temp_namespace.name


@pytest.fixture
def run(spark, namespace, capsys, monkeypatch):
    """Provide a function that runs a CLI command on the test session and returns its stdout.

    The feed tables are dropped from the catalog before each command to simulate a new process.
    """
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        for feed in (SALES, WAREHOUSE):
            spark.sql(f"DROP TABLE IF EXISTS {namespace}.{feed.table}")
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_deployment_lifecycle_end_to_end(spark, run, namespace, tmp_path):
    settings_path = tmp_path / "deployment.toml"
    base_config = f"root = '{tmp_path}/root'\noutbox = '{tmp_path}/outbox'\nnamespace = '{namespace}'"
    settings_path.write_text(f"{base_config}\n[rules]\nread_time = 'plain'")

    def get_status():
        document = json.loads(run("show", settings_path, "status"))
        return (
            document["tables_exist"],
            document["sales_count"],
            document["stock_count"],
            document["status"],
        )

    assert get_status() == (False, 0, 0, "waiting_for_data")
    assert run("set-up", settings_path).split() == ["sales", "stock_movements"]
    assert get_status() == (True, 0, 0, "waiting_for_data")

    duplicate_event = sale_event()
    free_form_event = sale_event(event_time="1 March 2025 2pm")
    append_parquet_file(
        tmp_path / "outbox",
        OUTBOX,
        [duplicate_event, duplicate_event, free_form_event, movement_event()],
    )
    run("run-once", settings_path)
    run("load", settings_path, "--feed", "sales")
    assert get_status() == (True, 2, 1, "ready")

    settings_path.write_text(f"{base_config}\n[rules]\nread_time = 'free_form'")
    assert "loaded" in run("replay", settings_path, "sales")
    run("repair", settings_path, "sales", 202503)
    assert "202503" in run("compact", settings_path, "sales")
    [compacted_file] = tmp_path.glob("root/sales/event_month=*/*.parquet")
    assert spark.read.parquet(str(compacted_file)).count() == 2
    assert collect_sorted(stock_cover(spark, f"{tmp_path}/root")) == [
        (1, 10, 2, 35.0, "ok")
    ]
    assert json.loads(
        run("show", settings_path, "sales", "--as-of", "2025-03-01T14:30")
    ) == {
        "labels": ["12:00", "14:00"],
        "quantity": [1, 1],
        "revenue": [10.5, 10.5],
    }
    assert (
        run("archive", settings_path, "sales", "--as-of", "2027-01-01")
        == "202503: 2 rows\n"
    )
    assert get_status() == (True, 0, 1, "waiting_for_data")


def test_deployment_resumes_halted_shard_and_backfills_new_column(
    spark, run, namespace, tmp_path
):
    payloads = [sale_event(till="old"), "{cut off", sale_event(till="new")]
    messages = [message(payload, message_id=i) for i, payload in enumerate(payloads)]
    append_parquet_file(tmp_path / "topic", MESSAGE, messages)
    settings_path = tmp_path / "deployment.toml"
    settings_path.write_text(
        f"root = '{tmp_path}/root'\nnamespace = '{namespace}'\ntraced_by = ['message_id']\n"
        f"[topics.sales]\nformat = 'archive'\npath = '{tmp_path}/topic'\n"
        "[rules]\non_malformed = 'halt'\n"
    )
    run("load", settings_path, "--feed", "sales")
    assert "{cut off" in run("halts", settings_path, "sales")
    run("set-up", settings_path)

    extra_config = (
        "released.sales = [[0, 1]]\nadded = { version = 2, paths = { till = 'till' } }"
    )
    settings_path.write_text(settings_path.read_text() + extra_config)
    cli.main(["load", str(settings_path), "--feed", "sales"])
    assert values(spark.table(f"{namespace}.sales"), "till") == [None, "new"]
    run("backfill", settings_path, "sales")
    assert values(spark.read.parquet(f"{tmp_path}/root/sales"), "till") == [
        "new",
        "old",
    ]


def test_running_streams_propagate_new_events_to_dashboard(spark, namespace, tmp_path):
    (tmp_path / "outbox").mkdir()
    locations = f"{tmp_path}/root", f"{tmp_path}/outbox", namespace
    settings = Settings(*locations, interval="1 second", live_tables=["stock_balances"])
    deployment = Deployment(spark, settings)
    now = f"{datetime.now(UTC):%F %T}"
    events = [sale_event(event_time=now), movement_event(event_time=now)]

    deployment.start()
    try:
        deployment.renew()
        append_parquet_file(tmp_path / "outbox", OUTBOX, events)
        deadline = time.monotonic() + 120
        while deployment.refresh.read().count() < 3 and time.monotonic() < deadline:
            time.sleep(0.5)
        deployment.live_tables["stock_balances"].query.processAllAvailable()
        assert all(stream.is_running for stream in deployment.streams)
    finally:
        deployment.stop()
    assert values(deployment.refresh.read(), "panel") == ["recent", "sales", "stock"]
    assert values(deployment.live_tables["stock_balances"].read(), "balance") == [10]
    assert not any(stream.query.exception() for stream in deployment.streams)


def test_run_restarts_streams_and_stops_them_on_failure(spark, namespace, tmp_path):
    deployment = Deployment(spark, Settings(str(tmp_path), namespace=namespace))
    with crash_in(Deployment, "renew", after=1):
        deployment.run(renew_every=timedelta(seconds=1))
    assert not any(stream.is_running for stream in deployment.streams)
    assert all(
        list(Path(stream.progress).glob("caught-up/2*"))
        for stream in deployment.streams
    )


def test_run_once_updates_every_live_table(spark, namespace, tmp_path):
    append_parquet_file(tmp_path / "outbox", OUTBOX, [sale_event(), movement_event()])
    locations = f"{tmp_path}/root", f"{tmp_path}/outbox", namespace
    deployment = Deployment(spark, Settings(*locations, live_tables=list(LIVE_TABLES)))
    deployment.run_once()
    row_counts = {
        name: table.read().count() for name, table in deployment.live_tables.items()
    }
    assert row_counts == dict.fromkeys(LIVE_TABLES, 1) | {"weekly_flows": 7}


def test_set_up_succeeds_when_broker_is_unreachable(spark, namespace, tmp_path):
    example = Settings.from_toml(REPO_ROOT / "deployment.example.toml")
    assert [example.topics[feed].topic for feed in (SALES, WAREHOUSE)] == [
        "sales",
        "warehouse",
    ]
    assert example.rules.to_money is cut_money

    deployment = Deployment(
        spark, Settings(str(tmp_path), None, namespace, example.topics)
    )
    assert deployment.set_up() == ["sales", "stock_movements"]
    assert not any(stream.is_running for stream in deployment.streams)


@pytest.mark.parametrize(
    "mistake",
    [
        "[rules]\nto_money = 'floor'",
        "[topics.sales]\nformat = 'csv'",
        "[topics.returns]",
        "x = 1",
    ],
)
def test_invalid_settings_error_lists_valid_choices(tmp_path, mistake):
    (tmp_path / "deployment.toml").write_text(f"root = 'somewhere'\n{mistake}")
    with pytest.raises(ValueError, match="is not one of"):
        Settings.from_toml(tmp_path / "deployment.toml")


def test_readme_lists_every_job():
    readme = (REPO_ROOT / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.jobs() if f"| `{name}` |" not in readme] == []


def test_cli_runs_job_by_name_and_writes_result(spark, run, odd_extract, tmp_path):
    assert "five products" in run("jobs")
    run(
        "job",
        "stock_top5_7d",
        odd_extract,
        "--result",
        tmp_path / "top",
        "--as-of",
        "2025-01-01",
    )
    expected_df = cli.jobs()["stock_top5_7d"](
        spark, odd_extract, datetime(2025, 1, 1, tzinfo=UTC)
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/top")) == collect_sorted(
        expected_df
    )

    run("job", "stock_top5_7d", odd_extract, "--result", tmp_path / "this_week")
    assert spark.read.parquet(f"{tmp_path}/this_week").isEmpty()


@pytest.mark.parametrize(
    ("words", "complaint"),
    [
        (
            ["stock_top5_7d", "extract", "--output", "x"],
            "unrecognized arguments: --output",
        ),
        (["forecast_store_sales", "extract"], "required: --first-day, --last-day"),
        (["rewrite_one_month", "extract"], "required: --month"),
    ],
)
def test_job_rejects_unknown_arguments_and_missing_dates(capsys, words, complaint):
    with pytest.raises(SystemExit):
        cli.main(["job", *words])
    assert complaint in capsys.readouterr().err


def test_forecast_covers_days_after_input_range(run, odd_extract):
    date_args = "--first-day", "2024-11-01", "--last-day", "2024-12-31"
    assert "2025-01-01" in run("job", "forecast_store_sales", odd_extract, *date_args)


@pytest.mark.parametrize(
    "name", ["publish_events", "events_to_dashboard", "merge_sales_backlog"]
)
def test_job_rerun_is_idempotent(spark, name, odd_extract, tmp_path):
    def run_job():
        return collect_sorted(
            cli.jobs()[name](spark, odd_extract, output=str(tmp_path)).drop("origin")
        )

    assert run_job() == run_job()
