import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from unittest.mock import patch

import pytest

from tests.faults import crash_in, drop_last_commit, corrupt_files
from tests.rows import (
    NOW,
    append_parquet_file,
    create_df,
    movement,
    get_physical_plan,
    records,
    sale,
    collect_sorted,
    utc,
)
from tillflow.dashboard import jobs, panels, refresh
from tillflow.dashboard.service import Dashboard
from tillflow.functions.clock import DAY, HOUR, SECOND, WEEK
from tillflow.schemas import FEEDS, SALES, WAREHOUSE
from tillflow.sinks.catalog import Namespace, temporary_namespace
from tillflow.sinks.tables import Store
from tillflow.sources.extract import Extract


def test_sales_window_has_inclusive_start_and_no_upper_bound(spark):
    sales = [
        sale(NOW - DAY - SECOND, quantity=100),
        sale(NOW - DAY, quantity=1, total="1.10"),
        sale(NOW, quantity=None, total=None),
        sale(NOW + WEEK + HOUR, quantity=2, total="-3"),
    ]
    hourly_df = panels.hourly_sales(create_df(spark, SALES.row_schema, sales), NOW)
    assert records(panels.build_sales_series(hourly_df)) == [
        {
            "labels": ["14:00", "14:00", "15:00"],
            "quantity": [1, 0, 2],
            "revenue": [1.1, 0.0, -3.0],
        }
    ]


def test_as_of_defaults_to_current_time(spark):
    event_times = [datetime.now(UTC) - age for age in (HOUR, 2 * DAY, 2 * WEEK)]
    sales_df = create_df(spark, SALES.row_schema, map(sale, event_times))
    movements_df = create_df(spark, WAREHOUSE.row_schema, map(movement, event_times))
    assert collect_sorted(panels.hourly_sales(sales_df), "revenue") == [
        (Decimal("10.50"),)
    ]
    assert collect_sorted(panels.top_products(movements_df), "incoming") == [(20,)]


def test_top_products_breaks_ties_by_id_and_counts_unknown_movement_types_as_zero(
    spark,
):
    movements = [
        movement(product_id=None, quantity=999),
        movement(product_id=1, quantity=999, movement_type="Supply"),
        movement(product_id=9, quantity=6, movement_type="write_off"),
        movement(product_id=9, quantity=5, movement_type="relocation"),
        *(movement(product_id=product_id) for product_id in (7, 6, 5)),
        movement(product_id=2, quantity=None),
    ]
    ranked_df = panels.top_products(
        create_df(spark, WAREHOUSE.row_schema, movements), NOW
    )
    assert collect_sorted(panels.build_stock_series(ranked_df)) == [
        (
            [f"Товар {product_id}" for product_id in (9, 5, 6, 7, 1)],
            [0, 10, 10, 10, 0],
            [11, 0, 0, 0, 0],
        )
    ]


def test_latest_sales_extends_lookback_when_last_day_has_too_few_rows(spark):
    sales = [sale(NOW - age * timedelta(hours=3), quantity=age) for age in range(12)]
    latest_df = panels.latest_sales(create_df(spark, SALES.row_schema, sales), NOW)
    assert collect_sorted(latest_df, "rank", "quantity") == [
        (age + 1, age) for age in range(10)
    ]


def test_panels_prune_partitions_and_columns_and_push_down_filters(spark, tmp_path):
    with temporary_namespace(spark) as namespace:
        store = Store(spark, str(tmp_path), namespace)
        store.set_up()
        sales = [sale(), sale(utc("2024-12-31"))] * 10
        store.tables[SALES].append(create_df(spark, SALES.row_schema, sales))
        hourly_plan = get_physical_plan(Dashboard(namespace).hourly_sales(NOW))
        recent_plan = get_physical_plan(Dashboard(namespace).recent_sales(NOW))

    for plan in (hourly_plan, recent_plan):
        assert (
            ">= 202502)"
            in plan.partition("PartitionFilters")[2].partition("PushedFilters")[0]
        )
        assert "GreaterThanOrEqual(event_time" in plan
    assert (
        "struct<event_time:timestamp,quantity:bigint,total:decimal(9,2)>" in hourly_plan
    )
    assert (
        "TakeOrderedAndProject(limit=10" in recent_plan
        and "Exchange" not in recent_plan
    )


def test_documents_are_empty_but_well_formed_when_tables_are_missing(spark, caplog):
    dashboard = Dashboard(Namespace(spark, "not_there"))
    expected = {
        "sales": {"labels": [], "quantity": [], "revenue": []},
        "stock": {"products": [], "incoming": [], "outgoing": []},
        "recent_sales": [],
    }
    for name, document in expected.items():
        assert json.loads(dashboard.document(name).head().document) == document
    assert "sales, stock_movements" in caplog.text


def test_documents_match_panel_results(spark, odd_extract):
    documents = dict(collect_sorted(jobs.dashboard_documents(spark, odd_extract)))
    latest_df = jobs.recent_sales_10(spark, odd_extract).orderBy("rank").drop("rank")
    assert {name: json.loads(text) for name, text in documents.items()} == {
        "sales": records(jobs.sales_series_24h(spark, odd_extract))[0],
        "stock": records(jobs.stock_series_7d(spark, odd_extract))[0],
        "recent_sales": records(latest_df),
        "status": records(jobs.system_status(spark, odd_extract))[0],
    }


def test_failed_status_check_is_logged_and_reported(spark, caplog):
    with patch.object(Namespace, "tables", side_effect=OSError("catalog is down")):
        status_df = Dashboard(Namespace(spark, "default")).status()
    assert collect_sorted(status_df) == [(False, [], 0, 0, "error")]
    assert "catalog is down" in caplog.text


def test_incremental_refresh_matches_full_recompute(spark, odd_extract, tmp_path):
    paths = {feed: f"{tmp_path}/{feed.table}" for feed in FEEDS}
    rows_by_feed = {
        feed: records(Extract(spark, odd_extract).stored(feed)) for feed in FEEDS
    }
    for rows in rows_by_feed.values():
        random.Random(12).shuffle(rows)

    def make_job(as_of):
        return refresh.DashboardRefresh(
            spark, paths, f"{tmp_path}/live", as_of, fold_after=2
        )

    refresh_times = [
        NOW - HOUR,
        NOW,
        NOW + SECOND,
        NOW + timedelta(hours=20),
        NOW + timedelta(days=6),
    ]
    for step, as_of in enumerate(refresh_times):
        if step < 4:
            for feed in FEEDS:
                append_parquet_file(
                    paths[feed], feed.row_schema, rows_by_feed[feed][step::4]
                )
        if step == 1:
            drop_last_commit(make_job(as_of))
        if step == 2:
            rows_before_crash = collect_sorted(make_job(as_of).read())
            with crash_in(refresh, "write_panels"):
                make_job(as_of).drain()
            assert collect_sorted(make_job(as_of).read()) == rows_before_crash
        make_job(as_of).drain()

        expected_df = panels.all_panels(*map(spark.read.parquet, paths.values()), as_of)
        assert collect_sorted(make_job(as_of).read()) == collect_sorted(
            expected_df
        ), as_of

    with pytest.raises(Exception, match="cannot go back"):
        make_job(NOW).drain()


def test_refresh_discovers_new_partitions_and_skips_those_before_its_windows(
    spark, tmp_path
):
    tables = Store(spark, str(tmp_path)).tables
    paths = {feed: table.root.path for feed, table in tables.items()}

    def append_and_get_incoming(*event_times):
        tables[WAREHOUSE].append(
            create_df(spark, WAREHOUSE.row_schema, map(movement, event_times))
        )
        job = refresh.DashboardRefresh(spark, paths, f"{tmp_path}/live", NOW)
        job.drain()
        return collect_sorted(job.read().filter("panel = 'stock'"), "incoming")

    tables[SALES].append(create_df(spark, SALES.row_schema, [sale()]))
    # This file is deliberately invalid Parquet, so the refresh fails if it reads it.
    corrupt_path = tmp_path / WAREHOUSE.table / "event_month=202501" / "broken.parquet"
    corrupt_path.parent.mkdir(parents=True)
    corrupt_path.write_text("not a Parquet file")

    assert append_and_get_incoming() == []
    assert append_and_get_incoming(NOW - WEEK, NOW - WEEK - SECOND) == [(10,)]
    assert append_and_get_incoming(NOW, utc("2025-10-01"), utc("2030-01-01")) == [(40,)]


def test_refresh_restarted_after_idle_days_skips_old_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.set_up()
    paths = {feed: table.root.path for feed, table in store.tables.items()}

    def refresh_and_sum_recent_quantity(as_of):
        job = refresh.DashboardRefresh(spark, paths, f"{tmp_path}/live", as_of)
        job.drain()
        return sum(
            quantity
            for (quantity,) in collect_sorted(
                job.read().filter("panel = 'recent'"), "quantity"
            )
        )

    sales = [sale(utc("2024-06-01")), *(sale() for _ in range(10))]
    store.tables[SALES].append(create_df(spark, SALES.row_schema, sales))
    corrupt_files(tmp_path.glob("sales/**/event_month=202406/*.parquet"))
    assert refresh_and_sum_recent_quantity(NOW) == 10
    store.tables[SALES].append(
        create_df(spark, SALES.row_schema, [sale(NOW + HOUR, quantity=5)])
    )
    assert refresh_and_sum_recent_quantity(NOW + 3 * DAY) == 14
