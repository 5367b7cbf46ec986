"""Arrival order, batch boundaries, crashes and restarts do not change a live table."""

import random
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest

from tests.faults import crash_in, drop_last_commit, corrupt_files
from tests.odd_extract import TABLE_SCHEMAS
from tests.rows import (
    append_parquet_file,
    movement,
    records,
    sale,
    collect_sorted,
    utc,
    values,
)
from tests.stated import assert_matches_sql
from tillflow.feeds.rules import accepted, classify
from tillflow.paths import SharedPath
from tillflow.schemas import BIGINT, FEEDS, SALES, WAREHOUSE, struct
from tillflow.sources.files import stream_files
from tillflow.streaming import sql
from tillflow.streaming.alerts import PriceAlerts
from tillflow.streaming.follow_up import SalesAfterSupply
from tillflow.streaming.jobs import approx_frequent_products
from tillflow.streaming.leaders import FrequentProducts, RecentSalesPerStore
from tillflow.streaming.totals import (
    live_hourly_sales,
    live_stock_balances,
    live_weekly_flows,
)
from tillflow.streaming.visits import VISIT_GAP, CustomerVisits
from tillflow.workspace import get_shared_folder


def hourly_sales_of_topic(messages, path):
    return live_hourly_sales(accepted(classify(messages, SALES)), path)


LIVE_TABLES = {
    hourly_sales_of_topic: (sql.HOURLY_SALES_FROM_TOPIC, "sales_messages"),
    live_stock_balances: (sql.STOCK_BALANCES, "stock_movements"),
    live_weekly_flows: (sql.SLIDING_WEEKLY_FLOWS, "stock_movements"),
    PriceAlerts: (sql.PRICE_ALERTS, "sales_messages", "product_catalog"),
    SalesAfterSupply: (sql.SALES_AFTER_SUPPLY, "stored_sales", "stock_movements"),
    CustomerVisits: (sql.CUSTOMER_VISITS, "stored_sales"),
    RecentSalesPerStore: (sql.LATEST_SALES_PER_STORE, "stored_sales"),
}


@pytest.mark.parametrize("build", LIVE_TABLES, ids=lambda build: build.__name__)
def test_rows_in_any_order_and_with_failures_give_the_stated_result(
    spark, build, odd_extract, tmp_path
):
    stated, *inputs = LIVE_TABLES[build]
    tables = {
        name: spark.read.parquet(f"{odd_extract}/{name}.parquet") for name in inputs
    }
    arriving = {
        name: records(rows)
        for name, rows in tables.items()
        if name != "product_catalog"
    }

    def job():
        streams = {
            name: stream_files(spark, f"{tmp_path}/{name}", TABLE_SCHEMAS[name])
            for name in arriving
        }
        return build(*(tables | streams).values(), f"{tmp_path}/live")

    def arrive(third):
        for name, rows in arriving.items():
            append_parquet_file(tmp_path / name, TABLE_SCHEMAS[name], rows[third::3])

    arrive(0)
    job().drain()
    arrive(1)
    with crash_in(SharedPath, "touch"):
        job().drain()
    job().drain()
    drop_last_commit(job())
    arrive(2)
    job().drain()
    assert_matches_sql(job().read(), stated, odd_extract)


def test_a_late_sale_joins_two_visits_exactly_half_an_hour_away(spark, tmp_path):
    def visits_after(*clock_times):
        sales = [sale(utc(f"2025-02-01 {time}")) for time in clock_times]
        append_parquet_file(tmp_path / "sales", SALES.row_schema, sales)
        stream = stream_files(spark, f"{tmp_path}/sales", SALES.row_schema)
        visits = CustomerVisits(stream, f"{tmp_path}/live")
        visits.drain()
        spans = collect_sorted(visits.read(), "started_at", "ended_at", "row_count")
        return [(f"{start:%T}", f"{end:%T}", rows) for start, end, rows in spans]

    assert len(visits_after("10:00", "11:00", "11:30:01")) == 3
    assert visits_after("10:30") == [
        ("10:00:00", "11:00:00", 3),
        ("11:30:01", "11:30:01", 1),
    ]


def test_a_supply_meets_the_sales_of_its_day_whichever_comes_first(spark, tmp_path):
    def sale_rows_after(feed, row):
        append_parquet_file(tmp_path / feed.table, feed.row_schema, [row])
        sides = (
            stream_files(spark, f"{tmp_path}/{side.table}", side.row_schema)
            for side in FEEDS
        )
        follow_up = SalesAfterSupply(*sides, f"{tmp_path}/live")
        follow_up.drain()
        return values(follow_up.read(), "sale_rows")

    (tmp_path / WAREHOUSE.table).mkdir()
    supplied = utc("2025-01-31 12:00:00")
    last_second = utc("2025-02-01 11:59:59")
    assert sale_rows_after(SALES, sale(last_second)) == []
    assert sale_rows_after(WAREHOUSE, movement(supplied)) == [1]
    assert sale_rows_after(SALES, sale(last_second)) == [2]
    assert sale_rows_after(SALES, sale(utc("2025-01-31 01:00:00"))) == [2]


@pytest.mark.parametrize("unwritten", ["seconds", "table"])
def test_a_sale_counts_once_if_only_one_of_its_two_writes_succeeded(
    spark, tmp_path, unwritten
):
    def job():
        sides = (
            stream_files(spark, f"{tmp_path}/{side.table}", side.row_schema)
            for side in FEEDS
        )
        return SalesAfterSupply(*sides, f"{tmp_path}/live")

    noon = utc("2025-01-31 12:00:00")
    append_parquet_file(
        tmp_path / WAREHOUSE.table, WAREHOUSE.row_schema, [movement(noon)]
    )
    append_parquet_file(tmp_path / SALES.table, SALES.row_schema, [sale(noon)])
    crashing = job()
    with crash_in(getattr(crashing, unwritten), "upsert"):
        crashing.drain()
    append_parquet_file(tmp_path / SALES.table, SALES.row_schema, [sale(noon)])
    job().drain()
    assert values(job().read(), "sale_rows") == [2]


def test_a_visit_of_many_days_is_found_from_its_last_day(spark, tmp_path):
    for steps in (range(40), range(40, 200), [200, -1]):
        sales = [sale(utc("2025-02-01 20:00") + step * VISIT_GAP) for step in steps]
        append_parquet_file(tmp_path / "sales", SALES.row_schema, sales)
        stream = stream_files(spark, f"{tmp_path}/sales", SALES.row_schema)
        visits = CustomerVisits(stream, f"{tmp_path}/live")
        visits.drain()
    assert values(visits.read(), "row_count") == [202]


@pytest.mark.parametrize(
    ("build", "feeds", "counted"),
    [(CustomerVisits, [SALES], "row_count"), (SalesAfterSupply, FEEDS, "sale_rows")],
)
def test_a_year_old_row_opens_no_day_in_between_and_leaves_no_scratch(
    spark, tmp_path, build, feeds, counted
):
    def after(*times):
        append_parquet_file(tmp_path / SALES.table, SALES.row_schema, map(sale, times))
        sides = (
            stream_files(spark, f"{tmp_path}/{side.table}", side.row_schema)
            for side in feeds
        )
        job = build(*sides, f"{tmp_path}/live")
        job.drain()
        return job.table

    old, between, new = (
        utc("2025-03-01 12:00") - timedelta(age) for age in (365, 100, 0)
    )
    append_parquet_file(
        tmp_path / WAREHOUSE.table,
        WAREHOUSE.row_schema,
        map(movement, [old, between, new]),
    )
    scratch = set(Path(get_shared_folder(spark)).iterdir())
    after(old, between, new)
    corrupt_files(tmp_path.glob(f"live/**/day={between.date()}/*.parquet"))
    assert values(after(old, new).read([old.date(), new.date()]), counted) == [2, 2]
    assert set(Path(get_shared_folder(spark)).iterdir()) == scratch


def assert_frequent(reported, products):
    counts = Counter(product for product in products if product is not None)
    size = counts.total()
    reported = dict(collect_sorted(reported))
    assert {product for product, rows in counts.items() if rows >= size * 0.005} <= set(
        reported
    )
    for product, estimate in reported.items():
        assert counts[product] >= size * 0.003
        assert abs(estimate - counts[product]) <= max(size * 0.001, 1)


def test_frequent_products_keep_their_bounds_with_a_bounded_summary(spark, tmp_path):
    rng = random.Random(13)
    schema = struct(product_id=BIGINT)
    sold = []
    for batch in range(4):
        # Each batch has its own crowd of products that push the steady ones out of the summary.
        crowd = [batch * 10_000 + 100 + rng.randrange(1100) for _ in range(10_000)]
        products = [*crowd, *[1] * 52, *[2] * 29, *[3] * 210 * (batch == 3), None]
        append_parquet_file(tmp_path / "sales", schema, zip(products))
        sold += products

        job = FrequentProducts(
            stream_files(spark, f"{tmp_path}/sales", schema), f"{tmp_path}/live"
        )
        job.drain()
        drop_last_commit(job)
        assert job.table.read().count() <= job.counters + 1
    assert_frequent(job.read(), sold)


def test_frequent_products_of_an_extract(
    spark, sample_extract, odd_extract, empty_extract
):
    for folder in (sample_extract, odd_extract, empty_extract):
        sales = records(
            spark.read.parquet(f"{folder}/stored_sales.parquet").select("product_id")
        )
        assert_frequent(
            approx_frequent_products(spark, folder), (s["product_id"] for s in sales)
        )
