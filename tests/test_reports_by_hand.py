"""Test each report against hand-computed results on small inputs, including boundary cases.

Expected rows are strings of space-separated values, with timestamps in UTC and "-" for null.
"""

import math
from datetime import datetime, timedelta

import pytest

from tests.odd_extract import TABLE_SCHEMAS, write_extract
from tests.rows import (
    NOW,
    message,
    movement,
    movement_event,
    sale,
    sale_event,
    collect_sorted,
    utc,
)
from tillflow.dashboard import jobs as dashboard
from tillflow.feeds import jobs as feeds
from tillflow.functions.clock import DAY, HOUR, SECOND
from tillflow.maintenance import jobs as maintenance
from tillflow.monitoring import jobs as monitoring
from tillflow.sales import jobs as sales
from tillflow.stock import jobs as stock
from tillflow.streaming import jobs as streaming


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on an extract of the given tables, with all others empty."""

    def run_job(job, *args, **tables):
        folder = write_extract(tmp_path, **dict.fromkeys(TABLE_SCHEMAS, []) | tables)
        return job(spark, folder, *args)

    return run_job


def assert_rows(result_df, *expected):
    def format_value(value):
        if isinstance(value, datetime):
            return f"{value:%m-%dT%T}"
        return (
            "-"
            if value is None
            else f"{value:.4g}" if isinstance(value, float) else str(value)
        )

    assert sorted(
        " ".join(map(format_value, row)) for row in collect_sorted(result_df)
    ) == sorted(expected)


def feb_timestamp(day, time_of_day="12:00"):
    return utc(f"2025-02-{day:02d} {time_of_day}")


def out(time=NOW, **overrides):
    return movement(time, **{"movement_type": "write_off"} | overrides)


def test_rollup_distinguishes_null_groups_from_subtotals(run):
    rows = [
        sale(feb_timestamp(28, "23:59:59"), category="a", total=1),
        sale(category=None, store_id=None, total=2),
        sale(category="a", total=None, quantity=4, customer_id=""),
    ]
    assert_rows(
        run(sales.sales_rollup, stored_sales=rows),
        "0 - - - 3 6 3.00 1",
        "1 202502 - - 1 1 1.00 1",
        "1 202503 - - 2 5 2.00 1",
        "2 202502 a - 1 1 1.00 1",
        "2 202503 - - 1 1 2.00 1",
        "2 202503 a - 1 4 0.00 0",
        "3 202502 a 1 1 1 1.00 1",
        "3 202503 - - 1 1 2.00 1",
        "3 202503 a 1 1 4 0.00 0",
    )


def test_rolling_24h_looks_back_before_period_start_and_fills_empty_hours(run):
    rows = [
        sale(feb_timestamp(1, "13:00"), total=1),
        sale(feb_timestamp(2, "12:59:59"), total=2),
        sale(store_id=2),
    ]
    assert_rows(
        run(
            sales.sales_rolling_24h,
            feb_timestamp(2),
            feb_timestamp(2, "13:30"),
            stored_sales=rows,
        ),
        "1 02-02T12:00:00 1 2.00 2 3.00",
        "1 02-02T13:00:00 0 0.00 1 2.00",
        "2 02-02T12:00:00 0 0.00 0 0.00",
        "2 02-02T13:00:00 0 0.00 0 0.00",
    )


def test_week_over_week_uses_exact_seven_day_lag_and_normalizes_categories(run):
    inputs = [(1, " ЧАЙ", 4), (8, "чай ", 5), (9, "чай", 1), (1, "", -2), (8, None, 3)]
    rows = [
        sale(feb_timestamp(day), category=category, total=total)
        for day, category, total in inputs
    ]
    assert_rows(
        run(sales.category_week_over_week, stored_sales=rows),
        "чай 2025-02-01 4.00 0.00 -",
        "чай 2025-02-08 5.00 4.00 0.25",
        "чай 2025-02-09 1.00 0.00 -",
        "- 2025-02-01 -2.00 0.00 -",
        "- 2025-02-08 3.00 -2.00 -",
    )


def test_top_products_break_ties_by_id_and_report_share_of_all_product_revenue(run):
    rows = [
        sale(product_id=i, total=total) for i, total in enumerate([1, 1, 1, 1, 1, 5])
    ]
    rows += [sale(product_id=None), sale(store_id=2, total=0)]
    assert_rows(
        run(sales.top_products_per_store, stored_sales=rows),
        "1 202503 1 5 1 5.00 0.5",
        *(f"1 202503 {product + 2} {product} 1 1.00 0.1" for product in range(4)),
        "2 202503 1 1 1 0.00 -",
    )


def test_margin_rounds_unit_cost_and_is_null_for_unknown_cost(run):
    catalog = [
        (1, "x", "c", 1.0, 1.005),
        (2, "x", "c", 1.0, math.nan),
        (9, "x", "c", 1.0, 1.0),
    ]
    rows = [
        sale(product_id=product, quantity=3, total=10) for product in (1, 2, 3, None)
    ]
    assert_rows(
        run(sales.product_margin, stored_sales=rows, product_catalog=catalog),
        "1 True c 3 10.00 3.03 6.97",
        "2 True c 3 10.00 - -",
        "3 False - 3 10.00 - -",
    )


def test_abc_class_changes_when_preceding_share_reaches_80_and_95_percent(run):
    rows = [
        sale(product_id=i, total=total)
        for i, total in enumerate([40, 40, 15, 5, 0, -9])
    ]
    assert_rows(
        run(sales.product_abc_classes, stored_sales=rows),
        "0 40.00 1 40.00 A",
        "1 40.00 2 80.00 A",
        "2 15.00 3 95.00 B",
        "3 5.00 4 100.00 C",
    )


def test_price_period_spans_gaps_and_recurring_price_starts_new_period(run):
    inputs = [(1, 5), (4, 5), (4, 6), (6, 7), (6, 7), (6, 5), (9, 5)]
    assert_rows(
        run(
            sales.price_history,
            stored_sales=[
                sale(feb_timestamp(day), price=price) for day, price in inputs
            ],
        ),
        "1 2025-02-01 2025-02-06 5.00 2",
        "1 2025-02-06 2025-02-09 7.00 1",
        "1 2025-02-09 - 5.00 1",
    )


def test_cohort_weeks_start_on_monday(run):
    inputs = [
        (feb_timestamp(2, "23:59:59"), "a"),
        (feb_timestamp(2), "b"),
        (feb_timestamp(3, "00:00"), "a"),
        (feb_timestamp(9), "a"),
    ]
    rows = [
        sale(time, customer_id=customer, total=1)
        for time, customer in [*inputs, (feb_timestamp(3), "")]
    ]
    assert_rows(
        run(sales.customer_cohorts, stored_sales=rows),
        "2025-01-27 0 2 2 1 2.00",
        "2025-01-27 1 2 1 0.5 2.00",
    )


def test_busy_hours_count_all_sales_with_non_null_store(run):
    inputs = [
        (feb_timestamp(3), 1),
        (feb_timestamp(3), 2),
        (feb_timestamp(3), None),
        (feb_timestamp(10), 1),
        (feb_timestamp(9, "23:59"), None),
    ]
    rows = [
        *(sale(time, cashier_id=cashier) for time, cashier in inputs),
        sale(store_id=None),
    ]
    assert_rows(
        run(sales.store_busy_hours, stored_sales=rows),
        "1 1 12 4 3 3 1.333",
        "1 7 23 1 1 0 -",
    )


def test_cashier_outliers_require_z_score_above_three(run):
    # One discount among n sales has a z-score of sqrt(n - 1): 4 in store 1, 2.83 in store 2.
    rows = [sale(store_id=store, cashier_id=2, discount="0.17") for store in (1, 2, 3)]
    rows += [sale(store_id=1)] * 16 + [sale(store_id=2)] * 8
    assert_rows(
        run(sales.cashier_discount_outliers, stored_sales=rows), "1 2 1 0.17 0.01 4"
    )


def test_discount_response_fits_least_squares_line_per_catalog_category(run):
    catalog = [
        (1, "x", "a", 1.0, 1.0),
        (2, "x", "b", 1.0, 1.0),
        (3, "x", None, 1.0, 1.0),
    ]
    inputs = [
        (1, "0", 1),
        (1, "0", 3),
        (1, "0.2", 4),
        (1, None, 9),
        (2, "0.1", 1),
        (3, "0", 1),
    ]
    rows = [
        sale(product_id=product, discount=discount, quantity=units)
        for product, discount, units in inputs
    ]
    assert_rows(
        run(sales.discount_response, stored_sales=rows, product_catalog=catalog),
        "a 3 10 2",
        "b 1 - -",
    )


def test_movement_stays_in_weekly_ranking_for_seven_days(run):
    rows = [
        movement(feb_timestamp(1)),
        out(feb_timestamp(7), product_id=2, quantity=11),
        movement(warehouse=None),
    ]
    assert_rows(
        run(stock.stock_top5_history, stock_movements=rows).drop("warehouse"),
        *(f"2025-02-{day:02d} 1 1 10 0" for day in range(1, 7)),
        "2025-02-07 2 1 10 0",
        *(f"2025-02-{day:02d} 1 2 0 11" for day in range(7, 14)),
    )


def test_stock_balance_deduplicates_events_and_can_be_negative(run):
    original = movement(feb_timestamp(1))
    duplicate = original | {"processing_time": NOW, "quantity": 99}
    rows = [
        original,
        duplicate,
        out(feb_timestamp(3), quantity=12),
        movement(feb_timestamp(4), movement_type="Supply"),
    ]
    assert_rows(
        run(stock.stock_balance_daily, stock_movements=rows).drop("warehouse"),
        "1 2025-02-01 10 0 10",
        "1 2025-02-03 0 12 -2",
        "1 2025-02-04 0 0 -2",
    )


def test_stock_exactly_at_reorder_point_is_not_reordered(run):
    steady_sales = [
        sale(NOW - days_ago * DAY, product_id=product)
        for days_ago in range(29)
        for product in (1, 2)
    ]
    supplies = [movement(product_id=1, quantity=7), movement(product_id=2, quantity=6)]
    # 28 units on one of 28 days: lead-time demand is 7, safety stock is 1.65 * sqrt(7 * 27) = 22.7.
    tables = {
        "stored_sales": [*steady_sales, sale(product_id=3, quantity=28)],
        "stock_movements": supplies,
    }
    assert_rows(run(stock.reorder_points, **tables), "2 6 1 7 1", "3 0 1 30 30")


def test_write_off_losses_report_unknown_cost_units_separately(run):
    rows = [
        movement(),
        out(quantity=2),
        out(product_id=None, quantity=3),
        out(warehouse=None),
    ]
    rows.append(movement(movement_type="relocation"))
    catalog = [(1, "x", "c", 1.0, 1.005)]
    assert_rows(
        run(stock.write_off_losses, stock_movements=rows, product_catalog=catalog),
        "Тверь 202503 10 5 0.5 2.02 3",
        "- 202503 0 10 - 10.10 0",
    )


def test_deliveries_are_grouped_by_normalized_supplier_name(run):
    inputs = [(1, " ООО  Луч"), (2, "ооо луч "), (9, "ООО Луч"), (3, "other"), (3, " ")]
    rows = [movement(feb_timestamp(day), source=name) for day, name in inputs]
    assert_rows(
        run(
            stock.supplier_deliveries,
            stock_movements=[*rows, rows[0], out(source="other")],
        ),
        "ооо луч 3 30 1 2025-02-09 7",
        "other 1 10 1 2025-02-03 -",
    )


def test_last_supply_includes_equal_timestamps_and_breaks_ties_by_highest_id(run):
    supplies = [movement(event_id=event_id, source="s") for event_id in "ab"] + [
        movement(product_id=None)
    ]
    sale_rows = [sale(event_id="x"), sale(NOW - SECOND, event_id="y")]
    sale_rows.append(sale(event_id="z", product_id=None))
    assert_rows(
        run(
            stock.sale_last_supply, stored_sales=sale_rows * 2, stock_movements=supplies
        ),
        "x 1 03-01T14:30:00 b 03-01T14:30:00 Тверь s",
        "y 1 03-01T14:29:59 - - - -",
        "z - 03-01T14:30:00 - - - -",
    )


def test_fifo_consumes_oldest_lots_first(run):
    lots = [
        movement(feb_timestamp(day), event_id=event_id)
        for day, event_id in [(27, "c"), (27, "b"), (2, "d")]
    ]
    rows = [
        *lots,
        out(feb_timestamp(1), quantity=14),
        out(NOW + SECOND),
        out(quantity=-5),
    ]
    assert_rows(
        run(stock.stock_age_fifo, stock_movements=rows),
        "b Тверь 1 10 6 2",
        "c Тверь 1 10 10 2",
    )


def test_stockout_starts_at_zero_balance_and_deficit_is_not_carried_forward(run):
    rows = [
        movement(feb_timestamp(1)),
        out(feb_timestamp(2)),
        out(feb_timestamp(3), quantity=4),
        movement(feb_timestamp(4), quantity=1),
    ]
    assert_rows(
        run(
            stock.stockout_spells,
            stock_movements=[*rows, movement(feb_timestamp(5), quantity=-1)],
        ),
        "Тверь 1 1 02-02T12:00:00 02-04T12:00:00 4",
        "Тверь 1 2 02-05T12:00:00 - 0",
    )


def test_consumer_lag_includes_message_arriving_at_pause_time(run):
    inputs = [(0, 3, NOW - SECOND, "x"), (0, 7, NOW, "чай"), (1, 8, NOW + HOUR, None)]
    rows = [
        (message_id, shard, time, payload)
        for shard, message_id, time, payload in inputs
    ]
    assert_rows(
        run(monitoring.consumer_lag, NOW, sales_messages=rows),
        "sales 0 3 1 1 6 03-01T14:30:00",
        "sales 1 - 0 1 0 03-01T15:30:00",
    )


def test_peak_throughput_counts_both_topics_per_clock_second(run):
    messages = [
        message("я", arrived_at=NOW + timedelta(milliseconds=offset_ms))
        for offset_ms in (-1, 0, 999)
    ]
    assert_rows(
        run(
            monitoring.feed_traffic,
            sales_messages=messages,
            warehouse_messages=[message(None)],
        ),
        "03-01T14:00:00 3 1 0.75 6 3",
    )


def test_load_outcomes_report_share_of_daily_messages(run):
    payloads = [sale_event(), sale_event(price=None), "{cut off", sale_event()]
    messages = [message(payload, message_id=i) for i, payload in enumerate(payloads)]
    assert_rows(
        run(monitoring.load_outcomes_daily, sales_messages=messages),
        "sales 2025-03-01 accepted 2 0 0.5",
        "sales 2025-03-01 dropped 1 1 0.25",
        "sales 2025-03-01 malformed 1 2 0.25",
    )


def test_reconciles_only_valid_json_objects_with_string_event_id(run):
    invalid_payloads = [
        '{"event_id": 7}',
        '{"event_id": "x"},null],"x":[1',
        '],"body":[{"event_id": "y"}',
    ]
    payloads = ['{"event_id": "a", "quantity": "bad"}'] * 2 + [
        '{"event_id": "B"}',
        *invalid_payloads,
    ]
    rows = [sale(event_id=event_id) for event_id in "abb"]
    assert_rows(
        run(
            monitoring.reconcile_feeds,
            sales_messages=map(message, payloads),
            stored_sales=rows,
        ),
        "sales 2 1 1",
        "sales 1 0 1",
        "sales 0 2 1",
    )


def test_two_second_delay_is_on_time_and_percentiles_do_not_interpolate(run):
    rows = [sale(NOW - delay * SECOND, processing_time=NOW) for delay in range(-1, 19)]
    assert_rows(
        run(monitoring.load_delay_daily, stored_sales=rows),
        "sales 2025-03-01 20 3 1 8 17 18 18",
    )


def test_sale_loaded_exactly_at_hour_end_is_late(run):
    on_time = sale(
        feb_timestamp(1), processing_time=feb_timestamp(1, "12:59:59"), total=1
    )
    late = sale(feb_timestamp(1), processing_time=feb_timestamp(1, "13:00"), total=2)
    assert_rows(
        run(
            monitoring.hourly_restatements,
            stored_sales=[on_time, on_time, on_time, late, sale()],
        ),
        "02-01T12:00:00 1 2 1.00 2.00 2.00",
    )


def test_sales_gap_of_exactly_24_hours_is_not_reported(run):
    times_by_store = {
        1: [
            feb_timestamp(25),
            feb_timestamp(26),
            feb_timestamp(27, "12:00:01"),
            NOW + HOUR,
        ],
        2: [NOW - DAY],
    }
    rows = [
        sale(time, store_id=store)
        for store in times_by_store
        for time in times_by_store[store]
    ]
    assert_rows(
        run(monitoring.store_silences, stored_sales=rows),
        "1 02-26T12:00:00 02-27T12:00:01 False",
        "1 02-27T12:00:01 03-01T14:30:00 True",
    )


def test_column_profile_treats_spaces_but_not_tabs_as_blank_and_includes_empty_tables(
    run,
):
    inputs = [("", -1), ("  ", 0), ("\t", 0), (None, None)]
    rows = [sale(category=category, total=total) for category, total in inputs]
    profile_df = run(monitoring.column_profile, stored_sales=rows)
    assert profile_df.count() == 26
    assert_rows(
        profile_df.filter("column_name IN ('category', 'total')"),
        "sales category 4 1 2 0 3",
        "sales total 4 1 0 1 2",
        "stock_movements category 0 0 0 0 0",
    )


def test_unknown_event_types_have_no_topic(run):
    events = [
        sale_event(),
        sale_event(),
        movement_event(),
        sale_event(event_type="Sale"),
    ]
    assert_rows(
        run(feeds.route_topics, outbox_events=events),
        "sale sales 2",
        "stock_movement warehouse 1",
        "Sale - 1",
    )


def test_point_in_time_dashboard_excludes_rows_loaded_later(run):
    as_of = feb_timestamp(10)
    later = feb_timestamp(10) + SECOND
    tables = {
        "stored_sales": [sale(as_of), sale(as_of, processing_time=later)],
        "stock_movements": [movement(as_of), out(as_of, processing_time=later)],
    }
    assert_rows(
        run(dashboard.dashboard_as_shown, as_of, **tables),
        "sales 1 02-10T12:00:00 - 1 10.50 - -",
        "stock 1 - 1 - - 10 0",
        "recent 1 02-10T12:00:00 1 1 10.50 - -",
    )


def test_months_end_at_midnight_utc(run):
    rows = [
        sale(feb_timestamp(1, "00:00")),
        sale(feb_timestamp(28, "23:59:59"), quantity=None),
    ]
    rows.append(sale(utc("2025-03-01")))
    assert_rows(
        run(maintenance.rows_per_month, stored_sales=rows),
        "sales 202502 2 1 02-01T00:00:00 02-28T23:59:59",
        "sales 202503 1 1 03-01T00:00:00 03-01T00:00:00",
    )


def test_dedup_keeps_earliest_loaded_sale_when_duplicates_differ(run):
    original = sale(event_id="a", quantity=9)
    rows = [
        sale(feb_timestamp(1), event_id="a", processing_time=NOW + DAY),
        original,
        original,
        sale(event_id="A"),
    ]
    deduplicated_df = run(maintenance.dedup_sales, stored_sales=rows)
    assert_rows(
        deduplicated_df.select("event_id", "quantity", "copies"), "a 9 3", "A 1 1"
    )


def test_price_alerts_trigger_at_exactly_half_and_twice_list_price(run):
    inputs = [
        (1, 5.0),
        (1, 5.01),
        (1, 19.99),
        (1, 20.0),
        (1, "NaN"),
        (2, 99.0),
        (3, 1.0),
    ]
    messages = [
        message(sale_event(product_id=product, price=price), message_id=i)
        for i, (product, price) in enumerate(inputs)
    ]
    catalog = [(1, "x", "c", 10.0, 1.0), (2, "x", "c", 0.0, 1.0)]
    assert_rows(
        run(
            streaming.stream_price_alerts,
            sales_messages=messages,
            product_catalog=catalog,
        ),
        "0 1 5 10 too_low",
        "3 1 20 10 too_high",
        "6 3 1 - unlisted",
    )
