"""Test that approximate aggregates are within their error bounds of the exact values."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

from tests.rows import records, collect_sorted
from tillflow.sales.jobs import approx_customers, approx_sale_quantiles
from tillflow.sources.extract import Extract


def test_distinct_customers_by_day_month_and_overall(spark, any_extract):
    customers_by_period = defaultdict(list)
    for sale in records(
        Extract(spark, any_extract).sales().select("event_time", "customer_id")
    ):
        day = f"{sale['event_time']:%F}"
        if sale["customer_id"]:
            for period in (("day", day), ("month", day[:7]), ("all", "all")):
                customers_by_period[period].append(sale["customer_id"])

    estimates = collect_sorted(approx_customers(spark, any_extract))
    assert [row[:3] for row in estimates] == sorted(
        (*key, len(ids)) for key, ids in customers_by_period.items()
    )
    for grain, period, _, estimate in estimates:
        exact = len(set(customers_by_period[grain, period]))
        assert abs(estimate - exact) <= max(exact * 0.05, 2)


def test_percentiles_are_observed_totals_within_rank_error(spark, any_extract):
    totals = defaultdict(list)
    for total, event_time in collect_sorted(
        Extract(spark, any_extract).sales(), "total", "event_time"
    ):
        if total is not None:
            totals[event_time.date()].append(total)

    estimates = collect_sorted(approx_sale_quantiles(spark, any_extract))
    assert [row[:2] for row in estimates] == sorted(
        (day, len(totals[day])) for day in totals
    )
    for day, sale_count, *percentiles in estimates:
        for percent, estimate in zip((50, 90, 99), percentiles, strict=True):
            matching_indices = range(
                bisect_left(totals[day], estimate), bisect_right(totals[day], estimate)
            )
            target_rank = math.ceil(percent * sale_count / 100)
            assert any(
                abs(index + 1 - target_rank) <= sale_count / 200 + 1
                for index in matching_indices
            )
