"""Evaluate the models on held-out data against independently computed baselines."""

import logging
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice, permutations
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, spark_partition_id

from tests.odd_extract import write_extract
from tests.rows import NOW, create_df, records, sale, collect_sorted, utc, values
from tillflow.baskets.affinity import basket_items
from tillflow.models import jobs, recommendations
from tillflow.models.anomalies import FEATURES, score_sales
from tillflow.models.jobs import FIRST_TRAINING_DAY, LAST_TRAINING_DAY, TRAINING_END
from tillflow.models.recommendations import (
    Recommender,
    collapse_to_bundles,
    assign_bundles,
)
from tillflow.models.segments import segment_customers
from tillflow.operators.frames import union_all
from tillflow.operators.joins import BROADCAST_ROWS_SETTING
from tillflow.operators.ranking import top_per_group
from tillflow.schemas import CATALOG, SALES
from tillflow.sources.extract import Extract


@pytest.fixture
def sales(spark, any_extract):
    columns = [
        "event_id",
        "event_time",
        "store_id",
        "customer_id",
        "product_id",
        "total",
    ]
    return records(Extract(spark, any_extract).sales().select(columns))


def test_forecast_beats_mean_and_seasonal_naive_baselines(spark, any_extract, sales):
    daily_counts = Counter((row["store_id"], row["event_time"].date()) for row in sales)
    training_counts = Counter()
    for (store, day), count in daily_counts.items():
        if store is not None and FIRST_TRAINING_DAY <= day <= LAST_TRAINING_DAY:
            training_counts[store] += count
    training_days = (LAST_TRAINING_DAY - FIRST_TRAINING_DAY).days + 1

    forecasts = collect_sorted(jobs.forecast_store_sales(spark, any_extract))
    horizon = [LAST_TRAINING_DAY + timedelta(offset) for offset in range(1, 15)]
    assert [row[:3] for row in forecasts] == [
        (store, day, daily_counts[store, day])
        for store in sorted(training_counts)
        for day in horizon
    ]
    squared_errors = np.zeros(3)
    for store, day, actual, forecast in forecasts:
        assert 0 <= forecast < math.inf
        same_weekday = day - timedelta(7 if day in horizon[:7] else 14)
        predictions = np.array(
            [
                forecast,
                training_counts[store] / training_days,
                daily_counts[store, same_weekday],
            ]
        )
        squared_errors += (predictions - actual) ** 2
    if len(sales) >= 5000:
        assert squared_errors[0] <= squared_errors[1:].min()


def test_recommendations_exclude_past_purchases_and_meet_hit_threshold(
    spark, any_extract, sales, caplog
):
    purchased, holdout = defaultdict(set), set()
    for row in sales:
        if row["customer_id"] and row["product_id"] is not None:
            if row["event_time"] < TRAINING_END:
                purchased[row["customer_id"]].add(row["product_id"])
            else:
                holdout.add((row["customer_id"], row["product_id"]))
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommended = defaultdict(list)
    with caplog.at_level(logging.INFO, "tillflow"):
        for customer, rank, product in collect_sorted(
            jobs.recommend_products(spark, any_extract)
        ):
            recommended[customer].append(product)
            assert rank == len(recommended[customer]) and product in buyer_counts

    hits = {"model": 0, "most_popular": 0}
    for customer, products in purchased.items():
        new_products = set(recommended[customer]) - products
        assert (
            len(new_products)
            == len(recommended[customer])
            == min(10, len(buyer_counts) - len(products))
        )
        baseline = islice(
            (product for product in popular if product not in products), 10
        )
        hits["model"] += sum((customer, product) in holdout for product in new_products)
        hits["most_popular"] += sum(
            (customer, product) in holdout for product in baseline
        )
    assert recommended.keys() == purchased.keys()
    assert str(hits) in caplog.text
    if len(sales) >= 5000:
        assert hits["model"] >= hits["most_popular"] * (
            1.1 if len(sales) >= 50_000 else 0.8
        )


def create_sales_df(spark, line_items):
    df = spark.createDataFrame(
        line_items, "customer_id string, store_id long, product_id long"
    )
    return df.withColumn("event_time", lit(NOW))


def test_recommends_next_co_purchased_product_when_top_ten_are_owned(spark):
    line_items = [(customer, 1, product) for customer in "ab" for product in range(12)]
    line_items += [("c", 1, product) for product in range(11)]
    line_items += [(customer, 1, 99) for customer in "defg"]
    top_df = (
        Recommender(create_sales_df(spark, line_items))
        .recommend()
        .filter("customer_id = 'c' AND rank = 1")
    )
    assert values(top_df, "product_id") == [11]


def brute_force_offers(line_items):
    """Yield expected recommendations by counting all basket pairs and scoring all candidates."""
    baskets = defaultdict(set)
    purchases_by_customer = defaultdict(Counter)
    for customer, store, product in line_items:
        purchases_by_customer[customer][product] += 1
        if store is not None:
            baskets[customer, store].add(product)
    item_counts = Counter(product for basket in baskets.values() for product in basket)
    pair_counts = Counter(
        pair for basket in baskets.values() for pair in permutations(basket, 2)
    )
    buyer_counts = Counter(
        product for purchases in purchases_by_customer.values() for product in purchases
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    for customer, purchases in sorted(purchases_by_customer.items()):
        scores = dict.fromkeys(buyer_counts.keys() - purchases.keys(), 0)
        for product in scores.keys() & popular[: len(purchases) + 10]:
            scores[product] = int(
                (len(purchases) + 10)
                * (buyer_counts[product] / buyer_counts.total())
                * 1e6
            )
        for product in scores:
            for antecedent, purchase_count in purchases.items():
                confidence = pair_counts[antecedent, product] / (
                    item_counts[antecedent] + 5
                )
                if pair_counts[antecedent, product] >= 2 and confidence >= 0.05:
                    scores[product] += int(purchase_count * confidence * 1e6)
        top_products = sorted((-score, product) for product, score in scores.items())[
            :10
        ]
        yield from (
            (customer, rank, product)
            for rank, (_, product) in enumerate(top_products, 1)
        )


def test_recommender_counts_all_pairs_in_large_baskets(spark):
    rng = random.Random(1)
    line_items = [
        (f"card {i % 20}", i, product)
        for i, size in enumerate([3, 17, 40, 160] * 7)
        for product in rng.choices(range(300), k=size)
    ]
    line_items += [
        (customer, 1, product) for customer in "ab" for product in range(280, 620)
    ]
    line_items += [("c", None, product) for product in (500, 500, 501, 502)]
    assert collect_sorted(
        Recommender(create_sales_df(spark, line_items)).recommend()
    ) == list(brute_force_offers(line_items))


@pytest.fixture(params=["1000000", "0"], ids=["broadcast", "shuffled"])
def small_tasks(spark, request):
    settings = {
        "spark.tillflow.shuffle.rowsPerTask": "250",
        BROADCAST_ROWS_SETTING: request.param,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def generate_multi_customer_lines():
    rng = random.Random(2)
    line_items = [
        (f"card {i}", 1, item) for i in range(300) for item in rng.sample(range(40), 4)
    ]
    line_items += [(f"card {i}", 1, item) for i in range(30) for item in (50, 51, 52)]
    return [*line_items, ("card 99", None, 51), ("card 99", None, 60)]


@pytest.mark.parametrize("small_tasks", ["1000000"], indirect=True)
def test_candidate_generation_and_aggregation_use_bounded_partitions(
    spark, small_tasks
):
    with (
        patch.object(recommendations, "union_all", wraps=union_all) as union_spy,
        patch.object(
            recommendations, "top_per_group", wraps=top_per_group
        ) as ranking_spy,
    ):
        Recommender(create_sales_df(spark, generate_multi_customer_lines())).recommend()
    co_purchased_df, popular_df, _ = union_spy.call_args.args[0]
    for df in (co_purchased_df, popular_df, ranking_spy.call_args.args[0]):
        partition_sizes = Counter(
            values(df.withColumn("task", spark_partition_id()), "task")
        )
        assert partition_sizes.total() > 4000 and max(partition_sizes.values()) <= 500


def test_recommendations_are_independent_of_partitioning(spark, small_tasks):
    line_items = generate_multi_customer_lines()
    assert collect_sorted(
        Recommender(create_sales_df(spark, line_items)).recommend()
    ) == list(brute_force_offers(line_items))


def test_bundling_large_baskets_scales_linearly_and_preserves_items(spark):
    sales_df = spark.range(100_001).select(
        floor(col("id") / 50_000).cast("string").alias("customer_id"),
        (col("id") % 50_000).alias("product_id"),
        lit(1).alias("store_id"),
        lit(NOW).alias("event_time"),
    )
    items_df = basket_items(sales_df)
    bundles_df = assign_bundles(items_df)
    collapsed_df = collapse_to_bundles(items_df, bundles_df)
    assert collapsed_df.join(bundles_df, col("item") == col("kit")).count() == 100_001
    sizes = values(collapsed_df.groupBy("basket").count(), "count")
    assert sum(size * size for size in sizes) <= 2 * sum(sizes)
    assert values(Recommender(sales_df).recommend(), "customer_id") == ["2"] * 10


def test_holdout_sales_do_not_leak_into_forecasts_or_recommendations(
    spark, odd_extract, tmp_path
):
    all_sales = records(Extract(spark, odd_extract).sales())
    training_sales = [row for row in all_sales if row["event_time"] < TRAINING_END]
    extracts = odd_extract, write_extract(tmp_path, stored_sales=training_sales)

    full_result, training_result = (
        collect_sorted(jobs.recommend_products(spark, folder)) for folder in extracts
    )
    assert full_result == training_result
    full_result, training_result = (
        collect_sorted(jobs.forecast_store_sales(spark, folder)) for folder in extracts
    )
    assert [row[-1] for row in full_result] == pytest.approx(
        [row[-1] for row in training_result]
    )


def test_category_accuracy_is_comparable_to_first_word_baseline(spark, any_extract):
    names = {}
    counts_by_word = defaultdict(Counter)
    category_counts = Counter()
    for product, name, category, *_ in collect_sorted(
        Extract(spark, any_extract).catalog()
    ):
        if category and product % 5:
            counts_by_word[name.split(" ")[0]][category] += 1
            category_counts[category] += 1
        else:
            names[product] = name

    predictions = collect_sorted(jobs.predict_category(spark, any_extract))
    assert [product for product, _, _ in predictions] == list(names)
    scores, prediction_by_name = [], {}
    for product, category, predicted in predictions:
        assert predicted in category_counts
        assert prediction_by_name.setdefault(names[product], predicted) == predicted
        votes = counts_by_word.get(names[product].split(" ")[0], category_counts)
        if category:
            scores.append(
                (predicted == category, max(sorted(votes), key=votes.get) == category)
            )
    if len(scores) >= 50:
        model_accuracy, baseline_accuracy = np.mean(scores, axis=0)
        assert model_accuracy >= baseline_accuracy - 0.1


def test_holdout_labels_are_excluded_from_training(spark, tmp_path):
    catalog = [(5, "чайник", "Посуда", 1.0, 1.0), (6, "чайник", "", 1.0, 1.0)]
    predictions_df = jobs.predict_category(
        spark, write_extract(tmp_path, product_catalog=catalog)
    )
    assert collect_sorted(predictions_df) == [(5, "Посуда", None), (6, "", None)]


def squared_centroid_distances(points, labels):
    """Return each point's squared distance to its assigned centroid and to the nearest centroid."""
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(points)), np.searchsorted(np.unique(labels), labels)
    ]
    return assigned_distances, distances.min(axis=1)


def test_segments_have_lower_inertia_than_revenue_quintiles(spark, any_extract, sales):
    purchases_by_customer = defaultdict(list)
    for row in sales:
        if row["customer_id"] and row["event_time"] <= NOW:
            age_days = (NOW.date() - row["event_time"].date()).days
            purchases_by_customer[row["customer_id"]].append(
                (age_days, row["total"] or 0)
            )

    customers = collect_sorted(jobs.customer_segments(spark, any_extract))
    assert [row[:4] for row in customers] == [
        (customer, min(rows)[0], len(rows), sum(total for _, total in rows))
        for customer, rows in sorted(purchases_by_customer.items())
    ]
    assert {row[4] for row in customers} <= set(range(5))
    if len(customers) >= 500:
        table = np.array(
            [row[1:] for row in sorted(customers, key=lambda row: row[3])], float
        )
        log_features = np.log1p(table[:, :3].clip(0))
        points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
        assigned_distances, nearest_distances = squared_centroid_distances(
            points, table[:, 3]
        )
        quintile_distances, _ = squared_centroid_distances(
            points, np.arange(len(points)) * 5 // len(points)
        )
        assert np.mean(assigned_distances == nearest_distances) >= 0.95
        assert assigned_distances.sum() <= 0.8 * quintile_distances.sum()


def test_segments_are_independent_of_row_order(spark, sample_extract):
    sales_df = Extract(spark, sample_extract).sales()
    expected_df, actual_df = (
        segment_customers(df, NOW) for df in (sales_df, sales_df.repartition(5))
    )
    assert collect_sorted(expected_df, "customer_id", "segment") == collect_sorted(
        actual_df, "customer_id", "segment"
    )


def test_identical_customers_share_one_segment(spark, tmp_path):
    rows = [sale(customer_id=f"card-{i}") for i in range(3)]
    extract = write_extract(tmp_path, stored_sales=rows)
    report_path = f"{tmp_path}/segments"
    assert (
        collect_sorted(
            jobs.customer_segments(spark, extract, output=report_path), "segment"
        )
        == [(0,)] * 3
    )
    assert collect_sorted(spark.read.parquet(report_path)) == [(0, 3, 0.0, 0.0, 0.0)]


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    anomalies = [
        sale(event_id="price", price=1050, total=1050),
        sale(event_id="quantity", quantity=300, total=3150),
        sale(event_id="discount", discount="0.9", total="1.05"),
        sale(event_id="total", total="-10.5"),
        sale(utc("2025-03-01 03:00"), event_id="hour"),
        sale(event_id="cashier", cashier_id=None),
    ]
    normal_sales = [sale(cashier_id=i % 4) for i in range(400)]
    sales_df = create_df(spark, SALES.row_schema, normal_sales + anomalies * 200)
    catalog_df = create_df(spark, CATALOG, [(1, "чайник синий", "Посуда", 10.5, 6.0)])

    scored = collect_sorted(
        score_sales(sales_df, catalog_df), "score", "event_id", "main_reason"
    )
    assert {row[1:] for row in scored[-len(anomalies) :]} == {
        (name, name) for name in FEATURES
    }
    assert scored[-len(anomalies) - 1][0] < 0.1


def test_detects_contextual_anomalies(spark):
    night = utc("2025-03-01 03:00")
    normal_sales = [
        sale(**overrides)
        for overrides in ({}, {"cashier_id": 2, "discount": "0.3"}) * 100
    ]
    normal_sales += [sale(night, store_id=2) for _ in range(100)]
    anomalies = [
        sale(event_id="discount", discount="0.3"),
        sale(night, event_id="hour"),
    ]
    scored_df = score_sales(
        create_df(spark, SALES.row_schema, normal_sales + anomalies),
        create_df(spark, CATALOG, []),
    )
    reasons = collect_sorted(
        scored_df.filter("main_reason IS NOT NULL"), "event_id", "main_reason"
    )
    assert reasons == [("discount", "discount"), ("hour", "hour")]


def test_every_sale_gets_one_finite_score(spark, any_extract, sales):
    scores = collect_sorted(jobs.unusual_sales(spark, any_extract), "event_id", "score")
    assert [event_id for event_id, _ in scores] == sorted(
        {row["event_id"] for row in sales}
    )
    assert all(0 <= score < math.inf for _, score in scores)
