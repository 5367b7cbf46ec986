"""Model jobs over an extract.

Evaluation metrics are logged and written to the new directory ``output`` or the shared workspace.
"""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillflow.functions.clock import timestamp_literal
from tillflow.models.anomalies import score_sales
from tillflow.models.categories import (
    accuracy,
    train_category_model,
    predict_categories,
    split_catalog,
)
from tillflow.models.forecast import forecast_daily_sales, sum_squared_errors
from tillflow.models.recommendations import Recommender
from tillflow.models.segments import describe_segments, segment_customers
from tillflow.operators.frames import filter_since
from tillflow.sources.extract import (
    FIRST_TRAINING_DAY,
    LAST_TRAINING_DAY,
    EXTRACTED_AT,
    TRAINING_END,
    Extract,
)
from tillflow.workspace import materialize, make_unique_path, write_and_read_parquet

log = logging.getLogger(__name__)


def forecast_store_sales(
    spark: SparkSession,
    folder: str,
    first_day: date = FIRST_TRAINING_DAY,
    last_day: date = LAST_TRAINING_DAY,
    output: str | None = None,
) -> DataFrame:
    """Forecast each store's daily sales two weeks ahead and evaluate against the actuals."""
    forecasts = forecast_daily_sales(
        Extract(spark, folder).sales(), first_day, last_day
    )
    forecasts = materialize(forecasts, "forecasts")
    _report_metrics(sum_squared_errors(forecasts), "forecast-errors", output)
    return forecasts.select("store_id", "event_date", "actual", "forecast")


def predict_category(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict the categories of unlabelled and held-out products from their names."""
    training, to_predict = split_catalog(Extract(spark, folder).catalog())
    predictions = predict_categories(to_predict, train_category_model(training))
    predictions = materialize(predictions, "predicted-categories")
    _report_metrics(accuracy(predictions), "category-accuracy", output)
    return predictions


def customer_segments(
    spark: SparkSession,
    folder: str,
    as_of: datetime = EXTRACTED_AT,
    output: str | None = None,
) -> DataFrame:
    """Cluster the customers into five segments by recency, frequency and revenue."""
    segmented = segment_customers(Extract(spark, folder).sales(), as_of)
    _report_metrics(describe_segments(segmented), "segments", output)
    return segmented.drop("point")


def recommend_products(
    spark: SparkSession,
    folder: str,
    training_end: datetime = TRAINING_END,
    output: str | None = None,
) -> DataFrame:
    """Recommend to each customer ten products that they have not bought yet."""
    sales = Extract(spark, folder).sales()
    recommender = Recommender(
        sales.filter(col("event_time") < timestamp_literal(training_end))
    )
    recommendations = materialize(recommender.recommend(), "recommendations")
    hits = recommender.count_hits(recommendations, filter_since(sales, training_end))
    _report_metrics(hits, "recommendation-hits", output)
    return recommendations


def unusual_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Score each sale for anomalies in price, quantity, discount, total, hour and cashier."""
    extract = Extract(spark, folder)
    return score_sales(extract.sales(), extract.catalog())


def _report_metrics(metrics: DataFrame, label: str, output: str | None) -> None:
    """Write a small metrics DataFrame to Parquet and log its rows."""
    for row in write_and_read_parquet(
        metrics, output or make_unique_path(metrics.sparkSession, label)
    ).collect():
        log.info("%s: %s", label, row.asDict())
