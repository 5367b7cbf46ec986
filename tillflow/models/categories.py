"""Naive Bayes classifier that predicts a product's category from the tokens in its name.

Counts are smoothed toward the category priors, so a token contributes only to the categories it
was observed with. The model is therefore a sparse table that Spark builds and joins like any
other, regardless of vocabulary size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    get,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    struct,
    when,
)

from tillflow.operators.joins import skew_join
from tillflow.workspace import materialize

# Pseudo-count added to each token, distributed according to the category priors.
SMOOTHING = 10.0
HOLDOUT_MODULUS = 5

# Appended to every name, so that names with no known token fall back to the most frequent category.
_ANY_NAME_TOKEN = ""
# Scores are summed as decimals, so that row order cannot change the outcome of a near tie.
_SCORE_TYPE = "decimal(18,9)"


def is_labelled() -> Column:
    """Return whether a product's category is neither null nor empty."""
    return coalesce("category", lit("")) != ""


def split_catalog(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the catalog into a labelled training set and the unlabelled or held-out products."""
    is_training = is_labelled() & (col("product_id") % HOLDOUT_MODULUS != 0)
    return catalog.filter(is_training), catalog.filter(~is_training)


def train_category_model(products: DataFrame) -> DataFrame:
    """Compute the ``weight`` of each ``word`` per ``category``, and the category's ``prior``."""
    total = products.agg(count("*")).scalar()
    share = (col("count") / total).alias("share")
    priors = materialize(
        products.groupBy("category").count().select("category", share), "shares"
    )

    tokens = products.select("category", explode(_words()).alias("word"))
    token_counts = skew_join(
        tokens.groupBy("word", "category").count(), priors, ["category"], ["word"]
    )
    top_category = priors.orderBy(desc("share"), "category").limit(1)
    fallback = top_category.withColumns({"word": lit(_ANY_NAME_TOKEN), "count": lit(0)})
    model = token_counts.unionByName(fallback).select(
        "word",
        "category",
        log1p(col("count") / (SMOOTHING * col("share")))
        .cast(_SCORE_TYPE)
        .alias("weight"),
        log("share").cast(_SCORE_TYPE).alias("prior"),
    )
    return materialize(model, "category-model")


def predict_categories(products: DataFrame, model: DataFrame) -> DataFrame:
    """Return each product's listed ``category`` and the one ``predicted`` from its name alone."""
    tokens = products.select(
        "product_id",
        col("category").alias("listed"),
        explode(array_append(_words(), _ANY_NAME_TOKEN)).alias("word"),
    )
    score = F.max("prior") + F.sum("weight")
    sort_key = when(score.isNotNull(), struct(-score, "category"))
    return (
        skew_join(tokens, model, ["word"], ["product_id"], "left")
        .groupBy("product_id", "listed", "category")
        .agg(sort_key.alias("candidate"))
        .groupBy("product_id", "listed")
        .agg(F.min("candidate")["category"].alias("predicted"))
        .withColumnRenamed("listed", "category")
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled products and the prediction accuracy on them."""
    is_correct = (col("predicted") == col("category")).cast("int")
    return predictions.filter(is_labelled()).agg(
        count("*").alias("held_out"), avg(is_correct).alias("accuracy")
    )


def _words() -> Column:
    """Split the product name into distinct lowercase tokens.

    The first token identifies the product type, so it is emitted again with a ``^`` prefix.
    """
    tokens = regexp_extract_all(lower("product_name"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return array_append(array_distinct(tokens), concat_ws("", lit("^"), get(tokens, 0)))
