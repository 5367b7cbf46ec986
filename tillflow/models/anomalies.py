"""Histogram-based anomaly scoring for sales.

Each feature of a sale is binned. Its surprisal is the log ratio of the most frequent bin's count
to its own bin's count within the same context, and a sale's score is the sum of its surprisals
(the histogram-based outlier score of Goldstein and Dengel, 2012). Missing values get their own
bin. Contexts let the score capture feature interactions: discount is conditioned on the cashier,
hour on the store, cashier on the store and shift, and quantity on the discount. Price is measured
relative to the list price.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    rint,
    stack,
    when,
    xxhash64,
)

from tillflow.functions.clock import hour_of_day
from tillflow.functions.measures import safe_divide
from tillflow.operators.joins import skew_join
from tillflow.operators.ranking import get_first_deliveries
from tillflow.workspace import materialize

FEATURES = ("price", "quantity", "discount", "total", "hour", "cashier")
# A feature is reported as a reason only if its bin is at least this many times rarer than the mode.
RARITY_THRESHOLD = 20

_REPORT_COLUMNS = ("event_time", "product_id", "store_id", "cashier_id")
_AMOUNT_COLUMNS = ("price", "quantity", "discount", "total")
_SHIFT_HOURS = 8
_OUTERMOST_BIN = 40.0
_MISSING_SENTINEL = -(2**62)


def score_sales(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return deduplicated sales with their ``score``, per-feature surprisal and ``main_reason``.

    A sale in the most frequent bin of every feature scores 0. ``main_reason`` is null unless a
    feature reaches ``RARITY_THRESHOLD``.
    """
    list_prices = catalog.select("product_id", col("price").alias("list_price"))
    events = get_first_deliveries(sales, *_REPORT_COLUMNS, *_AMOUNT_COLUMNS)
    enriched = skew_join(events, list_prices, ["product_id"], ["event_id"], "left")
    scored = materialize(
        enriched.withColumns(_bin_features()).drop("list_price"), "banded-sales"
    )

    model = materialize(_compute_surprisal(scored), "usual-sales")
    histogram_sizes = model.agg(
        *(count_if(col("aspect") == name) for name in FEATURES)
    ).head()
    for name, size in zip(FEATURES, histogram_sizes, strict=True):
        histogram = model.filter(col("aspect") == name).select(
            "context", "band", "surprise"
        )
        histogram = histogram.toDF(*_cell_columns(name), f"{name}_surprise")
        scored = skew_join(
            scored, histogram, _cell_columns(name), ["event_id"], lookup_rows=size
        )

    surprisals = {name: col(f"{name}_surprise") for name in FEATURES}
    max_surprisal = greatest(*surprisals.values())
    is_rare = max_surprisal >= math.log(RARITY_THRESHOLD)
    reasons = (
        when(is_rare & (surprisal == max_surprisal), name)
        for name, surprisal in surprisals.items()
    )
    return scored.select(
        "event_id",
        *_REPORT_COLUMNS,
        *_AMOUNT_COLUMNS,
        sum(surprisals.values()).alias("score"),
        coalesce(*reasons).alias("main_reason"),
        *surprisals.values(),
    )


def _cell_columns(feature: str) -> tuple[str, str]:
    return f"{feature}_context", f"{feature}_band"


def _bin_features() -> dict[str, Column]:
    """Build the context and bin columns for each feature."""
    price, quantity, discount, total = (
        col(name).cast("double") for name in _AMOUNT_COLUMNS
    )
    discount_bin = _band(discount * 10)
    hour = hour_of_day("event_time")
    cells = {
        "price": (lit(0), _log2_bin(safe_divide(price, col("list_price")))),
        "quantity": (discount_bin, _log2_bin(quantity)),
        "discount": (xxhash64("store_id", "cashier_id"), discount_bin),
        "total": (
            lit(0),
            _band(safe_divide(total, price * quantity * (1 - discount)) * 4),
        ),
        "hour": (col("store_id"), hour),
        "cashier": (
            xxhash64("store_id", floor(hour / _SHIFT_HOURS)),
            col("cashier_id"),
        ),
    }
    return {
        column: coalesce(value.cast("bigint"), lit(_MISSING_SENTINEL))
        for feature, cell in cells.items()
        for column, value in zip(_cell_columns(feature), cell, strict=True)
    }


def _band(value: Column) -> Column:
    """Round to the nearest integer bin, clamping extreme values to the two outermost bins."""
    clamped = greatest(least(value, lit(_OUTERMOST_BIN)), lit(-_OUTERMOST_BIN))
    return when(value.isNotNull(), rint(clamped))


def _log2_bin(value: Column) -> Column:
    """Bin on a log2 scale, assigning non-positive values to the lowest bin."""
    return when(value <= 0, -_OUTERMOST_BIN).otherwise(_band(log2(value)))


def _compute_surprisal(sales: DataFrame) -> DataFrame:
    stack_args = (arg for name in FEATURES for arg in (lit(name), *_cell_columns(name)))
    keys = ("aspect", "context", "band")
    counts = (
        sales.select(stack(lit(len(FEATURES)), *stack_args).alias(*keys))
        .groupBy(*keys)
        .count()
    )
    max_counts = counts.groupBy("aspect", "context").agg(F.max("count").alias("peak"))
    surprisal = log(col("peak") / col("count")).alias("surprise")
    return counts.join(max_counts, ["aspect", "context"]).select(*keys, surprisal)
