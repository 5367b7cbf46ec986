"""Queries for the three dashboard panels and their chart series.

``as_of`` defaults to the current time. Windows have an inclusive start and no upper bound, so rows
from a POS terminal whose clock runs ahead are included. Redelivered events are not deduplicated.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    lit,
    row_number,
    sort_array,
    substring,
)

from tillflow.functions.clock import (
    DAY,
    HOUR,
    WEEK,
    floor_timestamp,
    to_utc,
    format_utc,
)
from tillflow.functions.measures import (
    incoming,
    is_outflow,
    is_supply,
    outgoing,
    revenue,
    total_quantity,
)
from tillflow.operators.frames import filter_not_null, filter_since, union_labelled
from tillflow.operators.ranking import top
from tillflow.schemas import BIGINT, INT, MONEY_SUM, TEXT, TIMESTAMP, struct

SALES_WINDOW = DAY
STOCK_WINDOW = WEEK
TOP_PRODUCTS_LIMIT = 5
RECENT_SALES_LIMIT = 10
# Lookback windows tried in order when searching for the latest sales.
_LOOKBACK_WINDOWS = [days * DAY for days in (1, 8, 64, 512)]

# Prefix added to product ids in stock chart labels.
PRODUCT_LABEL_PREFIX = "Товар "

PANELS_SCHEMA = struct(
    panel=TEXT,
    row_no=INT,
    event_time=TIMESTAMP,
    product_id=BIGINT,
    quantity=BIGINT,
    amount=MONEY_SUM,
    incoming=BIGINT,
    outgoing=BIGINT,
)


def latest_sales_order() -> list[Column]:
    """Return the sort order for the latest sales. Only duplicate rows can tie."""
    return [desc("event_time"), desc("event_id"), desc("processing_time")]


def aggregate_hourly_sales(
    sales: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Sum units and revenue by hour over the last 24 hours, omitting hours without sales."""
    return (
        filter_since(sales, to_utc(as_of) - SALES_WINDOW)
        .groupBy(floor_timestamp("event_time", HOUR).alias("hour"))
        .agg(total_quantity(), revenue())
    )


def hourly_sales(sales: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the hourly sales totals in chronological order."""
    return aggregate_hourly_sales(sales, as_of).orderBy("hour")


def aggregate_stock_by_product(
    movements: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Sum units in and out per product over the last week, and count unclassified rows."""
    classified_count = count_if(is_supply() | is_outflow())
    return (
        filter_not_null(
            filter_since(movements, to_utc(as_of) - STOCK_WINDOW), "product_id"
        )
        .groupBy("product_id")
        .agg(
            incoming(),
            outgoing(),
            (count("*") - classified_count).alias("unclassified_rows"),
        )
    )


def rank_products_by_volume(
    product_totals: DataFrame, limit: int = TOP_PRODUCTS_LIMIT
) -> DataFrame:
    """Return the top ``limit`` products by units in plus units out, breaking ties by lowest id."""
    order_by = [(col("incoming") + col("outgoing")).desc(), "product_id"]
    return top(
        product_totals.select("product_id", "incoming", "outgoing"), order_by, limit
    )


def top_products(movements: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """The five products with the most stock moved over the last week."""
    return rank_products_by_volume(aggregate_stock_by_product(movements, as_of))


def get_latest_sales(sales: DataFrame) -> DataFrame:
    """Return the ten latest sales, unformatted, with a ``rank`` column."""
    return top(sales, latest_sales_order(), RECENT_SALES_LIMIT)


def get_latest_sales_with_lookback(
    read_sales_since: Callable[[datetime | None], DataFrame],
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the ten latest sales, widening the lookback window until enough rows are found.

    ``read_sales_since`` must return at least the sales since the given time, or all sales for
    ``None``. ``as_of`` only sets where the search starts; it does not affect the result.
    """
    for start in (to_utc(as_of) - lookback for lookback in _LOOKBACK_WINDOWS):
        recent_sales = filter_since(read_sales_since(start), start)
        if recent_sales.limit(RECENT_SALES_LIMIT).count() == RECENT_SALES_LIMIT:
            return get_latest_sales(recent_sales)
    return get_latest_sales(read_sales_since(None))


def latest_sales(sales: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the ten latest sales in a table, scanning only as much history as needed."""
    return get_latest_sales_with_lookback(lambda _: sales, as_of)


def format_sale_records(recent_sales: DataFrame) -> DataFrame:
    """Format the latest sales for display, with price as a double and event time as a string."""
    return recent_sales.select(
        "rank",
        "product_id",
        "quantity",
        col("price").cast("double"),
        format_utc("event_time").alias("event_time"),
    )


def build_sales_series(hourly_totals: DataFrame) -> DataFrame:
    """Collect hourly sales into one row of parallel arrays.

    The same hour on different days has the same label but remains a separate data point.
    """
    return _collect_parallel_lists(
        hourly_totals,
        "hour",
        labels=substring(format_utc("hour"), -8, 5),
        quantity=col("total_quantity"),
        revenue=col("revenue").cast("double"),
    )


def build_stock_series(ranked_products: DataFrame) -> DataFrame:
    """Collect the top products into one row of parallel arrays."""
    return _collect_parallel_lists(
        ranked_products,
        "rank",
        products=concat(lit(PRODUCT_LABEL_PREFIX), col("product_id").cast("string")),
        incoming=col("incoming"),
        outgoing=col("outgoing"),
    )


def combine_panels(
    hourly_totals: DataFrame, ranked_products: DataFrame, recent_sales: DataFrame
) -> DataFrame:
    """Union the three panels into one DataFrame matching ``PANELS_SCHEMA``."""
    row_no = col("rank").alias("row_no")
    panels = {
        "sales": hourly_totals.select(
            row_number().over(Window.orderBy("hour")).alias("row_no"),
            col("hour").alias("event_time"),
            col("total_quantity").alias("quantity"),
            col("revenue").alias("amount"),
        ),
        "stock": ranked_products.select(row_no, "product_id", "incoming", "outgoing"),
        "recent": recent_sales.select(
            row_no, "event_time", "product_id", "quantity", col("price").alias("amount")
        ),
    }
    return union_labelled("panel", panels).select(*PANELS_SCHEMA.names)


def all_panels(
    sales: DataFrame, movements: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Compute all dashboard panels from the sales and stock movement tables."""
    as_of = to_utc(as_of)
    return combine_panels(
        aggregate_hourly_sales(sales, as_of),
        top_products(movements, as_of),
        latest_sales(sales, as_of),
    )


def _collect_parallel_lists(
    points: DataFrame, order_col: str, **series_cols: Column
) -> DataFrame:
    """Collect a chart's points into one row of parallel arrays, sorted by ``order_col``.

    The input is small enough for a single row: a day's hours or a handful of products.
    """
    point = F.struct(
        order_col, *(column.alias(name) for name, column in series_cols.items())
    )
    collected = points.agg(sort_array(collect_list(point)).alias("points"))
    return collected.select(*(col(f"points.{name}") for name in series_cols))
