"""Reorder points and order quantities that cover lead-time demand."""

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, greatest, lit, sqrt, unix_micros

from tillflow.functions.clock import DAY, to_utc, timestamp_literal, to_micros
from tillflow.functions.measures import stock_change, sum_units
from tillflow.operators.frames import (
    filter_not_null,
    filter_since,
    union_all,
    filter_until,
)


def find_products_to_reorder(
    movements: DataFrame,
    sales: DataFrame,
    as_of: datetime | None = None,
    history_days: int = 28,
    lead_time_days: int = 7,
    safety_factor: float = 1.65,
) -> DataFrame:
    """Return products with positive demand and stock below the reorder point, with units to order.

    The reorder point is the mean demand over ``lead_time_days`` plus ``safety_factor`` standard
    deviations of that demand; 1.65 gives a 95% service level. Demand is measured over the last
    ``history_days`` 24-hour periods, and a period without sales counts as 0.
    """
    as_of = to_utc(as_of)
    age_days = floor(
        (unix_micros(timestamp_literal(as_of)) - unix_micros("event_time"))
        / to_micros(DAY)
    )
    daily_sales = (
        filter_until(filter_since(sales, as_of - history_days * DAY), as_of)
        .filter(age_days < history_days)
        .groupBy("product_id", age_days)
        .agg(F.sum("quantity").alias("sold"))
    )
    changes = filter_until(movements, as_of).select(
        "product_id", stock_change().alias("change")
    )

    sold = col("sold").cast("double")
    demand = col("daily_demand")
    balance = col("balance")
    stddev = sqrt(greatest(col("mean_square") - demand * demand, lit(0.0)))
    reorder_point = demand * lead_time_days + stddev * (
        safety_factor * math.sqrt(lead_time_days)
    )
    return (
        filter_not_null(union_all([daily_sales, changes]), "product_id")
        .groupBy("product_id")
        .agg(
            sum_units("change").alias("balance"),
            (F.sum("sold") / history_days).alias("daily_demand"),
            (F.sum(sold * sold) / history_days).alias("mean_square"),
        )
        .select(
            "product_id", balance, demand, ceil(reorder_point).alias("reorder_point")
        )
        # A negative balance is a bookkeeping error and must not increase the order quantity.
        .withColumn("order_units", col("reorder_point") - greatest(balance, lit(0)))
        .filter((demand > 0) & (col("order_units") > 0))
    )
