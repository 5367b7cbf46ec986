import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from tests.rows import create_df, records
from tillflow.functions.money import cut_money, from_cents, to_cents, round_money
from tillflow.schemas import DOUBLE, struct

EDGE_CASE_AMOUNTS = [
    1.15,
    1.005,
    -0.129,
    -0.0,
    9999999.99,
    9999999.995,
    -1e7,
    1e300,
    math.inf,
    math.nan,
    None,
]


def cut(amount):
    return Decimal(math.trunc(amount * 100)) / 100


def rounded(amount):
    return Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def convert_or_none(convert, amount):
    if amount is None or not abs(amount) < 1e8:
        return None
    return convert(amount) if abs(convert(amount)) < 10**7 else None


def apply_conversion(spark, conversion, amounts):
    df = create_df(spark, struct(amount=DOUBLE), zip(amounts))
    return df.select(conversion(col("amount")).alias("money"))


@pytest.mark.parametrize(
    ("conversion", "by_hand"), [(cut_money, cut), (round_money, rounded)]
)
def test_conversion_matches_python_reference(spark, conversion, by_hand):
    rng = random.Random(2)
    random_amounts = (rng.uniform(-1, 1) * 10 ** rng.randrange(9) for _ in range(5000))
    amounts = EDGE_CASE_AMOUNTS + [
        round(amount, rng.randrange(5)) for amount in random_amounts
    ]
    actual = [
        row["money"] for row in records(apply_conversion(spark, conversion, amounts))
    ]
    assert actual == [convert_or_none(by_hand, amount) for amount in amounts]


def test_truncation_loses_a_cent_to_floating_point_error(spark):
    assert apply_conversion(spark, cut_money, [1.15]).head().money == Decimal("1.14")
    assert apply_conversion(spark, round_money, [1.15]).head().money == Decimal("1.15")


def test_money_round_trips_through_cents(spark):
    df = apply_conversion(spark, round_money, EDGE_CASE_AMOUNTS).withColumn(
        "back", from_cents(to_cents("money"))
    )
    assert all(row["back"] == row["money"] for row in records(df))
