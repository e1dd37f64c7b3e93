"""Tests for cent arithmetic, using Python's Decimal as the reference."""

import random
from decimal import ROUND_HALF_UP, Decimal
from math import inf, nan

from farehouse.functions.money import cents_to_amount, to_cents, revenue
from farehouse.session import create_local_df


def make_amounts_df(spark, amounts):
    return create_local_df(
        spark, [(value,) for value in amounts], "total_amount double"
    )


def test_to_cents_rounds_half_away_from_zero(spark):
    rng = random.Random(1)
    amounts = [
        0.005,
        -0.005,
        1.005,
        -2.675,
        0.1 + 0.2,
        -0.0,
        1e-300,
        999999999999.99,
        9.9e15,
    ]
    amounts += [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 13), rng.randint(0, 4))
        for _ in range(3000)
    ]
    actual = (
        make_amounts_df(spark, amounts)
        .select("total_amount", cents_to_amount(to_cents("total_amount")))
        .collect()
    )
    assert actual == [
        (value, Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for value in amounts
    ]


def test_invalid_amounts_become_null_and_are_excluded_from_revenue(spark):
    invalid_df = make_amounts_df(spark, [None, nan, inf, -inf, 1e16, -1e16])
    assert invalid_df.filter(to_cents("total_amount").isNotNull()).isEmpty()
    assert invalid_df.select(revenue()).first().revenue == 0


def test_sums_stay_exact_beyond_64_bits(spark):
    revenue_df = make_amounts_df(spark, [9e15] * 100 + [0.1] * 10 + [-0.01]).select(
        revenue()
    )
    assert revenue_df.dtypes == [("revenue", "decimal(28,2)")]
    assert revenue_df.first().revenue == Decimal("900000000000000000.99")
