"""Exact integer money arithmetic against Python integers."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stakeledger.functions.money import bps, mul_div, portion, round_half_up_div


def _trunc_div(a: int, b: int) -> int:
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 10**16),
            st.integers(0, 10**6),
            st.integers(-(10**12), 10**12).filter(lambda x: x != 0),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_mul_div_truncates_like_big_integers(spark, rows):
    df = spark.createDataFrame(rows, "a bigint, b bigint, c bigint")
    got = [r[0] for r in df.select(mul_div("a", "b", "c").alias("x")).collect()]
    assert got == [_trunc_div(a * b, c) for a, b, c in rows]


def test_mul_div_by_zero_is_null(spark):
    df = spark.createDataFrame([(5, 7, 0)], "a bigint, b bigint, c bigint")
    assert df.select(mul_div("a", "b", "c")).first()[0] is None


def test_portion_uses_basis_points_and_truncates(spark):
    # 955,691,714,936,240 units at 33.33 percent: the product overflows a long.
    df = spark.createDataFrame([(955_691_714_936_240, Decimal("33.33")), (19_999_999_999, Decimal("50.00"))], "a bigint, p decimal(5,2)")
    got = [r[0] for r in df.select(portion("a", "p")).collect()]
    assert got == [955_691_714_936_240 * 3333 // 10_000, 19_999_999_999 * 5000 // 10_000]
    assert df.select(bps("p")).first()[0] == 3333


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(-(10**15), 10**15), st.integers(-(10**9), 10**9).filter(lambda x: x != 0)), min_size=1, max_size=30))
def test_round_half_up_division(spark, rows):
    df = spark.createDataFrame(rows, "n bigint, d bigint")
    got = [r[0] for r in df.select(round_half_up_div(F.col("n"), F.col("d"))).collect()]
    want = [int((Decimal(n) / Decimal(d)).quantize(Decimal(1), rounding=ROUND_HALF_UP)) for n, d in rows]
    assert got == want
