"""Decimal rules against Python's decimal arithmetic (half away from zero)."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Context, Decimal, localcontext

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from ledgerspark.functions.amounts import implied_rate, prorate, vat_from_gross

CENTS = st.integers(min_value=-10**11, max_value=10**11)
NONZERO = CENTS.filter(lambda x: x != 0)


def q(x: Decimal, places: int) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def expected_prorate(amount: Decimal, part: Decimal, total: Decimal) -> Decimal:
    with localcontext(Context(prec=80, rounding=ROUND_HALF_UP)):
        share = q(part / total, 20)
        return q(q(amount * share, 6), 2)


MONEY_LIMIT = Decimal("1e16")


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(CENTS, CENTS, NONZERO), min_size=1, max_size=40))
def test_prorate_rounds_share_then_six_then_two_places(spark, rows):
    data = [(Decimal(a).scaleb(-2), Decimal(p).scaleb(-2), Decimal(t).scaleb(-2)) for a, p, t in rows]
    fits = [r for r in data if abs(expected_prorate(*r)) < MONEY_LIMIT]
    schema = "a decimal(18,2), p decimal(18,2), t decimal(28,2)"
    if fits:
        df = spark.createDataFrame(fits, schema)
        got = [r[0] for r in df.select(prorate(F.col("a"), F.col("p") / F.col("t"))).collect()]
        assert got == [expected_prorate(a, p, t) for a, p, t in fits]
    overflow = [r for r in data if abs(expected_prorate(*r)) >= MONEY_LIMIT]
    if overflow:
        # a split amount that does not fit money fails the job instead of wrapping
        df = spark.createDataFrame(overflow[:1], schema)
        with pytest.raises(ArithmeticException):
            df.select(prorate(F.col("a"), F.col("p") / F.col("t"))).collect()


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(CENTS, min_size=1, max_size=40), st.sampled_from(["0.23", "0.08", "0.05"]))
def test_vat_is_gross_times_rate_over_one_plus_rate(spark, grosses, rate):
    data = [(Decimal(g).scaleb(-2),) for g in grosses]
    r = Decimal(rate)
    df = spark.createDataFrame(data, "g decimal(18,2)")
    got = [x[0] for x in df.select(vat_from_gross(F.col("g"), r)).collect()]
    with localcontext(Context(prec=80, rounding=ROUND_HALF_UP)):
        want = [q(q(g * r / (1 + r), 8), 2) for (g,) in data]
    assert got == want


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(CENTS, NONZERO), min_size=1, max_size=40))
def test_implied_rate_is_absolute_quotient_to_four_places(spark, rows):
    data = [(Decimal(b).scaleb(-2), Decimal(a).scaleb(-2)) for b, a in rows]
    data = [(b, a) for b, a in data if abs(b / a) < Decimal("1e13")]
    if not data:
        return
    df = spark.createDataFrame(data, "b decimal(18,2), a decimal(18,2)")
    got = [x[0] for x in df.select(implied_rate(F.col("b"), F.col("a"))).collect()]
    with localcontext(Context(prec=80, rounding=ROUND_HALF_UP)):
        want = [abs(q(q(b / a, 20), 4)) for b, a in data]
    assert got == want
