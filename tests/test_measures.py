"""Exact sums, and exact rounding of the per-hit average."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from loglens.functions.measures import avg_half_up, half_sums, joined_halves


def _expected(total: int, count: int):
    if count <= 0:
        return None
    q = Fraction(total, count)
    # Half away from zero at two decimals, on the exact quotient.
    sign = -1 if q < 0 else 1
    cents = (abs(q) * 100 + Fraction(1, 2)).__floor__()
    return float(Fraction(sign * cents, 100))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-9 * 10**18, 9 * 10**18), st.integers(1, 4 * 10**16)) | st.tuples(st.integers(-10**13, 10**13), st.integers(0, 10**9)), min_size=1, max_size=40))
def test_average_is_half_up_on_the_exact_quotient(spark, pairs):
    df = spark.createDataFrame(pairs, "total long, n long")
    got = [r[0] for r in df.select(avg_half_up(df["total"], df["n"])).collect()]
    for (total, count), value in zip(pairs, got):
        want = _expected(total, count)
        assert (value is None) == (want is None)
        if want is not None:
            assert value == float(want)


def test_known_values(spark):
    df = spark.createDataFrame([(201, 200), (1, 3), (2, 3), (-201, 200), (5, 0), (0, 7),
                                (2 * 10**17, 10**12), (1663287009772062, 92831572943)], "total long, n long")
    got = [r[0] for r in df.select(avg_half_up(df["total"], df["n"])).collect()]
    assert got == [1.01, 0.33, 0.67, -1.01, None, 0.0, 200000.0, 17917.26]
    assert float(Decimal("1.005").quantize(Decimal("0.01"), ROUND_HALF_UP)) == got[0]


def test_sums_in_halves_are_exact(spark):
    groups = {1: [2**63 - 1] * 5, 2: [-(2**63), -7, 5 * 2**32 + 3], 3: [2**32 - 1, 1, None], 4: [None, None], 5: [-1, 0]}
    df = spark.createDataFrame([(k, n) for k, numbers in groups.items() for n in numbers], "k int, n long")
    upper, lower = half_sums("n")
    sums = df.groupBy("k").agg(upper.alias("u"), lower.alias("l")).select("k", joined_halves("u", "l"))
    known = {k: [n for n in numbers if n is not None] for k, numbers in groups.items()}
    assert {k: total for k, total in sums.collect()} == {k: sum(numbers) if numbers else None for k, numbers in known.items()}
