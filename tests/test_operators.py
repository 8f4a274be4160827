"""Operators against plain-Python restatements: exact rounding, global row
numbers over several partitions, shares and top-n with ties."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.functions.numeric import percent, rounded_ratio
from marketlens.operators.ranking import with_global_row_number
from marketlens.operators.shares import top_n, with_share


def _expected(num: Decimal, den: Decimal, times: int, scale: int):
    if den == 0:
        return None
    exact = Fraction(num) * times / Fraction(den)
    step = Decimal(1).scaleb(-scale)
    sign = -1 if exact < 0 else 1
    # Half away from zero on the exact fraction: floor(|x| * 10^s + 1/2).
    q = (abs(exact.numerator) * 10 ** scale * 2 + exact.denominator) // (2 * exact.denominator)
    return (Decimal(sign * q) * step).quantize(step)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6)), min_size=1, max_size=40))
def test_rounded_ratio_is_exact(spark, pairs):
    rows = [(Decimal(a).scaleb(-2), Decimal(b).scaleb(-2)) for a, b in pairs]
    df = spark.createDataFrame(rows, "n decimal(20,2), d decimal(20,2)")
    got = df.select(rounded_ratio("n", "d", scale=2, precision=30, times=100).alias("p"),
                    rounded_ratio("n", "d", scale=6, precision=30).alias("m")).collect()
    for (n, d), r in zip(rows, got):
        assert r["p"] == _expected(n, d, 100, 2)
        assert r["m"] == _expected(n, d, 1, 6)


def test_rounding_half_away_from_zero_cases(spark):
    df = spark.createDataFrame([(201, 20000), (-1, 32), (1, 3), (2, 3), (0, 5), (5, 0), (None, 5)],
                               "n bigint, d bigint")
    got = [r[0] for r in df.select(percent("n", "d")).collect()]
    assert got == [Decimal("1.01"), Decimal("-3.13"), Decimal("33.33"), Decimal("66.67"), Decimal("0.00"),
                   None, None]


def test_global_row_number_matches_sort(spark):
    # A third of the rows share one value, so ties are broken by the key.
    rows = [(f"k{i:04d}", 7 if i % 3 == 0 else i % 50) for i in range(900)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(7)
    numbered, n = with_global_row_number(df, [F.col("v").desc(), F.col("k").asc()], "pos")
    assert n == 900
    got = [(r["k"], r["pos"]) for r in numbered.collect()]
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted(got, key=lambda r: r[1]) == [(k, i + 1) for i, (k, _) in enumerate(expected)]


def test_global_row_number_on_empty_input(spark):
    numbered, n = with_global_row_number(spark.createDataFrame([], "k string"), [F.col("k")], "pos")
    assert n == 0 and numbered.count() == 0


def test_share_and_top_n_ties(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), (None, 2), ("c", 1)], "g string, n bigint")
    shared = with_share(df, "n")
    assert {r["g"]: r["pct"] for r in shared.collect()} == {
        "a": Decimal("28.57"), "b": Decimal("28.57"), None: Decimal("28.57"), "c": Decimal("14.29")}
    assert [r["g"] for r in top_n(shared, 3, ["-n", "g"]).collect()] == ["a", "b", None]


def test_middle_values_match_sorting(spark):
    import random

    from marketlens.operators.quantiles import middle_values

    rng = random.Random(5)
    rows = [("hot", rng.randrange(-50, 5000)) for _ in range(1500)]
    rows += [(f"g{i % 7}", rng.randrange(0, 300)) for i in range(200)]
    rows += [(None, v) for v in (5, 1, 9, 9)] + [("one", 42), ("hot", None)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r["g"]: (r["n"], r["low"], r["high"]) for r in middle_values(df, ["g"], "v", bin_width=37).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    expected = {}
    for g, vs in groups.items():
        vs.sort()
        n = len(vs)
        expected[g] = (n, vs[(n + 1) // 2 - 1], vs[n // 2])
    assert got == expected
