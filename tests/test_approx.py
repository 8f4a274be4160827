"""Approximate and sampled jobs checked against exact answers within the
error each one promises."""

from __future__ import annotations

import math

import pyspark.sql.functions as F
import pytest

from marketlens import jobs
from marketlens.plans import reports, sampling
from marketlens.plans.delivery import positive_deliveries


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_customers_within_five_percent(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    est = {r["state"]: (r["customers_estimate"], r["orders"])
           for r in jobs.approx_customers_by_state(spark, d).collect()}
    exact = {r["state"]: (r["customers"], r["orders"]) for r in
             reports.active_customers_by_state(jobs.stage_orders(spark, d), n=None).collect()}
    assert est.keys() == exact.keys()
    staged = reports.active_orders(jobs.stage_orders(spark, d))
    rows = {r["state"]: r["n"] for r in staged.groupBy("state").agg(F.count(F.lit(1)).alias("n")).collect()}
    for state, (value, orders) in est.items():
        assert abs(value - exact[state][0]) <= 0.05 * exact[state][0]
        assert orders == rows[state]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_rank_bounds(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    values = {}
    for r in positive_deliveries(jobs.stage_orders(spark, d)).select("state", "delivery_days").collect():
        values.setdefault(r["state"], []).append(r["delivery_days"])
    got = jobs.approx_delivery_days_quantiles(spark, d).collect()
    assert {r["state"] for r in got} == set(values)
    for r in got:
        vals = values[r["state"]]
        n = len(vals)
        assert r["orders"] == n
        for p, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert v in vals
            below = sum(1 for x in vals if x < v)
            at_or_below = sum(1 for x in vals if x <= v)
            assert below <= math.ceil(p * n + 0.01 * n)
            assert at_or_below >= math.floor(p * n - 0.01 * n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_sellers_bounds(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    items = spark.read.parquet(f"{d}/order_items.parquet")
    counts = {r["seller_id"]: r["n"] for r in
              items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    got = {r["seller_id"]: r["lines_estimate"] for r in jobs.approx_top_sellers(spark, d).collect()}
    for seller, n in counts.items():
        if n >= 0.01 * total:
            assert seller in got
    for seller, est in got.items():
        assert counts[seller] >= 0.005 * total
        assert abs(est - counts[seller]) <= 0.001 * total


def test_frequent_values_finds_a_hot_key_among_many(spark):
    rows = [("hot",)] * 300 + [(f"k{i % 400}",) for i in range(600)]
    df = spark.createDataFrame(rows, "k string").repartition(4)
    got = {r["k"]: r["rows"] for r in sampling.frequent_values(df, "k", 0.3).collect()}
    assert got == {"hot": 300}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stratified_sample_sizes_and_repeatability(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    staged = jobs.stage_orders(spark, d)
    sample = jobs.stratified_order_sample(spark, d)
    again = jobs.stratified_order_sample(spark, d)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))
    sizes = {r["state"]: r["n"] for r in sample.groupBy("state").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in staged.groupBy("state").agg(F.count(F.lit(1)).alias("n")).collect():
        n, p = r["n"], 0.01
        k = sizes.get(r["state"], 0)
        assert abs(k - p * n) <= 3 * math.sqrt(n * p * (1 - p)) + 1
    assert sample.subtract(staged).count() == 0
    assert sample.count() == sample.select("order_id").distinct().count()
