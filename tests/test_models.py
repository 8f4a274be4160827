"""Models and the forecast checked by their laws, against brute-force
restatements and against held-out baselines."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import audits, models
from marketlens.plans.delivery import delivered_with_estimate
from marketlens.plans.reviews import delay_bucket


def _auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    if not pos or not neg:
        return None
    wins = 0.0
    neg_sorted = sorted(neg)
    import bisect
    for p in pos:
        lo = bisect.bisect_left(neg_sorted, p)
        hi = bisect.bisect_right(neg_sorted, p)
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segments_law(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    staged = jobs.stage_orders(spark, d)
    items = spark.read.parquet(f"{d}/order_items.parquet")
    rfm = jobs.customer_rfm(spark, d)
    feats = {r["customer_key"]: np.array([r[c] for c in models.RFM])
             for r in models.standardized_rfm(rfm).collect()}
    seg = {r["customer_key"]: r["segment"] for r in models.customer_rfm_segments(staged, items).collect()}
    assert set(seg) == set(feats)
    k = len(set(seg.values()))
    distinct = len({tuple(v) for v in feats.values()})
    assert k == min(5, distinct) and set(seg.values()) == set(range(k))
    means = {s: np.mean([feats[p] for p in seg if seg[p] == s], axis=0) for s in range(k)}
    for p, v in feats.items():
        own = np.sum((v - means[seg[p]]) ** 2)
        assert all(own <= np.sum((v - means[s]) ** 2) + 1e-9 for s in means)


def test_segments_on_few_distinct_vectors(spark):
    # Made-up people: only two distinct feature vectors.
    rfm = spark.createDataFrame([(f"u{i}", 1 + i % 2, 1, 10.0) for i in range(6)],
                                "customer_key string, recency_days int, frequency long, monetary double")
    seg = models.customer_segments(rfm)
    assert sorted({r["segment"] for r in seg.collect()}) == [0, 1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_matches_least_squares(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    monthly = audits.incomplete_months(jobs.stage_orders(spark, d)).collect()
    kept = sorted((r["year_month"], r["orders"]) for r in monthly if not r["incomplete"])
    def idx(ym):
        return int(ym[:4]) * 12 + int(ym[5:]) - 1
    x = np.array([idx(ym) - idx(kept[0][0]) for ym, _ in kept], dtype=float)
    b, a = np.polyfit(x, np.array([n for _, n in kept], dtype=float), 1)
    last = max(idx(r["year_month"]) for r in monthly)
    expected = {f"{(last + h) // 12:04d}-{(last + h) % 12 + 1:02d}": a + b * (last + h - idx(kept[0][0]))
                for h in (1, 2, 3)}
    got = {r["year_month"]: r["forecast_orders"] for r in jobs.monthly_order_forecast(spark, d).collect()}
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        assert got[key] == pytest.approx(value, rel=1e-9, abs=1e-6)


def test_forecast_needs_two_months(spark):
    staged = spark.createDataFrame([("o1", "2017-01-05 10:00:00")], "order_id string, purchased_at string") \
        .withColumn("purchased_at", F.to_timestamp_ntz("purchased_at"))
    assert models.monthly_order_forecast(staged).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_delivery_model_beats_state_baseline(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    staged = jobs.stage_orders(spark, sf001)
    rows = (delivered_with_estimate(staged)
            .select("order_id", "state", (F.to_date("delivered_at") > F.to_date("estimated_at")).alias("late")))
    train = rows.where(~models.is_test_row())
    rates = {r["state"]: r["rate"] for r in train.groupBy("state").agg(
        F.avg(F.col("late").cast("double")).alias("rate")).collect()}
    overall = train.agg(F.avg(F.col("late").cast("double"))).first()[0]
    test = {r["order_id"]: (r["state"], r["late"]) for r in rows.where(models.is_test_row()).collect()}
    scored = {r["order_id"]: r["p_late"] for r in jobs.late_delivery_model(spark, sf001).collect()}
    assert scored.keys() == test.keys()
    assert all(0.0 <= p <= 1.0 for p in scored.values())
    ids = sorted(test)
    labels = [test[i][1] for i in ids]
    model_auc = _auc([scored[i] for i in ids], labels)
    base_auc = _auc([rates.get(test[i][0], overall) for i in ids], labels)
    assert model_auc >= base_auc - 0.01


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_low_score_model_beats_bucket_baseline(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    staged = jobs.stage_orders(spark, sf001)
    reviews = jobs.clean_reviews(spark, sf001)
    has = F.col("delivered_at").isNotNull() & F.col("estimated_at").isNotNull()
    bucket = F.when(has, delay_bucket(F.date_diff(F.to_date("delivered_at"), F.to_date("estimated_at")))) \
        .otherwise("undelivered")
    rows = (reviews.join(staged.select("order_id", "delivered_at", "estimated_at"), "order_id")
            .select("review_id", "order_id", bucket.alias("bucket"),
                    (F.col("review_score") <= 2).alias("low")))
    train = rows.where(~models.is_test_row())
    rates = {r["bucket"]: r["rate"] for r in train.groupBy("bucket").agg(
        F.avg(F.col("low").cast("double")).alias("rate")).collect()}
    test = [(r["review_id"], r["order_id"], r["bucket"], r["low"]) for r in rows.where(models.is_test_row()).collect()]
    scored = jobs.low_score_model(spark, sf001).collect()
    assert len(scored) == len(test)
    by_key = {}
    for r in scored:
        by_key.setdefault((r["review_id"], r["order_id"]), []).append(r["p_low"])
    scores, base, labels = [], [], []
    for review_id, order_id, b, low in test:
        scores.append(by_key[(review_id, order_id)].pop())
        base.append(rates.get(b, 0.0))
        labels.append(low)
    assert _auc(scores, labels) >= _auc(base, labels) - 0.01
