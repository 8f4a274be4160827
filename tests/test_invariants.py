"""Results do not depend on how Spark partitions the work: the same jobs
with one shuffle partition and with many, over small input splits."""

from __future__ import annotations

import pytest

from marketlens import jobs
from tests.conftest import assert_same_rows

JOBS = ["payment_mix", "top_categories", "monthly_growth", "top_sellers", "audit_duplicate_rows",
        "seller_revenue_concentration", "delivery_days_quantiles", "product_copurchase_pairs",
        "comment_word_counts", "top_products_per_category", "approx_top_sellers", "stratified_order_sample",
        "zip_centroids", "cohort_retention"]


def _run(spark, folder, name, partitions, split_bytes):
    keys = {"spark.sql.shuffle.partitions": str(partitions),
            "spark.sql.files.maxPartitionBytes": str(split_bytes),
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        return [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", JOBS)
def test_same_result_with_any_partitioning(spark, sf001, name):
    few = _run(spark, sf001, name, 1, 128 * 1024 * 1024)
    many = _run(spark, sf001, name, 13, 16 * 1024)
    assert_same_rows(many, few)
