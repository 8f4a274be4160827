"""Approximate and sampled answers: sketch-based distinct counts, heavy
hitters with bounded memory, and a repeatable stratified sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.plans.reports import active_orders


def approx_customers_by_state(staged: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct people per state among active orders (HyperLogLog++,
    relative standard deviation ``relative_sd``), with exact order rows."""
    return active_orders(staged).groupBy("state").agg(
        F.approx_count_distinct("customer_key", rsd=relative_sd).cast("double").alias("customers_estimate"),
        F.count(F.lit(1)).alias("orders"))


#: Values a frequency sketch tracks: its counts are off by some 0.02 percent of all rows at most.
TRACKED_VALUES = 20_000


def frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Values of ``column`` held by about ``share`` of all rows or more, with
    estimated row counts, from one pass with Spark's frequency sketch.

    Values within a quarter below ``share`` may appear too, so none at the
    threshold is missed."""
    least = 0.75 * share
    sketch = F.expr(f"approx_top_k(`{column}`, {int(1 / least) + 1}, {TRACKED_VALUES}) "
                    f"FILTER (WHERE `{column}` IS NOT NULL)")
    found = df.agg(F.count("*").alias("total"), sketch.alias("top"))
    return (found.select("total", F.explode("top").alias("found")).where(F.col("found.count") >= least * F.col("total"))
            .select(F.col("found.item").alias(column), F.col("found.count").alias("rows")))


def approx_top_sellers(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``share`` of all order lines (repeated lines
    counted), found with a bounded-memory sketch."""
    return frequent_values(items, "seller_id", share).select(
        "seller_id", F.col("rows").alias("lines_estimate"))


def stratified_sample(df: DataFrame, stratum: str, fraction: float = 0.01, seed: int = 17,
                      key: str = "order_id") -> DataFrame:
    """Repeatable Bernoulli sample with the same ``fraction`` in every stratum.

    Each row is kept when a seeded hash of its stratum and key falls below
    ``fraction``, so the sample does not depend on partitioning, and the
    same seed and input always give the same rows.
    """
    bits = 53
    hashed = F.xxhash64(F.col(stratum), F.col(key), F.lit(seed)).bitwiseAND(F.lit((1 << bits) - 1))
    u = hashed.cast("double") / float(1 << bits)
    return df.where(u < fraction)
