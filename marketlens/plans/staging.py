"""Staging jobs: enriched orders, categorised products and cleaned reviews.

Seven reports read the enriched orders, so the join is done once here and
published as the staging table ``orders_enriched``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import sqltext
from marketlens.functions.dates import calendar_days
from marketlens.functions.text import cut_to_seconds, parse_score, readable_timestamp

DEFAULT_CATEGORY = "sem_categoria"


def stage_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders joined to their customer record, one row per joined order.

    Orders without a purchase time, or whose ``customer_id`` finds no customer
    row, drop out.  ``customer_key`` is the person (``customer_unique_id``);
    ``delivery_days`` counts calendar days from purchase to delivery and may
    be NULL, zero or negative.  Text is kept exactly as stored.

    Both sides grow with the data, so neither is hinted for broadcast; Spark
    (with adaptive execution) picks a broadcast only when a side measures
    below its broadcast threshold, and a sort-merge join otherwise.
    """
    o = (orders
         .where(F.col("order_purchase_timestamp").isNotNull())
         .select("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                 "order_delivered_customer_date", "order_estimated_delivery_date"))
    c = customers.select("customer_id", "customer_unique_id", "customer_state", "customer_city")
    joined = o.join(c, "customer_id", "inner")
    return joined.select(
        "order_id",
        F.col("customer_unique_id").alias("customer_key"),
        F.col("customer_state").alias("state"),
        F.col("customer_city").alias("city"),
        F.col("order_status").alias("status"),
        F.col("order_purchase_timestamp").alias("purchased_at"),
        F.col("order_delivered_customer_date").alias("delivered_at"),
        F.col("order_estimated_delivery_date").alias("estimated_at"),
        calendar_days("order_purchase_timestamp", "order_delivered_customer_date")
        .cast("int").alias("delivery_days"),
    )


def stage_products(products: DataFrame, translation: DataFrame,
                   default: str = DEFAULT_CATEGORY) -> DataFrame:
    """One category per product: the English name when the Portuguese name has
    an exact translation, else the Portuguese name, else ``default``.

    The lookup is one row per category name, a few dozen rows, and Spark
    broadcasts it on file size alone; the product side is never shuffled.
    """
    t = translation.select("product_category_name", "product_category_name_english")
    joined = products.select("product_id", "product_category_name").join(
        t, "product_category_name", "left")
    return joined.select(
        "product_id",
        F.coalesce("product_category_name_english", "product_category_name",
                   F.lit(default)).alias("category"),
    )


def review_checks(raw: DataFrame, min_score: int = 1, max_score: int = 5) -> DataFrame:
    """Typed review columns plus ``score_ok`` and ``timestamps_ok`` flags."""
    score = parse_score("review_score")
    return raw.select(
        "review_id", "order_id",
        score.alias("score_value"),
        F.coalesce(score.between(min_score, max_score), F.lit(False)).alias("score_ok"),
        cut_to_seconds("review_creation_date").alias("review_creation_date"),
        cut_to_seconds("review_answer_timestamp").alias("review_answer_timestamp"),
        (readable_timestamp("review_creation_date")
         & readable_timestamp("review_answer_timestamp")).alias("timestamps_ok"),
    )


def clean_reviews(raw: DataFrame, min_score: int = 1, max_score: int = 5) -> DataFrame:
    """Typed reviews from the review export.

    A row is kept when its score text is a signed whole number in
    ``[min_score, max_score]`` and both timestamps are empty or readable once
    cut to whole seconds.  Comments are dropped.  Repeated rows and ids stay:
    this job never deduplicates.
    """
    return kept_reviews(review_checks(raw, min_score, max_score))


def kept_reviews(checked: DataFrame) -> DataFrame:
    """The cleaned reviews of rows checked by :func:`review_checks`."""
    return (checked
            .where(F.col("score_ok") & F.col("timestamps_ok"))
            .select("review_id", "order_id",
                    F.col("score_value").alias("review_score"),
                    "review_creation_date", "review_answer_timestamp"))


def cleaning_counts(raw: DataFrame, min_score: int = 1, max_score: int = 5) -> DataFrame:
    """One row: rows read, kept, dropped for the score and dropped for a timestamp.

    A single pass with conditional counts; every source row is counted, so
    ``rows_read = rows_kept + dropped_score + dropped_timestamp``.
    """
    return check_counts(review_checks(raw, min_score, max_score))


def check_counts(checked: DataFrame) -> DataFrame:
    """Rows read, kept and dropped by reason, of rows checked by :func:`review_checks`."""
    return checked.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("score_ok") & F.col("timestamps_ok")).alias("rows_kept"),
        F.count_if(~F.col("score_ok")).alias("dropped_score"),
        F.count_if(F.col("score_ok") & ~F.col("timestamps_ok")).alias("dropped_timestamp"),
    )


STAGE_ORDERS_SQL = f"WITH {sqltext.STAGING_CTES} SELECT * FROM stage_orders"
STAGE_PRODUCTS_SQL = f"WITH {sqltext.STAGING_CTES} SELECT * FROM stage_products"
CLEAN_REVIEWS_SQL = f"WITH {sqltext.CLEAN_REVIEWS_CTE} SELECT * FROM clean_reviews"
CLEANING_COUNTS_SQL = f"""
WITH scored AS (SELECT *, {sqltext.SCORE_VALUE} AS score_value FROM reviews_raw),
checked AS (
    SELECT COALESCE(score_value BETWEEN 1 AND 5, false) AS score_ok,
           {sqltext.ts_ok('review_creation_date')} AND {sqltext.ts_ok('review_answer_timestamp')} AS ts_ok
    FROM scored)
SELECT count(*) AS rows_read,
       count(*) FILTER (WHERE score_ok AND ts_ok) AS rows_kept,
       count(*) FILTER (WHERE NOT score_ok) AS dropped_score,
       count(*) FILTER (WHERE score_ok AND NOT ts_ok) AS dropped_timestamp
FROM checked"""
