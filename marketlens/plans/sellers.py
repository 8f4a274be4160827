"""Each sale with its seller's record as it stood at that moment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import sqltext
from marketlens.operators.sequences import sums_before

_COUNTS = ("earlier_orders", "delivered_orders", "late_orders", "reviews", "score")


def seller_track_record(items: DataFrame, orders: DataFrame, cleaned_reviews: DataFrame) -> DataFrame:
    """One row per order and seller: ``order_id``, ``seller_id``,
    ``purchased_at`` and what was known of the seller just before: earlier
    orders, how many of them had been delivered, how many of those late, their
    reviews answered so far and the mean score.

    Every fact becomes an event at the first moment that it could be known of
    an earlier sale, and the record is the sum of the events before a sale."""
    sales = (items.select("order_id", "seller_id").distinct()
             .join(orders.where("order_purchase_timestamp is not null").select(
                 "order_id", F.col("order_purchase_timestamp").alias("purchased_at"),
                 F.col("order_delivered_customer_date").alias("delivered_at"),
                 (F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")).alias("late")),
                 "order_id"))

    def events(rows: DataFrame, time: F.Column, **values: F.Column) -> DataFrame:
        return rows.where(time.isNotNull()).select(
            "seller_id", F.greatest("purchased_at", time).alias("at"),
            *(values.get(name, F.lit(0)).cast("long").alias(name) for name in _COUNTS))

    one = F.lit(1)
    reviewed = sales.join(cleaned_reviews.select("order_id", "review_score", "review_answer_timestamp"), "order_id")
    known = (events(sales, F.col("purchased_at"), earlier_orders=one)
             .unionByName(events(sales, F.col("delivered_at"), delivered_orders=one, late_orders=F.coalesce("late", F.lit(False))))
             .unionByName(events(reviewed, F.col("review_answer_timestamp"), reviews=one, score=F.col("review_score"))))
    record = sums_before(known, "seller_id", "at", {name: F.col(name) for name in _COUNTS}).withColumnRenamed("at", "purchased_at")
    return sales.join(record, ["seller_id", "purchased_at"]).select(
        "order_id", "seller_id", "purchased_at", *_COUNTS[:-1],
        (F.col("score") / F.nullif("reviews", F.lit(0).cast("long"))).alias("avg_score"))


SELLER_TRACK_RECORD_SQL = f"""
WITH {sqltext.CLEAN_REVIEWS_CTE.strip()},
sales AS (SELECT DISTINCT i.order_id, i.seller_id, order_purchase_timestamp AS t, order_delivered_customer_date AS d,
                 order_estimated_delivery_date AS e
          FROM order_items i JOIN shop_orders o USING (order_id) WHERE order_purchase_timestamp IS NOT NULL),
before AS (SELECT s.order_id, s.seller_id, s.t, count(p.order_id) AS earlier_orders,
                  count(*) FILTER (WHERE p.d < s.t) AS delivered_orders,
                  count(*) FILTER (WHERE p.d < s.t AND CAST(p.d AS DATE) > CAST(p.e AS DATE)) AS late_orders
           FROM sales s LEFT JOIN sales p ON p.seller_id = s.seller_id AND p.t < s.t GROUP BY ALL),
scores AS (SELECT s.order_id, s.seller_id, count(*) AS reviews, avg(review_score) AS avg_score
           FROM sales s JOIN sales p ON p.seller_id = s.seller_id AND p.t < s.t
           JOIN clean_reviews r ON r.order_id = p.order_id AND r.review_answer_timestamp < s.t GROUP BY ALL)
SELECT b.order_id, b.seller_id, b.t AS purchased_at, earlier_orders, delivered_orders, late_orders,
       COALESCE(reviews, 0) AS reviews, avg_score
FROM before b LEFT JOIN scores USING (order_id, seller_id)"""
