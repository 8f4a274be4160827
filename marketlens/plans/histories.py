"""What people did one after the other: where they lived, what they bought
next and how soon they came back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import sqltext
from marketlens.functions.text import normalize_city, normalize_state
from marketlens.operators.sequences import with_neighbours

_ORDER = ("purchased_at", "order_id")


def customer_location_history(staged_orders: DataFrame) -> DataFrame:
    """One row per person and period in which all their orders came from one
    city and state: ``customer_key``, ``period`` (from 1), ``city``, ``state``,
    ``valid_from``, ``valid_to`` (NULL for the last) and ``orders``.

    Places are compared without case, accents and extra blanks; orders without
    a city or state are left out."""
    placed = (staged_orders.select("customer_key", *_ORDER, normalize_city("city").alias("city"),
                                   normalize_state("state").alias("state"))
              .where("city is not null and state is not null"))
    day, place = F.to_date("purchased_at"), F.struct("city", "state")
    moves = (with_neighbours(placed, "customer_key", day, _ORDER, place)
             .where(F.col("previous").isNull() | (F.col("previous") != place))
             .select("customer_key", *_ORDER, "city", "state", F.col("position").alias("order_no"),
                     F.col("total").alias("all_orders")))
    periods = with_neighbours(moves, "customer_key", day, _ORDER, F.struct("purchased_at", "order_no"))
    return periods.select(
        "customer_key", F.col("position").cast("int").alias("period"), "city", "state",
        F.col("purchased_at").alias("valid_from"), F.col("next.purchased_at").alias("valid_to"),
        (F.coalesce("next.order_no", F.col("all_orders") + 1) - F.col("order_no")).alias("orders"))


def next_purchase_categories(items: DataFrame, staged_products: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """``from_category``, ``to_category``, ``steps`` and ``share``: in how many
    steps from an order to the same person's next one the earlier holds the
    one and the later the other, and their part of all steps from the one."""
    held = (items.select("order_id", "product_id").distinct().join(staged_products, "product_id")
            .groupBy("order_id").agg(F.collect_set("category").alias("categories")))
    orders = staged_orders.select("customer_key", *_ORDER).join(held, "order_id")
    steps = (with_neighbours(orders, "customer_key", F.to_date("purchased_at"), _ORDER, F.struct("categories"))
             .where("next is not null")
             .select(F.explode("categories").alias("from_category"), F.col("next.categories").alias("to")))
    # A NULL marks the step itself, so one grouping counts the steps and all of them.
    pairs = (steps.select("from_category", F.explode(F.concat("to", F.array(F.lit(None)))).alias("to_category"))
             .groupBy("from_category", "to_category").agg(F.count(F.lit(1)).alias("steps")))
    everything = F.max(F.when(F.col("to_category").isNull(), F.col("steps"))).over(Window.partitionBy("from_category"))
    return (pairs.withColumn("share", F.col("steps") / everything).where("to_category is not null"))


def repurchase_curve(staged_orders: DataFrame) -> DataFrame:
    """How many people had bought again so many days after their first
    delivery, apart for first deliveries that came late and on time:
    ``first_delivery``, ``days``, ``at_risk``, ``returned`` and
    ``returned_share``.

    People who haven't returned count until the last purchase of all, so that
    recent customers aren't taken for lost ones (a product-limit estimate)."""
    latest = staged_orders.select(F.max("purchased_at")).scalar()
    order = F.struct(*_ORDER, "status", "delivered_at", "estimated_at")
    first = (staged_orders.groupBy("customer_key").agg(F.min(order).alias("first")).select("customer_key", "first.*")
             .where("status = 'delivered' and delivered_at is not null and estimated_at is not null"))
    later = (staged_orders.select("customer_key", F.col("purchased_at").alias("again"), F.col("order_id").alias("again_id"))
             .join(first.select("customer_key", "order_id", "delivered_at"), "customer_key")
             .where("again > delivered_at and again_id != order_id")
             .groupBy("customer_key").agg(F.min("again").alias("again")))
    followed = (first.join(later, "customer_key", "left")
                .select(F.when(F.to_date("delivered_at") > F.to_date("estimated_at"), "late").otherwise("on_time")
                        .alias("first_delivery"), F.col("again").isNotNull().alias("back"),
                        F.date_diff(F.to_date(F.coalesce("again", latest)), F.to_date("delivered_at")).alias("days"))
                .where("days >= 0"))
    per_day = followed.groupBy("first_delivery", "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("back").alias("returned"))
    by_day = Window.partitionBy("first_delivery").orderBy("days")
    at_risk = per_day.withColumn("at_risk", F.sum("n").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    # One row per day of the calendar, so a list of the days so far is short.
    factors = F.collect_list(1 - F.col("returned") / F.col("at_risk")).over(by_day)
    return (at_risk.where("returned > 0")
            .withColumn("returned_share", 1 - F.aggregate(factors, F.lit(1.0), lambda left, factor: left * factor))
            .select("first_delivery", "days", "at_risk", "returned", "returned_share"))


NEXT_PURCHASE_CATEGORIES_SQL = f"""
WITH {sqltext.STAGING_CTES},
held AS (SELECT o.customer_key, o.purchased_at, o.order_id, list_sort(list(DISTINCT p.category)) AS cats
         FROM stage_orders o JOIN order_items i ON i.order_id = o.order_id
         JOIN stage_products p ON p.product_id = i.product_id GROUP BY ALL),
steps AS (SELECT cats, lead(cats) OVER (PARTITION BY customer_key ORDER BY purchased_at, order_id) AS later FROM held),
froms AS (SELECT unnest(cats) AS from_category, later FROM steps WHERE later IS NOT NULL),
pairs AS (SELECT from_category, unnest(later) AS to_category FROM froms)
SELECT from_category, to_category, count(*) AS steps, count(*) / any_value(n) AS share
FROM pairs JOIN (SELECT from_category, count(*) AS n FROM froms GROUP BY 1) USING (from_category) GROUP BY 1, 2"""

REPURCHASE_CURVE_SQL = f"""
WITH {sqltext.STAGING_CTES},
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_key ORDER BY purchased_at, order_id) AS n FROM stage_orders),
firsts AS (SELECT * FROM ranked WHERE n = 1 AND status = 'delivered' AND delivered_at IS NOT NULL AND estimated_at IS NOT NULL),
back AS (SELECT f.customer_key, min(o.purchased_at) AS again FROM firsts f
         JOIN ranked o ON o.customer_key = f.customer_key AND o.n > 1 AND o.purchased_at > f.delivered_at GROUP BY 1),
people AS (SELECT CASE WHEN CAST(delivered_at AS DATE) > CAST(estimated_at AS DATE) THEN 'late' ELSE 'on_time' END AS first_delivery,
                  again IS NOT NULL AS returned,
                  date_diff('day', CAST(delivered_at AS DATE),
                            CAST(COALESCE(again, (SELECT max(purchased_at) FROM stage_orders)) AS DATE)) AS days
           FROM firsts LEFT JOIN back USING (customer_key)),
per_day AS (SELECT first_delivery, days, count(*) AS n, count(*) FILTER (WHERE returned) AS returned
            FROM people WHERE days >= 0 GROUP BY 1, 2),
risk AS (SELECT *, CAST(sum(n) OVER (PARTITION BY first_delivery ORDER BY days DESC) AS BIGINT) AS at_risk FROM per_day)
SELECT first_delivery, CAST(days AS INTEGER) AS days, at_risk, returned,
       1 - product(1 - returned / at_risk) OVER (PARTITION BY first_delivery ORDER BY days) AS returned_share
FROM risk WHERE returned > 0"""
