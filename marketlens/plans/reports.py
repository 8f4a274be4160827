"""The business reports over raw, staged and cleaned tables.

Every function takes DataFrames and returns a DataFrame; nothing is
collected.  Ratios are rounded once, half away from zero, from exact values.
Top-n cuts break ties on the group key so results are repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import sqltext
from marketlens.functions.dates import month_label, year_month, year_range
from marketlens.functions.numeric import exact_mean, percent, rounded_ratio
from marketlens.operators.shares import sort_keys, top_n, with_previous, with_share

INACTIVE_STATUSES = ("canceled", "unavailable")
DELIVERED = "delivered"


def payment_mix(payments: DataFrame) -> DataFrame:
    """Payment rows and value per payment type, with each type's share of rows.

    Types compare exactly and NULL is its own group.  Ordered by rows
    descending, then type.
    """
    grouped = payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("payment_value").alias("total_value"),
    )
    return (with_share(grouped, "transactions")
            .orderBy(*sort_keys(["-transactions", "payment_type"])))


def repeat_purchase_rate(staged: DataFrame) -> DataFrame:
    """People (``customer_key``) with one order and with several, and the
    share who ordered again.  Counts are 0 and the share NULL on empty input."""
    per_person = staged.groupBy("customer_key").agg(
        F.count_distinct("order_id").alias("orders"))
    summary = per_person.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("orders") == 1).alias("one_time_customers"),
        F.count_if(F.col("orders") > 1).alias("repeat_customers"),
    )
    return summary.withColumn("repeat_pct", percent("repeat_customers", "customers"))


def active_orders(staged: DataFrame, exclude: Sequence[str] = INACTIVE_STATUSES) -> DataFrame:
    """Staged orders with a status that is not NULL and not in ``exclude``."""
    return staged.where(F.col("status").isNotNull() & ~F.col("status").isin(*exclude))


def active_customers_by_state(staged: DataFrame, exclude: Sequence[str] = INACTIVE_STATUSES,
                              n: int | None = 10) -> DataFrame:
    """The ``n`` states with most distinct people among active orders.

    The share's denominator is the sum of per-state people over all states,
    taken before the cut, so a person ordering from two states counts twice.
    """
    grouped = active_orders(staged, exclude).groupBy("state").agg(
        F.count_distinct("customer_key").alias("customers"),
        F.count_distinct("order_id").alias("orders"),
    )
    shared = with_share(grouped, "customers").select("state", "customers", "orders", "pct")
    if n is None:
        return shared
    return top_n(shared, n, ["-customers", "state"])


def orders_per_month(staged: DataFrame) -> DataFrame:
    """Distinct orders per purchase month ``yyyy-MM``."""
    return (staged.groupBy(year_month("purchased_at").alias("year_month"))
            .agg(F.count_distinct("order_id").alias("orders")))


def peak_months(staged: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` purchase months with most distinct orders, any status,
    labelled like ``November/2017``."""
    monthly = orders_per_month(staged)
    first_day = F.to_date(F.concat(F.col("year_month"), F.lit("-01")))
    labelled = monthly.select("year_month", "orders", month_label(first_day).alias("month_label"))
    return top_n(labelled, n, ["-orders", "year_month"])


def delivered_lines(items: DataFrame, staged: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Order lines (repeated rows kept) of staged orders with ``status``."""
    orders = staged.where(F.col("status") == status).select("order_id", "purchased_at")
    return items.join(orders, "order_id", "inner")


def category_sales(items: DataFrame, products: DataFrame, staged: DataFrame,
                   status: str = DELIVERED) -> DataFrame:
    """Lines and item revenue per category for orders with ``status``.

    Lines are first summed per product, so the product lookup join sees one
    row per product sold instead of one per line.
    """
    per_product = (delivered_lines(items.select("order_id", "product_id", "price"), staged, status)
                   .groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue")))
    return (per_product.join(products.select("product_id", "category"), "product_id", "inner")
            .groupBy("category")
            .agg(F.sum("lines").alias("items_sold"),
                 F.sum("revenue").cast("decimal(20,2)").alias("revenue")))


def top_categories(items: DataFrame, products: DataFrame, staged: DataFrame,
                   status: str = DELIVERED, n: int | None = 10) -> DataFrame:
    """The ``n`` categories with most lines sold in delivered orders, with
    revenue (price only), mean price and share of all lines."""
    grouped = category_sales(items, products, staged, status).select(
        "category", "items_sold", "revenue",
        exact_mean("revenue", "items_sold", precision=14, scale=6).alias("avg_price"))
    shared = with_share(grouped, "items_sold")
    if n is None:
        return shared
    return top_n(shared, n, ["-items_sold", "category"])


def monthly_growth(staged: DataFrame, years: tuple[int, int] = (2017, 2018)) -> DataFrame:
    """Distinct orders per month within ``years`` and the change against the
    previous month present; the year filter comes before the previous row is
    taken, and missing months are not filled."""
    monthly = orders_per_month(staged.where(year_range("purchased_at", *years)))
    with_prev = with_previous(monthly, "orders", "year_month", "prev_orders")
    change = F.col("orders") - F.col("prev_orders")
    return (with_prev
            .select("year_month", "orders", "prev_orders", change.alias("change"),
                    rounded_ratio(change, F.col("prev_orders"), scale=2, precision=12,
                                  times=100).alias("growth_pct"))
            .orderBy("year_month"))


def delivery_time_by_state(staged: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Count, mean, minimum and maximum positive delivery days per state;
    same-day and negative deliveries are left out.  Slowest first."""
    rows = staged.where((F.col("status") == status) & (F.col("delivery_days") > 0))
    grouped = rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum("delivery_days").alias("total_days"),
        F.min("delivery_days").alias("min_days"),
        F.max("delivery_days").alias("max_days"),
    )
    return (grouped
            .select("state", "delivered_orders",
                    exact_mean("total_days", "delivered_orders").alias("avg_days"),
                    "min_days", "max_days")
            .orderBy(*sort_keys(["-avg_days", "state"])))


def order_status_mix(staged: DataFrame) -> DataFrame:
    """Staged orders and their share per exact status text."""
    grouped = staged.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))
    return with_share(grouped, "orders").orderBy(*sort_keys(["-orders", "status"]))


def seller_sales(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Orders, lines and revenue per known seller, every order status.

    Lines are summed per (seller, order) before the seller lookup, so a
    seller holding a large share of all lines adds one row per order to the
    join, and the lookup joins one row per seller.  The result is summed
    again by seller and location, which only matters if a seller id were
    listed twice.
    """
    per_order = (items.groupBy("seller_id", "order_id")
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue")))
    per_seller = per_order.groupBy("seller_id").agg(
        F.count("order_id").alias("orders"),
        F.sum("lines").alias("items_sold"),
        F.sum("revenue").alias("revenue"))
    located = per_seller.join(
        sellers.select("seller_id", "seller_state", "seller_city"), "seller_id", "inner")
    return located.groupBy("seller_id", "seller_state", "seller_city").agg(
        F.max("orders").alias("orders"), F.sum("items_sold").alias("items_sold"),
        F.sum("revenue").alias("revenue"))


def top_sellers(items: DataFrame, sellers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sellers with the highest summed item price, with location,
    orders, lines and mean price per line."""
    sales = seller_sales(items, sellers).select(
        "seller_id", "seller_state", "seller_city", "orders", "items_sold",
        F.col("revenue").cast("decimal(15,2)").alias("revenue"),
        exact_mean("revenue", "items_sold", precision=10, scale=2).alias("avg_item_price"))
    return top_n(sales, n, ["-revenue", "seller_id"])


def review_score_mix(reviews: DataFrame) -> DataFrame:
    """Cleaned reviews and their share per score, highest score first."""
    grouped = (reviews.groupBy(F.col("review_score").alias("score"))
               .agg(F.count(F.lit(1)).alias("reviews")))
    return with_share(grouped, "reviews").orderBy(F.col("score").desc_nulls_last())


def satisfaction_summary(reviews: DataFrame) -> DataFrame:
    """One row: reviews, mean score, satisfied (4-5), neutral (3) and
    dissatisfied (1-2) counts and shares.  Shares are NULL on empty input."""
    summary = reviews.agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("review_score").alias("score_total"),
        F.count_if(F.col("review_score") >= 4).alias("satisfied"),
        F.count_if(F.col("review_score") == 3).alias("neutral"),
        F.count_if(F.col("review_score") <= 2).alias("dissatisfied"),
    )
    return summary.select(
        "reviews",
        exact_mean("score_total", "reviews", precision=5).alias("avg_score"),
        "satisfied", "neutral", "dissatisfied",
        percent("satisfied", "reviews").alias("satisfied_pct"),
        percent("dissatisfied", "reviews").alias("dissatisfied_pct"),
    )


# DuckDB statements of the same reports, used by the tests.
_STAGING = sqltext.STAGING_CTES

PAYMENT_MIX_SQL = f"""
SELECT payment_type, count(*) AS transactions,
       CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_value,
       {sqltext.pct('count(*)', 'sum(count(*)) OVER ()')} AS pct
FROM payments GROUP BY payment_type
ORDER BY transactions DESC, payment_type ASC NULLS LAST"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH {_STAGING},
per_person AS (SELECT customer_key, count(DISTINCT order_id) AS n FROM stage_orders GROUP BY customer_key)
SELECT count(*) AS customers,
       count(*) FILTER (WHERE n = 1) AS one_time_customers,
       count(*) FILTER (WHERE n > 1) AS repeat_customers,
       {sqltext.pct('count(*) FILTER (WHERE n > 1)', 'count(*)')} AS repeat_pct
FROM per_person"""

ACTIVE_CUSTOMERS_BY_STATE_SQL = f"""
WITH {_STAGING},
g AS (SELECT state, count(DISTINCT customer_key) AS customers, count(DISTINCT order_id) AS orders
      FROM stage_orders
      WHERE status IS NOT NULL AND status NOT IN ('canceled', 'unavailable')
      GROUP BY state)
SELECT state, customers, orders, {sqltext.pct('customers', 'sum(customers) OVER ()')} AS pct
FROM g ORDER BY customers DESC, state ASC NULLS LAST LIMIT 10"""

PEAK_MONTHS_SQL = f"""
WITH {_STAGING}
SELECT strftime(purchased_at, '%Y-%m') AS year_month, count(DISTINCT order_id) AS orders,
       strftime(min(purchased_at), '%B') || '/' || CAST(year(min(purchased_at)) AS VARCHAR) AS month_label
FROM stage_orders GROUP BY 1 ORDER BY orders DESC, year_month LIMIT 15"""

TOP_CATEGORIES_SQL = f"""
WITH {_STAGING},
g AS (SELECT p.category, count(*) AS items_sold, CAST(sum(i.price) AS DECIMAL(20,2)) AS revenue
      FROM order_items i JOIN stage_products p ON i.product_id = p.product_id
      JOIN stage_orders o ON i.order_id = o.order_id
      WHERE o.status = 'delivered' GROUP BY p.category)
SELECT category, items_sold, revenue,
       {sqltext.ratio('revenue', 'items_sold', scale=6, precision=14)} AS avg_price,
       {sqltext.pct('items_sold', 'sum(items_sold) OVER ()')} AS pct
FROM g ORDER BY items_sold DESC, category LIMIT 10"""

MONTHLY_GROWTH_SQL = f"""
WITH {_STAGING},
m AS (SELECT strftime(purchased_at, '%Y-%m') AS year_month, count(DISTINCT order_id) AS orders
      FROM stage_orders WHERE year(purchased_at) BETWEEN 2017 AND 2018 GROUP BY 1),
l AS (SELECT *, lag(orders) OVER (ORDER BY year_month) AS prev_orders FROM m)
SELECT year_month, orders, prev_orders, orders - prev_orders AS change,
       {sqltext.ratio('orders - prev_orders', 'prev_orders', scale=2, precision=12, times=100)} AS growth_pct
FROM l ORDER BY year_month"""

DELIVERY_TIME_BY_STATE_SQL = f"""
WITH {_STAGING}
SELECT state, count(*) AS delivered_orders,
       {sqltext.mean('sum(delivery_days)', 'count(*)')} AS avg_days,
       min(delivery_days) AS min_days, max(delivery_days) AS max_days
FROM stage_orders WHERE status = 'delivered' AND delivery_days > 0
GROUP BY state ORDER BY avg_days DESC, state"""

ORDER_STATUS_MIX_SQL = f"""
WITH {_STAGING}
SELECT status, count(*) AS orders, {sqltext.pct('count(*)', 'sum(count(*)) OVER ()')} AS pct
FROM stage_orders GROUP BY status ORDER BY orders DESC, status ASC NULLS LAST"""

TOP_SELLERS_SQL = f"""
WITH g AS (
    SELECT i.seller_id, s.seller_state, s.seller_city, count(DISTINCT i.order_id) AS orders,
           count(*) AS items_sold, sum(i.price) AS revenue
    FROM order_items i JOIN sellers s ON i.seller_id = s.seller_id
    GROUP BY i.seller_id, s.seller_state, s.seller_city)
SELECT seller_id, seller_state, seller_city, orders, items_sold,
       CAST(revenue AS DECIMAL(15,2)) AS revenue,
       {sqltext.mean('revenue', 'items_sold')} AS avg_item_price
FROM g ORDER BY revenue DESC, seller_id LIMIT 10"""

REVIEW_SCORE_MIX_SQL = f"""
WITH {sqltext.CLEAN_REVIEWS_CTE}
SELECT review_score AS score, count(*) AS reviews,
       {sqltext.pct('count(*)', 'sum(count(*)) OVER ()')} AS pct
FROM clean_reviews GROUP BY review_score ORDER BY score DESC"""

SATISFACTION_SUMMARY_SQL = f"""
WITH {sqltext.CLEAN_REVIEWS_CTE}
SELECT count(*) AS reviews,
       {sqltext.mean('sum(review_score)', 'count(*)', precision=5)} AS avg_score,
       count(*) FILTER (WHERE review_score >= 4) AS satisfied,
       count(*) FILTER (WHERE review_score = 3) AS neutral,
       count(*) FILTER (WHERE review_score <= 2) AS dissatisfied,
       {sqltext.pct('count(*) FILTER (WHERE review_score >= 4)', 'count(*)')} AS satisfied_pct,
       {sqltext.pct('count(*) FILTER (WHERE review_score <= 2)', 'count(*)')} AS dissatisfied_pct
FROM clean_reviews"""
