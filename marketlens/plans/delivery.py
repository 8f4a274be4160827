"""Delivery analytics: lateness against the estimate, dispatch delays,
approval lag, cross-state shipments and delivery-day quantiles."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import sqltext
from marketlens.functions.dates import calendar_days, seconds_between, year_month
from marketlens.functions.numeric import exact_mean, percent, rounded_ratio
from marketlens.plans.reports import DELIVERED

QUANTILES = (Decimal("0.5"), Decimal("0.9"), Decimal("0.99"))


def delivered_with_estimate(staged: DataFrame) -> DataFrame:
    """Delivered staged orders with both a delivery and an estimated date."""
    return staged.where((F.col("status") == DELIVERED) & F.col("delivered_at").isNotNull()
                        & F.col("estimated_at").isNotNull())


def late_delivery_rate_by_state(staged: DataFrame) -> DataFrame:
    """Share of delivered orders arriving on a later calendar day than estimated."""
    rows = delivered_with_estimate(staged)
    late = F.to_date("delivered_at") > F.to_date("estimated_at")
    grouped = rows.groupBy("state").agg(F.count(F.lit(1)).alias("delivered_orders"),
                                        F.count_if(late).alias("late_orders"))
    return grouped.withColumn("late_pct", percent("late_orders", "delivered_orders"))


def delivery_vs_estimate_by_month(staged: DataFrame) -> DataFrame:
    """Per purchase month: orders, mean days delivered before the estimate
    (negative when late) and late orders."""
    rows = delivered_with_estimate(staged).withColumn(
        "days_early", calendar_days("delivered_at", "estimated_at"))
    grouped = rows.groupBy(year_month("purchased_at").alias("year_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("days_early").alias("total"),
        F.count_if(F.col("days_early") < 0).alias("late_orders"))
    return grouped.select("year_month", "orders",
                          exact_mean("total", "orders").alias("avg_days_early"), "late_orders")


def seller_dispatch_delay(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: distinct lines of orders handed to the carrier, and those
    handed over after the line's shipping limit."""
    carried = (orders.where(F.col("order_delivered_carrier_date").isNotNull())
               .select("order_id", "order_delivered_carrier_date"))
    lines = items.distinct().select("order_id", "seller_id", "shipping_limit_date")
    joined = lines.join(carried, "order_id")
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    grouped = joined.groupBy("seller_id").agg(F.count(F.lit(1)).alias("lines"),
                                              F.count_if(late).alias("late_lines"))
    return grouped.withColumn("late_pct", percent("late_lines", "lines"))


def approval_lag_by_month(orders: DataFrame) -> DataFrame:
    """Per purchase month: approved orders, mean hours to approval and the
    share approved within an hour (every status)."""
    rows = (orders.where(F.col("order_purchase_timestamp").isNotNull()
                         & F.col("order_approved_at").isNotNull())
            .select(year_month("order_purchase_timestamp").alias("year_month"),
                    seconds_between("order_purchase_timestamp", "order_approved_at").alias("lag")))
    grouped = rows.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lag").alias("lag_total"),
        F.count_if(F.col("lag") <= 3600).alias("within_hour"))
    return grouped.select(
        "year_month", "orders",
        rounded_ratio(F.col("lag_total"), F.col("orders") * 3600, scale=2,
                      precision=10).alias("avg_hours"),
        percent("within_hour", "orders").alias("within_hour_pct"))


def cross_state_shipments(items: DataFrame, sellers: DataFrame, staged: DataFrame) -> DataFrame:
    """Lines, orders and mean delivery days of delivered orders per
    (seller state, customer state).

    Distinct lines are first counted per (order, seller), so the seller
    lookup and the order join see one row per seller of an order.
    """
    per_order_seller = (items.distinct().groupBy("order_id", "seller_id")
                        .agg(F.count(F.lit(1)).alias("lines")))
    orders = staged.where(F.col("status") == DELIVERED).select(
        "order_id", F.col("state").alias("customer_state"), "delivery_days")
    joined = (per_order_seller
              .join(sellers.select("seller_id", "seller_state"), "seller_id")
              .join(orders, "order_id"))
    days = F.col("delivery_days")
    grouped = joined.groupBy("seller_state", "customer_state").agg(
        F.sum("lines").alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum(days * F.col("lines")).alias("day_total"),
        F.sum(F.when(days.isNotNull(), F.col("lines"))).alias("day_lines"))
    return grouped.select("seller_state", "customer_state", "lines", "orders",
                          exact_mean("day_total", "day_lines").alias("avg_delivery_days"))


def seller_late_delivery_rate(items: DataFrame, staged: DataFrame) -> DataFrame:
    """Per seller: delivered orders (with both dates) holding the seller's
    lines, and the share that arrived on a later day than estimated."""
    orders = delivered_with_estimate(staged).select(
        "order_id", (F.to_date("delivered_at") > F.to_date("estimated_at")).alias("late"))
    order_sellers = items.select("order_id", "seller_id").distinct()
    grouped = order_sellers.join(orders, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.count_if("late").alias("late_orders"))
    return grouped.withColumn("late_pct", percent("late_orders", "delivered_orders"))


def positive_deliveries(staged: DataFrame) -> DataFrame:
    return staged.where((F.col("status") == DELIVERED) & (F.col("delivery_days") > 0))


def delivery_days_quantiles(staged: DataFrame,
                            quantiles: Sequence[Decimal] = QUANTILES) -> DataFrame:
    """Exact quantiles of positive delivery days per state: for each ``p`` the
    smallest value ``v`` with at least ``ceiling(p * n)`` rows at or below it.

    The rows are reduced to a histogram of (state, days, count) first; only
    that histogram, whose size is bounded by the distinct day values per
    state, is windowed, so a state holding most orders costs no more than
    any other.
    """
    histogram = (positive_deliveries(staged).groupBy("state", "delivery_days")
                 .agg(F.count(F.lit(1)).alias("n")))
    per_state = Window.partitionBy("state")
    running = per_state.orderBy("delivery_days").rowsBetween(Window.unboundedPreceding, 0)
    cum = (histogram.withColumn("cum", F.sum("n").over(running))
           .withColumn("orders", F.sum("n").over(per_state)))
    aggs = [F.max("orders").alias("orders")]
    for p in quantiles:
        need = F.ceil(F.lit(p) * F.col("orders"))
        name = "p" + str(int(p * 100))
        aggs.append(F.min(F.when(F.col("cum") >= need, F.col("delivery_days"))).alias(name))
    return cum.groupBy("state").agg(*aggs)


def approx_delivery_days_quantiles(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of positive delivery days per state from a
    mergeable quantile sketch (rank error about ``1/accuracy``), with exact
    order counts."""
    q = F.percentile_approx("delivery_days", [0.5, 0.9], accuracy)
    grouped = positive_deliveries(staged).groupBy("state").agg(
        F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return grouped.select("state", "orders", F.col("q")[0].cast("int").alias("p50"),
                          F.col("q")[1].cast("int").alias("p90"))


_STAGING = sqltext.STAGING_CTES

LATE_DELIVERY_RATE_BY_STATE_SQL = f"""
WITH {_STAGING},
g AS (SELECT state, count(*) AS delivered_orders,
             count(*) FILTER (WHERE CAST(delivered_at AS DATE) > CAST(estimated_at AS DATE)) AS late_orders
      FROM stage_orders
      WHERE status = 'delivered' AND delivered_at IS NOT NULL AND estimated_at IS NOT NULL
      GROUP BY state)
SELECT *, {sqltext.pct('late_orders', 'delivered_orders')} AS late_pct FROM g"""

DELIVERY_VS_ESTIMATE_BY_MONTH_SQL = f"""
WITH {_STAGING},
r AS (SELECT strftime(purchased_at, '%Y-%m') AS year_month,
             date_diff('day', CAST(delivered_at AS DATE), CAST(estimated_at AS DATE)) AS days_early
      FROM stage_orders
      WHERE status = 'delivered' AND delivered_at IS NOT NULL AND estimated_at IS NOT NULL)
SELECT year_month, count(*) AS orders, {sqltext.mean('sum(days_early)', 'count(*)')} AS avg_days_early,
       count(*) FILTER (WHERE days_early < 0) AS late_orders
FROM r GROUP BY year_month"""

SELLER_DISPATCH_DELAY_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM order_items),
j AS (SELECT l.seller_id, o.order_delivered_carrier_date > l.shipping_limit_date AS late
      FROM l JOIN shop_orders o ON l.order_id = o.order_id
      WHERE o.order_delivered_carrier_date IS NOT NULL),
g AS (SELECT seller_id, count(*) AS lines, count(*) FILTER (WHERE late) AS late_lines FROM j GROUP BY 1)
SELECT *, {sqltext.pct('late_lines', 'lines')} AS late_pct FROM g"""

APPROVAL_LAG_BY_MONTH_SQL = f"""
WITH r AS (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
                  epoch(order_approved_at) - epoch(order_purchase_timestamp) AS lag
           FROM shop_orders
           WHERE order_purchase_timestamp IS NOT NULL AND order_approved_at IS NOT NULL)
SELECT year_month, count(*) AS orders,
       {sqltext.ratio('sum(lag)', 'count(*) * 3600', scale=2, precision=10)} AS avg_hours,
       {sqltext.pct('count(*) FILTER (WHERE lag <= 3600)', 'count(*)')} AS within_hour_pct
FROM r GROUP BY year_month"""

CROSS_STATE_SHIPMENTS_SQL = f"""
WITH {_STAGING},
l AS (SELECT DISTINCT * FROM order_items),
j AS (SELECT s.seller_state, o.state AS customer_state, l.order_id, o.delivery_days
      FROM l JOIN sellers s ON l.seller_id = s.seller_id
      JOIN stage_orders o ON l.order_id = o.order_id WHERE o.status = 'delivered')
SELECT seller_state, customer_state, count(*) AS lines, count(DISTINCT order_id) AS orders,
       {sqltext.mean('sum(delivery_days)', 'count(delivery_days)')} AS avg_delivery_days
FROM j GROUP BY 1, 2"""

DELIVERY_DAYS_QUANTILES_SQL = f"""
WITH {_STAGING},
r AS (SELECT state, delivery_days FROM stage_orders WHERE status = 'delivered' AND delivery_days > 0),
n AS (SELECT state, count(*) AS orders FROM r GROUP BY state),
ranked AS (SELECT r.state, r.delivery_days, n.orders,
                  row_number() OVER (PARTITION BY r.state ORDER BY r.delivery_days) AS pos
           FROM r JOIN n ON r.state IS NOT DISTINCT FROM n.state)
SELECT state, any_value(orders) AS orders,
       CAST(min(delivery_days) FILTER (WHERE pos >= ceiling(0.5 * orders)) AS INTEGER) AS p50,
       CAST(min(delivery_days) FILTER (WHERE pos >= ceiling(0.9 * orders)) AS INTEGER) AS p90,
       CAST(min(delivery_days) FILTER (WHERE pos >= ceiling(0.99 * orders)) AS INTEGER) AS p99
FROM ranked GROUP BY state"""

SELLER_LATE_DELIVERY_RATE_SQL = f"""
WITH {_STAGING},
d AS (SELECT order_id, CAST(delivered_at AS DATE) > CAST(estimated_at AS DATE) AS late FROM stage_orders
      WHERE status = 'delivered' AND delivered_at IS NOT NULL AND estimated_at IS NOT NULL),
g AS (SELECT s.seller_id, count(*) AS delivered_orders, count(*) FILTER (WHERE d.late) AS late_orders
      FROM (SELECT DISTINCT order_id, seller_id FROM order_items) s JOIN d ON s.order_id = d.order_id
      GROUP BY s.seller_id)
SELECT *, {sqltext.pct('late_orders', 'delivered_orders')} AS late_pct FROM g"""
