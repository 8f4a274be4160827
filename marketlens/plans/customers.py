"""Customer analytics by person (``customer_key``): recency, frequency and
value, cohorts, repeat intervals, top spenders and people who moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import sqltext
from marketlens.functions.dates import months_between_keys, year_month
from marketlens.functions.numeric import percent, rounded_ratio
from marketlens.operators.shares import top_n
from marketlens.plans.reports import DELIVERED, active_orders


def latest_purchase_date(staged: DataFrame):
    """Calendar date of the latest purchase over all staged orders (a scalar)."""
    row = staged.agg(F.max(F.to_date("purchased_at")).alias("d")).first()
    return row["d"] if row else None


def customer_rfm(staged: DataFrame, items: DataFrame) -> DataFrame:
    """Recency (days before the day after the latest purchase), frequency
    (distinct delivered orders) and monetary value (price plus freight of
    their distinct lines) of each person with a delivered order."""
    as_of = latest_purchase_date(staged)
    delivered = staged.where(F.col("status") == DELIVERED).select(
        "order_id", "customer_key", "purchased_at")
    per_order = (items.distinct().groupBy("order_id")
                 .agg(F.sum(F.col("price") + F.col("freight_value")).alias("amount")))
    joined = delivered.join(per_order, "order_id", "left")
    grouped = joined.groupBy("customer_key").agg(
        F.max(F.to_date("purchased_at")).alias("last_day"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("amount").alias("amount"))
    as_of_day = F.date_add(F.lit(as_of), 1) if as_of is not None else F.lit(None).cast("date")
    return grouped.select(
        "customer_key",
        F.date_diff(as_of_day, F.col("last_day")).cast("int").alias("recency_days"),
        "frequency",
        F.coalesce(F.col("amount"), F.lit(0)).cast("decimal(20,2)").alias("monetary"))


def cohort_retention(staged: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort purchasing in each later month."""
    first = staged.groupBy("customer_key").agg(F.min("purchased_at").alias("first_at"))
    active = staged.select("customer_key", F.trunc("purchased_at", "month").alias("month")).distinct()
    joined = active.join(first, "customer_key")
    per_cell = (joined.groupBy(year_month("first_at").alias("cohort_month"),
                               months_between_keys(F.col("first_at"), F.col("month")).alias("month_offset"))
                .agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return (per_cell.withColumn("cohort_size", size)
            .select("cohort_month", "month_offset", "cohort_size", "active_customers",
                    percent("active_customers", "cohort_size").alias("retention_pct")))


def top_customers_by_spend(payments: DataFrame, staged: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` people who paid most over their active orders (distinct
    payment rows), ties by person key."""
    per_order = payments.distinct().groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    orders = active_orders(staged).select("order_id", "customer_key")
    grouped = per_order.join(orders, "order_id").groupBy("customer_key").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("paid").cast("decimal(20,2)").alias("spend"))
    return top_n(grouped, n, ["-spend", "customer_key"])


def repeat_interval_days(staged: DataFrame) -> DataFrame:
    """First and last purchase and mean calendar days between orders of each
    person with at least two orders."""
    grouped = staged.groupBy("customer_key").agg(
        F.count_distinct("order_id").alias("orders"),
        F.min("purchased_at").alias("first_purchase"),
        F.max("purchased_at").alias("last_purchase"))
    span = F.date_diff(F.to_date("last_purchase"), F.to_date("first_purchase"))
    return (grouped.where(F.col("orders") >= 2)
            .withColumn("mean_gap_days",
                        rounded_ratio(span, F.col("orders") - 1, scale=2, precision=10)))


def repeat_buyer_revenue_share(items: DataFrame, staged: DataFrame) -> DataFrame:
    """Per purchase month: item revenue of delivered orders, the part paid by
    people with more than one order (any status, any month), and its share."""
    repeaters = (staged.groupBy("customer_key").agg(F.count_distinct("order_id").alias("n"))
                 .where(F.col("n") > 1).select("customer_key", F.lit(True).alias("repeat")))
    per_order = items.groupBy("order_id").agg(F.sum("price").alias("revenue"))
    orders = staged.where(F.col("status") == DELIVERED).select(
        "order_id", "customer_key", year_month("purchased_at").alias("year_month"))
    joined = (per_order.join(orders, "order_id")
              .join(repeaters, "customer_key", "left"))
    grouped = joined.groupBy("year_month").agg(
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("repeat"), F.col("revenue"))), F.lit(0))
        .cast("decimal(20,2)").alias("repeat_revenue"))
    return grouped.withColumn("repeat_share_pct", percent("repeat_revenue", "revenue"))


def customers_in_many_states(staged: DataFrame) -> DataFrame:
    """People whose orders come from two or more states (trimmed, upper case)."""
    state_norm = F.upper(F.regexp_replace("state", r"(?U)^\s+|\s+$", ""))
    grouped = staged.groupBy("customer_key").agg(
        F.count_distinct(state_norm).alias("states"),
        F.count_distinct("order_id").alias("orders"))
    return grouped.where(F.col("states") >= 2)


_STAGING = sqltext.STAGING_CTES

CUSTOMER_RFM_SQL = f"""
WITH {_STAGING},
as_of_day AS (SELECT max(CAST(purchased_at AS DATE)) + INTERVAL 1 DAY AS d FROM stage_orders),
d AS (SELECT order_id, customer_key, purchased_at FROM stage_orders WHERE status = 'delivered'),
amt AS (SELECT order_id, sum(price + freight_value) AS amount FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
g AS (SELECT d.customer_key, max(CAST(d.purchased_at AS DATE)) AS last_day,
             count(DISTINCT d.order_id) AS frequency, sum(amt.amount) AS amount
      FROM d LEFT JOIN amt ON d.order_id = amt.order_id GROUP BY 1)
SELECT customer_key, CAST(date_diff('day', last_day, CAST((SELECT d FROM as_of_day) AS DATE)) AS INTEGER) AS recency_days,
       frequency, CAST(COALESCE(amount, 0) AS DECIMAL(20,2)) AS monetary
FROM g"""

COHORT_RETENTION_SQL = f"""
WITH {_STAGING},
f AS (SELECT customer_key, min(purchased_at) AS first_at FROM stage_orders GROUP BY 1),
a AS (SELECT DISTINCT customer_key, date_trunc('month', purchased_at) AS m FROM stage_orders),
c AS (SELECT strftime(f.first_at, '%Y-%m') AS cohort_month,
             CAST((year(a.m) - year(f.first_at)) * 12 + month(a.m) - month(f.first_at) AS INTEGER) AS month_offset,
             count(*) AS active_customers
      FROM a JOIN f ON a.customer_key = f.customer_key GROUP BY 1, 2),
s AS (SELECT cohort_month, active_customers AS cohort_size FROM c WHERE month_offset = 0)
SELECT c.cohort_month, c.month_offset, s.cohort_size, c.active_customers,
       {sqltext.pct('c.active_customers', 's.cohort_size')} AS retention_pct
FROM c JOIN s ON c.cohort_month = s.cohort_month"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
WITH {_STAGING},
p AS (SELECT DISTINCT * FROM payments)
SELECT o.customer_key, count(DISTINCT o.order_id) AS orders, CAST(sum(p.payment_value) AS DECIMAL(20,2)) AS spend
FROM p JOIN stage_orders o ON p.order_id = o.order_id
WHERE o.status IS NOT NULL AND o.status NOT IN ('canceled', 'unavailable')
GROUP BY 1 ORDER BY spend DESC, customer_key LIMIT 10"""

REPEAT_INTERVAL_DAYS_SQL = f"""
WITH {_STAGING},
g AS (SELECT customer_key, count(DISTINCT order_id) AS orders, min(purchased_at) AS first_purchase,
             max(purchased_at) AS last_purchase
      FROM stage_orders GROUP BY 1 HAVING count(DISTINCT order_id) >= 2)
SELECT *, {sqltext.ratio("date_diff('day', CAST(first_purchase AS DATE), CAST(last_purchase AS DATE))",
                         'orders - 1', scale=2, precision=10)} AS mean_gap_days
FROM g"""

CUSTOMERS_IN_MANY_STATES_SQL = f"""
WITH {_STAGING}
SELECT customer_key, count(DISTINCT upper(trim(state, ' \t\n\r\x0b\x0c'))) AS states,
       count(DISTINCT order_id) AS orders
FROM stage_orders GROUP BY 1 HAVING count(DISTINCT upper(trim(state, ' \t\n\r\x0b\x0c'))) >= 2"""

REPEAT_BUYER_REVENUE_SHARE_SQL = f"""
WITH {_STAGING},
r AS (SELECT customer_key FROM stage_orders GROUP BY 1 HAVING count(DISTINCT order_id) > 1),
l AS (SELECT strftime(o.purchased_at, '%Y-%m') AS year_month, i.price, r.customer_key IS NOT NULL AS rep
      FROM order_items i JOIN stage_orders o ON i.order_id = o.order_id
      LEFT JOIN r ON o.customer_key = r.customer_key
      WHERE o.status = 'delivered'),
g AS (SELECT year_month, CAST(sum(price) AS DECIMAL(20,2)) AS revenue,
             CAST(COALESCE(sum(price) FILTER (WHERE rep), 0) AS DECIMAL(20,2)) AS repeat_revenue
      FROM l GROUP BY 1)
SELECT *, {sqltext.pct('repeat_revenue', 'revenue')} AS repeat_share_pct FROM g"""
