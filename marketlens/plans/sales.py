"""Sales analytics: revenue by month, state, category and seller, baskets
and payments.

Line-level inputs are summed to the coarsest grain the answer allows
before any lookup join (per product before the category lookup, per
(product, month) for the monthly trend), so joins see aggregated rows.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import sqltext
from marketlens.functions.dates import year_month
from marketlens.functions.numeric import exact_mean, percent
from marketlens.operators.ranking import with_global_row_number
from marketlens.operators.shares import sort_keys, with_share
from marketlens.plans.reports import DELIVERED, delivered_lines

TOP_FRACTIONS = (Decimal("0.01"), Decimal("0.10"), Decimal("0.50"))


def monthly_revenue(items: DataFrame, staged: DataFrame) -> DataFrame:
    """Orders, lines, item revenue and freight of delivered orders per
    purchase month."""
    lines = delivered_lines(items.select("order_id", "price", "freight_value"), staged)
    return (lines.groupBy(year_month("purchased_at").alias("year_month"))
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum("price").cast("decimal(20,2)").alias("revenue"),
                 F.sum("freight_value").cast("decimal(20,2)").alias("freight"))
            .orderBy("year_month"))


def revenue_by_customer_state(items: DataFrame, staged: DataFrame) -> DataFrame:
    """Item revenue, orders and mean order value of delivered orders per
    customer state, highest revenue first."""
    orders = staged.where(F.col("status") == DELIVERED).select("order_id", "state")
    per_order = (items.groupBy("order_id").agg(F.sum("price").alias("revenue"))
                 .join(orders, "order_id", "inner"))
    grouped = per_order.groupBy("state").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    return (grouped.withColumn("avg_order_value",
                               exact_mean("revenue", "orders", precision=12))
            .orderBy(*sort_keys(["-revenue", "state"])))


def payment_type_by_month(payments: DataFrame, staged: DataFrame) -> DataFrame:
    """Payment rows, value and share of the month's rows per payment type
    and purchase month (every order status)."""
    orders = staged.select("order_id", year_month("purchased_at").alias("year_month"))
    joined = payments.select("order_id", "payment_type", "payment_value").join(orders, "order_id")
    grouped = joined.groupBy("year_month", "payment_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("payment_value").cast("decimal(20,2)").alias("total_value"))
    return with_share(grouped, "transactions", within=["year_month"])


def basket_size_mix(items: DataFrame) -> DataFrame:
    """Orders by number of distinct lines, with each size's share."""
    per_order = items.groupBy("order_id").agg(F.count_distinct("order_item_id").alias("lines"))
    grouped = per_order.groupBy("lines").agg(F.count(F.lit(1)).alias("orders"))
    return with_share(grouped, "orders").orderBy("lines")


def installments_by_payment_type(payments: DataFrame) -> DataFrame:
    """Count, total and mean value per payment type and installment count."""
    grouped = payments.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("payment_value").cast("decimal(20,2)").alias("total_value"))
    return grouped.withColumn("avg_value", exact_mean("total_value", "payments", precision=12))


def category_monthly_trend(items: DataFrame, products: DataFrame, staged: DataFrame) -> DataFrame:
    """Lines and item revenue per category and purchase month, delivered orders."""
    lines = delivered_lines(items.select("order_id", "product_id", "price"), staged)
    per_product = (lines.groupBy("product_id", year_month("purchased_at").alias("year_month"))
                   .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue")))
    return (per_product.join(products.select("product_id", "category"), "product_id")
            .groupBy("category", "year_month")
            .agg(F.sum("lines").alias("items_sold"),
                 F.sum("revenue").cast("decimal(20,2)").alias("revenue")))


def product_sales(items: DataFrame, products: DataFrame, staged: DataFrame) -> DataFrame:
    """Lines and item revenue per (category, product), delivered orders."""
    lines = delivered_lines(items.select("order_id", "product_id", "price"), staged)
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("items_sold"), F.sum("price").alias("revenue"))
    return (per_product.join(products.select("product_id", "category"), "product_id")
            .groupBy("category", "product_id")
            .agg(F.sum("items_sold").alias("items_sold"),
                 F.sum("revenue").cast("decimal(20,2)").alias("revenue")))


def top_products_per_category(items: DataFrame, products: DataFrame, staged: DataFrame,
                              k: int = 3) -> DataFrame:
    """The ``k`` products with most lines per category (ties by product id).

    Spark runs a partial per-category limit before the shuffle, so even a
    category holding most products sends at most ``k`` rows per task.
    """
    sales = product_sales(items, products, staged)
    window = Window.partitionBy("category").orderBy(F.col("items_sold").desc(),
                                                     F.col("product_id").asc())
    return (sales.withColumn("rank", F.row_number().over(window))
            .where(F.col("rank") <= k)
            .select("category", F.col("rank").cast("int").alias("rank"), "product_id",
                    "items_sold", "revenue"))


def seller_revenue_concentration(items: DataFrame,
                                 fractions=TOP_FRACTIONS) -> DataFrame:
    """Share of all item revenue earned by the top 1%, 10% and 50% of sellers
    (ranked by revenue, then seller id; ``ceiling(f * sellers)`` sellers).

    Sellers are numbered by a distributed sort rather than a global window,
    so the ranking never gathers all sellers in one task.
    """
    per_seller = items.groupBy("seller_id").agg(F.sum("price").alias("revenue"))
    ranked, n_sellers = with_global_row_number(
        per_seller, [F.col("revenue").desc(), F.col("seller_id").asc_nulls_last()], "position")
    cuts = [int((Decimal(f) * n_sellers).to_integral_value(rounding=ROUND_CEILING))
            for f in fractions]
    summary = ranked.agg(
        F.sum("revenue").alias("total"),
        *[F.coalesce(F.sum(F.when(F.col("position") <= cut, F.col("revenue"))), F.lit(0))
          .alias(f"top_{i}") for i, cut in enumerate(cuts)])
    rows = F.array(*[
        F.struct(F.lit(Decimal(f)).cast("decimal(3,2)").alias("top_fraction"),
                 F.lit(cut).cast("long").alias("sellers"),
                 percent(F.col(f"top_{i}"), F.col("total")).alias("revenue_pct"))
        for i, (f, cut) in enumerate(zip(fractions, cuts))])
    return summary.select(F.inline(rows))


def freight_share_by_category(items: DataFrame, products: DataFrame, staged: DataFrame) -> DataFrame:
    """Freight as a share of price plus freight per category, delivered orders."""
    lines = delivered_lines(items.select("order_id", "product_id", "price", "freight_value"), staged)
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("price_total"),
        F.sum("freight_value").alias("freight_total"))
    grouped = (per_product.join(products.select("product_id", "category"), "product_id")
               .groupBy("category")
               .agg(F.sum("lines").alias("lines"),
                    F.sum("price_total").cast("decimal(20,2)").alias("price_total"),
                    F.sum("freight_total").cast("decimal(20,2)").alias("freight_total")))
    return grouped.withColumn(
        "freight_pct", percent("freight_total", F.col("price_total") + F.col("freight_total")))


def purchases_by_weekday_hour(staged: DataFrame) -> DataFrame:
    """Distinct orders by ISO weekday (1 Monday .. 7 Sunday) and hour."""
    return (staged.groupBy((F.weekday("purchased_at") + 1).cast("int").alias("weekday"),
                           F.hour("purchased_at").cast("int").alias("hour"))
            .agg(F.count_distinct("order_id").alias("orders"))
            .orderBy("weekday", "hour"))


_STAGING = sqltext.STAGING_CTES
_DELIVERED_LINES = """
lines AS (SELECT i.*, o.purchased_at, o.state FROM order_items i
          JOIN stage_orders o ON i.order_id = o.order_id WHERE o.status = 'delivered')"""

MONTHLY_REVENUE_SQL = f"""
WITH {_STAGING}, {_DELIVERED_LINES}
SELECT strftime(purchased_at, '%Y-%m') AS year_month, count(DISTINCT order_id) AS orders,
       count(*) AS lines, CAST(sum(price) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(freight_value) AS DECIMAL(20,2)) AS freight
FROM lines GROUP BY 1 ORDER BY 1"""

REVENUE_BY_CUSTOMER_STATE_SQL = f"""
WITH {_STAGING}, {_DELIVERED_LINES},
g AS (SELECT state, count(DISTINCT order_id) AS orders, CAST(sum(price) AS DECIMAL(20,2)) AS revenue
      FROM lines GROUP BY state)
SELECT state, orders, revenue, {sqltext.mean('revenue', 'orders', precision=12)} AS avg_order_value
FROM g ORDER BY revenue DESC, state"""

PAYMENT_TYPE_BY_MONTH_SQL = f"""
WITH {_STAGING},
g AS (SELECT strftime(o.purchased_at, '%Y-%m') AS year_month, p.payment_type,
             count(*) AS transactions, CAST(sum(p.payment_value) AS DECIMAL(20,2)) AS total_value
      FROM payments p JOIN stage_orders o ON p.order_id = o.order_id GROUP BY 1, 2)
SELECT year_month, payment_type, transactions, total_value,
       {sqltext.pct('transactions', 'sum(transactions) OVER (PARTITION BY year_month)')} AS pct
FROM g"""

BASKET_SIZE_MIX_SQL = f"""
WITH per_order AS (SELECT order_id, count(DISTINCT order_item_id) AS lines FROM order_items GROUP BY 1),
g AS (SELECT lines, count(*) AS orders FROM per_order GROUP BY 1)
SELECT lines, orders, {sqltext.pct('orders', 'sum(orders) OVER ()')} AS pct FROM g ORDER BY lines"""

INSTALLMENTS_BY_PAYMENT_TYPE_SQL = f"""
WITH g AS (SELECT payment_type, payment_installments, count(*) AS payments,
                  CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_value
           FROM payments GROUP BY 1, 2)
SELECT *, {sqltext.mean('total_value', 'payments', precision=12)} AS avg_value FROM g"""

CATEGORY_MONTHLY_TREND_SQL = f"""
WITH {_STAGING}, {_DELIVERED_LINES}
SELECT p.category, strftime(l.purchased_at, '%Y-%m') AS year_month, count(*) AS items_sold,
       CAST(sum(l.price) AS DECIMAL(20,2)) AS revenue
FROM lines l JOIN stage_products p ON l.product_id = p.product_id GROUP BY 1, 2"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {_STAGING}, {_DELIVERED_LINES},
g AS (SELECT p.category, l.product_id, count(*) AS items_sold, CAST(sum(l.price) AS DECIMAL(20,2)) AS revenue
      FROM lines l JOIN stage_products p ON l.product_id = p.product_id GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY items_sold DESC, product_id) AS INTEGER) AS rank
      FROM g)
SELECT category, rank, product_id, items_sold, revenue FROM r WHERE rank <= 3"""

SELLER_REVENUE_CONCENTRATION_SQL = f"""
WITH s AS (SELECT seller_id, sum(price) AS revenue FROM order_items GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, seller_id) AS position,
             count(*) OVER () AS n, sum(revenue) OVER () AS total FROM s),
f AS (SELECT CAST(x AS DECIMAL(3,2)) AS top_fraction FROM (VALUES (0.01), (0.10), (0.50)) t(x)),
c AS (SELECT top_fraction, CAST(ceiling(top_fraction * (SELECT count(*) FROM s)) AS BIGINT) AS sellers FROM f)
SELECT c.top_fraction, c.sellers,
       {sqltext.pct('COALESCE(sum(r.revenue) FILTER (WHERE r.position <= c.sellers), 0)',
                    '(SELECT sum(revenue) FROM s)')} AS revenue_pct
FROM c, r GROUP BY c.top_fraction, c.sellers"""

FREIGHT_SHARE_BY_CATEGORY_SQL = f"""
WITH {_STAGING}, {_DELIVERED_LINES},
g AS (SELECT p.category, count(*) AS lines, CAST(sum(l.price) AS DECIMAL(20,2)) AS price_total,
             CAST(sum(l.freight_value) AS DECIMAL(20,2)) AS freight_total
      FROM lines l JOIN stage_products p ON l.product_id = p.product_id GROUP BY 1)
SELECT *, {sqltext.pct('freight_total', 'price_total + freight_total')} AS freight_pct FROM g"""

PURCHASES_BY_WEEKDAY_HOUR_SQL = f"""
WITH {_STAGING}
SELECT CAST(isodow(purchased_at) AS INTEGER) AS weekday, CAST(hour(purchased_at) AS INTEGER) AS hour,
       count(DISTINCT order_id) AS orders
FROM stage_orders GROUP BY 1, 2 ORDER BY 1, 2"""
