"""Market-basket analysis: products bought together and category rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import sqltext
from marketlens.operators.cooccurrence import cooccurring_pairs


def product_copurchase_pairs(items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of distinct products (smaller id first) found together in at
    least ``min_orders`` orders."""
    pairs = cooccurring_pairs(items, "order_id", "product_id", min_count=min_orders)
    return pairs.select(F.col("a").alias("product_a"), F.col("b").alias("product_b"),
                        F.col("baskets").alias("orders"))


def category_association_rules(items: DataFrame, products: DataFrame,
                               min_support: int = 5) -> DataFrame:
    """Rules 'orders holding X also hold Y' for categories with support of at
    least ``min_support`` orders, with confidence and lift."""
    baskets = (items.select("order_id", "product_id")
               .join(products.select("product_id", "category"), "product_id")
               .select("order_id", "category").distinct())
    per_category = baskets.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.where(F.col("order_id").isNotNull()).select("order_id").distinct().count()
    pairs = cooccurring_pairs(baskets, "order_id", "category", min_count=min_support)
    both_ways = (pairs.select(F.col("a").alias("antecedent"), F.col("b").alias("consequent"), "baskets")
                 .unionByName(pairs.select(F.col("b").alias("antecedent"),
                                           F.col("a").alias("consequent"), "baskets")))
    x = per_category.select(F.col("category").alias("antecedent"), F.col("n").alias("nx"))
    y = per_category.select(F.col("category").alias("consequent"), F.col("n").alias("ny"))
    rules = both_ways.join(x, "antecedent").join(y, "consequent")
    confidence = F.col("baskets").cast("double") / F.col("nx")
    return rules.select(
        "antecedent", "consequent", F.col("baskets").alias("support_orders"),
        confidence.alias("confidence"),
        (confidence / (F.col("ny").cast("double") / F.lit(float(total)))).alias("lift"))


PRODUCT_COPURCHASE_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 2"""

CATEGORY_ASSOCIATION_RULES_SQL = f"""
WITH {sqltext.STAGING_CTES},
b AS (SELECT DISTINCT i.order_id, p.category FROM order_items i JOIN stage_products p ON i.product_id = p.product_id),
t AS (SELECT count(DISTINCT order_id) AS t FROM b),
c AS (SELECT category, count(*) AS n FROM b GROUP BY 1),
pr AS (SELECT x.category AS antecedent, y.category AS consequent, count(*) AS support_orders
       FROM b x JOIN b y ON x.order_id = y.order_id AND x.category <> y.category
       GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT pr.antecedent, pr.consequent, pr.support_orders,
       pr.support_orders / cx.n AS confidence,
       (pr.support_orders / cx.n) / (cy.n / t.t) AS lift
FROM pr JOIN c cx ON pr.antecedent = cx.category JOIN c cy ON pr.consequent = cy.category, t"""
