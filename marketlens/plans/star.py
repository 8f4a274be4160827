"""The mart's star schema: order lines as facts, with people, products,
sellers and calendar days as dimensions whose keys always match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import sqltext
from marketlens.plans.batch import publish_all
from marketlens.sources.layers import Layers

FACTS = "sales_facts"


def sales_facts(items: DataFrame, staged_orders: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per distinct order line.  What the line's order, product or
    seller lacks in its own table is NULL, so that no key points nowhere."""
    orders = staged_orders.select("order_id", F.to_date("purchased_at").alias("purchase_date"), "customer_key",
                                  "status", "delivery_days")
    known_products = products.select("product_id", F.col("product_id").alias("known_product")).distinct()
    known_sellers = sellers.select("seller_id", F.col("seller_id").alias("known_seller")).distinct()
    return (items.distinct().join(orders, "order_id", "left").join(known_products, "product_id", "left")
            .join(known_sellers, "seller_id", "left")
            .select("order_id", "order_item_id", "purchase_date", "customer_key",
                    F.col("known_product").alias("product_id"), F.col("known_seller").alias("seller_id"),
                    "status", "price", "freight_value", "delivery_days"))


def people(staged_orders: DataFrame) -> DataFrame:
    """Each person with the city and state of their latest purchase."""
    return (staged_orders.groupBy("customer_key")
            .agg(F.max_by(F.struct("city", "state"), F.struct("purchased_at", "order_id")).alias("latest"))
            .select("customer_key", "latest.city", "latest.state"))


def days(facts: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last purchase."""
    span = facts.agg(F.min("purchase_date").alias("first"), F.max("purchase_date").alias("last"))
    return (span.select(F.explode(F.sequence("first", "last")).alias("day"))
            .select("day", F.year("day").alias("year"), F.month("day").alias("month")))


def publish_star(layers: Layers, items: DataFrame, staged_orders: DataFrame, staged_products: DataFrame,
                 sellers: DataFrame) -> DataFrame:
    """Publish the fact table and its dimensions to the mart, in place of
    earlier versions, and return the facts."""
    layers.publish(sales_facts(items, staged_orders, staged_products, sellers), "mart", FACTS)
    facts = layers.read("mart", FACTS)
    publish_all(layers, "mart", {
        "people": people(staged_orders), "products": staged_products, "days": days(facts),
        "sellers": sellers.select("seller_id", F.col("seller_city").alias("city"), F.col("seller_state").alias("state"))})
    return facts


SALES_FACTS_SQL = f"""
WITH {sqltext.STAGING_CTES}
SELECT i.order_id, i.order_item_id, CAST(o.purchased_at AS DATE) AS purchase_date, o.customer_key, p.product_id,
       s.seller_id, o.status, i.price, i.freight_value, o.delivery_days
FROM (SELECT DISTINCT * FROM order_items) i LEFT JOIN stage_orders o ON i.order_id = o.order_id
LEFT JOIN products p ON i.product_id = p.product_id LEFT JOIN sellers s ON i.seller_id = s.seller_id"""
