"""Money received, spread over the order lines it was paid for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def allocate_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """``order_id``, ``order_item_id``, ``product_id``, ``seller_id`` and
    ``amount`` per distinct order line.

    A line's part of its order's payments goes by its price and freight; lines
    that cost nothing at all share equally.  Amounts are whole cents and add up
    to what was paid: a line gets what the lines up to it are due, rounded
    down, less what those before it got."""
    paid = payments.distinct().groupBy("order_id").agg((F.sum("payment_value") * 100).cast("decimal(30,0)").alias("paid"))
    cost = (F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))) * 100
    whole = Window.partitionBy("order_id")
    up_to = whole.orderBy("order_item_id", "product_id", "seller_id", "cost").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = (items.distinct().withColumn("cost", cost.cast("long"))
             .withColumn("part", F.when(F.sum("cost").over(whole) == 0, 1).otherwise(F.col("cost")).cast("long"))
             .withColumns({"due": F.sum("part").over(up_to), "all": F.sum("part").over(whole)})
             .join(paid, "order_id", "left").withColumn("paid", F.coalesce("paid", F.lit(0).cast("decimal(30,0)"))))
    cents = F.expr("(paid * due) div all - (paid * (due - part)) div all")
    return lines.select("order_id", "order_item_id", "product_id", "seller_id",
                        (cents.cast("decimal(20,0)") * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(20,2)").alias("amount"))


ALLOCATE_PAYMENTS_SQL = """
WITH paid AS (SELECT order_id, CAST(sum(payment_value) * 100 AS HUGEINT) AS paid
              FROM (SELECT DISTINCT * FROM payments) GROUP BY 1),
lines AS (SELECT *, CAST((price + freight_value) * 100 AS HUGEINT) AS cost FROM (SELECT DISTINCT * FROM order_items)),
parts AS (SELECT *, CASE WHEN sum(cost) OVER (PARTITION BY order_id) = 0 THEN 1 ELSE cost END AS part FROM lines),
sums AS (SELECT *, CAST(sum(part) OVER (PARTITION BY order_id ORDER BY order_item_id, product_id, seller_id, cost
                                        ROWS UNBOUNDED PRECEDING) AS HUGEINT) AS due,
                CAST(sum(part) OVER (PARTITION BY order_id) AS HUGEINT) AS total FROM parts)
SELECT order_id, order_item_id, product_id, seller_id,
       CAST((COALESCE(paid, 0) * due // total - COALESCE(paid, 0) * (due - part) // total) * 0.01 AS DECIMAL(20,2)) AS amount
FROM sums LEFT JOIN paid USING (order_id)"""
