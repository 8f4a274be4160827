"""Product recommendations learned from past orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.sequences import with_neighbours
from marketlens.session import checkpoint_root

#: Steps at the overall popularity that a product's own next purchases are mixed with.
PRIOR_STEPS = 2000


def training_orders(items: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Orders with lines, but for the latest of each person with several."""
    with_lines = staged_orders.select("customer_key", "purchased_at", "order_id").join(
        items.select("order_id").distinct(), "order_id", "left_semi")
    seen = with_neighbours(with_lines, "customer_key", F.to_date("purchased_at"), ("purchased_at", "order_id"),
                           F.struct("order_id"))
    return seen.where("total = 1 or position < total").select("customer_key", "purchased_at", "order_id")


def product_recommendations(items: DataFrame, staged_orders: DataFrame, n: int = 10,
                            prior: int = PRIOR_STEPS) -> DataFrame:
    """``customer_key``, ``rank`` and ``product_id``: the ``n`` products each
    person most likely buys next, judged without their latest order.

    Buyers of a product are likely to buy next what others bought after it.
    Such steps are few, so their counts are mixed with ``prior`` steps at the
    overall popularity; without any, the most popular products remain."""
    checkpoint_root(items.sparkSession)
    orders = training_orders(items, staged_orders).checkpoint(eager=True)
    bought = items.select("order_id", "product_id", "price").join(orders, "order_id")
    popular = (bought.groupBy("product_id").agg(F.count_distinct("order_id").alias("orders")).checkpoint(eager=True))
    all_orders = orders.count()
    top = [row.product_id for row in popular.orderBy(F.desc("orders"), "product_id").limit(n).collect()]

    # The dearest product stands for an order when asking what comes next.
    baskets = (bought.groupBy("customer_key", "purchased_at", "order_id")
               .agg(F.max(F.struct("price", "product_id")).product_id.alias("main"), F.collect_set("product_id").alias("products"))
               .checkpoint(eager=True))
    steps = (with_neighbours(baskets, "customer_key", F.to_date("purchased_at"), ("purchased_at", "order_id"),
                             F.struct("products")).where("next is not null"))
    after = steps.select("main", F.explode("next.products").alias("product_id")).groupBy("main", "product_id").agg(
        F.count(F.lit(1)).alias("steps"))
    started = steps.groupBy("main").agg(F.count(F.lit(1)).alias("started")).checkpoint(eager=True)

    # Only what followed a product, or is popular anyway, can be among its best.
    no_steps = started.select("main", F.explode(F.array(*map(F.lit, top)).cast("array<string>")).alias("product_id"),
                              F.lit(0).cast("long").alias("steps"))
    followed = after.unionByName(no_steps).groupBy("main", "product_id").agg(F.sum("steps").alias("steps"))
    score = (F.col("steps") + prior * F.col("orders") / all_orders) / (F.col("started") + prior)
    order = Window.partitionBy("main").orderBy(F.desc("score"), "product_id")
    lists = (followed.join(popular, "product_id").join(started, "main").withColumn("score", score)
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
             .groupBy("main").agg(F.sort_array(F.collect_list(F.struct("rank", "product_id"))).alias("products")))
    fallback = F.array(*(F.struct(F.lit(rank), F.lit(product)) for rank, product in enumerate(top, 1)))
    people = baskets.groupBy("customer_key").agg(F.max_by("main", F.struct("purchased_at", "order_id")).alias("main"))
    return (people.join(lists, "main", "left")
            .select("customer_key", F.inline(F.coalesce(
                "products", fallback.cast("array<struct<rank:int,product_id:string>>")))))
