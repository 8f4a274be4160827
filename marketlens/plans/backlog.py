"""Orders waiting at each stage of fulfilment, for every calendar day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Orders of these statuses wait for nothing.
ENDED = ("canceled", "unavailable")


def order_backlog_by_day(orders: DataFrame) -> DataFrame:
    """``day``, ``stage``, ``entered`` and ``waiting`` for every day from the
    first to the last purchase.

    An order waits for approval from its purchase, for dispatch from its
    approval and for delivery (``transit``) from its handover to the carrier.
    A stage ends at the next milestone that is known, or never.

    Each wait becomes one +1 and one -1 on their days.  Grouped by day, they
    are as few as the calendar is long, and their running sum is the backlog."""
    status = F.col("order_status")
    delivered = F.col("order_delivered_customer_date")
    known = orders.where(F.col("order_purchase_timestamp").isNotNull() & status.isNotNull() & ~status.isin(*ENDED)
                         & ~((status == "delivered") & delivered.isNull()))
    bought, approved, shipped, arrived = (F.to_date(c) for c in (
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"))

    def stage(name: str, start: F.Column, *ends: F.Column) -> F.Column:
        return F.struct(F.lit(name).alias("stage"), start.alias("start"), F.coalesce(*ends, F.lit(None).cast("date")).alias("end"))

    stages = F.array(stage("approval", bought, approved, shipped, arrived), stage("dispatch", approved, shipped, arrived),
                     stage("transit", shipped, arrived))
    waits = known.select(bought.alias("bought"), F.inline(stages)).where(F.col("start").isNotNull())
    waited = F.coalesce(F.col("end") > F.col("start"), F.lit(True)).cast("int")
    changes = F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("entered"), waited.alias("change")),
                      F.struct(F.col("end").alias("day"), F.lit(0).alias("entered"), (-waited).alias("change")))
    changed = (waits.select("stage", F.inline(changes)).where("day is not null")
               .groupBy("stage", "day").agg(F.sum("entered").alias("entered"), F.sum("change").alias("change")))

    calendar = (known.agg(F.min(bought).alias("first"), F.max(bought).alias("last"))
                .select(F.explode(F.sequence("first", "last")).alias("day"))
                .select(F.explode(F.array(*map(F.lit, ("approval", "dispatch", "transit")))).alias("stage"), "day",
                        F.lit(True).alias("shown")))
    so_far = Window.partitionBy("stage").orderBy("day")
    return (changed.join(calendar, ["stage", "day"], "full")
            .withColumn("waiting", F.sum(F.coalesce("change", F.lit(0))).over(so_far)).where("shown")
            .select("day", "stage", F.coalesce("entered", F.lit(0)).alias("entered"), "waiting"))


ORDER_BACKLOG_BY_DAY_SQL = """
WITH known AS (
    SELECT CAST(order_purchase_timestamp AS DATE) AS p, CAST(order_approved_at AS DATE) AS a,
           CAST(order_delivered_carrier_date AS DATE) AS c, CAST(order_delivered_customer_date AS DATE) AS d
    FROM shop_orders
    WHERE order_purchase_timestamp IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
      AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL)),
waits AS (
    SELECT 'approval' AS stage, p AS s, COALESCE(a, c, d) AS e FROM known
    UNION ALL SELECT 'dispatch', a, COALESCE(c, d) FROM known WHERE a IS NOT NULL
    UNION ALL SELECT 'transit', c, d FROM known WHERE c IS NOT NULL),
calendar AS (SELECT CAST(unnest(generate_series(min(p), max(p), INTERVAL 1 DAY)) AS DATE) AS day FROM known),
grouped AS (SELECT stage, s, e, count(*) AS n FROM waits GROUP BY ALL)
SELECT day, stage, CAST(COALESCE(sum(n) FILTER (WHERE s = day), 0) AS BIGINT) AS entered,
       CAST(COALESCE(sum(n) FILTER (WHERE s <= day AND (e > day OR e IS NULL)), 0) AS BIGINT) AS waiting
FROM calendar CROSS JOIN (VALUES ('approval'), ('dispatch'), ('transit')) v(stage)
LEFT JOIN grouped USING (stage) GROUP BY day, stage"""
