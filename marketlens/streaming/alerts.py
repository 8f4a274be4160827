"""Alerts for customer service: dissatisfied reviews and overdue orders.

What waits is kept in the state of the stream's checkpoint, and the file sink
writes each alert once, however often a job is stopped and restarted.  With
much waiting at once, run the session with the RocksDB state store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.dates import calendar_days
from marketlens.functions.text import parse_score, readable_timestamp, valid_score
from marketlens.streaming.jobs import wall_clock_instant

#: Events of an order, in the order in which they count when they have the same time.
EVENTS = ("purchased", "approved", "shipped", "delivered")


def _write(alerts: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    return (alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(out_path))


def bad_review_alerts(reviews: DataFrame, orders: DataFrame, out_path: str, checkpoint: str,
                      max_score: int = 2) -> StreamingQuery:
    """One alert per review with a valid score of ``max_score`` or less, with
    the state of its order.

    Either may come first and then waits without a time limit; so nothing but
    low reviews, and the few columns an alert needs of an order, is kept.
    Reviews equal in every column are one."""
    low = (reviews.where(valid_score("review_score", max_score=max_score) & readable_timestamp("review_creation_date")
                         & readable_timestamp("review_answer_timestamp")).dropDuplicates())
    states = orders.select("order_id", "customer_id", "order_status",
                           calendar_days("order_estimated_delivery_date", "order_delivered_customer_date")
                           .cast("int").alias("days_late"))
    return _write(low.join(states, "order_id").select(
        "review_id", "order_id", "customer_id", parse_score("review_score").alias("review_score"),
        "review_comment_message", "order_status", "days_late"), out_path, checkpoint)


def overdue_orders(events: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """A warning for each order that isn't delivered by the end of its promised
    day, as soon as the stream's time has passed it: ``order_id``,
    ``customer_id``, ``due_date`` and ``last_event``.

    ``events`` has ``order_id``, ``customer_id``, ``due_date``, ``event`` (one
    of ``EVENTS``) and ``at``, and arrives in the order of ``at``.  An order is
    a session that each of its events keeps open until the end of the promised
    day; it is kept until then."""
    number = F.array_position(F.array(*map(F.lit, EVENTS)), F.col("event"))
    deadline = wall_clock_instant(F.date_add("due_date", 1).cast("timestamp_ntz"))
    left = (F.unix_micros(deadline) - F.unix_micros("instant")) / F.lit(1_000_000).cast("decimal(7,0)")
    found = (events.select("order_id", "customer_id", "due_date", number.alias("number"),
                           wall_clock_instant(F.col("at")).alias("instant"))
             .withWatermark("instant", "0 seconds")
             # What comes too late still moves the stream's time, so it is left out only here.
             .where(F.coalesce(F.col("instant") < deadline, F.lit(False)))
             .groupBy("order_id", F.session_window("instant", F.make_interval(secs=left)))
             .agg(F.max("number").alias("furthest"),
                  F.max(F.struct("instant", "number", "customer_id", "due_date")).alias("last"))
             .where(F.col("furthest") < len(EVENTS)))
    return _write(found.select("order_id", "last.customer_id", "last.due_date",
                               F.element_at(F.array(*map(F.lit, EVENTS)), F.col("last.number").cast("int")).alias("last_event")),
                  out_path, checkpoint)
