"""Alerts over streams built here, with restarts between the parts, and review
themes.  All orders, reviews and comments are made up for these tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from marketlens.sources import schemas
from marketlens.streaming import alerts, jobs as stream


def land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_reviews_and_orders_wait_for_each_other(spark, scratch):
    reviews, orders, out, ckpt = (os.path.join(scratch, name) for name in ("reviews", "orders", "out", "ckpt"))
    day = dt.datetime(2017, 5, 10)

    def review(i, order, score, message=None):
        return (f"r{i}", order, score, None, message, "2017-05-12 00:00:00", None)

    def order(i, delivered=None):
        return (f"o{i}", f"c{i}", "shipped", day, None, None, delivered, day)

    parts = [([review(1, "o1", " 2 ", "late,\nbad"), review(2, "o2", "5"), review(3, "o3", "n/a")], [order(2, day)]),
             ([review(1, "o1", " 2 ", "late,\nbad"), review(4, "o2", "1")], [order(1, day + dt.timedelta(days=3)), order(3)]),
             ([review(5, "o1", "1"), review(6, "unknown", "1"), review(1, "o1", "2", "late,\nbad")], [order(9)])]
    for new_reviews, new_orders in parts:
        land(spark, reviews, new_reviews, schemas.REVIEWS_RAW.struct())
        land(spark, orders, new_orders, schemas.SHOP_ORDERS.struct())
        for _ in range(2):
            stream.run_available(alerts.bad_review_alerts(
                stream.read_stream(spark, reviews, schemas.REVIEWS_RAW.struct()),
                stream.read_stream(spark, orders, schemas.SHOP_ORDERS.struct()), out, ckpt))
    # The score of r1 is once written with blanks and once without: two reviews.
    assert sorted(map(tuple, spark.read.parquet(out).collect()), key=str) == [
        ("r1", "o1", "c1", 2, "late,\nbad", "shipped", 3), ("r1", "o1", "c1", 2, "late,\nbad", "shipped", 3),
        ("r4", "o2", "c2", 1, None, "shipped", 0), ("r5", "o1", "c1", 1, None, "shipped", 3)]


@pytest.mark.parametrize("parts", [1, 2, 5])
def test_overdue_orders_are_told_when_their_day_has_passed(spark, scratch, parts):
    def event(order, name, day, hour=12, due=5):
        return (order, "c" + order, dt.date(2017, 3, due), name, dt.datetime(2017, 3, day, hour))

    events = sorted([
        event("1", "purchased", 1), event("1", "shipped", 3), event("1", "delivered", 6, 0),  # at midnight: too late
        event("2", "purchased", 1), event("2", "delivered", 5, 23), event("2", "shipped", 5, 23),
        event("3", "purchased", 2), event("3", "approved", 2), event("4", "purchased", 7, due=9), event("5", "purchased", 8, due=5),
        event("6", "purchased", 2, due=10), event("7", "purchased", 10, due=9), event("8", "purchased", 10, due=10)],
        key=lambda e: e[4])
    landing, out, ckpt = (os.path.join(scratch, name) for name in ("in", "out", "ckpt"))
    schema = "order_id string, customer_id string, due_date date, event string, at timestamp_ntz"
    size = -(-len(events) // parts)
    for start in range(0, len(events), size):
        land(spark, landing, events[start:start + size], schema)
        stream.run_available(alerts.overdue_orders(
            stream.read_stream(spark, landing, spark.createDataFrame([], schema).schema), out, ckpt))
    assert sorted((r.order_id, r.customer_id, r.due_date.day, r.last_event) for r in spark.read.parquet(out).collect()) == [
        ("1", "c1", 5, "shipped"), ("3", "c3", 5, "approved"), ("4", "c4", 9, "purchased")]


def test_spark_itself_watches_the_orders(spark, scratch, capsys):
    landing, out, ckpt = (os.path.join(scratch, name) for name in ("in", "out", "ckpt"))
    schema = "order_id string, customer_id string, due_date date, event string, at timestamp_ntz"
    land(spark, landing, [("1", "c1", dt.date(2017, 3, 5), "purchased", dt.datetime(2017, 3, 1))], schema)
    stream.run_available(alerts.overdue_orders(
        stream.read_stream(spark, landing, spark.createDataFrame([], schema).schema), out, ckpt)).explain()
    plan = capsys.readouterr().out  # a call into Python for each order takes far longer than all the rest
    assert "StateStoreSave" in plan and "Pandas" not in plan and "Python" not in plan
