"""Streaming jobs on small streams built here: restarts, late rows and
first-wins deduplication."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import types as T

from marketlens.sources import schemas
from marketlens.streaming import jobs as stream

ORDERS = schemas.SHOP_ORDERS


def _order(i, ts, status="delivered"):
    return (f"o{i}", f"c{i}", status, ts, None, None, None, dt.datetime(2018, 1, 1))


def _land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_and_status_counts_survive_restarts(spark, scratch):
    landing, table = os.path.join(scratch, "in"), os.path.join(scratch, "table")
    counts, ck1, ck2 = (os.path.join(scratch, n) for n in ("counts", "ck1", "ck2"))
    batches = [[_order(1, dt.datetime(2017, 1, 1)), _order(2, dt.datetime(2017, 1, 2), None)],
               [], [_order(3, dt.datetime(2017, 1, 3), "canceled"), _order(1, dt.datetime(2017, 1, 1))]]
    for rows in batches:
        if rows:
            _land(spark, landing, rows, ORDERS.struct())
        for _ in range(2):
            src = stream.read_stream(spark, landing, ORDERS.struct(), files_per_batch=1)
            stream.run_available(stream.ingest_orders(src, table, ck1))
            src = stream.read_stream(spark, landing, ORDERS.struct(), files_per_batch=1)
            stream.run_available(stream.order_status_counts(src, counts, ck2))
    assert sorted(r["order_id"] for r in spark.read.parquet(table).collect()) == ["o1", "o1", "o2", "o3"]
    got = {r["order_status"]: r["orders"] for r in stream.current_values(spark, counts).collect()}
    assert got == {"delivered": 2, None: 1, "canceled": 1}


def test_watermark_closes_days_and_drops_late_rows(spark, scratch):
    landing, out, ck = (os.path.join(scratch, n) for n in ("in", "out", "ck"))
    def day(d, h=12):
        return dt.datetime(2017, 3, d, h)
    chunks = [[_order(1, day(1)), _order(2, day(1)), _order(3, day(5))],
              [_order(4, day(1, 13)), _order(5, day(4)), _order(6, day(20))],
              [_order(7, day(30))]]
    for rows in chunks:
        _land(spark, landing, rows, ORDERS.struct())
        src = stream.read_stream(spark, landing, ORDERS.struct(), files_per_batch=1)
        stream.run_available(stream.daily_orders(src, out, ck, lateness="3 days"))
    got = {r["purchase_day"]: r["orders"] for r in spark.read.parquet(out).collect()}
    # Day 1 closed before o4 arrived (watermark day 2 noon); day 4 was still open.
    assert got == {dt.date(2017, 3, 1): 2, dt.date(2017, 3, 4): 1, dt.date(2017, 3, 5): 1,
                   dt.date(2017, 3, 20): 1}


def test_dedup_keeps_first_row_in_table_order(spark, scratch):
    landing, out, ck = (os.path.join(scratch, n) for n in ("in", "out", "ck"))
    schema = schemas.REVIEWS_RAW.struct().add("row_seq", T.LongType())
    first = [("r1", "o1", "5", None, "b", "x", "y", 2), ("r1", "o1", "4", None, "a", "x", "y", 1),
             ("r2", "o2", "3", None, None, None, None, 3)]
    second = [("r1", "o1", "1", None, "c", "x", "y", 4), ("r1", "o9", "2", None, None, None, None, 5)]
    for rows in (first, second):
        _land(spark, landing, rows, schema)
        src = stream.read_stream(spark, landing, schema, files_per_batch=1)
        stream.run_available(stream.dedup_reviews(src, out, ck))
    got = sorted(tuple(r) for r in spark.read.parquet(out).drop(stream.BATCH).collect())
    assert got == [("r1", "o1", "4", None, "a", "x", "y"), ("r1", "o9", "2", None, None, None, None),
                   ("r2", "o2", "3", None, None, None, None)]


def test_watermark_days_ignore_session_time_zone(spark, scratch):
    landing, out, ck = (os.path.join(scratch, n) for n in ("in", "out", "ck"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        _land(spark, landing, [_order(1, dt.datetime(2017, 3, 1, 23, 30)), _order(2, dt.datetime(2017, 3, 9))],
              ORDERS.struct())
        src = stream.read_stream(spark, landing, ORDERS.struct())
        stream.run_available(stream.daily_orders(src, out, ck, lateness="1 day"))
        got = {r["purchase_day"]: r["orders"] for r in spark.read.parquet(out).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {dt.date(2017, 3, 1): 1}
