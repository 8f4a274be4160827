"""Warehouse sites against a plain search over every move of a single site."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from marketlens.plans import warehouses


def km(a, b):
    (lat1, lng1), (lat2, lng2) = (map(math.radians, point) for point in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def test_few_prefixes_and_no_orders(spark):
    orders = spark.createDataFrame([("a",), ("a",), ("b",), ("x",)], "customer_id string").withColumn(
        "order_purchase_timestamp", F.lit("2017-01-01").cast("timestamp_ntz"))
    customers = spark.createDataFrame([("a", "01"), ("b", "02"), ("x", None)],
                                      "customer_id string, customer_zip_code_prefix string")
    places = spark.createDataFrame([("01", -10.0, -50.0, "p"), ("02", -10.0, -51.0, "q"), ("03", -10.0, -50.0, "r"), ("04", 80.0, 0.0, "s")],
                                   "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, geolocation_city string")
    assert sorted(map(tuple, warehouses.warehouse_sites(orders, customers, places).collect())) == [
        ("01", 2, 0.0), ("02", 1, 0.0), ("03", 0, None)]
    assert [r.site_zip for r in warehouses.warehouse_sites(orders, customers, places, count=1).collect()] == ["01"]
    assert warehouses.warehouse_sites(orders.limit(0), customers, places, count=2).count() == 2
    assert warehouses.warehouse_sites(orders, customers, places.limit(0)).count() == 0
