"""The star schema, backlog, payment shares, nearest sellers, histories and
recommendations: against their SQL, and on made-up rows with worked answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators.sequences import sums_before, with_neighbours
from marketlens.plans import backlog, histories, recommend, sellers, star, takings
from marketlens.sources import schemas
STAGED = "order_id string, customer_key string, state string, city string, status string, purchased_at timestamp_ntz, " \
         "delivered_at timestamp_ntz, estimated_at timestamp_ntz, delivery_days int"


def at(day, hour=12):
    return dt.datetime(2017, 1, 1) + dt.timedelta(days=day - 1, hours=hour)


def bought(order, person, day, place=("SP", "santos"), delivered=None, estimated=None, hour=12):
    return (order, person, *place, "delivered", at(day, hour), delivered and at(delivered), estimated and at(estimated, 0), None)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


# Keys whose rows spread over buckets

def test_neighbours_and_sums_cross_buckets(spark):
    df = spark.createDataFrame([("a", at(d, h), i) for i, (d, h) in enumerate([(1, 1), (1, 2), (3, 1), (3, 1), (9, 5)])]
                               + [("b", at(2), 9)], "k string, t timestamp_ntz, i int")
    got = with_neighbours(df, "k", F.to_date("t"), ("t", "i"), F.struct("i"))
    assert sorted((r.i, r.position, r.total, r.previous and r.previous.i, r.next and r.next.i) for r in got.collect()) == [
        (0, 1, 5, None, 1), (1, 2, 5, 0, 2), (2, 3, 5, 1, 3), (3, 4, 5, 2, 4), (4, 5, 5, 3, None), (9, 1, 1, None, None)]
    sums = sums_before(df, "k", "t", {"total": F.col("i")})
    assert rows(sums) == [("a", at(1, 1), 0), ("a", at(1, 2), 0), ("a", at(3, 1), 1), ("a", at(9, 5), 6), ("b", at(2), 0)]


# Star schema


# Backlog

def test_backlog_of_worked_orders(spark):
    def order(i, status, *days):
        return (f"o{i}", f"c{i}", status, *(d and at(d) for d in days), at(30))

    orders = spark.createDataFrame([
        order(1, "delivered", 1, 2, 3, 5), order(2, "shipped", 1, None, 3, None), order(3, "delivered", 4, 4, 3, 6),
        order(4, "canceled", 2, None, None, None), order(5, "delivered", 2, 2, 2, None), order(6, None, 2, 2, 2, 2),
        order(7, "created", None, 2, None, None)], schemas.SHOP_ORDERS.struct())
    got = {(r.day.day, r.stage): (r.entered, r.waiting) for r in backlog.order_backlog_by_day(orders).collect()}
    assert got == {(1, "approval"): (2, 2), (2, "approval"): (0, 1), (3, "approval"): (0, 0), (4, "approval"): (1, 0),
                   (1, "dispatch"): (0, 0), (2, "dispatch"): (1, 1), (3, "dispatch"): (0, 0), (4, "dispatch"): (1, 0),
                   (1, "transit"): (0, 0), (2, "transit"): (0, 0), (3, "transit"): (3, 3), (4, "transit"): (0, 3)}
    assert backlog.order_backlog_by_day(orders.limit(0)).collect() == []


# Payment shares

def test_payment_shares_add_up_to_the_cent(spark):
    def line(order, item, price):
        return (order, item, f"p{item}", "s", at(1), Decimal(price), Decimal("0.00"))

    items = spark.createDataFrame([line("a", i, "1.00") for i in (1, 2, 3)] * 2 + [line("b", 1, "0.00"), line("b", 2, "0.00"),
                                  line("c", 1, "5.00")], schemas.ORDER_ITEMS.struct())
    payments = spark.createDataFrame([(o, n, "boleto", 1, Decimal(v)) for o, n, v in
                                      [("a", 1, "9.00"), ("a", 1, "9.00"), ("a", 2, "1.00"), ("b", 1, "0.03"), ("x", 1, "7.00")]],
                                     schemas.PAYMENTS.struct())
    got = {(r.order_id, r.order_item_id): r.amount for r in takings.allocate_payments(items, payments).collect()}
    assert got == {("a", 1): Decimal("3.33"), ("a", 2): Decimal("3.33"), ("a", 3): Decimal("3.34"),
                   ("b", 1): Decimal("0.01"), ("b", 2): Decimal("0.02"), ("c", 1): Decimal("0.00")}


# Histories

def test_location_history_cuts_periods(spark):
    sp, rj = ("SP", "São Paulo"), ("RJ", "rio")
    staged = spark.createDataFrame([
        bought("1", "a", 1, sp), bought("2", "a", 2, (" sp", "SAO  PAULO ")), bought("3", "a", 2, rj, hour=13),
        bought("4", "a", 8, (None, "rio")), bought("5", "a", 9, sp), bought("6", "b", 3, rj)], STAGED)
    assert rows(histories.customer_location_history(staged)) == [
        ("a", 1, "sao paulo", "SP", at(1), at(2, 13), 2), ("a", 2, "rio", "RJ", at(2, 13), at(9), 1),
        ("a", 3, "sao paulo", "SP", at(9), None, 1), ("b", 1, "rio", "RJ", at(3), None, 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_location_history_laws(spark, data_root, folder):
    periods = jobs.customer_location_history(spark, f"{data_root}/{folder}").collect()
    people = {}
    for p in sorted(periods, key=lambda p: (p.customer_key, p.period)):
        people.setdefault(p.customer_key, []).append(p)
    assert any(len(own) > 2 for own in people.values())
    for own in people.values():
        assert [p.period for p in own] == list(range(1, len(own) + 1)) and own[-1].valid_to is None
        assert all(a.valid_to == b.valid_from and (a.city, a.state) != (b.city, b.state) for a, b in zip(own, own[1:]))


def test_next_purchases_count_each_step_once(spark):
    def line(order, *products):
        return [(order, i, p, "s", at(1), Decimal(1), Decimal(0)) for i, p in enumerate(products)]

    items = spark.createDataFrame(line("1", "x", "x", "y") + line("2", "x", "z") + line("3", "?") + line("4", "y"),
                                  schemas.ORDER_ITEMS.struct())
    products = spark.createDataFrame([("x", "toys"), ("y", "toys"), ("z", "home")], "product_id string, category string")
    staged = spark.createDataFrame([bought(str(i), "a", i) for i in (1, 2, 3, 4)], STAGED)
    assert rows(histories.next_purchase_categories(items, products, staged)) == [
        ("home", "toys", 1, 1.0), ("toys", "home", 1, 0.5), ("toys", "toys", 2, 1.0)]


def test_repurchase_curve_keeps_recent_customers_at_risk(spark):
    staged = spark.createDataFrame([
        bought("1", "a", 1, delivered=3, estimated=9), bought("2", "a", 5), bought("3", "b", 1, delivered=3, estimated=9),
        bought("4", "b", 13), bought("5", "c", 1, delivered=10, estimated=12), bought("6", "d", 1, delivered=4, estimated=2),
        bought("7", "d", 2), bought("8", "d", 14)], STAGED)
    # On time: a after 2 days, b after 10; c is followed for 4 days only.  Late: d after 10.
    assert rows(histories.repurchase_curve(staged)) == [
        ("late", 10, 1, 1, 1.0), ("on_time", 10, 1, 1, 1.0), ("on_time", 2, 3, 1, pytest.approx(1 / 3))]


# Recommendations

@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_recommendations_find_as_much_as_popular_products(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    staged, items = jobs._staged_orders(spark, d), spark.read.parquet(f"{d}/order_items.parquet")
    found = jobs.product_recommendations(spark, d).cache()
    training = recommend.training_orders(items, staged).cache()
    assert found.groupBy("customer_key").agg(F.count_distinct("product_id"), F.max("rank"), F.count("*")).select(
        "count(DISTINCT product_id)", "max(rank)", "count(1)").distinct().collect() == [(10, 10, 10)]
    assert found.select("customer_key").distinct().count() == training.select("customer_key").distinct().count()
    held_out = (staged.join(training, "order_id", "left_anti").join(items.select("order_id", "product_id"), "order_id")
                .select("order_id", "customer_key", "product_id").distinct())
    orders = held_out.select("order_id").distinct().count()
    top = (items.join(training, "order_id").groupBy("product_id").agg(F.count_distinct("order_id").alias("n"))
           .orderBy(F.desc("n"), "product_id").limit(10).select("product_id"))
    hits, baseline = (held_out.join(best, on, "left_semi").select("order_id").distinct().count()
                      for best, on in ((found, ["customer_key", "product_id"]), (top, "product_id")))
    assert orders > 100 and hits >= baseline - max(3, orders / 100)


def test_recommendations_learn_what_follows_a_product(spark):
    people = [(f"{p}{k}", "x" if k == 1 else "y", f"c{p}", k) for p in range(6) for k in (1, 2, 3)]
    others = [(f"o{p}", f"z{p % 3}", f"d{p}", 1) for p in range(30)]
    items = spark.createDataFrame([(o, 1, p, "s", at(1), Decimal(1), Decimal(0)) for o, p, _, _ in people + others + [("n", "x", "n", 1)]],
                                  schemas.ORDER_ITEMS.struct())
    staged = spark.createDataFrame([bought(o, c, day) for o, _, c, day in people + others + [("n", "x", "n", 1)]], STAGED)
    def first(**options):
        return {r.customer_key: r.product_id for r in recommend.product_recommendations(items, staged, n=2, **options)
                .where("rank = 1").collect()}
    assert first(prior=1)["n"] == "y" and first(prior=1)["d1"] == first(prior=10**9)["n"] == "z0"
    assert recommend.product_recommendations(items.limit(0), staged).collect() == []
