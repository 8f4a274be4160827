"""Every staging job and report on a few hand-made rows with known answers:
midnight boundaries, orders without purchase time or customer, a person
with two customer records in two states, cancelled orders, unknown
products and sellers, free and zero-priced lines, and dirty review rows.
All rows are made up for this test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from marketlens.plans import audits, reports, staging
from marketlens.sources import schemas


def _ts(text):
    return dt.datetime.fromisoformat(text) if text else None


def _frame(spark, spec, rows, columns):
    """Rows giving only ``columns``; every other column of ``spec`` is NULL."""
    full = []
    for row in rows:
        values = dict(zip(columns, row))
        full.append(tuple(values.get(c) for c in spec.names))
    return spark.createDataFrame(full, spec.struct())


@pytest.fixture(scope="module")
def edge(spark):
    customers = _frame(spark, schemas.CUSTOMERS, [
        ("c1", "u1", "SP"), ("c2", "u1", "RJ"), ("c3", "u2", "SP"), ("c4", "u3", "MG"),
        ("c5", "u4", "SP"), ("c6", "u5", "RR"), ("c7", "u6", "SP"), ("c8", "u7", "SP")],
        ["customer_id", "customer_unique_id", "customer_state"])
    orders = _frame(spark, schemas.SHOP_ORDERS, [
        ("o1", "c1", "delivered", _ts("2017-01-10 23:59:00"), _ts("2017-01-11 00:01:00")),
        ("o2", "c2", "delivered", _ts("2017-02-01 10:00:00"), _ts("2017-02-11 09:00:00")),
        ("o3", "c3", "delivered", _ts("2017-02-05 08:00:00"), _ts("2017-02-05 18:00:00")),
        ("o4", "c4", "canceled", _ts("2017-02-20 12:00:00"), None),
        ("o5", "c5", "delivered", _ts("2017-04-03 12:00:00"), _ts("2017-04-07 12:00:00")),
        ("o6", "c6", "unavailable", _ts("2016-12-31 23:59:59"), None),
        ("o7", "c7", "delivered", _ts("2017-04-10 12:00:00"), _ts("2017-04-08 12:00:00")),
        ("o8", "c8", "delivered", None, _ts("2017-04-12 12:00:00")),
        ("o9", "c99", "delivered", _ts("2017-04-11 12:00:00"), _ts("2017-04-12 12:00:00"))],
        ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
         "order_delivered_customer_date"])
    items = _frame(spark, schemas.ORDER_ITEMS, [
        ("o1", "p1", "s1", D("10.00")), ("o1", "p1", "s1", D("10.00")), ("o2", "p1", "s2", D("0.00")),
        ("o2", "p2", "s2", D("50.00")), ("o3", "p3", "s1", D("5.01")), ("o4", "p2", "s2", D("100.00")),
        ("o5", "p9", "s9", D("7.00"))], ["order_id", "product_id", "seller_id", "price"])
    payments = _frame(spark, schemas.PAYMENTS, [
        ("o1", "credit_card", D("15.00")), ("o1", "voucher", D("7.00")), ("o2", "credit_card", D("50.00")),
        ("o4", "boleto", D("100.00"))], ["order_id", "payment_type", "payment_value"])
    products = _frame(spark, schemas.PRODUCTS, [("p1", "casa"), ("p2", "oficina"), ("p3", None)],
                      ["product_id", "product_category_name"])
    translation = _frame(spark, schemas.CATEGORY_TRANSLATION, [("casa", "home")],
                         ["product_category_name", "product_category_name_english"])
    sellers = _frame(spark, schemas.SELLERS, [("s1", "santos", "SP"), ("s2", "niteroi", "RJ")],
                     ["seller_id", "seller_city", "seller_state"])
    raw_reviews = _frame(spark, schemas.REVIEWS_RAW, [
        ("r1", "o1", "5", "good, and\n\"fast\"", "2017-01-12 00:00:00", "2017-01-13 10:00:00.999"),
        ("r1", "o2", "5", None, "2017-02-12 00:00:00", "2017-02-13 10:00:00-03:00"),
        ("r2", "o3", " 4 ", None, "2017-02-06 00:00:00", "2017-02-07 10:00:00"),
        ("r3", "o4", "3", None, "2017-02-21 00:00:00", None),
        ("r4", "o5", "1", None, "2017-04-08 00:00:00", "2017-04-09 10:00:00"),
        ("r5", "o6", "0", None, "2017-01-02 00:00:00", "2017-01-03 10:00:00"),
        ("r6", "o7", "6", None, "2017-04-11 00:00:00", "2017-04-12 10:00:00"),
        ("r7", "o8", "4.0", None, "2017-04-13 00:00:00", "2017-04-14 10:00:00"),
        ("r8", "o9", None, None, "2017-04-13 00:00:00", "2017-04-14 10:00:00")],
        ["review_id", "order_id", "review_score", "review_comment_message", "review_creation_date",
         "review_answer_timestamp"])
    staged = staging.stage_orders(orders, customers)
    categorized = staging.stage_products(products, translation)
    cleaned = staging.clean_reviews(raw_reviews)
    return dict(staged=staged, categorized=categorized, cleaned=cleaned, items=items,
                payments=payments, sellers=sellers)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_cleaning(edge):
    got = rows(edge["cleaned"])
    assert sorted(r[0] for r in got) == ["r1", "r1", "r2", "r3", "r4"]
    answers = {r[1]: r[4] for r in got}
    assert answers["o1"] == dt.datetime(2017, 1, 13, 10) and answers["o2"] == dt.datetime(2017, 2, 13, 10)
    assert answers["o4"] is None


def test_staging(edge):
    days = {r[0]: r[8] for r in rows(edge["staged"])}
    assert days == {"o1": 1, "o2": 10, "o3": 0, "o4": None, "o5": 4, "o6": None, "o7": -2}
    assert sorted(rows(edge["categorized"])) == [("p1", "home"), ("p2", "oficina"), ("p3", "sem_categoria")]


def test_reports(edge):
    staged = edge["staged"]
    assert rows(reports.payment_mix(edge["payments"])) == [
        ("credit_card", 2, D("65.00"), D("50.00")), ("boleto", 1, D("100.00"), D("25.00")),
        ("voucher", 1, D("7.00"), D("25.00"))]
    assert rows(reports.repeat_purchase_rate(staged)) == [(6, 5, 1, D("16.67"))]
    assert rows(reports.active_customers_by_state(staged)) == [("SP", 4, 4, D("80.00")), ("RJ", 1, 1, D("20.00"))]
    assert rows(reports.active_customers_by_state(staged, n=1)) == [("SP", 4, 4, D("80.00"))]
    assert rows(reports.peak_months(staged)) == [
        ("2017-02", 3, "February/2017"), ("2017-04", 2, "April/2017"), ("2016-12", 1, "December/2016"),
        ("2017-01", 1, "January/2017")]
    assert rows(reports.top_categories(edge["items"], edge["categorized"], staged)) == [
        ("home", 3, D("20.00"), D("6.666667"), D("60.00")), ("oficina", 1, D("50.00"), D("50.000000"), D("20.00")),
        ("sem_categoria", 1, D("5.01"), D("5.010000"), D("20.00"))]
    assert rows(reports.monthly_growth(staged)) == [
        ("2017-01", 1, None, None, None), ("2017-02", 3, 1, 2, D("200.00")), ("2017-04", 2, 3, -1, D("-33.33"))]
    assert rows(reports.delivery_time_by_state(staged)) == [("RJ", 1, D("10.00"), 10, 10), ("SP", 2, D("2.50"), 1, 4)]
    assert rows(reports.order_status_mix(staged)) == [
        ("delivered", 5, D("71.43")), ("canceled", 1, D("14.29")), ("unavailable", 1, D("14.29"))]
    assert rows(reports.top_sellers(edge["items"], edge["sellers"])) == [
        ("s2", "RJ", "niteroi", 2, 3, D("150.00"), D("50.00")), ("s1", "SP", "santos", 2, 3, D("25.01"), D("8.34"))]
    assert rows(reports.review_score_mix(edge["cleaned"])) == [
        (5, 2, D("40.00")), (4, 1, D("20.00")), (3, 1, D("20.00")), (1, 1, D("20.00"))]
    assert rows(reports.satisfaction_summary(edge["cleaned"])) == [
        (5, D("3.60"), 3, 1, 1, D("60.00"), D("20.00"))]


def test_empty_input_counts_zero_and_shares_null(spark, edge):
    empty_staged = edge["staged"].limit(0)
    assert rows(reports.repeat_purchase_rate(empty_staged)) == [(0, 0, 0, None)]
    assert rows(reports.satisfaction_summary(edge["cleaned"].limit(0))) == [(0, None, 0, 0, 0, None, None)]


def test_null_profile_counts_values_by_hand(spark):
    mixed = spark.createDataFrame(
        [("", 0.0, 1), (" ", -0.0, None), ("a", float("nan"), 1), ("A", None, 2), (None, 1.5, 2), ("a", 1.5, 2)],
        "word string, weight double, count int")
    nothing = spark.createDataFrame([], "word string")
    found = audits.null_profile({"mixed": mixed, "nothing": nothing}).collect()
    assert sorted(map(tuple, found)) == [
        ("mixed", "count", 6, 1, 0, 2), ("mixed", "weight", 6, 1, 0, 3), ("mixed", "word", 6, 1, 1, 4),
        ("nothing", "word", 0, 0, 0, 0)]
