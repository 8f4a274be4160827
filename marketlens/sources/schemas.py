"""Declared schemas of the raw marketplace tables.

Each spec lists the columns in file order with their Spark type and, for
text, the longest value the raw layer accepts.  The limits follow the raw
layer's column declarations: ids 50 characters, zip prefixes 10, cities and
category names 100, statuses and payment types 30, states 5.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
COORDINATE = T.DecimalType(15, 10)
TS = T.TimestampNTZType()
TEXT = T.StringType()
INT = T.IntegerType()

DEFAULT_BUDGET = 10
REVIEW_BUDGET = 1000


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    budget: int = DEFAULT_BUDGET
    first_column_key: bool = field(default=True)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    def text_struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, TEXT, True) for c in self.columns])


def _t(name: str, n: int) -> Column:
    return Column(name, TEXT, n)


SHOP_ORDERS = TableSpec("shop_orders", (
    _t("order_id", 50), _t("customer_id", 50), _t("order_status", 30),
    Column("order_purchase_timestamp", TS), Column("order_approved_at", TS),
    Column("order_delivered_carrier_date", TS), Column("order_delivered_customer_date", TS),
    Column("order_estimated_delivery_date", TS),
))

CUSTOMERS = TableSpec("customers", (
    _t("customer_id", 50), _t("customer_unique_id", 50), _t("customer_zip_code_prefix", 10),
    _t("customer_city", 100), _t("customer_state", 5),
))

ORDER_ITEMS = TableSpec("order_items", (
    _t("order_id", 50), Column("order_item_id", INT), _t("product_id", 50), _t("seller_id", 50),
    Column("shipping_limit_date", TS), Column("price", MONEY), Column("freight_value", MONEY),
))

PAYMENTS = TableSpec("payments", (
    _t("order_id", 50), Column("payment_sequential", INT), _t("payment_type", 30),
    Column("payment_installments", INT), Column("payment_value", MONEY),
))

PRODUCTS = TableSpec("products", (
    _t("product_id", 50), _t("product_category_name", 100),
    Column("product_name_lenght", INT), Column("product_description_lenght", INT),
    Column("product_photos_qty", INT), Column("product_weight_g", INT),
    Column("product_length_cm", INT), Column("product_height_cm", INT),
    Column("product_width_cm", INT),
))

SELLERS = TableSpec("sellers", (
    _t("seller_id", 50), _t("seller_zip_code_prefix", 10), _t("seller_city", 100),
    _t("seller_state", 5),
))

GEOLOCATION = TableSpec("geolocation", (
    _t("geolocation_zip_code_prefix", 10), Column("geolocation_lat", COORDINATE),
    Column("geolocation_lng", COORDINATE), _t("geolocation_city", 100),
    _t("geolocation_state", 5),
))

CATEGORY_TRANSLATION = TableSpec("category_translation", (
    _t("product_category_name", 100), _t("product_category_name_english", 100),
))

# The review export as delivered: every column is text, comments included.
REVIEWS_RAW = TableSpec("reviews_raw", (
    Column("review_id", TEXT), Column("order_id", TEXT), Column("review_score", TEXT),
    Column("review_comment_title", TEXT), Column("review_comment_message", TEXT),
    Column("review_creation_date", TEXT), Column("review_answer_timestamp", TEXT),
), budget=REVIEW_BUDGET)

# The cleaned reviews table.
REVIEWS = TableSpec("reviews", (
    _t("review_id", 100), _t("order_id", 100), Column("review_score", INT),
    Column("review_creation_date", TS), Column("review_answer_timestamp", TS),
), budget=REVIEW_BUDGET)

# The eight typed raw tables loaded straight from their files.
TYPED_RAW = (SHOP_ORDERS, CUSTOMERS, ORDER_ITEMS, PAYMENTS, PRODUCTS, SELLERS,
             GEOLOCATION, CATEGORY_TRANSLATION)

# Every raw table, the review export included.
ALL_RAW = TYPED_RAW + (REVIEWS_RAW,)

SPECS = {spec.name: spec for spec in ALL_RAW + (REVIEWS,)}
