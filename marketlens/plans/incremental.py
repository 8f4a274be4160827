"""Loading by deliveries: raw tables grow by what arrives, then the staging
tables and the reports are brought up to date from them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.plans import batch, staging
from marketlens.sources import schemas
from marketlens.sources.deliveries import applied, receive
from marketlens.sources.layers import Layers

#: Raw tables by name, with the cleaned reviews kept beside their export.
TABLES = {spec.name: spec for spec in (*schemas.ALL_RAW, schemas.REVIEWS)}
#: An order changes until it is delivered; other rows never do.
KEYS = {schemas.SHOP_ORDERS.name: "order_id"}
REFRESHED = "refreshed_through"


def load_delivery(layers: Layers, delivery: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Apply one delivery of new and changed rows and bring everything built
    on the raw tables up to date.

    Returns ``table_name``, ``rows_added``, ``rows_changed`` and ``row_count``
    per raw table.  A delivery may be repeated, also after a stop part-way: it
    is applied once, and whatever was left undone is done."""
    tables = dict(tables)
    if schemas.REVIEWS_RAW.name in tables:
        tables[schemas.REVIEWS.name] = staging.clean_reviews(tables[schemas.REVIEWS_RAW.name])
    counts = receive(layers, delivery, tables, TABLES, KEYS).where(F.col("table_name") != schemas.REVIEWS.name)
    refresh(layers)
    return counts


def refresh(layers: Layers) -> None:
    """Rebuild staging and reports unless they already hold the latest delivery."""
    latest = max(applied(layers).values(), default=0)
    if layers.exists("mart", REFRESHED) and layers.read("mart", REFRESHED).first()[0] == latest:
        return
    batch.publish_all(layers, "staging", {
        "orders_enriched": staging.stage_orders(layers.read("raw", "shop_orders"), layers.read("raw", "customers")),
        "products_categorized": staging.stage_products(layers.read("raw", "products"),
                                                       layers.read("raw", "category_translation"))})
    batch.publish_all(layers, "mart", batch.build_reports(layers))
    layers.publish(layers.spark.createDataFrame([(latest,)], "delivery_no int"), "mart", REFRESHED)
