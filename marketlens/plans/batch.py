"""The batch: raw CSV files to typed raw tables, cleaned reviews, staging
tables and the published reports.

An input folder holds ``<table>.csv`` (a file or a folder of part files)
for the eight typed raw tables and for the review export ``reviews_raw``.
Every load is checked in full before anything is published; a table whose
rejected rows exceed its budget is never published.  All publishing
overwrites, so a rerun - also one after a stop part-way - ends with the
same tables and counts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans import audits, reports, staging
from marketlens.sources import schemas
from marketlens.sources.csv_ingest import (REJECT_COLUMNS, LoadedFile, all_rejects, load_counts,
                                           load_csv, publish_within_budget)
from marketlens.session import checkpoint_root
from marketlens.sources.layers import Layers
from marketlens.sources.review_csv import read_review_export

QUARANTINE = "rejected_rows"


class BudgetExceeded(RuntimeError):
    """A load rejected more rows than its error budget allows."""


def csv_path(input_dir: str, name: str) -> str:
    return f"{input_dir.rstrip('/')}/{name}.csv"


def default_budgets() -> dict[str, int]:
    budgets = {spec.name: spec.budget for spec in schemas.TYPED_RAW}
    budgets["reviews"] = schemas.REVIEWS.budget
    return budgets


def in_parallel(tasks: list[Callable[[], object]], workers: int = 8) -> list[object]:
    """Run independent Spark actions from several threads, so their jobs
    share the cluster instead of queueing one after another."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))


def check_typed_files(spark: SparkSession, input_dir: str) -> list[LoadedFile]:
    """Parse and check the eight typed raw files, each materialised once."""
    checkpoint_root(spark)
    return in_parallel([
        (lambda spec=spec: load_csv(spark, csv_path(input_dir, spec.name), spec))
        for spec in schemas.TYPED_RAW])


def publish_all(layers: Layers, layer: str, frames: Mapping[str, DataFrame]) -> None:
    """Publish several tables into one layer concurrently."""
    layers.ensure(layer)
    in_parallel([(lambda name=name, df=df: layers.publish(df, layer, name)) for name, df in frames.items()])


def quarantine(files: list[LoadedFile], layers: Layers) -> DataFrame:
    """Publish every rejected row with its table, column and reason."""
    rejects = all_rejects(files).select(*REJECT_COLUMNS)
    layers.publish(rejects, "raw", QUARANTINE)
    return layers.read("raw", QUARANTINE)


def ingest_typed(spark: SparkSession, input_dir: str, layers: Layers) -> DataFrame:
    """Load every typed raw file into its raw table (replacing it) and set
    rejects aside; returns rows read, loaded and rejected per table."""
    files = check_typed_files(spark, input_dir)
    publish_all(layers, "raw", {f.spec.name: f.loaded() for f in files})
    quarantine(files, layers)
    return load_counts(files)


def ingest_rejects(spark: SparkSession, input_dir: str, layers: Layers) -> DataFrame:
    """Every rejected source row of the typed files, as published in the
    raw layer's quarantine table."""
    return quarantine(check_typed_files(spark, input_dir), layers)


def review_load(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    """Cleaned reviews of the export and the cleaning counts.

    The export is parsed and checked once and frozen with a reliable
    checkpoint, so the counts and the published rows come from the same rows.
    """
    checkpoint_root(spark)
    raw = read_review_export(spark, csv_path(input_dir, "reviews_raw"))
    checked = staging.review_checks(raw).checkpoint(eager=True)
    return staging.kept_reviews(checked), staging.check_counts(checked)


def _dropped(counts: DataFrame) -> int:
    row = counts.first()
    return int(row["rows_read"] - row["rows_kept"])


def ingest_with_budget(spark: SparkSession, input_dir: str, layers: Layers,
                       budgets: Mapping[str, int] | None = None) -> DataFrame:
    """Publish each raw table, and the cleaned reviews, only when its rejected
    rows stay within budget; report ``published`` per table."""
    budgets = {**default_budgets(), **(budgets or {})}
    files = check_typed_files(spark, input_dir)
    quarantine(files, layers)
    cleaned, counts = review_load(spark, input_dir)
    loads = [(f.spec.name, f.rows_rejected, budgets[f.spec.name], f.loaded()) for f in files]
    loads.append(("reviews", _dropped(counts), budgets["reviews"], cleaned))
    return publish_within_budget(loads, layers)


REPORTS = ("payment_mix", "repeat_purchase_rate", "active_customers_by_state", "peak_months",
           "top_categories", "monthly_growth", "delivery_time_by_state", "order_status_mix",
           "top_sellers", "review_score_mix", "satisfaction_summary")


def build_reports(layers: Layers) -> dict[str, DataFrame]:
    """The eleven reports over the published raw and staging tables."""
    staged = layers.read("staging", "orders_enriched")
    products = layers.read("staging", "products_categorized")
    items = layers.read("raw", "order_items")
    cleaned = layers.read("raw", "reviews")
    return {
        "payment_mix": reports.payment_mix(layers.read("raw", "payments")),
        "repeat_purchase_rate": reports.repeat_purchase_rate(staged),
        "active_customers_by_state": reports.active_customers_by_state(staged),
        "peak_months": reports.peak_months(staged),
        "top_categories": reports.top_categories(items, products, staged),
        "monthly_growth": reports.monthly_growth(staged),
        "delivery_time_by_state": reports.delivery_time_by_state(staged),
        "order_status_mix": reports.order_status_mix(staged),
        "top_sellers": reports.top_sellers(items, layers.read("raw", "sellers")),
        "review_score_mix": reports.review_score_mix(cleaned),
        "satisfaction_summary": reports.satisfaction_summary(cleaned),
    }


def run_batch(spark: SparkSession, input_dir: str, layers: Layers,
              budgets: Mapping[str, int] | None = None) -> DataFrame:
    """Run the whole batch and return ``(table_name, row_count)`` of every
    published raw and staging table, read back from the layers.

    Order: check all typed files and clean the reviews; if a budget
    is exceeded, publish the rejected rows alone and stop with
    :class:`BudgetExceeded`; publish raw tables, quarantine and reviews; rebuild staging;
    publish the eleven reports to the mart.
    """
    budgets = {**default_budgets(), **(budgets or {})}
    files = check_typed_files(spark, input_dir)
    cleaned, cleaning = review_load(spark, input_dir)
    over = [f.spec.name for f in files if f.rows_rejected > budgets[f.spec.name]]
    if _dropped(cleaning) > budgets["reviews"]:
        over.append("reviews")
    quarantine = all_rejects(files).select(*REJECT_COLUMNS)
    if over:
        layers.publish(quarantine, "raw", QUARANTINE)
        raise BudgetExceeded(f"rejected rows exceed the budget for: {', '.join(over)}")

    raw_tables = {f.spec.name: f.loaded() for f in files}
    raw_tables["reviews"] = cleaned
    raw_tables["review_cleaning_counts"] = cleaning
    raw_tables[QUARANTINE] = quarantine
    publish_all(layers, "raw", raw_tables)

    publish_all(layers, "staging", {
        "orders_enriched": staging.stage_orders(layers.read("raw", "shop_orders"),
                                                layers.read("raw", "customers")),
        "products_categorized": staging.stage_products(layers.read("raw", "products"),
                                                       layers.read("raw", "category_translation")),
    })
    publish_all(layers, "mart", build_reports(layers))

    published = {spec.name: layers.read("raw", spec.name) for spec in schemas.TYPED_RAW}
    published["reviews"] = layers.read("raw", "reviews")
    published["orders_enriched"] = layers.read("staging", "orders_enriched")
    published["products_categorized"] = layers.read("staging", "products_categorized")
    layers.publish(layer_row_counts(layers, published), "mart", "layer_row_counts")
    return audits.row_counts(published)


def layer_row_counts(layers: Layers, published: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of every published table by layer, the eleven reports included."""
    layer_of = {name: ("staging" if name in ("orders_enriched", "products_categorized") else "raw")
                for name in published}
    tables = dict(published)
    for name in REPORTS:
        tables[name] = layers.read("mart", name)
        layer_of[name] = "mart"
    counts = audits.row_counts(tables)
    mapping = F.create_map(*[F.lit(v) for name, layer in layer_of.items() for v in (name, layer)])
    return counts.select(F.element_at(mapping, F.col("table_name")).alias("layer"), "table_name", "row_count")


def publish_staging(layers: Layers, staged_orders: DataFrame, staged_products: DataFrame,
                    mode: str = "overwrite") -> DataFrame:
    """Publish the staging tables and return their row counts read back by name."""
    layers.publish(staged_orders, "staging", "orders_enriched", mode)
    layers.publish(staged_products, "staging", "products_categorized", mode)
    return reduce(DataFrame.unionByName, [
        layers.read("staging", name).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), F.lit("staging").alias("layer"), "row_count")
        for name in ("orders_enriched", "products_categorized")])


def dedupe_tables(tables: Mapping[str, DataFrame], layers: Layers, layer: str = "raw") -> dict[str, DataFrame]:
    """Publish each table without exact repeated rows (NULLs equal) as
    ``<name>_dedup`` and return the published tables.  Running it again on
    its own output changes nothing."""
    out = {}
    for name, df in tables.items():
        layers.publish(df.dropDuplicates(), layer, f"{name}_dedup")
        out[name] = layers.read(layer, f"{name}_dedup")
    return out


DEDUPED_ORDER_ITEMS_SQL = "SELECT DISTINCT * FROM order_items"
