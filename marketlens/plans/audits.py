"""Data checks around the raw, staging and report layers.

Key checks (orphans, order/customer match, payment reconciliation) are
written as a union of both sides grouped by the key rather than as joins:
each side is partially aggregated before the shuffle, so a key holding a
large share of the rows (one seller, one very active buyer) arrives at its
reducer as a handful of partial counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions import sqltext
from marketlens.operators.literal import literal_frame
from marketlens.plans import reports


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each named table, repeated rows
    included; an empty table gives 0.

    All tables feed one aggregation: each contributes a label per row (no
    columns are read), counted per table after partial aggregation; a
    zero-count seed row per table keeps empty tables in the result.
    """
    spark = next(iter(tables.values())).sparkSession
    labels = _union_all([df.select(F.lit(name).alias("table_name"), F.lit(1).alias("n"))
                         for name, df in tables.items()])
    seed = literal_frame(spark, [(name, 0) for name in tables], "table_name string, n int")
    counts = labels.unionByName(seed).groupBy("table_name").agg(
        F.sum("n").cast("long").alias("row_count"))
    return counts


def order_customer_match(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row checking that orders and customer records pair one to one."""
    sides = (orders.select("customer_id", F.lit(1).alias("o"), F.lit(0).alias("c"))
             .unionByName(customers.select("customer_id", F.lit(0).alias("o"), F.lit(1).alias("c"))))
    per_key = sides.groupBy("customer_id").agg(F.sum("o").alias("o"), F.sum("c").alias("c"))
    unmatched = F.col("customer_id").isNull()
    summary = per_key.agg(
        F.coalesce(F.sum("o"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("customers"),
        F.coalesce(F.sum(F.when(unmatched | (F.col("c") == 0), F.col("o"))), F.lit(0))
        .cast("long").alias("orders_without_customer"),
        F.coalesce(F.sum(F.when(unmatched | (F.col("o") == 0), F.col("c"))), F.lit(0))
        .cast("long").alias("customers_without_order"),
    )
    return summary.withColumn(
        "counts_match",
        (F.col("orders") == F.col("customers")) & (F.col("orders_without_customer") == 0)
        & (F.col("customers_without_order") == 0))


# Child column -> parent table key relations between the raw tables.
RELATIONS = (
    ("shop_orders", "customer_id", "customers"),
    ("customers", "customer_id", "shop_orders"),
    ("order_items", "order_id", "shop_orders"),
    ("order_items", "product_id", "products"),
    ("order_items", "seller_id", "sellers"),
    ("payments", "order_id", "shop_orders"),
    ("reviews_raw", "order_id", "shop_orders"),
    ("products", "product_category_name", "category_translation"),
)


def orphan_keys(tables: Mapping[str, DataFrame],
                relations: Sequence[tuple[str, str, str]] = RELATIONS) -> DataFrame:
    """Per key relation, child rows with a key, those matching no parent row and
    the distinct unmatched keys.  Keys compare exactly.

    Every relation's child and parent keys go into one stream grouped by
    (relation, key), then by relation.
    """
    spark = next(iter(tables.values())).sparkSession
    sides = []
    for child, column, parent in relations:
        name = f"{child}.{column}->{parent}"
        sides.append(tables[child].where(F.col(column).isNotNull()).select(
            F.lit(name).alias("relation"), F.col(column).cast("string").alias("k"),
            F.lit(1).alias("child"), F.lit(0).alias("parent")))
        sides.append(tables[parent].where(F.col(column).isNotNull()).select(
            F.lit(name).alias("relation"), F.col(column).cast("string").alias("k"),
            F.lit(0).alias("child"), F.lit(1).alias("parent")))
    per_key = (_union_all(sides).groupBy("relation", "k")
               .agg(F.sum("child").alias("child"), F.sum("parent").alias("parent")))
    seed = literal_frame(spark, [(f"{c}.{col}->{p}", None, 0, 1) for c, col, p in relations],
                         "relation string, k string, child long, parent long")
    orphan = (F.col("parent") == 0) & (F.col("child") > 0)
    return per_key.unionByName(seed).groupBy("relation").agg(
        F.sum("child").cast("long").alias("child_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("child"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"))


def duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (NULLs equal), rows repeating another
    row, and first-column values found in more than one row.

    Rows are grouped by all columns and those groups by the first column, so
    one scan gives both figures."""
    parts = []
    for name, df in tables.items():
        columns = [F.col(c).alias(f"c{i}") for i, c in enumerate(df.columns)]
        rows = df.groupBy(*columns).agg(F.count("*").alias("n"))
        keys = rows.groupBy("c0").agg(F.sum("n").alias("n"), F.count("*").alias("distinct_rows"))
        parts.append(keys.agg(
            F.lit(name).alias("table_name"), F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum("distinct_rows"), F.lit(0)).alias("distinct_rows"),
            F.count_if((F.col("n") > 1) & F.col("c0").isNotNull()).alias("repeated_keys")))
    return _union_all(parts).select("table_name", "row_count", "distinct_rows",
                                    (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
                                    "repeated_keys")


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs, empty strings and distinct values.

    Every cell becomes a narrow row of its column's number and its value as
    text.  Equal cells are counted before they are shuffled, and all figures
    come from those counts, so each table is read once."""
    names, parts = [], []
    for name, df in tables.items():
        cells = []
        for field in df.schema.fields:
            # Adding zero makes negative zero equal to zero, also as text.
            number = isinstance(field.dataType, (T.FloatType, T.DoubleType))
            value = F.col(field.name) + F.lit(0.0) if number else F.col(field.name)
            cells.append(F.struct(F.lit(len(names)).alias("place"), value.cast("string").alias("value")))
            names.append((len(names), name, field.name))
        parts.append(df.select(F.inline(F.array(*cells))))
    counts = _union_all(parts).groupBy("place", "value").agg(F.count("*").alias("n"))
    figures = counts.groupBy("place").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
        F.sum(F.when(F.col("value") == "", F.col("n"))).alias("empty_count"), F.count("value").alias("distinct_count"))
    columns = literal_frame(next(iter(tables.values())).sparkSession, names,
                            "place int, table_name string, column_name string")
    return columns.join(figures, "place", "left").select("table_name", "column_name", *(
        F.coalesce(figure, F.lit(0)).alias(figure)
        for figure in ("row_count", "null_count", "empty_count", "distinct_count")))


def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose distinct payment rows do not sum to the price plus
    freight of their distinct order lines (exact decimals)."""
    line_amounts = (items.distinct()
                    .select("order_id", (F.col("price") + F.col("freight_value")).alias("item_amount"),
                            F.lit(None).cast("decimal(10,2)").alias("paid"),
                            F.lit(1).alias("is_line"), F.lit(0).alias("is_payment")))
    paid = (payments.distinct()
            .select("order_id", F.lit(None).cast("decimal(11,2)").alias("item_amount"),
                    F.col("payment_value").alias("paid"),
                    F.lit(0).alias("is_line"), F.lit(1).alias("is_payment")))
    # A NULL order id matches nothing, so NULL-id lines and payments stay apart.
    side = F.when(F.col("order_id").isNull(), F.col("is_line")).alias("null_side")
    per_order = line_amounts.unionByName(paid).groupBy("order_id", side).agg(
        F.sum("item_amount").alias("items_sum"), F.sum("paid").alias("paid_sum"),
        F.sum("is_line").alias("lines"), F.sum("is_payment").alias("payments"))
    items_total = F.when(F.col("lines") > 0, F.col("items_sum")).cast("decimal(20,2)")
    payments_total = F.when(F.col("payments") > 0, F.col("paid_sum")).cast("decimal(20,2)")
    out = per_order.select("order_id", items_total.alias("items_total"),
                           payments_total.alias("payments_total"))
    difference = (F.coalesce("payments_total", F.lit(Decimal("0.00")))
                  - F.coalesce("items_total", F.lit(Decimal("0.00")))).cast("decimal(21,2)")
    return out.withColumn("difference", difference).where(F.col("difference") != 0)


def share_totals(report_frames: Mapping[str, DataFrame]) -> DataFrame:
    """Per share report (taken with all its groups): group rows, sum of
    shares and whether it lies within 0.005 per group of 100."""
    frames = []
    for name, df in report_frames.items():
        frames.append(df.agg(
            F.count(F.lit(1)).alias("groups"),
            F.sum("pct").cast("decimal(12,2)").alias("pct_total"),
        ).select(F.lit(name).alias("report_name"), "groups", "pct_total"))
    out = _union_all(frames)
    tolerance = F.col("groups").cast("decimal(20,3)") * F.lit(Decimal("0.005"))
    return out.withColumn("within_tolerance",
                          F.abs(F.col("pct_total") - F.lit(Decimal(100))) <= tolerance)


def delivery_day_classes(staged: DataFrame, status: str = reports.DELIVERED) -> DataFrame:
    """Delivered orders split into positive, zero, negative and missing
    delivery days; the classes add up to ``delivered``."""
    days = F.col("delivery_days")
    return staged.where(F.col("status") == status).agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count_if(days > 0).alias("positive_days"),
        F.count_if(days == 0).alias("zero_days"),
        F.count_if(days < 0).alias("negative_days"),
        F.count_if(days.isNull()).alias("missing_days"),
    )


def incomplete_months(staged: DataFrame, min_ratio: float = 0.1) -> DataFrame:
    """Purchase months with fewer than ``min_ratio`` times the median
    month's distinct orders.  The median is taken over the monthly rows
    (one per calendar month present), a small input."""
    monthly = reports.orders_per_month(staged)
    median = F.median("orders").over(Window.partitionBy()).cast("double")
    return (monthly.withColumn("median_orders", median)
            .withColumn("incomplete", F.col("orders") < F.lit(min_ratio) * F.col("median_orders")))


# DuckDB statements of the checks with a fixed answer.
ROW_COUNTS_SQL = f"""
WITH {sqltext.STAGING_CTES}, {sqltext.CLEAN_REVIEWS_CTE.strip()}
SELECT 'shop_orders' AS table_name, count(*) AS row_count FROM shop_orders
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'payments', count(*) FROM payments
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'sellers', count(*) FROM sellers
UNION ALL SELECT 'geolocation', count(*) FROM geolocation
UNION ALL SELECT 'category_translation', count(*) FROM category_translation
UNION ALL SELECT 'reviews_raw', count(*) FROM reviews_raw
UNION ALL SELECT 'reviews', count(*) FROM clean_reviews
UNION ALL SELECT 'orders_enriched', count(*) FROM stage_orders
UNION ALL SELECT 'products_categorized', count(*) FROM stage_products"""

ORDER_CUSTOMER_MATCH_SQL = """
WITH o AS (SELECT count(*) AS n FROM shop_orders),
c AS (SELECT count(*) AS n FROM customers),
ow AS (SELECT count(*) AS n FROM shop_orders s
       WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = s.customer_id)),
cw AS (SELECT count(*) AS n FROM customers c
       WHERE NOT EXISTS (SELECT 1 FROM shop_orders s WHERE c.customer_id = s.customer_id))
SELECT o.n AS orders, c.n AS customers, ow.n AS orders_without_customer,
       cw.n AS customers_without_order,
       (o.n = c.n AND ow.n = 0 AND cw.n = 0) AS counts_match
FROM o, c, ow, cw"""


def _orphan_sql(child: str, column: str, parent: str) -> str:
    return f"""
SELECT '{child}.{column}->{parent}' AS relation,
       count(*) AS child_rows,
       count(*) FILTER (WHERE p.k IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN p.k IS NULL THEN ch.{column} END) AS orphan_keys
FROM {child} ch LEFT JOIN (SELECT DISTINCT {column} AS k FROM {parent}) p ON ch.{column} = p.k
WHERE ch.{column} IS NOT NULL"""


ORPHAN_KEYS_SQL = " UNION ALL ".join(_orphan_sql(*r) for r in RELATIONS)

_RAW_NAMES = ("shop_orders", "customers", "order_items", "payments", "products", "sellers",
              "geolocation", "category_translation", "reviews_raw")
_FIRST_COLUMNS = {"shop_orders": "order_id", "customers": "customer_id", "order_items": "order_id",
                  "payments": "order_id", "products": "product_id", "sellers": "seller_id",
                  "geolocation": "geolocation_zip_code_prefix",
                  "category_translation": "product_category_name", "reviews_raw": "review_id"}

DUPLICATE_ROWS_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows,
       (SELECT count(*) FROM (SELECT {_FIRST_COLUMNS[t]} FROM {t} WHERE {_FIRST_COLUMNS[t]} IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys""" for t in _RAW_NAMES)

PAYMENT_RECONCILIATION_SQL = """
WITH i AS (SELECT order_id, CAST(sum(price + freight_value) AS DECIMAL(20,2)) AS items_total
           FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
p AS (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(20,2)) AS payments_total
      FROM (SELECT DISTINCT * FROM payments) GROUP BY order_id),
j AS (SELECT COALESCE(i.order_id, p.order_id) AS order_id, items_total, payments_total,
             CAST(COALESCE(payments_total, 0) - COALESCE(items_total, 0) AS DECIMAL(21,2)) AS difference
      FROM i FULL OUTER JOIN p ON i.order_id = p.order_id)
SELECT * FROM j WHERE difference <> 0"""

DELIVERY_DAY_CLASSES_SQL = f"""
WITH {sqltext.STAGING_CTES}
SELECT count(*) AS delivered,
       count(*) FILTER (WHERE delivery_days > 0) AS positive_days,
       count(*) FILTER (WHERE delivery_days = 0) AS zero_days,
       count(*) FILTER (WHERE delivery_days < 0) AS negative_days,
       count(*) FILTER (WHERE delivery_days IS NULL) AS missing_days
FROM stage_orders WHERE status = 'delivered'"""

INCOMPLETE_MONTHS_SQL = f"""
WITH {sqltext.STAGING_CTES},
m AS (SELECT strftime(purchased_at, '%Y-%m') AS year_month, count(DISTINCT order_id) AS orders
      FROM stage_orders GROUP BY 1),
med AS (SELECT CAST(median(orders) AS DOUBLE) AS median_orders FROM m)
SELECT year_month, orders, median_orders, orders < 0.1 * median_orders AS incomplete FROM m, med"""

_PCT_ROWS = sqltext.pct('count(*)', 'sum(count(*)) OVER ()')

SHARE_TOTALS_SQL = f"""
WITH {sqltext.STAGING_CTES}, {sqltext.CLEAN_REVIEWS_CTE.strip()},
pm AS (SELECT {_PCT_ROWS} AS pct FROM payments GROUP BY payment_type),
ac AS (SELECT {sqltext.pct('count(DISTINCT customer_key)', 'sum(count(DISTINCT customer_key)) OVER ()')} AS pct
       FROM stage_orders WHERE status IS NOT NULL AND status NOT IN ('canceled', 'unavailable') GROUP BY state),
tc AS (SELECT {_PCT_ROWS} AS pct
       FROM order_items i JOIN stage_products p ON i.product_id = p.product_id
       JOIN stage_orders o ON i.order_id = o.order_id WHERE o.status = 'delivered' GROUP BY p.category),
os AS (SELECT {_PCT_ROWS} AS pct FROM stage_orders GROUP BY status),
rs AS (SELECT {_PCT_ROWS} AS pct FROM clean_reviews GROUP BY review_score),
u AS (SELECT 'payment_mix' AS report_name, pct FROM pm
      UNION ALL SELECT 'active_customers_by_state', pct FROM ac
      UNION ALL SELECT 'top_categories', pct FROM tc
      UNION ALL SELECT 'order_status_mix', pct FROM os
      UNION ALL SELECT 'review_score_mix', pct FROM rs),
names AS (SELECT * FROM (VALUES ('payment_mix'), ('active_customers_by_state'), ('top_categories'),
                               ('order_status_mix'), ('review_score_mix')) t(report_name))
SELECT n.report_name, count(u.pct) AS groups, CAST(sum(u.pct) AS DECIMAL(12,2)) AS pct_total,
       abs(sum(u.pct) - 100) <= 0.005 * count(u.pct) AS within_tolerance
FROM names n LEFT JOIN u ON n.report_name = u.report_name GROUP BY n.report_name"""


def _profile_sql() -> str:
    from marketlens.sources.schemas import ALL_RAW, TEXT
    parts = []
    for spec in ALL_RAW:
        for col in spec.columns:
            empty = (f"count(*) FILTER (WHERE {col.name} = '')" if col.dtype == TEXT else "0")
            parts.append(
                f"SELECT '{spec.name}' AS table_name, '{col.name}' AS column_name, count(*) AS row_count, "
                f"count(*) - count({col.name}) AS null_count, {empty} AS empty_count, "
                f"count(DISTINCT {col.name}) AS distinct_count FROM {spec.name}")
    return "\nUNION ALL ".join(parts)


NULL_PROFILE_SQL = _profile_sql()
