"""SQL text fragments for the DuckDB statements that restate each job.

The jobs' tests compare Spark results with plain SQL run by DuckDB over the
same tables.  DuckDB's ``/`` and ``avg`` return doubles, so its statements
round ratios through whole numbers, exactly as the Spark helpers do.
"""

from __future__ import annotations


def ratio(num: str, den: str, scale: int = 2, precision: int = 5, times: int = 1,
          input_scale: int = 2) -> str:
    """``round(times * num / den, scale)`` half away from zero, as DuckDB SQL."""
    n = f"CAST(({num}) * {10 ** input_scale} AS HUGEINT)"
    d = f"CAST(({den}) * {10 ** input_scale} AS HUGEINT)"
    f = times * 10 ** scale
    unit = "0." + "0" * (scale - 1) + "1" if scale > 0 else "1"
    return (f"CAST(CASE WHEN {d} <> 0 THEN sign({n}) * sign({d}) * "
            f"((2 * abs({n}) * {f} + abs({d})) // (2 * abs({d}))) * {unit} END "
            f"AS DECIMAL({precision},{scale}))")


def pct(num: str, den: str, precision: int = 5) -> str:
    return ratio(num, den, scale=2, precision=precision, times=100)


def mean(total: str, count: str, precision: int = 10, scale: int = 2) -> str:
    return ratio(total, count, scale=scale, precision=precision)


# Staged orders and products, as the staging jobs define them.
STAGING_CTES = """
stage_orders AS (
    SELECT o.order_id,
           c.customer_unique_id AS customer_key,
           c.customer_state AS state,
           c.customer_city AS city,
           o.order_status AS status,
           o.order_purchase_timestamp AS purchased_at,
           o.order_delivered_customer_date AS delivered_at,
           o.order_estimated_delivery_date AS estimated_at,
           CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE),
                          CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_days
    FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
    WHERE o.order_purchase_timestamp IS NOT NULL
),
stage_products AS (
    SELECT p.product_id,
           COALESCE(t.product_category_name_english, p.product_category_name, 'sem_categoria') AS category
    FROM products p LEFT JOIN category_translation t
      ON p.product_category_name = t.product_category_name
)"""

# Score rule and timestamp cut of the review cleaning, as DuckDB SQL.
_SCORE_RE = r"^\s*[+-]?[0-9]+\s*$"
_SECONDS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

SCORE_VALUE = (
    f"CASE WHEN regexp_matches(review_score, '{_SCORE_RE}') "
    f"THEN TRY_CAST(ltrim(ltrim(trim(review_score, ' \t\n\r\x0b\x0c'), '+-'), '0') AS HUGEINT) "
    f"* CASE WHEN trim(review_score, ' \t\n\r\x0b\x0c') LIKE '-%' THEN -1 ELSE 1 END END"
)


def cut_ts(column: str) -> str:
    cut = f"substr({column}, 1, 19)"
    return f"CASE WHEN regexp_matches({cut}, '{_SECONDS_RE}') THEN TRY_CAST({cut} AS TIMESTAMP) END"


def ts_ok(column: str) -> str:
    return f"({column} IS NULL OR {column} = '' OR {cut_ts(column)} IS NOT NULL)"


CLEAN_REVIEWS_CTE = f"""
scored AS (
    SELECT *, {SCORE_VALUE} AS score_value FROM reviews_raw
),
clean_reviews AS (
    SELECT review_id, order_id, CAST(score_value AS INTEGER) AS review_score,
           {cut_ts('review_creation_date')} AS review_creation_date,
           {cut_ts('review_answer_timestamp')} AS review_answer_timestamp
    FROM scored
    WHERE score_value BETWEEN 1 AND 5
      AND {ts_ok('review_creation_date')} AND {ts_ok('review_answer_timestamp')}
)"""
