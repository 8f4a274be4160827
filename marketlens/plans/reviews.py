"""Review analytics: scores against delivery, categories and sellers,
response times, comment rates, reused ids and frequent complaint words.

Reviews are first summed per order (count, score total, low scores); the
joins to lines, categories and sellers then see one row per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import sqltext
from marketlens.functions.dates import calendar_days, seconds_between, year_month
from marketlens.functions.numeric import exact_mean, percent, rounded_ratio
from marketlens.functions.text import parse_score, valid_score, words
from marketlens.operators.quantiles import middle_values
from marketlens.operators.shares import sort_keys, top_n
from marketlens.plans.delivery import delivered_with_estimate

LOW_SCORE = 2


def _per_order(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("review_score").alias("score_total"),
        F.count_if(F.col("review_score") <= LOW_SCORE).alias("low"))


def _score_summary(df: DataFrame, *keys: str) -> DataFrame:
    grouped = df.groupBy(*keys).agg(F.sum("reviews").alias("reviews"),
                                    F.sum("score_total").alias("score_total"),
                                    F.sum("low").alias("low"))
    return grouped.select(*keys, F.col("reviews").cast("long").alias("reviews"),
                          exact_mean("score_total", "reviews", precision=5).alias("avg_score"),
                          percent("low", "reviews").alias("low_score_pct"))


def delay_bucket(days_late) -> F.Column:
    """'on_time' up to the estimated day, 'late_1_7' for one to seven days
    after it, 'late_8_plus' beyond."""
    return (F.when(days_late <= 0, "on_time").when(days_late <= 7, "late_1_7")
            .otherwise("late_8_plus"))


def review_score_by_delay(reviews: DataFrame, staged: DataFrame) -> DataFrame:
    """Reviews, mean score and low-score share by how late the order arrived."""
    orders = delivered_with_estimate(staged).select(
        "order_id", delay_bucket(calendar_days("estimated_at", "delivered_at")).alias("bucket"))
    return _score_summary(_per_order(reviews).join(orders, "order_id"), "bucket")


def review_score_by_category(reviews: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Mean review score per category of the reviewed order's lines; an
    order with several categories feeds each once."""
    order_categories = (items.select("order_id", "product_id").distinct()
                        .join(products.select("product_id", "category"), "product_id")
                        .select("order_id", "category").distinct())
    out = _score_summary(_per_order(reviews).join(order_categories, "order_id"), "category")
    return (out.select("category", "reviews", "avg_score")
            .orderBy(*sort_keys(["-avg_score", "category"])))


def seller_rating(reviews: DataFrame, items: DataFrame) -> DataFrame:
    """Reviews, mean score and low-score share per seller, from reviews of
    orders holding that seller's lines."""
    order_sellers = items.select("order_id", "seller_id").distinct()
    return _score_summary(_per_order(reviews).join(order_sellers, "order_id"), "seller_id")


def review_response_time(reviews: DataFrame) -> DataFrame:
    """Mean and largest hours from review creation to answer, per score."""
    rows = (reviews.where(F.col("review_creation_date").isNotNull()
                          & F.col("review_answer_timestamp").isNotNull())
            .select(F.col("review_score").alias("score"),
                    seconds_between("review_creation_date", "review_answer_timestamp").alias("s")))
    grouped = rows.groupBy("score").agg(F.count(F.lit(1)).alias("reviews"),
                                        F.sum("s").alias("total"), F.max("s").alias("longest"))
    return grouped.select(
        "score", "reviews",
        rounded_ratio(F.col("total"), F.col("reviews") * 3600, scale=2, precision=12).alias("avg_hours"),
        rounded_ratio(F.col("longest"), F.lit(3600), scale=2, precision=12).alias("max_hours"))


def _has_text(col: str) -> F.Column:
    return F.coalesce(F.regexp_replace(col, r"(?U)^\s+|\s+$", "") != "", F.lit(False))


def review_comment_rate(raw: DataFrame) -> DataFrame:
    """Per valid score: review rows, rows with a title, rows with a message
    and the message share (timestamps are not checked)."""
    rows = raw.where(valid_score("review_score")).select(
        parse_score("review_score").alias("score"), "review_comment_title", "review_comment_message")
    grouped = rows.groupBy("score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(_has_text("review_comment_title")).alias("with_title"),
        F.count_if(_has_text("review_comment_message")).alias("with_message"))
    return grouped.withColumn("message_pct", percent("with_message", "reviews"))


def reused_review_ids(raw: DataFrame) -> DataFrame:
    """Review ids attached to two or more distinct orders in the export."""
    grouped = raw.groupBy("review_id").agg(F.count_distinct("order_id").alias("orders"),
                                           F.count(F.lit(1)).alias("rows"))
    return grouped.where(F.col("orders") >= 2)


def review_answer_backlog(reviews: DataFrame) -> DataFrame:
    """Per review creation month: cleaned reviews, those without an answer
    time, and the exact median hours from creation to answer of the rest
    (mean of the two middle values, rounded half away from zero)."""
    rows = reviews.select(
        year_month("review_creation_date").alias("year_month"),
        F.col("review_answer_timestamp").isNull().alias("open"),
        seconds_between("review_creation_date", "review_answer_timestamp").alias("s"))
    counts = rows.groupBy("year_month").agg(F.count(F.lit(1)).alias("reviews"),
                                            F.count_if("open").alias("unanswered"))
    middles = middle_values(rows, ["year_month"], "s", bin_width=3600).withColumnRenamed(
        "year_month", "m_year_month")
    joined = counts.join(middles, counts["year_month"].eqNullSafe(middles["m_year_month"]), "left")
    return joined.select("year_month", "reviews", "unanswered",
                         rounded_ratio(F.col("low") + F.col("high"), F.lit(7200), scale=2,
                                       precision=12).alias("median_hours"))


def comment_word_counts(raw: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most frequent words in messages of reviews scored 1 or 2:
    total occurrences and rows containing the word.

    Each message becomes (word, 1, 0) per occurrence plus (word, 0, 1) per
    distinct word, summed by word in one partially aggregated shuffle.
    """
    low = raw.where(valid_score("review_score", 1, LOW_SCORE)).select(
        words("review_comment_message").alias("w"))
    cells = low.select(F.inline(F.concat(
        F.transform("w", lambda x: F.struct(x.alias("word"), F.lit(1).alias("occ"),
                                            F.lit(0).alias("rev"))),
        F.transform(F.array_distinct("w"), lambda x: F.struct(x.alias("word"), F.lit(0).alias("occ"),
                                                              F.lit(1).alias("rev"))))))
    grouped = cells.groupBy("word").agg(F.sum("occ").cast("long").alias("occurrences"),
                                        F.sum("rev").cast("long").alias("reviews"))
    return top_n(grouped, n, ["-occurrences", "word"])


_STAGING = sqltext.STAGING_CTES
_CLEAN = sqltext.CLEAN_REVIEWS_CTE.strip()


def _summary_sql(key: str) -> str:
    return (f"count(*) AS reviews, {sqltext.mean('sum(r.review_score)', 'count(*)', precision=5)} AS avg_score, "
            f"{sqltext.pct('count(*) FILTER (WHERE r.review_score <= 2)', 'count(*)')} AS low_score_pct")


REVIEW_SCORE_BY_DELAY_SQL = f"""
WITH {_STAGING}, {_CLEAN},
o AS (SELECT order_id,
             CASE WHEN date_diff('day', CAST(estimated_at AS DATE), CAST(delivered_at AS DATE)) <= 0 THEN 'on_time'
                  WHEN date_diff('day', CAST(estimated_at AS DATE), CAST(delivered_at AS DATE)) <= 7 THEN 'late_1_7'
                  ELSE 'late_8_plus' END AS bucket
      FROM stage_orders
      WHERE status = 'delivered' AND delivered_at IS NOT NULL AND estimated_at IS NOT NULL)
SELECT o.bucket, {_summary_sql('bucket')}
FROM clean_reviews r JOIN o ON r.order_id = o.order_id GROUP BY o.bucket"""

REVIEW_SCORE_BY_CATEGORY_SQL = f"""
WITH {_STAGING}, {_CLEAN},
oc AS (SELECT DISTINCT i.order_id, p.category FROM order_items i JOIN stage_products p ON i.product_id = p.product_id)
SELECT oc.category, count(*) AS reviews,
       {sqltext.mean('sum(r.review_score)', 'count(*)', precision=5)} AS avg_score
FROM clean_reviews r JOIN oc ON r.order_id = oc.order_id GROUP BY oc.category
ORDER BY avg_score DESC, category"""

SELLER_RATING_SQL = f"""
WITH {_CLEAN},
os AS (SELECT DISTINCT order_id, seller_id FROM order_items)
SELECT os.seller_id, {_summary_sql('seller_id')}
FROM clean_reviews r JOIN os ON r.order_id = os.order_id GROUP BY os.seller_id"""

REVIEW_RESPONSE_TIME_SQL = f"""
WITH {_CLEAN},
h AS (SELECT review_score AS score, epoch(review_answer_timestamp) - epoch(review_creation_date) AS s
      FROM clean_reviews WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL)
SELECT score, count(*) AS reviews,
       {sqltext.ratio('sum(s)', 'count(*) * 3600', scale=2, precision=12)} AS avg_hours,
       {sqltext.ratio('max(s)', '3600', scale=2, precision=12)} AS max_hours
FROM h GROUP BY score"""

_WS = " \t\n\r\x0b\x0c"

REVIEW_COMMENT_RATE_SQL = f"""
WITH s AS (SELECT *, {sqltext.SCORE_VALUE} AS score_value FROM reviews_raw)
SELECT CAST(score_value AS INTEGER) AS score, count(*) AS reviews,
       count(*) FILTER (WHERE trim(review_comment_title, '{_WS}') <> '') AS with_title,
       count(*) FILTER (WHERE trim(review_comment_message, '{_WS}') <> '') AS with_message,
       {sqltext.pct("count(*) FILTER (WHERE trim(review_comment_message, '" + _WS + "') <> '')", 'count(*)')}
         AS message_pct
FROM s WHERE score_value BETWEEN 1 AND 5 GROUP BY 1"""

REUSED_REVIEW_IDS_SQL = """
SELECT review_id, count(DISTINCT order_id) AS orders, count(*) AS rows
FROM reviews_raw GROUP BY review_id HAVING count(DISTINCT order_id) >= 2"""

COMMENT_WORD_COUNTS_SQL = f"""
WITH s AS (SELECT {sqltext.SCORE_VALUE} AS score_value, review_comment_message AS msg FROM reviews_raw),
r AS (SELECT row_number() OVER () AS rid, msg FROM s WHERE score_value BETWEEN 1 AND 2),
w AS (SELECT rid, unnest(regexp_extract_all(lower(msg), '\\p{{L}}+')) AS word FROM r)
SELECT word, count(*) AS occurrences, count(DISTINCT rid) AS reviews
FROM w GROUP BY word ORDER BY occurrences DESC, word LIMIT 50"""

REVIEW_ANSWER_BACKLOG_SQL = f"""
WITH {_CLEAN},
r AS (SELECT strftime(review_creation_date, '%Y-%m') AS year_month,
             review_answer_timestamp IS NULL AS open,
             epoch(review_answer_timestamp) - epoch(review_creation_date) AS s
      FROM clean_reviews),
c AS (SELECT year_month, count(*) AS reviews, count(*) FILTER (WHERE open) AS unanswered FROM r GROUP BY 1),
k AS (SELECT year_month, s, row_number() OVER (PARTITION BY year_month ORDER BY s) AS pos,
             count(*) OVER (PARTITION BY year_month) AS n
      FROM r WHERE s IS NOT NULL),
m AS (SELECT year_month, max(s) FILTER (WHERE pos = (n + 1) // 2) AS low,
             max(s) FILTER (WHERE pos = n // 2 + 1) AS high
      FROM k GROUP BY 1)
SELECT c.year_month, c.reviews, c.unanswered,
       {sqltext.ratio('m.low + m.high', '7200', scale=2, precision=12)} AS median_hours
FROM c LEFT JOIN m ON c.year_month IS NOT DISTINCT FROM m.year_month"""
