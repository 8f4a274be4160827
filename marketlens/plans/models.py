"""Models and forecasts: customer segments, late-delivery and low-score
classifiers, and a trend forecast of monthly orders.

Training and scoring run on Spark MLlib over DataFrames; features are built
with the same aggregations as the reports, summed per order before any join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import sqltext
from marketlens.functions.dates import calendar_days
from marketlens.plans import audits, customers
from marketlens.plans.delivery import delivered_with_estimate
from marketlens.plans.reviews import delay_bucket
from marketlens.session import checkpoint_root

RFM = ("recency_days", "frequency", "monetary")


# Segments

def standardized_rfm(rfm: DataFrame) -> DataFrame:
    """RFM features minus their mean over all people, divided by the
    population standard deviation (0 where the deviation is 0)."""
    stats = rfm.agg(*[F.avg(F.col(c).cast("double")).alias(f"{c}_mean") for c in RFM],
                    *[F.stddev_pop(F.col(c).cast("double")).alias(f"{c}_sd") for c in RFM]).first()
    cols = []
    for c in RFM:
        mean, sd = stats[f"{c}_mean"], stats[f"{c}_sd"]
        if sd is None or sd == 0:
            cols.append(F.lit(0.0).alias(c))
        else:
            cols.append(((F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)).alias(c))
    return rfm.select("customer_key", *cols)


def _nearest(centers: list[list[float]]) -> Column:
    """Index of the nearest center (first on ties) as a column expression."""
    dists = [reduce(lambda a, b: a + b, [F.pow(F.col(c) - F.lit(v), 2) for c, v in zip(RFM, center)])
             for center in centers]
    best = F.lit(0)
    best_d = dists[0]
    for i, d in enumerate(dists[1:], start=1):
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return best


def _step(features: DataFrame, centers: list[list[float]], before: list[list[float]] | None) -> tuple[dict, int]:
    """One pass over all people: size, sums and squared distance of each
    center's segment, and how many people are in another one than before."""
    rows = features.withColumn("segment", _nearest(centers))
    moved = F.count_if(F.col("segment") != _nearest(before)) if before else F.count("*")
    distance = F.lit(0.0)
    for c in RFM:
        mean = F.element_at(F.array(*(F.lit(center[RFM.index(c)]) for center in centers)), F.col("segment") + 1)
        distance = distance + F.pow(F.col(c) - mean, 2)
    found = (rows.withColumn("distance", distance).groupBy("segment")
             .agg(*(F.avg(c).alias(c) for c in RFM), F.sum("distance").alias("cost"), moved.alias("moved"),
                  F.max_by(F.array(*RFM), "distance").alias("farthest"), F.max("distance").alias("reach")).collect())
    return {row["segment"]: row for row in found}, sum(row["moved"] for row in found)


def customer_segments(rfm: DataFrame, k: int = 5, seed: int = 7, start_passes: int = 100) -> DataFrame:
    """Split people into ``k`` non-empty segments (fewer when there are fewer
    distinct feature vectors) by k-means over standardised RFM.

    MLlib finds the first centers.  Each further pass moves them to the means
    of their segments, until no person changes segment or the distances stop
    falling; an empty segment is refilled with the person farthest from their
    center.  Each pass is one job that returns ``k`` rows.
    """
    checkpoint_root(rfm.sparkSession)
    features = standardized_rfm(rfm).checkpoint(eager=True)
    distinct = features.select(*RFM).distinct().count()
    k = min(k, distinct)
    if k == 0:
        return features.select("customer_key", F.lit(0).cast("int").alias("segment")).limit(0)
    if k == 1:
        return features.select("customer_key", F.lit(0).cast("int").alias("segment"))
    vectors = VectorAssembler(inputCols=list(RFM), outputCol="features").transform(features)
    model = KMeans(k=k, seed=seed, maxIter=start_passes, tol=0.0, initMode="k-means||").fit(vectors)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    centers += [[float("inf")] * len(RFM)] * (k - len(centers))
    before, cost = None, float("inf")
    while True:
        segments, moved = _step(features, centers, before)
        total = sum(row["cost"] for row in segments.values())
        if len(segments) == k and (moved == 0 or total >= cost):
            return features.select("customer_key", _nearest(centers).cast("int").alias("segment"))
        before, cost = centers, total
        centers = [[segments[i][c] for c in RFM] if i in segments else None for i in range(k)]
        far = sorted(segments.values(), key=lambda row: -row["reach"])
        for i in range(k):
            if centers[i] is None:
                centers[i] = list(far.pop(0)["farthest"])


# Classifiers

TEST_SUFFIXES = ("e", "f")


def is_test_row(order_id: str = "order_id") -> Column:
    """Held-out rows: order ids ending in 'e' or 'f'."""
    return F.substring(F.col(order_id), -1, 1).isin(*TEST_SUFFIXES)


def order_line_features(items: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per order: lines, distinct sellers, price, freight and weight totals,
    and the main seller state (most lines, then smallest state)."""
    lines = (items.select("order_id", "product_id", "seller_id", "price", "freight_value")
             .join(products.select("product_id", "product_weight_g"), "product_id", "left")
             .join(sellers.select("seller_id", "seller_state"), "seller_id", "left"))
    per_state = lines.groupBy("order_id", "seller_state").agg(F.count(F.lit(1)).alias("n"))
    main_state = per_state.groupBy("order_id").agg(
        F.min_by("seller_state", F.struct((-F.col("n")).alias("k"), F.col("seller_state").alias("s")))
        .alias("seller_state"))
    totals = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("seller_id").alias("sellers"),
        F.sum("price").cast("double").alias("price_total"),
        F.sum("freight_value").cast("double").alias("freight_total"),
        F.sum(F.coalesce("product_weight_g", F.lit(0))).cast("double").alias("weight_total"))
    return totals.join(main_state, "order_id", "left")


def _purchase_features(staged: DataFrame) -> DataFrame:
    return staged.select(
        "order_id", "state", "status", "purchased_at", "delivered_at", "estimated_at",
        F.month("purchased_at").cast("double").alias("purchase_month"),
        F.weekday("purchased_at").cast("double").alias("purchase_weekday"),
        F.hour("purchased_at").cast("double").alias("purchase_hour"),
        calendar_days("purchased_at", "estimated_at").cast("double").alias("promised_days"))


def _fit_and_score(train: DataFrame, test: DataFrame, categorical: list[str], numeric: list[str],
                   label: str, seed: int = 11, learner: str = "logistic") -> DataFrame:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical],
                            outputCols=[f"{c}_vec" for c in categorical], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in categorical] + numeric,
                                outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
    if learner == "gbt":
        clf = GBTClassifier(labelCol=label, featuresCol="features", maxIter=40, maxDepth=4,
                            stepSize=0.1, seed=seed)
    else:
        clf = LogisticRegression(labelCol=label, featuresCol="features", regParam=0.01,
                                 elasticNetParam=0.0, maxIter=100)
    model = Pipeline(stages=indexers + [encoder, assembler, scaler, clf]).fit(train)
    return model.transform(test).withColumn("p", vector_to_array("probability")[1])


def _with_fill(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.fillna(0.0, subset=columns)


def late_delivery_model(staged: DataFrame, items: DataFrame, products: DataFrame,
                        sellers: DataFrame, learner: str = "logistic") -> DataFrame:
    """Probability that a delivered order arrives on a later day than
    estimated, from facts known at purchase; trained on the other orders
    and returned for the held-out ones.

    The default learner is an L2-regularised logistic regression over
    one-hot locations and scaled order facts: it stays stable on small
    samples, where boosted trees overfit (``learner="gbt"`` is available).
    """
    rows = _purchase_features(delivered_with_estimate(staged)).withColumn(
        "late", (F.to_date("delivered_at") > F.to_date("estimated_at")).cast("double"))
    feats = rows.join(order_line_features(items, products, sellers), "order_id", "left")
    numeric = ["purchase_month", "purchase_weekday", "purchase_hour", "promised_days", "lines",
               "sellers", "price_total", "freight_total", "weight_total"]
    feats = _with_fill(feats.withColumn("same_state", (F.col("seller_state") == F.col("state"))
                                        .cast("double")), numeric + ["same_state"])
    # Every stage of the fit reads the features again.
    checkpoint_root(feats.sparkSession)
    feats = feats.checkpoint(eager=True)
    train, test = feats.where(~is_test_row()), feats.where(is_test_row())
    scored = _fit_and_score(train, test, ["state", "seller_state"], numeric + ["same_state"], "late",
                            learner=learner)
    return scored.select("order_id", F.col("p").alias("p_late"))


# Delivery timing carries most of the low-score signal; a few order facts
# refine it without letting small samples overfit on noisy columns.
LOW_SCORE_CATEGORICAL = ["bucket", "status"]
LOW_SCORE_NUMERIC = ["days_late", "delivery_days", "has_dates", "promised_days", "lines", "sellers"]


def low_score_model(reviews: DataFrame, staged: DataFrame, items: DataFrame, products: DataFrame,
                    sellers: DataFrame, learner: str = "gbt") -> DataFrame:
    """Probability that a review scores 1 or 2, from delivery timing and a
    few order facts (no review column); trained on the other orders'
    reviews and returned for the held-out ones, with gradient-boosted trees
    by default (``learner="logistic"`` is available)."""
    orders = _purchase_features(staged)
    has_dates = F.col("delivered_at").isNotNull() & F.col("estimated_at").isNotNull()
    days_late = calendar_days("estimated_at", "delivered_at")
    orders = orders.select(
        "*",
        F.when(has_dates, days_late).cast("double").alias("days_late"),
        F.when(has_dates, delay_bucket(days_late)).otherwise("undelivered").alias("bucket"),
        calendar_days("purchased_at", "delivered_at").cast("double").alias("delivery_days"),
        has_dates.cast("double").alias("has_dates"))
    rows = (reviews.select("review_id", "order_id", (F.col("review_score") <= 2).cast("double").alias("low"))
            .join(orders, "order_id"))
    feats = rows.join(order_line_features(items, products, sellers), "order_id", "left")
    numeric = LOW_SCORE_NUMERIC
    feats = _with_fill(feats, numeric)
    # Every stage of the fit reads the features again.
    checkpoint_root(feats.sparkSession)
    feats = feats.checkpoint(eager=True)
    train, test = feats.where(~is_test_row()), feats.where(is_test_row())
    scored = _fit_and_score(train, test, LOW_SCORE_CATEGORICAL, numeric, "low", learner=learner)
    return scored.select("review_id", "order_id", F.col("p").alias("p_low"))


# Forecast

def monthly_order_forecast(staged: DataFrame, horizon: int = 3, min_ratio: float = 0.1) -> DataFrame:
    """Distinct orders for the ``horizon`` months after the latest month,
    from a least-squares line over the months not flagged as incomplete.

    The inputs are one row per calendar month, so the fit is a handful of
    sums; no rows come back when fewer than two months are kept.
    """
    monthly = audits.incomplete_months(staged, min_ratio)
    m = (F.substring("year_month", 1, 4).cast("int") * 12 + F.substring("year_month", 6, 2).cast("int") - 1)
    kept = ~F.col("incomplete")
    everyone = Window.partitionBy()
    rows = (monthly.withColumn("m", m)
            .withColumn("origin", F.min(F.when(kept, F.col("m"))).over(everyone))
            .withColumn("x", (F.col("m") - F.col("origin")).cast("double"))
            .withColumn("y", F.col("orders").cast("double")))

    def on(c: Column) -> Column:
        return F.when(kept, c)

    s = rows.agg(F.count(on(F.lit(1))).alias("n"), F.sum(on(F.col("x"))).alias("sx"),
                 F.sum(on(F.col("y"))).alias("sy"), F.sum(on(F.col("x") * F.col("y"))).alias("sxy"),
                 F.sum(on(F.col("x") * F.col("x"))).alias("sxx"),
                 F.max("m").alias("last"), F.max("origin").alias("origin"))
    slope = (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / \
            (F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx"))
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("n")
    fitted = s.where(F.col("n") >= 2).select(intercept.alias("a"), slope.alias("b"), "last", "origin")
    steps = F.array(*[F.lit(h) for h in range(1, horizon + 1)])
    ahead = fitted.select("a", "b", "last", "origin", F.explode(steps).alias("h"))
    target = F.col("last") + F.col("h")
    label = F.format_string("%04d-%02d", F.floor(target / 12).cast("int"), (target % 12 + 1).cast("int"))
    return ahead.select(label.alias("year_month"),
                        (F.col("a") + F.col("b") * (target - F.col("origin")).cast("double"))
                        .alias("forecast_orders"))


def customer_rfm_segments(staged: DataFrame, items: DataFrame) -> DataFrame:
    """Segments of the people in :func:`customers.customer_rfm`."""
    return customer_segments(customers.customer_rfm(staged, items))


MONTHLY_ORDER_FORECAST_SQL = f"""
WITH {sqltext.STAGING_CTES},
m AS (SELECT strftime(purchased_at, '%Y-%m') AS year_month, count(DISTINCT order_id) AS orders,
             year(min(purchased_at)) * 12 + month(min(purchased_at)) - 1 AS idx
      FROM stage_orders GROUP BY 1),
med AS (SELECT median(orders) AS med FROM m),
k AS (SELECT m.* FROM m, med WHERE NOT (m.orders < 0.1 * med.med)),
o AS (SELECT min(idx) AS origin FROM k),
fit AS (SELECT regr_intercept(orders, idx - o.origin) AS a, regr_slope(orders, idx - o.origin) AS b,
               count(*) AS n FROM k, o),
l AS (SELECT max(idx) AS last FROM m),
h AS (SELECT unnest([1, 2, 3]) AS h)
SELECT printf('%04d-%02d', (l.last + h.h) // 12, (l.last + h.h) % 12 + 1) AS year_month,
       fit.a + fit.b * (l.last + h.h - o.origin) AS forecast_orders
FROM fit, l, o, h WHERE fit.n >= 2"""
