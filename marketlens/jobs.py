"""Runnable jobs: each takes a session and the folder holding the raw
marketplace tables (one ``<table>.parquet`` each) and returns the job's
result as a DataFrame, ready to show, write or collect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans import (audits, backlog, basket, batch, customers, delivery, geo, histories, models, nearest,
                              recommend, reports, reviews, sales, sampling, sellers, staging, star, takings,
                              themes, warehouses)
from marketlens.session import checkpoint_root
from marketlens.sources import review_csv, schemas
from marketlens.sources.layers import table_layers
from marketlens.sources.tables import read_table


def _staged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_orders(read_table(spark, data_dir, "shop_orders"),
                                read_table(spark, data_dir, "customers"))


def _staged_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_products(read_table(spark, data_dir, "products"),
                                  read_table(spark, data_dir, "category_translation"))


def _clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.clean_reviews(read_table(spark, data_dir, "reviews_raw"))


# Staging

def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders joined to their customer record, with calendar delivery days,
    published as ``orders_enriched`` in the staging layer."""
    layers = table_layers(spark, data_dir)
    layers.publish(_staged_orders(spark, data_dir), "staging", "orders_enriched")
    return layers.read("staging", "orders_enriched")


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product with one category name, published as
    ``products_categorized`` in the staging layer."""
    layers = table_layers(spark, data_dir)
    layers.publish(_staged_products(spark, data_dir), "staging", "products_categorized")
    return layers.read("staging", "products_categorized")


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with a valid score and readable timestamps, typed, published as
    ``reviews`` in the raw layer next to ``review_cleaning_counts``."""
    layers = table_layers(spark, data_dir)
    layers.publish(_clean_reviews(spark, data_dir), "raw", "reviews")
    layers.publish(staging.cleaning_counts(read_table(spark, data_dir, "reviews_raw")), "raw", "review_cleaning_counts")
    return layers.read("raw", "reviews")


# Reports

def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows, value and share of rows per payment type."""
    return reports.payment_mix(read_table(spark, data_dir, "payments"))


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of people who ordered more than once."""
    return reports.repeat_purchase_rate(_staged_orders(spark, data_dir))


def active_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten states by distinct people among active orders."""
    return reports.active_customers_by_state(_staged_orders(spark, data_dir))


def peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top fifteen purchase months by distinct orders."""
    return reports.peak_months(_staged_orders(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten categories by lines sold in delivered orders."""
    return reports.top_categories(read_table(spark, data_dir, "order_items"),
                                  _staged_products(spark, data_dir),
                                  _staged_orders(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per month of 2017-2018 and change against the previous month."""
    return reports.monthly_growth(_staged_orders(spark, data_dir))


def delivery_time_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery-day statistics per state for delivered orders."""
    return reports.delivery_time_by_state(_staged_orders(spark, data_dir))


def order_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and share per status."""
    return reports.order_status_mix(_staged_orders(spark, data_dir))


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten sellers by summed item price."""
    return reports.top_sellers(read_table(spark, data_dir, "order_items"),
                               read_table(spark, data_dir, "sellers"))


def review_score_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reviews and share per score."""
    return reports.review_score_mix(_clean_reviews(spark, data_dir))


def satisfaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of review satisfaction."""
    return reports.satisfaction_summary(_clean_reviews(spark, data_dir))


def _raw_tables(spark: SparkSession, data_dir: str, names=None) -> dict[str, DataFrame]:
    names = names or [spec.name for spec in schemas.ALL_RAW]
    return {name: read_table(spark, data_dir, name) for name in names}


# Data checks

def audit_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every raw table and of the cleaned and staged tables."""
    tables = _raw_tables(spark, data_dir)
    tables["reviews"] = _clean_reviews(spark, data_dir)
    tables["orders_enriched"] = _staged_orders(spark, data_dir)
    tables["products_categorized"] = _staged_products(spark, data_dir)
    return audits.row_counts(tables)


def audit_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows read, kept and dropped by reason."""
    return staging.cleaning_counts(read_table(spark, data_dir, "reviews_raw"))


def audit_order_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether orders and customer records pair one to one."""
    return audits.order_customer_match(read_table(spark, data_dir, "shop_orders"),
                                       read_table(spark, data_dir, "customers"))


def audit_share_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of shares of each share report taken with all its groups."""
    staged = _staged_orders(spark, data_dir)
    return audits.share_totals({
        "payment_mix": reports.payment_mix(read_table(spark, data_dir, "payments")),
        "active_customers_by_state": reports.active_customers_by_state(staged, n=None),
        "top_categories": reports.top_categories(read_table(spark, data_dir, "order_items"),
                                                 _staged_products(spark, data_dir), staged, n=None),
        "order_status_mix": reports.order_status_mix(staged),
        "review_score_mix": reports.review_score_mix(_clean_reviews(spark, data_dir)),
    })


def audit_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders by delivery-day class."""
    return audits.delivery_day_classes(_staged_orders(spark, data_dir))


def audit_incomplete_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months far below the median month, flagged as truncated."""
    return audits.incomplete_months(_staged_orders(spark, data_dir))


def audit_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose key finds no parent row, per key relation between tables."""
    return audits.orphan_keys(_raw_tables(spark, data_dir))


def audit_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows and repeated first-column values per raw table."""
    return audits.duplicate_rows(_raw_tables(spark, data_dir))


def audit_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, empty strings and distinct values of every raw column."""
    return audits.null_profile(_raw_tables(spark, data_dir))


def audit_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose payments differ from their lines' price plus freight."""
    return audits.payment_reconciliation(read_table(spark, data_dir, "order_items"),
                                         read_table(spark, data_dir, "payments"))


# Sales

def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, lines, revenue and freight of delivered orders per month."""
    return sales.monthly_revenue(read_table(spark, data_dir, "order_items"),
                                 _staged_orders(spark, data_dir))


def revenue_by_customer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and mean order value per customer state."""
    return sales.revenue_by_customer_state(read_table(spark, data_dir, "order_items"),
                                           _staged_orders(spark, data_dir))


def payment_type_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows, value and share per type within each month."""
    return sales.payment_type_by_month(read_table(spark, data_dir, "payments"),
                                       _staged_orders(spark, data_dir))


def basket_size_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders by number of distinct lines."""
    return sales.basket_size_mix(read_table(spark, data_dir, "order_items"))


def installments_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per type and number of installments."""
    return sales.installments_by_payment_type(read_table(spark, data_dir, "payments"))


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and revenue per category and month, delivered orders."""
    return sales.category_monthly_trend(read_table(spark, data_dir, "order_items"),
                                        _staged_products(spark, data_dir),
                                        _staged_orders(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three best-selling products of each category."""
    return sales.top_products_per_category(read_table(spark, data_dir, "order_items"),
                                           _staged_products(spark, data_dir),
                                           _staged_orders(spark, data_dir))


def seller_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue share of the top 1%, 10% and 50% of sellers."""
    return sales.seller_revenue_concentration(read_table(spark, data_dir, "order_items"))


def freight_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight as a share of price plus freight per category."""
    return sales.freight_share_by_category(read_table(spark, data_dir, "order_items"),
                                           _staged_products(spark, data_dir),
                                           _staged_orders(spark, data_dir))


def purchases_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders by weekday and hour of purchase."""
    return sales.purchases_by_weekday_hour(_staged_orders(spark, data_dir))


# Delivery

def late_delivery_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of delivered orders arriving after the estimated day, per state."""
    return delivery.late_delivery_rate_by_state(_staged_orders(spark, data_dir))


def delivery_vs_estimate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days delivered before (or after) the estimate, per purchase month."""
    return delivery.delivery_vs_estimate_by_month(_staged_orders(spark, data_dir))


def seller_dispatch_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines handed to the carrier after their shipping limit, per seller."""
    return delivery.seller_dispatch_delay(read_table(spark, data_dir, "order_items"),
                                          read_table(spark, data_dir, "shop_orders"))


def approval_lag_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from purchase to approval, per purchase month."""
    return delivery.approval_lag_by_month(read_table(spark, data_dir, "shop_orders"))


def cross_state_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines per seller state and customer state."""
    return delivery.cross_state_shipments(read_table(spark, data_dir, "order_items"),
                                          read_table(spark, data_dir, "sellers"),
                                          _staged_orders(spark, data_dir))


def delivery_days_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median, 90th and 99th percentile of delivery days per state."""
    return delivery.delivery_days_quantiles(_staged_orders(spark, data_dir))


def approx_delivery_days_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median and 90th percentile of delivery days per state."""
    return delivery.approx_delivery_days_quantiles(_staged_orders(spark, data_dir))


def seller_late_delivery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each seller's delivered orders that arrived after the estimate."""
    return delivery.seller_late_delivery_rate(read_table(spark, data_dir, "order_items"),
                                              _staged_orders(spark, data_dir))


# Customers

def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per person."""
    return customers.customer_rfm(_staged_orders(spark, data_dir),
                                  read_table(spark, data_dir, "order_items"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention of first-purchase cohorts."""
    return customers.cohort_retention(_staged_orders(spark, data_dir))


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten people who paid most over active orders."""
    return customers.top_customers_by_spend(read_table(spark, data_dir, "payments"),
                                            _staged_orders(spark, data_dir))


def repeat_interval_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days between orders of repeat buyers."""
    return customers.repeat_interval_days(_staged_orders(spark, data_dir))


def repeat_buyer_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly delivered revenue and the share paid by repeat buyers."""
    return customers.repeat_buyer_revenue_share(read_table(spark, data_dir, "order_items"),
                                                _staged_orders(spark, data_dir))


def customers_in_many_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """People ordering from more than one state."""
    return customers.customers_in_many_states(_staged_orders(spark, data_dir))


# Reviews

def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review scores by delivery delay bucket."""
    return reviews.review_score_by_delay(_clean_reviews(spark, data_dir),
                                         _staged_orders(spark, data_dir))


def review_score_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review score per product category."""
    return reviews.review_score_by_category(_clean_reviews(spark, data_dir),
                                            read_table(spark, data_dir, "order_items"),
                                            _staged_products(spark, data_dir))


def seller_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review score per seller."""
    return reviews.seller_rating(_clean_reviews(spark, data_dir),
                                 read_table(spark, data_dir, "order_items"))


def review_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from review creation to answer, per score."""
    return reviews.review_response_time(_clean_reviews(spark, data_dir))


def review_comment_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of valid reviews with a comment, per score."""
    return reviews.review_comment_rate(read_table(spark, data_dir, "reviews_raw"))


def reused_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids used for more than one order."""
    return reviews.reused_review_ids(read_table(spark, data_dir, "reviews_raw"))


def review_answer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unanswered reviews and exact median hours to answer, per creation month."""
    return reviews.review_answer_backlog(_clean_reviews(spark, data_dir))


def comment_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty most frequent words in low-score review messages."""
    return reviews.comment_word_counts(read_table(spark, data_dir, "reviews_raw"))


# Geography

def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One coordinate and main city per zip prefix."""
    return geo.zip_centroids(read_table(spark, data_dir, "geolocation"))


def _line_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.line_distances(read_table(spark, data_dir, "order_items"),
                              read_table(spark, data_dir, "shop_orders"),
                              read_table(spark, data_dir, "customers"),
                              read_table(spark, data_dir, "sellers"),
                              read_table(spark, data_dir, "geolocation"))


def customer_seller_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-seller distance per order line."""
    return _line_distances(spark, data_dir).drop("freight_value")


def freight_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean freight and delivery days per distance band."""
    return geo.freight_by_distance_band(_line_distances(spark, data_dir),
                                        _staged_orders(spark, data_dir))


def geolocation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geolocation rows outside the country's bounding box."""
    return geo.geolocation_outliers(read_table(spark, data_dir, "geolocation"))


def normalize_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and seller places with normalised city and state text."""
    return geo.normalize_locations(read_table(spark, data_dir, "customers"),
                                   read_table(spark, data_dir, "sellers"))


# Baskets

def product_copurchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs bought together in at least two orders."""
    return basket.product_copurchase_pairs(read_table(spark, data_dir, "order_items"))


def category_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category rules with support, confidence and lift."""
    return basket.category_association_rules(read_table(spark, data_dir, "order_items"),
                                             _staged_products(spark, data_dir))


# Approximate and sampled answers

def approx_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct people per state among active orders."""
    return sampling.approx_customers_by_state(_staged_orders(spark, data_dir))


def approx_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers holding at least one percent of all lines."""
    return sampling.approx_top_sellers(read_table(spark, data_dir, "order_items"))


def stratified_order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable one-percent sample of staged orders within each state."""
    return sampling.stratified_sample(_staged_orders(spark, data_dir), "state", 0.01)


# Publishing and files

def publish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged orders and products to the staging layer, in place of
    earlier versions, and read their row counts back by name."""
    return batch.publish_staging(table_layers(spark, data_dir), _staged_orders(spark, data_dir),
                                 _staged_products(spark, data_dir))


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned reviews as a CSV folder with a header, in place of an
    earlier export, and read it back with the reviews schema."""
    path = f"{table_layers(spark, data_dir).root}/exports/reviews"
    review_csv.write_csv(_clean_reviews(spark, data_dir), path)
    checkpoint_root(spark)
    # The next export replaces the folder; rows returned by this one last.
    return review_csv.read_typed_csv(spark, path, schemas.REVIEWS).checkpoint(eager=True)


def dedupe_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish order lines, payments and review rows without exact repeats;
    return the deduplicated order lines."""
    layers = table_layers(spark, data_dir)
    out = batch.dedupe_tables({name: read_table(spark, data_dir, name)
                                  for name in ("order_items", "payments", "reviews_raw")}, layers)
    return out["order_items"]


# Models and forecasts

def customer_segments_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five k-means segments of people by standardised recency, frequency and value."""
    return models.customer_rfm_segments(_staged_orders(spark, data_dir),
                                        read_table(spark, data_dir, "order_items"))


def late_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out delivered orders scored for arriving after the estimate."""
    return models.late_delivery_model(_staged_orders(spark, data_dir),
                                      read_table(spark, data_dir, "order_items"),
                                      read_table(spark, data_dir, "products"),
                                      read_table(spark, data_dir, "sellers"))


def low_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out reviews scored for a low score."""
    return models.low_score_model(_clean_reviews(spark, data_dir), _staged_orders(spark, data_dir),
                                  read_table(spark, data_dir, "order_items"),
                                  read_table(spark, data_dir, "products"),
                                  read_table(spark, data_dir, "sellers"))


def monthly_order_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend forecast of distinct orders for the next three months."""
    return models.monthly_order_forecast(_staged_orders(spark, data_dir))


# Mart, histories and recommendations

def star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart's star schema; return the facts, one row per order line."""
    return star.publish_star(table_layers(spark, data_dir), read_table(spark, data_dir, "order_items"),
                             _staged_orders(spark, data_dir), _staged_products(spark, data_dir),
                             read_table(spark, data_dir, "sellers"))


def order_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders waiting for approval, dispatch and delivery on every calendar day."""
    return backlog.order_backlog_by_day(read_table(spark, data_dir, "shop_orders"))


def allocate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order line's part of the money paid for its order, in whole cents."""
    return takings.allocate_payments(read_table(spark, data_dir, "order_items"), read_table(spark, data_dir, "payments"))


def nearest_seller_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest seller of each category for each customer area, against the distance goods travel."""
    return nearest.nearest_seller_by_category(
        read_table(spark, data_dir, "order_items"), read_table(spark, data_dir, "shop_orders"),
        read_table(spark, data_dir, "customers"), read_table(spark, data_dir, "sellers"),
        _staged_products(spark, data_dir), read_table(spark, data_dir, "geolocation"))


def warehouse_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five warehouse sites that bring goods closest to customers."""
    return warehouses.warehouse_sites(read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "customers"),
                                      read_table(spark, data_dir, "geolocation"))


def customer_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every city and state each person ordered from, with the time it held."""
    return histories.customer_location_history(_staged_orders(spark, data_dir))


def next_purchase_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which categories returning customers buy after each category."""
    return histories.next_purchase_categories(read_table(spark, data_dir, "order_items"),
                                              _staged_products(spark, data_dir), _staged_orders(spark, data_dir))


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon people buy again after a first delivery that was late or on time."""
    return histories.repurchase_curve(_staged_orders(spark, data_dir))


def seller_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale with its seller's orders, deliveries and reviews known just before it."""
    return sellers.seller_track_record(read_table(spark, data_dir, "order_items"),
                                       read_table(spark, data_dir, "shop_orders"), _clean_reviews(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for each person, learned from all orders but their latest."""
    return recommend.product_recommendations(read_table(spark, data_dir, "order_items"), _staged_orders(spark, data_dir))


def review_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What review comments speak of, and how satisfied those who speak of it are."""
    return themes.review_themes(read_table(spark, data_dir, "reviews_raw"))
