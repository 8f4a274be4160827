"""Each staging job and report against its DuckDB statement, on two data sizes
and on the copy of the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from marketlens import jobs
from marketlens.plans import audits, delivery, reports, sales, staging
from tests.conftest import assert_matches_sql

CASES = [
    ("stage_orders", jobs.stage_orders, staging.STAGE_ORDERS_SQL, False),
    ("stage_products", jobs.stage_products, staging.STAGE_PRODUCTS_SQL, False),
    ("clean_reviews", jobs.clean_reviews, staging.CLEAN_REVIEWS_SQL, False),
    ("payment_mix", jobs.payment_mix, reports.PAYMENT_MIX_SQL, True),
    ("repeat_purchase_rate", jobs.repeat_purchase_rate, reports.REPEAT_PURCHASE_RATE_SQL, False),
    ("active_customers_by_state", jobs.active_customers_by_state,
     reports.ACTIVE_CUSTOMERS_BY_STATE_SQL, True),
    ("peak_months", jobs.peak_months, reports.PEAK_MONTHS_SQL, True),
    ("top_categories", jobs.top_categories, reports.TOP_CATEGORIES_SQL, True),
    ("monthly_growth", jobs.monthly_growth, reports.MONTHLY_GROWTH_SQL, True),
    ("delivery_time_by_state", jobs.delivery_time_by_state, reports.DELIVERY_TIME_BY_STATE_SQL, True),
    ("order_status_mix", jobs.order_status_mix, reports.ORDER_STATUS_MIX_SQL, True),
    ("top_sellers", jobs.top_sellers, reports.TOP_SELLERS_SQL, True),
    ("review_score_mix", jobs.review_score_mix, reports.REVIEW_SCORE_MIX_SQL, True),
    ("satisfaction_summary", jobs.satisfaction_summary, reports.SATISFACTION_SUMMARY_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, job, sql, ordered):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data_dir), data_dir, sql, ordered=ordered)


MORE_CASES = [
    ("audit_row_counts", jobs.audit_row_counts, audits.ROW_COUNTS_SQL),
    ("audit_cleaning", jobs.audit_cleaning, staging.CLEANING_COUNTS_SQL),
    ("audit_order_customers", jobs.audit_order_customers, audits.ORDER_CUSTOMER_MATCH_SQL),
    ("audit_delivery_days", jobs.audit_delivery_days, audits.DELIVERY_DAY_CLASSES_SQL),
    ("audit_incomplete_months", jobs.audit_incomplete_months, audits.INCOMPLETE_MONTHS_SQL),
    ("audit_orphan_keys", jobs.audit_orphan_keys, audits.ORPHAN_KEYS_SQL),
    ("audit_duplicate_rows", jobs.audit_duplicate_rows, audits.DUPLICATE_ROWS_SQL),
    ("audit_payment_reconciliation", jobs.audit_payment_reconciliation,
     audits.PAYMENT_RECONCILIATION_SQL),
    ("monthly_revenue", jobs.monthly_revenue, sales.MONTHLY_REVENUE_SQL),
    ("revenue_by_customer_state", jobs.revenue_by_customer_state, sales.REVENUE_BY_CUSTOMER_STATE_SQL),
    ("payment_type_by_month", jobs.payment_type_by_month, sales.PAYMENT_TYPE_BY_MONTH_SQL),
    ("basket_size_mix", jobs.basket_size_mix, sales.BASKET_SIZE_MIX_SQL),
    ("installments_by_payment_type", jobs.installments_by_payment_type,
     sales.INSTALLMENTS_BY_PAYMENT_TYPE_SQL),
    ("category_monthly_trend", jobs.category_monthly_trend, sales.CATEGORY_MONTHLY_TREND_SQL),
    ("top_products_per_category", jobs.top_products_per_category, sales.TOP_PRODUCTS_PER_CATEGORY_SQL),
    ("seller_revenue_concentration", jobs.seller_revenue_concentration,
     sales.SELLER_REVENUE_CONCENTRATION_SQL),
    ("freight_share_by_category", jobs.freight_share_by_category, sales.FREIGHT_SHARE_BY_CATEGORY_SQL),
    ("purchases_by_weekday_hour", jobs.purchases_by_weekday_hour, sales.PURCHASES_BY_WEEKDAY_HOUR_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", MORE_CASES, ids=[c[0] for c in MORE_CASES])
def test_more_matches_sql(spark, data_root, folder, name, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data_dir), data_dir, sql)
