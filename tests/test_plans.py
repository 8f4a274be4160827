"""Physical plans of the main jobs, read from ``explain()``: filters reach
the Parquet scan, scans read only the needed columns, no Python runs in the
reports, and shares are windowed over grouped rows only."""

from __future__ import annotations

import contextlib
import io

import pytest

from marketlens import jobs
from marketlens.plans import staging
from marketlens.sources.tables import read_table

REPORTS = ["payment_mix", "repeat_purchase_rate", "active_customers_by_state", "peak_months",
           "top_categories", "monthly_growth", "delivery_time_by_state", "order_status_mix", "top_sellers",
           "review_score_mix", "satisfaction_summary", "clean_reviews", "stage_orders", "stage_products"]


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_without_python(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_year_filter_reaches_the_scan(spark, sf001):
    text = plan_text(jobs.monthly_growth(spark, sf001))
    scan = [line for line in text.splitlines() if line.startswith("PushedFilters") and "order_purchase" in line]
    assert any("GreaterThanOrEqual(order_purchase_timestamp" in s and "LessThan(order_purchase_timestamp" in s
               for s in scan)


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(jobs.payment_mix(spark, sf001))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas == ["ReadSchema: struct<payment_type:string,payment_value:decimal(10,2)>"]
    text = plan_text(jobs.order_status_mix(spark, sf001))
    assert "order_approved_at" not in text and "customer_zip_code_prefix" not in text


def test_status_filter_pushed_to_orders_scan(spark, sf001):
    text = plan_text(jobs.top_categories(spark, sf001))
    assert "EqualTo(order_status,delivered)" in text


def test_share_window_runs_over_grouped_rows(spark, sf001):
    text = plan_text(jobs.order_status_mix(spark, sf001), "simple")
    lines = text.splitlines()
    window = next(i for i, line in enumerate(lines) if "Window [" in line)
    final_agg = next(i for i, line in enumerate(lines) if "HashAggregate" in line)
    assert window < final_agg


def test_category_lookup_is_broadcast_on_its_size(spark, sf001):
    text = plan_text(staging.stage_products(read_table(spark, sf001, "products"),
                                            read_table(spark, sf001, "category_translation")), "simple")
    assert "BroadcastHashJoin" in text and "BroadcastExchange" in text


def test_top_products_limit_runs_before_the_shuffle(spark, sf001):
    text = plan_text(jobs.top_products_per_category(spark, sf001), "simple")
    assert "WindowGroupLimit" in text and "Partial" in text


def test_place_names_use_vectorised_python(spark, sf001):
    text = plan_text(jobs.normalize_locations(spark, sf001))
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text


ALL_JOBS = sorted(name for name, fn in vars(jobs).items()
                  if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__)


@pytest.mark.parametrize("name", ALL_JOBS)
def test_no_cross_products_or_row_python(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001), "simple")
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in text
