"""Tables that are replaced while in use, and raw tables that grow by
deliveries.  All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from marketlens import jobs
from marketlens.sources import deliveries


@pytest.mark.parametrize("job", [jobs.stage_products, jobs.clean_reviews, jobs.export_csv, jobs.dedupe_raw_tables])
def test_results_outlive_a_rerun(spark, sf0001, job):
    first = job(spark, sf0001)
    rows = job(spark, sf0001).count()
    assert rows > 0 and len(first.collect()) == rows


def order(i, status, delivered=None):
    return (f"o{i}", f"c{i}", status, dt.datetime(2017, 1, i), None, None, delivered, dt.datetime(2017, 2, 1))
