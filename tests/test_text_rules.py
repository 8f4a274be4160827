"""Text rules on small rows built here, and place-name normalisation
against a plain-Python restatement over the test tables."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata

import pytest
from marketlens.functions.text import cut_to_seconds, parse_score, readable_timestamp, valid_score
from marketlens.plans import staging


@pytest.mark.parametrize("text,value", [
    (" 4 ", 4), ("+4", 4), ("04", 4), ("-4", -4), ("4.0", None), ("n/a", None), ("", None),
    (None, None), ("0", 0), ("6", 6), ("\t5\n", 5), ("99999999999", None), ("4 4", None),
    ("0000000000000000000000003", 3),
])
def test_parse_score(spark, text, value):
    row = spark.createDataFrame([(text,)], "s string").select(
        parse_score("s").alias("v"), valid_score("s").alias("ok")).first()
    assert row["v"] == value
    assert row["ok"] == (value is not None and 1 <= value <= 5)


@pytest.mark.parametrize("text,value,readable", [
    ("2017-01-13 10:00:00.999", dt.datetime(2017, 1, 13, 10, 0, 0), True),
    ("2017-02-13 10:00:00-03:00", dt.datetime(2017, 2, 13, 10, 0, 0), True),
    ("2017-02-07 00:00:00", dt.datetime(2017, 2, 7), True),
    ("", None, True), (None, None, True),
    ("N/D", None, False), ("13/02/2017", None, False), ("2017-02-30 00:00:00", None, False),
    ("2017", None, False), ("  ", None, False),
])
def test_timestamp_cut(spark, text, value, readable):
    row = spark.createDataFrame([(text,)], "s string").select(
        cut_to_seconds("s").alias("v"), readable_timestamp("s").alias("ok")).first()
    assert row["v"] == value
    assert row["ok"] == readable


def test_clean_reviews_edge_rows(spark):
    # Review rows made up for this test: duplicates, dirty scores and timestamps.
    rows = [
        ("r1", "o1", "5", "2017-01-12 00:00:00", "2017-01-13 10:00:00.999"),
        ("r1", "o2", "5", "2017-02-12 00:00:00", "2017-02-13 10:00:00-03:00"),
        ("r2", "o3", " 4 ", "2017-02-06 00:00:00", "2017-02-07 10:00:00"),
        ("r3", "o4", "3", "2017-02-21 00:00:00", ""),
        ("r4", "o5", "1", "2017-04-08 00:00:00", "2017-04-09 10:00:00"),
        ("r5", "o6", "0", "2017-01-02 00:00:00", "2017-01-03 10:00:00"),
        ("r6", "o7", "6", "2017-04-11 00:00:00", "2017-04-12 10:00:00"),
        ("r7", "o8", "4.0", "2017-04-13 00:00:00", "2017-04-14 10:00:00"),
        ("r8", "o9", None, "2017-04-13 00:00:00", "2017-04-14 10:00:00"),
        ("r9", "o9", "2", "2017-04-13 00:00:00", "N/D"),
        ("r4", "o5", "1", "2017-04-08 00:00:00", "2017-04-09 10:00:00"),
    ]
    raw = spark.createDataFrame(rows, "review_id string, order_id string, review_score string, "
                                      "review_creation_date string, review_answer_timestamp string")
    kept = staging.clean_reviews(raw).collect()
    assert sorted(r["review_id"] for r in kept) == ["r1", "r1", "r2", "r3", "r4", "r4"]
    assert all(r["review_answer_timestamp"] is None or r["review_answer_timestamp"].minute == 0 for r in kept)
    counts = staging.cleaning_counts(raw).first().asDict()
    assert counts == {"rows_read": 11, "rows_kept": 6, "dropped_score": 4, "dropped_timestamp": 1}


def _city(text):
    if text is None:
        return None
    t = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c))
    t = re.sub(r"\s+", " ", t.lower()).strip()
    t = t[:-1] if t.endswith("/") else t
    return t.strip() or None


def _state(text):
    if text is None:
        return None
    t = text.strip().upper()
    if re.fullmatch("[A-Z]{2}", t):
        return t
    head = t.split("/", 1)[0].strip()
    return head if re.fullmatch("[A-Z]{2}", head) else None
