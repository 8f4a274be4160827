"""Share-of-total, deterministic top-n and previous-row change.

These run after aggregation, on one row per group.  The share and the
previous-row windows have no partition key, so Spark evaluates them in a
single task; that is cheap because their input is the grouped result (a few
dozen statuses, states, scores or months), never raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import percent


def _col(value) -> Column:
    return value if isinstance(value, Column) else F.col(value)


def with_share(grouped: DataFrame, measure: str, name: str = "pct",
               within: Sequence[str] = (), precision: int = 5) -> DataFrame:
    """Add ``100 * measure / sum(measure)`` over all rows (or over each
    ``within`` group), rounded half away from zero to two places.

    Apply it before any top-n cut so the denominator covers every group.
    """
    window = Window.partitionBy(*within)
    total = F.sum(measure).over(window)
    return grouped.withColumn(name, percent(F.col(measure), total, precision=precision))


def sort_keys(order: Sequence) -> list[Column]:
    """Sort columns: strings ``'-x'`` mean descending, others ascending;
    NULLs come last either way."""
    cols = []
    for item in order:
        if isinstance(item, Column):
            cols.append(item)
        elif item.startswith("-"):
            cols.append(F.col(item[1:]).desc_nulls_last())
        else:
            cols.append(F.col(item).asc_nulls_last())
    return cols


def top_n(df: DataFrame, n: int, order: Sequence) -> DataFrame:
    """The first ``n`` rows in ``order``.  Include the group keys in ``order``
    so ties are broken the same way on every run.  Spark plans this as a
    per-partition top-n merged in one task, never a full sort."""
    return df.orderBy(*sort_keys(order)).limit(n)


def with_previous(df: DataFrame, measure: str, order: str, name: str) -> DataFrame:
    """Add the value of ``measure`` on the preceding row in ``order`` (NULL on
    the first).  Gaps in ``order`` are not filled."""
    return df.withColumn(name, F.lag(measure).over(Window.orderBy(F.col(order).asc_nulls_last())))
