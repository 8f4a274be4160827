"""Ordered rows per key, where one key may hold a large part of all rows.

A window over a key sends all its rows to one task.  Here a window covers a
key's rows of one bucket of time only, such as a day, and a second one runs
over the buckets, of which a key has few.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__bucket"


def with_neighbours(rows: DataFrame, key: str, bucket: Column, order: Sequence[str], value: Column) -> DataFrame:
    """``rows`` plus ``position`` (from 1) and ``total`` within their key, and
    ``previous`` and ``next``: ``value`` (a struct) of the rows before and
    after, null at either end.

    ``order`` is a total order within a key that never goes back to an earlier
    ``bucket``."""
    rows = rows.withColumn(_BUCKET, bucket)
    inside = Window.partitionBy(key, _BUCKET).orderBy(*order)
    over = Window.partitionBy(key).orderBy(_BUCKET)
    place = F.struct(*order)
    ends = (rows.groupBy(key, _BUCKET)
            .agg(F.count(F.lit(1)).alias("n"), F.min_by(value, place).alias("first"), F.max_by(value, place).alias("last"))
            .select(key, _BUCKET,
                    F.coalesce(F.sum("n").over(over.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"),
                    F.sum("n").over(Window.partitionBy(key)).alias("total"),
                    F.lag("last").over(over).alias("__last"), F.lead("first").over(over).alias("__next")))
    return (rows.withColumns({"position": F.row_number().over(inside), "previous": F.lag(value).over(inside),
                              "next": F.lead(value).over(inside)})
            .join(ends, [key, _BUCKET])
            .withColumns({"position": F.col("position") + F.col("__before"),
                          "previous": F.coalesce("previous", "__last"), "next": F.coalesce("next", "__next")})
            .drop(_BUCKET, "__before", "__last", "__next"))


def sums_before(events: DataFrame, key: str, time: str, sums: Mapping[str, Column]) -> DataFrame:
    """One row per ``key`` and ``time`` of ``events``: the ``sums`` over all
    events of the key that came strictly earlier, 0 without any."""
    per_time = (events.groupBy(key, time).agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in sums.items()))
                .withColumn(_BUCKET, F.to_date(time)))
    inside = Window.partitionBy(key, _BUCKET).orderBy(time).rowsBetween(Window.unboundedPreceding, -1)
    over = Window.partitionBy(key).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_time.groupBy(key, _BUCKET).agg(*(F.sum(name).alias(name) for name in sums)).select(
        key, _BUCKET, *(F.coalesce(F.sum(name).over(over), F.lit(0)).alias(f"__{name}") for name in sums))
    return (per_time.withColumns({name: F.coalesce(F.sum(name).over(inside), F.lit(0)) for name in sums})
            .join(earlier, [key, _BUCKET])
            .select(key, time, *((F.col(name) + F.col(f"__{name}")).alias(name) for name in sums)))
