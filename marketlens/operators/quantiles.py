"""Exact per-group medians without sorting any group whole.

A coarse histogram (value // bin_width) finds, for every group, the bins
holding the two middle ranks; a second pass ranks only the values inside
those bins.  Windows therefore run over bin counts and over single bins,
whose size is bounded by ``bin_width`` distinct values, never over all the
values of a large group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_GROUP = "__group"


def middle_values(df: DataFrame, keys: Sequence[str], value: str, bin_width: int) -> DataFrame:
    """Per group of ``keys`` (NULL a group): ``n`` non-NULL whole-number values
    and the values at ranks ``(n + 1) // 2`` (``low``) and ``n // 2 + 1``
    (``high``); the median is ``(low + high) / 2``."""
    keys = list(keys)
    # Text form of the keys, so groups with NULL keys still match in joins.
    group = F.to_json(F.struct(*[F.col(k) for k in keys]), {"ignoreNullFields": "false"})
    rows = (df.where(F.col(value).isNotNull())
            .select(*keys, group.alias(_GROUP), F.col(value).cast("long").alias("v"))
            .withColumn("bin", F.floor(F.col("v") / F.lit(bin_width)))
            .groupBy(*keys, _GROUP, "bin", "v").agg(F.count(F.lit(1)).alias("c")))
    bins = rows.groupBy(*keys, _GROUP, "bin").agg(F.sum("c").alias("c"))
    running = Window.partitionBy(_GROUP).orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    bins = (bins.withColumn("cum", F.sum("c").over(running))
            .withColumn("n", F.sum("c").over(Window.partitionBy(_GROUP)))
            .withColumn("before", F.col("cum") - F.col("c")))
    ranks = F.array(
        F.struct(F.lit("low").alias("which"), F.floor((F.col("n") + 1) / 2).cast("long").alias("rank")),
        F.struct(F.lit("high").alias("which"), (F.floor(F.col("n") / 2) + 1).cast("long").alias("rank")))
    targets = (bins.select(*keys, _GROUP, "n", "bin", "before", "cum", F.explode(ranks).alias("t"))
               .where((F.col("t.rank") > F.col("before")) & (F.col("t.rank") <= F.col("cum")))
               .select(*keys, _GROUP, "n", "bin", "before", F.col("t.which").alias("which"),
                       F.col("t.rank").alias("rank")))
    wanted_bins = targets.select(_GROUP, "bin").distinct()
    per_value = rows.join(wanted_bins, [_GROUP, "bin"]).select(_GROUP, "bin", "v", "c")
    within = Window.partitionBy(_GROUP, "bin").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    per_value = per_value.withColumn("cum_in_bin", F.sum("c").over(within))
    offset = F.col("rank") - F.col("before")
    picked = (per_value.join(targets, [_GROUP, "bin"])
              .where((offset <= F.col("cum_in_bin")) & (offset > F.col("cum_in_bin") - F.col("c"))))
    return picked.groupBy(*keys, _GROUP).agg(
        F.max("n").alias("n"),
        F.max(F.when(F.col("which") == "low", F.col("v"))).alias("low"),
        F.max(F.when(F.col("which") == "high", F.col("v"))).alias("high")).drop(_GROUP)
