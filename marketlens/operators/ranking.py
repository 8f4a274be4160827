"""Global row numbers without a single-partition window.

``row_number() over (order by ...)`` with no partition key sends every row
to one task.  Here the rows are range-partitioned and sorted by Spark,
frozen with a reliable checkpoint so the partitioning cannot change between
the two passes, and numbered as the row's position within its partition
plus the number of rows in all earlier partitions.  Only one count per
partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import checkpoint_root

_PART = "__part"
_LOCAL = "__local"


def with_global_row_number(df: DataFrame, order: Sequence[Column],
                           name: str = "row_number") -> tuple[DataFrame, int]:
    """``df`` plus a 1-based row number in ``order`` (make ``order`` total,
    e.g. end it with a unique key, for repeatable numbers), and the number of
    rows."""
    checkpoint_root(df.sparkSession)
    sorted_rows = (df.orderBy(*order)
                   .withColumn(_PART, F.spark_partition_id())
                   .withColumn(_LOCAL, F.monotonically_increasing_id()))
    frozen = sorted_rows.checkpoint(eager=True)
    sizes = {r[_PART]: r["n"] for r in
             frozen.groupBy(_PART).agg(F.count(F.lit(1)).alias("n")).collect()}
    parts = sorted(sizes)
    offsets = dict(zip(parts, [0] + list(accumulate(sizes[p] for p in parts))[:-1]))
    # One entry per partition: a map literal bounded by the partition count.
    offset_map = F.create_map(*[F.lit(v) for p in parts for v in (p, offsets[p])])
    offset_col = (F.element_at(offset_map, F.col(_PART)).cast("long")
                  if parts else F.lit(0).cast("long"))
    # monotonically_increasing_id puts the partition id in the upper 31 bits
    # and the row's position within the partition in the lower 33.
    position = F.col(_LOCAL) - F.shiftleft(F.col(_PART).cast("long"), 33)
    numbered = frozen.withColumn(name, offset_col + position + 1).drop(_PART, _LOCAL)
    return numbered, sum(sizes.values())
