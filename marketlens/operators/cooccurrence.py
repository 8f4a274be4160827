"""Exact co-occurrence counts of item pairs across baskets.

Listing every pair inside a basket costs the square of its size, so as few
are listed as the answer allows:

* baskets of a single item, and then items in fewer baskets than a pair must
  be in, are left out first;
* a pair in at least n baskets is in one other than the n - 1 largest, so
  pairs are listed for all the others and only looked up in the largest;
* a basket is dealt out in blocks of items, so that a large one spreads over
  many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import checkpoint_root

#: Items of a basket that one task pairs with the rest of it, about.
BLOCK_ITEMS = 256


def _listed(members: DataFrame) -> DataFrame:
    """All pairs ``a < b`` inside each basket."""
    sizes = members.groupBy("basket").agg(F.ceil(F.count("*") / BLOCK_ITEMS).alias("blocks"))
    dealt = members.join(sizes, "basket")
    left = dealt.select("basket", F.col("item").alias("a"), F.pmod(F.xxhash64("item"), "blocks").alias("block"))
    right = dealt.select("basket", F.col("item").alias("b"),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    return left.join(right, ["basket", "block"]).where("a < b").select("a", "b")


def cooccurring_pairs(baskets: DataFrame, basket: str, item: str, min_count: int = 2) -> DataFrame:
    """Pairs ``(a, b)`` with ``a < b`` held together by at least ``min_count``
    baskets, with ``baskets`` = that number.  Items compare by value; NULL
    items and rows without a basket are ignored."""
    rows = baskets.where(F.col(item).isNotNull() & F.col(basket).isNotNull()).select(
        F.col(basket).alias("basket"), F.col(item).alias("item"))
    several = rows.groupBy("basket").agg(F.min("item").alias("a"), F.max("item").alias("b")).where("a < b")
    members = rows.join(several.select("basket"), "basket", "left_semi").distinct()
    if min_count < 2:
        return _listed(members).groupBy("a", "b").agg(F.count("*").alias("baskets"))

    checkpoint_root(baskets.sparkSession)
    frequent = members.groupBy("item").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    # Baskets are read several times from here on, so they are worked out once.
    members = members.join(frequent.select("item"), "item", "left_semi").checkpoint()
    largest = (members.groupBy("basket").agg(F.count("*").alias("n"))
               .orderBy(F.desc("n"), "basket").limit(min_count - 1).select("basket"))
    held = members.join(largest, "basket", "left_semi").groupBy("item").agg(F.collect_list("basket").alias("held"))
    counts = (_listed(members.join(largest, "basket", "left_anti"))
              .groupBy("a", "b").agg(F.count("*").alias("others")))
    both = (counts.join(held.select(F.col("item").alias("a"), F.col("held").alias("held_a")), "a", "left")
            .join(held.select(F.col("item").alias("b"), F.col("held").alias("held_b")), "b", "left"))
    total = F.col("others") + F.coalesce(F.array_size(F.array_intersect("held_a", "held_b")), F.lit(0))
    return both.select("a", "b", total.alias("baskets")).where(F.col("baskets") >= min_count)
