"""Exact duplicates by content-defined chunk recipes.

Each text is cut where its own bytes say so, which makes equal texts equal
lists of chunks.  Chunks are merged under a short identifier, and each
identifier is verified to stand for one content only; should two contents
ever share one, all identifiers are made anew with another seed.  From then
on texts are compared by their recipes, the ordered lists of identifiers, and
a long text itself is never moved again.

A null text counts as empty; empty texts equal each other.  Of equal texts the
row with the largest id stays, a missing id being smaller than any other; of
rows that also repeat the id, one stays.  An empty table gives no rows.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.words import in_parts, in_slices, text_bytes
from marketlens.session import checkpoint_root

#: Fewest and most bytes of a chunk (the last one of a text may be shorter).
SMALLEST, LARGEST = 2048, 65536
#: One place in 2**12 ends a chunk, judged by the eight bytes before it.
_CUT_BITS, _MIX = 12, np.uint64(0x9E3779B97F4A7C15)
#: Tasks over which the rows of a group with over 1/1000 of all rows are dealt.
HOT_SHARE, DEALS = 1000, 64


def chunk_bounds(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the chunks of all texts begin and end (one more than there are
    chunks), and the number of chunks before each text and in all."""
    marks: list[int] = []
    if len(raw) >= 8:
        # Little-endian numbers of eight bytes, one from every place.
        eights = np.ndarray(len(raw) - 7, "<u8", np.ascontiguousarray(raw), strides=(1,))
        marks = (np.flatnonzero(eights * _MIX >> np.uint64(64 - _CUT_BITS) == 0) + 8).tolist()
    cuts, before = [0], [0]
    ends = bounds.tolist()
    for start, end in zip(ends, ends[1:]):
        while start < end:
            at = bisect_left(marks, start + SMALLEST)
            start = min(marks[at] if at < len(marks) else end, start + LARGEST, end)
            cuts.append(start)
        before.append(len(cuts) - 1)
    return np.array(cuts), np.array(before)


def _identifiers(raw: np.ndarray, cuts: np.ndarray, seed: int, width: int) -> list[bytes]:
    data = memoryview(np.ascontiguousarray(raw))
    ends = cuts.tolist()
    return [xxhash.xxh3_128_digest(data[a:b], seed)[:width] for a, b in zip(ends, ends[1:])]


def chunks(docs: DataFrame, text: str, seed: int = 0, width: int = 16) -> DataFrame:
    """All chunks of all texts: ``identifier`` and ``chunk``, each once per part of a batch."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in in_parts(whole, "text")):
            raw, bounds = text_bytes(batch["text"])
            cuts, _ = chunk_bounds(raw, bounds)
            content = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1,
                                            [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(raw)])
            names = pa.array(_identifiers(raw, cuts, seed, width), pa.binary())
            found = pa.table({"identifier": names, "chunk": content.cast(pa.binary())})
            yield from found.group_by(["identifier", "chunk"]).aggregate([]).to_batches()

    return docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(cut, "identifier binary, chunk binary")


def verified_seed(docs: DataFrame, text: str, width: int = 16) -> int:
    """The first seed under which every identifier has one content."""
    for seed in count():
        shared = (chunks(docs, text, seed, width).groupBy("identifier")
                  .agg(F.min("chunk").alias("low"), F.max("chunk").alias("high")).where("low != high"))
        if shared.isEmpty():
            return seed


def recipe(text: Column, seed: int = 0, width: int = 16) -> Column:
    """The identifiers of each text's chunks, in order and end to end."""
    def recipes(texts: pa.Array) -> pa.Array:
        raw, bounds = text_bytes(texts)
        cuts, before = chunk_bounds(raw, bounds)
        names = b"".join(_identifiers(raw, cuts, seed, width))
        return pa.array([names[a * width:b * width] for a, b in zip(before.tolist(), before[1:].tolist())], pa.binary())

    @F.arrow_udf("binary")
    def write_recipes(texts: pa.Array) -> pa.Array:
        return in_slices(recipes, texts, pa.binary())

    return write_recipes(text)


def with_group(rows: DataFrame, groups: DataFrame, key: str, size: str, spread_by: str) -> DataFrame:
    """``rows`` joined to the one row of ``groups`` that has their ``key``.

    Rows of a group that holds over one in ``HOT_SHARE`` of all rows are dealt
    over many tasks; there are fewer than ``HOT_SHARE`` such groups."""
    total = groups.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    hot = [row[0] for row in groups.where(F.col(size) * HOT_SHARE > total).select(F.xxhash64(key)).collect()]
    is_hot = F.xxhash64(key).isin(hot) if hot else F.lit(False)
    dealt = rows.withColumn("__deal", F.when(is_hot, F.pmod(F.xxhash64(spread_by), F.lit(DEALS))).otherwise(0).cast("int"))
    every = F.when(is_hot, F.sequence(F.lit(0), F.lit(DEALS - 1))).otherwise(F.array(F.lit(0)))
    return dealt.join(groups.withColumn("__deal", F.explode(every)), [key, "__deal"]).drop("__deal")


def equal_text_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 16) -> DataFrame:
    """One row per document: ``doc_id``, ``recipe``, ``text_sha256``,
    ``keep_id`` (the id of the row of its group that stays), ``group_size``
    and ``kept``."""
    checkpoint_root(docs.sparkSession)
    column = F.col(f"`{text}`")
    found = (docs.select(F.col(f"`{doc_id}`").alias("doc_id"),
                         recipe(column, verified_seed(docs, text, width), width).alias("recipe"),
                         F.sha2(F.coalesce(column, F.lit("")), 256).alias("text_sha256"))
             .withColumn("row", F.monotonically_increasing_id()).checkpoint(eager=True))
    place = F.struct("doc_id", "row")
    groups = (found.groupBy("recipe").agg(F.max(place).alias("keep"), F.count(F.lit(1)).alias("group_size"))
              .checkpoint(eager=True))
    return with_group(found, groups, "recipe", "group_size", "row").select(
        "doc_id", "recipe", "text_sha256", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"))


def drop_equal_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, that with the largest id."""
    names = docs.columns
    # Equal rows of a missing id are told apart by their copy number alone.
    row = F.struct(F.col(f"`{doc_id}`").isNull().alias("missing"),
                   F.coalesce(F.col(f"`{doc_id}`").cast("string"), F.lit("")).alias("id"),
                   F.sha2(F.coalesce(F.col(f"`{text}`"), F.lit("")), 256).alias("digest"))
    stays = equal_text_groups(docs, doc_id, text).where("kept").select(
        F.struct(F.col("doc_id").isNull().alias("missing"),
                 F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"),
                 F.col("text_sha256").alias("digest")).alias("__row"))
    copy = F.row_number().over(Window.partitionBy("__row").orderBy("__row"))
    return (docs.withColumn("__row", row).join(stays, "__row", "left_semi").withColumn("__copy", copy)
            .where("__copy = 1").select(*(F.col(f"`{name}`") for name in names)))
