"""Near-duplicate documents by SimHash, found by meeting in the middle.

Two fingerprints that differ in at most 2h bits have a value between them
that differs from each in at most h.  So every fingerprint stands for all its
variants within h flipped bits, and fingerprints that share a variant are
near duplicates.  Variants are dealt to tasks by their leading bits: a
fingerprint travels once to each block that holds some of its variants, and
only there are they listed, sorted and compared.

Equal fingerprints are merged before and linked copies become one row per
fingerprint and block, so large groups of copies never form all their pairs.

Nulls and blank texts have fingerprint zero and are linked like any other.
Repeated rows each get a result, in the same group.  Where ids repeat, a
group is named by its smallest id; a missing id never names a group unless
the group has no other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.words import in_slices, split_words, sum_between, text_bytes
from marketlens.session import checkpoint_root

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
#: One byte lane per bit: lane j of entry v is bit j of v.
LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()
#: Variants listed at once in one task, about.
BLOCK_VARIANTS = 1 << 21


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """The SimHash of each text over its word shingles, repeats included."""
    raw, bounds = text_bytes(texts)
    words, word_bounds = split_words(LOWER[raw], bounds)
    ends = np.frombuffer(words.buffers()[1], np.int64)[1:len(words) + 1]
    lengths = np.diff(ends, prepend=0)
    ends = ends + np.arange(len(words))
    # All words with one space after each, so that a shingle is one slice.
    joined = np.full(int(ends[-1]) + 1 if len(ends) else 0, 0x20, np.uint8)
    if len(ends):
        joined[np.arange(len(joined) - len(words)) + np.repeat(np.arange(len(words)), lengths)] = np.frombuffer(
            words.buffers()[2], np.uint8)
    n_words = np.diff(word_bounds)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle + 1, 1), 0)
    shingle_bounds = np.concatenate(([0], np.cumsum(n_shingles)))
    first = np.arange(shingle_bounds[-1]) + np.repeat(word_bounds[:-1] - shingle_bounds[:-1], n_shingles)
    last = np.minimum(first + shingle, np.repeat(word_bounds[1:], n_shingles)) - 1
    data, digest = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(data[a:b], 42) for a, b in
                          zip((ends[first] - lengths[first]).tolist(), ends[last].tolist())),
                         np.uint64, len(first))
    # Byte lanes hold counts up to 255, so at most 255 shingles are added at a time.
    cuts = np.unique(np.concatenate((shingle_bounds, np.arange(0, len(hashes), 255))))
    bits = np.zeros((len(texts), 64), np.int64)
    if len(hashes):
        sums = np.add.reduceat(LANES[hashes.view(np.uint8)].reshape(-1, 8), cuts[:-1], axis=0).view(np.uint8)
        full = np.flatnonzero(n_shingles)
        bits[full] = np.add.reduceat(sums, np.searchsorted(cuts, shingle_bounds[full]), axis=0, dtype=np.int64)
    return np.packbits(2 * bits > n_shingles[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def simhash(text: Column, shingle: int = 4) -> Column:
    """The 64-bit SimHash of each text as a long."""
    @F.arrow_udf("long")
    def hash_texts(texts: pa.Array) -> pa.Array:
        return in_slices(lambda part: pa.array(fingerprints(part, shingle).view(np.int64)), texts, pa.int64())

    return hash_texts(text)


def _masks(bits: int, flips: int) -> list[int]:
    """All numbers of ``bits`` bits with at most ``flips`` of them set, fewest first."""
    return [sum(1 << at for at in chosen) for n in range(flips + 1) for chosen in combinations(range(bits), n)]


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining each a[i] with b[i]: the smallest position that is linked."""
    while True:
        low = np.minimum(labels[a], labels[b])
        new = labels.copy()
        for side in (a, b):
            np.minimum.at(new, side, low)
            np.minimum.at(new, labels[side], low)
        new = new[new]
        if np.array_equal(new, labels):
            return labels
        labels = new


def _neighbours(values: np.ndarray, left: np.ndarray, low_bits: int, half: int,
                rows: np.ndarray) -> Iterator[np.ndarray]:
    """Pairs of ``rows`` that share a variant in their low bits.  ``left``
    holds the flips that remain for these.  A crowded block is halved by its
    next bit until its variants fit."""
    masks = np.array(_masks(low_bits, half), np.uint64)
    if len(rows) * len(masks) > 4 * BLOCK_VARIANTS and low_bits > half:
        bit = values[rows] >> np.uint64(low_bits - 1) & np.uint64(1)
        for side in (0, 1):
            remaining = left - (bit != side)
            stay = remaining >= 0
            yield from _neighbours(values, remaining[stay], low_bits - 1, half, rows[stay])
        return
    flips = np.bitwise_count(masks)
    low = values[rows] & np.uint64((1 << low_bits) - 1)
    variants, owners = [], []
    for remaining in range(half + 1):
        some = np.flatnonzero(left == remaining)
        own = masks[flips <= remaining]
        variants.append((low[some, None] ^ own).ravel())
        owners.append(np.repeat(rows[some], len(own)))
    variants, owners = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variants)
    same = np.flatnonzero(variants[order[1:]] == variants[order[:-1]])
    yield np.unique(np.sort(np.stack((owners[order[same]], owners[order[same + 1]])), axis=0), axis=1)


def _linked(values: np.ndarray, left: np.ndarray, low_bits: int, half: int) -> np.ndarray:
    """For each fingerprint of a block, the position of the smallest one it is
    linked to through variants in this block."""
    labels = np.arange(len(values))
    for pairs in _neighbours(values, left.astype(np.int64), low_bits, half, np.arange(len(values))):
        near = np.bitwise_count(values[pairs[0]] ^ values[pairs[1]]) <= 2 * half
        labels = _merge(labels, *pairs[:, near])
    return labels


def near_links(prints: DataFrame, column: str, max_bits: int = 4) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct values of ``column``
    within ``max_bits`` (even) differing bits, directly or over others."""
    if max_bits % 2 or max_bits < 0:
        raise ValueError("max_bits must be even: variants flip half as many bits")
    half = max_bits // 2
    checkpoint_root(prints.sparkSession)
    values = prints.select(F.col(column).alias("value")).distinct().checkpoint(eager=True)
    expected = values.count() * len(_masks(64, half)) / BLOCK_VARIANTS
    high = min(32, max(6, ceil(log2(max(1, expected)))))

    # A fingerprint goes to the blocks of its variants, with the flips left for the low bits.
    blocks = F.explode(F.array(*(F.struct(F.lit(mask).alias("mask"), F.lit(half - mask.bit_count()).alias("flips"))
                                 for mask in _masks(high, half)))).alias("near")
    dealt = (values.select("value", blocks)
             .select(F.shiftrightunsigned("value", 64 - high).bitwiseXOR(F.col("near.mask")).alias("block"),
                     "value", F.col("near.flips").alias("flips"))
             .repartition("block").sortWithinPartitions("block", "value"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _groups(batches, "block"):
            value = block["value"].to_numpy().view(np.uint64)
            roots = _linked(value, block["flips"].to_numpy(), 64 - high, half)
            linked = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.RecordBatch.from_arrays([pa.array(value[linked].view(np.int64)),
                                              pa.array(value[roots[linked]].view(np.int64))], ["a", "b"])

    return dealt.mapInArrow(link, "a long, b long")


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Whole runs of equal ``key`` from sorted batches."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = table[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if held and held[-1][key][0] != table[key][start]:
                yield pa.concat_tables(held).combine_chunks()
                held = []
            held.append(table.slice(start, end - start))
    if held:
        yield pa.concat_tables(held).combine_chunks()


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``fingerprint`` (long),
    ``component_id`` (the smallest id of its group) and ``first`` (whether it
    is the document of its group that would stay)."""
    checkpoint_root(docs.sparkSession)
    prints = (docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.xxhash64(F.col(f"`{text}`")).alias("text_hash"),
                          simhash(F.col(f"`{text}`"), shingle).alias("fingerprint"))
              .checkpoint(eager=True))
    roots = connected_components(near_links(prints, "fingerprint", max_bits), "a", "b")
    distinct = (prints.groupBy("fingerprint")
                .agg(F.min("doc_id").alias("lowest"), F.min(F.struct("doc_id", "text_hash")).alias("head"))
                .join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                .withColumn("root", F.coalesce("root", "fingerprint")))
    groups = distinct.groupBy("root").agg(F.min("lowest").alias("component_id"), F.min("head").alias("head"))
    named = distinct.select("fingerprint", "root").join(groups, "root").drop("root")
    row = F.struct("doc_id", "text_hash")
    return prints.join(named, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "component_id", row.eqNullSafe(F.col("head")).alias("first"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that with the
    smallest id."""
    names = docs.columns
    # Keys that also hold for missing ids; rows equal in both are copies.
    keys = {"__id": F.coalesce(F.col(f"`{doc_id}`").cast("long"), F.lit(-2**63)),
            "__hash": F.xxhash64(F.col(f"`{text}`"))}
    first = (near_duplicate_groups(docs, doc_id, text, shingle, max_bits).where("first")
             .select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("__id"),
                     F.col("text_hash").alias("__hash")).distinct())
    copy = F.row_number().over(Window.partitionBy("__id", "__hash").orderBy("__id"))
    return (docs.withColumns(keys).join(first, ["__id", "__hash"]).withColumn("__copy", copy)
            .where("__copy = 1").select(*(F.col(f"`{name}`") for name in names)))
