"""Document fingerprints by winnowing.

Every run of ``k`` characters has a rolling hash.  Of each window of
consecutive hashes the smallest is chosen, the rightmost on ties, and kept
with its position.  Two texts that share ``k + window - 1`` characters in a
row therefore share a chosen hash, wherever the passage stands.

A text with fewer hashes than a window has one, its smallest; one shorter
than ``k`` has the hash of the whole; an empty or null text has none.  Equal
texts have equal fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import in_parts

#: Characters per hash and hashes per window: a passage of 20 characters is always
#: noticed, so half of a text of 40 counts as likeness, at one hash in seven characters.
K = 8
WINDOW = 13

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_UPPER = np.uint64(0xFFFFFFFF00000000)
#: Characters hashed at once, so that memory is bounded for any text.
_STRIDE = 1 << 20


def rolling_hashes(codes: np.ndarray, k: int) -> np.ndarray:
    """A 32-bit hash of each run of ``k`` codes, in the upper half of a 64-bit
    number.  Runs are put together from halves, so this takes few passes."""
    single = codes.astype(np.uint64) + np.uint64(1)
    spans, length = single, 1
    for digit in f"{k:b}"[1:]:
        spans = spans[:-length] * _power(length) + spans[length:]
        length *= 2
        if digit == "1":
            spans = spans[:len(single) - length] * _power(1) + single[length:]
            length += 1
    return ((spans ^ (spans >> np.uint64(32))) * _MIX) & _UPPER


def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(_BASE, exponent, 1 << 64))


def winnow(codes: np.ndarray, k: int = K, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The chosen hashes of a text, in order, their positions, and for each the
    first window that it was chosen for."""
    if not len(codes):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)
    k = min(k, len(codes))
    window = min(window, len(codes) - k + 1)
    positions, hashes, windows = [], [], []
    for start in range(0, len(codes) - k - window + 2, _STRIDE):
        part = rolling_hashes(codes[start:start + _STRIDE + window + k - 2], k)
        # Later positions have smaller low halves and so win ties.
        low = part | np.arange(len(part), 0, -1, dtype=np.uint64)
        reached = 1
        while reached < window:
            shift = min(reached, window - reached)
            low = np.minimum(low[:-shift], low[shift:])
            reached += shift
        changes = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
        chosen = low[changes]
        windows.append(start + changes)
        positions.append(start + len(part) - (chosen & np.uint64(0xFFFFFFFF)).astype(np.int64))
        hashes.append((chosen >> np.uint64(32)).astype(np.uint32))
    at, found = np.concatenate(positions), np.concatenate(hashes)
    new = np.append(True, at[1:] != at[:-1])
    return found[new], at[new], np.concatenate(windows)[new]


def characters(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)


def fingerprint(text: Column, k: int = K, window: int = WINDOW) -> Column:
    """An array of (hash, position) per text."""
    kind = pa.list_(pa.struct([("hash", pa.int64()), ("position", pa.int64())]))

    @F.arrow_udf("array<struct<hash: long, position: long>>")
    def choose(texts: pa.Array) -> pa.Array:
        rows = (winnow(characters(text), k, window) for text in texts.to_pylist())
        return pa.array([[{"hash": h, "position": p} for h, p in zip(a.tolist(), b.tolist())] for a, b, _ in rows], kind)

    return choose(text)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Twice the distinct hashes in common over those of both; 1 for two empty texts."""
    a, b = np.unique(a), np.unique(b)
    total = len(a) + len(b)
    return 2 * len(np.intersect1d(a, b, assume_unique=True)) / total if total else 1.0


def _hex(hashes: np.ndarray) -> str:
    return hashes.astype(">u4").tobytes().hex()


def _in_order(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Documents sorted by id (missing ids first, then by text) within ranges,
    each range followed by the first document of the next one that has any,
    marked ``borrowed``; the last is followed by the very first."""
    spark = docs.sparkSession
    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(rows.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts)))
    bounds = F.array(*(F.lit(int(cut)) for cut in cuts)) if cuts else F.array().cast("array<long>")
    # One id per range reaches the driver.
    place = F.coalesce(F.size(F.filter(bounds, lambda cut: cut <= F.col("doc_id"))), F.lit(0))
    heads = sorted((r["part"], r["head"]["doc_id"]) for r in
                   rows.select(place.alias("part"), F.struct("doc_id").alias("head")).groupBy("part")
                   .agg(F.min("head").alias("head")).collect())
    if not heads:
        return rows.select(F.lit(0).alias("part"), F.lit(False).alias("borrowed"), "doc_id", "text")
    before = {head: heads[i - 1][0] for i, (_, head) in enumerate(heads)}
    lent = F.create_map(*chain(*((F.lit(head), F.lit(part)) for head, part in before.items() if head is not None)))
    lender = lent[F.col("doc_id")] if len(before) > (None in before) else F.lit(None).cast("int")
    if None in before:
        lender = F.when(F.col("doc_id").isNull(), before[None]).otherwise(lender)
    homes = F.filter(F.array(F.struct(place.alias("part"), F.lit(False).alias("borrowed")),
                             F.struct(lender.alias("part"), F.lit(True).alias("borrowed"))),
                     lambda home: home.part.isNotNull())
    return (rows.select(F.explode(homes).alias("home"), "doc_id", "text").select("home.*", "doc_id", "text")
            .repartitionById(parts, "part").sortWithinPartitions("part", "borrowed", "doc_id", "text"))


def compare_with_next(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      k: int = K, window: int = WINDOW) -> DataFrame:
    """Compares each document with the next by id, and with an edited text:
    its own with the last half replaced by the start of the next document
    (after the last comes the first).

    Columns: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint`` and
    ``edited_fingerprint`` (the chosen hashes in text order, eight hex digits
    each), ``near_edited`` and ``near_next`` (likeness from 0 to 1), and
    ``positions`` (where in the text each hash of ``fingerprint`` starts).
    Documents with the same id follow one another by text."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # (doc_id, characters, hashes, their positions) of the row before
        for batch in (part for whole in batches for part in in_parts(whole, "text")):
            found = []
            for _, borrowed, row_id, content in zip(*(column.to_pylist() for column in batch.columns)):
                if borrowed and last is None:
                    continue  # a second copy of the borrowed document
                codes = characters(content)
                hashes, positions, _ = winnow(codes, k, window)
                if last is not None:
                    last_id, own, own_hashes, own_positions = last
                    half = len(own) // 2
                    edited = np.concatenate((own[:len(own) - half], codes[:half]))
                    edited_hashes = winnow(edited, k, window)[0]
                    digest = hashlib.sha256(edited.tobytes().decode("utf-32-le", "surrogatepass").encode())
                    found.append({"doc_id": last_id, "n_chars": len(own), "edited_sha256": digest.hexdigest(),
                                  "fingerprint": _hex(own_hashes), "edited_fingerprint": _hex(edited_hashes),
                                  "near_edited": likeness(own_hashes, edited_hashes),
                                  "near_next": likeness(own_hashes, hashes), "positions": own_positions})
                last = None if borrowed else (row_id, codes, hashes, positions)
            yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                        ("near_edited", pa.float64()), ("near_next", pa.float64()),
                        ("positions", pa.list_(pa.int64()))])
    return _in_order(docs, doc_id, text).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double, positions array<long>")
