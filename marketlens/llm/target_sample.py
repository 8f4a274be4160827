"""Drawing documents that resemble a target text, with bit-sliced weights.

Features are runs of one to three consecutive words, hashed into buckets.  A
bucket's gain says how much more often the target uses it than the corpus, in
whole thousandths of a logarithm.  A document's weight is the sum of the gains
of all its features.

The sum is taken over bits.  Bit i of all bucket counts of a document is one
plane of as many bits as there are buckets; bit j of all gains is another, the
last of them with a negative sign.  The bits that two planes share count
2^(i+j) each, so the weight is exact and needs no multiplication.

A null text counts as empty and has no features, weight 0 and only its noise.
Repeated rows each get a result.  Documents without an id share their noise.
An empty corpus gives no rows; an empty target makes all gains depend on the
corpus alone.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import in_slices, slices, split_words, text_bytes
from marketlens.operators.ranking import with_global_row_number
from marketlens.session import checkpoint_root

BUCKETS = 10_000
#: Words and texts whose features are held at once.
BLOCK_WORDS, BLOCK_TEXTS = 1 << 16, 256

#: Every byte that stands in no word as a space, and A-Z in lower case.
FOLD = np.full(256, 0x20, np.uint8)
for _kept in (range(0x30, 0x3A), range(0x61, 0x7B), range(0x80, 0x100)):
    FOLD[_kept] = _kept
FOLD[0x41:0x5B] = range(0x61, 0x7B)

SPACE = np.uint32(zlib.crc32(b" "))


def _zero_byte_tables() -> np.ndarray:
    """``tables[d, n, k, b]``: what byte k of a CRC-32, being b, becomes after
    n * 64**d zero bytes."""
    byte = np.arange(256, dtype=np.uint32)
    one = byte.copy()
    for _ in range(8):
        one = np.where(one & 1, (one >> 1) ^ np.uint32(0xEDB88320), one >> 1)
    tables = np.empty((5, 64, 4, 256), np.uint32)
    for digit in range(5):
        state = np.stack([byte << np.uint32(8 * k) for k in range(4)])
        for n in range(64):
            tables[digit, n] = state
            if digit == 0:
                state = one[state & 0xFF] ^ (state >> 8)
            else:
                state = _over_zeros(tables[digit - 1, 63], _over_zeros(tables[digit - 1, 1], state))
    return tables


def _over_zeros(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0, crc & 0xFF] ^ table[1, crc >> 8 & 0xFF] ^ table[2, crc >> 16 & 0xFF] ^ table[3, crc >> 24]


ZEROS = _zero_byte_tables()


def joined_crc(left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of texts end to end, from those of their two parts and the length of the right one."""
    for digit, table in enumerate(ZEROS):
        zeros = length >> 6 * digit & 63
        if digit == 0 or zeros.any():
            left = (table[zeros, 0, left & 0xFF] ^ table[zeros, 1, left >> 8 & 0xFF]
                    ^ table[zeros, 2, left >> 16 & 0xFF] ^ table[zeros, 3, left >> 24])
    return left ^ right


def word_features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """The number of words of each text, and in blocks the text and bucket of
    each feature.  A long text may spread over several blocks."""
    raw, bounds = text_bytes(texts)
    words, at = split_words(FOLD[raw], bounds)
    n_words = np.diff(at)

    def blocks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        coded = words.dictionary_encode()
        code, distinct = coded.indices.to_numpy(), coded.dictionary
        size = pc.binary_length(distinct).to_numpy()
        crc = np.fromiter(map(zlib.crc32, distinct.to_pylist()), np.uint32, len(distinct))
        text, end = np.repeat(np.arange(len(texts)), n_words), np.repeat(at[1:], n_words)
        cuts = np.unique(np.concatenate((np.arange(0, len(words), BLOCK_WORDS), at[::BLOCK_TEXTS], at[-1:])))
        for start, stop in zip(cuts[:-1], cuts[1:]):
            first, run = np.arange(start, stop), crc[code[start:stop]]
            of, found = [text[start:stop]], [run]
            for more in (1, 2):
                longer = first + more < end[first]
                first, word = first[longer], code[first[longer] + more]
                spaced = joined_crc(run[longer], SPACE, np.ones(len(first), np.int64))
                run = joined_crc(spaced, crc[word], size[word])
                of.append(text[first])
                found.append(run)
            yield np.concatenate(of), np.concatenate(found).astype(np.int64) % buckets

    return n_words, blocks()


def bucket_totals(docs: DataFrame, text: str, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket: ``buckets``
    numbers reach the driver, whatever the size of the corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch["text"]):
                for _, bucket in word_features(part, buckets)[1]:
                    totals += np.bincount(bucket, minlength=buckets)
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    for bucket, n in (docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(count, "bucket long, n long")
                      .groupBy("bucket").agg(F.sum("n")).collect()):
        totals[bucket] = n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to corpus frequency, rounded
    down, with one feature more in every bucket."""
    buckets, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log(float((t + 1) * (all_corpus + buckets))
                                                / float((s + 1) * (all_target + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    wide = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), bool)
    wide[:, :bits.shape[1]] = bits
    return np.packbits(wide, axis=1, bitorder="little").view(np.uint64)


def gain_planes(gains: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """The bit planes of the gains in two's complement, and what a bit of each is worth."""
    width = max(int(np.abs(gains).max(initial=0)).bit_length(), 1) + 1
    planes = _packed(np.stack([gains >> bit & 1 for bit in range(width)]).astype(bool))
    return planes, [1 << bit for bit in range(width - 1)] + [-(1 << width - 1)]


def sum_gains(texts: pa.Array, planes: np.ndarray, worth: list[int], buckets: int) -> pa.Array:
    """Words and weight of each text."""
    n_words, features = word_features(texts, buckets)
    weight, across = np.zeros(len(texts), np.int64), planes.shape[1]
    for text, bucket in features:
        low = int(text.min())
        key, counts = np.unique((text - low) * buckets + bucket, return_counts=True)
        row, bit = np.divmod(key, buckets)
        at, mask = row * across + bit // 64, np.uint64(1) << (bit % 64).astype(np.uint64)
        for power in range(int(counts.max()).bit_length()):
            held = np.flatnonzero(counts >> power & 1)
            plane = np.zeros((int(row[-1]) + 1) * across, np.uint64)
            np.add.at(plane, at[held], mask[held])  # no bit comes twice
            plane = plane.reshape(-1, across)
            for gain, value in zip(planes, worth):
                weight[low:low + len(plane)] += np.bitwise_count(plane & gain).sum(axis=1, dtype=np.int64) * (value << power)
    return pa.StructArray.from_arrays([pa.array(n_words.astype(np.int64)), pa.array(weight)], ["n_words", "weight"])


def weigh(text: Column, gains: np.ndarray) -> Column:
    """A struct per text: ``n_words`` and ``weight``."""
    (planes, worth), buckets = gain_planes(gains), len(gains)
    kind = pa.struct([("n_words", pa.int64()), ("weight", pa.int64())])

    @F.arrow_udf("n_words long, weight long")
    def weigh_texts(texts: pa.Array) -> pa.Array:
        return in_slices(lambda part: sum_gains(part, planes, worth, buckets), texts, kind)

    # Spark runs a deterministic function again for each later use of its result.
    return weigh_texts.asNondeterministic()(text)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Whole thousandths of Gumbel noise that depend on seed and id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def draw_like_target(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     target_text: str = "text", percent: int = 5, min_words: int = 20, seed: int = 42,
                     buckets: int = BUCKETS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_features``,
    ``weight``, ``score`` (weight and noise) and ``rank``.

    Of the documents with at least ``min_words`` words, ``percent`` in a
    hundred are drawn: those with the highest scores, ties to the smaller id.
    ``rank`` numbers them from 1 and is null for all others."""
    checkpoint_root(docs.sparkSession)
    gains = bucket_gains(bucket_totals(docs, text, buckets), bucket_totals(target, target_text, buckets))
    found, words = F.col("found"), F.col("n_words")
    scored = (docs.select(F.col(f"`{doc_id}`").alias("doc_id"), weigh(F.col(f"`{text}`"), gains).alias("found"))
              .select("doc_id", found.n_words.alias("n_words"), found.weight.alias("weight"))
              .withColumn("n_features", F.greatest(words, 3 * words - 3))
              .withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
              .checkpoint(eager=True))
    long_enough = words >= min_words
    ranked, n_long = with_global_row_number(scored.where(long_enough), [F.desc("score"), F.asc("doc_id")], "rank")
    drawn = F.when(F.col("rank") <= percent * n_long // 100, F.col("rank"))
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    return (ranked.select(*columns, drawn.alias("rank"))
            .unionByName(scored.where(~long_enough).select(*columns, F.lit(None).cast("long").alias("rank"))))
