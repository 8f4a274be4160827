"""Quality selection by importance resampling.

Two hashed n-gram models are fitted: one on documents labelled good (the
target), one on all documents (the raw corpus).  A document's log weight is
the log ratio of its probabilities under the two.  Adding Gumbel noise to the
log weights and keeping the k largest draws k documents without replacement,
each with a chance in proportion to its weight.

The n-grams of a document are its words, its pairs of neighbouring words (a
word followed by itself counts as one n-gram for all words) and the last two
bytes of its words.

How many are drawn follows from the labels: as many as weigh at least what
best parts the documents labelled good from the others.

A null or blank text weighs nothing, so any other is drawn first.  The noise depends on the seed and
on the document's id and text alone, so repeated rows draw the same key;
rows that tie for the last place all stay.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import in_slices, slices, split_words, text_bytes
from marketlens.session import checkpoint_root

#: Hash buckets of the n-gram models: the size of all that reaches the driver.
BUCKETS = 1 << 16
#: Most good documents used to fit the target model.
TARGET_ROWS = 20_000

#: Log weight of a text without words.
NOTHING = -1e12
#: Log weights are counted in this many bins for each power of e.
BINS = 50

_PAIR = np.uint64(0x9E3779B97F4A7C15)
_ENDING = np.uint64(0xC2B2AE3D27D4EB4F)


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text each n-gram is from, and its bucket."""
    words, bounds = split_words(*text_bytes(texts))
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    code = coded.indices.to_numpy()
    of_word = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    of_ending = np.fromiter((xxhash.xxh3_64_intdigest(w[-2:]) for w in distinct), np.uint64, len(distinct))
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    pair = np.flatnonzero(text[1:] == text[:-1])
    left, right = of_word[code[pair]], of_word[code[pair + 1]]
    pairs = np.where(left == right, _PAIR, (left * _PAIR) ^ right)
    hashes = np.concatenate((of_word[code], pairs, of_ending[code] * _ENDING))
    return np.concatenate((text, text[pair], text)), (hashes >> np.uint64(48)).astype(np.int64) % BUCKETS


def log_ratios(docs: DataFrame, good: DataFrame, doc_id: str, text: str) -> np.ndarray:
    """Per bucket, the log ratio of target to raw frequency, from one pass
    over all documents.  ``good`` holds at most TARGET_ROWS ids."""
    marked = (docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
              .join(F.broadcast(good), "id", "left")
              .select("text", F.coalesce("good", F.lit(False)).alias("good")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            start = 0
            for part in slices(batch["text"]):
                of, bucket = ngram_buckets(part)
                target = batch["good"].slice(start, len(part)).to_numpy(zero_copy_only=False)[of]
                totals += np.stack((np.bincount(bucket, minlength=BUCKETS),
                                    np.bincount(bucket[target], minlength=BUCKETS)))
                start += len(part)
        seen = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[0][seen]), pa.array(totals[1][seen])],
                                         ["bucket", "raw", "target"])

    raw, target = np.ones(BUCKETS), np.ones(BUCKETS)  # one of each n-gram beforehand
    for bucket, n, hits in (marked.mapInArrow(count, "bucket long, raw long, target long").groupBy("bucket")
                            .agg(F.sum("raw"), F.sum("target")).toLocalIterator()):
        raw[bucket] += n
        target[bucket] += hits
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """The log importance weight of each text."""
    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        def weights(part: pa.Array) -> pa.Array:
            of, bucket = ngram_buckets(part)
            return pa.array(np.where(np.bincount(of, minlength=len(part)) > 0,
                                     np.bincount(of, weights=ratios[bucket], minlength=len(part)), NOTHING))
        return in_slices(weights, texts, pa.float64())

    return weigh(text)


def kth_largest(keys: DataFrame, k: int) -> int | None:
    """The k-th largest value of the long column ``key`` (null if there are
    fewer), by counting ever finer ranges; at most 65,536 counts reach the
    driver at a time."""
    for digits in (48, 32, 16, 0):
        counts = (keys.groupBy(F.shiftright("key", digits).alias("range")).count()
                  .orderBy(F.desc("range")).collect())
        for found in counts:
            if k <= found["count"]:
                break
            k -= found["count"]
        else:
            return None
        keys = keys.where(F.shiftright("key", digits) == found["range"])
    return found["range"]


def parting_weight(labelled: DataFrame) -> float | None:
    """The log weight that parts ``good`` rows from the others with the fewest
    errors, the lowest of several; null if no row has to stay below it.

    A bin is an equal step of the inverse hyperbolic sine, so a few thousand
    counts reach the driver whatever the weights."""
    bins = (labelled.groupBy(F.floor(F.asinh("log_weight") * BINS).alias("bin"))
            .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).orderBy("bin").collect())
    errors = best = sum(row.bad for row in bins)
    cut = None
    for row in bins:  # with the cut above this bin
        errors += row.good - row.bad
        if errors < best:
            best, cut = errors, math.sinh((row.bin + 1) / BINS)
    return cut


def resample(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
             share: float | None = None, seed: int = 42, corpus: DataFrame | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``log_weight``,
    ``key`` (the weight with its noise) and ``selected``.

    ``labels`` has the columns ``doc_id`` and ``quality`` (1 for good).  The
    share of documents to draw is ``share``, or as many as weigh what parts the
    good ones among the labelled documents from the others.

    Where ``docs`` is what an earlier selection left of a ``corpus``, the
    models and that weight are fitted on the whole corpus."""
    checkpoint_root(docs.sparkSession)
    fitted = docs if corpus is None else corpus
    column, row = F.col(f"`{text}`"), F.col(f"`{doc_id}`")
    ids = fitted.select(row.alias("id")).distinct()
    judged = (labels.where("doc_id is not null and quality is not null").groupBy(F.col("doc_id").alias("id"))
              .agg((F.min("quality") == 1).alias("good")).join(ids, "id", "left_semi").checkpoint(eager=True))
    sample = judged.where("good").orderBy(F.xxhash64("id"), "id").limit(TARGET_ROWS)
    ratios = np.zeros(BUCKETS) if sample.isEmpty() else log_ratios(fitted, sample, doc_id, text)

    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), row, column), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    scored = (docs.select(row.alias("doc_id"), F.xxhash64(column).alias("text_hash"), uniform.alias("uniform"),
                          log_weight(column, ratios).alias("log_weight"))
              .withColumn("key", F.col("log_weight") - F.log(-F.log("uniform"))).drop("uniform")
              .checkpoint(eager=True))
    if share is not None:
        drawn = round(share * scored.count())
    else:
        weighed = (scored.withColumnRenamed("doc_id", "id") if corpus is None else
                   corpus.select(row.alias("id"), column.alias("text")).join(judged.select("id"), "id", "left_semi")
                   .select("id", log_weight(F.col("text"), ratios).alias("log_weight")))
        cut = parting_weight(weighed.join(judged, "id"))
        drawn = scored.where(F.lit(True) if cut is None else F.col("log_weight") >= cut).count()
    # Rank by whole millionths of the key, so that the last place has an exact number.
    ranked = scored.withColumn("order", F.round(F.col("key") * 1e6).cast("long"))
    if not drawn:
        return ranked.withColumn("selected", F.lit(False)).drop("order")
    last = kth_largest(ranked.select(F.col("order").alias("key")), drawn)
    return ranked.withColumn("selected", F.col("order") >= F.lit(last)).drop("order")


def select_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   share: float | None = None, seed: int = 42, corpus: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs`` that resampling selects, in their own columns."""
    names = docs.columns
    chosen = (resample(docs, labels, doc_id, text, share, seed, corpus).where("selected")
              .select(F.xxhash64("doc_id", "text_hash").alias("__row")).distinct())
    row = F.xxhash64(F.col(f"`{doc_id}`"), F.xxhash64(F.col(f"`{text}`")))
    return (docs.withColumn("__row", row).join(chosen, "__row", "left_semi")
            .select(*(F.col(f"`{name}`") for name in names)))
