"""Packing documents into training sequences with a controlled mixture.

Each source is a queue of documents.  In every round (a window of some
sequences) a queue is credited with its share of the window, and sends its next
document once its credit covers it; what it can't use yet is its deficit and is
carried to the next round.  So documents stay whole however rare their source
is, but for very long ones, which are sent in packets.  A packet that ends t
tokens into its queue leaves in the round that brings the credit to t, so every
task can tell the window of any document from the queue's totals alone, and
deficits carry over windows and tasks without passing anything along.

Windows follow each other without gaps and are cut into sequences, so only the
very last sequence of a corpus is padded.

A null text is empty and, like any other document, ends with the end token; a
null source counts as the source named "".  Repeated rows are packed each.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.words import in_parts
from marketlens.session import work_folder

SEQUENCE = 1024
#: Sequences in a window: long enough to leave most documents whole.
WINDOW_SEQUENCES = 64
#: The largest packet, as a part of a window.
PACKETS = 8
_BLOCK = 4096

#: How byte-level BPE tokenizers of this kind split a text before they merge.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Tokens of texts by a byte-level BPE tokenizer file, four bytes an id.

    Where a text holds the string of a token that the file adds to its
    vocabulary, such as an end mark, that token has its own id."""

    def __init__(self, path: str) -> None:
        self.tokenizer = tokenizer = Tokenizer.from_file(path)
        # Byte-level files spell bytes that don't print as characters from 256 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        spelled = {chr(byte): byte for byte in plain} | {
            chr(256 + n): byte for n, byte in enumerate(sorted(set(range(256)) - set(plain)))}
        self.added = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
        ranks = {bytes(spelled[char] for char in token): rank for token, rank in tokenizer.get_vocab().items()
                 if token not in self.added}
        # Applies merges in the order of their ids, and knows no added tokens.
        self.encode = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def ids(self, text: str | None) -> bytes:
        text = text or ""
        if any(token in text for token in self.added):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", self.encode(text)).tobytes()


def tokenize(docs: DataFrame, tokenizer: str, doc_id: str, text: str, source: str, end: int = 0) -> DataFrame:
    """One row per document: its place (``part``, ``row``), ``queue``,
    ``doc_tokens``, ``before`` (tokens of its queue earlier in the part) and
    ``ids`` (little-endian, four bytes each)."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, row, sent = ByteTokenizer(tokenizer), TaskContext.get().partitionId(), 0, Counter()
        last = np.array([end], "<u4").tobytes()
        for batch in (part for whole in batches for part in in_parts(whole, "text")):
            ids = [tokens.ids(text) + last for text in batch["text"].to_pylist()]
            lengths, before = [len(x) // 4 for x in ids], []
            for queue, length in zip(batch["queue"].to_pylist(), lengths):
                before.append(sent[queue])
                sent[queue] += length
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), part)), pa.array(np.arange(row, row + len(ids))), batch["doc_id"],
                 batch["queue"], pa.array(lengths, pa.int64()), pa.array(before, pa.int64()), pa.array(ids, pa.binary())],
                ["part", "row", "doc_id", "queue", "doc_tokens", "before", "ids"])
            row += len(ids)

    return docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"),
                       F.coalesce(F.col(f"`{source}`").cast("string"), F.lit("")).alias("queue")).mapInArrow(
        encode, "part long, row long, doc_id long, queue string, doc_tokens long, before long, ids binary")


def _quanta(totals: DataFrame, targets: dict[str, float] | None, window: int) -> DataFrame:
    """What each queue is credited with in a round (``quantum``), and the
    round in which that begins (``delay``).

    Queues without a target share what the targets leave, by their number of
    tokens; if nothing is left, they begin when the others have ended."""
    targets = targets or {}
    named = F.lit(None).cast("double")
    if targets:
        named = F.create_map(*(F.lit(value) for pair in targets.items() for value in pair))[F.col("queue")].cast("double")
    left = max(0.0, 1 - sum(targets.values()))
    everyone = Window.partitionBy()  # one row per queue
    total, unnamed = F.col("total"), F.when(named.isNull(), F.col("total"))
    share = F.coalesce(named / max(1.0, sum(targets.values())), total / F.sum(unnamed).over(everyone) * left)
    waits = F.col("share") <= 0
    return (totals.withColumn("share", share)
            .withColumn("quantum", F.when(waits, total / F.sum(F.when(waits, total)).over(everyone)).otherwise(F.col("share")) * window)
            .withColumn("delay", F.when(waits, F.coalesce(F.max(F.when(~waits, F.ceil(total / F.col("quantum")))).over(everyone),
                                                          F.lit(0))).otherwise(0))
            .select("queue", "quantum", "delay"))


def pack(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", source: str = "source",
         targets: dict[str, float] | None = None, length: int = SEQUENCE,
         window_sequences: int = WINDOW_SEQUENCES) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start``, ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``, ``source`` and
    ``ids`` (little-endian, four bytes each).

    ``targets`` maps sources to their shares of every window; without it, each
    window has the proportions of the corpus.  Other sources share what the
    targets leave.  A queue that runs out leaves its share to the others."""
    spark = docs.sparkSession
    folder = work_folder(spark, "tokens")
    tokenize(docs, tokenizer, doc_id, text, source).write.option("compression", "zstd").parquet(folder)
    tokens = spark.read.parquet(folder)
    placed = tokens.select("part", "row", "queue", "doc_tokens", "before")

    parts = placed.groupBy("queue", "part").agg(F.sum("doc_tokens").alias("sent"))
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("base", F.coalesce(F.sum("sent").over(earlier), F.lit(0)))
    window = length * window_sequences
    quanta = _quanta(parts.groupBy("queue").agg(F.sum("sent").alias("total")), targets, window)
    queued = (placed.join(parts.join(quanta, "queue").drop("sent"), ["queue", "part"])
              .withColumn("first", F.col("base") + F.col("before"))
              .withColumn("last", F.col("first") + F.col("doc_tokens")))

    packet = max(1, window // PACKETS)
    begins = F.explode(F.sequence(F.col("first"), F.col("last") - 1, F.lit(packet).cast("long")))
    pieces = (queued.withColumn("from", begins).withColumn("to", F.least("last", F.col("from") + packet))
              .withColumn("round", F.col("delay") + F.greatest(F.ceil(F.col("to") / F.col("quantum")) - 1, F.lit(0))))

    # Where each queue's part of each round begins in the stream of all windows.
    sizes = pieces.groupBy("round", "queue").agg(F.sum(F.col("to") - F.col("from")).alias("size"),
                                                 F.min("from").alias("begins"))
    block = F.floor(F.col("round") / _BLOCK)
    blocks = sizes.groupBy(block.alias("block")).agg(F.sum("size").alias("in_block"))
    above = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("block", F.coalesce(F.sum("in_block").over(above), F.lit(0)).alias("block_base"))
    inside = Window.partitionBy("block").orderBy("round", "queue").rowsBetween(Window.unboundedPreceding, -1)
    streams = (sizes.withColumn("block", block).join(blocks, "block")
               .withColumn("shift", F.col("block_base") + F.coalesce(F.sum("size").over(inside), F.lit(0))
                           - F.col("begins")).select("round", "queue", "shift"))
    at = (pieces.join(streams, ["round", "queue"])
          .select("part", "row", (F.col("from") - F.col("first")).alias("start"),
                  (F.col("from") + F.col("shift")).alias("at"), (F.col("to") - F.col("from")).alias("size")))

    cuts = F.transform(F.sequence(F.floor(F.col("at") / length), F.floor((F.col("at") + F.col("size") - 1) / length)),
                       lambda sequence: F.struct(
                           sequence.alias("sequence_id"), F.greatest(F.col("at"), sequence * length).alias("from"),
                           F.least(F.col("at") + F.col("size"), (sequence + 1) * length).alias("to")))
    cut = at.select("part", "row", "start", "at", F.explode(cuts).alias("cut")).groupBy("part", "row").agg(
        F.collect_list(F.struct((F.col("start") + F.col("cut.from") - F.col("at")).alias("start"),
                                (F.col("cut.to") - F.col("cut.from")).alias("length"), F.col("cut.sequence_id"),
                                (F.col("cut.from") - F.col("cut.sequence_id") * length).alias("offset"))).alias("cuts"))

    def piece(cut: Column) -> Column:
        ids = F.substring(F.col("ids"), (cut.start * 4 + 1).cast("int"), (cut.length * 4).cast("int"))
        return F.struct(cut.start.alias("start"), cut.length.alias("length"), F.crc32(ids).alias("ids_crc32"),
                        cut.sequence_id.alias("sequence_id"), cut.offset.alias("offset"), ids.alias("ids"))

    return (tokens.select("part", "row", "doc_id", "queue", "doc_tokens", "ids").join(cut, ["part", "row"])
            .select("doc_id", "doc_tokens", F.col("queue").alias("source"),
                    F.explode(F.transform("cuts", piece)).alias("piece"))
            .select("doc_id", "piece.start", "piece.length", "piece.ids_crc32", "doc_tokens",
                    "piece.sequence_id", "piece.offset", "source", "piece.ids"))
