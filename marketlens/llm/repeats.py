"""Removal of text that already stood earlier in the corpus.

Every byte is removed that lies in a string of ``length`` bytes which also
starts earlier: in a document with a smaller id, or further up in the same
document.  The search is exact and works in three steps.

1. Winnowing marks an anchor in every window of ``length`` bytes, the same one
   wherever the window stands.  The windows of one anchor form its context.
   Contexts are compared by hash under their anchor: an equal one seen earlier
   settles all its windows, and an anchor seen once has no repeats.
2. Where an anchor has several different contexts, their text is fetched, one
   copy of each.  A window holds half of its other bytes on one side of its
   anchor, and equal windows have the same ones there, so contexts are dealt by
   those: a common phrase has many surroundings, but few begin alike.  An enhanced suffix array is built over the starts of their
   windows, and a scan with a stack walks its tree of common-prefix intervals.
   An interval whose occurrences all follow the same byte is part of a longer
   repeat; the others are maximal repeats, and all their occurrences but the
   earliest are marked.
3. The marked spans are joined to their documents and cut out.

Copies are settled within a task before anything is shuffled, so a passage
that many documents share arrives once per batch of documents.

A null text is empty.  Texts shorter than ``length`` are left as they are.
Missing ids come first; rows with the same id are told apart by their text,
and rows equal in both count as one document and get the same result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.winnowing import winnow
from marketlens.session import checkpoint_root

LENGTH = 100
#: Bytes of an anchor.
ANCHOR = 24
#: Window starts whose suffixes are sorted at once, about.
CHUNK_STARTS = 100_000
_MIXED = -1
_NO_ID = -2**63

_ROW = ["anchor", "context", "id", "tag", "start", "end", "at"]
_ROW_TYPE = "anchor long, context long, id long, tag int, start int, end int, at int"


def union_spans(owners: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans joined where they touch, per owner, in order."""
    if not len(owners):
        return owners, starts, ends
    order = np.lexsort((starts, owners))
    owners, starts, ends = owners[order], starts[order].astype(np.int64), ends[order].astype(np.int64)
    # Far enough apart for one running maximum to serve all owners.
    rank = np.cumsum(np.append(0, owners[1:] != owners[:-1]))
    shift = rank * (int(ends.max()) + 2)
    reached = np.maximum.accumulate(ends + shift)
    new = np.append(True, starts[1:] + shift[1:] > reached[:-1])
    last = np.append(np.flatnonzero(new)[1:] - 1, len(new) - 1)
    return owners[new], starts[new], reached[last] - shift[last]


def maximal_repeats(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans (text, start, end) of all repeats of ``length`` bytes or more
    among ``texts``, but for the earliest occurrence of each."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    width = int(sizes.max())
    starts_in = sizes - length + 1
    table = np.zeros((len(texts), width + int(starts_in.max())), np.uint8)
    table[np.arange(table.shape[1]) < sizes[:, None]] = np.frombuffer(b"".join(texts), np.uint8)
    owner = np.repeat(np.arange(len(texts)), starts_in)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(starts_in) - starts_in, starts_in)
    suffixes = np.lib.stride_tricks.sliding_window_view(table, width, axis=1)[owner, start]

    order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    suffixes, rest = suffixes[order], (sizes[owner] - start)[order]
    differs = suffixes[1:] != suffixes[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
    common = np.append(np.minimum(common, np.minimum(rest[1:], rest[:-1])), 0)
    # The byte before a suffix; unknown at the edge of a context, which counts as mixed.
    before = np.where(start > 0, table[owner, start - 1].astype(np.int16), _MIXED)

    found: list[tuple[int, int]] = []  # suffix and length of its longest repeat
    stack: list[tuple[int, list[int], list[int]]] = []  # common prefix, first suffix of each child, bytes before
    near = np.flatnonzero((common >= length) | (np.append(0, common[:-1]) >= length))
    for depth, first, byte in zip(common[near].tolist(), order[near].tolist(), before[order[near]].tolist()):
        while stack and stack[-1][0] > depth:
            prefix, firsts, bytes_before = stack.pop()
            firsts.append(first)
            bytes_before.append(byte)
            first = min(firsts)
            byte = byte if byte != _MIXED and len(set(bytes_before)) == 1 else _MIXED
            if byte == _MIXED:
                found += ((other, prefix) for other in firsts if other != first)
        if depth >= length:
            if not stack or stack[-1][0] < depth:
                stack.append((depth, [], []))
            stack[-1][1].append(first)
            stack[-1][2].append(byte)
    suffix, size = np.array(found, np.int64).reshape(-1, 2).T
    return union_spans(owner[suffix], start[suffix], start[suffix] + size)


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    """Anchors (``at``) with their contexts (``start`` to ``end``), and spans that equal
    an earlier context of the same batch (``context`` is null)."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes, digest = [], [], xxhash.xxh3_64_intdigest
            for text in batch["text"].to_pylist():
                data = (text or "").encode()
                sizes.append(0)
                if len(data) < length:
                    continue
                _, at, starts = winnow(np.frombuffer(data, np.uint8), ANCHOR, length - ANCHOR + 1)
                ends = np.append(starts[1:] - 1, len(data) - length) + length
                sizes[-1] = len(at)
                hashes = ((digest(data[a:a + ANCHOR]), digest(data[b:c]))
                          for a, b, c in zip(at.tolist(), starts.tolist(), ends.tolist()))
                rows.append((np.array(list(hashes), np.uint64).view(np.int64), starts, ends, at))
            if not rows:
                continue
            hashes, starts, ends, places = map(np.concatenate, zip(*rows))
            anchor, context = hashes.T
            doc = np.repeat(np.arange(len(sizes)), sizes)
            ids, tags = batch["id"].to_numpy(), batch["tag"].to_numpy()
            order = np.lexsort((starts, tags[doc], ids[doc], context, anchor))
            same = (anchor[order[1:]] == anchor[order[:-1]]) & (context[order[1:]] == context[order[:-1]])
            new = np.append(True, ~same)
            copies = order[~new]
            # A repeated row is no earlier occurrence of itself.
            lead = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))][~new]
            copies = copies[(ids[doc[copies]] != ids[doc[lead]]) | (tags[doc[copies]] != tags[doc[lead]])
                            | (starts[copies] != starts[lead])]
            owner, start, end = union_spans(doc[copies], starts[copies], ends[copies])
            kept = order[new]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate((anchor[kept], owner * 0x9E3779B97F4A7))),
                 pa.array(np.concatenate((context[kept], 0 * owner)),
                          mask=np.concatenate((np.zeros(len(kept), bool), np.ones(len(owner), bool)))),
                 pa.array(ids[np.concatenate((doc[kept], owner))]), pa.array(tags[np.concatenate((doc[kept], owner))]),
                 pa.array(np.concatenate((starts[kept], start)).astype(np.int32)),
                 pa.array(np.concatenate((ends[kept], end)).astype(np.int32)),
                 pa.array(np.concatenate((places[kept], start)).astype(np.int32))], _ROW)

    return docs.select("id", "tag", "text").mapInArrow(mark, _ROW_TYPE)


def _compared(anchors: DataFrame) -> DataFrame:
    """Spans to remove (``context`` is null) and contexts whose text must be
    compared, from anchors sorted with their contexts."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last context met, and whether its anchor has another
        for batch in batches:
            if not batch.num_rows:
                continue
            settled = batch["context"].is_null().to_numpy(zero_copy_only=False)
            table = pa.Table.from_batches([batch])
            rows = table.filter(pa.array(~settled))
            out = [table.filter(pa.array(settled))]
            if held is not None:
                rows = pa.concat_tables([held[0], rows])
            if rows.num_rows:
                anchor, context = rows["anchor"].to_numpy(), rows["context"].to_numpy()
                other = anchor[1:] != anchor[:-1]
                new = np.append(True, other | (context[1:] != context[:-1]))
                heads = np.flatnonzero(new)
                place = np.stack([rows[name].to_numpy() for name in ("id", "tag", "start")])
                lead = heads[np.cumsum(new) - 1]
                copies = ~new & (place != place[:, lead]).any(axis=0)
                out.append(rows.filter(pa.array(copies)).set_column(1, "context", pa.nulls(int(copies.sum()), pa.int64())))
                joined = anchor[heads[1:]] == anchor[heads[:-1]]
                shared = np.append(held is not None and held[1], joined) | np.append(joined, False)
                out.append(rows.take(pa.array(heads[:-1][shared[:-1]])))
                held = rows.slice(int(heads[-1]), 1), bool(shared[-1])
            yield from pa.concat_tables(out).to_batches()
        if held is not None and held[1]:
            yield from held[0].to_batches()

    return (anchors.repartition("anchor").sortWithinPartitions("anchor", "context", "id", "tag", "start")
            .mapInArrow(compare, _ROW_TYPE))


def _dealt(contexts: DataFrame, length: int) -> DataFrame:
    """Contexts (``bytes`` from ``start``, their anchor ``at`` so many bytes in)
    as one row for the windows with enough bytes before the anchor and one for
    those with enough after it, and the hash of these bytes as their anchor."""
    beside, at, data = (length - ANCHOR) // 2, F.col("at"), F.col("bytes")

    def side(name: int, key_from: Column, skip: Column, size: Column) -> Column:
        return F.struct(F.xxhash64("anchor", F.lit(name), F.substring(data, key_from + 1, F.lit(beside))).alias("anchor"),
                        (F.col("start") + skip).alias("start"), F.substring(data, skip + 1, size).alias("bytes"))

    zero = F.lit(0)
    # The first window with enough after its anchor; those before it have enough in front.
    first = F.greatest(at - (length - ANCHOR - beside), zero)
    sides = F.array(side(0, at - beside, zero, first - 1 + length), side(1, at + ANCHOR, first, F.octet_length(data)))
    dealt = contexts.select("id", "tag", "at", F.posexplode(sides).alias("side", "part"))
    return (dealt.where((F.col("side") == 1) | (first > 0)).select("part.anchor", "id", "tag", "part.start", "part.bytes")
            .where(F.octet_length("bytes") >= length))


def _suffix_spans(contexts: DataFrame, length: int) -> DataFrame:
    """Spans to remove, from the texts of different contexts with one anchor."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(rows: list[tuple]) -> pa.RecordBatch:
            owner, start, end = maximal_repeats([row[4] for row in rows], length)
            ids, tags, at = (np.array([row[k] for row in rows], kind) for k, kind in
                             ((1, np.int64), (2, np.int32), (3, np.int64)))
            return pa.RecordBatch.from_arrays(
                [pa.array(ids[owner]), pa.array(tags[owner]), pa.array((at[owner] + start).astype(np.int32)),
                 pa.array((at[owner] + end).astype(np.int32))], ["id", "tag", "start", "end"])

        rows, starts = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if rows and row[:4] == rows[-1][:4]:
                    continue  # from a repeated row of the same document
                if starts >= CHUNK_STARTS and row[0] != rows[-1][0]:
                    yield spans(rows)
                    rows, starts = [], 0
                rows.append(row)
                starts += len(row[4]) - length + 1
        if rows:
            yield spans(rows)

    return (contexts.repartition("anchor").sortWithinPartitions("anchor", "id", "tag", "start")
            .mapInArrow(scan, "id long, tag int, start int, end int"))


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document with repeats, ``id``, ``tag`` and ``spans`` (start and end
    in bytes, in no order, may overlap), for ``docs`` with ``id``, ``tag`` and ``text``."""
    checkpoint_root(docs.sparkSession)
    found = _compared(_anchors(docs, length)).checkpoint(eager=True)
    asked = found.where("context is not null").groupBy("id", "tag").agg(
        F.collect_list(F.struct("anchor", "start", "end", "at")).alias("asked"))
    data = F.col("text").cast("binary")
    contexts = docs.join(asked, ["id", "tag"]).select("id", "tag", F.explode(F.transform("asked", lambda part: F.struct(
        part.anchor.alias("anchor"), part.start.alias("start"), (part.at - part.start).alias("at"),
        F.substring(data, part.start + 1, part.end - part.start).alias("bytes")))).alias("part"))
    spans = _suffix_spans(_dealt(contexts.select("part.*", "id", "tag"), length), length)
    return (spans.unionByName(found.where("context is null").select("id", "tag", "start", "end"))
            .groupBy("id", "tag").agg(F.collect_list(F.struct("start", "end")).alias("spans")))


def _keys(doc_id: str, text: str) -> dict[str, Column]:
    """Id and text hash, which tell documents apart; neither is ever null."""
    return {"id": F.coalesce(F.col(f"`{doc_id}`").cast("long"), F.lit(_NO_ID)),
            "tag": F.shiftright(F.xxhash64(F.col(f"`{text}`")), 33).cast("int")}


def without_spans(text: Column, spans: Column, as_text: bool = False) -> Column:
    """A struct per text: its length in bytes, the bytes removed, the runs
    they form, and what is left, as bytes or as text."""
    kind = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                      ("kept", pa.string() if as_text else pa.binary())])

    @F.arrow_udf(f"n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for content, marked in zip(texts.to_pylist(), found):
            data = (content or "").encode()
            marked = marked.values
            start, end = ((marked.field(name).to_numpy() for name in ("start", "end")) if marked is not None
                          else np.zeros((2, 0), np.int64))
            _, start, end = union_spans(np.zeros(len(start), np.int64), start, end)
            edges = [0, *np.stack((start, end), axis=1).ravel().tolist(), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append({"n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": len(start),
                         "kept": kept.decode(errors="ignore") if as_text else kept})
        return pa.array(rows, kind)

    return cut(text, spans)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes) and ``kept``, the remaining bytes."""
    # The same columns serve both joins, so the texts are shuffled once.
    keyed = docs.select(F.col(f"`{text}`").alias("text"), *(c.alias(name) for name, c in _keys(doc_id, text).items()))
    return (keyed.join(repeated_spans(keyed, length), ["id", "tag"], "left")
            .select(F.nullif("id", F.lit(_NO_ID)).alias("doc_id"), without_spans(F.col("text"), F.col("spans")).alias("cut"))
            .select("doc_id", "cut.*"))


def drop_repeated_text(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n_chars: str | None = None,
                       length: int = LENGTH) -> DataFrame:
    """``docs`` in their own columns, ``text`` without earlier text (and
    without characters that lost a part of their bytes); ``n_chars``, if
    named, is set to the new length.  Documents left empty stay."""
    names, keys = docs.columns, _keys(doc_id, text)
    keyed = docs.select(F.col(f"`{text}`").alias("text"), *(c.alias(name) for name, c in keys.items()))
    spans = repeated_spans(keyed, length).select(F.col("id").alias("__id"), F.col("tag").alias("__tag"),
                                                 F.col("spans").alias("__spans"))
    kept = F.when(F.col("__spans").isNull(), F.col(f"`{text}`")).otherwise(
        without_spans(F.col(f"`{text}`"), F.col("__spans"), as_text=True).getField("kept"))
    changed = docs.withColumns({f"__{name}": c for name, c in keys.items()}).join(
        spans, ["__id", "__tag"], "left").withColumn(text, kept)
    if n_chars:
        changed = changed.withColumn(n_chars, F.length(F.col(f"`{text}`")).cast("long"))
    return changed.select(*(F.col(f"`{name}`") for name in names))
