"""Sampled SentencePiece segmentations and lossless decoding.

A text's pieces form a lattice: every way to spell the text.  Forward
filtering sums the weight of all ways to reach each character; backward
sampling walks from the end to the start, taking each piece with its share of
that sum.  So a segmentation is drawn with a chance in proportion to the
product of its pieces' weights.

No piece reaches over the start of a run of spaces, so the lattice falls apart
into units (spaces and the word after them), each of which is filtered once.
The numbers drawn depend on the seed, the row's key and the place in the text
alone: the same row gets the same pieces in any batch, on any executor.

The vocabulary file has ranks in place of probabilities; a piece of rank r
weighs (r + 1) ** -sharpness (Zipf's law), and one without a rank, such as a
lone space, weighs as much as the first.  Characters that no piece spells
become byte pieces, and so does the character that stands for a space.

A null text has no pieces, as an empty one has.  Repeated rows (equal in key
and text) get equal pieces.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marketlens.llm.words import slices, text_bytes

SPACE = "▁"
#: Text whose lattices are built at once: the more, the fewer units are met again.
LATTICE_BYTES = 2 << 20
#: Units filtered at once, in bytes; this bounds the memory that filtering takes.
FILTER_BYTES = 1 << 18
#: Pieces decoded at once, about.
DECODED_PIECES = 1 << 18

_BASE = np.uint64(0xD6E8FEB86659FD93)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BEGINS_SHIFT = 42


class Vocabulary:
    """The pieces of a model file, found by a hash of their characters."""

    def __init__(self, path: str, sharpness: float) -> None:
        model = SentencePieceProcessor(model_file=path)
        self.bytes = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        ids = [i for i in range(model.get_piece_size()) if not (
            model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        pieces = [model.id_to_piece(i).replace(SPACE, " ") for i in ids]
        hashes = np.zeros(len(ids), np.uint64)
        # Marks the hashes of all beginnings of pieces, so that few spans are looked up.
        self.begins = np.zeros(1 << (64 - _BEGINS_SHIFT), bool)
        for place in range(max(map(len, pieces))):
            there = np.fromiter((len(piece) > place for piece in pieces), bool, len(ids))
            codes = np.fromiter((ord(piece[place]) if len(piece) > place else 0 for piece in pieces), np.uint64, len(ids))
            hashes = np.where(there, hashes * _BASE + codes + np.uint64(1), hashes)
            self.begins[hashes[there] >> np.uint64(_BEGINS_SHIFT)] = True
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(ids)[order]
        # Pieces set by hand, such as runs of spaces, have a score far below all ranks; they count as first.
        ranks = np.array([-model.get_score(i) for i in ids])[order]
        self.weights = -sharpness * np.log1p(np.where(ranks < 1e8, np.maximum(ranks, 0), 0))
        self.longest = max(map(len, pieces))


@dataclass(frozen=True)
class Lattices:
    """The lattices of many units in flat arrays.

    Each arc is a piece that ends at some node.  ``reach`` holds the node in
    its upper half and in its lower half the share of the node's weight up to
    and with this arc, so one search finds the arc that a drawn number hits.
    ``last`` is the end node of each unit; its first node has no arcs."""

    reach: np.ndarray
    source: np.ndarray
    piece: np.ndarray
    last: np.ndarray


def filter_forward(units: pa.Array, vocabulary: Vocabulary) -> Lattices:
    """The lattices of all units, built a part at a time."""
    built, nodes = [], 0
    for part in slices(units, FILTER_BYTES) if len(units) else [units]:
        found = _filter_part(part, vocabulary)
        built.append((found.reach + (nodes << 32), (found.source + nodes).astype(np.int32),
                      found.piece.astype(np.int32), found.last + nodes))
        nodes += int(found.last.max(initial=-1)) + 1
    return Lattices(*map(np.concatenate, zip(*built)))


def _filter_part(units: pa.Array, vocabulary: Vocabulary) -> Lattices:
    """Sums the weights of all ways to each character, for all units at once."""
    sizes = pc.utf8_length(units.cast(pa.large_string())).to_numpy().astype(np.int64)
    codes = np.frombuffer(b"".join(units.to_pylist()).decode().encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = np.cumsum(sizes)
    unit = np.repeat(np.arange(len(sizes)), sizes)
    starts, arcs_from, arcs_piece, lengths = np.arange(len(codes)), [], [], []
    hashes, rest = np.zeros(len(codes), np.uint64), ends[unit] - starts
    for length in range(1, vocabulary.longest + 1):
        inside = rest[starts] >= length
        starts, hashes = starts[inside], hashes[inside]
        hashes = hashes * _BASE + codes[starts + length - 1] + np.uint64(1)
        begins = vocabulary.begins[hashes >> np.uint64(_BEGINS_SHIFT)]
        starts, hashes = starts[begins], hashes[begins]
        at = np.minimum(np.searchsorted(vocabulary.hashes, hashes), len(vocabulary.hashes) - 1)
        hit = np.flatnonzero(vocabulary.hashes[at] == hashes)
        arcs_from.append(starts[hit])
        arcs_piece.append(at[hit])
        lengths.append(np.full(len(hit), length))
    start, found, length = map(np.concatenate, (arcs_from, arcs_piece, lengths))
    # Characters where no piece ends become bytes; until then they are the complement of their code.
    spelled = np.ones(len(codes), bool)
    spelled[start + length - 1] = False
    spelled = np.flatnonzero(spelled)
    piece = np.concatenate((vocabulary.ids[found], -codes[spelled].astype(np.int64) - 1))
    weight = np.concatenate((vocabulary.weights[found], np.full(len(spelled), vocabulary.weights.min())))
    start, length = np.append(start, spelled), np.append(length, np.ones(len(spelled), np.int64))

    source = start + unit[start]  # one node more than characters in each unit
    node = source + length
    depth = node - (ends - sizes)[unit[start]] - unit[start]
    order = np.lexsort((length, node, depth))
    piece, weight, source, node, depth = (values[order] for values in (piece, weight, source, node, depth))
    total = np.zeros(len(codes) + len(sizes))
    share = np.empty(len(node), np.int64)
    levels = np.flatnonzero(np.append(True, depth[1:] != depth[:-1])).tolist() if len(depth) else []
    for begin, end in zip(levels, [*levels[1:], len(node)]):
        into = node[begin:end]
        heads = np.flatnonzero(np.append(True, into[1:] != into[:-1]))
        counts = np.diff(np.append(heads, len(into)))
        ways = total[source[begin:end]] + weight[begin:end]
        most = np.maximum.reduceat(ways, heads)
        parts = np.exp(ways - np.repeat(most, counts))
        sums = np.add.reduceat(parts, heads)
        total[into[heads]] = most + np.log(sums)
        # Whole numbers add up alike in any batch.
        upto = np.cumsum((parts / np.repeat(sums, counts) * (2**32 - 1)).astype(np.int64))
        upto -= np.repeat(upto[heads] - (parts[heads] / sums * (2**32 - 1)).astype(np.int64), counts)
        upto[heads + counts - 1] = 2**32 - 1
        share[begin:end] = upto
    reach = (node << 32) + share
    order = np.argsort(reach, kind="stable")
    return Lattices(reach[order], source[order], piece[order], ends + np.arange(len(sizes)))


def _draw(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A 32-bit number for each key and place, the same at any time."""
    mixed = keys + places.astype(np.uint64) * _STEP
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(32)).astype(np.int64)


def sample_pieces(texts: pa.Array, keys: np.ndarray, vocabulary: Vocabulary) -> pa.Array:
    """A list of piece ids per text."""
    raw, bounds = text_bytes(texts)
    full = np.diff(bounds) > 0
    # The model puts a space before every text.
    raw = np.insert(raw, bounds[:-1][full], 0x20)
    bounds = bounds + np.append(0, np.cumsum(full))
    starts = raw == 0x20
    starts[1:] &= raw[:-1] != 0x20
    starts[bounds[:-1][full]] = True
    at = np.flatnonzero(starts)
    units = pa.Array.from_buffers(pa.large_binary(), len(at), [
        None, pa.py_buffer(np.append(at, len(raw)).astype(np.int64)), pa.py_buffer(raw)]).dictionary_encode()
    lattices = filter_forward(units.dictionary, vocabulary)
    node = lattices.last[units.indices.to_numpy()]
    unit_bounds = np.searchsorted(at, bounds)
    text = np.repeat(np.arange(len(texts)), np.diff(unit_bounds))
    place = at - bounds[text]
    left, taken = np.arange(len(node)), []
    reached = np.zeros(int(lattices.last.max(initial=0)) + 1, bool)
    reached[lattices.reach >> 32] = True
    while len(left):
        drawn = _draw(keys[text[left]], place[left] * 64 + len(taken))
        arc = np.searchsorted(lattices.reach, (node[left] << 32) + np.minimum(drawn, 2**32 - 2), side="right")
        taken.append((left, lattices.piece[arc]))
        node[left] = lattices.source[arc]
        left = left[reached[node[left]]]
    if not taken:
        return pa.array([[]] * len(texts), pa.list_(pa.int32()))
    unit, ids = np.concatenate([u for u, _ in taken]), np.concatenate([p for _, p in taken])
    order = np.lexsort((-np.repeat(np.arange(len(taken)), [len(u) for u, _ in taken]), unit))
    unit, ids = unit[order], ids[order]
    spelled = np.flatnonzero(ids < 0)
    if len(spelled):
        parts = [[vocabulary.bytes[byte] for byte in chr(-code - 1).encode()] for code in ids[spelled].tolist()]
        counts = np.ones(len(ids), np.int64)
        counts[spelled] = [len(part) for part in parts]
        begin = np.cumsum(counts) - counts
        unit, ids = np.repeat(unit, counts), np.repeat(ids, counts)
        for start, part in zip(begin[spelled].tolist(), parts):
            ids[start:start + len(part)] = part
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(unit, unit_bounds).astype(np.int32)),
                                    pa.array(ids.astype(np.int32)))


def encode_sampled(text: Column, key: Column, model: str, seed: int = 42, sharpness: float = 1.0) -> Column:
    """A sampled segmentation of each text, as an array of piece ids."""
    vocabulary: list[Vocabulary] = []

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        if not vocabulary:
            vocabulary.append(Vocabulary(model, sharpness))
        numbers, parts, start = keys.to_numpy().view(np.uint64), [], 0
        for part in slices(texts, LATTICE_BYTES):
            parts.append(sample_pieces(part, numbers[start:start + len(part)], vocabulary[0]))
            start += len(part)
        # Arrow would keep the memory of the slices for later batches.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    # Spark runs a deterministic function again for each later use of its result.
    return encode.asNondeterministic()(text, F.xxhash64(F.lit(seed), key))


def decode_pieces(ids: Column, model: str) -> Column:
    """The exact text that was encoded."""
    spelled: list[pa.Array] = []

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        if not spelled:
            processor = SentencePieceProcessor(model_file=model)
            spelled.append(pa.array([
                b"" if processor.is_control(i) or processor.is_unknown(i) else
                bytes([int(piece[3:5], 16)]) if processor.is_byte(i) else piece.replace(SPACE, " ").encode()
                for i in range(processor.get_piece_size()) for piece in [processor.id_to_piece(i)]], pa.large_binary()))
        bounds, texts, start = rows.offsets.to_numpy(), [], 0
        while start < len(rows):
            end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + DECODED_PIECES, side="right")) - 1)
            pieces = spelled[0].take(rows.values.slice(bounds[start], bounds[end] - bounds[start]))
            at = np.frombuffer(pieces.buffers()[1], np.int64)[bounds[start:end + 1] - bounds[start]] if len(
                pieces) else np.zeros(end - start + 1, np.int64)
            whole = memoryview(pieces.buffers()[2] or b"")
            texts.append(pa.array([str(whole[a + 1:b], "utf-8") for a, b in zip(at.tolist(), at[1:].tolist())],
                                  pa.string()))
            start = end
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(texts) if texts else pa.array([], pa.string())

    return decode(ids)
