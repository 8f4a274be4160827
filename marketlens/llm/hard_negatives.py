"""Hard negatives for contrastive training, by vertical scans of vectors.

A hard negative of an anchor and one of its positives is a row of another
label that scores high, yet stays clearly below the positive.  Scores are
inner products of whole numbers.

Rows are dealt into blocks that store one dimension after the other.  For an
anchor, a block's dimensions are read in the descending order of the anchor's
magnitudes.  The least and most that the unread dimensions can still add bound
every row's score, and rows that can't reach the result any more leave the
candidates.  What is left at the end has exact scores.

Anchors are dealt into groups, and every group meets every block once.  Only
the few best of each block travel on.

Rows with a null id, label or vector, or with any null or non-finite
component, take no part.  Shorter vectors end in zeros.  Of rows that repeat
an id the one with the smallest label and vector counts.  Scores are exact as
long as they fit in 53 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import checkpoint_root

#: Rows of a block and anchors of a group.
BLOCK_ROWS, GROUP_ANCHORS = 8192, 1024
#: Dimensions read between two looks at the candidates.
STRIDE = 8


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One column per vector, shorter ones ending in zeros."""
    length = vectors.value_lengths().to_numpy().astype(np.int64)
    out = np.zeros((width, len(vectors)))
    column = np.repeat(np.arange(len(vectors)), length)
    start = np.cumsum(length) - length
    out[np.arange(len(column)) - start[column], column] = vectors.flatten().to_numpy()
    return out


class Block:
    """Rows of one block, a dimension at a time, with the range of each."""

    def __init__(self, rows: pa.Table, width: int) -> None:
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.values = matrix(rows["vector"].combine_chunks(), width)
        self.low, self.high = self.values.min(axis=1), self.values.max(axis=1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray,
             hopeful: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The candidates among ``rows`` that stay hopeful to the end, and their
        exact scores.  ``hopeful`` judges the bounds of their scores."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack((anchor * self.low, anchor * self.high))[:, order]
        # The least and most that the dimensions from each place on can add.
        rest = np.append(np.sort(ends, axis=0)[:, ::-1].cumsum(axis=1)[:, ::-1], np.zeros((2, 1)), axis=1)
        score = np.zeros(len(rows))
        for start in range(0, len(order), STRIDE):
            for dimension in order[start:start + STRIDE]:
                score += anchor[dimension] * self.values[dimension, rows]
            least, most = rest[:, min(start + STRIDE, len(order))]
            stay = hopeful(score + least, score + most)
            if not stay.all():
                rows, score = rows[stay], score[stay]
        return rows, score


def _best(ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:n]


def _reach(least: np.ndarray, n: int) -> float:
    """What a score must reach to be among the n best, given what each is at least."""
    return np.partition(least, -n)[-n] if len(least) >= n else -np.inf


def _meet(anchors: DataFrame, rows: DataFrame, find: Callable[[dict, Block, np.ndarray], Iterator[tuple]],
          schema: str, anchors_per_group: int, rows_per_block: int) -> DataFrame:
    """``find`` over every anchor and every block of rows."""
    groups = max(1, ceil(anchors.count() / anchors_per_group))
    blocks = max(1, ceil(rows.count() / rows_per_block))

    def dealt(frame: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return (frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<bigint>")))
                .groupBy("group", "block"))

    names = schema.removesuffix(" long").split(" long, ")
    output = pa.schema([(name, pa.int64()) for name in names])

    def meet(some: pa.Table, block: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if some.num_rows and block.num_rows:
            width = max(max(t["vector"].combine_chunks().value_lengths().to_pylist()) for t in (some, block))
            held = Block(block, width)
            for anchor, vector in zip(some.drop_columns(["vector"]).to_pylist(),
                                      matrix(some["vector"].combine_chunks(), width).T):
                found.extend(find(anchor, held, vector))
        return pa.table([pa.array(column, field.type) for column, field in
                         zip(zip(*found) if found else [[]] * len(output), output)], schema=output)

    # Anchors are rows of the same table; new columns keep the two sides apart.
    return (dealt(anchors.toDF(*anchors.columns), "group", groups, "block", blocks)
            .cogroup(dealt(rows, "block", blocks, "group", groups)).applyInArrow(meet, schema))


def _leading(found: DataFrame, by: list[str], score: str, row: str, n: int, rank: str) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), F.asc(row))
    return found.withColumn(rank, F.row_number().over(order)).where(F.col(rank) <= n)


def whole_vectors(rows: DataFrame, vec_id: str, vector: str, label: str, scale: int) -> DataFrame:
    """Usable rows as ``vec_id``, ``label`` and ``vector``, each component
    multiplied by ``scale`` and rounded down."""
    values = F.col("raw")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), F.col(f"`{label}`").cast("long").alias("label"),
                        F.col(f"`{vector}`").cast("array<double>").alias("raw"))
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & values.isNotNull() & finite)
            .select("vec_id", F.struct("label", F.transform(values, lambda x: F.floor(x * scale).cast("double"))
                                       .alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.vector"))


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, vec_id: str = "vec_id", vector: str = "embedding",
                        label: str = "label", scale: int = 256, positives: int = 5, negatives: int = 3,
                        low_percent: int = 50, high_percent: int = 95, rows_per_block: int = BLOCK_ROWS,
                        anchors_per_group: int = GROUP_ANCHORS) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same
    label, up to ``negatives`` rows of other labels, best first, whose score is
    ``low_percent`` to ``high_percent`` of the positive's: ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    ``is_anchor`` is a condition on the column ``vec_id``.  Ties go to the
    smaller id."""
    checkpoint_root(rows.sparkSession)
    rows = whole_vectors(rows, vec_id, vector, label, scale).checkpoint(eager=True)
    anchors = rows.where(is_anchor)

    def nearest(anchor: dict, block: Block, vector: np.ndarray) -> Iterator[tuple]:
        others = np.flatnonzero((block.labels == anchor["label"]) & (block.ids != anchor["vec_id"]))
        found, score = block.scan(vector, others, lambda least, most: most >= _reach(least, positives))
        for at in _best(block.ids[found], score, positives):
            yield anchor["vec_id"], int(block.ids[found[at]]), int(score[at])

    near = _leading(_meet(anchors, rows, nearest, "anchor_id long, positive_id long, positive_score long",
                          anchors_per_group, rows_per_block),
                    ["anchor_id"], "positive_score", "positive_id", positives, "place").drop("place").checkpoint(eager=True)

    def below(anchor: dict, block: Block, vector: np.ndarray) -> Iterator[tuple]:
        tops = np.array(anchor["scores"], float)[:, None]
        floors, roofs = low_percent * tops, high_percent * tops

        def hopeful(least: np.ndarray, most: np.ndarray) -> np.ndarray:
            stay = np.zeros(len(least), bool)
            for floor, roof in zip(floors[:, 0], roofs[:, 0]):
                sure = least[(100 * least >= floor) & (100 * most <= roof)]
                stay |= (100 * most >= floor) & (100 * least <= roof) & (most >= _reach(sure, negatives))
            return stay

        found, score = block.scan(vector, np.flatnonzero(block.labels != anchor["label"]), hopeful)
        fits = (100 * score >= floors) & (100 * score <= roofs)
        for top, fit in zip(anchor["scores"], fits):
            inside = found[fit]
            for at in _best(block.ids[inside], score[fit], negatives):
                yield anchor["vec_id"], top, int(block.ids[inside[at]]), int(score[fit][at])

    # Positives with equal scores have the same negatives.
    scored = anchors.join(near.groupBy(F.col("anchor_id").alias("vec_id"))
                          .agg(F.collect_set("positive_score").alias("scores")), "vec_id")
    far = _leading(_meet(scored, rows, below, "anchor_id long, positive_score long, negative_id long, negative_score long",
                         anchors_per_group, rows_per_block),
                   ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives, "rank")
    return near.join(far, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
