"""The corpus pipeline from end to end, and the law of sampled segmentations."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from marketlens.llm import piece_sampling
from marketlens.llm.jobs import tokenizer_file


def test_pipeline_packs_what_its_stages_keep(spark, sf0001, scratch):
    given = spark.read.parquet(f"{sf0001}/documents.parquet")
    # Made-up rows: a second copy of every document, symbols without words, and no text at all.
    copies = given.withColumn("doc_id", F.col("doc_id") + 1_000_000)
    junk = spark.createDataFrame([(-1, "### %%% *** " * 200, "en", "web", 2400), (-2, None, None, None, None)], given.schema)
    given.unionByName(copies).unionByName(junk).write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{sf0001}/labels.parquet").write.parquet(f"{scratch}/labels.parquet")

    pieces = corpus_pipeline.run(spark, scratch).collect()
    kept = {piece.doc_id for piece in pieces}
    assert min(kept) >= 0 and max(kept) < 1_000_000
    good = {r.doc_id for r in spark.read.parquet(f"{sf0001}/labels.parquet").where("quality = 1").collect()}
    bad = {r.doc_id for r in spark.read.parquet(f"{sf0001}/labels.parquet").where("quality = 0").collect()}
    assert not kept & bad and len(kept & good) >= 0.8 * len(good)

    documents, sequences = defaultdict(list), defaultdict(list)
    for piece in pieces:
        documents[piece.doc_id].append((piece.start, piece.length))
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for runs in (*documents.values(), *sequences.values()):
        runs.sort()
        assert [start for start, _ in runs] == [sum(n for _, n in runs[:i]) for i in range(len(runs))]
    assert all(sum(n for _, n in runs) <= 1024 for runs in sequences.values())


@pytest.mark.parametrize("sharpness", [0.2, 1.0])
def test_segmentations_are_drawn_by_their_weight(spark, sharpness):
    path, word, draws = tokenizer_file("piece_bpe_32k.model"), "there", 40_000
    model = SentencePieceProcessor(model_file=path)

    def spellings(rest: str) -> dict[tuple[int, ...], float]:
        if not rest:
            return {(): 1.0}
        found = {}
        for end in range(1, len(rest) + 1):
            piece = model.piece_to_id(rest[:end])
            if piece != model.unk_id():
                rank = -model.get_score(piece)
                # The lone space was set by hand and has no rank; it counts as first.
                weight = (1 + (rank if rank < 1e8 else 0)) ** -sharpness
                found |= {(piece, *others): weight * w for others, w in spellings(rest[end:]).items()}
        return found

    # The model puts a space before each text.
    expected = spellings(piece_sampling.SPACE + word)
    ids = piece_sampling.encode_sampled(F.lit(word), F.col("id"), path, sharpness=sharpness)
    drawn = Counter(tuple(r.ids) for r in spark.range(draws).select(ids.alias("ids")).collect())
    assert set(drawn) <= set(expected) and len(expected) > 5
    for spelling, weight in expected.items():
        assert drawn[spelling] / draws == pytest.approx(weight / sum(expected.values()), abs=0.01)
