"""Target sampling, equal texts and hard negatives against brute force.

All texts and vectors are made up here; the odd rows are nulls, empty and very
long texts, repeated rows and ids, ties and columns with clashing names."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import chunk_recipes, hard_negatives, target_sample

#: Columns that clash with names the operators use themselves.
CLASHING = "doc_id long, text string, row long, recipe string, found string, weight double, rank int, n_words long"


def rows_of(texts):
    return [(i, t, 7, "x", "y", 0.5, 1, 2) for i, t in texts]


# Target sampling

def features(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    return len(words), [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@pytest.fixture(scope="module")
def sample_texts():
    rng = random.Random(3)
    words = ["The", "cat", "É9", "sat-on", "mat.", "x" * 80, "ß", "42"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([3, 19, 20, 21, 60, 400]))) for _ in range(150)]
    return list(enumerate([None, "", " \n", "one", "one two", *texts, texts[0], texts[0],
                           "long " * 250_000 + "end"]))


def test_target_sample_matches_plain_python(spark, sample_texts):
    target = ["the cat sat", None, "the mat and the cat", "dog"]
    docs = spark.createDataFrame(rows_of(sample_texts), CLASHING).repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "words string")
    got = {r.doc_id: r for r in target_sample.draw_like_target(docs, wanted, target_text="words", percent=10).collect()}

    counted = {i: features(t) for i, t in sample_texts}
    corpus, like = (Counter(zlib.crc32(f.encode()) % 10_000 for _, fs in found for f in fs)
                    for found in (counted.values(), map(features, target)))
    def gain(b):
        return math.floor(1000 * math.log((like[b] + 1) * (corpus.total() + 10_000)
                                          / ((corpus[b] + 1) * (like.total() + 10_000))))
    scores = {}
    for i, (n, found) in counted.items():
        weight = sum(gain(b) * k for b, k in Counter(zlib.crc32(f.encode()) % 10_000 for f in found).items())
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        scores[i] = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        assert (got[i].n_words, got[i].n_features, got[i].weight, got[i].score) == (n, len(found), weight, scores[i])
    long_enough = sorted((i for i in scores if counted[i][0] >= 20), key=lambda i: (-scores[i], i))
    drawn = long_enough[:10 * len(long_enough) // 100]
    assert {i: r.rank for i, r in got.items() if r.rank} == {i: n for n, i in enumerate(drawn, 1)}


def test_target_sample_of_odd_tables(spark):
    docs = spark.createDataFrame(rows_of([(None, "a b"), (None, "a b"), (1, None)]), CLASHING)
    nothing = docs.limit(0)
    got = target_sample.draw_like_target(docs, nothing, min_words=1, percent=100).collect()
    assert sorted(r.rank for r in got if r.doc_id is None) == [1, 2]
    assert [(r.weight, r.rank) for r in got if r.doc_id == 1] == [(0, None)]
    assert target_sample.draw_like_target(nothing, docs).collect() == []


# Equal texts

@pytest.fixture(scope="module")
def copied_texts():
    rng = random.Random(4)
    long = "".join(rng.choice("abcdé \n") for _ in range(1_500_000))
    base = [None, "", " ", "a", "A", "é", "é", long, long[:-1] + "!", long[1:], "a" * 200_000, "ab" * 100_000,
            long[:3000], long[:3000] + " "]
    return list(enumerate(base + [rng.choice(base) for _ in range(60)]))


def test_equal_text_groups_match_a_dictionary(spark, copied_texts):
    docs = spark.createDataFrame(rows_of(copied_texts), CLASHING).repartition(5)
    groups = defaultdict(list)
    for i, text in copied_texts:
        groups[text or ""].append(i)
    got = {r.doc_id: r for r in chunk_recipes.equal_text_groups(docs).collect()}
    assert len(got) == len(copied_texts)
    for text, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].text_sha256) == (
                max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
    left = chunk_recipes.drop_equal_texts(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(map(max, groups.values()))


def test_shared_identifiers_are_made_anew(spark):
    # Under seed 0, two of these contents share their identifier of one byte.
    texts = [(i, f"poem {i}") for i in range(20)] * 2
    docs = spark.createDataFrame(rows_of(texts), CLASHING)
    assert chunk_recipes.verified_seed(docs, "text", width=1) == 3
    assert {(r.doc_id, r.group_size) for r in chunk_recipes.equal_text_groups(docs, width=1).collect()} == {
        (i, 2) for i in range(20)}


def test_one_row_stays_where_ids_repeat_or_lack(spark):
    docs = spark.createDataFrame(rows_of([(None, "a"), (None, "a"), (3, "b"), (3, "b"), (None, "b"), (3, "c")]), CLASHING)
    assert sum(r.kept for r in chunk_recipes.equal_text_groups(docs).collect()) == 3
    assert sorted((r.doc_id or 0, r.text) for r in chunk_recipes.drop_equal_texts(docs).collect()) == [
        (0, "a"), (3, "b"), (3, "c")]
    assert chunk_recipes.drop_equal_texts(docs.limit(0)).collect() == []
    assert chunk_recipes.equal_text_groups(docs.limit(0)).collect() == []


def test_chunks_follow_the_content():
    rng = np.random.default_rng(1)
    text = rng.integers(0, 256, 400_000).astype(np.uint8)
    def contents(raw):
        cuts, _ = chunk_recipes.chunk_bounds(raw, np.array([0, len(raw)]))
        sizes = np.diff(cuts)
        assert sizes.max() <= chunk_recipes.LARGEST and sizes[:-1].min() >= chunk_recipes.SMALLEST
        return [raw[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
    whole, shifted = contents(text), contents(np.append(np.zeros(5, np.uint8), text))
    assert b"".join(whole) == text.tobytes()
    assert len(set(whole) & set(shifted)) > 0.9 * len(whole)


# Hard negatives

def brute_force(rows, anchors):
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
              if i is not None and label is not None and v is not None
              and all(x is not None and math.isfinite(x) for x in v)}
    def dot(a, b):
        return sum(x * y for x, y in zip(a, b))
    out = set()
    for a in anchors & usable.keys():
        label, vector = usable[a]
        score = {i: dot(vector, v) for i, (_, v) in usable.items() if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if usable[i][0] == label][:5]:
            fits = [i for i in ranked if usable[i][0] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(a, p, n, i, score[p], score[i]) for n, i in enumerate(fits[:3], 1)}
    return out


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(4, 12))
    rows = [(i, (centres[i % 4] * 0.1 + rng.normal(size=12) * 0.1).round(1 if i % 3 else 3).tolist(), i % 3)
            for i in range(400)]
    rows += [(400, None, 1), (401, [0.1, None], 1), (402, [float("nan")] * 12, 1), (403, [float("inf")] * 12, 1),
             (404, [0.3] * 12, None), (None, [0.3] * 12, 1), (405, [0.3] * 5, 1), (406, [0.0] * 12, 2), (407, [], 2)]
    return rows


@pytest.mark.parametrize("rows_per_block,anchors_per_group", [(8192, 1024), (60, 9)])
def test_hard_negatives_match_brute_force(spark, vectors, rows_per_block, anchors_per_group):
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int")
    # Stored as float, so the brute force takes the same values.
    exact = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label)
             for i, v, label in vectors]
    table = table.unionByName(table.limit(20))  # repeated rows count once
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, rows_per_block=rows_per_block,
                                               anchors_per_group=anchors_per_group).collect()
    anchors = {i for i, _, _ in vectors if i is not None and i % 10 == 0}
    assert len(found) > 100 and {tuple(r) for r in found} == brute_force(exact, anchors)
    assert len(found) == len(set(found))


def test_hard_negatives_of_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0], 1), (1, [1.0], 1), (2, [0.9], 2)],
                                  "vec_id long, embedding array<float>, label int")
    def mine(rows):
        return [tuple(r) for r in hard_negatives.mine_hard_negatives(rows, F.col("vec_id") == 0).collect()]
    assert mine(table) == [(0, 1, 1, 2, 65536, 58880)]
    assert mine(table.where("vec_id = 0")) == [] and mine(table.limit(0)) == []
