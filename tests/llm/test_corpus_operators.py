"""Corpus operators against brute force, exact round trips and held-out labels.

All texts are made up here; the odd rows are nulls, empty and blank texts,
repeated rows and ids, ties and columns with clashing names."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import chat, importance, line_cleaning, packing, piece_sampling, repeats, simhash, site_style
from marketlens.llm import web_archive, winnowing
from marketlens.llm.jobs import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Columns that clash with names the operators use themselves.
CLASHING = "doc_id long, text string, source string, n_chars long, id long, tag string, kept string, part int"


def prose(rng: random.Random, words: int) -> str:
    out = []
    for _ in range(words):
        out.append("".join(rng.choice("abcdefgéh") for _ in range(rng.randint(1, 8))))
        if rng.random() < 0.1:
            out[-1] += rng.choice([".\n", ".", ","])
    return " ".join(out) + "."


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    base = [prose(rng, 150) for _ in range(8)]
    rows: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "One.", 4: "a" * 900, 5: "ab" * 80 + "c" + "ab" * 80}
    for i in range(6, 90):
        text = rng.choice(base)
        if rng.random() < 0.6:
            at = rng.randrange(len(text))
            text = text[:at] + rng.choice(["X", " new words here ", "😀", ""]) + text[at + rng.randint(0, 40):]
        if rng.random() < 0.3:
            text = text[rng.randrange(300):] + prose(rng, 40)
        rows[i] = text
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, len(t or ""), 7, "x", "y", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, CLASHING).repartition(4)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


# Line cleaning

@pytest.mark.parametrize("line,stays", [
    ("Cookies make the dough rise in this bakery.", True), ("She told him to read more books.", True),
    ("He had to log in twice, which annoyed him.", True), ("The Red House stood on Mill Lane.", True),
    ("Home News Sport Weather Business Culture", False), ("Home / News / Sport / Weather", False),
    ("Home · News · Sport · Weather", False), ("Alle Rechte vorbehalten", False), ("We use cookies on this site.", False),
    ("Read more »", False), ("To see all pictures, click here!", False), ("### %%% ***", False)])
def test_lines_of_pages_are_told_from_prose(spark, line, stays):
    before, after = prose(random.Random(1), 80), prose(random.Random(2), 80)
    docs = spark.createDataFrame([(1, f"{before}\n{line}\n{after}")], "doc_id long, text string")
    assert line_cleaning.clean_documents(docs).first().text.split("\n") == [
        *before.split("\n"), *[line] * stays, *after.split("\n")]


def test_line_report_counts_match_plain_python(docs, texts):
    report = docs.select("doc_id", line_cleaning.line_report(F.col("text")).alias("r")).select("doc_id", "r.*")
    for row in report.collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i:i + 3])] > 1}
        seen, copies = set(), 0
        for line in filter(WORD.search, text.split("\n")):
            copies += line in seen
            seen.add(line)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_failed_lines_go_and_documents_that_lose_much(spark):
    good = prose(random.Random(1), 80)
    rows = [(1, good), (2, good + "\nhome | news | shop | help"), (3, good + "\nAccept our cookie policy."),
            (4, "\n".join(["home | news | shop | help | about | more"] * 6 + [good[:300]])), (5, None), (6, good)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.lit(0).cast("long"))
    kept = {r.doc_id: r for r in line_cleaning.clean_documents(docs, n_chars="n_chars").collect()}
    assert sorted(kept) == [1, 2, 3, 6]
    assert {r.text for r in kept.values()} == {good} and kept[2].n_chars == len(good)


# Importance resampling

def test_held_out_junk_is_left_out(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, 60) if i % 5 else " ".join(w + "###" for w in prose(rng, 60).split())) for i in range(400)]
    docs = spark.createDataFrame([*rows, (None, None), (7, "")], "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(200)], "doc_id long, quality int")
    chosen = {r.doc_id for r in importance.select_quality(docs, labels).where("text <> ''").collect()}
    held_out = range(200, 400)
    right = sum((i in chosen) == (i % 5 > 0) for i in held_out)
    assert right >= 0.95 * len(held_out)
    assert importance.select_quality(docs, labels).columns == ["doc_id", "text"]


def test_junk_is_left_out_when_all_labelled_junk_is_gone(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, 60) if i % 5 else " ".join(w + "###" for w in prose(rng, 60).split())) for i in range(2000)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(1000)], "doc_id long, quality int")
    docs = corpus.where("doc_id >= 1000 or doc_id % 5 > 0")
    chosen = {r.doc_id for r in importance.select_quality(docs, labels, corpus=corpus).collect()}
    assert {i for i in range(2000) if i % 5} <= chosen
    assert sum(i % 5 == 0 for i in chosen) <= 0.2 * 200
    # Where no junk is left at all, every document stays.
    clean = corpus.where("doc_id % 5 > 0")
    assert importance.select_quality(clean, labels, corpus=corpus).count() == 1600


def test_held_out_labels_are_met_and_blank_texts_come_last(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    blank = spark.createDataFrame([(-i, " \n" if i % 2 else None) for i in range(1, 21)], "doc_id long, text string")
    known, held_out = labels.where("doc_id % 2 = 0"), labels.where("doc_id % 2 = 1")
    drawn = importance.resample(docs.unionByName(blank), known).where("selected").select("doc_id").checkpoint()
    assert drawn.where("doc_id < 0").isEmpty()
    found = {r.quality: (r.n, r.kept) for r in held_out.join(drawn.withColumn("kept", F.lit(1)), "doc_id", "left")
             .groupBy("quality").agg(F.count("*").alias("n"), F.count("kept").alias("kept")).collect()}
    assert found[0][1] <= 0.1 * found[0][0] and found[1][1] >= 0.97 * found[1][0]


@pytest.mark.parametrize("k", [1, 3, 4, 50, 99, 100, 101])
def test_kth_largest(spark, k):
    rng = random.Random(k)
    values = [rng.choice([-5, 0, 7, rng.randint(-2**62, 2**62)]) for _ in range(100)]
    keys = spark.createDataFrame([(v,) for v in values], "key long")
    assert importance.kth_largest(keys, k) == (sorted(values, reverse=True)[k - 1] if k <= 100 else None)


# Near duplicates

def test_a_crowded_block_is_linked_within_bounds():
    # 30,000 fingerprints close to a few centres, all in one block.
    rng = np.random.default_rng(8)
    centres = rng.integers(0, 2**50, 40, np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 50, (6, 30_000), np.uint64), axis=0)
    values = np.unique(centres[rng.integers(0, 40, 30_000)] ^ flips)
    tracemalloc.start()
    labels = simhash._linked(values, np.full(len(values), 2), 58, 2)
    assert tracemalloc.get_traced_memory()[1] < 500e6
    tracemalloc.stop()
    near = set()
    for i in range(0, len(values), 100):
        for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 4).tolist():
            near.add((i, j))
    assert len(near) > len(values) / 100 and all(labels[i] == labels[j] for i, j in near)
    assert len(set(labels.tolist())) > 1


def brute_fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_of(prints: dict[int, int], bits: int) -> dict[int, int]:
    """Smallest id in reach, by comparing all pairs."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and root[a] > root[b]:
                    root[a], changed = root[b], True
    return root


def test_near_duplicate_groups_match_all_pairs(docs, texts):
    prints = {i: brute_fingerprint(t) for i, t in texts.items()}
    found = simhash.near_duplicate_groups(docs).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == groups_of(prints, 4)


def test_one_row_of_each_group_stays(spark, docs, texts):
    twice = docs.unionByName(docs.where("doc_id < 20")).unionByName(
        docs.where("doc_id = 3").withColumn("doc_id", F.lit(None).cast("long")))
    left = simhash.drop_near_duplicates(twice)
    assert left.columns == docs.columns
    roots = groups_of({i: brute_fingerprint(t) for i, t in texts.items()}, 4)
    assert left.count() == len(set(roots.values()))


@pytest.mark.parametrize("bits", [0, 2, 4])
def test_links_connect_close_values(spark, bits):
    rng = random.Random(bits)
    values = {rng.getrandbits(64) for _ in range(40)}
    for value in list(values):
        for flips in (1, 2, 4, 5):
            for bit in rng.sample(range(64), flips):
                value ^= 1 << bit
            values.add(value)
    prints = spark.createDataFrame([(v - 2**64 if v >> 63 else v,) for v in values], "v long")
    links = [(r.a % 2**64, r.b % 2**64) for r in simhash.near_links(prints, "v", bits).collect()]
    parent = {v: v for v in values}

    def top(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in links:
        parent[top(a)] = top(b)
    expected = groups_of({v: v for v in values}, bits)
    assert len({(top(v), expected[v]) for v in values}) == len({top(v) for v in values}) == len(set(expected.values()))


# Repeated text

def brute_removal(texts: dict[int, str | None], length: int) -> dict[int, tuple]:
    seen, out = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            window = data[at:at + length]
            if window in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(window)
        kept = bytes(byte for byte, out_of in zip(data, gone) if not out_of)
        out[i] = len(data), len(data) - len(kept), len(re.findall(b"\1+", gone)), kept
    return out


def test_a_common_phrase_in_many_surroundings_is_dealt_out(spark):
    rng = random.Random(9)
    phrase = "as everybody in this town will tell you"
    texts = {i: f"{prose(rng, 30)} {phrase} {prose(rng, 30)}" for i in range(3000)}
    texts |= {5000 + i: texts[i] for i in range(20)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id for r in repeats.remove_repeats(docs).where("n_removed > 0").collect()} == set(range(5000, 5020))
    # Contexts of the phrase's anchor, as the second step gets them.
    at = 60
    contexts = spark.createDataFrame([(1, 0, at, i, 0, text.encode()[text.encode().index(phrase.encode()) - at:][:160])
                                      for i, text in texts.items()], "anchor long, start int, at int, id long, tag int, bytes binary")
    groups = repeats._dealt(contexts, 100).groupBy("anchor").count()
    # All go on with the phrase, but what stands before it differs.
    assert groups.count() > 2900


@pytest.mark.parametrize("chunk", [1, 100_000])
def test_repeats_match_brute_force(docs, texts, monkeypatch, chunk):
    monkeypatch.setattr(repeats, "CHUNK_STARTS", chunk)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    assert found == brute_removal(texts, 100)


def test_repeated_rows_and_ids(spark):
    text = prose(random.Random(3), 60)
    rows = [(1, text), (1, text), (2, text), (None, "short"), (2, "x" + text)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    # Equal rows are one document, so neither copy of the first loses anything.
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [
        (0, 0), (1, 0), (1, 0), (2, len(text.encode())), (2, len(text.encode()))]


def test_shortened_documents_keep_their_columns(docs):
    left = repeats.drop_repeated_text(docs, n_chars="n_chars")
    assert left.columns == docs.columns and left.count() == docs.count()
    assert left.where("text is not null and n_chars <> length(text)").count() == 0


# Packing

def test_packing_keeps_every_token_and_the_mixture(docs, texts):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = defaultdict(list)
    for row in packing.pack(docs, path, length=64, window_sequences=4).collect():
        assert zlib.crc32(row.ids) == row.ids_crc32 and len(row.ids) == 4 * row.length
        pieces[row.doc_id].append(row)
    for i, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        parts = sorted(pieces[i], key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in parts), "<u4").tolist() == ids
        assert [r.start for r in parts] == np.cumsum([0, *(r.length for r in parts)])[:-1].tolist()
        assert {r.doc_tokens for r in parts} == {len(ids)}
    stream = sorted((r.sequence_id * 64 + r.offset, r.length, r.source) for rows in pieces.values() for r in rows)
    assert [at for at, _, _ in stream] == np.cumsum([0, *(n for _, n, _ in stream)])[:-1].tolist()
    total = Counter()
    for _, n, source in stream:
        total[source] += n
    sent, everything = Counter(), sum(total.values())
    for at, n, source in stream:
        sent[source] += n
        # No queue is ever more than one window's share from its part of the mixture.
        assert abs(sent[source] - total[source] * (at + n) / everything) <= 256


def packed_stream(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), length=64, window_sequences=8, **options).collect()
    stream = sorted((r.sequence_id * 64 + r.offset, r.length, r.source, r.doc_id) for r in found)
    assert [at for at, *_ in stream] == np.cumsum([0, *(n for _, n, *_ in stream)])[:-1].tolist()
    return stream


def test_a_rare_document_stays_in_few_pieces(spark):
    rows = [(i, "word " * 60, "common") for i in range(2000)] + [(9000, "rare " * 60, "rare")]
    pieces = [n for _, n, source, _ in packed_stream(spark, rows) if source == "rare"]
    assert len(pieces) <= 2 + sum(pieces) // 64


@pytest.mark.parametrize("targets,shares", [({"a": 0.5, "b": 0.5}, {"a": 0.5, "b": 0.5, "c": 0.0}),
                                            ({"a": 0.5, "b": 0.25}, {"a": 0.5, "b": 0.25, "c": 0.25}),
                                            ({"a": 3.0, "b": 1.0}, {"a": 0.75, "b": 0.25, "c": 0.0})])
def test_windows_follow_the_targets(spark, targets, shares):
    rows = [(i, "some words of text " * 5, "abc"[i % 3]) for i in range(3000)]
    stream, sent = packed_stream(spark, rows, targets=targets), Counter()
    for at, n, source, _ in stream:
        if at < 20_000:  # all sources still have documents
            sent[source] += n
    assert all(abs(sent[source] / sent.total() - share) < 0.02 for source, share in shares.items())
    assert {i for *_, i in stream} == set(range(3000))


@pytest.mark.parametrize("text", ["a  b", " x", "x ", "\n\n  a", "it's  we'll", "<|endoftext|> a", "", "à la", "a\x1c b",
                                  "a <|endoftext|><|endoftext|>  b",
                                  "　 a", "a \n b", "\xa0 \xa0x"])
def test_tokens_are_those_of_the_file(text):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    assert np.frombuffer(packing.ByteTokenizer(path).ids(text), "<u4").tolist() == tokenizer.encode(
        text, add_special_tokens=False).ids


# Pieces

def test_pieces_decode_to_the_text_and_repeat(docs, texts):
    model = tokenizer_file("piece_bpe_32k.model")
    ids = docs.select("doc_id", piece_sampling.encode_sampled(F.col("text"), F.col("doc_id"), model).alias("ids"))
    found = {r.doc_id: r for r in ids.withColumn("back", piece_sampling.decode_pieces(F.col("ids"), model)).collect()}
    assert {i: r.back for i, r in found.items()} == {i: t or "" for i, t in texts.items()}
    assert {r.doc_id: r.ids for r in ids.repartition(7).collect()} == {i: r.ids for i, r in found.items()}


# Fingerprints

def test_winnowing_picks_the_rightmost_smallest_hash():
    rng = random.Random(4)
    for _ in range(200):
        codes = winnowing.characters("".join(rng.choice("ab é") for _ in range(rng.choice([1, 4, 16, 90]))))
        k, window = rng.choice([(16, 64), (3, 4), (5, 1)])
        hashes = (winnowing.rolling_hashes(codes, min(k, len(codes))) >> np.uint64(32)).tolist()
        size = min(window, len(hashes))
        expected = []
        for start in range(len(hashes) - size + 1):
            at = max(range(start, start + size), key=lambda i: (-hashes[i], i))
            if not expected or expected[-1] != (hashes[at], at):
                expected.append((hashes[at], at))
        assert list(zip(*(a.tolist() for a in winnowing.winnow(codes, k, window)[:2]))) == expected


def test_each_document_meets_the_next(docs, texts):
    ids = sorted(texts)
    found = {r.doc_id: r for r in winnowing.compare_with_next(docs).collect()}
    assert sorted(found) == ids
    for i, following in zip(ids, [*ids[1:], ids[0]]):
        own, other = texts[i] or "", texts[following] or ""
        half = len(own) // 2
        edited = own[:len(own) - half] + other[:half]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (found[i].fingerprint == found[following].fingerprint) == (own == other)


@pytest.mark.parametrize("window, shortest", [(4, 22), (winnowing.WINDOW, 40)])
def test_half_of_a_short_text_is_noticed(spark, window, shortest):
    rng = random.Random(6)
    rows = [(n, prose(rng, 120)[:n]) for n in range(shortest, 160)]
    found = winnowing.compare_with_next(spark.createDataFrame(rows, "doc_id long, text string"), window=window)
    assert found.where("near_edited > 0").count() == len(rows)


def test_likeness_and_positions_match_a_plain_count(spark):
    rng = random.Random(8)
    # The last text is longer than what is hashed at once.
    texts = [prose(rng, 400), None, "short", prose(rng, 60) + " é", prose(rng, 90), "ab" * 700_000 + prose(rng, 300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def chosen(text: str) -> list[tuple[str, int]]:
        k = min(winnowing.K, len(text))
        if not k:
            return []
        values = [h >> 32 for h in winnowing.rolling_hashes(winnowing.characters(text), k).tolist()]
        size = min(winnowing.WINDOW, len(values))
        picks = {min(range(i, i + size), key=lambda at: (values[at], -at)) for i in range(len(values) - size + 1)}
        return [(f"{values[at]:08x}", at) for at in sorted(picks)]

    def alike(a: str, b: str) -> float:
        a, b = ({h for h, _ in chosen(text)} for text in (a, b))
        return 2 * len(a & b) / (len(a) + len(b)) if a or b else 1.0

    found = {r.doc_id: r for r in winnowing.compare_with_next(docs).collect()}
    listed = {r.doc_id: r.marks for r in docs.select("doc_id", winnowing.fingerprint(F.col("text")).alias("marks")).collect()}
    for i, own in enumerate(text or "" for text in texts):
        following = texts[(i + 1) % len(texts)] or ""
        half = len(own) // 2
        marks = chosen(own)
        assert (found[i].fingerprint, found[i].positions) == ("".join(h for h, _ in marks), [at for _, at in marks])
        assert [(f"{m.hash:08x}", m.position) for m in listed[i]] == marks
        assert found[i].near_edited == alike(own, own[:len(own) - half] + following[:half])
        assert found[i].near_next == alike(own, following)


# Archive, pages and chat

def test_archive_gives_every_record_back(spark, scratch):
    long = "<p>é</p>" * 200
    pages = spark.createDataFrame([(1, "http://a/1", long), (2, "http://a/2", long), (3, None, "x"), (4, "u", "x"),
                                   (5, "a\r\nb", None), (2, "http://a/2", long)], "page_id long, url string, html string")
    web_archive.write_archive(pages, f"{scratch}/archive")
    rows = web_archive.read_archive(spark, f"{scratch}/archive").withColumn("record", web_archive.original_record()).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to, bytes(r.payload).decode()) for r in rows) == sorted([
        (1, "revisit", 2, long), (2, "response", None, long), (2, "response", None, long), (3, "response", None, "x"),
        (4, "response", None, "x"), (5, "response", None, "")], key=lambda r: r[:2])
    for row in rows:
        head, _, block = bytes(row.record).partition(b"\r\n\r\n")
        assert int(re.search(rb"\r\nContent-Length: (\d+)", head)[1]) == len(block) - 4
    assert spark.read.parquet(f"{scratch}/archive/payloads").count() == 3


PAGE = ("<html><head><title>t</title></head><body><nav><a href=/>Home</a></nav><div class=c1><p>Same &amp; always</p></div>"
        "<div class=txt><h2>Title {0}</h2>One<br>two  {0} <i>x</i>y<ul><li>a{0}<li>b</ul></div><div id=cookieBar>c</div>"
        "<script>var a='</p>'</script><!-- c --></body>")


def test_text_that_a_site_repeats_is_dropped(spark):
    rows = [(i, f"http://h.x/{i}", PAGE.format(i)) for i in range(20)] + [(90, None, None), (91, "http://y/", PAGE.format(1))]
    found = {r.page_id: r.text for r in site_style.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[7] == "Title 7\nOne two 7 xy\na7" and found[90] == ""
    # One page says nothing about what its site repeats.
    assert found[91] == "Same & always\nTitle 1\nOne two 1 xy\na1\nb"


def test_text_on_few_pages_of_a_large_site_is_dropped(spark):
    notice = "<div class=extra><p>Odd</p></div></body>"
    rows = [(i, f"http://h.x/{i}", PAGE.format(i).replace("</body>", notice if i < 12 else "</body>")) for i in range(800)]
    found = {r.page_id: r.text for r in site_style.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i}\nOne two {i} xy\na{i}" for i in range(800)}


def test_repeated_text_goes_however_long_it_is(spark):
    notice = "<div class=extra><p>" + "Always the same. " * 50 + "</p></div>"
    rows = [(i, f"http://h.x/{i}", PAGE.format(i).replace("</body>", notice)) for i in range(20)] + [
        (90, "http://h.x/90", f"<html><body>{notice}</body>")]
    found = {r.page_id: r.text for r in site_style.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    # A page without any other text keeps what it has.
    assert found == {i: f"Title {i}\nOne two {i} xy\na{i}" for i in range(20)} | {90: ("Always the same. " * 50).strip()}


def main_text(spark, pages):
    rows = [(i, f"http://h.x/{i}", page) for i, page in enumerate(pages)]
    return [r.text for r in site_style.extract_main_text(spark.createDataFrame(
        rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_names_are_hints_and_no_article_is_lost_to_them(spark):
    text = "An article of some length. " * 5
    body, menu = f"<h1>Head</h1><p>{text}</p>", "<ul class=main-menu><li>Home</ul>"
    kept = f"Head\n{text.strip()}"
    assert main_text(spark, [
        f"{menu}<div class='content has-sidebar'>{body}</div>", f"<body><form id=aspnet>{menu}{body}</form>",
        f"<article><p class=share-price>Shares fell.</p>{body}</article>", f"<div class=sidebar>{body}</div>",
        f"<article><p>Short.</p></article><div class=cookie-notice>{body}</div><form>{body}</form>",
        f"{body}<div id=comments><p>First!</p></div><div class=ad-slot>Buy</div>"]) == [
        kept, kept, "Shares fell.\n" + kept, kept, "Short.", kept]


def test_repeated_notices_go_from_between_the_paragraphs(spark):
    def page(i, wrap):
        paragraphs = "".join(f"<p>Paragraph {i} {k}</p>" for k in range(1 + i % 4))
        return f"<{wrap}><p>Read us daily</p>{paragraphs}<p>Call now</p><h3>Terms</h3></{wrap}>"

    for wrap in ("div", "article"):
        assert main_text(spark, [page(i, wrap) for i in range(12)]) == [
            "\n".join(f"Paragraph {i} {k}" for k in range(1 + i % 4)) for i in range(12)]


def test_the_tree_holds_the_articles(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    nodes = site_style.page_nodes(pages.select(F.lit("h").alias("host"), F.col("page_id").alias("page"), "html"))
    assert nodes.select("page").distinct().count() == pages.count()
    assert site_style.style_tree(nodes).where("importance > 0.8 and seen > 100").count() > 10


def test_forged_turns_stay_text(spark):
    # Made-up turns that hold control strings and backslashes.
    rows = [(1, 0, "user", "a\\<|turn|>x\\\\<|<|says|>$1\\"), (1, 1, "assistant", "<|end|>\\"), (1, 2, "assi<|end|>", None),
            (2, 0, "system", "s"), (2, 1, "user", "u"), (2, 2, "assistant", "ok"), (None, 0, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    for conv in (1, 2, None):
        said = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        trained = "".join(text for role, text in said if role == "assistant")
        assert found[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert found[conv].loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
    assert [found[c].in_order for c in (1, 2)] == [False, True]


def test_only_whole_exchanges_are_in_order(spark):
    # Made-up conversations of empty turns.
    orders = {"system": False, "user": False, "system user": False, "user assistant": True, "assistant": False,
              "user assistant user": False, "system user assistant user assistant": True, "user user assistant": False}
    rows = [(roles, n, role, "") for roles in orders for n, role in enumerate(roles.split())]
    turns = spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")
    assert {r.conv_id: r.in_order for r in chat.format_conversations(turns).collect()} == orders


# Empty tables

def test_empty_tables_give_empty_results(spark, none, scratch):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    web_archive.write_archive(pages, f"{scratch}/archive")
    for result in (line_cleaning.clean_documents(none), importance.select_quality(none, labels),
                   simhash.drop_near_duplicates(none), repeats.drop_repeated_text(none), repeats.remove_repeats(none),
                   packing.pack(none, tokenizer_file("byte_bpe_50k.json")), winnowing.compare_with_next(none),
                   site_style.extract_main_text(pages), web_archive.read_archive(spark, f"{scratch}/archive"),
                   chat.conversation_digests(turns)):
        assert result.count() == 0
