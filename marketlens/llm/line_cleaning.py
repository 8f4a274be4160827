"""Line-first cleaning of documents.

Every line is judged by three rules; lines that fail are removed, and a
document that loses too much of its text that way is rejected.  Texts that
are too short or mostly repeat themselves are rejected before that.

Rules for a line:

- punctuation: at least a third as many stray marks (``#*$%&|<>`` and runs
  of exclamation marks) as words, or a long line of prose that never ends a
  sentence;
- navigation: three or more menu separators (``|``, ``»``, ``›``, ``•``, ``·`` or
  a slash between blanks), one to every four words at least, or five or more
  words that all begin with a capital, without any punctuation;
- boilerplate: a short line holding a notice of web pages, or beginning or
  ending with what their links and buttons say.

Nulls and blank texts have no words and are rejected; lines without a word
are neither judged nor removed.  Repeated rows get the same verdict.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import in_slices, split_words, sum_between, text_bytes

WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = np.zeros(256, dtype=np.uint8)
SYMBOLS[list(b"#*$%&|<>")] = 1
STRAY_MARKS = r"[#*$%&|<>]+|!!+"
SEPARATORS = r"[|»›•·]|\s/\s"
CAPITALISED = r"^\s*(\p{Lu}[\p{L}&'’-]*\s+){4,}\p{Lu}[\p{L}&'’-]*\s*$"
SENTENCE_END = r"[.!?…。！？][\"'”’»)\]]*(\s|$)"
#: Notices of web pages, and the words of their links and buttons.
NOTICES = (r"all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados|"
           r"todos os direitos reservados|privacy policy|terms of (use|service)|lorem ipsum|"
           r"(use|uses|accept|allow|reject|manage) (all )?cookies|cookie (policy|settings|notice|preferences|consent)|"
           r"enable javascript|javascript (is )?(disabled|required)|(our|free) newsletter")
BUTTONS = r"click here|read more|share this|sign (in|up)|log ?in|subscribe"
BOILERPLATE = rf"{NOTICES}|^\W*({BUTTONS})\b|\b({BUTTONS})\W*$"


@dataclass(frozen=True)
class LineRules:
    """Thresholds: fewest words and most repeated words (in percent) of a
    document, stray marks per word, words of a line that must end a sentence,
    words of a boilerplate line, and the share of a document's words that may
    be lost with its lines."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_marks_per_word: float = 1 / 3
    prose_words: int = 200
    boilerplate_words: int = 15
    max_lost: float = 0.4


REPORT = pa.struct([("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
                    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("n_lost_words", pa.int64()),
                    ("base_failed", pa.bool_()), ("kept", pa.bool_()), ("cleaned", pa.string())])


def repeated_words(words: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in a window of three words found at least
    twice in that text."""
    n_words = np.diff(bounds)
    text = np.repeat(np.arange(len(n_words)), n_words)
    covered = np.zeros(len(words), np.uint8)
    window = np.flatnonzero(text[2:] == text[:-2]) if len(words) > 2 else np.zeros(0, np.int64)
    if len(window):
        word, codes = words.dictionary_encode(), text
        for step in range(3):
            # Codes stay below the number of words, so no product overflows.
            codes = codes[:len(words) - step] * len(word.dictionary) + word.indices.to_numpy()[step:]
            if step < 2:
                codes = pa.array(codes).dictionary_encode().indices.to_numpy().astype(np.int64)
        found = pa.array(codes[window]).dictionary_encode().indices.to_numpy()
        again = window[np.bincount(found)[found] > 1]
        for step in range(3):
            covered[again + step] = 1
    return sum_between(covered, bounds)


def report(texts: pa.Array, rules: LineRules) -> pa.Array:
    raw, bounds = text_bytes(texts)
    words, word_bounds = split_words(raw, bounds)
    n_words = np.diff(word_bounds)
    word_bytes = words.buffers()[2]
    letters = np.frombuffer(word_bytes, np.uint8) if word_bytes is not None else np.zeros(0, np.uint8)
    in_words = np.frombuffer(words.buffers()[1], np.int64)[word_bounds]
    repeats = repeated_words(words, word_bounds)

    lists = pc.split_pattern(texts.cast(pa.string()).fill_null(""), "\n")
    lines, per_text = lists.flatten(), lists.value_lengths().to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(texts)), per_text)
    line_words = np.diff(split_words(*text_bytes(lines))[1])
    full = line_words > 0
    codes = lines.dictionary_encode().indices.to_numpy()
    distinct = np.unique((text * (len(lines) + 1) + codes)[full])
    dup_lines = np.bincount(text[full], minlength=len(texts)) - np.bincount(
        distinct // (len(lines) + 1), minlength=len(texts))

    marks = pc.count_substring_regex(lines, STRAY_MARKS).to_numpy()
    separators = pc.count_substring_regex(lines, SEPARATORS).to_numpy()
    bad = marks >= np.maximum(1, line_words * rules.max_marks_per_word)
    bad |= (line_words >= rules.prose_words) & ~pc.match_substring_regex(lines, SENTENCE_END).to_numpy(
        zero_copy_only=False)
    bad |= (separators >= 3) & (separators * 4 >= line_words)
    bad |= pc.match_substring_regex(lines, CAPITALISED).to_numpy(zero_copy_only=False)
    short = np.flatnonzero(full & (line_words <= rules.boilerplate_words))
    bad[short] |= pc.match_substring_regex(lines.take(pa.array(short)), BOILERPLATE, ignore_case=True).to_numpy(
        zero_copy_only=False)
    bad &= full
    lost = np.bincount(text, weights=line_words * bad, minlength=len(texts)).astype(np.int64)

    good = np.flatnonzero(~bad)
    kept_lines = np.concatenate(([0], np.cumsum(np.bincount(text[good], minlength=len(texts)))))
    cleaned = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept_lines, pa.int32()), lines.take(pa.array(good))),
                             "\n")
    failed = (n_words < rules.min_words) | (100 * repeats > rules.max_repeated_percent * n_words)
    columns = [n_words, sum_between(((letters & 0xC0) != 0x80).view(np.uint8), in_words),
               sum_between(SYMBOLS[raw], bounds), dup_lines, repeats, lost,
               failed, ~failed & (lost <= rules.max_lost * n_words), cleaned]
    return pa.StructArray.from_arrays([pa.array(c, f.type) if isinstance(c, np.ndarray) else c
                                       for c, f in zip(columns, REPORT)], fields=list(REPORT))


def line_report(text: Column, rules: LineRules = LineRules()) -> Column:
    """A struct per text: counts of words, code points in words, symbols,
    repeated lines and repeated words; the words lost with failed lines; the
    verdicts ``base_failed`` and ``kept``; and the ``cleaned`` text."""
    @F.arrow_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                 "n_lost_words long, base_failed boolean, kept boolean, cleaned string")
    def judge(texts: pa.Array) -> pa.Array:
        return in_slices(lambda part: report(part, rules), texts, REPORT)

    # Spark runs a deterministic function again for each later use of its result.
    return judge.asNondeterministic()(text)


def clean_documents(docs: DataFrame, text: str = "text", n_chars: str | None = None,
                    rules: LineRules = LineRules()) -> DataFrame:
    """The kept rows of ``docs`` in their own columns, ``text`` without its
    failed lines; ``n_chars``, if named, is set to the new length."""
    names = docs.columns
    found = "__line_report"
    judged = docs.withColumn(found, line_report(F.col(f"`{text}`"), rules)).where(F.col(f"{found}.kept"))
    changed = {text: F.col(f"{found}.cleaned")}
    if n_chars:
        changed[n_chars] = F.length(f"{found}.cleaned").cast("long")
    return judged.withColumns(changed).select(*(F.col(f"`{name}`") for name in names))
