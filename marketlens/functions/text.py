"""Text rules: review scores, export timestamps, place names and words."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A score is an optional sign and ASCII digits, with white space around it.
_SCORE_PATTERN = r"(?U)^\s*([+-]?)0*([0-9]+)\s*$"
# A cut export timestamp must read yyyy-MM-dd HH:mm:ss.
_SECONDS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Brazilian state codes are two capital letters.
_STATE_PATTERN = r"^[A-Z]{2}$"


def _col(value) -> Column:
    return value if isinstance(value, Column) else F.col(value)


def parse_score(raw) -> Column:
    """Integer value of a score text such as ``' 4 '``, ``'+4'`` or ``'04'``.

    NULL when the text is not a signed run of ASCII digits (``'4.0'``,
    ``'n/a'``, ``''``, NULL) or does not fit an ``int``.
    """
    raw = _col(raw)
    matches = raw.rlike(_SCORE_PATTERN)
    sign = F.regexp_extract(raw, _SCORE_PATTERN, 1)
    digits = F.regexp_extract(raw, _SCORE_PATTERN, 2)
    return F.when(matches, F.concat(sign, digits).try_cast("int"))


def valid_score(raw, min_score: int = 1, max_score: int = 5) -> Column:
    """True when the score text parses and lies in ``[min_score, max_score]``."""
    value = parse_score(raw)
    return F.coalesce(value.between(min_score, max_score), F.lit(False))


def cut_to_seconds(raw) -> Column:
    """First 19 characters of an export timestamp, typed as ``timestamp_ntz``.

    Fractions and offsets are dropped without conversion.  NULL when the text
    is NULL or empty, or when the cut text is not a real date and time; see
    :func:`readable_timestamp` to tell those apart.
    """
    cut = F.substring(_col(raw), 1, 19)
    return F.when(cut.rlike(_SECONDS_PATTERN), cut.try_cast("timestamp_ntz"))


def readable_timestamp(raw) -> Column:
    """False only for text that is neither empty nor a readable timestamp."""
    raw = _col(raw)
    blank = raw.isNull() | (raw == "")
    return blank | cut_to_seconds(raw).isNotNull()


def normalize_state(raw) -> Column:
    """Two-letter upper-case state code, from forms like ``' sp'`` or ``'SP / SP'``."""
    text = F.upper(F.regexp_replace(_col(raw), r"^\s+|\s+$", ""))
    head = F.regexp_replace(F.substring_index(text, "/", 1), r"^\s+|\s+$", "")
    return (F.when(text.rlike(_STATE_PATTERN), text)
            .when(head.rlike(_STATE_PATTERN), head))


@F.arrow_udf(T.StringType())
def normalize_city(cities: pa.Array) -> pa.Array:
    """City text without accents, in lower case, single-spaced, with no
    trailing ``'/'``; empty becomes NULL.  Works on whole Arrow batches."""
    plain = pc.replace_substring_regex(pc.utf8_normalize(cities, "NFD"), r"\p{M}+", "")
    plain = pc.utf8_trim_whitespace(pc.replace_substring_regex(pc.utf8_lower(plain), r"[\s\v\x1c-\x1f\x85\p{Z}]+", " "))
    plain = pc.utf8_trim_whitespace(pc.replace_substring_regex(plain, "/$", ""))
    return pc.if_else(pc.equal(plain, ""), None, plain)


def words(text) -> Column:
    """Maximal runs of Unicode letters of the lower-cased text."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(r"(\p{L}+)"), 1)
