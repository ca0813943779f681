"""Column expressions over text: the dedup key, the content hash and text forms.

All of these stay JVM-side (whole-stage codegen) except ``nfc``, which
needs Unicode normalization that Spark SQL does not offer and so runs as an
Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters trimmed as "Unicode whitespace": Java's Unicode White_Space class
# plus the four separator controls U+001C..U+001F (what Python's str.strip removes).
EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+\z"

# A run of Unicode whitespace (used to collapse runs to one space).
SPACE_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"

# Separator between the statistics fields of a forum post's count line.
BAR = "|"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dedup_text(title: Column | str, content: Column | str, c_content: Column | str) -> Column:
    """Title, body and comment text joined with no separator; null if any is null."""
    return F.concat(col_(title), col_(content), col_(c_content))


def dup_hash(text: Column | str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of ``text``."""
    return F.sha2(col_(text), 256)


def row_digest(*columns: str) -> Column:
    """SHA-256 of several text columns: equal for equal rows only, with nulls and column borders kept apart.

    A short grouping key in place of whole texts.
    """
    return F.sha2(F.to_json(F.array(*columns)).cast("binary"), 256)


def remove_newlines(s: Column | str) -> Column:
    """Delete every line feed, inserting nothing (carriage returns stay)."""
    return F.replace(col_(s), F.lit("\n"), F.lit(""))


def last_segment(s: Column | str) -> Column:
    """Text after the last vertical bar, or all of it when there is none."""
    return F.substring_index(col_(s), BAR, -1)


def strip_space(s: Column | str) -> Column:
    """Remove Unicode whitespace and separator controls from both ends."""
    return F.regexp_replace(col_(s), EDGE_SPACE, "")


def absolute_url(origin: Column | str, href: Column | str) -> Column:
    """Prefix the site origin to a link, with no URL resolution."""
    return F.concat(col_(origin), col_(href))


def code_points(s: Column | str) -> Column:
    """Number of Unicode code points (Spark counts characters, not UTF-16 units)."""
    return F.char_length(col_(s))


def _nfc_series(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


# Marked non-deterministic only so the optimizer never copies the call into a
# pushed-down filter, which would normalize the same text twice.
_nfc = F.pandas_udf(_nfc_series, T.StringType()).asNondeterministic()


def nfc(s: Column | str) -> Column:
    """Unicode NFC form of ``s`` (null stays null)."""
    return _nfc(col_(s))


def normalized_comment(s: Column | str) -> Column:
    """NFC text with every whitespace run turned into one space, trimmed; case kept."""
    collapsed = F.regexp_replace(nfc(s), SPACE_RUN, " ")
    return strip_space(collapsed)


# Maximal runs of Unicode letters and decimal digits form a word.
WORD = r"[\p{L}\p{Nd}]+"


def words(s: Column | str) -> Column:
    """Array of lower-cased words of the NFC text, one-character words dropped."""
    tokens = F.regexp_extract_all(F.lower(nfc(s)), F.lit(WORD), 0)
    return F.filter(tokens, lambda t: F.char_length(t) > 1)
