"""Tokenising expressions that run inside the JVM (no Python per token).

White space is ``\\s`` plus the Unicode separators ``\\p{Z}``; letters are
``\\p{L}`` and digits ``\\p{Nd}``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK = r"[\s\p{Z}]"
NON_BLANK = r"[^\s\p{Z}]"
# A URL is a whole run of non-blank characters that starts with one of these prefixes, in any case.
URL = "(?<!" + NON_BLANK + r")(?i:https?://|www\.)" + NON_BLANK + "*"
# Word pieces: maximal runs of letters, digits, apostrophes and hyphens.
WORD_PIECE = r"[\p{L}\p{Nd}'\-]+"
EDGE_MARKS = r"^['\-]+|['\-]+$"
HAS_LETTER = r"\p{L}"
# Raw tokens: a word with inner apostrophes or hyphens, or any other single
# non-blank character.
RAW_TOKEN = r"[\p{L}\p{Nd}]+(?:['\-]+[\p{L}\p{Nd}]+)*|" + NON_BLANK


def word_tokens(text: Column) -> Column:
    """Array of word tokens: no URLs, punctuation, numbers or symbols; case kept."""
    cleaned = F.regexp_replace(F.coalesce(text, F.lit("")), URL, " ")
    pieces = F.regexp_extract_all(cleaned, F.lit(WORD_PIECE), 0)
    trimmed = F.transform(pieces, lambda t: F.regexp_replace(t, EDGE_MARKS, ""))
    return F.filter(trimmed, lambda t: t.rlike(HAS_LETTER))


def raw_tokens(text: Column) -> Column:
    """Array of raw tokens: punctuation, numbers and symbols kept, one per character."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(RAW_TOKEN), 0)
