"""Tokenizers that run as JVM regular expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHARACTER = r"[\p{L}\p{N}_]"
WORD_END = f"(?!{WORD_CHARACTER})"
# Java lookbehind operates on whole code points only if the pattern contains a supplementary character.
# U+20000 is already a letter, so including it has no other effect.
WORD_START = "(?<![\\p{L}\\p{N}_\U00020000])"
AFTER_LETTER = "(?<=[\\p{L}\U00020000])"

_CAPITALISED_WORD = rf"\p{{Lu}}{WORD_CHARACTER}++"


def find_all(text: Column | str, pattern: str) -> Column:
    """Return all regex matches in order, or an empty array for null input."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def tokens(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of letters, numbers and underscores, for search and term panels."""
    return find_all(F.lower(text), f"{WORD_CHARACTER}+")


def distinct_tokens(text: Column | str) -> Column:
    return F.array_distinct(tokens(text))


def model_terms(text: Column | str) -> Column:
    """Extract tokens of two or more characters for the classifier."""
    return find_all(F.lower(text), f"{WORD_CHARACTER}{{2,}}")


def capital_runs(text: Column | str) -> Column:
    """Extract candidate named entities: two or more capitalised words separated by single spaces."""
    return find_all(text, f"{WORD_START}{_CAPITALISED_WORD}(?: {_CAPITALISED_WORD})++")


def format_as_tuple(names: Column | str) -> Column:
    """Format an array of names for the index's ``words`` field: ``()``, ``(A,)`` or ``(A, B)``."""
    suffix = F.when(F.size(names) == 1, ",)").otherwise(")")
    return F.concat(F.lit("("), F.array_join(names, ", "), suffix)
