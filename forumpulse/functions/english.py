"""English analyzer: strip possessives, lowercase, remove stop words, protect keywords and stem."""

from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from forumpulse.functions.porter import stem_lists
from forumpulse.functions.text import AFTER_LETTER, WORD_CHARACTER, find_all

# The standard English stop words of Lucene-based search engines.
STOP_WORDS = tuple(
    """a an and are as at be but by for if in into is it no not of on or such
    that the their then there these they this to was will with""".split()
)
# Words that are never stemmed.
KEYWORDS = ("example",)

_WORD = rf"{WORD_CHARACTER}++(?:(?=['’]\p{{L}}){AFTER_LETTER}['’]{WORD_CHARACTER}++)*+"
_POSSESSIVE = r"['’][sS](?![^ ])"


def english_words(text: Column | str) -> Column:
    """Return normalized, unstemmed tokens without stop words. Apostrophes between letters are preserved."""
    # Join the tokens first so the regex replacement runs once per text instead of once per token.
    normalized = F.lower(
        F.regexp_replace(F.array_join(find_all(text, _WORD), " "), _POSSESSIVE, "")
    )
    return F.filter(F.split(normalized, " "), lambda word: ~word.isin("", *STOP_WORDS))


def stems(words: Column | str, keywords: Collection[str] = KEYWORDS) -> Column:
    """Apply the Porter stemmer to each word in an array, preserving order."""
    protected_words = frozenset(keywords)

    @F.arrow_udf("array<string>")
    def porter_stems(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return stem_lists(batches, protected_words)

    return porter_stems(words)


def english_stems(text: Column | str) -> Column:
    """Run the full English analyzer and return the stemmed tokens."""
    return stems(english_words(text))
