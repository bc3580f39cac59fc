"""Word segmentation based on Unicode Standard Annex #29, implemented as a single JVM regular expression.

Unlike the plain tokenizer, it keeps ``don't``, ``3.14`` and accented letters intact, treats emoji as words
and splits Chinese and hiragana text into single characters. Java regexes do not expose the Word_Break
property, so its classes are rebuilt from scripts and general categories.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forumpulse.functions.text import find_all

# UAX #29 character classes.
_EXTEND = r"[\p{M}\p{Cf}\x{1F3FB}-\x{1F3FF}\uFF9E\uFF9F&&[^\u200B]]"
_SINGLE_CHAR_WORD = r"[\p{IsIdeographic}\p{IsHiragana}]"
_KATAKANA = r"[\p{IsKatakana}\u3031-\u3035\u309B\u309C\u30A0\u30FC\uFF70]"
_SOUTHEAST_ASIAN = r"[\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}&&\p{L}]"
_LETTER = rf"(?:[a-z]|(?!{_SINGLE_CHAR_WORD}|{_KATAKANA}|{_SOUTHEAST_ASIAN})[\p{{L}}\p{{Nl}}])"
_HEBREW = r"[\p{IsHebrew}&&\p{L}]"
_DIGIT = r"\p{Nd}"
_CONNECTOR = r"[\p{Pc}\u202F]"
_MID_NUM_LETTER = r".'\u2018\u2019\u2024\uFE52\uFF07\uFF0E"
_MID_LETTER = rf"[{_MID_NUM_LETTER}:\u00B7\u0387\u055F\u05F4\u2027\uFE13\uFE55\uFF1A]"
_MID_NUM = rf"[{_MID_NUM_LETTER},;\u037E\u0589\u060C\u060D\u066C\u07F8\u2044\uFE50\uFE54\uFF0C\uFF1B]"
_PICTOGRAPH = (
    r"[\u00A9\u00AE\u203C\u2049\u2122\u2194-\u2199\u231A\u231B\u23E9-\u23FA\u2600-\u2767\u2795-\u27BF"
    r"\u2B05-\u2B07\u2B1B\u2B1C\u2B50\u2B55\x{1F000}-\x{1F1E5}\x{1F200}-\x{1FAFF}]"
)
_FLAG = r"[\x{1F1E6}-\x{1F1FF}]{2}"
_KEYCAP = r"[#*0-9]\uFE0F?\u20E3"

_MARKS = f"{_EXTEND}*+"
_ALPHANUMERIC_RUN = (
    f'(?:{_HEBREW}{_MARKS}"(?={_HEBREW})'
    f"|{_LETTER}{_MARKS}(?:{_MID_LETTER}{_MARKS}(?={_LETTER}))?"
    f"|{_DIGIT}{_MARKS}(?:{_MID_NUM}{_MARKS}(?={_DIGIT}))?)++"
)
_RUN = f"(?:{_ALPHANUMERIC_RUN}|(?:{_KATAKANA}{_MARKS})++)"
_CONNECTORS = f"(?:{_CONNECTOR}{_MARKS})++"
_WORD = f"(?:(?<!{_CONNECTOR}){_CONNECTORS})?{_RUN}(?:{_CONNECTORS}{_RUN}?)*+"
_EMOJI = rf"(?:{_KEYCAP}|{_FLAG}|{_PICTOGRAPH})(?:\u200D{_PICTOGRAPH}|{_EXTEND})*+"
# Fast path: most text is spaces and clearly delimited ASCII words, so handle those before trying the full rules.
_PLAIN_WORD = r"[a-z]++(?=[.,!?]?[ \n])"
_SEGMENT = f"(?! )(?:{_PLAIN_WORD}|{_EMOJI}|{_WORD}|{_SINGLE_CHAR_WORD}{_MARKS}|(?:{_SOUTHEAST_ASIAN}{_MARKS})++)"


def unicode_words(text: Column | str) -> Column:
    """Tokenize text into lowercase words, numbers, ideographs and emoji, preserving their order."""
    return find_all(F.lower(text), _SEGMENT)
