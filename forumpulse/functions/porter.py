"""Porter stemmer ("An algorithm for suffix stripping", 1980), including the later bli and logi rules."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from functools import lru_cache

import pyarrow as pa
from pyspark import cloudpickle

# Suffix-to-replacement rules for steps 1a, 2, 3 and 4 of the paper.
_PLURALS = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
_DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "bli": "ble",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
    "logi": "log",
}
_DERIVATIONS = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_ENDINGS = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)
_MAX_SUFFIX_LENGTH = max(map(len, _DOUBLE_SUFFIXES))


def _consonant_vowel_pattern(word: str) -> str:
    """Map each vowel to ``v`` and every other character to ``c``."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _is_short(word: str) -> bool:
    return (
        _measure(word) == 1
        and _consonant_vowel_pattern(word).endswith("cvc")
        and word[-1] not in "wxy"
    )


def _replace_suffix(word: str, rules: Mapping[str, str], min_measure: int) -> str:
    """Apply the longest matching suffix rule if the remaining stem's measure is at least ``min_measure``."""
    for suffix_start in range(max(len(word) - _MAX_SUFFIX_LENGTH, 0), len(word)):
        base = word[:suffix_start]
        suffix = word[suffix_start:]
        if suffix in rules:
            rule_applies = _measure(base) >= min_measure and (
                suffix != "ion" or base.endswith(("s", "t"))
            )
            return base + rules[suffix] if rule_applies else word
    return word


def _strip_participle(word: str) -> str:
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) else word
    base = word.removesuffix("ed") if word.endswith("ed") else word.removesuffix("ing")
    if base == word or "v" not in _consonant_vowel_pattern(base):
        return word
    if base[-2:] == base[-1] * 2 and _consonant_vowel_pattern(base).endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    return base + "e" if base.endswith(("at", "bl", "iz")) or _is_short(base) else base


def stem(word: str) -> str:
    """Return the Porter stem of a lowercase word."""
    if len(word) < 3:
        return word
    word = _strip_participle(_replace_suffix(word, _PLURALS, 0))
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    for rules, min_measure in ((_DOUBLE_SUFFIXES, 1), (_DERIVATIONS, 1), (_ENDINGS, 2)):
        word = _replace_suffix(word, rules, min_measure)
    if word.endswith("e") and _measure(word[:-1]) and not _is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def stem_lists(
    batches: Iterator[pa.Array], keywords: frozenset[str]
) -> Iterator[pa.Array]:
    """Stem Arrow batches of word lists. With dictionary encoding, Python handles each distinct word once per batch."""
    cached_stem = lru_cache(maxsize=1 << 18)(stem)
    for batch in batches:
        encoded_words = batch.values.dictionary_encode()
        stems = [
            word if word in keywords else cached_stem(word)
            for word in encoded_words.dictionary.to_pylist()
        ]
        yield type(batch).from_arrays(
            batch.offsets, pa.array(stems, pa.string()).take(encoded_words.indices)
        )


# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
