"""Compact document fingerprints using one-permutation MinHash, built from Spark column expressions with no Python UDFs.

Each shingle is hashed once and assigned to one bin (Li, Owen and Zhang, 2012). Empty bins copy the minimum of a
non-empty bin using optimal densification (Shrivastava, 2017). Only a few low bits of each bin are kept, and the
similarity estimate is corrected for chance collisions (b-bit MinHash; Li and König, 2010).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_BITS = 64
# Shingle hashes are made non-negative so that sorting orders them by bin.
_HASH_BITS = 63
_PROBES = 6


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once. Spark would otherwise recompute it in every lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


@dataclass(frozen=True)
class FingerprintGenerator:
    """Generates fingerprints of ``bins * bits`` bits from shingles of ``shingle_words`` lowercase words.

    Shorter texts form a single shingle. Null texts and texts with no words all have the same fingerprint. The
    standard error of a similarity estimate is at most about ``0.55 / sqrt(bins)``.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16)
            or self.bins * self.bits < _WORD_BITS
        ):
            raise ValueError(
                f"bins and bits must be powers of two that fill at least {_WORD_BITS} bits, got {self}"
            )

    def of(self, text: Column | str) -> Column:
        """Return the fingerprint of a text as an array of 64-bit integers."""
        minima = _evaluate_once(
            self._word_hashes(text),
            lambda words: self._bin_minima(self._shingle_hashes(words)),
        )
        return _evaluate_once(_evaluate_once(minima, self._densified), self._packed)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity, in [0, 1], of two shingle sets from their fingerprints."""
        low_bit_mask = F.lit(
            sum(1 << i for i in range(0, _WORD_BITS, self.bits))
            - (self.bits == 1) * 2**_WORD_BITS
        )

        def count_mismatches(left_word: Column, right_word: Column) -> Column:
            shifted = [
                F.shiftrightunsigned(left_word.bitwiseXOR(right_word), shift)
                for shift in range(self.bits)
            ]
            return F.bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
            )

        mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatches),
            F.lit(0),
            lambda acc, count: acc + count,
        )
        similarity = 1 - mismatches / (self.bins * (1 - 0.5**self.bits))
        return F.when(similarity < 0, 0.0).otherwise(similarity)

    @staticmethod
    def _word_hashes(text: Column | str) -> Column:
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD), 0
        )
        return F.transform(words, lambda word: F.xxhash64(word))

    def _shingle_hashes(self, words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            # Out-of-bounds lookups return null, which xxhash64 ignores.
            return F.shiftrightunsigned(
                F.xxhash64(
                    *[F.get(words, start + n) for n in range(self.shingle_words)]
                ),
                1,
            )

        return F.transform(
            F.sequence(
                F.lit(0), F.greatest(F.size(words) - self.shingle_words, F.lit(0))
            ),
            hash_shingle,
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """Return each bin's minimum hash, or null if empty. Max-value sentinels keep empty bins in the sorted array."""
        shift = _HASH_BITS - (self.bins.bit_length() - 1)
        max_offset = (1 << shift) - 1
        sentinels = F.expr(
            f"array({', '.join(f'{(bin_id << shift) + max_offset}L' for bin_id in range(self.bins))})"
        )

        def is_sentinel(value: Column) -> Column:
            return value.bitwiseAND(max_offset) == max_offset

        def take_first_per_bin(sorted_hashes: Column) -> Column:
            def is_bin_start(value: Column, i: Column) -> Column:
                return (i == 0) | (
                    value.bitwiseXOR(F.get(sorted_hashes, i - 1)) > max_offset
                )

            return F.filter(sorted_hashes, is_bin_start)

        minima = _evaluate_once(
            F.sort_array(F.concat(hashes, sentinels)), take_first_per_bin
        )
        return F.transform(minima, lambda value: F.when(~is_sentinel(value), value))

    def _densified(self, minima: Column) -> Column:
        """Fill each empty bin by probing for a non-empty one, in a per-bin random order that is the same for all texts.

        After a few misses, fall back to the non-empty bin with the smallest probe hash. This has the same distribution
        as further probing, and is cheap because few bins are non-empty in that case. The bin id is hashed into the
        result so that chance collisions are independent across bins that copy the same value.
        """
        bin_ids = F.sequence(F.lit(0), F.lit(self.bins - 1))

        def fill_bins(non_empty: Column) -> Column:
            def fill_bin(bin_min: Column, bin_id: Column) -> Column:
                probes = [
                    minima[F.hash(bin_id, F.lit(-n)).bitwiseAND(self.bins - 1)]
                    for n in range(1, _PROBES + 1)
                ]
                probe_keys = F.transform(
                    non_empty,
                    lambda i: F.xxhash64(bin_id, i).bitwiseAND(-self.bins).bitwiseOR(i),
                )
                fallback = minima[F.array_min(probe_keys).bitwiseAND(self.bins - 1)]
                return F.xxhash64(F.coalesce(bin_min, *probes, fallback), bin_id)

            return F.transform(minima, fill_bin)

        return _evaluate_once(
            F.filter(bin_ids, lambda bin_id: minima[bin_id].isNotNull()), fill_bins
        )

    def _packed(self, values: Column) -> Column:
        bins_per_word = _WORD_BITS // self.bits

        def append_bits(word: Column, value: Column) -> Column:
            return F.shiftleft(word, self.bits).bitwiseOR(
                value.bitwiseAND((1 << self.bits) - 1)
            )

        starts = F.sequence(F.lit(1), F.lit(self.bins), F.lit(bins_per_word))
        return F.transform(
            starts,
            lambda i: F.aggregate(
                F.slice(values, i, bins_per_word), F.expr("0L"), append_bits
            ),
        )


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), ""
        )
    )


def fingerprint_documents(
    docs: DataFrame, generator: FingerprintGenerator = FingerprintGenerator()
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including duplicates and null ids, without a shuffle."""
    return docs.select("doc_id", generator.of("text").alias("fingerprint"))
