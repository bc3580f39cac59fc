"""Dictionary-based entity matching.

A mention is an exact match of a name that is not adjacent to a letter, number or underscore. Matching is
leftmost-longest, and mentions never overlap.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from functools import cached_property
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.functions.text import WORD_CHARACTER, WORD_END, WORD_START, find_all
from forumpulse.operators.joins import lookup, size_in_bytes
from forumpulse.operators.ranking import first_per_key
from forumpulse.session import BROADCAST_BYTES

# Spark compares the pattern string on every row, so a join is faster above this size.
_MAX_PATTERN_BYTES = 1 << 20

# Tokenizes names and texts into words and single non-word characters. Mentions align with token boundaries.
_TOKEN_PATTERN = f"(?s:{WORD_CHARACTER}++|.)"
# Initial characters at or above this code point are merged into one range to keep the character class small.
_FIRST_NON_LATIN1_CODE_POINT = 256
_NEVER_MATCH_PATTERN = "(?!)"


def _build_trie_pattern(names: Sequence[str]) -> str:
    """Build a regex from sorted, distinct names that tests each shared prefix once and tries longer names first."""
    prefix = commonprefix(names)
    suffixes = [name[len(prefix) :] for name in names if name != prefix]
    if not suffixes:
        return re.escape(prefix)
    branches = [
        _build_trie_pattern(list(group))
        for _, group in groupby(suffixes, key=lambda suffix: suffix[0])
    ]
    quantifier = "?" if len(suffixes) < len(names) else ""
    return f"{re.escape(prefix)}(?:{'|'.join(branches)}){quantifier}"


def _build_character_class(code_points: Collection[int]) -> str:
    """Build a regex character class, where ``_FIRST_NON_LATIN1_CODE_POINT`` also covers all higher code points."""
    escaped_chars = "".join(rf"\x{{{code:X}}}" for code in sorted(code_points))
    range_suffix = r"-\x{10FFFF}" if _FIRST_NON_LATIN1_CODE_POINT in code_points else ""
    return f"[{escaped_chars}{range_suffix}]"


def _build_mention_pattern(names: Sequence[str]) -> str:
    """Build the mention regex. A cheap lookahead on the first character rejects most positions early."""
    initial_class = _build_character_class(
        {min(ord(name[0]), _FIRST_NON_LATIN1_CODE_POINT) for name in names}
    )
    return f"(?={initial_class}){WORD_START}{_build_trie_pattern(names)}{WORD_END}"


def _locate_matches(
    documents: DataFrame, key: str, text: str, pattern: str, values: Column
) -> DataFrame:
    """Return one row per regex match with its index (``place``), ``end_char`` and ``value`` from a parallel array."""
    # Each segment spans from the end of one match to the end of the next.
    segment_lengths = F.transform(
        find_all(text, rf"(?s)\G.*?{pattern}"), lambda segment: F.length(segment)
    )
    matches = F.arrays_zip(values.alias("value"), segment_lengths.alias("stretch"))
    exploded = documents.select(
        key, F.posexplode(matches).alias("place", "match")
    ).select(key, "place", "match.*")
    return exploded.withColumn(
        "end_char", F.sum("stretch").over(Window.partitionBy(key).orderBy("place"))
    )


class Gazetteer:
    """Matches texts against a table of ``entity_id``, ``entity`` and ``entity_type``.

    A small table is compiled into a single regex, so matching needs no shuffle. A larger table stays
    distributed and is joined to token n-grams from the texts.
    """

    def __init__(self, table: DataFrame):
        self._listed = table.where("entity != ''")
        self._names = self._listed.select("entity").distinct()
        self._pattern = None
        if size_in_bytes(self._names) <= min(
            _MAX_PATTERN_BYTES, BROADCAST_BYTES.of(table.sparkSession)
        ):
            names = sorted(self._names.toArrow()["entity"].to_pylist())
            self._pattern = (
                _build_mention_pattern(names) if names else _NEVER_MATCH_PATTERN
            )

    def with_entities(self, documents: DataFrame, key: str, text: str) -> DataFrame:
        """Add an ``entities`` column with the names found in each document, in order and including duplicates."""
        if self._pattern:
            return documents.withColumn("entities", find_all(text, self._pattern))
        ordered_entities = F.expr(
            "sort_array(collect_list(struct(place, entity))).entity AS entities"
        )
        joined = documents.join(
            self._joined_mentions(documents, key, text)
            .groupBy(key)
            .agg(ordered_entities),
            key,
            "left",
        )
        return joined.select(
            *documents.columns, F.expr("coalesce(entities, array()) AS entities")
        )

    def mentions(self, documents: DataFrame, key: str, text: str) -> DataFrame:
        """Return one row per mention with the key, ``mention_no``, ``start_char``, ``entity`` and ``entity_type``."""
        matches = (self._matched_mentions if self._pattern else self._joined_mentions)(
            documents, key, text
        )
        entity_types = first_per_key(self._listed, ["entity"], "entity_id").drop(
            "entity_id"
        )
        return lookup(matches, entity_types, ["entity"]).selectExpr(
            key,
            "place + 1 AS mention_no",
            "CAST(start_char AS int) AS start_char",
            "entity",
            "entity_type",
        )

    def _matched_mentions(self, documents: DataFrame, key: str, text: str) -> DataFrame:
        matches = _locate_matches(
            documents, key, text, self._pattern, find_all(text, self._pattern)
        )
        return matches.selectExpr(
            key, "place", "value AS entity", "end_char - length(value) AS start_char"
        )

    def _joined_mentions(self, documents: DataFrame, key: str, text: str) -> DataFrame:
        occurrences = lookup(
            self._candidates(documents, key, text), self._names, ["entity"], "left_semi"
        )
        leftmost_longest = Window.partitionBy(key).orderBy(
            "start_char", -F.length("entity")
        )
        preceding_window = leftmost_longest.rowsBetween(Window.unboundedPreceding, -1)
        max_previous_end = F.max(F.col("start_char") + F.length("entity")).over(
            preceding_window
        )
        # Only overlapping occurrences conflict, so each cluster of overlaps is resolved independently.
        remove_overlaps_sql = """
            aggregate(found, slice(found, 1, 1), (kept, next) ->
                if(next.start_char >= element_at(kept, -1).start_char + length(element_at(kept, -1).entity),
                   concat(kept, array(next)), kept))"""
        return (
            occurrences.withColumn(
                "stands_apart", F.col("start_char") >= max_previous_end
            )
            .withColumn("cluster", F.count_if("stands_apart").over(leftmost_longest))
            .groupBy(key, "cluster")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(start_char, -length(entity), entity))) AS found"
                )
            )
            .selectExpr(key, f"inline({remove_overlaps_sql})")
            .select(
                key,
                (F.row_number().over(leftmost_longest) - 1).alias("place"),
                "entity",
                "start_char",
            )
        )

    @cached_property
    def _outline(self) -> tuple[str, list[int]]:
        """A character class matching the names' initial characters, and the names' distinct token counts."""
        initials, token_counts = self._names.agg(
            F.collect_set(
                F.least(F.ascii("entity"), F.lit(_FIRST_NON_LATIN1_CODE_POINT))
            ),
            F.collect_set(F.size(find_all("entity", _TOKEN_PATTERN))),
        ).first()
        return (
            (_build_character_class(initials), token_counts)
            if token_counts
            else (_NEVER_MATCH_PATTERN, [0])
        )

    def _candidates(self, documents: DataFrame, key: str, text: str) -> DataFrame:
        """Return word-bounded n-grams with their ``start_char``, prefiltered by initial character and token count."""
        initial_class, token_counts = self._outline
        lookahead = f"{WORD_START}(?={initial_class})(?=({_TOKEN_PATTERN}{{1,{max(token_counts) + 1}}})){initial_class}"
        starts = _locate_matches(
            documents,
            key,
            text,
            WORD_START + initial_class,
            F.regexp_extract_all(text, F.lit(lookahead), 1),
        )
        return (
            starts.withColumn("pieces", find_all("value", _TOKEN_PATTERN))
            .withColumn("taken", F.explode(F.lit(token_counts)))
            .where(
                F.expr("taken <= size(pieces)")
                & ~F.expr("nvl(get(pieces, taken), '')").rlike(WORD_CHARACTER)
            )
            .selectExpr(
                key,
                "end_char - 1 AS start_char",
                "array_join(slice(pieces, 1, taken), '') AS entity",
            )
        )
