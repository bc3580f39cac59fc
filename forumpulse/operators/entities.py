"""Entity reports over documents with an ``entities`` array column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.text import tokens
from forumpulse.operators.bags import term_counts
from forumpulse.operators.components import component_leaders
from forumpulse.operators.joins import lookup
from forumpulse.operators.ranking import PANEL_SIZE
from forumpulse.operators.terms import rank_by_frequency, with_previous_day
from forumpulse.scratch import materialize

# Two entities are linked if they co-occur in at least MIN_LINK_DOCUMENTS documents and the Jaccard similarity
# of their document sets is at least 1 / LINK_RATIO_DENOMINATOR.
MIN_LINK_DOCUMENTS = 2
LINK_RATIO_DENOMINATOR = 10


def most_mentioned(documents: DataFrame, size: int = PANEL_SIZE) -> DataFrame:
    """Return the top terms per ``unit`` (full name or single token), with ``documents`` and ``occurrences`` counts."""
    units = F.create_map(
        F.lit("name"), "entities", F.lit("token"), tokens(F.array_join("entities", " "))
    )
    terms_by_unit = documents.select(F.explode(units).alias("unit", "terms"))
    counts = (
        term_counts(terms_by_unit, F.col("terms"), ["unit"])
        .where("term IS NOT NULL")
        .groupBy("unit", "term")
        .agg(F.count("*").alias("documents"), F.sum("occurrences").alias("occurrences"))
    )
    return rank_by_frequency(counts, ["unit"], size)


def trending(documents: DataFrame, size: int = PANEL_SIZE) -> DataFrame:
    """Return the top entities per ``day``, with their ``subreddits`` and ``previous_documents`` counts."""
    mentions = documents.selectExpr(
        "day", "subreddit", "explode(array_distinct(entities)) AS term"
    )
    subreddit_counts = mentions.groupBy("day", "term", "subreddit").count()
    counts = subreddit_counts.groupBy("day", "term").agg(
        F.sum("count").alias("documents"), F.count("*").alias("subreddits")
    )
    return rank_by_frequency(with_previous_day(counts), ["day"], size)


class Cooccurrence:
    """Entity document frequencies and co-occurrence counts within each group of documents.

    Documents with the same entity set are pre-aggregated, so boilerplate is exploded only once. Pairs are
    generated only for entities that share a document, and each such pair is one row of the result.
    """

    def __init__(self, documents: DataFrame, groups: Sequence[str] = ()):
        self._groups = list(groups)
        names = F.sort_array(F.array_distinct("entities")).alias("names")
        self._sets = materialize(
            documents.groupBy(*groups, names).agg(F.count("*").alias("documents"))
        )

    def singles(self) -> DataFrame:
        """Count the ``documents`` that mention each ``entity``."""
        mentions = self._sets.withColumn("entity", F.explode("names"))
        return mentions.groupBy(*self._groups, "entity").agg(
            F.sum("documents").alias("documents")
        )

    def pairs(self, min_documents: int = 1) -> DataFrame:
        """Return pairs where ``entity_a`` < ``entity_b``, with their joint and individual document counts."""
        entity_counts = materialize(self.singles())
        entity_sets = (
            self._sets
            if min_documents <= 1
            else self._among(entity_counts.where(F.col("documents") >= min_documents))
        )
        pairs = (
            entity_sets.selectExpr("*", "posexplode(names) AS (place, entity_a)")
            .withColumn(
                "entity_b", F.expr("explode(slice(names, place + 2, size(names)))")
            )
            .groupBy(*self._groups, "entity_a", "entity_b")
            .agg(F.sum("documents").alias("documents"))
            .where(F.col("documents") >= min_documents)
        )
        for side in "ab":
            counts = entity_counts.withColumnsRenamed(
                {"entity": f"entity_{side}", "documents": f"documents_{side}"}
            )
            pairs = lookup(pairs, counts, [*self._groups, f"entity_{side}"])
        return pairs

    def _among(self, entities: DataFrame) -> DataFrame:
        """Filter each entity set to the given entities, so no pairs are generated for the others."""
        set_hash = F.sha2(F.to_json("names"), 256).alias("set")
        mentions = self._sets.where("size(names) > 1").select(
            *self._groups, "documents", set_hash, "names"
        )
        mentions = mentions.withColumn("entity", F.explode("names")).drop("names")
        filtered = lookup(
            mentions, entities.drop("documents"), [*self._groups, "entity"], "left_semi"
        )
        return filtered.groupBy(*self._groups, "set", "documents").agg(
            F.expr("sort_array(collect_list(entity)) AS names")
        )

    def total(self) -> int:
        """Return the total number of documents, including those with no mentions."""
        return self._sets.agg(F.sum("documents")).first()[0] or 0


def compute_pair_lift(documents: DataFrame) -> DataFrame:
    """Compute each co-occurring pair's ``lift``: its observed count over the count expected under independence."""
    cooccurrence = Cooccurrence(documents)
    lift = F.expr("documents / documents_a / documents_b") * cooccurrence.total()
    return cooccurrence.pairs().withColumn("lift", lift)


def cluster_stories(documents: DataFrame) -> DataFrame:
    """Assign each entity a ``story`` per ``day``, labelled with the minimum entity in its connected component."""
    cooccurrence = Cooccurrence(documents, ["day"])
    links = cooccurrence.pairs(MIN_LINK_DOCUMENTS).where(
        f"documents * {LINK_RATIO_DENOMINATOR} >= documents_a + documents_b - documents"
    )
    components = component_leaders(links, "entity_a", "entity_b", ["day"]).selectExpr(
        "day", "node AS entity", "leader", "members"
    )
    return (
        cooccurrence.singles()
        .join(components, ["day", "entity"], "left")
        .selectExpr(
            "day",
            "entity",
            "documents",
            "coalesce(leader, entity) AS story",
            "coalesce(members, 1) AS story_size",
        )
    )
