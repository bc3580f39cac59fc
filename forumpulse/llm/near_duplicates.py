"""Cluster near-duplicate documents using SuperMinHash signatures, LSH banding, exact verification and union-find.

Buckets are never capped or expanded into all their pairs:

1. Documents with identical shingle sets are reduced to one representative.
2. In each LSH bucket, a few members are chosen as *leaders* and compared with the others. This resolves small buckets,
   and buckets of any size that contain only near-duplicates.
3. A bucket that still spans several components typically holds dissimilar documents with a common passage. Its members
   are re-bucketed by their rarest shingles, so sufficiently similar documents are guaranteed to share a bucket (prefix
   and positional filtering; Xiao et al., 2008), while a common passage alone produces no candidates.
4. These buckets are processed with a growing number of leaders, comparing only across components, until each bucket is
   a single component or has no eligible leaders left.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.llm.arrays import Batches, replace_column, sliced
from forumpulse.llm.corpus import attach, select_id_and_text, store, exclude_doc_ids
from forumpulse.llm.hashing import mix64, shingle_sets
from forumpulse.llm.superminhash import band_keys, signatures
from forumpulse.llm.union_find import connected_components
from forumpulse.operators.joins import find_hot_keys, lookup, salted_join
from forumpulse.scratch import discard

_LEADERS_PER_BAND_BUCKET = 2
_LEADER_GROWTH = 16
# Each pair is joined to two shingle sets of several kilobytes.
PAIRS_PER_TASK = 20_000
_SET_KEY = ["size", "digest", "second_digest"]


@dataclass(frozen=True)
class SimilarityOptions:
    """Two documents match if the Jaccard similarity of their shingle sets is at least ``percent`` percent.

    A pair with similarity ``s`` shares no LSH bucket with probability ``(1 - s ** band_rows) ** bands``. With the
    defaults, this false negative rate is one in twenty million at the threshold and far lower above it.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 4

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                f"percent must be from 1 to 100 and the other values at least 1, got {self}"
            )

    def is_reached(self, common: Column, size: Column, other_size: Column) -> Column:
        return 100 * common >= self.percent * (size + other_size - common)


def near_duplicate_groups(
    docs: DataFrame, likeness: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept`` (whether that
    is the row's own id).

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one shingle; a
    text with no words matches nothing. Duplicate rows get the same result. A row with a null id matches nothing, has
    a null component and is kept.
    """
    texts = select_id_and_text(docs)
    schema = "doc_id bigint, size bigint, digest bigint, second_digest bigint, buckets array<bigint>"
    doc_signatures = store(
        texts.mapInArrow(partial(_compute_signatures, likeness), schema)
    )

    eligible = doc_signatures.where("size > 0 AND doc_id IS NOT NULL")
    equal_sets = eligible.groupBy(*_SET_KEY).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    with_representative = lookup(
        doc_signatures,
        store(equal_sets.where("first < last").drop("last")),
        _SET_KEY,
        "left",
    )
    with_representative = with_representative.withColumn(
        "first", F.expr("nvl2(doc_id, coalesce(first, doc_id), NULL)")
    )

    components = _cluster_documents(
        texts, with_representative.where("doc_id = first AND size > 0"), likeness
    ).toDF("first", "component")
    return lookup(
        with_representative.select("doc_id", "size", "first"),
        components,
        ["first"],
        "left",
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component, first) AS component_id",
        "doc_id <=> coalesce(component, first) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Return the documents that :func:`near_duplicate_groups` marks as kept, preserving all columns.

    Rows with the same id and text are deduplicated to one arbitrary row; only rows with a duplicate id are shuffled
    for this. Different texts with the same id are all retained if any of them is kept. Rows with a null id are always
    retained.
    """
    groups = near_duplicate_groups(docs, likeness).where("doc_id IS NOT NULL")
    id_stats = groups.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("copies")
    )
    affected_ids = store(id_stats.where("NOT kept OR copies > 1").drop("copies"))
    unique_docs = exclude_doc_ids(docs, affected_ids)
    duplicate_ids = affected_ids.where("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unique_docs
    duplicate_docs = attach(
        docs, duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_semi"
    )
    return unique_docs.union(duplicate_docs.dropDuplicates(["doc_id", "text"]))


def _compute_signatures(likeness: SimilarityOptions, batches: Batches) -> Batches:
    for batch in sliced(batches):
        sets = shingle_sets(batch["text"], likeness.shingle_words)
        digest, second_digest = (
            sets.reduce(values).view(np.int64)
            for values in (sets.values, mix64(sets.values))
        )
        buckets = band_keys(
            signatures(sets, likeness.bands * likeness.band_rows), likeness.bands
        )
        yield replace_column(
            batch,
            "text",
            size=sets.sizes,
            digest=digest,
            second_digest=second_digest,
            buckets=buckets.to_lists(),
        )


def _materialize_shingle_sets(
    texts: DataFrame, candidate_docs: DataFrame, likeness: SimilarityOptions
) -> DataFrame:
    def compute_shingles(batches: Batches) -> Batches:
        for batch in sliced(batches):
            yield replace_column(
                batch,
                "text",
                shingles=shingle_sets(batch["text"], likeness.shingle_words).to_lists(),
            )

    ids = store(candidate_docs.select("doc_id").distinct())
    sets = attach(texts, ids, how="left_semi").mapInArrow(
        compute_shingles, "doc_id bigint, shingles array<bigint>"
    )
    return store(sets.dropDuplicates(["doc_id"]), replacing=[ids])


def _cluster_documents(
    texts: DataFrame, doc_signatures: DataFrame, likeness: SimilarityOptions
) -> DataFrame:
    """Return ``doc_id`` and ``component`` for the documents that have a match.

    Each bucket member tracks its shingle set ``size``, its current ``component``, its eligibility as a leader
    (``may_lead``), and an upper bound on its overlap with any document it first collides with in that bucket
    (``rest``).
    """
    members = doc_signatures.selectExpr(
        "explode(buckets) AS bucket",
        "doc_id",
        "size",
        "size AS rest",
        "true AS may_lead",
        "doc_id AS component",
    )
    shared_buckets = store(
        members.groupBy("bucket").count().where("count > 1").drop("count")
    )
    members = store(
        lookup(members, shared_buckets, ["bucket"], "left_semi"),
        replacing=[shared_buckets],
    )
    sets = _materialize_shingle_sets(texts, members, likeness)
    components = store(members.select("doc_id", "component").limit(0))

    num_leaders = _LEADERS_PER_BAND_BUCKET
    in_lsh_phase = True
    while (unresolved := _choose_leaders(members, num_leaders)) is not None:
        if in_lsh_phase and num_leaders > _LEADERS_PER_BAND_BUCKET:
            pending = _prefix_filter_buckets(sets, unresolved, likeness)
            in_lsh_phase = False
        else:
            pairs = _candidates(unresolved, likeness)
            edges = store(
                _verified(pairs, sets, likeness).union(components),
                replacing=[pairs, components],
            )
            components = connected_components(edges)
            discard(edges)
            pending = unresolved.where("NOT leads")
            num_leaders = num_leaders * _LEADER_GROWTH
        with_component = attach(
            pending.select("bucket", "doc_id", "size", "rest", "may_lead"), components
        )
        members = store(
            with_component.withColumn("component", F.coalesce("component", "doc_id")),
            replacing=[members],
        )
    discard(members, sets)
    return components


def _choose_leaders(members: DataFrame, num_leaders: int) -> DataFrame | None:
    """Return the members of buckets that can still produce a match, or None if there are none.

    ``in_main`` flags a bucket's largest component. ``leads`` flags about ``num_leaders`` members, including the most
    typical one, or every eligible member if at most that many are outside the largest component. This keeps the
    number of comparisons linear in the bucket size.
    """
    typical = "min(if(may_lead, struct(size - rest AS unshared, size, doc_id), NULL)) AS typical"
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("members"),
        F.count_if("may_lead").alias("able"),
        F.expr(typical),
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.expr("sum(members) - max(members) AS outsiders"),
        F.expr("max(struct(members, component)).component AS main"),
        F.expr("min(typical).doc_id AS typical"),
        F.sum("able").alias("able"),
    )
    buckets = store(buckets.where("outsiders > 0 AND able > 0"))
    if buckets.count() == 0:
        discard(buckets)
        return None
    # Sample by hashing the document id rather than the bucket, so the same pairs recur across many buckets.
    is_sampled = f"pmod(xxhash64(doc_id, {num_leaders}), {2**52}) / {2**52} * able < {num_leaders - 1}"
    is_leader = f"may_lead AND (least(outsiders, able) <= {num_leaders} OR doc_id = typical OR {is_sampled})"
    output_exprs = [
        *members.columns,
        "component = main AS in_main",
        f"{is_leader} AS leads",
    ]
    return lookup(members, buckets, ["bucket"]).selectExpr(*output_exprs)


def _candidates(members: DataFrame, likeness: SimilarityOptions) -> DataFrame:
    """Pair each leader with its bucket's members in other components, pruning pairs whose sizes rule out a match."""
    sides = "explode(if(in_main, array(false), array(false, true))) AS in_main"
    leaders = members.where("leads").selectExpr(
        "bucket", sides, "struct(doc_id, size, rest, component) AS leader"
    )
    can_match = likeness.is_reached(
        F.least("rest", "leader.rest"), F.col("size"), F.col("leader.size")
    )
    pairs = members.join(leaders, ["bucket", "in_main"]).where(
        can_match & F.expr("component != leader.component")
    )
    ordered = pairs.selectExpr(
        "least(doc_id, leader.doc_id) AS one",
        "greatest(doc_id, leader.doc_id) AS other",
    )
    return store(ordered.distinct())


def _verified(
    pairs: DataFrame, sets: DataFrame, likeness: SimilarityOptions
) -> DataFrame:
    """Return pairs whose exact Jaccard similarity meets the threshold. Salting spreads hot leaders across tasks."""
    hot_keys = find_hot_keys(
        pairs.selectExpr("explode(array(one, other)) AS doc_id"),
        ["doc_id"],
        PAIRS_PER_TASK,
    )
    for side in pairs.columns:
        pairs = salted_join(pairs, sets.toDF(side, f"{side}_set"), [side], hot=hot_keys)
    set_columns = (F.array_intersect("one_set", "other_set"), "one_set", "other_set")
    return pairs.where(
        likeness.is_reached(*[F.size(column).cast("bigint") for column in set_columns])
    ).select("one", "other")


def _prefix_filter_buckets(
    sets: DataFrame, members: DataFrame, likeness: SimilarityOptions
) -> DataFrame:
    """Re-bucket each member document by every shingle that could be the rarest one it shares with a match.

    ``rest`` counts that shingle and the more frequent ones. The smaller of two matching documents always has a
    ``rest`` high enough to match a document of its own size, so only such members need to be eligible as leaders.
    """
    member_sets = sets.join(members.select("doc_id"), "doc_id", "left_semi")
    shingles = member_sets.selectExpr(
        "doc_id", "CAST(size(shingles) AS bigint) AS size", "shingles"
    )
    shingles = shingles.select("doc_id", "size", F.explode("shingles").alias("bucket"))
    shared_shingles = store(shingles.groupBy("bucket").count().where("count > 1"))

    frequency_rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("count"), "bucket")
    )
    ranked = lookup(shingles, shared_shingles, ["bucket"]).withColumn(
        "rest", frequency_rank.cast("bigint")
    )
    max_overlap, size = F.col("rest"), F.col("size")
    in_prefix = ranked.where(likeness.is_reached(max_overlap, size, max_overlap))
    return in_prefix.withColumn(
        "may_lead", likeness.is_reached(max_overlap, size, size)
    )
