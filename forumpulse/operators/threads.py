"""Reply tree reconstruction using pointer doubling.

Each pass at least doubles the distance covered by each ancestor pointer, so a chain of depth d takes at most
about log2(d) passes, each over only the unresolved comments. No thread has to fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.operators.joins import Lookup, lookup
from forumpulse.schemas import COMMENT_PREFIX, POST_PREFIX
from forumpulse.scratch import materialize

# Jumps per pass once the pointer table is small enough to broadcast, since extra jumps then need no shuffle.
_BROADCAST_JUMPS_PER_PASS = 7


def _jumps_per_pass(ancestor_lookup: Lookup) -> int:
    return _BROADCAST_JUMPS_PER_PASS if ancestor_lookup.is_small else 1


def _preserve_finished_rows(finished: DataFrame, another_pass: bool) -> DataFrame:
    """Materialize the finished rows if another pass follows, because that pass frees their source table."""
    return materialize(finished) if another_pass else finished


def _with_parent(comments: DataFrame) -> DataFrame:
    """Add ``parent``: the id of the parent comment, or null if the parent is not a known comment."""
    parent_key = F.when(
        F.col("parent_id").startswith(COMMENT_PREFIX), F.col("parent_id")
    )
    parents = comments.selectExpr(
        f"concat('{COMMENT_PREFIX}', id) AS parent_id", "id AS parent"
    )
    replies = lookup(
        comments.where(parent_key.isNotNull()), parents, ["parent_id"], "left"
    )
    return replies.unionByName(
        comments.where(parent_key.isNull()), allowMissingColumns=True
    )


def compute_depths(comments: DataFrame) -> DataFrame:
    """Compute each comment's ``root_id``, ``depth`` and ``status`` from ``id`` and ``parent_id``.

    The status is ``attached`` if the root replies to a post, ``orphaned`` if the root's parent is unknown,
    and ``cycle`` if the parent chain never reaches a root.
    """
    root_status = f"if(startswith(parent_id, '{POST_PREFIX}'), 'attached', 'orphaned')"
    comments = materialize(comments)
    # The status stays null until the comment's ancestor is known to be its root.
    pointers = materialize(
        _with_parent(comments).selectExpr(
            "id",
            "coalesce(parent, id) AS ancestor",
            "if(parent IS NULL, 0L, 1L) AS steps",
            f"CASE WHEN parent IS NULL THEN {root_status} END AS status",
        ),
        replacing=[comments],
    )
    finished = pointers.where("status IS NOT NULL")
    pending = pointers.where("status IS NULL")
    prev_count = None
    pending_count = pending.count()
    stale_tables = []
    # Each pass resolves at least one comment per unfinished tree, so no progress means only cycles remain.
    while pending_count not in (0, prev_count):
        advanced = materialize(_advance_pointers(pointers), replacing=stale_tables)
        pointers = advanced.drop("has_moved")
        stale_tables = [advanced]
        pending = pointers.where("status IS NULL")
        prev_count = pending_count
        pending_count = pending.count()
        newly_finished = advanced.where("has_moved AND status IS NOT NULL").drop(
            "has_moved"
        )
        finished = finished.unionByName(
            _preserve_finished_rows(
                newly_finished, another_pass=pending_count not in (0, prev_count)
            )
        )

    depths = finished.selectExpr(
        "id", "ancestor AS root_id", "CAST(steps AS int) AS depth", "status"
    )
    return depths.unionByName(
        pending.selectExpr("id", "'cycle' AS status"), allowMissingColumns=True
    )


def _advance_pointers(pointers: DataFrame) -> DataFrame:
    """Advance each pending pointer towards its root.

    Finished rows that no pending row references are dropped, since no later pass can reach them.
    """
    ancestor_lookup = Lookup(
        pointers.toDF("ancestor", "further", "more_steps", "its_status"), ["ancestor"]
    )
    pending = pointers.where("status IS NULL")
    ancestor_ids = pending.selectExpr("ancestor AS id").distinct()
    referenced = pointers.where("status IS NOT NULL").join(
        ancestor_ids, "id", "left_semi"
    )
    for _ in range(_jumps_per_pass(ancestor_lookup)):
        pending = ancestor_lookup.join(pending, "left").selectExpr(
            "id",
            "nvl(further, ancestor) AS ancestor",
            "steps + nvl(more_steps, 0) AS steps",
            "nvl(status, its_status) AS status",
        )
    return pending.withColumn("has_moved", F.lit(True)).unionByName(
        referenced.withColumn("has_moved", F.lit(False))
    )


def compute_branch_sizes(comments: DataFrame) -> DataFrame:
    """Compute subtree metrics for each comment from ``id``, ``parent_id`` and ``score``.

    Returns ``replies``, ``descendants``, ``height`` and ``branch_score``. Comments in or below a cycle are
    excluded because they never reach a root.
    """
    initial_metrics = [
        "0L AS replies",
        "1L AS comments",
        "0L AS height",
        "nvl(score, 0) AS score",
    ]
    comments = materialize(comments)
    totals = _with_parent(comments).selectExpr(
        "id", "parent AS ancestor", "1L AS reach", *initial_metrics
    )
    totals = materialize(totals, replacing=[comments])
    finished = totals.where("ancestor IS NULL")
    pending = totals.where("ancestor IS NOT NULL")
    prev_count = None
    pending_count = pending.count()
    stale_tables = []
    while pending_count not in (0, prev_count):
        totals = materialize(
            _propagate_totals_to_ancestors(pending), replacing=stale_tables
        )
        pending = totals.where("ancestor IS NOT NULL")
        stale_tables = [totals]
        prev_count = pending_count
        pending_count = pending.count()
        newly_finished = totals.where("ancestor IS NULL")
        finished = finished.union(
            _preserve_finished_rows(
                newly_finished, another_pass=pending_count not in (0, prev_count)
            )
        )

    return finished.groupBy("id").agg(
        F.sum("replies").alias("replies"),
        (F.sum("comments") - 1).alias("descendants"),
        F.max("height").cast("int").alias("height"),
        F.sum("score").alias("branch_score"),
    )


def _propagate_totals_to_ancestors(pending: DataFrame) -> DataFrame:
    """Advance each comment's pointer and add its totals to every ancestor the pointer jumps from.

    Invariant: a comment pointing ``reach`` levels up holds the totals for the top ``reach`` levels of its
    subtree, including itself. An ancestor that has already finished gets a row containing only the delta.
    """
    ancestor_lookup = Lookup(
        pending.selectExpr("id AS ancestor", "ancestor AS further"), ["ancestor"]
    )
    num_jumps = _jumps_per_pass(ancestor_lookup)
    paths = pending.withColumn("path", F.array("id"))
    for _ in range(num_jumps):
        paths = ancestor_lookup.join(paths, "left").selectExpr(
            "* EXCEPT (path, ancestor, further)",
            "concat(path, array(ancestor)) AS path",
            "further AS ancestor",
        )
    contributions = paths.selectExpr(
        "* EXCEPT (id, path)", "posexplode(path) AS (jump, id)"
    ).where("id IS NOT NULL")
    return contributions.groupBy("id").agg(
        F.expr("max(if(jump = 0, ancestor, NULL)) AS ancestor"),
        (F.max("reach") * (num_jumps + 1)).alias("reach"),
        F.expr("sum(if(jump = 0, replies, int(jump * reach = 1))) AS replies"),
        F.sum("comments").alias("comments"),
        F.expr("max(height + jump * reach) AS height"),
        F.sum("score").alias("score"),
    )
