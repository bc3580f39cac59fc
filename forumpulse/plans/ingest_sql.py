"""DuckDB reference queries for :mod:`forumpulse.plans.ingest`."""

from forumpulse.plans.shared_sql import DELIVERIES, ITEMS, rank

_ENTRIES = (
    "entries AS (SELECT kind, lower(trim(subreddit, ' ')) AS entry FROM subscriptions)"
)

BACKFILL_NEWEST = f"""
WITH {ITEMS}, {_ENTRIES}
SELECT kind, {rank("created_utc DESC, id DESC", "kind")}, id, subreddit, created_utc FROM items i
WHERE EXISTS (FROM entries e WHERE e.kind = i.kind AND entry IN ('all', lower(i.subreddit)))
QUALIFY rank <= 100
"""

SELECT_SOURCES = f"""
WITH {DELIVERIES}, {_ENTRIES},
volumes AS (
    SELECT kind, subreddit, count(*) AS feed_rows, count(DISTINCT id) AS item_count FROM deliveries GROUP BY ALL),
judged AS (
    SELECT *, CASE WHEN (kind, lower(subreddit)) IN (FROM entries) THEN 'name'
        WHEN (kind, 'all') IN (FROM entries) THEN 'all' ELSE 'none' END AS selected_by
    FROM volumes)
SELECT kind, subreddit, selected_by != 'none' AS selected, selected_by, feed_rows, item_count FROM judged
"""

SOURCE_ACCESS_AUDIT = f"""
WITH {_ENTRIES},
names AS (
    SELECT entry, bool_or(kind = 'posts') AS for_posts, bool_or(kind = 'comments') AS for_comments
    FROM entries WHERE kind IN ('posts', 'comments') AND entry NOT IN ('', 'all') GROUP BY ALL),
counted AS (
    SELECT entry AS subreddit, for_posts, for_comments,
        (SELECT count(DISTINCT id) FROM feed_posts p WHERE lower(p.subreddit) = entry) AS posts,
        (SELECT count(DISTINCT id) FROM feed_comments c WHERE lower(c.subreddit) = entry) AS comments
    FROM names)
SELECT *, posts + comments > 0 AS readable FROM counted
"""

UNIFIED_FEED_ARCHIVE = f"""
WITH {DELIVERIES},
unified AS (SELECT *, if(kind = 'comments', body, selftext) AS content FROM deliveries)
SELECT kind, id, subreddit, author, score, to_timestamp(created_utc) AS created_utc, title, content, link_id,
    count(DISTINCT fetch_no) OVER item AS deliveries, min(fetched_at) OVER item AS first_fetched_at,
    max(fetched_at) OVER item AS last_fetched_at, count(DISTINCT [content]) OVER item > 1 AS edited
FROM unified WINDOW item AS (PARTITION BY kind, id)
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY fetch_no DESC) = 1
"""

OFFSET_STORE_MERGE = f"""
WITH {DELIVERIES},
consumed AS (SELECT kind, subreddit, max(created_utc) * 1000 AS newest FROM deliveries GROUP BY ALL),
stored AS (SELECT kind, subreddit, last_created_ms AS previous_ms, true AS present FROM stored_offsets)
SELECT kind, subreddit, previous_ms, greatest(previous_ms, newest) AS last_created_ms,
    CASE WHEN present IS NULL THEN 'inserted'
        WHEN greatest(previous_ms, newest) IS DISTINCT FROM previous_ms THEN 'advanced'
        ELSE 'unchanged' END AS action
FROM stored FULL JOIN consumed USING (kind, subreddit)
"""

RESTART_DEDUP = f"""
WITH {DELIVERIES}
SELECT DISTINCT kind, fetch_no, id, subreddit, created_utc * 1000 AS created_ms, last_created_ms,
    CASE WHEN last_created_ms IS NULL THEN 'no_offset' WHEN created_ms > last_created_ms THEN 'newer'
        WHEN created_ms = last_created_ms THEN 'tie' ELSE 'older' END AS verdict,
    verdict IN ('no_offset', 'newer') AS kept
FROM deliveries LEFT JOIN stored_offsets USING (kind, subreddit)
"""

KEY_ORDER_VIOLATIONS = f"""
WITH {ITEMS}
SELECT kind, id, subreddit, fetch_no, created_utc,
    max(created_utc) OVER (
        PARTITION BY kind, subreddit ORDER BY fetch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_before,
    newest_before - created_utc AS behind_seconds
FROM items QUALIFY behind_seconds > 0
"""
