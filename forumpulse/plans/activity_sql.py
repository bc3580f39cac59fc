"""DuckDB reference queries for :mod:`forumpulse.plans.activity`."""

from forumpulse.plans.shared_sql import COMMENTS, DAY, ITEMS, POSTS, rank

_DOCUMENTS = (
    f"{ITEMS}, documents AS (FROM items WHERE kind = 'posts' OR body IS NOT NULL)"
)

# Traversing down from the roots visits every comment except those in or below a cycle.
_TREES = f"""RECURSIVE {COMMENTS},
linked AS MATERIALIZED (
    SELECT c.id, c.parent_id, coalesce(c.score, 0) AS score, p.id AS parent
    FROM first_comments c LEFT JOIN first_comments p ON c.parent_id = 't1_' || p.id),
paths AS (
    SELECT id, score, [id] AS path, if(starts_with(parent_id, 't3_'), 'attached', 'orphaned') AS status
    FROM linked WHERE parent IS NULL
    UNION ALL SELECT c.id, c.score, list_append(path, c.id), status FROM linked c JOIN paths p ON c.parent = p.id)"""

HOURLY_HISTOGRAM = f"""
WITH {_DOCUMENTS},
counts AS (SELECT kind, floor(created_utc / 3600)::BIGINT AS hour, count(*) AS n FROM documents GROUP BY ALL),
hours AS (SELECT kind, unnest(generate_series(min(hour), max(hour))) AS hour FROM counts GROUP BY kind)
SELECT kind, to_timestamp(hour * 3600) AS hour_start, coalesce(n, 0) AS documents,
    (sum(n) OVER (PARTITION BY kind ORDER BY hour))::BIGINT AS running_total
FROM hours LEFT JOIN counts USING (kind, hour)
"""

DAILY_HISTOGRAM_ROME = f"""
WITH {COMMENTS},
counts AS (
    SELECT subreddit, timezone('Europe/Rome', to_timestamp(created_utc))::DATE AS local_day,
        count(*) AS comments, count(DISTINCT author) AS authors
    FROM indexed GROUP BY ALL)
SELECT subreddit, local_day, timezone('Europe/Rome', local_day::TIMESTAMP) AS day_start,
    ((epoch(timezone('Europe/Rome', (local_day + 1)::TIMESTAMP)) - epoch(day_start)) / 3600)::INT AS day_hours,
    comments, comments / day_hours AS comments_per_hour, authors
FROM counts
"""

SUBREDDIT_OVERVIEW = f"""
WITH {_DOCUMENTS}
SELECT subreddit, count(*) FILTER (kind = 'posts') AS posts, count(*) FILTER (kind = 'comments') AS comments,
    count(DISTINCT author) AS authors, comments / nullif(posts, 0) AS comments_per_post,
    avg(score) FILTER (kind = 'comments') AS avg_comment_score,
    to_timestamp(min(created_utc)) AS first_created, to_timestamp(max(created_utc)) AS last_created
FROM documents GROUP BY subreddit
"""

TRENDING_THREADS = f"""
WITH {COMMENTS}, {POSTS},
counts AS (
    SELECT {DAY} AS day, link_id, count(*) AS comments, count(DISTINCT author) AS authors
    FROM indexed WHERE link_id IS NOT NULL GROUP BY ALL)
SELECT day, {rank("comments DESC, link_id", "day")}, link_id, comments, authors,
    id IS NOT NULL AS post_known, title, subreddit
FROM counts LEFT JOIN first_posts ON link_id = 't3_' || id QUALIFY rank <= 10
"""

THREAD_DEPTHS = f"""
WITH {_TREES}
SELECT id, path[1] AS root_id, len(path)::INT - 1 AS depth, coalesce(status, 'cycle') AS status
FROM linked LEFT JOIN paths USING (id)
"""

THREAD_BRANCH_SIZES = f"""
WITH {_TREES},
below AS (SELECT unnest(path) AS id, len(path) - generate_subscripts(path, 1) AS steps, score FROM paths)
SELECT id, count(*) FILTER (steps = 1) AS replies, count(*) - 1 AS descendants, max(steps)::INT AS height,
    sum(score)::BIGINT AS branch_score
FROM below GROUP BY id
"""
