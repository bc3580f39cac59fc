"""Expected final results of :mod:`forumpulse.plans.live`, as DuckDB SQL over the full history."""

from forumpulse.plans.shared_sql import (
    VALIDATED_RECORDS,
    COMMENTS,
    DELIVERIES,
    COMMENT_TOKENS,
    HOUR,
    POSTS,
    STOP_WORDS,
    rank,
    tokens,
)

STREAM_DEDUP_BY_ID = f"""
WITH {DELIVERIES}
FROM (SELECT DISTINCT kind, fetch_no, id, subreddit, fetched_at, created_utc, score FROM deliveries)
QUALIFY coalesce(
    fetched_at > lag(fetched_at) OVER (PARTITION BY kind, id ORDER BY fetch_no) + INTERVAL 3600 SECOND, true)
"""

STREAM_HOURLY_COUNTS = f"""
WITH {COMMENTS},
timed AS (SELECT subreddit, {HOUR} AS hour_start, fetched_at >= hour_start + INTERVAL 2 HOUR AS late FROM indexed)
SELECT hour_start, subreddit, count(*) FILTER (NOT late) AS comments, count(*) FILTER (late) AS late_comments
FROM timed GROUP BY ALL
"""

STREAM_TRENDING_TERMS = f"""
WITH {COMMENT_TOKENS},
windowed AS (
    SELECT to_timestamp((floor(created_utc / 7200) - unnest([0, 1, 2])) * 7200) AS window_start, token
    FROM held WHERE token NOT IN {STOP_WORDS}),
counts AS (SELECT *, count(*) AS comments FROM windowed GROUP BY ALL)
SELECT window_start, {rank("comments DESC, token", "window_start")}, token, comments FROM counts QUALIFY rank <= 10
"""

STREAM_ACTIVITY_SPIKES = f"""
WITH {COMMENTS},
counts AS (SELECT subreddit, {HOUR} AS hour_start, count(*) AS comments FROM indexed GROUP BY ALL)
SELECT *, coalesce(sum(comments) OVER (
    PARTITION BY subreddit ORDER BY epoch(hour_start)
    RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING), 0) / 24 AS baseline
FROM counts QUALIFY comments >= 5 AND comments > 3 * baseline
"""

STREAM_TERM_TOTALS = f"""
WITH {VALIDATED_RECORDS},
documents AS (SELECT DISTINCT payload, doc FROM checked WHERE topic = 'comments' AND reason IS NULL),
used AS (
    SELECT md5(payload) AS document, to_timestamp((doc ->> 'created_utc')::BIGINT) AS created,
        unnest({tokens("doc ->> 'body'")}) AS token
    FROM documents)
SELECT token, count(DISTINCT document) AS documents, count(*) AS occurrences,
    min(created) AS first_created, max(created) AS last_created
FROM used GROUP BY token
"""

STREAM_EARLY_COMMENTS = f"""
WITH {COMMENTS}, {POSTS}
SELECT p.id, p.subreddit, count(c.id) AS early_comments, count(DISTINCT c.author) AS early_authors,
    min(c.created_utc - p.created_utc) AS first_reply_seconds
FROM first_posts p LEFT JOIN first_comments c
ON c.link_id = 't3_' || p.id AND c.created_utc - p.created_utc BETWEEN 0 AND 3600
GROUP BY ALL
"""
