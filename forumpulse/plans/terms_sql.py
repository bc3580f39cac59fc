"""DuckDB reference queries for the plans in :mod:`forumpulse.plans.terms` that do not require a stemmer."""

from forumpulse.plans.shared_sql import (
    COMMENTS,
    DAY,
    COMMENT_TOKENS,
    HOUR,
    POSTS,
    unnest_distinct_tokens,
    rank,
)

TOP_BODY_TERMS = f"""
WITH {COMMENT_TOKENS},
counts AS (SELECT token, count(*) AS comments FROM held GROUP BY token)
SELECT {rank("comments DESC, token")}, token, comments, comments / (SELECT count(*) FROM indexed) AS share
FROM counts QUALIFY rank <= 10
"""

TOP_SUBREDDITS_AND_AUTHORS = f"""
WITH {COMMENTS}, {POSTS},
names AS (
    SELECT 'comment_subreddit' AS field, subreddit AS name FROM indexed
    UNION ALL SELECT 'comment_author', author FROM indexed WHERE author IS NOT NULL
    UNION ALL SELECT 'post_subreddit', subreddit FROM first_posts),
terms AS (
    SELECT field, 'name' AS unit, name AS term FROM names
    UNION ALL SELECT field, 'token', {unnest_distinct_tokens("name")} FROM names),
counts AS (SELECT field, unit, term, count(*) AS documents FROM terms GROUP BY ALL)
SELECT field, unit, {rank("documents DESC, term", "field, unit")}, term, documents FROM counts QUALIFY rank <= 10
"""

TOP_TITLE_TERMS = f"""
WITH {POSTS},
held AS (SELECT subreddit, {unnest_distinct_tokens("title")} AS token FROM first_posts),
counts AS (SELECT subreddit, token, count(*) AS posts FROM held GROUP BY ALL),
ranked AS (SELECT subreddit, {rank("posts DESC, token", "subreddit")}, token, posts FROM counts)
SELECT *, (sum(if(rank > 10, posts, 0)) OVER (PARTITION BY subreddit))::BIGINT AS other_posts
FROM ranked QUALIFY rank <= 10
"""

TRENDING_TERMS = f"""
WITH {COMMENT_TOKENS},
counts AS (SELECT {HOUR} AS hour_start, token, count(*) AS comments FROM held GROUP BY ALL),
hours AS (SELECT {HOUR} AS hour_start, count(*) AS hour_comments FROM indexed GROUP BY ALL)
SELECT hour_start, {rank("comments DESC, token", "hour_start")}, token, comments, hour_comments
FROM counts JOIN hours USING (hour_start) QUALIFY rank <= 10
"""

RISING_TERMS = f"""
WITH {COMMENT_TOKENS},
counts AS (SELECT {DAY} AS day, token, count(*) AS comments FROM held GROUP BY ALL),
compared AS (
    SELECT c.*, coalesce(p.comments, 0) AS previous_comments, c.comments / (previous_comments + 1) AS growth
    FROM counts c LEFT JOIN counts p ON p.token = c.token AND p.day = c.day - 1)
SELECT day, {rank("growth DESC, comments DESC, token", "day")}, token, comments, previous_comments, growth
FROM compared WHERE comments >= 3 AND growth > 1 QUALIFY rank <= 10
"""

SIGNIFICANT_TERMS = f"""
WITH {COMMENT_TOKENS},
counts AS (SELECT subreddit, token, count(*) AS comments FROM held GROUP BY ALL),
everywhere AS (SELECT token, count(*) AS all_comments FROM held GROUP BY ALL),
sizes AS (SELECT subreddit, count(*) AS size, sum(count(*)) OVER () AS total FROM indexed GROUP BY subreddit),
scored AS (
    SELECT *, comments / size AS f, all_comments / total AS b, (f - b) * f / b AS score
    FROM counts JOIN everywhere USING (token) JOIN sizes USING (subreddit))
SELECT subreddit, {rank("round(score, 9) DESC, token", "subreddit")}, token, comments, all_comments, score
FROM scored WHERE comments >= 3 AND f > b QUALIFY rank <= 10
"""
