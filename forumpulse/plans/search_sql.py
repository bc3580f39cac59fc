"""DuckDB reference queries for :mod:`forumpulse.plans.search`."""

from forumpulse.plans.shared_sql import (
    COMMENTS,
    DAY,
    POSTS,
    unnest_distinct_tokens,
    rank,
    tokens,
)


def _analysed_cte(table: str, *fields: str) -> str:
    selects = [
        f"SELECT id, '{field}' AS field, {tokens(field)} AS words FROM {table}"
        for field in fields
    ]
    return f"analysed AS ({' UNION ALL '.join(selects)})"


_SEARCHES = (
    f"searches AS (SELECT *, {tokens('query_text')} AS wanted FROM saved_searches)"
)

_FILTERS = """(s.subreddit IS NULL OR s.subreddit = c.subreddit)
    AND (from_ts IS NULL OR from_ts <= to_timestamp(created_utc))
    AND (to_ts IS NULL OR to_timestamp(created_utc) < to_ts)"""

_BM25 = f"""{_SEARCHES},
fields AS (SELECT field, count(*) AS n, avg(len(words)) AS avgdl FROM analysed WHERE len(words) > 0 GROUP BY field),
postings AS (
    SELECT id, field, dl, token, count(*) AS tf, count(*) OVER (PARTITION BY field, token) AS df
    FROM (SELECT id, field, len(words) AS dl, unnest(words) AS token FROM analysed) GROUP BY 1, 2, 3, 4),
scores AS (
    SELECT search_id, id, field,
        sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS score
    FROM (SELECT search_id, unnest(list_distinct(wanted)) AS token FROM searches)
    JOIN postings USING (token) JOIN fields USING (field) GROUP BY ALL)"""

STANDARD_POSTINGS = f"""
WITH {COMMENTS}, {_analysed_cte("indexed", "body", "subreddit", "author")},
placed AS (
    SELECT id, field, unnest(words) AS token, generate_subscripts(words, 1)::INT - 1 AS place,
        len(words)::INT AS field_length
    FROM analysed)
SELECT id, field, token, count(*)::INT AS occurrences, list(place ORDER BY place) AS positions, field_length
FROM placed GROUP BY ALL
"""

MATCH_ANY = f"""
WITH {COMMENTS}, {_analysed_cte("indexed", "body")}, {_SEARCHES}
SELECT search_id, id, list_sort(list_intersect(words, wanted)) AS matched_tokens,
    list_has_all(words, wanted) AS matches_all
FROM searches JOIN analysed ON list_has_any(words, wanted)
"""

PHRASE_SEARCH = f"""
WITH {COMMENTS}, {_analysed_cte("indexed", "body")}, {_SEARCHES},
found AS (
    SELECT search_id, id, [i FOR i IN range(len(words)) IF words[i + 1:i + len(wanted)] = wanted] AS starts
    FROM searches JOIN analysed ON len(wanted) > 0 AND list_has_all(words, wanted))
SELECT search_id, id, len(starts)::INT AS occurrences, starts[1]::INT AS first_position
FROM found WHERE len(starts) > 0
"""

BM25_TOP_COMMENTS = f"""
WITH {COMMENTS}, {_analysed_cte("indexed", "body")}, {_BM25}
SELECT search_id, {rank("round(score, 6) DESC, id", "search_id")}, id, score FROM scores QUALIFY rank <= 10
"""

FILTERED_SEARCH = f"""
WITH {COMMENTS}, {_analysed_cte("indexed", "body")}, {_BM25}
SELECT search_id, {rank("round(scores.score, 6) DESC, id", "search_id")}, id, c.subreddit,
    to_timestamp(c.created_utc) AS created_utc, scores.score
FROM scores JOIN saved_searches s USING (search_id) JOIN indexed c USING (id)
WHERE {_FILTERS} QUALIFY rank <= 10
"""

POST_SEARCH_BEST_FIELD = f"""
WITH {POSTS}, {_analysed_cte("first_posts", "title", "url", "subreddit", "id")}, {_BM25},
best AS (
    SELECT * FROM scores QUALIFY row_number() OVER (PARTITION BY search_id, id
        ORDER BY round(score, 6) DESC, list_position(['title', 'url', 'subreddit', 'id'], field)) = 1)
SELECT search_id, {rank("round(score, 6) DESC, id", "search_id")}, id, field AS best_field, score
FROM best QUALIFY rank <= 10
"""

DATE_RANGE_FILTER = f"""
WITH {COMMENTS}
SELECT search_id, count(id) AS hits, to_timestamp(min(created_utc)) AS first_created,
    to_timestamp(max(created_utc)) AS last_created,
    coalesce((list(id ORDER BY created_utc DESC, id DESC) FILTER (id IS NOT NULL))[:10], []) AS newest_ids
FROM saved_searches s LEFT JOIN indexed c ON {_FILTERS} GROUP BY search_id
"""

DASHBOARD_REFRESH = f"""
WITH {COMMENTS}, {_SEARCHES},
found AS (
    SELECT search_id, c.* FROM searches s JOIN (SELECT *, {tokens("body")} AS words FROM indexed) c
    ON {_FILTERS} AND (len(wanted) = 0 OR list_has_any(words, wanted))),
buckets AS (
    SELECT search_id, 'day' AS panel, {DAY}::VARCHAR AS bucket FROM found
    UNION ALL SELECT search_id, 'subreddit', {unnest_distinct_tokens("subreddit")} FROM found
    UNION ALL SELECT search_id, 'author', {unnest_distinct_tokens("author")} FROM found
    UNION ALL SELECT search_id, 'body', {unnest_distinct_tokens("body")} FROM found),
counts AS (SELECT *, count(*) AS hits FROM buckets GROUP BY ALL)
(FROM counts
 QUALIFY panel = 'day' OR row_number() OVER (PARTITION BY search_id, panel ORDER BY hits DESC, bucket) <= 10)
UNION ALL
SELECT search_id, 'total', 'all', count(id) FROM saved_searches LEFT JOIN found USING (search_id) GROUP BY search_id
"""

QUERY_LANGUAGE_SEARCH = f"""
WITH {COMMENTS},
analysed AS (
    SELECT id, subreddit, author, to_timestamp(created_utc) AS created_utc, {tokens("body")} AS b,
        {tokens("subreddit")} AS s, {tokens("author")} AS a, b || [''] || s || [''] || a AS anywhere
    FROM indexed),
judged AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS query_no, unnest([
        'example' IN anywhere AND 'bot' NOT IN a,
        'talk' IN s AND ('works' IN anywhere OR len([1 FOR i IN range(1, len(anywhere))
            IF anywhere[i] = 'grand' AND anywhere[i + 1] = 'fair']) > 0),
        len([1 FOR t IN b IF starts_with(t, 'velm')]) > 0
            OR 'deleted' IN a AND created_utc >= TIMESTAMPTZ '2024-10-27 01:00:00+00',
        author IS NULL,
        'deleted' IN anywhere AND 'the' NOT IN b AND created_utc >= TIMESTAMPTZ '2024-10-22 00:00:00+00']) AS holds
    FROM analysed)
SELECT query_no, id, subreddit, author, created_utc FROM judged WHERE holds
"""
