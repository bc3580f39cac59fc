"""DuckDB reference queries for :mod:`forumpulse.plans.indexing`."""

from forumpulse.plans.shared_sql import (
    VALIDATED_RECORDS,
    unnest_distinct_tokens,
    tokens,
)

POST_INDEX_JOB = f"""
WITH {VALIDATED_RECORDS}
SELECT record_no, doc ->> 'id' AS id, doc ->> 'title' AS title, doc ->> 'url' AS url,
    doc ->> 'subreddit' AS subreddit, to_timestamp((doc ->> 'created_utc')::BIGINT) AS created_utc,
    strftime(timezone('Europe/Rome', created_utc), '%Y-%m-%d %H:%M:%S') AS created_local
FROM checked WHERE topic = 'posts' AND reason IS NULL
QUALIFY id IS NULL OR record_no = min(record_no) OVER (PARTITION BY id)
"""

POST_DASHBOARD_JOB = f"""
WITH posts AS (
    SELECT *, {" || ".join(map(tokens, ("title", "url", "subreddit", "id")))} AS words FROM ({POST_INDEX_JOB})),
searches AS (SELECT *, {tokens("query_text")} AS wanted FROM saved_searches),
found AS (
    SELECT search_id, p.* FROM searches s JOIN posts p
    ON (s.subreddit IS NULL OR s.subreddit = p.subreddit) AND (len(wanted) = 0 OR list_has_any(words, wanted))
        AND (from_ts IS NULL OR from_ts <= created_utc) AND (to_ts IS NULL OR created_utc < to_ts)),
buckets AS (
    SELECT search_id, 'day' AS panel, strftime(timezone('UTC', created_utc), '%Y-%m-%d') AS bucket FROM found
    UNION ALL SELECT search_id, 'subreddit', {unnest_distinct_tokens("subreddit")} FROM found
    UNION ALL SELECT search_id, 'title', {unnest_distinct_tokens("title")} FROM found),
counts AS (SELECT *, count(*) AS hits FROM buckets WHERE bucket IS NOT NULL GROUP BY ALL)
(FROM counts
 QUALIFY panel = 'day' OR row_number() OVER (PARTITION BY search_id, panel ORDER BY hits DESC, bucket) <= 10)
UNION ALL
SELECT search_id, 'total', 'all', count(record_no) FROM saved_searches LEFT JOIN found USING (search_id)
GROUP BY search_id
"""

POST_ARCHIVE_REINDEX = r"""
WITH documents AS (
    SELECT min(doc_no) AS doc_no, count(*) AS copies, id, title, url, subreddit, created_utc AS written
    FROM archived_posts GROUP BY ALL)
SELECT * EXCLUDE (written),
    CASE WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_cast(written || '+00' AS TIMESTAMPTZ)
        WHEN regexp_full_match(written, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:[0-5]\d)')
            THEN try_cast(written AS TIMESTAMPTZ) END AS created_utc,
    if(written IS NULL OR created_utc IS NOT NULL, 'indexed', 'rejected') AS status
FROM documents
"""
