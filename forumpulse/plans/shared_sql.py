"""DuckDB SQL fragments shared by the ``*_sql`` modules. They favour readability over performance.

Each CTE constant defines one or more subqueries for a WITH clause, over views named after the source tables.
Word lists are deliberately duplicated here so that the SQL remains an independent check of the library.
"""

from __future__ import annotations


def tokens(text: str, least_length: int = 1) -> str:
    return rf"regexp_extract_all(lower(coalesce({text}, '')), '[\p{{L}}\p{{N}}_]{{{least_length},}}')"


def unnest_distinct_tokens(text: str) -> str:
    return f"unnest(list_distinct({tokens(text)}))"


def rank(order_by: str, partition_by: str = "") -> str:
    return f"row_number() OVER ({partition_by and 'PARTITION BY ' + partition_by} ORDER BY {order_by})::INT AS rank"


def format_as_tuple(array_expr: str) -> str:
    return f"'(' || coalesce(array_to_string({array_expr}, ', '), '') || if(len({array_expr}) = 1, ',)', ')')"


DAY = "(DATE '1970-01-01' + floor(created_utc / 86400)::INT)"
HOUR = "to_timestamp(floor(created_utc / 3600) * 3600)"

STOP_WORDS = """('a', 'an', 'and', 'are', 'as', 'at', 'be', 'but', 'by', 'for', 'if', 'in', 'into', 'is', 'it',
    'no', 'not', 'of', 'on', 'or', 'such', 'that', 'the', 'their', 'then', 'there', 'these', 'they', 'this',
    'to', 'was', 'will', 'with')"""
MISSING_MARKERS = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null')"""

DELIVERIES = """deliveries AS (
    SELECT 'comments' AS kind, * EXCLUDE (replies) FROM feed_comments
    UNION ALL BY NAME SELECT 'posts' AS kind, * EXCLUDE (preview) FROM feed_posts)"""

ITEMS = f"""{DELIVERIES},
items AS (SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY fetch_no) = 1)"""

COMMENTS = """first_comments AS (
    SELECT * FROM feed_comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_no) = 1),
indexed AS (SELECT * FROM first_comments WHERE body IS NOT NULL)"""

POSTS = """first_posts AS (
    SELECT * FROM feed_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_no) = 1)"""

COMMENT_TOKENS = f"""{COMMENTS},
held AS (SELECT id, subreddit, created_utc, {unnest_distinct_tokens("body")} AS token FROM indexed)"""

RECORDS = """records AS (
    SELECT 'comments' AS topic, * FROM comment_records UNION ALL SELECT 'posts', * FROM post_records)"""

VALIDATED_RECORDS = f"""{RECORDS},
parsed AS (
    SELECT *, try_cast(payload AS JSON) AS doc,
        if(topic = 'comments', ['author', 'body', 'created_utc', 'subreddit'],
            ['created_utc', 'id', 'subreddit', 'title', 'url']) AS required
    FROM records),
inspected AS (
    SELECT *, [k FOR k IN required IF json_type(doc, '$.' || k) IS NULL] AS absent,
        [k FOR k IN required IF json_type(doc, '$.' || k) != 'NULL' AND if(k = 'created_utc',
            json_type(doc, '$.' || k) NOT IN ('BIGINT', 'UBIGINT') OR try_cast(doc ->> k AS INT) IS NULL,
            json_type(doc, '$.' || k) != 'VARCHAR')] AS mistyped
    FROM parsed),
checked AS (
    SELECT *, CASE WHEN payload IS NULL THEN 'tombstone' WHEN doc IS NULL THEN 'malformed'
        WHEN json_type(doc) != 'OBJECT' THEN 'not_object' WHEN len(absent) > 0 THEN 'missing_key'
        WHEN len(mistyped) > 0 THEN 'wrong_type' END AS reason
    FROM inspected)"""
