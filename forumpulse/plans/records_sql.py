"""DuckDB reference queries for :mod:`forumpulse.plans.records`."""

from forumpulse.plans.shared_sql import VALIDATED_RECORDS, ITEMS, POSTS
from forumpulse.schemas import COMMENT_FIELDS, POST_FIELDS, Schema

_JSON_TYPES = {
    "string": "('VARCHAR')",
    "boolean": "('BOOLEAN')",
    "bigint": "('BIGINT', 'UBIGINT')",
}


def _typed_cte(topic: str, fields: Schema) -> str:
    columns = ", ".join(
        f"CASE WHEN json_type(doc, '$.{name}') IN {_JSON_TYPES[sql_type]} "
        f"THEN try_cast(doc ->> '{name}' AS {sql_type}) END AS {name}"
        for name, sql_type in fields.items()
    )
    return f"""{VALIDATED_RECORDS},
    typed AS (SELECT record_no, {columns}, doc FROM checked WHERE topic = '{topic}' AND json_type(doc) = 'OBJECT')"""


_MISTYPED = ", ".join(
    f"CASE WHEN {name} IS NULL AND json_type(doc, '$.{name}') != 'NULL' THEN '{name}' END"
    for name in sorted(COMMENT_FIELDS)
)

PARSE_COMMENT_RECORDS = f"""
WITH {_typed_cte("comments", COMMENT_FIELDS)}
SELECT * EXCLUDE (doc), [k FOR k IN {sorted(COMMENT_FIELDS)} IF NOT list_contains(json_keys(doc), k)] AS missing_keys,
    [k FOR k IN [{_MISTYPED}] IF k IS NOT NULL] AS mistyped_keys
FROM typed
"""

PARSE_POST_RECORDS = f"""
WITH {_typed_cte("posts", POST_FIELDS)}
SELECT * EXCLUDE (doc),
    [u ->> '$' FOR u IN json_extract(doc, '$.preview.images[*].source.url') IF json_type(u) = 'VARCHAR']
        AS preview_urls
FROM typed
"""

POST_PREVIEW_IMAGES = f"""
WITH {POSTS},
images AS (
    SELECT id, generate_subscripts(preview.images, 1) AS image_no, unnest(preview.images) AS image FROM first_posts),
variants AS (
    SELECT id, image_no, 0 AS variant_no, image.id AS image_id, image.source AS picture FROM images
    UNION ALL
    SELECT id, image_no, generate_subscripts(image.resolutions, 1), image.id, unnest(image.resolutions) FROM images)
SELECT id, image_no::INT AS image_no, variant_no::INT AS variant_no, image_id,
    picture.url, picture.width, picture.height
FROM variants WHERE picture IS NOT NULL
"""

DEAD_LETTERS = f"""
WITH {VALIDATED_RECORDS}
SELECT topic, record_no, payload, reason,
    CASE reason WHEN 'missing_key' THEN absent WHEN 'wrong_type' THEN mistyped ELSE [] END AS bad_keys
FROM checked WHERE reason IS NOT NULL
"""

STRICT_BATCH_OUTCOMES = f"""
WITH {VALIDATED_RECORDS},
timed AS (SELECT *, if(topic = 'comments', 3, 5) AS width FROM checked)
SELECT topic, to_timestamp(floor(epoch(appended_at) / width) * width) AS batch_start, count(*) AS records,
    count(reason) AS invalid_records, min(record_no) FILTER (reason IS NOT NULL) AS first_invalid,
    if(count(reason) > 0, 'failed', 'accepted') AS status
FROM timed GROUP BY 1, 2
"""

INDEX_RECONCILIATION = f"""
WITH {VALIDATED_RECORDS},
keyed AS (SELECT *, if(topic = 'comments', payload, doc ->> 'id') AS document FROM checked),
judged AS (
    SELECT topic, timezone('UTC', appended_at)::DATE AS day,
        CASE WHEN reason IS NOT NULL THEN 'quarantined'
            WHEN topic = 'comments' AND (doc ->> 'body') IS NULL THEN 'without_body'
            WHEN document IS NULL OR record_no = min(record_no) OVER (PARTITION BY topic, reason, document)
            THEN 'indexed' ELSE 'repeat' END AS fate
    FROM keyed)
SELECT topic, day, count(*) AS records, count(*) FILTER (fate = 'quarantined') AS quarantined,
    count(*) FILTER (fate = 'without_body') AS without_body, count(*) FILTER (fate = 'repeat') AS repeats,
    count(*) FILTER (fate = 'indexed') AS indexed
FROM judged GROUP BY topic, day
"""

PAYLOAD_FIELD_CENSUS = f"""
WITH {VALIDATED_RECORDS},
objects AS (SELECT *, count(*) OVER (PARTITION BY topic) AS total FROM checked WHERE json_type(doc) = 'OBJECT')
SELECT topic, member.key AS field,
    CASE WHEN member.type = 'VARCHAR' THEN 'string' WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type) END AS json_type,
    count(*) AS records, count(*) / any_value(total) AS share,
    min(appended_at) AS first_seen, max(appended_at) AS last_seen
FROM objects, json_each(doc) AS member GROUP BY 1, 2, 3
"""

COMPACT_COMMENT_TOPIC = """
SELECT record_key, record_no, partition_no, appended_at, payload,
    count(*) OVER (PARTITION BY record_key) - 1 AS removed
FROM comment_records QUALIFY record_no = max(record_no) OVER (PARTITION BY record_key) AND payload IS NOT NULL
"""

ROME_WALL_CLOCK = f"""
WITH {ITEMS},
clocks AS (
    SELECT kind, id, to_timestamp(created_utc) AS created_at, timezone('Europe/Rome', created_at) AS wall,
        ((epoch(wall) - created_utc) / 60)::INT AS offset_minutes
    FROM items)
SELECT kind, id, created_at, strftime(wall, '%Y-%m-%d %H:%M:%S') AS local_text,
    strftime(wall, '%Y-%m-%dT%H:%M:%S') || printf('+%02d:%02d', offset_minutes // 60, offset_minutes % 60)
        AS offset_text,
    offset_minutes,
    wall IN (timezone('Europe/Rome', created_at - INTERVAL 1 HOUR),
        timezone('Europe/Rome', created_at + INTERVAL 1 HOUR))
        AS ambiguous
FROM clocks
"""
