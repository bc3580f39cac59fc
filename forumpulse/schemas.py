"""Source table schemas, defined as ordered ``{column: SQL type}`` mappings."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

COMMENTS = "comments"
POSTS = "posts"
KINDS = (COMMENTS, POSTS)

# Type prefixes that turn an id into the fullname other items use to reference it.
COMMENT_PREFIX = "t1_"
POST_PREFIX = "t3_"


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


def _fields_of_type(sql_type: str, names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), sql_type)


# Top-level scalar fields of comments and posts, using the feed's field names.
COMMENT_FIELDS = {
    **_fields_of_type(
        "string",
        """id name subreddit subreddit_id subreddit_type author author_flair_text body
        parent_id link_id link_title link_url""",
    ),
    **_fields_of_type("bigint", "created_utc score gilded controversiality"),
    **_fields_of_type("boolean", "saved stickied archived can_gild score_hidden"),
}
POST_FIELDS = {
    **_fields_of_type(
        "string",
        """id name subreddit subreddit_id author title selftext url domain permalink thumbnail
        link_flair_text link_flair_css_class""",
    ),
    **_fields_of_type("bigint", "created_utc score gilded num_comments"),
    **_fields_of_type(
        "boolean",
        """is_self saved stickied archived can_gild contest_mode hidden hide_score locked over_18
        quarantine spam spoiler visited removed""",
    ),
}

_REPLIES_TYPE = "struct<kind: string, data: struct<children: array<string>>>"
_IMAGE_VARIANT_TYPE = "struct<url: string, width: int, height: int>"
_IMAGE_TYPE = f"struct<id: string, source: {_IMAGE_VARIANT_TYPE}, resolutions: array<{_IMAGE_VARIANT_TYPE}>>"
_PREVIEW_TYPE = f"struct<enabled: boolean, images: array<{_IMAGE_TYPE}>>"

# Ingestion metadata the feed adds to each delivery of an item: sequence number and arrival time.
DELIVERY_SCHEMA = {"fetch_no": "bigint", "fetched_at": "timestamp"}

FEED_SCHEMAS = {
    COMMENTS: {**DELIVERY_SCHEMA, **COMMENT_FIELDS, "replies": _REPLIES_TYPE},
    POSTS: {**DELIVERY_SCHEMA, **POST_FIELDS, "preview": _PREVIEW_TYPE},
}

# Schema of a topic record. A null payload is a tombstone.
RECORD_SCHEMA = {
    "record_no": "bigint",
    "partition_no": "int",
    "appended_at": "timestamp",
    "record_key": "string",
    "payload": "string",
}

SUBSCRIPTION_SCHEMA = {"kind": "string", "subreddit": "string"}
OFFSET_SCHEMA = {"kind": "string", "subreddit": "string", "last_created_ms": "bigint"}

FEED_TABLES = {COMMENTS: "feed_comments", POSTS: "feed_posts"}
TOPIC_TABLES = {COMMENTS: "comment_records", POSTS: "post_records"}

TABLE_SCHEMAS: dict[str, Schema] = {
    "feed_comments": FEED_SCHEMAS[COMMENTS],
    "feed_posts": FEED_SCHEMAS[POSTS],
    "comment_records": RECORD_SCHEMA,
    "post_records": RECORD_SCHEMA,
    "archived_posts": {
        "doc_no": "bigint",
        **_fields_of_type("string", "created_utc title url subreddit id"),
    },
    "training_texts": {"row_no": "bigint", "text": "string"},
    "training_scores": {"row_no": "bigint", "score": "string"},
    "subscriptions": SUBSCRIPTION_SCHEMA,
    "stored_offsets": OFFSET_SCHEMA,
    "saved_searches": {
        "search_id": "bigint",
        "query_text": "string",
        "subreddit": "string",
        "from_ts": "timestamp",
        "to_ts": "timestamp",
    },
    "gazetteer": {"entity_id": "bigint", "entity": "string", "entity_type": "string"},
}
