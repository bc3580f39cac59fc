"""Generate a small dataset of edge cases. All data, including the corrupted payloads, is synthetic."""

from __future__ import annotations

import json
import random

from tests.building import (
    START_EPOCH_SECONDS,
    make_comment_payload,
    delivery,
    to_utc_datetime,
    make_post_payload,
    record,
)

SECONDS_PER_DAY = 86_400
# Offsets in seconds from START_EPOCH_SECONDS to Rome's 2024 DST transitions and other time-handling edge cases.
DST_END_OFFSET = 1_729_990_800 - START_EPOCH_SECONDS
DST_START_OFFSET = 1_711_846_800 - START_EPOCH_SECONDS
EDGE_CASE_TIME_OFFSETS = [
    DST_END_OFFSET + shift for shift in (-3601, -3600, -1, 0, 3599, 3600)
]
EDGE_CASE_TIME_OFFSETS += [
    DST_START_OFFSET - 1,
    DST_START_OFFSET,
    1_710_037_800 - START_EPOCH_SECONDS,
    1_710_034_200 - START_EPOCH_SECONDS,
]

SUBREDDITS = [
    "cats",
    "cats",
    "cats",
    "Cats",
    "Foo-Bar",
    "naïve_𠀀",
    'quo"te',
    "all",
    "",
]
AUTHORS = ["ann", "ann", "Ann", "bo-b", "[deleted]", "", None, "𠀁x"]
ENTITY_NAMES = [
    "Ada",
    "Ada Love",
    "Ada Love Works",
    "Love Works",
    "Works",
    "Port Oz",
    "Oz Port",
    "Oz Oz",
    "C++",
]
ENTITY_NAMES += [
    ".NET",
    "Å-Team",
    "a.b (c)",
    "𠀀𠀁",
    "Two  Spaces",
    "Back\\slash",
    "\\E",
]
WORDS = "the The of a cat cats cat's CATS’S velm velm_2 x 3.14 don't é e\u0301 ß 𠀀 𠀀'𠀁 ｚ 🙂 example examples".split()
WORDS += "running runs happily agreed".split()
SEPARATORS = [" "] * 8 + [
    "",
    "  ",
    ", ",
    "\n",
    "\r\n",
    "\t",
    "\u00a0",
    "-",
    "_",
    '"',
    "\\",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "🙂",
    "NA",
    " NA ",
    "null",
    "velm velm velm",
    "Oz Oz Oz",
    "𠀀Ada Love",
    '"',
    "#x",
    "a\rb",
]

INVALID_PAYLOADS = [
    None,
    "",
    " ",
    "plain text",
    '{"created_utc": 1',
    "17",
    "null",
    '"text"',
    "[1]",
    "{}",
    "1,2",
]


def _text(rng: random.Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_TEXTS)
    return "".join(
        rng.choice(WORDS + ENTITY_NAMES) + rng.choice(SEPARATORS)
        for _ in range(rng.randint(1, 9))
    )


def _generate_deliveries(
    rng: random.Random, count: int, prefix: str, make_fields
) -> list[dict]:
    """Generate rows in bursts over two weeks. A quarter reuse an id with different content; one id is a hot key."""
    rows, elapsed = [], 0.0
    for index in range(count):
        elapsed += rng.choice([0, 0.25, 60, 600, 3600, 3600.001]) + (
            SECONDS_PER_DAY if index % (count // 10) == 0 else 0
        )
        item_no = rng.choices([index, rng.randint(0, index), 0], [15, 3, 2])[0]
        lateness = rng.choice([0, 0, 0, 0, -5, 3600, 7200, 2 * SECONDS_PER_DAY])
        created = (
            rng.choice(EDGE_CASE_TIME_OFFSETS)
            if rng.random() < 0.06
            else int(elapsed) // 600 * 600 - lateness
        )
        common_fields = {
            "subreddit": rng.choice(SUBREDDITS),
            "author": rng.choice(AUTHORS),
            "score": rng.choice([None, -3, 0, 1, 9, 10, 400]),
        }
        row = delivery(
            index * 7 - 20,
            f"{prefix}{item_no}",
            created,
            elapsed,
            **common_fields,
            **make_fields(item_no),
        )
        rows += [row] * rng.choices([1, 3], [9, 1])[0]
    rng.shuffle(rows)
    return rows


def _comments(rng: random.Random) -> list[dict]:
    def make_fields(item_no: int) -> dict:
        parent_ids = [f"t1_c{item_no - 1}"] * 6 + [
            "t1_c0",
            f"t1_c{item_no + 1}",
            f"t1_c{item_no}",
            "t3_p1",
            "t1_gone",
            "c1",
            None,
        ]
        link_id = rng.choice([None, "t3_p0", "t3_gone", f"t3_p{item_no // 4}"])
        return {
            "body": _text(rng),
            "parent_id": rng.choice(parent_ids),
            "link_id": link_id,
        }

    burst = [
        delivery(
            10_000 + index, f"burst{index}", 11 * SECONDS_PER_DAY, 20 * SECONDS_PER_DAY
        )
        for index in range(9)
    ]
    return _generate_deliveries(rng, 400, "c", make_fields) + burst


def _posts(rng: random.Random) -> list[dict]:
    image = {"url": "https://img.example/a", "width": 4, "height": None}
    images = [
        None,
        {"id": None, "source": None, "resolutions": [None, image, image]},
        {"id": "i", "source": dict.fromkeys(image), "resolutions": None},
    ]

    def make_fields(item_no: int) -> dict:
        preview = rng.choice(
            [None, {"images": None}, {"images": []}, {"images": images}]
        )
        return {
            "title": _text(rng),
            "selftext": _text(rng),
            "url": _text(rng),
            "preview": preview,
        }

    return _generate_deliveries(rng, 100, "p", make_fields)


def _generate_records(rng: random.Random, make_valid_payload) -> list[dict]:
    payloads: list[str | None] = []
    for _ in range(150):
        fields = make_valid_payload()
        corruption_draw = rng.random()
        if corruption_draw < 0.1:
            del fields[rng.choice(list(fields))]
        elif corruption_draw < 0.35:
            edge_case_values = [
                None,
                5.0,
                "5",
                True,
                7,
                -(2**31),
                2**31 - 1,
                2**31,
                2**63,
                [],
                {"a": 1},
            ]
            fields[rng.choice([*fields, "created_utc", "score", "saved", "Body"])] = (
                rng.choice(edge_case_values)
            )
        text = json.dumps(
            fields, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )
        variants = [text, f" {text}\n", f"{text} x", f"{text}{text}", f"[{text}]"]
        payloads.append(rng.choices(variants, [20, 1, 1, 1, 1])[0])
    payloads += INVALID_PAYLOADS * 2 + rng.sample(payloads, 30)
    rng.shuffle(payloads)
    return [
        record(
            3 * index,
            payload,
            rng.choice(SUBREDDITS),
            index // 3 * 12_000 + index % 3 * 1.5,
        )
        for index, payload in enumerate(payloads)
    ]


def _generate_archived_posts(rng: random.Random) -> list[dict]:
    dates = [
        None,
        "",
        "2024-10-27 02:30:00",
        "2024-03-10 02:30:00",
        "2024-10-27T02:30:00Z",
        "2024-02-30 00:00:00",
    ]
    dates += [
        "2024-10-27T02:30:00-03:30",
        "2024-10-27T02:30:00",
        "2024-10-27 02:30:00Z",
        " 2024-10-27 02:30:00",
    ]
    dates += [
        "2024-10-27 02:30:00\n",
        "2024-10-27 24:00:00",
        "2024-10-27 23:59:60",
        "1500-01-01 00:00:00",
    ]
    return [
        {
            "doc_no": index,
            "created_utc": rng.choice(dates),
            "title": rng.choice([None, "", "a\nb"]),
            "id": "p",
        }
        for index in range(80)
    ]


def _generate_searches(rng: random.Random) -> list[dict]:
    queries = [
        None,
        "",
        "?!",
        "velm velm",
        "THE cat",
        "cats p1",
        "𠀀",
        "unheard",
        "ada love works",
        "foo",
    ] * 2
    bounds = [
        None,
        None,
        *(
            to_utc_datetime(START_EPOCH_SECONDS + offset)
            for offset in (
                SECONDS_PER_DAY,
                SECONDS_PER_DAY + 600,
                SECONDS_PER_DAY + 600.5,
                4 * SECONDS_PER_DAY + 1800,
                9 * SECONDS_PER_DAY,
            )
        ),
    ]
    return [
        {
            "search_id": index,
            "query_text": query,
            "subreddit": rng.choice([None, None, None, "cats", "CATS", "", "*"]),
            "from_ts": rng.choice(bounds),
            "to_ts": rng.choice(bounds),
        }
        for index, query in enumerate(queries)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    texts = [_text(rng) for _ in range(150)]
    previews = [
        None,
        3,
        {"images": {}},
        {"images": [1, {"source": {"url": "u"}}, {"source": {"url": 5}}, {}]},
    ]

    def generate_score(text: str | None) -> str | None:
        is_important = ("cat" in (text or "")) != (rng.random() < 0.1)
        return rng.choices(
            [str(int(is_important)), f"{is_important:.1f}", "NA", "2", " 1", None],
            [12, 4, 1, 1, 1, 1],
        )[0]

    return {
        "feed_comments": _comments(rng),
        "feed_posts": _posts(rng),
        "comment_records": _generate_records(
            rng,
            lambda: make_comment_payload(
                _text(rng),
                created_utc=START_EPOCH_SECONDS + rng.choice(EDGE_CASE_TIME_OFFSETS),
                author=rng.choice(AUTHORS),
            ),
        ),
        "post_records": _generate_records(
            rng,
            lambda: make_post_payload(
                rng.choice([None, "", "#3", f"p{rng.randint(0, 60)}"]),
                title=_text(rng),
                preview=rng.choice(previews),
            ),
        ),
        "archived_posts": _generate_archived_posts(rng),
        "training_texts": [
            {"row_no": 2 * index - 9, "text": text} for index, text in enumerate(texts)
        ],
        "training_scores": [
            {"row_no": 2 * index - 9, "score": generate_score(text)}
            for index, text in enumerate(texts[:-5])
        ],
        "subscriptions": [
            {"kind": kind, "subreddit": name}
            for kind, names in {
                "comments": [
                    " CATS ",
                    "cats",
                    "foo-bar",
                    "NAÏVE_𠀀",
                    "silent",
                    '\tquo"te',
                ],
                "posts": [" All", "cats"],
                "Comments": ["all", "other"],
            }.items()
            for name in names
        ],
        "stored_offsets": [
            {
                "kind": "comments",
                "subreddit": "cats",
                "last_created_ms": (START_EPOCH_SECONDS + SECONDS_PER_DAY + 600) * 1000,
            },
            {"kind": "comments", "subreddit": "Cats", "last_created_ms": None},
            {"kind": "comments", "subreddit": "silent", "last_created_ms": None},
            {
                "kind": "posts",
                "subreddit": "Foo-Bar",
                "last_created_ms": (START_EPOCH_SECONDS + 99 * SECONDS_PER_DAY) * 1000,
            },
            {"kind": "other", "subreddit": "cats", "last_created_ms": 5},
        ],
        "saved_searches": _generate_searches(rng),
        "gazetteer": [
            {
                "entity_id": index,
                "entity": name,
                "entity_type": rng.choice([None, "ORG", "PERSON"]),
            }
            for index, name in enumerate([*ENTITY_NAMES, None, "", *ENTITY_NAMES[:4]])
        ],
    }
