"""DuckDB reference queries for :mod:`forumpulse.plans.entities`."""

from forumpulse.plans.shared_sql import COMMENTS, DAY, rank, tokens, format_as_tuple

# Find all occurrences of each name, keep the longest whole-word match at each position,
# then select non-overlapping matches from left to right.
_MENTIONS = rf"""RECURSIVE {COMMENTS},
names AS (
    SELECT entity, entity_type FROM gazetteer WHERE entity != ''
    QUALIFY row_number() OVER (PARTITION BY entity ORDER BY entity_id) = 1),
occurring AS (
    SELECT id, body, entity, strpos(body, entity) AS place FROM indexed JOIN names ON contains(body, entity)
    UNION ALL
    SELECT id, body, entity, place + strpos(body[place + 1:], entity) FROM occurring
    WHERE contains(body[place + 1:], entity)),
free AS MATERIALIZED (
    SELECT id, entity, place, place + length(entity) AS stop FROM occurring
    WHERE NOT regexp_matches((' ' || body)[place] || body[place + length(entity)], '[\p{{L}}\p{{N}}_]')
    QUALIFY row_number() OVER (PARTITION BY id, place ORDER BY length(entity) DESC) = 1),
mentions AS (
    SELECT id, 1 AS mention_no, min(place) AS place, arg_min(entity, place) AS entity FROM free GROUP BY id
    UNION ALL
    SELECT m.id, m.mention_no + 1, min(f.place), arg_min(f.entity, f.place)
    FROM mentions m JOIN free f ON f.id = m.id AND f.place >= m.place + length(m.entity) GROUP BY 1, 2),
mentioned AS (SELECT DISTINCT id, entity, subreddit, {DAY} AS day FROM mentions JOIN indexed USING (id))"""

ENTITY_MENTIONS = f"""
WITH {_MENTIONS}
SELECT id, mention_no, (place - 1)::INT AS start_char, entity, entity_type FROM mentions JOIN names USING (entity)
"""

# DuckDB regexes have no lookbehind, so match every word and keep only the multi-word capitalised runs.
ENTITY_CAPITAL_RUNS = rf"""
WITH {COMMENTS},
found AS (
    SELECT id, [run FOR run IN regexp_extract_all(
        body, '\p{{Lu}}[\p{{L}}\p{{N}}_]+(?: \p{{Lu}}[\p{{L}}\p{{N}}_]+)+|[\p{{L}}\p{{N}}_]+')
        IF contains(run, ' ')] AS entities
    FROM indexed)
SELECT id, entities, {format_as_tuple("entities")} AS words FROM found
"""

TOP_ENTITIES = f"""
WITH {_MENTIONS},
terms AS (
    SELECT 'name' AS unit, id, entity AS term FROM mentions
    UNION ALL SELECT 'token', id, unnest({tokens("entity")}) FROM mentions),
counts AS (SELECT unit, term, count(DISTINCT id) AS comments, count(*) AS occurrences FROM terms GROUP BY ALL)
SELECT unit, {rank("comments DESC, term", "unit")}, term, comments, occurrences FROM counts QUALIFY rank <= 10
"""

TRENDING_ENTITIES = f"""
WITH {_MENTIONS},
counts AS (
    SELECT day, entity, count(*) AS comments, count(DISTINCT subreddit) AS subreddits FROM mentioned GROUP BY ALL)
SELECT c.day, {rank("c.comments DESC, c.entity", "c.day")}, c.entity, c.comments, c.subreddits,
    coalesce(p.comments, 0) AS previous_comments
FROM counts c LEFT JOIN counts p ON p.entity = c.entity AND p.day = c.day - 1 QUALIFY rank <= 10
"""

ENTITY_PAIRS = f"""
WITH {_MENTIONS},
sized AS (SELECT id, entity, count(*) OVER (PARTITION BY entity) AS n FROM mentioned)
SELECT a.entity AS entity_a, b.entity AS entity_b, count(*) AS comments, a.n AS comments_a, b.n AS comments_b,
    count(*) * (SELECT count(*) FROM indexed) / (a.n * b.n) AS lift
FROM sized a JOIN sized b ON a.id = b.id AND a.entity < b.entity GROUP BY a.entity, b.entity, a.n, b.n
"""

ENTITY_STORY_CLUSTERS = f"""
WITH {_MENTIONS},
sized AS (SELECT day, id, entity, count(*) OVER (PARTITION BY day, entity) AS n FROM mentioned),
links AS MATERIALIZED (
    SELECT a.day, a.entity AS here, b.entity AS there FROM sized a JOIN sized b USING (id)
    GROUP BY a.day, a.entity, b.entity, a.n, b.n HAVING count(*) >= 2 AND count(*) * 10 >= a.n + b.n - count(*)),
reach AS (
    SELECT day, entity, n, entity AS reached FROM sized
    UNION SELECT r.day, entity, n, there FROM reach r JOIN links l ON l.day = r.day AND here = reached)
SELECT day, entity, n AS comments, min(reached) AS story, count(*) AS story_size FROM reach GROUP BY ALL
"""
