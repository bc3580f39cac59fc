"""DuckDB reference queries for the plans in :mod:`forumpulse.plans.training` that do not require a fitted model."""

from forumpulse.plans.shared_sql import COMMENTS, DAY, MISSING_MARKERS, tokens

TRAINING_SET = f"""
SELECT row_no, text, score::FLOAT AS score FROM training_texts JOIN training_scores USING (row_no)
WHERE text NOT IN {MISSING_MARKERS} AND score IN ('0', '0.0', '1', '1.0')
"""

_VOCABULARY = f"""examples AS ({TRAINING_SET}),
used AS (SELECT row_no, unnest({tokens("text", 2)}) AS term FROM examples),
vocabulary AS (
    SELECT term, count(*) AS occurrences, count(DISTINCT row_no) AS df,
        ln((1 + (SELECT count(*) FROM examples)) / (1 + count(DISTINCT row_no))) + 1 AS idf
    FROM used GROUP BY term)"""

_COMMENT_TERMS = f"""{_VOCABULARY}, {COMMENTS},
comment_terms AS (SELECT id, unnest({tokens("body", 2)}) AS term FROM indexed)"""

TRAINING_VOCABULARY = f"""
WITH {_VOCABULARY}
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, occurrences, df, idf FROM vocabulary
"""

TRAINING_TFIDF = f"""
WITH {_VOCABULARY},
products AS (
    SELECT row_no, term, count(*) AS occurrences, sum(idf) AS x FROM used JOIN vocabulary USING (term) GROUP BY 1, 2)
SELECT row_no, term, occurrences, x / sqrt(sum(x * x) OVER (PARTITION BY row_no)) AS weight FROM products
"""

COMMENT_TFIDF = f"""
WITH {_COMMENT_TERMS},
products AS (SELECT id, term, sum(idf) AS x FROM comment_terms JOIN vocabulary USING (term) GROUP BY 1, 2)
SELECT id, term, x / sqrt(sum(x * x) OVER (PARTITION BY id)) AS weight FROM products
"""

VOCABULARY_COVERAGE = f"""
WITH {_COMMENT_TERMS}
SELECT {DAY} AS day, count(DISTINCT id) AS comments, count(term) AS occurrences,
    count(term) - count(idf) AS unknown_occurrences, count(DISTINCT term) FILTER (idf IS NULL) AS unknown_terms,
    (count(term) - count(idf)) / nullif(count(term), 0) AS unknown_share,
    count(DISTINCT id) - count(DISTINCT id) FILTER (idf IS NOT NULL) AS blind_comments
FROM indexed LEFT JOIN comment_terms USING (id) LEFT JOIN vocabulary USING (term) GROUP BY 1
"""
