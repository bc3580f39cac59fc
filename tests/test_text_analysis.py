from __future__ import annotations

import math
from collections import Counter, defaultdict

import regex

from forumpulse.functions import english, text
from forumpulse.functions.porter import stem
from forumpulse.functions.unicode_words import unicode_words
from forumpulse.plans import search, terms
from tests import brute_force
from tests.building import to_utc_datetime
from tests.comparing import assert_same_rows, collect_dicts, collect_sorted_tuples

# The example words for each rule in Porter's paper, plus a few extra cases, mapped to their final stems.
EXPECTED_STEMS = dict(pair.split(">") for pair in """
    caresses>caress ponies>poni ties>ti caress>caress cats>cat feed>feed agreed>agre plastered>plaster bled>bled
    motoring>motor sing>sing conflated>conflat troubled>troubl sized>size hopping>hop tanned>tan falling>fall
    hissing>hiss fizzed>fizz failing>fail filing>file happy>happi sky>sky relational>relat conditional>condit
    rational>ration valenci>valenc hesitanci>hesit digitizer>digit conformabli>conform radicalli>radic
    differentli>differ vileli>vile analogousli>analog vietnamization>vietnam predication>predic operator>oper
    feudalism>feudal decisiveness>decis hopefulness>hope callousness>callous formaliti>formal sensitiviti>sensit
    sensibiliti>sensibl triplicate>triplic formative>form formalize>formal electriciti>electr electrical>electr
    hopeful>hope goodness>good revival>reviv allowance>allow inference>infer airliner>airlin gyroscopic>gyroscop
    adjustable>adjust defensible>defens irritant>irrit replacement>replac adjustment>adjust dependent>depend
    adoption>adopt homologou>homolog communism>commun activate>activ angulariti>angular homologous>homolog
    effective>effect bowdlerize>bowdler probate>probat rate>rate cease>ceas controll>control roll>roll
    generalizations>gener oscillators>oscil possibly>possibl apology>apolog agreement>agreement opinion>opinion
    as>as is>is ies>i toy>toi syzygy>syzygi yyy>yyi boxing>box cafés>café 1990s>1990 don't>don't ing>ing eed>eed
    """.split())


def analysed(spark, analyzer, *texts):
    df = spark.createDataFrame(list(enumerate(texts)), "place int, text string")
    return [
        row["result"]
        for row in collect_dicts(
            df.orderBy("place").select(analyzer("text").alias("result"))
        )
    ]


def reference_english_tokens(raw_text):
    words = regex.findall(
        r"[\p{L}\p{N}_]+(?:(?<=\p{L})['’](?=\p{L})[\p{L}\p{N}_]+)*", raw_text or ""
    )
    normalized_words = [regex.sub(r"['’][sS]$", "", word).lower() for word in words]
    return [word for word in normalized_words if word not in english.STOP_WORDS]


def protected_stem(word):
    return word if word == "example" else stem(word)


def test_porter_stems():
    assert {word: stem(word) for word in EXPECTED_STEMS} == EXPECTED_STEMS


def test_tokens_split_on_non_word_characters(spark):
    actual = analysed(
        spark, text.tokens, "Foo-Bar don't \u00e9 e\u0301 x_1 ½ 𠀀🙂Z", "", None
    )
    assert actual == [
        ["foo", "bar", "don", "t", "\u00e9", "e", "x_1", "½", "𠀀", "z"],
        [],
        [],
    ]


def test_model_term_length_is_measured_in_code_points(spark):
    assert analysed(spark, text.model_terms, "a 𠀀 𠀀𠀁 Ab") == [["𠀀𠀁", "ab"]]


def test_extracts_capitalized_word_sequences(spark):
    actual = analysed(
        spark,
        text.capital_runs,
        "Ada Love Works, A Cat  Dog xAb Cd 𠀀Ab Cd. Éa Öb",
        "Ab " * 50_000,
    )
    assert actual == [["Ada Love Works", "Éa Öb"], [("Ab " * 50_000).strip()]]


def test_english_analyzer_chain(spark):
    actual = analysed(
        spark,
        english.english_stems,
        "The CAT’S Example's examples isn't 80's it's o'o's's",
        "the",
        None,
    )
    assert actual == [["cat", "example", "exampl", "isn't", "80", "s", "o'o'"], [], []]


def test_english_analysis_of_all_comments(spark, data_dir):
    expected = {
        row["id"]: [*map(protected_stem, reference_english_tokens(row["body"]))]
        for row in brute_force.comments(data_dir)
    }
    assert collect_sorted_tuples(terms.english_analysis(spark, data_dir)) == sorted(
        expected.items()
    )


def test_trending_stems(spark, data_dir):
    texts = [
        (row["created_utc"], row["body"]) for row in brute_force.comments(data_dir)
    ]
    texts += [
        (row["created_utc"], row["title"])
        for row in brute_force.items(data_dir, "posts")
    ]
    doc_freqs_by_day = defaultdict(Counter)
    surface_form_counts = defaultdict(Counter)
    for created_utc, raw_text in texts:
        day, words = to_utc_datetime(created_utc).date(), reference_english_tokens(
            raw_text
        )
        doc_freqs_by_day[day].update(set(map(protected_stem, words)))
        for word in words:
            surface_form_counts[day, protected_stem(word)][word] += 1
    expected = [
        (day, rank, term, count, brute_force.best(surface_form_counts[day, term])[0][0])
        for day, doc_freqs in doc_freqs_by_day.items()
        for rank, (term, count) in enumerate(brute_force.best(doc_freqs), 1)
    ]
    assert collect_sorted_tuples(
        terms.trending_english_stems(spark, data_dir)
    ) == sorted(expected)


def test_english_search_ranks_by_bm25_over_stems(spark, data_dir):
    def count_stems(raw_text):
        return Counter(map(protected_stem, reference_english_tokens(raw_text)))

    term_freqs_by_doc = {
        row["id"]: term_freqs
        for row in brute_force.comments(data_dir)
        if (term_freqs := count_stems(row["body"]))
    }
    avg_doc_length = sum(
        term_freqs.total() for term_freqs in term_freqs_by_doc.values()
    ) / len(term_freqs_by_doc)
    doc_freqs = Counter(
        term for term_freqs in term_freqs_by_doc.values() for term in term_freqs
    )

    def compute_bm25(term_freqs, term):
        idf = math.log(
            1
            + (len(term_freqs_by_doc) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return (
            idf
            * 2.2
            * term_freqs[term]
            / (
                term_freqs[term]
                + 1.2 * (0.25 + 0.75 * term_freqs.total() / avg_doc_length)
            )
        )

    expected = []
    for saved_search in brute_force.read_table_rows(data_dir, "saved_searches"):
        query_terms = count_stems(saved_search["query_text"])
        scores = {
            doc_id: score
            for doc_id, term_freqs in term_freqs_by_doc.items()
            if (score := sum(compute_bm25(term_freqs, term) for term in query_terms))
        }
        for rank, doc_id in enumerate(
            sorted(scores, key=lambda doc_id: (-round(scores[doc_id], 6), doc_id))[:10],
            1,
        ):
            expected.append(
                {
                    "search_id": saved_search["search_id"],
                    "rank": rank,
                    "id": doc_id,
                    "score": scores[doc_id],
                }
            )
    assert_same_rows(search.english_search(spark, data_dir), expected)


UNICODE_CASES = {
    "Don't stop, it’s 'fine'.": "don't stop it’s fine",
    "3.14 1,000.5 v2.0 a.b 1.a a.1 x:y 12:30 a..b": "3.14 1,000.5 v2.0 a.b 1 a a 1 x:y 12 30 a b",
    "https://forum.example/a_b?c=1-2": "https forum.example a_b c 1 2",
    "café soft\u00adhyphen zero\u200bwidth": "café soft\u00adhyphen zero width",
    "雲石𠀀のソルネミーabc 한국어": "雲 石 𠀀 の ソルネミー abc 한국어",
    "__a__ ___ ソ_a ภาษาไทย": "__a__ ソ_a ภาษาไทย",
    "go🚀🚀 ❤\ufe0f 👍🏽 👩\u200d💻 🇮🇹🇫🇷 1\ufe0f\u20e3": "go 🚀 🚀 ❤\ufe0f 👍🏽 👩\u200d💻 🇮🇹 🇫🇷 1\ufe0f\u20e3",
    "½ x² ?!": "x",
    "_" * 50_000 + " " + "a" * 50_000: "a" * 50_000,
}


def test_unicode_words(spark):
    assert analysed(spark, unicode_words, *UNICODE_CASES) == [
        words.split(" ") for words in UNICODE_CASES.values()
    ]


def reference_uax29_tokens(raw_text):
    """Tokenize by the UAX #29 rules using the Unicode Word_Break property. Does not support emoji sequences or Thai."""
    marks = r"[\p{WB=Extend}\p{WB=Format}\p{WB=ZWJ}]*"
    letter = r"[\p{WB=ALetter}\p{WB=HebrewLetter}]"
    digit = r"\p{WB=Numeric}"
    connector = r"\p{WB=ExtendNumLet}"
    mid_letter = r"[\p{WB=MidLetter}\p{WB=MidNumLet}']"
    mid_digit = r"[\p{WB=MidNum}\p{WB=MidNumLet}']"
    alphanumeric = f"(?:{letter}|{digit}|{connector})"
    kana = rf"(?:\p{{WB=Katakana}}|{connector})"
    no_break_rules = [
        f"(?<={alphanumeric}{marks}){alphanumeric}",
        f"(?<={kana}{marks}){kana}",
        f"(?<={letter}{marks}){mid_letter}{marks}{letter}",
        f"(?<={digit}{marks}){mid_digit}{marks}{digit}",
    ]
    segments = regex.findall(
        f"(?s).{marks}(?:(?:{'|'.join(no_break_rules)}){marks})*",
        (raw_text or "").lower(),
    )
    return [
        segment
        for segment in segments
        if regex.search(r"[\p{L}\p{Nd}\p{Extended_Pictographic}]", segment)
    ]


def test_unicode_word_analysis_of_all_texts(spark, data_dir):
    expected = [
        ("comments", row["id"], reference_uax29_tokens(row["body"]))
        for row in brute_force.comments(data_dir)
    ]
    expected += [
        ("posts", row["id"], reference_uax29_tokens(row["title"]))
        for row in brute_force.items(data_dir, "posts")
    ]
    assert collect_sorted_tuples(
        terms.unicode_word_analysis(spark, data_dir)
    ) == sorted(expected)
