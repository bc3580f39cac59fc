"""Named entity recognition with a pluggable statistical model that runs on the executors."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.text import WORD_CHARACTER, WORD_START, find_all
from forumpulse.operators.joins import Lookup
from forumpulse.scratch import materialize

# Maps a batch of texts to the entity names found in each text.
Recogniser = Callable[[Sequence[str]], Iterable[Sequence[str]]]

_CAPITALISED_WORD_PATTERN = rf"\p{{Lu}}{WORD_CHARACTER}*+"


class ModelEntityExtractor:
    """Extracts entities with the recogniser returned by ``load_recogniser``, which is called once per task."""

    def __init__(self, load_recogniser: Callable[[], Recogniser]):
        self._load = load_recogniser

    def with_entities(self, documents: DataFrame, key: str, text: str) -> DataFrame:
        """Add an ``entities`` column with the names found in each document, in order and including duplicates."""
        load_recogniser = self._load

        @F.arrow_udf("array<string>")
        def extract_entities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            recogniser = load_recogniser()
            for texts in batches:
                batch_entities = recogniser(texts.fill_null("").to_pylist())
                yield pa.array(
                    [list(names) for names in batch_entities], pa.list_(pa.string())
                )

        return documents.withColumn("entities", extract_entities(text))


def build_spacy_extractor(model_name: str) -> ModelEntityExtractor:
    """Build an extractor backed by a spaCy pipeline. spaCy and the model must be installed on the executors."""

    def load_recogniser() -> Recogniser:
        try:
            import spacy
        except ImportError as error:
            raise ImportError(
                "recognising entities with spaCy needs the 'spacy' package"
            ) from error
        nlp = spacy.load(model_name)
        return lambda texts: (
            [entity.text for entity in doc.ents] for doc in nlp.pipe(texts)
        )

    return ModelEntityExtractor(load_recogniser)


class CapitalisedNameExtractor:
    """Extracts sequences of capitalised words, separated by single spaces or hyphens, using a lookup table.

    Every word in a sequence must appear, lower-cased, in the table's ``word`` column. The table can be any
    size because matching is a join that runs entirely in the JVM.
    """

    def __init__(self, words: DataFrame):
        self._words = Lookup(words, ["word"])

    def with_entities(self, documents: DataFrame, key: str, text: str) -> DataFrame:
        """Add an ``entities`` column with the names found in each document, in order and including duplicates."""
        phrases = find_all(
            text,
            f"{WORD_START}{_CAPITALISED_WORD_PATTERN}(?:[ -]{_CAPITALISED_WORD_PATTERN})*+",
        )
        # Each token is a word plus its leading separator, which is a newline at the start of a phrase.
        tokens = find_all(
            F.concat_ws("\n", F.lit(""), phrases), rf"[\n -]{WORD_CHARACTER}++"
        )
        candidates = documents.select(key, F.posexplode(tokens).alias("place", "piece"))
        matched = self._words.join(
            candidates.withColumn("word", F.expr("lower(substring(piece, 2))")),
            "left_semi",
        )

        concat_sql = r"""array_join(transform(pieces, (this, at) ->
            if(get(pieces, at - 1).place = this.place - 1, this.piece, concat('\n', substring(this.piece, 2)))), '')"""
        sorted_tokens = matched.groupBy(key).agg(
            F.expr("sort_array(collect_list(struct(place, piece))) AS pieces")
        )
        names = find_all(F.expr(concat_sql), r"[^\n]+")
        return documents.join(sorted_tokens, key, "left").select(
            *documents.columns, names.alias("entities")
        )


def fit_capitalisation_extractor(
    documents: DataFrame, text: str
) -> CapitalisedNameExtractor:
    """Fit an unsupervised extractor on the documents, for use when no pretrained model is available.

    Based on Mikheev, "A knowledge-free method for capitalized word disambiguation" (1999): a word is part of
    a name if it is usually capitalised mid-sentence, where its position does not require a capital.
    """
    mid_sentence_words = F.regexp_extract_all(
        text, F.lit(rf"(?<=[\p{{L}},;][ -]){WORD_CHARACTER}{{2,}}"), 0
    )
    word_stats = (
        documents.select(F.explode(mid_sentence_words).alias("written"))
        .groupBy(F.lower("written").alias("word"))
        .agg(
            F.avg(F.col("written").rlike(r"^\p{Lu}.*\p{Ll}").cast("int")).alias(
                "capitalised"
            )
        )
    )
    return CapitalisedNameExtractor(
        materialize(word_stats.where("capitalised > 0.5").select("word"))
    )


# Pickle this module by value so the library does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
