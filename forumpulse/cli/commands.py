"""CLI subcommands. Each takes a Spark session and the parsed options; its docstring is used as the help text."""

from __future__ import annotations

import logging
from argparse import Namespace
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.files import StoragePath
from forumpulse.functions.english import english_stems
from forumpulse.functions.text import tokens
from forumpulse.functions.unicode_words import unicode_words
from forumpulse.model.classifier import TextClassifier
from forumpulse.model.recognisers import build_spacy_extractor
from forumpulse.model.training import fit, load_or_fit_model
from forumpulse.operators import dashboards, query_language, subscriptions
from forumpulse.operators.gazetteer import Gazetteer
from forumpulse.operators.search import SEARCHED_FIELDS
from forumpulse.plans import catalog
from forumpulse.schemas import (
    COMMENTS,
    FEED_SCHEMAS,
    KINDS,
    POSTS,
    RECORD_SCHEMA,
    TABLE_SCHEMAS,
    Schema,
)
from forumpulse.sinks import mirrors
from forumpulse.sinks.search_service import BulkRequestDirectory
from forumpulse.sources.folders import EARLIEST, FORMAT_OPTIONS, LATEST, FolderSource
from forumpulse.sources.kafka import KafkaSource
from forumpulse.sources.tables import union_kinds, read_table_at
from forumpulse.sources.training_files import read_csv_examples, join_examples
from forumpulse.streaming.chain import TrendingChain, compute_daily_trends
from forumpulse.streaming.counts import (
    ActivitySpikes,
    HourlyCounts,
    PredictionHistogram,
)
from forumpulse.streaming.indexing import (
    CommentIndexer,
    ConsumerOptions,
    EntityExtractor,
    Indexer,
    PostIndexer,
)
from forumpulse.streaming.ingest import Downtime, FeedIngest, IngestOptions
from forumpulse.streaming.repeats import DeliveryDeduplicator
from forumpulse.streaming.responses import EarlyComments
from forumpulse.streaming.stages import Stage, drain, run_live
from forumpulse.streaming.tail import TopicTail
from forumpulse.streaming.terms import DailyHeavyHitters, TermTotals, TrendingTerms

log = logging.getLogger(__name__)

_COMMENT_PANELS = {
    "hourly-counts": HourlyCounts,
    "activity-spikes": ActivitySpikes,
    "trending-terms": TrendingTerms,
    "daily-terms": DailyHeavyHitters,
}
PANELS = (*_COMMENT_PANELS, "predictions", "early-comments", "fresh-deliveries")
ANALYZERS = {"plain": tokens, "unicode": unicode_words, "english": english_stems}
# Maps each dashboard name to its layout and the kind of index it queries.
DASHBOARDS = {
    COMMENTS: (dashboards.COMMENT_DASHBOARD, COMMENTS),
    "importance": (dashboards.IMPORTANCE_DASHBOARD, COMMENTS),
    POSTS: (dashboards.POST_DASHBOARD, POSTS),
}


def report(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in report on a folder of stored tables."""
    _write_or_show(catalog()[options.name](spark, options.data), options)


def train(spark: SparkSession, options: Namespace) -> None:
    """Train the importance classifier and save it to a new folder."""
    if StoragePath(spark, _require_option(options, "model")).exists():
        raise FileExistsError(
            f"{options.model} exists; save each model version to a new folder"
        )
    model = fit(_load_training_examples(spark, options), options.c).save(options.model)
    log.info(
        "Saved a model of %d examples and the classes %s to %s",
        model.examples,
        model.classes,
        options.model,
    )


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Publish new comments and posts from subscribed subreddits to one keyed topic per kind."""
    if options.kafka_servers and not options.batch_limit:
        raise ValueError(
            "--kafka-servers needs a --batch-limit, as one task sends a subreddit's share of a batch"
        )
    downtime = Downtime(*options.downtime) if options.downtime else None
    mirror_sinks = (
        [mirrors.kafka(options.kafka_servers)] if options.kafka_servers else []
    )
    feeds = _build_feed_sources(spark, options)
    job = FeedIngest(spark, options.target, _build_ingest_options(options))
    _seed_offsets(spark, job, options)
    _run_stages(
        job.stages(
            feeds,
            _build_subscriptions(spark, options),
            options.run,
            downtime,
            mirror_sinks,
        ),
        options,
    )


def index_comments(spark: SparkSession, options: Namespace) -> None:
    """Index a comments topic, enriching records with local time, predicted importance and entities."""
    consumer_options = _build_consumer_options(spark, options)
    records_df = _topic(spark, options)
    job = CommentIndexer(
        spark,
        options.target,
        _model(spark, options),
        _entity_finder(spark, options),
        consumer_options,
    )
    _run_stages(job.stages(records_df), options)


def index_posts(spark: SparkSession, options: Namespace) -> None:
    """Index a posts topic."""
    consumer_options = _build_consumer_options(spark, options)
    records_df = _topic(spark, options)
    _run_stages(
        PostIndexer(spark, options.target, consumer_options).stages(records_df), options
    )


def chain(spark: SparkSession, options: Namespace) -> None:
    """Run ingestion and both indexers, then report daily trending words and entities."""
    feeds = _build_feed_sources(spark, options)
    ingest_options = _build_ingest_options(options)
    consumer_options = _build_consumer_options(spark, options)
    posts_interval = (
        options.interval if options.posts_interval is None else options.posts_interval
    )
    options_by_kind = {
        COMMENTS: consumer_options,
        POSTS: replace(consumer_options, interval_seconds=posts_interval),
    }
    model = _model(spark, options)
    entity_extractor = _entity_finder(spark, options)
    job = TrendingChain(
        spark, options.target, model, entity_extractor, ingest_options, options_by_kind
    )
    _seed_offsets(spark, job.ingest, options)
    _run_stages(job.stages(feeds, _build_subscriptions(spark, options)), options)
    _write_or_show(job.read(), options)


def trends(spark: SparkSession, options: Namespace) -> None:
    """Query both indexes for daily trending words and entities."""
    trends_df = compute_daily_trends(
        _index(spark, options, COMMENTS).read(), _index(spark, options, POSTS).read()
    )
    _write_or_show(trends_df.orderBy(F.desc("day"), "field", "rank"), options)


def search(spark: SparkSession, options: Namespace) -> None:
    """Search an index for the documents most relevant to the query terms."""
    documents_df = _index(spark, options, options.kind).documents()
    fields = SEARCHED_FIELDS[options.kind]
    ranked_df = dashboards.rank_filtered_results(
        documents_df,
        fields,
        _build_search_df(spark, options),
        options.rows,
        ANALYZERS[options.analyzer],
    )
    result_df = (
        ranked_df.select("id", "rank", "score").join(documents_df, "id").orderBy("rank")
    )
    _write_or_show(
        result_df.select(
            *dict.fromkeys(
                ["rank", "score", "id", "created_local", "subreddit", *fields]
            )
        ),
        options,
    )


def find(spark: SparkSession, options: Namespace) -> None:
    """Find all indexed documents matching a query. Supports fields, phrases, prefixes, time ranges and and/or/not."""
    documents_df = (
        _index(spark, options, options.kind)
        .read()
        .withColumn("created_utc", F.unix_seconds("created_utc"))
    )
    matches_df = query_language.match_queries(
        documents_df, SEARCHED_FIELDS[options.kind], [options.query]
    )
    _write_or_show(
        matches_df.drop("query_no").withColumn(
            "created_utc", F.timestamp_seconds("created_utc")
        ),
        options,
    )


def dashboard(spark: SparkSession, options: Namespace) -> None:
    """Report a search's hit count, timeline and top values for the comments, importance or posts dashboard."""
    layout, kind = DASHBOARDS[options.name]
    panels_df = _index(spark, options, kind).panels(
        _build_search_df(spark, options), layout
    )
    _write_or_show(
        panels_df.drop("search_id").orderBy("panel", F.desc("hits"), "bucket"), options
    )


def merge(spark: SparkSession, options: Namespace) -> None:
    """Compact small index files and print the folders that are then safe to delete. Stop the indexers first."""
    kinds = [kind for kind in KINDS if getattr(options, f"{kind}_index")]
    if not kinds:
        raise ValueError("--comments-index or --posts-index is required")
    for kind in kinds:
        index = _index(spark, options, kind).index
        index.merge()
        for path in index.tidy():
            print(path)


def panel(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates one dashboard panel from the feeds."""

    def read_feed_stream(kind: str) -> DataFrame:
        return _feed(spark, options, kind).stream()

    match options.name:
        case "predictions":
            _require_option(options, "model")
            job = PredictionHistogram(spark, options.target, _model(spark, options))
            inputs = [read_feed_stream(COMMENTS)]
        case "early-comments":
            job = EarlyComments(spark, options.target)
            inputs = [read_feed_stream(POSTS), read_feed_stream(COMMENTS)]
        case "fresh-deliveries":
            job = DeliveryDeduplicator(spark, options.target)
            inputs = [union_kinds(read_feed_stream)]
        case name:
            job = _COMMENT_PANELS[name](spark, options.target)
            inputs = [read_feed_stream(COMMENTS)]
    _run_stages(job.stages(*inputs), options)
    _write_or_show(job.read(), options)


def term_totals(spark: SparkSession, options: Namespace) -> None:
    """Maintain running statistics for every term in a comments topic."""
    records_df = _topic(spark, options)
    job = TermTotals(spark, options.target)
    _run_stages(job.stages(records_df), options)
    _write_or_show(job.read(), options)


def tail(spark: SparkSession, options: Namespace) -> None:
    """Tail topics and log every record with its decoded key."""
    topics = {
        name: _build_landing_source(spark, options, path, RECORD_SCHEMA)
        for name, path in options.topics
    }
    job = TopicTail(spark, options.target)
    _run_stages(job.stages(topics, options.start), options)
    _write_or_show(job.read(), options)


def _require_option(options: Namespace, name: str) -> str:
    if value := getattr(options, name):
        return value
    raise ValueError(f"--{name.replace('_', '-')} is required")


def _run_stages(stages: Sequence[Stage], options: Namespace) -> None:
    (drain if options.once else run_live)(stages)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.options(**FORMAT_OPTIONS[options.output_format]).save(
            options.output, options.output_format
        )
    else:
        df.show(options.rows, truncate=60)


def _require_path(spark: SparkSession, path: str) -> str:
    if not StoragePath(spark, path).exists():
        raise FileNotFoundError(f"there is no folder {path}")
    return path


def _build_landing_source(
    spark: SparkSession, options: Namespace, path: str, schema: Schema
) -> FolderSource:
    return FolderSource(
        spark,
        _require_path(spark, path),
        schema,
        options.input_format,
        options.batch_limit,
    )


def _feed(spark: SparkSession, options: Namespace, kind: str) -> FolderSource:
    return _build_landing_source(
        spark, options, _require_option(options, f"{kind}_feed"), FEED_SCHEMAS[kind]
    )


def _build_feed_sources(
    spark: SparkSession, options: Namespace
) -> dict[str, FolderSource]:
    feeds = {
        kind: _feed(spark, options, kind)
        for kind in KINDS
        if getattr(options, f"{kind}_from")
    }
    if not feeds:
        raise ValueError("both source lists are empty, so there is nothing to ingest")
    return feeds


def _topic(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.kafka_servers:
        source = KafkaSource(
            options.kafka_servers,
            options.source,
            options.start or LATEST,
            options.batch_limit,
        )
        return source.stream(spark)
    return _build_landing_source(spark, options, options.source, RECORD_SCHEMA).attach(
        options.target, options.start or EARLIEST
    )


def _index(spark: SparkSession, options: Namespace, kind: str) -> Indexer:
    index_dir = _require_option(options, f"{kind}_index")
    # Opening a missing index creates it, so check first to keep queries read-only.
    _require_path(spark, f"{index_dir}/documents")
    return (
        CommentIndexer(spark, index_dir)
        if kind == COMMENTS
        else PostIndexer(spark, index_dir)
    )


def _build_search_df(spark: SparkSession, options: Namespace) -> DataFrame:
    """Convert the CLI search options to a single-row DataFrame with the ``saved_searches`` schema."""
    values = (0, options.query, options.subreddit, options.since, options.until)
    columns = zip(TABLE_SCHEMAS["saved_searches"].items(), values, strict=True)
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        [F.lit(value).cast(sql_type).alias(name) for (name, sql_type), value in columns]
    )


def _build_subscriptions(spark: SparkSession, options: Namespace) -> DataFrame:
    return subscriptions.from_lists(spark, options.comments_from, options.posts_from)


def _build_ingest_options(options: Namespace) -> IngestOptions:
    return IngestOptions(
        options.comments_topic,
        options.posts_topic,
        options.page_limit,
        options.partitions,
    )


def _seed_offsets(spark: SparkSession, job: FeedIngest, options: Namespace) -> None:
    if options.offsets:
        job.offsets.seed(read_table_at(spark, options.offsets, "stored_offsets"))


def _build_consumer_options(spark: SparkSession, options: Namespace) -> ConsumerOptions:
    mirror_sinks = [mirrors.console_mirror()] if options.show else []
    if options.mirror:
        mirror_sinks.append(
            mirrors.connector_mirror(options.mirror, dict(options.mirror_option))
        )
    service = (
        BulkRequestDirectory(spark, options.external, options.request_size)
        if options.external
        else None
    )
    sink_options = {
        "mirrors": mirror_sinks,
        "service": service,
        "merge_every": options.merge_every,
    }
    return ConsumerOptions(
        options.interval, options.zone, options.strict, **sink_options
    )


def _load_training_examples(spark: SparkSession, options: Namespace) -> DataFrame:
    texts_path = _require_option(options, "texts")
    scores_path = _require_option(options, "scores")
    if options.training_format == "csv":
        return read_csv_examples(spark, texts_path, scores_path)
    texts_df = read_table_at(spark, texts_path, "training_texts")
    return join_examples(texts_df, read_table_at(spark, scores_path, "training_scores"))


def _model(spark: SparkSession, options: Namespace) -> TextClassifier | None:
    """Load or train the model, or return None if scoring is disabled. The path defaults to ``<target>/model``."""
    if not (options.model or options.texts or options.scores):
        return None
    return load_or_fit_model(
        spark,
        options.model or f"{options.target}/model",
        lambda: _load_training_examples(spark, options),
    )


def _entity_finder(spark: SparkSession, options: Namespace) -> EntityExtractor | None:
    if options.gazetteer:
        return Gazetteer(read_table_at(spark, options.gazetteer, "gazetteer"))
    return build_spacy_extractor(options.spacy_model) if options.spacy_model else None
