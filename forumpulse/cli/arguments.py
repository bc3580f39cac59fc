"""Argument parsing for the CLI subcommands."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Sequence
from datetime import UTC, datetime

import forumpulse
from forumpulse.cli import commands
from forumpulse.functions.times import DISPLAY_ZONE
from forumpulse.operators.subscriptions import ALL_SUBREDDITS
from forumpulse.plans import catalog
from forumpulse.schemas import COMMENTS, KINDS, POSTS
from forumpulse.session import build_session
from forumpulse.sinks.search_service import MAX_DOCUMENTS_PER_REQUEST
from forumpulse.sources.folders import EARLIEST, FORMAT_OPTIONS, LATEST
from forumpulse.streaming.indexing import BATCH_INTERVAL_SECONDS, ConsumerOptions
from forumpulse.streaming.ingest import IngestOptions


def _names(text: str) -> list[str]:
    return [name for name in text.split(",") if name.strip()]


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not key or not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return key, value


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _result_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("result")
    group.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the result to this new folder instead of showing it",
    )
    group.add_argument("--output-format", choices=FORMAT_OPTIONS, default="parquet")
    group.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows to show (default: %(default)s)",
    )


def _report_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name",
        choices=catalog(),
        metavar="NAME",
        help="one of the names that 'list' prints",
    )
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="holds one <table>.parquet per table",
    )


def _stream_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("streaming")
    group.add_argument(
        "--target",
        required=True,
        metavar="FOLDER",
        help="for the job's tables and checkpoints",
    )
    group.add_argument(
        "--once", action="store_true", help="process what has arrived, then stop"
    )
    group.add_argument("--input-format", choices=FORMAT_OPTIONS, default="parquet")
    group.add_argument(
        "--batch-limit",
        type=int,
        metavar="N",
        help="most files, or Kafka records, per batch",
    )


def _feed_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("feeds")
    for kind in KINDS:
        group.add_argument(
            f"--{kind}-feed",
            metavar="FOLDER",
            help=f"where the deliveries of {kind} land",
        )


def _ingest_options(parser: ArgumentParser) -> None:
    defaults = IngestOptions()
    group = parser.add_argument_group("ingest")
    for kind in KINDS:
        help_text = (
            f"comma-separated; an empty list turns {kind} off (default: %(default)s)"
        )
        group.add_argument(
            f"--{kind}-from",
            type=_names,
            default=ALL_SUBREDDITS,
            metavar="SUBREDDITS",
            help=help_text,
        )
        group.add_argument(
            f"--{kind}-topic", default=defaults.topic_of(kind), metavar="NAME"
        )
    group.add_argument(
        "--partitions",
        type=int,
        default=defaults.partitions,
        help="per topic (default: %(default)s)",
    )
    help_text = "newest items per kind to take of what the feeds hold at a run's start (default: %(default)s)"
    group.add_argument(
        "--page-limit", type=int, default=defaults.page_limit, help=help_text
    )
    group.add_argument(
        "--whole-backlog",
        action="store_true",
        help="take all that the feeds hold at the start instead",
    )
    group.add_argument(
        "--offsets",
        metavar="PARQUET",
        help="offsets kept elsewhere, to seed a new target with",
    )


def _restart_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("restart")
    group.add_argument(
        "--run",
        type=int,
        default=1,
        help="the same number resumes; a higher one starts from offsets",
    )
    group.add_argument(
        "--downtime",
        nargs=2,
        type=_instant,
        metavar=("SINCE", "UNTIL"),
        help="to backfill one page of",
    )
    parser.add_argument(
        "--kafka-servers",
        metavar="HOSTS",
        help="also send the records to these brokers",
    )


def _topic_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("topic")
    group.add_argument(
        "--source",
        required=True,
        help="the topic's folder, or its name on the Kafka servers",
    )
    group.add_argument("--kafka-servers", metavar="HOSTS")
    group.add_argument(
        "--start",
        choices=(EARLIEST, LATEST),
        help="default: earliest for a folder, latest for Kafka",
    )


def _indexer_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("indexing")
    defaults = f"{BATCH_INTERVAL_SECONDS[COMMENTS]} for comments, {BATCH_INTERVAL_SECONDS[POSTS]} for posts"
    group.add_argument(
        "--interval",
        type=float,
        metavar="SECONDS",
        help=f"between batches (default: {defaults})",
    )
    group.add_argument(
        "--zone",
        default=DISPLAY_ZONE,
        help="of the local wall clock (default: %(default)s)",
    )
    group.add_argument(
        "--strict",
        action="store_true",
        help="fail on an invalid record instead of quarantining it",
    )
    group.add_argument(
        "--show", action="store_true", help="print the first documents of each batch"
    )
    group.add_argument(
        "--mirror",
        metavar="FORMAT",
        help="also append each batch through this Spark data source",
    )
    group.add_argument(
        "--mirror-option", type=_pair, action="append", default=[], metavar="NAME=VALUE"
    )
    group.add_argument(
        "--external",
        metavar="FOLDER",
        help="also deliver bulk requests to this search service's inbox",
    )
    group.add_argument(
        "--request-size",
        type=int,
        default=MAX_DOCUMENTS_PER_REQUEST,
        help="most documents (default: %(default)s)",
    )
    help_text = "batches between merges of small files (default: %(default)s)"
    group.add_argument(
        "--merge-every",
        type=int,
        default=ConsumerOptions.merge_every,
        metavar="N",
        help=help_text,
    )


def _chain_options(parser: ArgumentParser) -> None:
    for add_options in (
        _feed_options,
        _stream_options,
        _ingest_options,
        _indexer_options,
    ):
        add_options(parser)
    parser.add_argument(
        "--posts-interval",
        type=float,
        metavar="SECONDS",
        help="if it is to differ from --interval",
    )


def _model_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("classifier")
    group.add_argument(
        "--model",
        metavar="FOLDER",
        help="the saved model; trained from the inputs below if absent",
    )
    group.add_argument(
        "--texts", metavar="PATH", help="training texts, in a column 'text'"
    )
    group.add_argument(
        "--scores", metavar="PATH", help="training scores, in a column 'score'"
    )
    group.add_argument(
        "--training-format",
        choices=("csv", "parquet"),
        default="csv",
        help="CSV records pair by position, Parquet rows by row_no (default: %(default)s)",
    )


def _penalty_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "-c",
        type=float,
        default=1.0,
        help="inverse strength of the penalty (default: %(default)s)",
    )


def _entity_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("entities").add_mutually_exclusive_group()
    group.add_argument("--gazetteer", metavar="PARQUET", help="a table of known names")
    group.add_argument(
        "--spacy-model",
        metavar="NAME",
        help="a spaCy pipeline that is installed on the executors",
    )


def _index_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("indexes")
    for kind in KINDS:
        group.add_argument(
            f"--{kind}-index", metavar="FOLDER", help=f"the target of index-{kind}"
        )


def _question_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("search")
    group.add_argument(
        "--query", metavar="WORDS", help="a document must hold at least one of them"
    )
    group.add_argument("--subreddit", metavar="NAME", help="spelled exactly")
    group.add_argument(
        "--since",
        type=_instant,
        metavar="TIME",
        help="ISO 8601; without an offset it is UTC",
    )
    group.add_argument("--until", type=_instant, metavar="TIME", help="not included")


def _relevance_options(parser: ArgumentParser) -> None:
    parser.add_argument("kind", choices=KINDS)
    parser.add_argument("--analyzer", choices=commands.ANALYZERS, default="plain")


def _query_options(parser: ArgumentParser) -> None:
    parser.add_argument("kind", choices=KINDS)
    parser.add_argument(
        "query",
        help='such as: kitt* and not author:bot and created_utc>="2024-10-21 06:00:00"',
    )


def _dashboard_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", nargs="?", choices=commands.DASHBOARDS, default=COMMENTS
    )


def _tail_options(parser: ArgumentParser) -> None:
    parser.add_argument("topics", type=_pair, nargs="+", metavar="NAME=FOLDER")
    parser.add_argument("--start", choices=(EARLIEST, LATEST), default=LATEST)


def _panel_options(parser: ArgumentParser) -> None:
    parser.add_argument("name", choices=commands.PANELS)


_COMMANDS = {
    commands.report: (_report_options, _result_options),
    commands.train: (_model_options, _penalty_options),
    commands.ingest: (
        _feed_options,
        _stream_options,
        _ingest_options,
        _restart_options,
    ),
    commands.index_comments: (
        _topic_options,
        _stream_options,
        _indexer_options,
        _model_options,
        _entity_options,
    ),
    commands.index_posts: (_topic_options, _stream_options, _indexer_options),
    commands.chain: (_chain_options, _model_options, _entity_options, _result_options),
    commands.trends: (_index_options, _result_options),
    commands.search: (
        _relevance_options,
        _index_options,
        _question_options,
        _result_options,
    ),
    commands.find: (_query_options, _index_options, _result_options),
    commands.merge: (_index_options,),
    commands.dashboard: (
        _dashboard_options,
        _index_options,
        _question_options,
        _result_options,
    ),
    commands.panel: (
        _panel_options,
        _feed_options,
        _stream_options,
        _model_options,
        _result_options,
    ),
    commands.term_totals: (_topic_options, _stream_options, _result_options),
    commands.tail: (_tail_options, _stream_options, _result_options),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="forumpulse", description=forumpulse.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser(
        "list", help="Name and describe the ready-made reports."
    ).set_defaults(command=None)
    for command, option_groups in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    if options.command is None:
        for name, plan in catalog().items():
            print(f"{name:32} {plan.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(forumpulse.__name__).setLevel(logging.INFO)
    try:
        options.command(
            build_session(f"forumpulse {options.command.__name__}"), options
        )
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")
    except KeyboardInterrupt:
        parser.exit(130, f"{parser.prog}: stopped\n")
