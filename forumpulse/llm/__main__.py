"""Run one corpus operator over a data folder and write its result: ``python -m forumpulse.llm``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from forumpulse.llm import plans
from forumpulse.llm.corpus import read_corpus
from forumpulse.llm.packing import pack, sequences
from forumpulse.llm.substring_dedup import remove_repeated_substrings
from forumpulse.llm.token_store import write_token_store
from forumpulse.llm.tokens import BroadcastTokenizer
from forumpulse.session import build_session

_TABLES = {
    "extract": plans.page_texts,
    "quality": plans.quality_scores,
    "score": plans.language_model_scores,
    "fingerprint": plans.document_fingerprints,
    "dedup-lines": plans.repeated_line_runs,
    "dedup-near": plans.near_duplicates,
    "decontaminate": plans.benchmark_leaks,
}


def _write(
    spark: SparkSession, command: str, data: str, output: str, tokenizer: str | None
) -> None:
    match command:
        case "tokenize":
            write_token_store(
                read_corpus(spark, data), output, BroadcastTokenizer(spark, tokenizer)
            )
        case "pack":
            sequences(
                pack(read_corpus(spark, data), BroadcastTokenizer(spark, tokenizer))
            ).write.parquet(output)
        case "dedup-substrings":
            remove_repeated_substrings(read_corpus(spark, data)).write.parquet(output)
        case _:
            _TABLES[command](spark, data).write.parquet(output)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="python -m forumpulse.llm",
        description="Prepare a corpus for a language model.",
    )
    parser.add_argument(
        "command", choices=[*_TABLES, "dedup-substrings", "tokenize", "pack"]
    )
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="holds one <table>.parquet per table",
    )
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="a new folder for the result"
    )
    parser.add_argument(
        "--tokenizer",
        metavar="FILE",
        help="for tokenize and pack (default: one in TOKENIZER_DIR)",
    )
    args = parser.parse_args(argv)
    _write(build_session(f"forumpulse {args.command}"), **vars(args))


if __name__ == "__main__":
    main()
