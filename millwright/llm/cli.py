"""CLI entry point: `python -m millwright.llm <job> --corpus <folder> --output <folder>`, or via spark-submit."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from millwright.llm import queries
from millwright.session import build_session
from millwright.sources.files import Folder

JOBS = (
    queries.quality_verdicts,
    queries.deduplicated_lines,
    queries.near_duplicate_components,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.license_scan,
    queries.url_verdicts,
    queries.warc_index,
    queries.sentence_piece_digests,
    queries.token_file_index,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, writing its rows to `<output>/report` as Parquet and archives or token files to `<output>/files`."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    output = Folder(spark, args.output)
    if output.children(""):
        parser.error(f"{output.uri} is not empty")
    all_kwargs = {
        "output": f"{output.uri}/files",
        "tokenizer_dir": getattr(args, "tokenizer_dir", None),
    }
    job_kwargs = {
        name: value
        for name, value in all_kwargs.items()
        if name in inspect.signature(args.job).parameters
    }
    args.job(spark, args.corpus, **job_kwargs).write.parquet(f"{output.uri}/report")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "millwright.llm", description="Apply one corpus operator to a corpus folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--corpus",
            required=True,
            help="holds documents, pages and benchmark as <name>.parquet",
        )
        subparser.add_argument("--output", required=True, help="a new or empty folder")
        if "tokenizer_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--tokenizer-dir",
                help="holds the vocabularies; by default $TOKENIZER_DIR",
            )
    return parser
