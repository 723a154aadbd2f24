"""Command-line interface for the text operators: ``python -m bookchit.llm JOB --input PATH --output PATH``."""

import argparse
import inspect
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from bookchit.llm import queries
from bookchit.llm.web_archives import list_archive_files, convert_arc_to_warc
from bookchit.session import build_session
from bookchit.workspace import scratch_scope


def arc_conversion(spark: SparkSession, archives: str, output: str) -> DataFrame:
    """Convert a directory or glob of ARC files to WARC, and return the catalog of their records."""
    return convert_arc_to_warc(list_archive_files(spark, archives), output)


_JOB_FUNCTIONS = (
    arc_conversion,
    queries.archived_pages,
    queries.token_shard_export,
    queries.token_count_update,
    queries.near_duplicate_components,
    queries.quality_verdicts,
    queries.deduplicated_lines,
    queries.bpe_round_trip,
    queries.language_model_scores,
    queries.pseudonymised_documents,
    queries.benchmark_contamination,
    queries.hard_negative_triplets,
    queries.whitened_embeddings,
    queries.simhash_groups,
)
JOBS = {job.__name__: job for job in _JOB_FUNCTIONS}
_OPTIONS = {
    "key": {
        "type": Path,
        "metavar": "FILE",
        "help": "holds the secret key for surrogates",
    },
    "rollup": {
        "metavar": "PATH",
        "help": "the folder that keeps the token totals from run to run",
    },
    "batch": {
        "type": int,
        "metavar": "NUMBER",
        "help": "under which the input is booked in the token totals",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result to ``result.parquet``, alongside any other output files."""
    parser = argparse.ArgumentParser(
        prog="python -m bookchit.llm",
        epilog="\n".join(f"{name}\n    {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument(
        "--input",
        required=True,
        metavar="PATH",
        help="the data folder, or the ARC files",
    )
    parser.add_argument("--output", required=True, metavar="PATH", help="a new folder")
    parser.add_argument(
        "--spark-master",
        metavar="URL",
        help="such as local[8]; leave it out under spark-submit",
    )
    for name, option in _OPTIONS.items():
        parser.add_argument(f"--{name}", **option)
    args = parser.parse_args(argv)
    options = _get_job_options(parser, args)
    spark = SparkSession.getActiveSession() or build_session(args.spark_master)
    with scratch_scope():
        JOBS[args.job](spark, args.input, **options).write.parquet(
            f"{args.output}/result.parquet"
        )


def _get_job_options(parser: argparse.ArgumentParser, args: argparse.Namespace) -> dict:
    job_params = inspect.signature(JOBS[args.job]).parameters
    options = {
        name: getattr(args, name)
        for name in _OPTIONS
        if getattr(args, name) is not None
    }
    if unsupported := options.keys() - job_params:
        parser.error(f"{args.job} takes no --{min(unsupported)}")
    if "key" in options:
        options["key"] = args.key.read_bytes()
    return options | ({"output": args.output} if "output" in job_params else {})


if __name__ == "__main__":
    main()
