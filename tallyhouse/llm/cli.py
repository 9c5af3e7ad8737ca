"""Run a corpus job on a folder of Parquet tables and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tallyhouse.llm import jobs
from tallyhouse.session import build_session

JOBS = (
    jobs.warc_round_trip,
    jobs.html_main_text,
    jobs.language_id,
    jobs.toxicity_scores,
    jobs.line_dedup,
    jobs.substring_dedup,
    jobs.simhash_groups,
    jobs.benchmark_overlap,
    jobs.bpe_round_trip,
    jobs.nearest_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tallyhouse.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        help_text = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=help_text, description=help_text
        )
        subparser.add_argument("folder", help="the folder of tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.folder).write.parquet(args.output)
