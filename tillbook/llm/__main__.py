"""Apply one corpus operator to the tables in a folder and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tillbook import catalog
from tillbook.llm import queries
from tillbook.session import build_session
from tillbook.storage.folders import Folder
from tillbook.storage.publish import publish

JOBS = (
    queries.license_scan,
    queries.nearest_neighbours,
    queries.simhash_groups,
    queries.curriculum_mix,
    queries.quality_scores,
    queries.token_round_trip,
    queries.language_predictions,
    queries.hilbert_shards,
    queries.archive_round_trip,
    queries.host_rule_verdicts,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job.

    The result is written to ``<output>/<job>``, and shards or archives to ``<output>/<job>_files``.
    """
    parser = argparse.ArgumentParser(prog="tillbook.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", metavar="JOB", required=True)
    for job in JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=catalog.summary(job))
        job_parser.add_argument(
            "--input", required=True, help="folder with the <table>.parquet tables"
        )
        job_parser.add_argument(
            "--output", required=True, help="folder to store results in"
        )
        job_parser.add_argument(
            "--master", help="Spark master, if not given to spark-submit"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    output = Folder(spark, args.output)
    output_args = (
        [(output / f"{args.name}_files").path]
        if catalog.writes_tables(args.job)
        else []
    )
    publish(args.job(spark, args.input, *output_args), output / args.name)


if __name__ == "__main__":
    main()
