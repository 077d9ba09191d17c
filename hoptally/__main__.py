"""Command-line launcher for the batch jobs.

Run with ``spark-submit`` (or ``python -m hoptally`` where pyspark is
installed)::

    python -m hoptally word-count INPUT_DIR OUTPUT_DIR
    python -m hoptally reach-sets INPUT_DIR OUTPUT_PATH
    python -m hoptally top-reach INPUT_DIR OUTPUT_DIR [--k 10]
    python -m hoptally merge-sets SETS_PATH OUTPUT_PATH
    python -m hoptally rank-sets SETS_PATH OUTPUT_DIR [--k 10]

The session takes its master, shuffle partitions and ``spark.checkpoint.dir``
from the submit configuration; nothing here overrides them.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from hoptally.plans import jobs


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hoptally", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for name, help_text in [
        ("word-count", "token counts of a folder of text files, as word<TAB>count lines"),
        ("reach-sets", "every user's two-hop reach set from edge-list files, as Parquet"),
        ("top-reach", "the k users of largest two-hop reach from edge-list files, as text"),
        ("merge-sets", "merge stored partial follower sets into one set per user"),
        ("rank-sets", "the k users of largest merged stored set, as text"),
    ]:
        job = sub.add_parser(name, help=help_text)
        job.add_argument("source")
        job.add_argument("target")
        if name in ("top-reach", "rank-sets"):
            job.add_argument("--k", type=int, default=10)
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"hoptally-{args.job}").getOrCreate()
    try:
        if args.job == "word-count":
            jobs.word_count_job(spark, args.source, args.target)
        elif args.job == "reach-sets":
            jobs.two_hop_reach_job(spark, args.source, args.target)
        elif args.job == "top-reach":
            jobs.top_reach_job(spark, args.source, args.target, args.k)
        elif args.job == "merge-sets":
            jobs.merge_stored_sets_job(spark, args.source, args.target)
        else:
            jobs.rank_stored_sets_job(spark, args.source, args.target, args.k)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
