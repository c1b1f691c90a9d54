"""Command line: run the report or any job with spark-submit or python -m.

    python -m marquee report --data DIR --out PATH [--r 50 --m 5 --u 25]
    python -m marquee report --rating-files DIR --titles FILE --out PATH
    python -m marquee run JOB --data DIR --out PATH
    python -m marquee list

``--data`` names a folder of the Parquet tables (movie_ratings, movie_titles,
rating_lines, delivery_files, title_lines).  ``report`` writes the contrarian
report as headerless CSV; from raw inputs it also writes the consolidated
ratings, the catalogue and both reject lists next to it.  ``run`` writes a
job's result as Parquet.  The Spark session comes from the environment, as
configured by spark-submit.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from pyspark.sql import SparkSession

from marquee import jobs
from marquee.plans import contrarian, delivery
from marquee.sources import raw_files, tables, writers


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marquee", description="Movie-rating analytics on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    report = sub.add_parser("report", help="write the contrarian report as CSV")
    source = report.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder of the Parquet tables")
    source.add_argument("--rating-files", help="folder of raw per-movie rating files")
    report.add_argument("--titles", help="raw title catalogue file (with --rating-files)")
    report.add_argument("--encoding", help="character set of the raw files when not UTF-8, e.g. ISO-8859-1")
    report.add_argument("--out", required=True, help="output folder; must not exist yet")
    report.add_argument("--r", type=int, default=contrarian.DEFAULT_R, help="minimum ratings per movie")
    report.add_argument("--m", type=int, default=contrarian.DEFAULT_M, help="number of top movies")
    report.add_argument("--u", type=int, default=contrarian.DEFAULT_U, help="number of contrarian users")
    run = sub.add_parser("run", help="write one job's result as Parquet")
    run.add_argument("job", choices=job_names())
    run.add_argument("--data", required=True, help="folder of the Parquet tables")
    run.add_argument("--out", required=True, help="output folder (replaced)")
    sub.add_parser("list", help="list the jobs")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = spark or SparkSession.builder.appName("marquee").getOrCreate()
    if args.command == "run":
        getattr(jobs, args.job)(spark, args.data).write.mode("overwrite").parquet(args.out)
        return 0
    if args.rating_files:
        if not args.titles:
            raise SystemExit("--titles is required with --rating-files")
        lines = raw_files.read_rating_file_dir(spark, args.rating_files, encoding=args.encoding)
        files = raw_files.list_delivery_files(spark, args.rating_files)
        title_lines = raw_files.read_title_file(spark, args.titles, args.encoding)
        counts = delivery.run_report_job(lines, files, title_lines, args.out, args.r, args.m, args.u)
        print(json.dumps(counts))
        return 0
    report = contrarian.contrarian_report(
        tables.ratings(spark, args.data), tables.titles(spark, args.data), args.r, args.m, args.u
    )
    writers.write_report_csv(report, f"{args.out}/report", single_file=True)
    return 0


if __name__ == "__main__":
    sys.exit(main())
