"""Command line: run one job on a data folder.

    spark-submit quarry/cli.py top_cities_by_jobs /data/loans --show 10
    spark-submit quarry/cli.py product_hit_counts /data/shop --output /data/reports/product_hits
    spark-submit quarry/cli.py load_log_text /data/access.log
    spark-submit quarry/cli.py load_loans_csv /data/small.csv /data/large.csv

The job names are the functions of ``quarry.jobs.weblog_jobs`` and
``quarry.jobs.loan_jobs`` that take a session and a data folder or files.  The
result is shown, or written as Parquet with ``--output``; row counts of stored
tables are shown too.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable


def available_jobs() -> dict[str, Callable]:
    from quarry.jobs import loan_jobs, weblog_jobs

    jobs: dict[str, Callable] = {}
    for module in (weblog_jobs, loan_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:1] == ["spark"]:
                jobs[name] = fn
    jobs.pop("access_log", None)
    jobs.pop("small_loans", None)
    jobs.pop("large_loans", None)
    # Its secret must not stand on a command line, where other users can read it.
    jobs.pop("share_access_log", None)
    return jobs


def main(argv: list[str] | None = None) -> int:
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    jobs = available_jobs()
    parser = argparse.ArgumentParser(description="Run one quarry job on a folder of Parquet tables.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument(
        "inputs",
        nargs="+",
        help="folder holding access_log.parquet, small_loans.parquet, large_loans.parquet; or the files a load_ job takes",
    )
    parser.add_argument("--show", type=int, default=20, help="rows to show when no --output is given")
    parser.add_argument("--output", help="write the result as Parquet to this folder (overwritten)")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"quarry-{args.job}").getOrCreate()
    logging.basicConfig(format="%(message)s")
    logging.getLogger("quarry").setLevel(logging.INFO)
    result = jobs[args.job](spark, *args.inputs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
