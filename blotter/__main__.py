"""Run one job from the command line.

    spark-submit --py-files blotter.zip blotter/__main__.py top_months_per_year \\
        hdfs:///incidents --output hdfs:///reports/top_months

(``blotter.zip`` holding the ``blotter`` package), or locally
``python -m blotter JOB TABLES_FOLDER``.
Tables published as CSV are first imported, once:
``python -m blotter import_csv_tables CSV_FOLDER --output TABLES_FOLDER``.
Without ``--output`` the first rows are printed; with it the full result is
written as Parquet (replacing earlier output there, except by an import).
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from pyspark.sql import SparkSession

from blotter import jobs
from blotter.sources.tables import import_csv_tables

IMPORT = import_csv_tables.__name__


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="blotter", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted([*registry, IMPORT]), help="job to run")
    parser.add_argument("tables", help="folder holding the incident tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"blotter {args.job}").getOrCreate()
    if args.job == IMPORT:
        if not args.output:
            parser.error("an import needs --output")
        import_csv_tables(spark, args.tables, args.output)
        return 0
    result = registry[args.job](spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
