"""Run one job over a data folder and store its result as Parquet.

    spark-submit --py-files tablewright.zip tablewright/__main__.py \\
        plans.weblog.course_daily_totals /data/activity /data/reports/course_daily_totals

    python -m tablewright plans.logins.login_streaks /data/activity /tmp/streaks --local 8

The job is named by its module path under ``tablewright`` and function name; it is called as
``job(spark, data_dir)`` and its DataFrame is written to the output folder, replacing it.
``--local N`` runs on a local session with N cores instead of the session spark-submit made.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from tablewright.session import RECOMMENDED_CONF, build_session
from tablewright.sinks.files import write_parquet


def resolve(name: str):
    module_name, _, function = name.rpartition(".")
    module = importlib.import_module(f"tablewright.{module_name}")
    return getattr(module, function)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tablewright", description="Run one job and store its result.")
    parser.add_argument("job", help="module path and function, e.g. plans.weblog.course_daily_totals")
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("out_dir", help="folder to write the result to (replaced)")
    parser.add_argument("--local", type=int, default=0, help="run on a local session with this many cores")
    args = parser.parse_args(argv)
    if args.local:
        spark = build_session(f"local[{args.local}]", shuffle_partitions=args.local)
    else:
        builder = SparkSession.builder.appName(f"tablewright {args.job}")
        for key, value in RECOMMENDED_CONF.items():
            builder = builder.config(key, value)
        spark = builder.getOrCreate()
    write_parquet(resolve(args.job)(spark, args.data_dir), args.out_dir)


if __name__ == "__main__":
    main()
