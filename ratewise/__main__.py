"""Run one job from the command line.

    python -m ratewise JOB INPUT_FOLDER [--param NAME=VALUE ...] [--out PATH] [--show N]

INPUT_FOLDER holds the Parquet inputs (rate_docs, rate_feed, alert_log,
currency_dim, calendar_days).  With ``--out`` the result is written as
Parquet; otherwise its row count is printed and ``--show`` rows displayed.
Set ``spark.checkpoint.dir`` to a shared folder when running on a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ratewise import jobs


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "sf_dir"]
            and name not in {"rate_docs", "rate_feed", "alert_log", "currency_dim", "calendar_days"}}


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m ratewise", description="Run a rate warehouse job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("input_folder")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to display when not writing")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="a job parameter, e.g. day=2026-05-29 for rates_on_day")
    args = parser.parse_args(argv)
    job = registry[args.job]
    params = dict(p.split("=", 1) for p in args.param)
    unknown = set(params) - set(list(inspect.signature(job).parameters)[2:])
    if unknown:
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
    spark = (SparkSession.builder.appName(f"ratewise-{args.job}")
             .config("spark.sql.session.timeZone", "UTC").getOrCreate())
    result = job(spark, args.input_folder, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        print(f"{result.count()} rows")
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
