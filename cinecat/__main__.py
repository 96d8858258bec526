"""Run one job from the command line.

    python -m cinecat JOB TABLES_DIR [--output PATH] [--format parquet|json] [--show N]
                      [--param name=value ...] [--master local[*]]

With spark-submit, ship the package with --py-files and pass the same arguments to this
module's main. Parameters are passed to the job as keyword arguments; integers are
converted, everything else stays a string.
"""

from __future__ import annotations

import argparse
import sys

from cinecat.plans import crawl_jobs, movie_jobs, page_jobs, snapshot_jobs, stream_jobs

MODULES = (movie_jobs, page_jobs, snapshot_jobs, stream_jobs, crawl_jobs)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown job: {name}")


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cinecat", description="Run one catalog job.")
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--master", default=None, help="Spark master for a local run")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from cinecat.session import build_session

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    params = dict(p.split("=", 1) for p in args.param)
    result = find_job(args.job)(spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
