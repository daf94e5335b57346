"""Run one warehouse job from the command line.

    python -m strata refresh_warehouse /data/extracts --as-of 2025-01-01T00:00:00
    python -m strata report_sales_trends /data/extracts --show 20
    python -m strata fact_sales_enriched /data/extracts --output /data/out/wide

Jobs are the functions of :mod:`strata.plans.jobs`.  The session comes from
``spark-submit`` settings (or local defaults when run directly).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from strata.plans import jobs


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m strata", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("source_dir", help="folder holding <table>.parquet raw tables")
    parser.add_argument("--as-of", help="load timestamp, ISO format")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing")
    args = parser.parse_args(argv)

    spark = (SparkSession.builder.appName(f"strata-{args.job}")
             .config("spark.sql.adaptive.enabled", "true")
             .config("spark.sql.adaptive.skewJoin.enabled", "true")
             .getOrCreate())
    result = registry[args.job](spark, args.source_dir, args.as_of)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
