"""Run one job from the command line.

    python -m menulytics JOB ROOT [--output PATH [--format parquet|csv|json]] [--show N]

ROOT holds the tables as <table>.parquet. With --output the result is
written by the executors (nothing is collected); otherwise the first rows
are shown. ``python -m menulytics --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from menulytics import jobs


# Functions of the jobs module that take (spark, root) but are building
# blocks rather than analyses.
_HELPERS = {"topic_stream"}


def available_jobs() -> dict[str, object]:
    """Public functions of ``menulytics.jobs`` taking (spark, root)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or name in _HELPERS or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m menulytics", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            doc = inspect.getdoc(fn) or ""
            print(f"{name}: {doc.splitlines()[0] if doc else ''}")
        return
    if args.job not in registry or not args.root:
        parser.error(f"unknown job {args.job!r} or missing ROOT; see --list")
    spark = SparkSession.builder.appName(f"menulytics-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.root)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
