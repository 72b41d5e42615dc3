"""Run one job over a folder of source tables and write its result.

    python -m indicata --list
    python -m indicata JOB TABLES_DIR OUTPUT [--format parquet|csv] [--master local[8]]

Jobs are the functions of ``(spark, tables_dir)`` in ``indicata.plans``. Jobs
that keep scratch data need ``spark.checkpoint.dir``; pass it with
``--conf spark.checkpoint.dir=<shared folder>``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from indicata.plans import countries, health, indicators, questions, sentiment

MODULES = (countries, health, indicators, questions, sentiment)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            takes_tables = [p.name for p in params[:2]] == ["spark", "tables_dir"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if takes_tables and rest_optional and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m indicata", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:34s} {doc}")
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("JOB, TABLES_DIR and OUTPUT are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    from pyspark.sql import SparkSession

    from indicata.session import build_session

    conf = dict(item.split("=", 1) for item in args.conf)
    already_running = SparkSession.getActiveSession() is not None
    spark = build_session(args.master, app_name=f"indicata {args.job}", conf=conf)
    result = registry[args.job](spark, args.tables_dir)
    if args.format == "csv":
        from indicata.sources.csv import write_csv

        write_csv(result, args.output)
    else:
        from indicata.sources.outputs import replace_output

        replace_output(spark, args.output, result.write.parquet)
    if not already_running:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
