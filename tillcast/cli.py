"""Run one job over a folder of tables and write its result.

    spark-submit --py-files tillcast.zip tillcast/cli.py JOB DATA_DIR OUTPUT [--format parquet]
    python -m tillcast.cli JOB DATA_DIR OUTPUT
    python -m tillcast.cli --list

JOB is the name of a job function in ``tillcast.plans`` (for example
``training_set``, ``cohort_counts_all_months`` or ``propensity_report``).
The result is written to OUTPUT in the chosen format; jobs that also leave
tables, models or metrics behind write them below ``spark.checkpoint.dir``.
With ``--store FOLDER``, jobs with lasting tables keep and continue them there.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillcast.plans import (
    campaign_jobs,
    cohort_jobs,
    export_jobs,
    line_jobs,
    model_jobs,
    refresh_jobs,
    review_jobs,
    sales_jobs,
    snapshot_jobs,
    snapshot_table,
    version_jobs,
)

MODULES = (
    line_jobs, cohort_jobs, snapshot_jobs, snapshot_table, export_jobs, refresh_jobs, version_jobs, sales_jobs, model_jobs,
    campaign_jobs, review_jobs,
)


def jobs() -> dict:
    """Every public job function taking ``(spark, data_dir)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            takes_folder = [p.name for p in params[:2]] == ["spark", "data_dir"]
            if takes_folder and all(p.default is not inspect.Parameter.empty for p in params[2:]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillcast", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--store", help="folder of the job's lasting tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:28s} {doc}")
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("JOB, DATA_DIR and OUTPUT are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    job = registry[args.job]
    lasting = {"store_dir": args.store} if args.store else {}
    if lasting and "store_dir" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} has no lasting tables")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tillcast-{args.job}").getOrCreate()
    job(spark, args.data_dir, **lasting).write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
