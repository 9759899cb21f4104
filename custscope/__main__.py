"""Run one job from the command line and write its result as Parquet.

Usage::

    python -m custscope JOB INPUT_FOLDER OUTPUT_PATH [NAME=VALUE ...]

``INPUT_FOLDER`` holds the delivered tables as ``<table>.parquet``.  The
Spark session comes from the environment (``spark-submit`` options or
``spark-defaults.conf``); result tables that jobs publish go under the
session's warehouse folder.  Jobs with parameters take them by name, as in
``as_of=2025-06-30``, ``attribute=region`` or ``k=20``.  Steps of a refresh are
logged to standard error.
"""

from __future__ import annotations

import datetime as dt
import inspect
import logging
import sys

from pyspark.sql import SparkSession

from custscope.plans import jobs


def available_jobs() -> list[str]:
    """Names of the jobs that can be run."""
    return sorted(n[: -len("_job")] for n in dir(jobs) if n.endswith("_job") and not n.startswith("_"))


def _parsed(default: object, text: str) -> object:
    """An option's text in the type of the parameter's default."""
    if isinstance(default, dt.date):
        return dt.date.fromisoformat(text)
    return int(text) if isinstance(default, int) else text


def main(argv: list[str]) -> int:
    if len(argv) < 3 or argv[0] not in available_jobs() or not all("=" in option for option in argv[3:]):
        print(__doc__)
        print("jobs: " + ", ".join(available_jobs()))
        return 2
    name, folder, output = argv[:3]
    job = getattr(jobs, f"{name}_job")
    options = dict(option.split("=", 1) for option in argv[3:])
    known = inspect.signature(job).parameters
    if unknown := sorted(set(options) - set(list(known)[2:])):
        print(f"{name} has no parameter {', '.join(unknown)}")
        return 2
    values = {key: _parsed(known[key].default, value) for key, value in options.items()}
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"custscope-{name}").getOrCreate()
    job(spark, folder, **values).write.mode("errorifexists").parquet(output)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
