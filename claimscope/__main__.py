"""Runs one job from the command line and prints where its stages were written.

    python -m claimscope JOB DATA_DIR [--show N]

JOB is a job name such as ``clean_claims_export`` or ``raw_referral_list``;
DATA_DIR holds the claim tables. Spark settings (master, spark.checkpoint.dir,
memory) come from the usual spark-submit options or spark-defaults.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from claimscope.plans import client_export, detection, labelled, quickstart, raw_claims, rule_mining

JOB_MODULES = (raw_claims, client_export, labelled, rule_mining, detection, quickstart)


def find_job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    return None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="claimscope", description="Run a claimscope job.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    if job is None:
        print(f"unknown job: {args.job}", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"claimscope-{args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
