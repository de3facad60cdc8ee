"""Run one job from the command line: ``python -m strongroom <module>.<job> <landing_folder>``."""

from __future__ import annotations

import argparse
import importlib

from strongroom.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(description="Run a strongroom job over a folder of landing tables.")
    parser.add_argument("job", help="module and function under strongroom.plans, e.g. reports.daily_branch_activity_job")
    parser.add_argument("landing", help="folder holding the landing Parquet tables")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--partitions", type=int, default=8, help="shuffle partitions")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args()
    module_name, _, function = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"strongroom.plans.{module_name}"), function)
    spark = build_session(args.master, args.partitions)
    job(spark, args.landing).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
