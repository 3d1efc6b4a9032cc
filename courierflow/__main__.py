"""Command line: list the jobs, or run one over a tables folder and write its result as Parquet.

    python -m courierflow list
    python -m courierflow run JOB TABLES_DIR OUTPUT [--master local[8]] [--checkpoint-dir DIR] [--work-dir DIR]

On a cluster, submit with spark-submit and leave ``--master`` out; the session's settings apply.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="courierflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("output")
    run.add_argument("--master", default=None)
    run.add_argument("--checkpoint-dir", default=None, help="shared folder, used only when the session sets none")
    run.add_argument("--work-dir", default=None, help="shared folder for tables the job writes")
    args = parser.parse_args(argv)

    from courierflow.plans.catalog import JOBS

    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return 0
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see 'python -m courierflow list'")
    from courierflow.session import build_session, ensure_checkpoint_dir

    spark = build_session(args.master, shuffle_partitions=None)
    if args.checkpoint_dir:
        ensure_checkpoint_dir(spark, args.checkpoint_dir)
    if args.work_dir:
        spark.conf.set("courierflow.work.dir", args.work_dir)
    JOBS[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
