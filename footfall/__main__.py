"""Run one job: ``python -m footfall <job> <source_dir> [--output PATH] [--show N]``.

Without ``--output`` the first rows are printed; with it the result is written
as Parquet, replacing earlier contents. ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import os
import sys

from footfall.jobs import JOBS
from footfall.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="footfall", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder of <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None,
                        help="Spark master; by default spark-submit's, or local[*] when run with plain python")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.source_dir:
        parser.error("give a job name from --list and a source folder")
    master = args.master or (None if "PYSPARK_GATEWAY_PORT" in os.environ else "local[*]")
    spark = build_session(master, args.shuffle_partitions)
    result = JOBS[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
