"""Run one report over a data folder and write it as Parquet.

    python -m reamwise revenue_by_territory /data/paperco /out/revenue_by_territory
    python -m reamwise --list

The report runs with its default parameters on the session Spark is
configured with (``spark-submit`` settings or ``local[*]``).
"""

from __future__ import annotations

import argparse
import sys

from reamwise import jobs
from reamwise.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reamwise", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?", help="report name (see --list)")
    parser.add_argument("data", nargs="?", help="folder holding one <table>.parquet per raw table")
    parser.add_argument("output", nargs="?", help="folder to write the report to")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    args = parser.parse_args(argv)
    if args.list or not args.report:
        print("\n".join(jobs.report_names()))
        return 0
    if args.report not in jobs.report_names() or not args.data or not args.output:
        parser.error("give a known report, a data folder and an output folder")
    spark = build_session()
    getattr(jobs, args.report)(spark, args.data).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
