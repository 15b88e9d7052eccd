"""Run one job over a data folder and write or show its result.

    python -m shelfwatch list
    python -m shelfwatch inventory_changes /data/catalog --out /reports/inventory --format csv
    python -m shelfwatch daily_sales /data/catalog --show 20

Most jobs replace what lies at ``--out``.  Jobs that feed a stored table
(``build_history``, ``catalog_snapshot``, ``failed_links``,
``malformed_records``) replace only the runs or files they have rows for.
These and ``current_catalog`` write nothing when they find no rows.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    from shelfwatch.plans.catalog import JOBS
    from shelfwatch.sources import sinks

    parser = argparse.ArgumentParser(prog="shelfwatch")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    if args.job == "list":
        for name, fn in sorted(JOBS.items()):
            doc = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error("give a job name from 'list' and a data folder")

    spark = SparkSession.builder.appName(f"shelfwatch-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        writers = {
            "build_history": sinks.write_history,
            "catalog_snapshot": sinks.write_history,
            "current_catalog": sinks.write_latest,
            "failed_links": sinks.write_failures,
            "malformed_records": sinks.write_quarantine,
        }
        written = True
        if args.job in writers and args.format == "parquet":
            written = writers[args.job](result, args.out)
        elif args.job in writers and result.isEmpty():
            written = False
        elif args.format == "csv":
            sinks.write_report_csv(result, args.out)
        else:
            result.write.mode("overwrite").parquet(args.out)
        if not written:
            print(f"{args.job} found no rows; {args.out} is left as it is")
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
