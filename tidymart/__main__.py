"""Command line: ``spark-submit -m tidymart <command> <source_dir> [options]``.

Commands:

* ``check``            report whether each source is present and non-empty
* ``load [TABLE ...]``  clean, check and publish all six tables, or only those named
  (``dim_users``, ``dim_card_details``, ``dim_store_details``, ``dim_products``,
  ``orders_table``, ``dim_date_times``); ``--resume`` continues a stopped load,
  ``--from-snapshot`` cleans the stored raw snapshots instead of the sources and
  ``--require-keys`` refuses to publish tables whose primary keys repeat
* ``snapshot``         store every source unchanged as ``<table>_raw``
* ``reports``          compute the ten business reports and publish each as a table
* ``run NAME``         run any job of ``tidymart.jobs`` and print its rows
"""

from __future__ import annotations

import argparse
import sys

from tidymart import jobs
from tidymart.plans import load
from tidymart.schemas import TARGET_NAMES
from tidymart.session import build_session
from tidymart.sources.tables import Sources


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidymart", description=__doc__.split("\n")[0])
    parser.add_argument("command", choices=["check", "load", "snapshot", "reports", "run"])
    parser.add_argument("source_dir")
    parser.add_argument("names", nargs="*", help="tables to load, or the job to run")
    parser.add_argument("--resume", action="store_true")
    parser.add_argument("--from-snapshot", action="store_true")
    parser.add_argument("--require-keys", action="store_true",
                        help="stop before publishing when a primary key is NULL or repeated")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "check":
        result = jobs.check_sources(spark, args.source_dir)
    elif args.command == "load":
        unknown = set(args.names) - set(TARGET_NAMES)
        if unknown:
            parser.error(f"unknown tables: {sorted(unknown)}")
        wh = jobs.warehouse(spark, args.source_dir)
        reader = load.snapshot_reader(wh) if args.from_snapshot else Sources(
            spark, args.source_dir).raw
        result = load.load_tables(spark, reader, wh, args.names or TARGET_NAMES,
                                  resume=args.resume, require_keys=args.require_keys)
    elif args.command == "snapshot":
        result = jobs.snapshot_raw_sources(spark, args.source_dir)
    elif args.command == "reports":
        result = jobs.publish_reports(spark, args.source_dir)
    else:
        if len(args.names) != 1 or not callable(getattr(jobs, args.names[0], None)):
            parser.error("run takes the name of one job in tidymart.jobs")
        result = getattr(jobs, args.names[0])(spark, args.source_dir)
    result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
