"""Command-line entry point for the jobs.

    spark-submit tillpulse/cli.py report  --input /data/retail --output /lake/report
    spark-submit tillpulse/cli.py refine  --input /data/retail --output /lake/refined
    spark-submit tillpulse/cli.py land    --source /hub/readings --landing /lake/landed \\
                                          --quarantine /lake/quarantine --checkpoint /ckpt/landing
    spark-submit tillpulse/cli.py query   member_rfm --input /data/retail --output /lake/member_rfm
"""

from __future__ import annotations

import argparse
import importlib
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

QUERY_MODULES = ["tillpulse.plans.sales", "tillpulse.plans.members", "tillpulse.plans.catalog",
                 "tillpulse.plans.telemetry", "tillpulse.plans.warehouse", "tillpulse.plans.refrigeration",
                 "tillpulse.plans.recommendations"]


def find_query(name: str):
    for m in QUERY_MODULES:
        fn = getattr(importlib.import_module(m), name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> None:
    from pyspark.sql import SparkSession

    from tillpulse.plans import sales, warehouse
    from tillpulse.sources.storage import write_new
    from tillpulse.streaming import landing

    ap = argparse.ArgumentParser(prog="tillpulse")
    sub = ap.add_subparsers(dest="cmd", required=True)
    for cmd in ("report", "refine"):
        p = sub.add_parser(cmd)
        p.add_argument("--input", required=True)
        p.add_argument("--output", required=True)
    p = sub.add_parser("land")
    for a in ("--source", "--landing", "--quarantine", "--checkpoint"):
        p.add_argument(a, required=True)
    p = sub.add_parser("query")
    p.add_argument("name")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    args = ap.parse_args(argv)

    spark = SparkSession.builder.appName(f"tillpulse-{args.cmd}").getOrCreate()
    if args.cmd == "report":
        sales.run_revenue_report(spark, args.input, args.output)
    elif args.cmd == "refine":
        warehouse.refine(spark, args.input, args.output)
    elif args.cmd == "land":
        landing.land_telemetry(spark, args.source, args.landing, args.quarantine, args.checkpoint)
    else:
        write_new(find_query(args.name)(spark, args.input), args.output)


if __name__ == "__main__":
    main()
