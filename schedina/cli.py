"""Command line: run one job over a folder of input tables.

    python -m schedina list
    python -m schedina run accumulator_campaign /data/betting --show 20
    python -m schedina run exact_combo_campaign /data/betting --parquet /data/out/exact_combo

    python -m schedina promotion exact_combo /data/betting /data/reports --set event_ids=123,456 --set min_leg_odds=1.8

A job is any public function of the job modules taking ``(spark, folder)``. ``promotion`` runs one
promotion with its own settings (the fields of its class in ``plans/settings.py``)
and writes its reports.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from schedina.plans import (
    analytics_jobs, audit_jobs, campaign_jobs, delivery_jobs, event_jobs, forecast_jobs, quality_jobs, result_jobs, rule_jobs, settings_jobs, sharing_jobs,
)
from schedina.plans.campaigns import RUNNERS
from schedina.plans.exports import export_campaign
from schedina.plans.settings import settings_from_text
from schedina.sources.tables import BettingTables
from schedina.streaming import jobs as streaming_jobs

JOB_MODULES = [
    campaign_jobs, rule_jobs, quality_jobs, analytics_jobs, audit_jobs, event_jobs, result_jobs, settings_jobs,
    delivery_jobs, forecast_jobs, sharing_jobs, streaming_jobs,
]


def jobs() -> dict:
    out = {}
    for m in JOB_MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != m.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "folder"] and "DataFrame" in str(sig.return_annotation):
                out[name] = fn
    return out


def session(app: str) -> SparkSession:
    """A session with adaptive execution on; the cluster's own settings take precedence."""
    return (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="schedina")
    sub = ap.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding tickets.parquet, ticket_legs.parquet, ...")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--parquet", help="write the result as Parquet into this new folder")
    promo = sub.add_parser("promotion", help="run a promotion with own settings and write its reports")
    promo.add_argument("kind", choices=sorted(RUNNERS))
    promo.add_argument("folder", help="folder holding tickets.parquet and ticket_legs.parquet")
    promo.add_argument("out", help="folder for the reports")
    promo.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a setting; commas separate list entries")
    args = ap.parse_args(argv)
    if args.cmd == "promotion":
        settings = settings_from_text(args.kind, dict(entry.split("=", 1) for entry in args.set))
        spark = session(f"schedina-{args.kind}")
        run_summary = export_campaign(spark, args.kind, RUNNERS[args.kind](BettingTables.load(spark, args.folder), settings), args.out)
        print(f"{run_summary.n_tickets} tickets, {run_summary.n_customers} customers, {run_summary.n_outlets} outlets, {run_summary.n_leg_rows} legs")
        return 0
    registry = jobs()
    if args.cmd == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see 'list'", file=sys.stderr)
        return 2
    spark = session(f"schedina-{args.job}")
    df = registry[args.job](spark, args.folder)
    if args.parquet:
        df.write.parquet(args.parquet)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.parquet and not args.show:
        df.write.format("noop").mode("overwrite").save()
    return 0
