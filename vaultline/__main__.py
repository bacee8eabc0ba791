"""Command line: load a warehouse from a landing folder, or run reports.

    python -m vaultline refresh --extracts DIR --landing DIR --warehouse DIR [--load-dt TS] [--load-src S3]
    python -m vaultline stage --landing DIR --warehouse DIR [--load-dt TS] [--load-src S3]
    python -m vaultline stored-reports --warehouse DIR [--out DIR]
    python -m vaultline report NAME --data DIR [--out DIR]

``refresh`` scans the landing folder in place, appends its batch to staging beside the
extracts and loads every hub, link and satellite with one load time for the whole run;
starting it again with the same load time resumes a run that stopped. ``stage`` loads the
staging and reject tables only. ``stored-reports`` runs the business reports on a warehouse as
it stands, ``report`` runs one report over a folder of Parquet tables; both print every row,
separated by tabs, or write them to ``--out``.
"""

from __future__ import annotations

import argparse
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vaultline.plans import activity_reports, audit_reports, conversion_reports, refresh, stored_reports
from vaultline.session import configure
from vaultline.sinks.warehouse import Warehouse

REPORTS = {
    "group_conversion": conversion_reports.group_conversion,
    "group_active_writers": conversion_reports.group_active_writers,
    "group_added_users": conversion_reports.group_added_users,
    "conversion_from_staging": conversion_reports.conversion_from_staging,
    "group_conversion_profile": conversion_reports.group_conversion_profile,
    "top_senders_per_group": activity_reports.top_senders_per_group,
    "user_engagement_summary": activity_reports.user_engagement_summary,
    "audit_primary_keys": audit_reports.audit_primary_keys,
    "audit_foreign_keys": audit_reports.audit_foreign_keys,
    "audit_column_rules": audit_reports.audit_column_rules,
}


def deliver(df: DataFrame, out: str | None) -> None:
    """Write the rows to a new folder, or print them all, one partition at a time."""
    if out:
        df.write.mode("errorifexists").parquet(out)
        return
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vaultline")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="load a landing delivery into staging and the vault")
    r.add_argument("--extracts", required=True, help="folder with the staging extracts as Parquet")
    st = sub.add_parser("stage", help="load a landing delivery into staging only")
    for p in (r, st):
        p.add_argument("--landing", required=True, help="landing folder with <date>/<feed>/<entity>.csv files")
        p.add_argument("--warehouse", required=True, help="warehouse folder (shared by all executors)")
        p.add_argument("--load-dt", default=None, help="load time YYYY-MM-DD HH:MM:SS (default: now)")
        p.add_argument("--load-src", default="s3")
    v = sub.add_parser("stored-reports", help="run the business reports on a stored warehouse")
    v.add_argument("--warehouse", required=True, help="warehouse folder (shared by all executors)")
    q = sub.add_parser("report", help="run one report")
    q.add_argument("name", choices=sorted(REPORTS))
    q.add_argument("--data", required=True, help="folder with the Parquet tables")
    for p in (v, q):
        p.add_argument("--out", default=None, help="a new folder to write the report to as Parquet, instead of printing it")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"vaultline-{args.command}")).getOrCreate()
    if args.command == "stored-reports":
        deliver(stored_reports.business_reports(Warehouse(spark, args.warehouse)), args.out)
    elif args.command == "report":
        deliver(REPORTS[args.name](spark, args.data), args.out)
    else:
        load_dt = datetime.fromisoformat(args.load_dt) if args.load_dt else datetime.now()
        if args.command == "refresh":
            counts = refresh.run_refresh(spark, args.extracts, args.landing, args.warehouse, load_dt, args.load_src)
        else:
            counts = refresh.load_staging(spark, args.landing, args.warehouse, load_dt, args.load_src)
        deliver(counts, None)


if __name__ == "__main__":
    main()
