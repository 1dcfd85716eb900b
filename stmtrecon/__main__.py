"""Command line: run the reconciliation jobs as batch applications.

    python -m stmtrecon reconcile --tables DIR --workspace DIR [--as-of TS]
    python -m stmtrecon reconcile --profile legacy --tables DIR --workspace DIR
    python -m stmtrecon reconcile --strict --tables DIR --workspace DIR
    python -m stmtrecon pay --tables DIR --workspace DIR [--as-of TS]
    python -m stmtrecon repair --tables DIR --workspace DIR [--as-of TS]
    python -m stmtrecon archive --before TS --tables DIR --workspace DIR
    python -m stmtrecon query NAME --tables DIR --out DIR
    python -m stmtrecon list

``reconcile`` runs against a persistent workspace: the first run decides the
pending lines and publishes them; later runs see that state and only decide
what arrived since.  ``query`` writes the result of any named job as Parquet.
The same module works under ``spark-submit``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import datetime

from stmtrecon import catalog
from stmtrecon.plans import archive, final, legacy, linking, migrate, payment, repair, strict
from stmtrecon.session import build_session
from stmtrecon.sources.tables import TableSet
from stmtrecon.sources.workspace import Workspace


def named_jobs() -> dict:
    """Every public function of :mod:`stmtrecon.catalog` taking (spark, tables_dir)."""
    jobs = {}
    for name, fn in vars(catalog).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != catalog.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stmtrecon", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    rec = sub.add_parser("reconcile", help="decide pending lines and publish the ledger rows")
    rec.add_argument("--tables", required=True, help="folder with <table>.parquet")
    rec.add_argument("--workspace", required=True, help="shared folder for published runs")
    rec.add_argument("--as-of", help="run clock, default now")
    rec.add_argument("--profile", choices=["final", "legacy"], default="final")
    rec.add_argument("--statement", help="decide only this statement (legacy profile)")
    rec.add_argument("--strict", action="store_true", help="refuse to write if a check fails")
    mig = sub.add_parser("migrate", help="move a workspace to the newer layout; later runs use it")
    mig.add_argument("--no-backfill", action="store_true", help="leave missing status codes empty, as the original did")
    link = sub.add_parser("link", help="stamp each order with the line that carries its booking code")
    link.add_argument("--strict", action="store_true", help="refuse to write if a code is on several lines")
    pay = sub.add_parser("pay", help="decide new and due lines and list the claims to pay and to hold back")
    rep = sub.add_parser("repair", help="mend key and code violations, then do the strict run")
    for decides in (pay, rep):
        decides.add_argument("--as-of", help="run clock, default now")
    arch = sub.add_parser("archive", help="move lines and orders settled long ago out of the working tables")
    arch.add_argument("--before", required=True, help="archive what was settled before this time")
    for writes in (mig, link, pay, rep, arch):
        writes.add_argument("--tables", required=True, help="folder with <table>.parquet")
        writes.add_argument("--workspace", required=True, help="shared folder for published runs")
    q = sub.add_parser("query", help="run one named job and write its result")
    q.add_argument("name")
    q.add_argument("--tables", required=True)
    q.add_argument("--out", required=True, help="Parquet folder to create")
    q.add_argument("--as-of", help="run clock for jobs that need one")
    sub.add_parser("list", help="list the named jobs")
    args = parser.parse_args(argv)

    if args.command == "reconcile" and args.statement is not None and args.profile != "legacy":
        parser.error("--statement needs --profile legacy")
    if args.command == "list":
        for name in sorted(named_jobs()):
            print(name)
        return 0

    spark = build_session()
    if args.command == "query":
        jobs = named_jobs()
        if args.name not in jobs:
            parser.error(f"unknown job {args.name}; see 'list'")
        previous = spark.conf.get("stmtrecon.as_of", None)
        if args.as_of:
            spark.conf.set("stmtrecon.as_of", args.as_of)
        try:
            jobs[args.name](spark, args.tables).write.mode("errorifexists").parquet(args.out)
        finally:
            if previous is None:
                spark.conf.unset("stmtrecon.as_of")
            else:
                spark.conf.set("stmtrecon.as_of", previous)
        return 0

    ws = Workspace(TableSet.from_dir(spark, args.tables), args.workspace.rstrip("/"))
    if args.command == "migrate":
        version, _ = migrate.run_migration(ws, backfill=not args.no_backfill)
        print(f"published {version}")
        return 0
    if args.command == "link":
        try:
            version, _ = linking.run_link_orders(ws, args.strict)
        except linking.AmbiguousLink as several:
            print(f"not written: {several}", file=sys.stderr)
            return 1
        print(f"published {version}")
        return 0
    if args.command == "archive":
        for row in archive.run_archive(ws, args.before).groupBy("entity").count().collect():
            print(f"{row['entity']}\t{row['count']}")
        return 0
    as_of = args.as_of or datetime.now().strftime("%Y-%m-%d %H:%M:%S")
    if args.command == "pay":
        print(f"published {payment.run_payment(ws, as_of)}")
        return 0
    if args.command == "repair":
        try:
            repair.run_repair(ws, as_of)
        except repair.StillBroken as broken:
            print(f"not written: {broken}", file=sys.stderr)
            return 1
        print(f"published {ws.versions()[-1]}")
        return 0
    if args.strict:
        result = strict.run_reconcile_strict(ws, as_of)
        for row in result.counts.collect():
            print(f"{row['check_name']}\t{row['violations']}")
        print("written" if result.written else "not written: checks found violations")
        return 0 if result.written else 1
    if args.profile == "legacy":
        try:
            run = legacy.run_reconcile_legacy(ws, as_of, args.statement, all_lines=args.statement is None)
        except legacy.LegacyRunBlocked as blocked:
            print(f"not written: {blocked}", file=sys.stderr)
            return 1
        print(f"published {run.version}")
        return 0
    run = final.run_reconcile_all(ws, as_of)
    print(f"published {run.version}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
