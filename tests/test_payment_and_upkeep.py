"""Payment runs, repairs and archiving: what they write, and what a second run does.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest

from stmtrecon.operators.liabilities import month_end_liabilities
from stmtrecon.plans import archive, final, followup, payment, repair, strict
from stmtrecon.sources.schemas import LEDGER, LINES, ORDERS
from stmtrecon.sources.workspace import Workspace, new_run_dir
from tests.builders import AS_OF, FUTURE, decision, line, money, order, supplier, write_tables
from tests.compare import plan_text

OLD = dt.datetime(2016, 5, 1)
BEFORE = "2017-01-01 00:00:00"


def workspace(spark, tmp_path, **tables) -> Workspace:
    return Workspace(write_tables(spark, str(tmp_path / "tables"), **tables), new_run_dir(spark, "upkeep"))


def values(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_every_claim_in_a_conflict_is_held(spark, tmp_path):
    ws = workspace(
        spark, tmp_path, suppliers=[supplier(1)],
        orders=[order(10, "AAA111"), order(11, "BBB222"), order(12, "CCC333"), order(13, "DDD444", checkout=FUTURE)],
        lines=[line(1, "AAA111"), line(2, "BBB222"), line(3, "BBB222"), line(4, "CCC333"), line(5, "DDD444")],
        ledger=[decision(1, 4, status_id=1)],  # its stay has ended since
    )
    version = payment.run_payment(ws, AS_OF)
    totals = payment.payment_totals(ws, version)
    assert values(totals, "supplier_id", "currency", "payments", "amount", "held", "held_amount") == [
        (1, "USD", 2, money(200), 2, money(200))
    ]
    assert values(spark.read.parquet(f"{version}/{payment.PAID}"), "hotel_statement_id") == [(1,), (4,)]
    assert values(spark.read.parquet(f"{version}/{payment.HELD}"), "hotel_statement_id") == [(2,), (3,)]
    held = values(spark.read.parquet(f"{version}/{payment.CONFLICTS}"), "entity", "entity_id")
    assert held == [("order", 11), ("order", 11)]
    again = payment.run_payment(ws, AS_OF)
    assert payment.payment_totals(ws, again).count() == 0
    assert ws.current().ledger().groupBy("id").count().filter("count > 1").count() == 0


def test_an_earlier_accepted_line_holds_its_second_claim(spark, tmp_path):
    ledger = [decision(1, 1, order_id=99, status_id=5), decision(2, 1, status_id=1)]
    ws = workspace(spark, tmp_path, suppliers=[supplier(1)], orders=[order(10, "AAA111")], lines=[line(1, "AAA111")], ledger=ledger)
    totals = payment.payment_totals(ws, payment.run_payment(ws, AS_OF))
    assert values(totals, "payments", "amount", "held") == [(0, money(0), 1)]


def broken_tables(spark, tmp_path) -> Workspace:
    return workspace(
        spark, tmp_path, suppliers=[supplier(1)],
        orders=[order(10, "aaa111"), order(11, "AAA111"), order(12, "BBB222"), order(13, "CCC333", supplier_id=7), order(14, None)],
        lines=[line(1, "AAA111"), line(1, "AAA111"), line(2, "aaa111"), line(3, "BBB222"), line(4, None), line(5, None), line(6, "EEE555", supplier_id=7)],
        ledger=[decision(1, 90, status_id=44), decision(8, None, order_id=12, status_id=5)],
    )


def test_repair_sets_aside_what_it_cannot_mend(spark, tmp_path):
    ws = broken_tables(spark, tmp_path)
    before = final.run_reconcile_all(ws, AS_OF)  # blocked, so that all lines wait
    assert before.null_line_ids == 1
    rows = repair.run_repair(ws, AS_OF)
    assert values(rows, "id", "hotel_statement_id", "payment_order_id", "status_id") == [
        (10, 3, None, 4), (11, 4, None, 4), (12, 5, None, 4), (9, 1, 10, 5)
    ]
    reasons = {name: values(spark.read.parquet(ws.latest(aside)), "id", "reason") for name, aside in repair.SET_ASIDE.items()}
    assert reasons == {
        LINES: [(2, "REPEATED_CODE"), (6, "UNKNOWN_HOTEL")],
        ORDERS: [(11, "REPEATED_CODE"), (12, "NAMED_WITHOUT_LINE"), (13, "UNKNOWN_HOTEL")],
        LEDGER: [(8, "NO_LINE_ID")],
    }
    assert values(ws.current().ledger(), "id", "status_id")[-1] == (9, 5)
    assert final.run_reconcile_all(ws, AS_OF).appended.count() == 0
    assert ws.base.ledger().count() == 2


def test_repair_names_the_rule_that_stays_broken(spark, tmp_path):
    ws = workspace(spark, tmp_path, suppliers=[supplier(1), supplier(1)], lines=[line(1, "AAA111")])
    with pytest.raises(repair.StillBroken, match="check_pk_suppliers"):
        repair.run_repair(ws, AS_OF)


def test_strict_counts_equal_the_single_checks_in_one_scan(spark, tmp_path):
    tables = broken_tables(spark, tmp_path).base
    counts = strict.check_counts(tables)
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan_text(counts, "simple"))
    single = {name: check(tables).count() for name, check in strict.STRICT_CHECKS.items()}
    assert {r["check_name"]: r["violations"] for r in counts.collect()} == single
    assert single["check_unique_locator_lines"] == 0 and single["check_pk_lines"] == 1
    assert sum("record_locator" in columns for columns in scans) == 2  # lines and orders
    assert sum("hotel_statement_id" in columns for columns in scans) == 1
    assert len(scans) == 7  # with the hotels, once more for each table that names them, and the status names


def archive_tables(spark, tmp_path) -> Workspace:
    def decided(id, line_id, order_id, created=OLD, **more):
        return decision(id, line_id, order_id=order_id, **more) | {"created": created}

    return workspace(
        spark, tmp_path, suppliers=[supplier(1)],
        orders=[order(10 + k, f"AAA11{k}") for k in range(6)],
        lines=[line(k, f"AAA11{k}") for k in range(6)] + [line(1, "AAA111")],
        ledger=[
            decided(1, 1, 11, status_id=5),
            decided(2, 2, None, status_id=1),
            decided(3, 3, 13, created=None, status_id=5),
            decided(4, 4, 14, created=dt.datetime(2017, 3, 1), status_id=5),
            decided(5, 4, 14, status_id=3),
        ],
    )


def test_archive_moves_each_settled_row_once(spark, tmp_path):
    ws = archive_tables(spark, tmp_path)
    assert values(archive.run_archive(ws, BEFORE), "entity", "id", "settled") == [("line", 1, OLD), ("order", 11, OLD)]
    moved = spark.read.parquet(ws.latest(archive.ARCHIVED[LINES]))
    assert values(moved, "id", "record_locator", "settled_month") == [(1, "AAA111", "2016-05")] * 2
    assert values(ws.current().lines(), "id") == [(0,), (2,), (3,), (4,), (5,)]
    assert values(ws.current().orders(), "id") == [(10,), (12,), (13,), (14,), (15,)]
    assert archive.run_archive(ws, BEFORE).count() == 0


def test_runs_decide_the_same_after_archiving(spark, tmp_path):
    kept, moved = archive_tables(spark, tmp_path / "a"), archive_tables(spark, tmp_path / "b")
    archive.run_archive(moved, BEFORE)
    columns = ("id", "hotel_statement_id", "payment_order_id", "status_id")
    for run in (lambda ws: final.run_reconcile_all(ws, AS_OF).appended, lambda ws: followup.run_retry(ws, AS_OF)):
        rows = values(run(kept), *columns)
        assert rows and rows == values(run(moved), *columns)


def test_orders_are_owed_until_settled(spark, tmp_path):
    def stay(id, month, **more):
        return order(id, f"AAA{id}", checkout=dt.datetime(2017, month, 10), **more)

    def paid(id, order_id, month):
        created = month and dt.datetime(2017, month, 20)
        return decision(id, id, order_id=order_id, status_id=5) | {"created": created}

    ws = workspace(
        spark, tmp_path,
        orders=[stay(1, 1), stay(2, 1, cost=None), stay(3, 4, supplier_id=2), stay(4, 1), stay(5, 2), stay(6, 2)],
        ledger=[paid(1, 1, 3), paid(2, 4, None), paid(3, 5, 2), paid(4, 6, 1)],
    )
    got = month_end_liabilities(ws.base.orders(), ws.base.ledger())
    assert values(got, "month", "supplier_id", "orders", "owed") == [
        (dt.date(2017, 1, 1), 1, 2, money(100)),
        (dt.date(2017, 2, 1), 1, 2, money(100)),
        (dt.date(2017, 3, 1), 1, 1, None),
        (dt.date(2017, 4, 1), 1, 1, None),
        (dt.date(2017, 4, 1), 2, 1, money(100)),
    ]
