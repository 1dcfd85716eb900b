"""Multi-row scenarios for both profiles: matching edge cases, reruns,
blocking rows, first claim wins, views and failed writes."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from stmtrecon.sources.schemas import LINES, SCHEMAS
from stmtrecon.operators import checks
from stmtrecon.operators import matching, views
from stmtrecon.plans import final, migrate
from stmtrecon.sources.workspace import Workspace, new_run_dir
from tests.builders import (
    AS_OF,
    FUTURE,
    decision,
    line,
    order,
    supplier,
    write_tables,
)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def final_status(tables, as_of=AS_OF):
    rows = final.decisions(tables, as_of).select("hotel_statement_id", "payment_order_id", "status_id").collect()
    return sorted((r[0], r[1], r[2]) for r in rows)


def test_second_run_appends_nothing(spark, folder):
    t = write_tables(
        spark,
        folder,
        suppliers=[supplier(1)],
        orders=[order(10, "ABC123", checkout=FUTURE), order(11, "DEF456")],
        lines=[line(1, "ABC123"), line(2, "DEF456")],
    )
    ws = Workspace(t, new_run_dir(spark, "test"))
    first = final.run_reconcile_all(ws, AS_OF)
    assert sorted(r["status_id"] for r in first.appended.collect()) == [1, 5]
    # Even once the stay has ended, the CHECKOUT_PENDING line is final.
    second = final.run_reconcile_all(ws, "2018-01-01 00:00:00")
    assert second.appended.count() == 0
    assert ws.current().ledger().count() == 2


def test_ids_continue_the_ledger(spark, folder):
    t = write_tables(
        spark,
        folder,
        suppliers=[supplier(1)],
        orders=[order(10, "AAA111"), order(11, "BBB222")],
        lines=[line(5, "BBB222"), line(3, "AAA111"), line(4, "NOPE00")],
        ledger=[decision(41, 99, status_id=4)],
    )
    rows = final.new_ledger_rows(t, AS_OF).orderBy("id").collect()
    assert [(r["id"], r["hotel_statement_id"]) for r in rows] == [(42, 3), (43, 4), (44, 5)]
    assert rows[0]["created"] == dt.datetime(2017, 9, 1) == rows[0]["modified"]


def test_two_open_orders_fan_out_in_final_and_block_legacy(spark, folder):
    t = write_tables(
        spark,
        folder,
        suppliers=[supplier(1)],
        orders=[order(10, "ABC123"), order(11, "ABC123")],
        lines=[line(1, "ABC123")],
    )
    assert final_status(t) == [(1, 10, 5), (1, 11, 5)]
    blockers = matching.legacy_blockers(t.lines(), t.orders(), t.suppliers()).collect()
    assert [(r[0], r[1], r[2]) for r in blockers] == [(1, "MANY_ORDERS", 2)]


def test_padding_and_empty_text_are_conformed(spark, folder):
    t = write_tables(
        spark,
        folder,
        suppliers=[supplier(1)],
        orders=[order(10, "ABC123", currency="USD   ")],
        lines=[line(1, "ABC123 ", currency=""), line(1, "ABC123 ", currency="")],
    )
    rows = t.lines().collect()
    assert len(rows) == 1 and rows[0]["record_locator"] == "ABC123" and rows[0]["currency"] is None
    assert final_status(t) == [(1, 10, 5)]


def test_failed_write_leaves_the_ledger_unchanged(spark, folder):
    # An adjustment beyond decimal(10,2) makes the ANSI cast fail mid-run.
    t = write_tables(
        spark,
        folder,
        suppliers=[supplier(1, perc=100, max_abs=99999999)],
        orders=[order(10, "ABC123", cost=-99999999.99), order(11, "DEF456")],
        lines=[line(1, "ABC123", amount=99999999.99), line(2, "DEF456")],
    )
    ws = Workspace(t, new_run_dir(spark, "test"))
    before = ws.current().ledger().count()
    with pytest.raises(Exception):
        final.run_reconcile_all(ws, AS_OF)
    assert ws.versions() == []
    assert ws.current().ledger().count() == before


def test_migration_without_backfill_hides_old_decisions(spark, folder):
    t = write_tables(
        spark,
        folder,
        suppliers=[supplier(1)],
        orders=[order(10, "ABC123", status="CONCILIATED")],
        lines=[line(1, "ABC123", status="CONCILIATED")],
        ledger=[decision(1, 1, order_id=10, status="CONCILIATED")],
    )
    hidden = migrate.migrated_ledger(t.ledger(), t.status(), backfill=False)
    assert hidden.collect()[0]["status_id"] is None
    kept = migrate.migrated_ledger(t.ledger(), t.status(), backfill=True)
    assert kept.collect()[0]["status_id"] == 5
    view = views.ledger_view(hidden, t.status())
    line_view = views.line_status_view(t.lines(), view).collect()
    assert line_view[0]["status"] == "PENDING"
    # ... yet the final job will not decide it again.
    assert matching.pending_lines(t.lines(), hidden).count() == 0
    reopened = migrate.reopened_after_migration(t.lines(), t.orders(), t.ledger(), t.status()).collect()
    assert sorted((r["entity"], r["id"], r["reprocessed"]) for r in reopened) == [
        ("line", 1, False),
        ("order", 10, False),
    ]


def test_view_modified_is_null_when_the_line_has_none(spark, folder):
    t = write_tables(
        spark,
        folder,
        suppliers=[supplier(1)],
        lines=[line(1, "ABC123", modified=None), line(2, "DEF456")],
        ledger=[decision(1, 1, status_id=4, modified=FUTURE), decision(2, 2, status_id=4, modified=FUTURE)],
    )
    rows = {r["id"]: r for r in views.line_status_view(t.lines(), views.ledger_view(t.ledger(), t.status())).collect()}
    assert rows[1]["modified"] is None
    assert rows[2]["modified"] == FUTURE and rows[2]["status"] == "NOT_FOUND"


def test_link_orders_writes_or_refuses(spark, folder):
    from stmtrecon.plans import linking

    t = write_tables(
        spark,
        folder,
        suppliers=[supplier(1), supplier(2)],
        orders=[order(10, "ABC123"), order(11, "DEF456"), order(12, None)],
        lines=[line(1, "abc123", supplier_id=2), line(2, "DEF456"), line(3, "def456"), line(3, "def456")],
    )
    ws = Workspace(t, new_run_dir(spark, "test"))
    with pytest.raises(linking.AmbiguousLink):
        linking.run_link_orders(ws, strict=True)
    assert ws.versions() == []
    _, stamped = linking.run_link_orders(ws)
    got = {r["id"]: r["hotel_statement_id"] for r in stamped.collect()}
    assert got == {10: 1, 11: None, 12: None}


def test_both_matchers_agree(spark, sf0001):
    from stmtrecon.sources.tables import TableSet
    from tests.compare import normalise

    t = TableSet.from_dir(spark, sf0001)
    ledger = t.ledger()
    pending = matching.pending_lines(t.lines(), ledger)
    direct = matching.match_candidates(pending, t.suppliers(), matching.open_orders(t.orders(), ledger))
    reduced = matching.match_open_orders(pending, t.suppliers(), t.orders(), ledger)
    assert normalise(tuple(r) for r in direct.collect()) == normalise(tuple(r) for r in reduced.collect())


def test_stopped_publish_is_invisible_and_not_reused(spark, folder):
    t = write_tables(
        spark, folder, suppliers=[supplier(1)], orders=[order(10, "ABC123")], lines=[line(1, "ABC123")]
    )
    ws = Workspace(t, new_run_dir(spark, "test"))
    # A run that stopped after writing its staging folder but before publishing.
    final.new_ledger_rows(t, AS_OF).write.parquet(f"{ws.root}/_staging/stopped/ledger_rows")
    assert ws.current().ledger().count() == 0
    result = final.run_reconcile_all(ws, AS_OF)
    assert result.appended.count() == 1
    assert ws.current().ledger().count() == 1


def test_write_once_keeps_the_first_batch(spark, tmp_path):
    from stmtrecon.sources.workspace import write_once

    target = str(tmp_path / "sink" / "batch_id=0")
    first = spark.createDataFrame([(1,), (2,)], "id bigint")
    assert write_once(first, target) is True
    # A replayed batch finds its folder and writes nothing.
    assert write_once(spark.createDataFrame([(9,)], "id bigint"), target) is False
    assert sorted(r[0] for r in spark.read.parquet(str(tmp_path / "sink")).select("id").collect()) == [1, 2]


def test_smallest_id_is_reported_as_out_of_bounds(spark):
    rows = spark.createDataFrame([(-(2**63), 1), (7, 2)], "id long, supplier_id long")
    raw = rows.select(*(F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS[LINES]))
    assert [r.id for r in checks.bounds_violations(raw, LINES).collect()] == [-(2**63)]
