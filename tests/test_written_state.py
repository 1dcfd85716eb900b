"""Jobs that build on what earlier jobs wrote, with expected rows worked out by hand.

All hotels, codes and amounts are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest

from stmtrecon.operators import audit, checks
from stmtrecon.plans import final, followup, ingest, migrate, replay, strict, takeover, worklist
from stmtrecon.sources.schemas import LEDGER, LINES, SCHEMAS, SUPPLIERS
from stmtrecon.sources.workspace import NameTaken, Workspace, new_run_dir
from stmtrecon.streaming import reconcile as stream
from tests.builders import AS_OF, FUTURE, PAST, decision, line, money, order, supplier, write_tables


def workspace(spark, tmp_path, **tables) -> Workspace:
    return Workspace(write_tables(spark, str(tmp_path / "tables"), **tables), new_run_dir(spark, "written-state"))


def pairs(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def land(spark, folder, name, rows):
    records = [tuple(r[f] for f in SCHEMAS[LINES].fieldNames()) for r in rows]
    spark.createDataFrame(records, SCHEMAS[LINES]).coalesce(1).write.parquet(f"{folder}/{LINES}-{name}.parquet")


def replace_table(spark, ws, name, rows):
    """Rewrite a source table in place, as its owner would."""
    records = [tuple(r[f] for f in SCHEMAS[name].fieldNames()) for r in rows]
    spark.createDataFrame(records, SCHEMAS[name]).write.mode("overwrite").parquet(*ws.base.paths[name])


def test_stream_decides_a_line_once_its_hotel_is_known(spark, tmp_path):
    ws = workspace(spark, tmp_path, suppliers=[supplier(1)], orders=[order(10, "AAA111"), order(20, "BBB222", supplier_id=2)])
    landing, checkpoint = str(tmp_path / "landing"), f"{ws.root}/_checkpoint"
    land(spark, landing, "a", [line(1, "AAA111"), line(2, "BBB222", supplier_id=2), line(2, "BBB222", supplier_id=2)])
    first = stream.run_stream_reconcile(ws, landing, checkpoint, as_of=AS_OF)
    assert pairs(first, "hotel_statement_id", "status_id") == [(1, 5)]
    replace_table(spark, ws, SUPPLIERS, [supplier(1), supplier(2)])
    later = stream.run_stream_reconcile(ws, landing, checkpoint, as_of=AS_OF)
    assert pairs(later, "id", "hotel_statement_id", "payment_order_id") == [(1, 1, 10), (2, 2, 20)]
    assert spark.read.parquet(ws.latest(stream.WAITING_LINES)).count() == 0
    ws.merge_appended()
    assert len(ws.appended_paths()) == 1 and ws.current().ledger().count() == 2
    # A line delivered again was decided before and gives nothing.
    land(spark, landing, "b", [line(1, "AAA111")])
    assert stream.run_stream_reconcile(ws, landing, checkpoint, as_of=AS_OF).count() == 2


def test_stream_decides_lines_after_a_null_line_id_is_mended(spark, tmp_path):
    ws = workspace(spark, tmp_path, suppliers=[supplier(1)], orders=[order(10, "AAA111")], ledger=[decision(1, None, status_id=4)])
    landing, checkpoint = str(tmp_path / "landing"), f"{ws.root}/_checkpoint"
    land(spark, landing, "a", [line(1, "AAA111")])
    assert stream.run_stream_reconcile(ws, landing, checkpoint, as_of=AS_OF).count() == 0
    replace_table(spark, ws, LEDGER, [decision(1, 77, status_id=4)])
    mended = stream.run_stream_reconcile(ws, landing, checkpoint, as_of=AS_OF)
    assert pairs(mended, "id", "hotel_statement_id", "status_id") == [(2, 1, 5)]


LEGACY = dict(
    suppliers=[supplier(1)],
    orders=[order(10, "AAA111"), order(11, "BBB222", cost=500)],
    lines=[line(1, "aaa111"), line(2, "BBB222"), line(3, "CCC333", statement="S-2"), line(4, "AAA111", statement="S-2")],
)


def test_main_job_runs_on_migrated_tables(spark, tmp_path):
    settled = decision(5, 1, order_id=10, status="CONCILIATED")
    ws = workspace(spark, tmp_path, **LEGACY, ledger=[settled])
    migrate.run_migration(ws)
    assert pairs(ws.current().ledger(), "id", "status_id") == [(5, 5)]
    rows = final.run_reconcile_all(ws, AS_OF).appended
    assert pairs(rows, "id", "hotel_statement_id", "status_id") == [(6, 2, 3), (7, 3, 4), (8, 4, 4)]


def test_take_over_settles_migrates_and_continues(spark, tmp_path):
    undated = line(9, "BBB222", statement=None)
    tables = {**LEGACY, "lines": [*LEGACY["lines"], undated], "ledger": [decision(5, 50, status="NOT_FOUND")]}
    ws = workspace(spark, tmp_path, **tables)
    rows = takeover.run_take_over(ws, AS_OF)
    expected = [(5, 50, 4, "earlier"), (6, 1, 5, "legacy"), (7, 2, 3, "legacy"), (8, 3, 4, "legacy"), (9, 4, 4, "legacy"), (10, 9, 4, "final")]
    assert sorted(pairs(rows, "id", "hotel_statement_id", "status_id", "stage")) == expected
    assert final.run_reconcile_all(ws, AS_OF).appended.count() == 0


def test_blocked_take_over_writes_nothing(spark, tmp_path):
    ws = workspace(spark, tmp_path, suppliers=[supplier(1)], lines=[line(1, "AAA111", supplier_id=8)])
    assert takeover.run_take_over(ws, AS_OF).count() == 0
    assert ws.versions() == []


@pytest.mark.parametrize("run", [replay.run_replay, replay.append_by_month])
def test_replay_stops_after_a_month_and_resumes(spark, tmp_path, run):
    lines = [line(m, f"M{m}", created=dt.datetime(2017, m, 5)) for m in (1, 2, 3)]
    ws = workspace(spark, tmp_path, suppliers=[supplier(1)], lines=lines)
    assert len(run(ws, months=1)) == 1
    assert pairs(replay.replayed_rows(ws), "hotel_statement_id") == [(1,)]
    assert len(run(ws)) == 2
    assert pairs(replay.replayed_rows(ws), "id", "hotel_statement_id", "created") == [(m, m, dt.datetime(2017, m + 1, 1)) for m in (1, 2, 3)]


def test_ingest_reports_repeated_raw_ids(spark, tmp_path):
    ws = workspace(spark, tmp_path, suppliers=[supplier(1)], lines=[line(1, "AAA111"), line(1, "AAA111"), line(2, "BBB222", supplier_id=7)])
    out = new_run_dir(spark, "ingest-report")
    ingest.run_ingest(ws.base, out)
    assert pairs(spark.read.parquet(f"{out}/reports/check_pk_lines"), "id", "rows") == [(1, 2)]
    assert pairs(spark.read.parquet(f"{out}/reports/check_fk_line_supplier"), "id", "supplier_id") == [(2, 7)]
    counts = dict(pairs(spark.read.parquet(f"{out}/reports/key_checks"), "check_name", "violations"))
    assert counts["check_pk_lines"] == 1 and counts["check_pk_orders"] == 0


def test_strict_run_writes_when_all_checks_are_clean(spark, tmp_path):
    ws = workspace(spark, tmp_path, suppliers=[supplier(1)], orders=[order(10, "AAA111")], lines=[line(1, "AAA111")])
    result = strict.run_reconcile_strict(ws, AS_OF)
    assert result.written and pairs(ws.current().ledger(), "hotel_statement_id", "status_id") == [(1, 5)]


def test_duplicate_claims_name_the_lines(spark, tmp_path):
    lines = [line(1, "AAA111"), line(1, "AAA111"), line(3, "AAA111"), line(4, "BBB222"), line(5, "AAA111", supplier_id=2)]
    t = workspace(spark, tmp_path, orders=[order(10, "AAA111"), order(11, "BBB222")], lines=lines).base
    assert pairs(checks.duplicate_claims(t.lines_with_copies(), t.orders()), "payment_order_id", "lines", "line_ids") == [(10, 2, [1, 3])]


def test_due_lines_are_decided_again_once(spark, tmp_path):
    ledger = [decision(1, 1, status_id=1), decision(2, 2, status="CHECKOUT_PENDING"), decision(3, 3, status_id=1), decision(4, 3, status_id=4)]
    orders = [order(10, "AAA111"), order(11, "BBB222", checkout=FUTURE)]
    lines = [line(1, "AAA111"), line(2, "BBB222"), line(3, "AAA111")]
    ws = workspace(spark, tmp_path, suppliers=[supplier(1)], orders=orders, lines=lines, ledger=ledger)
    assert pairs(followup.run_retry(ws, AS_OF), "id", "hotel_statement_id", "status_id") == [(5, 1, 5)]
    assert followup.run_retry(ws, AS_OF).count() == 0


def test_orders_with_nearly_the_same_code_are_suggested(spark, tmp_path):
    orders = [order(10, "ABC124"), order(11, "ABC12"), order(12, "ABC321"), order(13, "ABC124", supplier_id=2), order(14, None), order(15, "X")]
    lines = [line(1, "abc123"), line(2, "ABC124"), line(3, None), line(4, "Y")]
    t = workspace(spark, tmp_path, suppliers=[supplier(1), supplier(2)], orders=orders, lines=lines).base
    found = pairs(followup.suggest_orders(t), "hotel_statement_id", "payment_order_id", "line_code", "order_code", "edits")
    assert found == [(1, 10, "abc123", "ABC124", 1), (1, 11, "abc123", "ABC12", 1), (4, 15, "Y", "X", 1)]


def accepted(id, line_id, order_id, amount=100, adjustment=0, currency="USD"):
    amounts = {"conciliated_amount": money(amount), "conciliated_amount_currency": currency, "adjustment_amount": money(adjustment)}
    return {**decision(id, line_id, order_id=order_id, status_id=5), **amounts}


def test_audit_names_each_reason(spark, tmp_path):
    ledger = [
        accepted(1, 1, 10),
        accepted(2, 2, 11, amount=90, adjustment=9),
        accepted(3, 3, 12),
        accepted(4, 4, 12, currency="EUR"),
        accepted(5, None, None),
        decision(6, 2, order_id=10, status_id=3),
    ]
    orders = [order(10, "A"), order(11, "B"), order(12, "C")]
    lines = [line(1, "A"), line(2, "B"), line(3, "C", supplier_id=2), line(4, "C")]
    t = workspace(spark, tmp_path, suppliers=[supplier(1)], orders=orders, lines=lines, ledger=ledger).base
    found = pairs(audit.audit_ledger(t.ledger(), t.lines(), t.orders(), t.suppliers()), "ledger_id", "finding")
    assert found == [
        (2, "OTHER_AMOUNT"), (2, "OVER_TOLERANCE"), (2, "WRONG_ADJUSTMENT"),
        (3, "OTHER_HOTEL"), (3, "PAID_TWICE"), (4, "PAID_TWICE"), (4, "WRONG_CURRENCY"),
    ]


def test_settlement_lag_uses_the_first_claim_of_each_order(spark, tmp_path):
    later = lambda days: PAST + dt.timedelta(days=days)
    lines = [line(1, "A", created=later(3)), line(2, "A", created=later(1.5)), line(3, "B", created=later(-1)), line(4, "C", created=None)]
    ledger = [accepted(1, 1, 10), accepted(2, 2, 10), accepted(3, 3, 11), accepted(4, 4, 12)]
    t = workspace(spark, tmp_path, orders=[order(10, "A"), order(11, "B"), order(12, "C")], lines=lines, ledger=ledger).base
    (row,) = audit.order_settlement_lag(t.ledger(), t.lines_with_copies(), t.orders()).collect()
    assert tuple(row) == (1, 2, pytest.approx(0.25), pytest.approx(0.25), pytest.approx(1.5))


def test_second_run_reads_only_new_and_waiting_lines(spark, tmp_path):
    orders = [order(10, "AAA111"), order(20, "BBB222", supplier_id=2), order(30, "CCC333"), order(40, "DDD444")]
    first_lines = [line(1, "AAA111"), line(2, "BBB222", supplier_id=2), line(3, "AAA111", supplier_id=None)]
    ws = workspace(spark, tmp_path, suppliers=[supplier(1)], orders=orders, lines=first_lines)
    assert pairs(final.run_reconcile_all(ws, AS_OF).appended, "hotel_statement_id", "payment_order_id") == [(1, 10)]
    assert pairs(spark.read.parquet(ws.latest(worklist.WAITING_LINES)), "id") == [(2,), (3,)]

    old_files = set(ws.base.raw(LINES).inputFiles())
    records = [tuple(r[f] for f in SCHEMAS[LINES].fieldNames()) for r in (line(4, "CCC333"), line(1, "AAA111"))]
    spark.createDataFrame(records, SCHEMAS[LINES]).write.mode("append").parquet(*ws.base.paths[LINES])
    files = worklist.table_files(ws, ws.current())
    added = worklist.new_line_files(spark.read.parquet(ws.latest(worklist.FILES_READ)), files)
    assert added and not {a.split("/")[-1] for a in added} & {f.split("/")[-1] for f in old_files}
    # The hotel of line 2 is known by now; line 1 was delivered again.
    replace_table(spark, ws, SUPPLIERS, [supplier(1), supplier(2)])
    second = final.run_reconcile_all(ws, AS_OF)
    assert pairs(second.appended, "id", "hotel_statement_id", "payment_order_id") == [(2, 2, 20), (3, 4, 30)]
    assert final.run_reconcile_all(ws, AS_OF).appended.count() == 0


def test_work_list_after_a_null_line_id_is_mended(spark, tmp_path):
    ws = workspace(
        spark, tmp_path, suppliers=[supplier(1)], orders=[order(10, "AAA111")], lines=[line(1, "AAA111"), line(5, "XXX999")],
        ledger=[decision(1, None, status_id=4)],
    )
    blocked = final.run_reconcile_all(ws, AS_OF)
    assert (blocked.null_line_ids, blocked.appended.count()) == (1, 0)
    replace_table(spark, ws, LEDGER, [decision(1, 5, status_id=4)])
    assert pairs(final.run_reconcile_all(ws, AS_OF).appended, "hotel_statement_id") == [(1,)]


def test_waiting_line_corrected_in_place(spark, tmp_path):
    ws = workspace(spark, tmp_path, suppliers=[supplier(1)], orders=[order(10, "AAA111")], lines=[line(1, "AAA111", supplier_id=None)])
    assert final.run_reconcile_all(ws, AS_OF).appended.count() == 0
    replace_table(spark, ws, LINES, [line(1, "AAA111")])
    assert pairs(final.run_reconcile_all(ws, AS_OF).appended, "payment_order_id") == [(10,)]


def test_two_runs_at_once_lose_and_double_nothing(spark, tmp_path):
    codes = [f"AAA{k:03d}" for k in range(20)]
    ws = workspace(
        spark, tmp_path, suppliers=[supplier(1)], orders=[order(100 + k, c) for k, c in enumerate(codes)],
        lines=[line(k + 1, c) for k, c in enumerate(codes)],
    )
    with ThreadPoolExecutor(2) as pool:
        runs = [f.result() for f in [pool.submit(final.run_reconcile_all, ws, AS_OF) for _ in range(2)]]
    assert sorted(r.appended.count() for r in runs) == [0, 20]
    assert runs[0].version != runs[1].version
    assert pairs(ws.appended(), "id", "hotel_statement_id") == sorted([(k, k) for k in range(1, 21)], key=repr)


def test_a_taken_version_is_refused_or_followed(spark, tmp_path):
    ws = workspace(spark, tmp_path, suppliers=[supplier(1)])
    rows = spark.createDataFrame([(1,)], "id bigint")
    first = ws.publish({"notes": rows}, after=0)
    with pytest.raises(NameTaken):
        ws.publish({"notes": rows}, after=0)
    second = ws.publish({"notes": rows})
    assert ws.versions() == [first, second] and spark.read.parquet(f"{first}/notes").count() == 1
