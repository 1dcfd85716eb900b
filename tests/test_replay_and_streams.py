"""Replay by arrival, and the streaming jobs: batching, re-delivery and
restart must not change results."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stmtrecon.plans import final, replay
from stmtrecon.sources.schemas import LEDGER, LINES, SCHEMAS
from stmtrecon.sources.workspace import Workspace, new_run_dir
from stmtrecon.streaming import intake, monitor
from stmtrecon.streaming import reconcile as stream_reconcile
from tests.builders import decision, line, order, supplier, write_tables
from tests.compare import normalise


def rows_of(df, cols=None):
    cols = cols or df.columns
    return normalise(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture
def history(spark, tmp_path):
    """Claims spread over four months; some orders are claimed twice."""
    lines, orders = [], []
    for i in range(1, 41):
        month = 1 + i % 4
        created = dt.datetime(2017, month, 3 + i % 20, 10, 0)
        code = f"C{i % 25:05d}"
        checkout = dt.datetime(2017, month + (i % 3), 1)
        lines.append(line(i, code, amount=100 - (i % 7) * 3, created=created))
    for j in range(25):
        orders.append(order(100 + j, f"C{j:05d}", cost=100 + (j % 4) * 5, checkout=dt.datetime(2017, 1 + j % 6, 15)))
    lines.append(line(99, "C00001", created=None))
    return write_tables(
        spark,
        str(tmp_path / "tables"),
        lines=lines,
        orders=orders,
        suppliers=[supplier(1)],
        ledger=[decision(7, 500, order_id=124, status_id=3)],
    )


def test_replay_in_one_plan_equals_month_by_month_runs(spark, history):
    one_plan = replay.replay_rows(history)
    ws = Workspace(history, new_run_dir(spark, "replay-test"))
    published = replay.run_replay(ws)
    assert len(published) == 4
    stepwise = replay.replayed_rows(ws)
    assert rows_of(one_plan) == rows_of(stepwise, one_plan.columns)
    # Resuming after the last month publishes nothing more.
    assert replay.run_replay(ws) == []
    assert one_plan.filter(F.col("hotel_statement_id") == 99).count() == 0


def _split_into_files(spark, df, folder, table, parts):
    """Write ``df`` as ``parts`` files named ``<table>-<n>.parquet`` (made-up deliveries)."""
    os.makedirs(folder, exist_ok=True)
    for n in range(parts):
        target = f"{folder}/{table}-{n:03d}.parquet"
        df.filter(F.abs(F.hash("id")) % parts == n).coalesce(1).write.parquet(target)


def test_line_intake_ignores_batching_and_restarts(spark, sf0001, tmp_path):
    raw = spark.read.schema(SCHEMAS[LINES]).parquet(f"{sf0001}/{LINES}.parquet")
    landing = str(tmp_path / "landing")
    _split_into_files(spark, raw, landing, LINES, 4)
    # Re-deliver one file later: its rows must be stored once.
    out = new_run_dir(spark, "intake-test")
    first = intake.run_line_intake(spark, landing, out, files_per_batch=1)
    copy_src = f"{landing}/{LINES}-000.parquet"
    spark.read.parquet(copy_src).write.parquet(f"{landing}/{LINES}-late-copy.parquet")
    second = intake.run_line_intake(spark, landing, out, files_per_batch=2)
    one_go = intake.run_line_intake(spark, landing, new_run_dir(spark, "intake-test"))
    assert rows_of(first) == rows_of(second) == rows_of(one_go)
    assert second.count() == second.select("id").distinct().count()


def test_ledger_monitor_counts_each_row_once(spark, sf0001, tmp_path):
    tables_status = spark.read.parquet(f"{sf0001}/conciliation_status.parquet")
    raw = spark.read.schema(SCHEMAS[LEDGER]).parquet(f"{sf0001}/{LEDGER}.parquet")
    landing = str(tmp_path / "ledger-landing")
    _split_into_files(spark, raw, landing, LEDGER, 3)
    out = new_run_dir(spark, "monitor-test")
    monitor.run_ledger_monitor(spark, landing, tables_status, out, files_per_batch=1)
    again = monitor.run_ledger_monitor(spark, landing, tables_status, out, files_per_batch=1)
    whole = monitor.run_ledger_monitor(spark, sf0001, tables_status, new_run_dir(spark, "monitor-test"))
    assert rows_of(again) == rows_of(whole)


def test_stream_reconcile_matches_the_nightly_job(spark, history, tmp_path):
    ws = Workspace(history, new_run_dir(spark, "stream-test"))
    landing = str(tmp_path / "lines-landing")
    raw = spark.read.schema(SCHEMAS[LINES]).parquet(*history.paths[LINES])
    _split_into_files(spark, raw, landing, LINES, 1)
    streamed = stream_reconcile.run_stream_reconcile(ws, landing, f"{ws.root}/_checkpoint", as_of="2017-09-01 00:00:00")
    nightly = final.new_ledger_rows(history, "2017-09-01 00:00:00")
    assert rows_of(streamed) == rows_of(nightly, streamed.columns)
    # A restart with nothing new appends nothing.
    again = stream_reconcile.run_stream_reconcile(ws, landing, f"{ws.root}/_checkpoint", as_of="2017-09-01 00:00:00")
    assert again.count() == streamed.count()


def test_stream_batches_never_reuse_an_order(spark, history, tmp_path):
    ws = Workspace(history, new_run_dir(spark, "stream-batches"))
    landing = str(tmp_path / "batched-landing")
    raw = spark.read.schema(SCHEMAS[LINES]).parquet(*history.paths[LINES])
    _split_into_files(spark, raw, landing, LINES, 4)
    rows = stream_reconcile.run_stream_reconcile(
        ws, landing, f"{ws.root}/_checkpoint", as_of="2017-09-01 00:00:00", files_per_batch=1
    ).collect()
    assert len(ws.versions()) == 4
    lines = [r["hotel_statement_id"] for r in rows]
    assert len(lines) == len(set(lines))
    # Lines of one batch may share an order (they see it open together);
    # an order carried in one batch is never carried by a later one.
    batch_of_order: dict = {}
    for version in ws.versions():
        for r in ws.ledger_rows_of(version).collect():
            order = r["payment_order_id"]
            if order is not None:
                assert batch_of_order.setdefault(order, version) == version
    assert 124 not in batch_of_order
    ids = sorted(r["id"] for r in rows)
    assert ids == list(range(8, 8 + len(ids)))
