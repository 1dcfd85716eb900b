"""Deciding statement lines as they arrive, one micro-batch at a time.

Each micro-batch of new (conformed) lines runs the final
profile's decision against the ledger as earlier batches and runs left it,
and appends its rows through the same all-or-nothing publish as the nightly
job.  A restart can only replay the most recent batch, so a batch whose
label the newest published version carries is skipped and nothing is
appended twice.  Lines that the ledger already
names are not pending and produce nothing.

A line that cannot be decided yet (its hotel is unknown, or a ledger row
without a line id blocks all lines) is published with its batch as waiting,
and tried again with every later batch and whenever the stream starts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from stmtrecon.functions.rules import as_of_literal
from stmtrecon.operators.classify import classify, ledger_rows
from stmtrecon.plans.final import candidates_of
from stmtrecon.plans.worklist import WAITING_LINES
from stmtrecon.sources.schemas import FINAL_LEDGER_COLUMNS, LINES
from stmtrecon.sources.tables import TableSet, conform, one_per_id, read_raw
from stmtrecon.sources.workspace import LEDGER_ROWS, MERGE_AFTER, Workspace, checkpointed
from stmtrecon.streaming.sources import read_landing

BATCH_LABEL = "batch_label"


def decide_batch(tables: TableSet, lines: DataFrame, as_of: str | datetime) -> DataFrame:
    """Ledger rows for one batch of conformed lines against the given state."""
    ledger = tables.ledger()
    clock = as_of_literal(as_of)
    cands = candidates_of(lines, tables.orders(), tables.suppliers(), ledger)
    return ledger_rows(classify(cands, clock), tables.ids_given(), clock)


class _NothingDecided(Exception):
    pass


def publish_batch(workspace: Workspace, arrived: DataFrame | None, as_of: str | datetime, label: str | None) -> None:
    """Decide the arrived and the waiting lines; publish new ledger rows and what still waits.

    Without arrived lines, nothing is published unless a waiting line was decided.
    """

    def decide(tables: TableSet) -> dict[str, DataFrame]:
        waiting = workspace.latest(WAITING_LINES)
        lines = arrived
        if waiting:
            held = read_raw(workspace.spark, LINES, [waiting])
            lines = held if arrived is None else arrived.unionByName(held)
        if lines is None:
            raise _NothingDecided
        rows = checkpointed(decide_batch(tables, lines, as_of))
        if arrived is None and rows.isEmpty():
            raise _NothingDecided
        decided = tables.ledger().select("hotel_statement_id").union(rows.select("hotel_statement_id"))
        undecided = one_per_id(lines.join(decided, lines["id"] == decided["hotel_statement_id"], "left_anti"))
        tag = workspace.spark.createDataFrame([(label,)], f"{BATCH_LABEL} string")
        return {LEDGER_ROWS: rows, WAITING_LINES: undecided, BATCH_LABEL: tag}

    try:
        workspace.publish_next(decide)
    except _NothingDecided:
        return
    if len(workspace.appended_paths()) > MERGE_AFTER:
        workspace.merge_appended()


def start_stream_reconcile(
    workspace: Workspace,
    landing_dir: str,
    checkpoint_dir: str,
    as_of: str | datetime | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start the micro-batch reconciliation; returns the StreamingQuery.

    ``as_of`` fixes the run clock of every batch; when None each batch uses
    the time it starts.
    """
    spark = workspace.spark
    lines = conform(read_landing(spark, landing_dir, LINES, files_per_batch))

    def clock() -> str | datetime:
        return as_of or datetime.now().replace(microsecond=0)

    def process(batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        # Only the most recent batch can be replayed after a restart.
        if workspace.latest_label(BATCH_LABEL) == label:
            return
        publish_batch(workspace, batch, clock(), label)

    publish_batch(workspace, None, clock(), workspace.latest_label(BATCH_LABEL))
    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def appended_rows(workspace: Workspace) -> DataFrame:
    """Every ledger row the stream appended to ``workspace``."""
    return workspace.appended().select(*FINAL_LEDGER_COLUMNS)


def run_stream_reconcile(
    workspace: Workspace,
    landing_dir: str,
    checkpoint_dir: str,
    as_of: str | datetime | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    query = start_stream_reconcile(workspace, landing_dir, checkpoint_dir, as_of, files_per_batch)
    query.awaitTermination()
    return appended_rows(workspace)

