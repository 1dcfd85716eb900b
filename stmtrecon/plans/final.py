"""The main job (final profile): decide every line the ledger does not name.

One logical plan: anti join lines with the ledger, anti join orders with the
ledger, join supplier tolerances, left join open orders on (code, supplier),
apply the rule chain, shape ledger rows and number them.  The new rows are
appended to the ledger in one all-or-nothing publish.  Every outcome is
final, so a second run finds nothing pending and appends nothing; a run that
stops before publishing leaves the ledger unchanged and can simply be run
again.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stmtrecon.functions.rules import as_of_literal
from stmtrecon.operators import matching
from stmtrecon.operators.classify import classify, ledger_rows
from stmtrecon.plans import worklist
from stmtrecon.sources.tables import TableSet
from stmtrecon.sources.workspace import LEDGER_ROWS, Workspace

log = logging.getLogger(__name__)


def candidates_of(
    lines: DataFrame,
    orders: DataFrame,
    suppliers: DataFrame,
    ledger: DataFrame,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Pending lines paired with tolerances and open orders.

    ``carry`` names extra line columns to keep on every candidate row.
    """
    pending = matching.pending_lines(lines, ledger)
    return matching.match_open_orders(pending, suppliers, orders, ledger, carry)


def candidates(tables: TableSet) -> DataFrame:
    """Pending lines paired with tolerances and open orders."""
    return candidates_of(tables.lines_with_copies(), tables.orders(), tables.suppliers(), tables.ledger())


def decisions(tables: TableSet, as_of: str | datetime) -> DataFrame:
    """Every candidate with its status and adjustment (a dry run)."""
    return classify(candidates(tables), as_of_literal(as_of))


def new_ledger_rows(tables: TableSet, as_of: str | datetime) -> DataFrame:
    """The ledger rows a run at ``as_of`` would append."""
    return ledger_rows(decisions(tables, as_of), tables.ids_given(), as_of_literal(as_of))


def null_line_id_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows without a line id; any one of them blocks every line."""
    return ledger.filter(F.col("hotel_statement_id").isNull()).select(
        "id", "payment_order_id", "status_id"
    )


@dataclass
class RunResult:
    version: str
    appended: DataFrame
    null_line_ids: int


def decided_work(workspace: Workspace, tables: TableSet, clock: Column) -> tuple[dict[str, DataFrame], int]:
    """What a run publishes, and how many ledger rows without a line id block it.

    The run starts from the work list that the last one left (see
    :mod:`stmtrecon.plans.worklist`), so it reads only lines that arrived since.
    """
    ledger, suppliers = tables.ledger(), tables.suppliers()
    blocking = null_line_id_rows(ledger).count()
    if blocking:
        log.warning(
            "%d ledger row(s) have no line id; no line can be decided until they are fixed",
            blocking,
        )
    work, files = worklist.open_work(workspace, tables)
    pending = work.limit(0) if blocking else work
    found = matching.match_open_orders(pending, suppliers, tables.orders(), ledger, stored=True)
    rows = ledger_rows(classify(found, clock), tables.ids_given(), clock)
    waiting = work if blocking else worklist.without_hotel(work, suppliers)
    return {LEDGER_ROWS: rows, worklist.WAITING_LINES: waiting, worklist.FILES_READ: files}, blocking


def run_reconcile_all(workspace: Workspace, as_of: str | datetime) -> RunResult:
    """Decide, then append the new ledger rows in one publish."""
    blocking = 0

    def decide(tables: TableSet) -> dict[str, DataFrame]:
        nonlocal blocking
        outputs, blocking = decided_work(workspace, tables, as_of_literal(as_of))
        return outputs

    version = workspace.publish_next(decide)
    return RunResult(version, workspace.ledger_rows_of(version), blocking)
