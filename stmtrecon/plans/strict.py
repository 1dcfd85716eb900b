"""Strict run of the main job: every key and code check first, then write
only if none finds a violation.

All twelve checks run as one Spark job that scans each large table once, and
Spark's driver receives twelve numbers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stmtrecon.operators import checks
from stmtrecon.plans import final
from stmtrecon.sources.schemas import LEDGER, LINES, ORDERS, SUPPLIERS
from stmtrecon.sources.tables import TableSet
from stmtrecon.sources.workspace import Workspace

# The checks a strict run requires to be clean, by name, each listing its violations.
STRICT_CHECKS: dict[str, Callable[[TableSet], DataFrame]] = {
    "check_pk_lines": lambda t: checks.primary_key_violations(t.raw(LINES)),
    "check_pk_orders": lambda t: checks.primary_key_violations(t.raw(ORDERS)),
    "check_pk_suppliers": lambda t: checks.primary_key_violations(t.raw(SUPPLIERS)),
    "check_pk_ledger": lambda t: checks.primary_key_violations(t.raw(LEDGER)),
    "check_fk_line_supplier": lambda t: checks.foreign_key_violations(
        t.lines_with_copies(), t.suppliers(), "supplier_id"
    ),
    "check_fk_order_supplier": lambda t: checks.foreign_key_violations(
        t.orders(), t.suppliers(), "supplier_id"
    ),
    "check_fk_ledger_status": lambda t: checks.foreign_key_violations(
        t.ledger(), t.status(), "status_id"
    ),
    "check_unique_locator_lines": lambda t: checks.unique_code_violations(t.lines_with_copies()),
    "check_unique_locator_orders": lambda t: checks.unique_code_violations(t.orders()),
    "check_upper_locator_lines": lambda t: checks.upper_code_violations(t.lines_with_copies()),
    "check_upper_locator_orders": lambda t: checks.upper_code_violations(t.orders()),
    "ledger_null_line_ids": lambda t: checks.ledger_null_line_ids(t.ledger()),
}


def check_counts(tables: TableSet) -> DataFrame:
    """(check_name, violations) for every strict check, as one plan.

    The lines, the orders and the ledger are each scanned once.  Counts equal
    the rows that the single checks return.
    """
    hotels, outcomes = tables.suppliers(), tables.status()
    parts = [
        checks.violation_counts(
            checks.flag_unknown(tables.lines_with_copies(), hotels, "supplier_id"),
            "check_pk_lines",
            by_id={"check_fk_line_supplier": F.col("unknown"), "check_upper_locator_lines": checks.not_upper_case()},
            unique_code="check_unique_locator_lines",
        ),
        checks.violation_counts(
            checks.flag_unknown(tables.orders(), hotels, "supplier_id"),
            "check_pk_orders",
            by_id={"check_fk_order_supplier": F.col("unknown"), "check_upper_locator_orders": checks.not_upper_case()},
            unique_code="check_unique_locator_orders",
        ),
        checks.violation_counts(
            checks.flag_unknown(tables.ledger(), outcomes, "status_id"),
            "check_pk_ledger",
            by_id={"check_fk_ledger_status": F.col("unknown")},
            by_row={"ledger_null_line_ids": F.col("hotel_statement_id").isNull()},
        ),
        checks.violation_counts(hotels, "check_pk_suppliers"),
    ]
    return reduce(DataFrame.unionByName, parts)


@dataclass
class StrictResult:
    counts: DataFrame
    written: bool
    version: str | None
    appended: DataFrame | None


def run_reconcile_strict(workspace: Workspace, as_of: str | datetime) -> StrictResult:
    """Run all checks; append the main job's rows only when every count is 0."""
    tables = workspace.current()
    spark = workspace.spark
    rows = check_counts(tables).collect()
    counts = spark.createDataFrame(
        [(r["check_name"], r["violations"]) for r in rows], "check_name string, violations bigint"
    )
    if any(r["violations"] for r in rows):
        return StrictResult(counts, False, None, None)
    result = final.run_reconcile_all(workspace, as_of)
    return StrictResult(counts, True, result.version, result.appended)
