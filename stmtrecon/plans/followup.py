"""Following up on decisions: stays that have ended since, and mistyped codes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stmtrecon.functions.rules import as_of_literal
from stmtrecon.functions.status import Status
from stmtrecon.operators import matching
from stmtrecon.operators.classify import classify, ledger_rows
from stmtrecon.sources.tables import TableSet, one_per_id
from stmtrecon.sources.workspace import LEDGER_ROWS, Workspace

#: Declared length of a booking code.
CODE_LENGTH = 6


def awaits_checkout() -> Column:
    """Whether a ledger row says that the stay had not ended, by code or else by name."""
    by_name = F.col("status_id").isNull() & (F.col("status") == Status.CHECKOUT_PENDING.name)
    return F.coalesce((F.col("status_id") == int(Status.CHECKOUT_PENDING)) | by_name, F.lit(False))


def due_lines(tables: TableSet, ledger: DataFrame) -> DataFrame:
    """Lines whose latest ledger row says that the stay had not ended."""
    latest = (
        ledger.filter(F.col("hotel_statement_id").isNotNull())
        .groupBy(F.col("hotel_statement_id").alias("id"))
        .agg(F.max_by(awaits_checkout(), "id").alias("waits"))
    )
    return one_per_id(tables.lines_with_copies().join(latest.filter("waits"), "id", "left_semi"))


def retried_rows(tables: TableSet, ledger: DataFrame, clock: Column) -> DataFrame:
    """Ledger rows for due lines that are no longer waiting."""
    found = matching.match_open_orders(due_lines(tables, ledger), tables.suppliers(), tables.orders(), ledger)
    decided = classify(found, clock).filter(F.col("status_id") != int(Status.CHECKOUT_PENDING))
    return ledger_rows(decided, tables.ids_given(ledger), clock)


def run_retry(workspace: Workspace, as_of: str | datetime) -> DataFrame:
    """Decide due lines again and append what is no longer waiting, all or nothing."""

    def decide(tables: TableSet) -> dict[str, DataFrame]:
        return {LEDGER_ROWS: retried_rows(tables, tables.ledger(), as_of_literal(as_of))}

    return workspace.ledger_rows_of(workspace.publish_next(decide))


def _code_forms(code: Column) -> Column:
    """The code, and the code without each one character.

    Codes that differ by one inserted, deleted or replaced character share a form.
    """
    shorter = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(code), F.lit(1))),
        lambda i: F.concat(F.substring(code, F.lit(1), i - 1), F.substring(code, i + 1, F.lit(CODE_LENGTH))),
    )
    return F.array_distinct(F.concat(F.array(code), shorter))


def suggest_orders(tables: TableSet) -> DataFrame:
    """Open orders of the same hotel whose code is at most one edit from a line's.

    Taken are pending lines with a code that matches no open order.  Codes are
    compared by their first six characters, without outer spaces or case.
    """
    ledger = tables.ledger()
    pending = matching.pending_lines(tables.lines_with_copies(), ledger)
    found = matching.match_open_orders(pending, tables.suppliers(), tables.orders(), ledger)
    short = F.lower(F.substring(F.trim("record_locator"), 1, CODE_LENGTH))
    lines = found.filter(F.col("payment_order_id").isNull() & F.col("record_locator").isNotNull()).select(
        "hotel_statement_id", "supplier_id", F.col("record_locator").alias("line_code"), short.alias("line_short")
    )
    orders = matching.open_orders(tables.orders(), ledger).filter(F.col("record_locator").isNotNull()).select(
        F.col("id").alias("payment_order_id"), "supplier_id", F.col("record_locator").alias("order_code"), short.alias("order_short")
    )
    edits = F.levenshtein("line_short", "order_short")
    return (
        lines.withColumn("form", F.explode(_code_forms(F.col("line_short"))))
        .join(orders.withColumn("form", F.explode(_code_forms(F.col("order_short")))), ["supplier_id", "form"])
        .filter(edits <= 1)
        .select("hotel_statement_id", "payment_order_id", "line_code", "order_code", edits.alias("edits"))
        .dropDuplicates(["hotel_statement_id", "payment_order_id"])
    )
