"""Mend tables that break the key and code rules, then do the strict run.

A strict run writes nothing while any check finds a row.  The repair publishes
mended copies of the lines, the orders and the ledger, and beside them every
row that it set aside, with the reason.  The source tables stay as they are.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stmtrecon.operators.checks import flag_unknown
from stmtrecon.plans import strict, worklist
from stmtrecon.sources.schemas import LEDGER, LINES, ORDERS
from stmtrecon.sources.tables import TableSet, one_per_id
from stmtrecon.sources.workspace import LEDGER_SET_ASIDE, Workspace, checkpointed

SET_ASIDE = {LINES: f"{LINES}_set_aside", ORDERS: f"{ORDERS}_set_aside", LEDGER: LEDGER_SET_ASIDE}


class StillBroken(RuntimeError):
    """A rule that no repair covers is broken, such as two orders with one id."""


def with_reason(rows: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Lines or orders with upper-case codes and why each must go, else NULL.

    ``rows`` may carry a ``reason`` already.  Of the others that share a code,
    the one with the smallest id stays.  Those are looked up by id, so a code
    that very many rows share burdens no single task.
    """
    if "reason" not in rows.columns:
        rows = rows.withColumn("reason", F.lit(None).cast("string"))
    rows = flag_unknown(rows.withColumn("record_locator", F.upper("record_locator")), suppliers, "supplier_id")
    unknown = F.when(F.col("unknown"), F.lit("UNKNOWN_HOTEL"))
    rows = checkpointed(rows.withColumn("reason", F.coalesce("reason", unknown)).drop("unknown"))
    coded = rows.filter(F.col("reason").isNull() & F.col("record_locator").isNotNull())
    first = coded.groupBy("record_locator").agg(F.min("id").alias("id")).select("id", F.lit(True).alias("_first"))
    repeated = F.when(F.col("record_locator").isNotNull() & F.col("_first").isNull(), F.lit("REPEATED_CODE"))
    return rows.join(first, "id", "left").withColumn("reason", F.coalesce("reason", repeated)).drop("_first")


def repaired(workspace: Workspace, tables: TableSet) -> dict[str, DataFrame]:
    """The mended tables and the rows set aside from each."""
    suppliers, raw_ledger = tables.suppliers(), tables.ledger()
    no_line = F.col("hotel_statement_id").isNull()
    ledger = flag_unknown(raw_ledger.filter(~no_line), tables.status(), "status_id")
    ledger = ledger.withColumn("status_id", F.when(~F.col("unknown"), F.col("status_id"))).drop("unknown")
    aside = raw_ledger.filter(no_line).withColumn("reason", F.lit("NO_LINE_ID"))

    used = aside.filter(F.col("payment_order_id").isNotNull()).select(F.col("payment_order_id").alias("id")).distinct()
    orders = tables.orders().join(used.withColumn("reason", F.lit("NAMED_WITHOUT_LINE")), "id", "left")
    found = {
        LINES: checkpointed(with_reason(one_per_id(worklist.all_lines(workspace, tables)), suppliers)),
        ORDERS: checkpointed(with_reason(orders, suppliers)),
    }
    outputs = {LEDGER: ledger, SET_ASIDE[LEDGER]: aside}
    for name, rows in found.items():
        outputs[name] = rows.filter(F.col("reason").isNull()).drop("reason")
        outputs[SET_ASIDE[name]] = rows.filter(F.col("reason").isNotNull())
    outputs[worklist.WAITING_LINES] = outputs[LINES].limit(0)  # all are among the mended lines
    return outputs


def run_repair(workspace: Workspace, as_of: str | datetime) -> DataFrame:
    """Publish the mended tables, then the strict run's ledger rows, which are returned."""
    workspace.publish_next(lambda tables: repaired(workspace, tables))
    result = strict.run_reconcile_strict(workspace, as_of)
    if result.appended is None:
        broken = [row["check_name"] for row in result.counts.filter("violations > 0").collect()]
        raise StillBroken(", ".join(broken))
    return result.appended
