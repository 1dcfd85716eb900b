"""The nightly run up to the payment: decide, retry, then list what to pay.

Ledger rows and both lists are published together, so a run that stops pays
nothing, and one that is started again finds every published claim decided.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stmtrecon.functions.rules import as_of_literal
from stmtrecon.functions.status import Status
from stmtrecon.operators.audit import accepted_rows
from stmtrecon.operators.joins import broadcast_if_small
from stmtrecon.plans import final, followup
from stmtrecon.sources.tables import TableSet
from stmtrecon.sources.workspace import LEDGER_ROWS, Workspace, checkpointed

PAID = "paid_claims"
HELD = "held_claims"
#: Accepted ledger rows that name the order or line of a held claim, itself included.
CONFLICTS = "claim_conflicts"


def _named(rows: DataFrame) -> DataFrame:
    """One row for the order and one for the line that a ledger row names."""
    names = [
        F.struct(F.lit(kind).alias("entity"), F.col(column).alias("entity_id"))
        for kind, column in (("order", "payment_order_id"), ("line", "hotel_statement_id"))
    ]
    return rows.select(F.col("id").alias("ledger_id"), F.inline(F.array(*names))).filter(F.col("entity_id").isNotNull())


def conflicts(claims: DataFrame, ledger: DataFrame) -> DataFrame:
    """Accepted ledger rows that share an order or a line with a claim.

    Each row stands once for each order or line shared, never once for each pair.
    """
    keys = ["entity", "entity_id"]
    shared = _named(accepted_rows(ledger)).join(broadcast_if_small(_named(claims).select(*keys).distinct()), keys, "left_semi")
    shared = checkpointed(shared)
    several = shared.groupBy(*keys).agg(F.count("*").alias("rows")).filter("rows > 1").select(*keys)
    return shared.join(broadcast_if_small(several), keys, "left_semi")


def payment_lists(claims: DataFrame, ledger: DataFrame, orders: DataFrame) -> dict[str, DataFrame]:
    """Claims to pay, claims to hold back, and what those conflict with."""
    found = checkpointed(conflicts(claims, ledger))
    hotels = orders.select(F.col("id").alias("payment_order_id"), "supplier_id")
    hotels = hotels.join(broadcast_if_small(claims.select("payment_order_id").distinct()), "payment_order_id", "left_semi")
    claims = claims.join(hotels, "payment_order_id", "left").withColumnRenamed("id", "ledger_id")
    return {
        PAID: claims.join(found, "ledger_id", "left_anti"),
        HELD: claims.join(found, "ledger_id", "left_semi"),
        CONFLICTS: found,
    }


def run_payment(workspace: Workspace, as_of: str | datetime) -> str:
    """Decide new and due lines; publish their ledger rows and the payment lists."""
    clock = as_of_literal(as_of)

    def decide(tables: TableSet) -> dict[str, DataFrame]:
        outputs, _ = final.decided_work(workspace, tables, clock)
        first = checkpointed(outputs[LEDGER_ROWS])
        ledger = tables.ledger().unionByName(first, allowMissingColumns=True)
        second = checkpointed(followup.retried_rows(tables, ledger, clock))
        rows = first.unionByName(second)
        claims = rows.filter(F.col("status_id") == int(Status.CONCILIATED))
        ledger = ledger.unionByName(second, allowMissingColumns=True)
        return {**outputs, LEDGER_ROWS: rows, **payment_lists(claims, ledger, tables.orders())}

    return workspace.publish_next(decide)


def payment_totals(workspace: Workspace, version: str) -> DataFrame:
    """Per hotel and currency, what one run pays and what it holds back."""
    lists = {name: workspace.spark.read.parquet(f"{version}/{name}") for name in (PAID, HELD)}
    claims = lists[PAID].withColumn("pay", F.lit(True)).unionByName(lists[HELD].withColumn("pay", F.lit(False)))
    amount = F.col("conciliated_amount")

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0)).cast("decimal(20,2)")

    return claims.groupBy("supplier_id", F.col("conciliated_amount_currency").alias("currency")).agg(
        F.count_if("pay").alias("payments"),
        total(F.col("pay")).alias("amount"),
        F.count_if(~F.col("pay")).alias("held"),
        total(~F.col("pay")).alias("held_amount"),
    )
