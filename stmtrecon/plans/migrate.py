"""Move the legacy tables to the final layout.

Statement locators and status columns go; each ledger row carries its
outcome as a status code.  Adding the code column without filling it would
make ledger rows decided before the migration vanish from the views, and
their lines show PENDING yet never be decided again.  Here the code is
back-filled from the row's status name by default; ``backfill=False``
reproduces that loss, and :func:`reopened_after_migration` lists
what that would reopen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stmtrecon.operators import checks
from stmtrecon.operators.joins import broadcast_if_small
from stmtrecon.sources.schemas import FINAL_LEDGER_COLUMNS, LEDGER, LINES, ORDERS, SCHEMAS
from stmtrecon.sources.tables import TableSet
from stmtrecon.sources.workspace import Workspace

STATUS_TABLE = "conciliation_status"


def migrated_ledger(ledger: DataFrame, status: DataFrame, backfill: bool = True) -> DataFrame:
    """Ledger in the final layout; a NULL code is filled from the status name
    when ``backfill`` is true (NULL when no name matches)."""
    if backfill:
        names = broadcast_if_small(
            status.select(F.col("id").alias("_code"), F.col("name").alias("status"))
        )
        ledger = ledger.join(names, "status", "left").withColumn(
            "status_id", F.coalesce(F.col("status_id"), F.col("_code"))
        )
    return ledger.select(*FINAL_LEDGER_COLUMNS)


def migrated_lines(lines: DataFrame) -> DataFrame:
    keep = [c for c in SCHEMAS[LINES].fieldNames() if c not in ("status", "statement_locator")]
    return lines.select(*keep)


def migrated_orders(orders: DataFrame) -> DataFrame:
    return orders.select(*[c for c in SCHEMAS[ORDERS].fieldNames() if c != "status"])


def reopened_after_migration(
    lines: DataFrame, orders: DataFrame, ledger: DataFrame, status: DataFrame
) -> DataFrame:
    """Settled lines and orders that a migration without backfill shows PENDING.

    Settled means the own status, trimmed, is not PENDING (NULL counts as
    settled).  Reported when no naming ledger row has a valid code;
    ``reprocessed`` is true when no ledger row names it at all (the final
    job will decide it again).
    """
    codes = broadcast_if_small(status.select(F.col("id").alias("status_id"), F.lit(1).alias("_valid")))
    flagged = ledger.join(codes, "status_id", "left").select(
        "hotel_statement_id", "payment_order_id", F.coalesce("_valid", F.lit(0)).alias("_valid")
    )

    def report(base: DataFrame, key: str, entity: str) -> DataFrame:
        per_key = (
            flagged.filter(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("id"))
            .agg(F.max("_valid").alias("_valid"))
        )
        settled = base.filter(
            F.col("status").isNull() | (F.trim(F.col("status")) != F.lit("PENDING"))
        ).select("id", "status")
        joined = settled.join(per_key, "id", "left")
        return joined.filter(F.coalesce(F.col("_valid"), F.lit(0)) == 0).select(
            F.lit(entity).alias("entity"),
            "id",
            F.col("status").alias("legacy_status"),
            F.col("_valid").isNull().alias("reprocessed"),
        )

    return report(lines, "hotel_statement_id", "line").unionByName(
        report(orders, "payment_order_id", "order")
    )


@dataclass
class Migration:
    ledger: DataFrame
    lines: DataFrame
    orders: DataFrame
    status: DataFrame
    upper_violations: DataFrame
    unique_violations: DataFrame
    reopened: DataFrame


def plan_migration(tables: TableSet, backfill: bool = True) -> Migration:
    lines, orders, ledger, status = tables.lines(), tables.orders(), tables.ledger(), tables.status()
    upper = checks.upper_code_violations(lines).select(
        F.lit("hotel_statement").alias("table_name"), "id", "record_locator"
    ).unionByName(
        checks.upper_code_violations(orders).select(
            F.lit("payment_order").alias("table_name"), "id", "record_locator"
        )
    )
    unique = checks.unique_code_violations(lines).select(
        F.lit("hotel_statement").alias("table_name"), "record_locator", "rows"
    ).unionByName(
        checks.unique_code_violations(orders).select(
            F.lit("payment_order").alias("table_name"), "record_locator", "rows"
        )
    )
    return Migration(
        ledger=migrated_ledger(ledger, status, backfill),
        lines=migrated_lines(lines),
        orders=migrated_orders(orders),
        status=status.select("id", "name"),
        upper_violations=upper,
        unique_violations=unique,
        reopened=reopened_after_migration(lines, orders, ledger, status),
    )


def run_migration(workspace: Workspace, backfill: bool = True) -> tuple[str, Migration]:
    """Write the final-layout tables and the three reports in one publish.

    Later jobs in the workspace run on the migrated tables.

    Code checks do not stop the migration; their violations are written as
    reports beside the tables.
    """
    plans: list[Migration] = []

    def decide(tables: TableSet) -> dict[str, DataFrame]:
        plans.append(plan := plan_migration(tables, backfill))
        return {
            LEDGER: plan.ledger,
            LINES: plan.lines,
            ORDERS: plan.orders,
            STATUS_TABLE: plan.status,
            "report_upper_locator": plan.upper_violations,
            "report_unique_locator": plan.unique_violations,
            "report_reopened": plan.reopened,
        }

    version = workspace.publish_next(decide)
    return version, plans[-1]
