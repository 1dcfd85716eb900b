"""Move lines and orders settled long ago out of the working tables.

The ledger stays whole, so later runs still know that an archived line is
decided and an archived order used up.  Archive and remaining tables are
published together: every row is in exactly one of them at any time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stmtrecon.functions.rules import as_of_literal
from stmtrecon.plans.followup import awaits_checkout
from stmtrecon.sources.schemas import LINES, ORDERS
from stmtrecon.sources.tables import TableSet
from stmtrecon.sources.workspace import Workspace, checkpointed, new_run_dir

ARCHIVED = {LINES: "archived_lines", ORDERS: "archived_orders"}
ENTITY = {LINES: "line", ORDERS: "order"}


def settled_before(ledger: DataFrame, column: str, before: Column) -> DataFrame:
    """(id, settled) of lines or orders that only ledger rows from before then name.

    A naming row without a date keeps them, as does a line's latest row if it
    waits for a check-out, since the line will be decided again.
    """
    named = ledger.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("id"))
    found = named.agg(
        F.max("created").alias("settled"),
        F.bool_or(F.col("created").isNull()).alias("undated"),
        F.max_by(awaits_checkout(), "id").alias("waits"),
    ).filter((F.col("settled") < before) & ~F.col("undated"))
    if column == "hotel_statement_id":
        found = found.filter(~F.col("waits"))
    return found.select("id", "settled")


def run_archive(workspace: Workspace, before: str | datetime) -> DataFrame:
    """Publish the archive's new part and what remains; return what was moved."""
    limit = as_of_literal(before)

    def split(tables: TableSet) -> dict[str, DataFrame | str]:
        outputs: dict[str, DataFrame | str] = {}
        for name, column, rows in (
            (LINES, "hotel_statement_id", tables.lines_with_copies()),
            (ORDERS, "payment_order_id", tables.orders()),
        ):
            settled = checkpointed(settled_before(tables.ledger(), column, limit))
            moved = rows.join(settled, "id").withColumn("settled_month", F.date_format("settled", "yyyy-MM"))
            path = new_run_dir(workspace.spark, ARCHIVED[name])
            # One file or a few for each month, however many rows a month has.
            moved.hint("rebalance", "settled_month").write.partitionBy("settled_month").parquet(path)
            outputs[ARCHIVED[name]] = path
            outputs[name] = rows.join(settled, "id", "left_anti")
        return outputs

    version, moved = workspace.publish_next(split), None
    for name, entity in ENTITY.items():
        rows = workspace.spark.read.schema("id bigint, settled timestamp_ntz").parquet(f"{version}/{ARCHIVED[name]}")
        rows = rows.select(F.lit(entity).alias("entity"), "id", "settled").dropDuplicates(["id"])
        moved = rows if moved is None else moved.unionByName(rows)
    return moved
