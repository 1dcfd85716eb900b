"""Take over another agency's books, kept in the older layout.

Its open lines are settled by the older job, the tables are migrated, and the
main job goes on with them.  Each step works on what the one before published.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stmtrecon.plans import final, legacy, migrate
from stmtrecon.sources.schemas import FINAL_LEDGER_COLUMNS, LEDGER, LINES, ORDERS
from stmtrecon.sources.workspace import Workspace

AGENCY_FILES = {LINES: "agency_statement", ORDERS: "agency_order", LEDGER: "agency_ledger"}


def run_take_over(workspace: Workspace, as_of: str | datetime) -> DataFrame:
    """The whole ledger afterwards; ``stage`` tells which step added a row.

    When a line blocks the older job, nothing is written and no rows return.
    """

    def last_id() -> int:
        last = workspace.current().raw(LEDGER).agg(F.max("id")).first()[0]
        return -(2**63) if last is None else last

    earlier = last_id()
    try:
        legacy.run_reconcile_legacy(workspace, as_of)
    except legacy.LegacyRunBlocked:
        return workspace.appended().select(*FINAL_LEDGER_COLUMNS, F.lit("").alias("stage"))
    settled = last_id()
    migrate.run_migration(workspace)
    final.run_reconcile_all(workspace, as_of)
    stage = F.when(F.col("id") <= earlier, "earlier").when(F.col("id") <= settled, "legacy").otherwise("final")
    return workspace.current().ledger().select(*FINAL_LEDGER_COLUMNS, stage.alias("stage"))
