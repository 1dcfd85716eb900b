"""Dense, ordered ids for appended rows, continuing those that exist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stmtrecon.operators.ranks import ranked
from stmtrecon.sources.workspace import checkpointed


def assign_ids(df: DataFrame, order: list[Column | str], start: Column, id_col: str = "id") -> DataFrame:
    """Add ``id_col`` = ``start`` + the row's 1-based rank by ``order``.

    ``order`` must tell all rows apart, so that ids do not depend on how the
    rows are partitioned.  The input is checkpointed first, since ranking
    reads it twice; that also cuts its lineage, so a lost executor recomputes
    nothing upstream.
    """
    rows = ranked(checkpointed(df), order, "_rank")
    return rows.withColumn(id_col, (start + F.col("_rank") + 1).cast("bigint")).drop("_rank")


def next_id_after(ledger: DataFrame) -> Column:
    """Largest existing ledger id, 0 when empty, as a one-shot scalar subquery."""
    return F.coalesce(ledger.select(F.max("id")).scalar(), F.lit(0).cast("bigint"))
