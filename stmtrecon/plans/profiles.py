"""Comparing the final and legacy profiles over the same data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stmtrecon.plans import final, legacy
from stmtrecon.sources.tables import TableSet


def profile_disagreement(tables: TableSet, as_of: str | datetime) -> DataFrame:
    """Lines on which the two profiles decide differently.

    ``final_status`` is the smallest code among the line's final decisions;
    ``legacy_status`` its legacy code (NULL when blocked or absent).  NULL
    differs from any value; two NULLs agree.
    """
    fin = (
        final.decisions(tables, as_of)
        .groupBy("hotel_statement_id")
        .agg(F.min("status_id").alias("final_status"))
    )
    leg = legacy.decisions(tables, as_of).select(
        "hotel_statement_id", F.col("status_id").alias("legacy_status")
    )
    both = fin.join(leg, "hotel_statement_id", "full")
    return both.filter(~F.col("final_status").eqNullSafe(F.col("legacy_status"))).select(
        "hotel_statement_id",
        F.col("final_status").cast("int").alias("final_status"),
        F.col("legacy_status").cast("int").alias("legacy_status"),
    )
