"""Load the raw tables: check declared sizes, quarantine rows that break
them, and write typed, conformed tables clustered by their lookup key.

Sizes are checked on the raw values before any cast or trim.  Copies of a
statement line are identical, so a row's verdict is a per-row test and the
quarantine needs no join.  Kept lines and orders are range-partitioned and
sorted by (code, supplier), the ledger by line id, so the main job's joins
read tight row groups.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stmtrecon.operators.checks import bounds_failure_names
from stmtrecon.operators.layout import cluster_table
from stmtrecon.plans.strict import STRICT_CHECKS
from stmtrecon.sources.schemas import LEDGER, LINES, ORDERS, STATUS, SUPPLIERS, TABLE_NAMES
from stmtrecon.sources.tables import TableSet, conform, one_per_id

CLUSTER_KEYS = {
    LINES: ["record_locator", "supplier_id", "id"],
    ORDERS: ["record_locator", "supplier_id", "id"],
    LEDGER: ["hotel_statement_id", "id"],
    SUPPLIERS: ["id"],
    STATUS: ["id"],
}


def split_by_bounds(raw: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(kept raw rows, quarantined raw rows with a ``failed_columns`` array)."""
    flagged = raw.withColumn("failed_columns", bounds_failure_names(table))
    quarantined = flagged.filter(F.size("failed_columns") > 0)
    kept = flagged.filter(F.size("failed_columns") == 0).drop("failed_columns")
    return kept, quarantined


@dataclass
class IngestResult:
    summary: DataFrame
    tables: TableSet


def run_ingest(base: TableSet, out_dir: str) -> IngestResult:
    """Write quarantine, clustered tables and key-check reports under ``out_dir``.

    ``reports/<check>`` holds the violating rows, ``reports/key_checks`` their counts.

    Returns the per-table counts and a :class:`TableSet` over the written
    tables, ready for the jobs.
    """
    spark = base.spark
    out = out_dir.rstrip("/")
    counts = []
    clean = base
    for name in TABLE_NAMES:
        raw = base.raw(name)
        rows_read = raw.count()
        kept, quarantined = split_by_bounds(raw, name)
        quarantined.write.mode("errorifexists").parquet(f"{out}/quarantine/{name}")
        conformed = conform(kept)
        if name == LINES:
            conformed = one_per_id(conformed)
        written = cluster_table(
            conformed, CLUSTER_KEYS[name], f"{out}/tables/{name}", rows=rows_read
        )
        clean = clean.with_paths(name, [f"{out}/tables/{name}"])
        # Counts of written Parquet come from file footers, not a data scan.
        counts.append(
            (
                name,
                rows_read,
                written.count(),
                spark.read.parquet(f"{out}/quarantine/{name}").count(),
            )
        )
    # Keys are checked on the raw rows: conforming would hide repeated ids.
    violations = []
    for name, check in STRICT_CHECKS.items():
        path = f"{out}/reports/{name}"
        check(base).write.mode("errorifexists").parquet(path)
        violations.append((name, spark.read.parquet(path).count()))
    report = spark.createDataFrame(violations, "check_name string, violations bigint")
    report.write.mode("errorifexists").parquet(f"{out}/reports/key_checks")
    summary = spark.createDataFrame(
        counts, "table_name string, rows_read bigint, rows_kept bigint, rows_quarantined bigint"
    )
    return IngestResult(summary, clean)
