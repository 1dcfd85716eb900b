"""Integrity checks, each returning the violating rows (empty when clean).

Parquet tables cannot enforce constraints, so every constraint of the table
definitions is a job here: primary and foreign keys, unique and upper-case
booking codes, and declared column sizes.  A strict run refuses to write
when any check finds a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stmtrecon.operators.joins import broadcast_if_small
from stmtrecon.sources.schemas import (
    ID_COLUMNS,
    MAX_ID,
    MAX_SMALL_CODE,
    SMALL_CODE_COLUMNS,
    TEXT_LIMITS,
)


def primary_key_violations(raw: DataFrame, key: str = "id") -> DataFrame:
    """Key values held by two or more raw rows, plus NULL if any row lacks one.

    Exact copies count: the key forbids them.  A hash aggregate with
    map-side combining.
    """
    counted = raw.groupBy(key).agg(F.count("*").alias("rows"))
    return counted.filter((F.col("rows") > 1) | F.col(key).isNull())


def foreign_key_violations(
    child: DataFrame, parent: DataFrame, column: str, parent_key: str = "id"
) -> DataFrame:
    """Child rows whose non-NULL ``column`` names no parent row, one per id.

    ``child`` may hold exact copies of a row: the anti join runs on the rows
    as they are and only the (few) violations are de-duplicated.  The parent
    key set is broadcast after a size check, otherwise both sides shuffle on
    the key.
    """
    keys = parent.select(F.col(parent_key).alias(column)).filter(F.col(column).isNotNull())
    return (
        child.select("id", column)
        .filter(F.col(column).isNotNull())
        .join(broadcast_if_small(keys), column, "left_anti")
        .select("id", column)
        .dropDuplicates(["id"])
    )


def unique_code_violations(rows: DataFrame) -> DataFrame:
    """Non-NULL booking codes carried by two or more distinct ids.

    Codes compare exactly (case matters); NULL codes may repeat.  Copies of
    the same id count once, so ``rows`` may include exact copies.
    """
    return (
        rows.filter(F.col("record_locator").isNotNull())
        .groupBy("record_locator")
        .agg(F.count_distinct("id").alias("rows"))
        .filter(F.col("rows") >= 2)
    )


def not_upper_case() -> Column:
    return F.col("record_locator") != F.upper("record_locator")


def upper_code_violations(rows: DataFrame) -> DataFrame:
    """Ids whose booking code differs from its full Unicode upper case."""
    return (
        rows.filter(not_upper_case())
        .select("id", "record_locator")
        .dropDuplicates(["id"])
    )


def flag_unknown(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """``child`` with a flag ``unknown``: its non-NULL ``column`` names no parent row."""
    keys = parent.select(F.col("id").alias(column)).filter(F.col(column).isNotNull()).distinct()
    known = broadcast_if_small(keys.withColumn("_known", F.lit(True)))
    unknown = F.col(column).isNotNull() & F.col("_known").isNull()
    return child.join(known, column, "left").withColumn("unknown", unknown).drop("_known")


def violation_counts(
    rows: DataFrame,
    primary_key: str,
    by_id: dict[str, Column] | None = None,
    by_row: dict[str, Column] | None = None,
    unique_code: str | None = None,
) -> DataFrame:
    """(check_name, violations) of several checks of one table, from one scan.

    Rows are grouped by id and, if ``unique_code`` names that check, by booking
    code in the same aggregate, which combines before the shuffle.  A code has
    two or more ids when its smallest and largest id differ.  ``by_id`` counts
    ids with a row that fails a test, ``by_row`` such rows.
    """
    by_id, by_row = by_id or {}, by_row or {}
    if unique_code is None:
        rows = rows.withColumn("record_locator", F.lit(None).cast("string"))
    sets = [["id"], ["record_locator"]] if unique_code else [["id"]]
    groups = rows.groupingSets(sets, "id", "record_locator").agg(
        F.grouping("id").alias("_of_code"),
        F.count("*").alias("_rows"),
        F.min("id").alias("_first"),
        F.max("id").alias("_last"),
        *[F.bool_or(test).alias(name) for name, test in by_id.items()],
        *[F.count_if(test).alias(name) for name, test in by_row.items()],
    )
    of_id = F.col("_of_code") == 0
    counts = {primary_key: F.count_if(of_id & ((F.col("_rows") > 1) | F.col("id").isNull()))}
    counts |= {name: F.count_if(of_id & F.col(name)) for name in by_id}
    counts |= {name: F.coalesce(F.sum(F.when(of_id, F.col(name))), F.lit(0)) for name in by_row}
    if unique_code:
        repeated = F.col("record_locator").isNotNull() & (F.col("_first") < F.col("_last"))
        counts[unique_code] = F.count_if(~of_id & repeated)
    totals = groups.agg(*[count.cast("bigint").alias(name) for name, count in counts.items()])
    return totals.unpivot([], list(counts), "check_name", "violations")


def _bounds_failures(table: str) -> list[tuple[str, Column]]:
    tests = []
    for name, limit in TEXT_LIMITS[table].items():
        tests.append((name, F.octet_length(F.rtrim(F.col(name))) > limit))
    for name in ID_COLUMNS[table]:
        tests.append((name, ~F.col(name).between(-MAX_ID, MAX_ID)))
    for name in SMALL_CODE_COLUMNS.get(table, ()):
        tests.append((name, ~F.col(name).between(-MAX_SMALL_CODE, MAX_SMALL_CODE)))
    return tests


def bounds_failure_names(table: str) -> Column:
    """Array of the names of the columns that break their declared size."""
    tests = _bounds_failures(table)
    if not tests:
        return F.array().cast("array<string>")
    return F.array_compact(
        F.array(*[F.when(test, F.lit(name)) for name, test in tests])
    )


def bounds_violations(raw: DataFrame, table: str) -> DataFrame:
    """(id, column) for every raw value too long or too large for its column.

    Text is measured in UTF-8 bytes after trailing spaces are removed; ids
    hold at most ten digits; NULL passes.  Rows are filtered before the
    explode and the de-duplication, so only violations are shuffled.
    """
    tests = _bounds_failures(table)
    if not tests:
        return raw.select(F.col("id").cast("bigint"), F.lit(None).cast("string").alias("column")).limit(0)
    any_failure = reduce(lambda a, b: a | b, [F.coalesce(t, F.lit(False)) for _, t in tests])
    return (
        raw.filter(any_failure)
        .select(F.col("id").cast("bigint").alias("id"), F.explode(bounds_failure_names(table)).alias("column"))
        .dropDuplicates(["id", "column"])
    )


def orphan_ledger_rows(ledger: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Ledger rows naming a line or an order that does not exist.

    Two anti joins on the ledger's narrow key columns (copies on the other
    side do not change an anti join, so lines are not de-duplicated), then a
    full join of the two small violation sets.
    """
    line_ids = lines.select(F.col("id").alias("hotel_statement_id"))
    order_ids = orders.select(F.col("id").alias("payment_order_id"))
    no_line = (
        ledger.select("id", "hotel_statement_id")
        .filter(F.col("hotel_statement_id").isNotNull())
        .join(line_ids, "hotel_statement_id", "left_anti")
        .select("id", F.lit(True).alias("_line"))
    )
    no_order = (
        ledger.select("id", "payment_order_id")
        .filter(F.col("payment_order_id").isNotNull())
        .join(order_ids, "payment_order_id", "left_anti")
        .select("id", F.lit(True).alias("_order"))
    )
    both = no_line.join(no_order, "id", "full")
    missing = (
        F.when(F.col("_line").isNotNull() & F.col("_order").isNotNull(), F.lit("both"))
        .when(F.col("_line").isNotNull(), F.lit("line"))
        .otherwise(F.lit("order"))
    )
    return both.select("id", missing.alias("missing"))


def ledger_null_line_ids(ledger: DataFrame) -> DataFrame:
    """Ledger rows without a line id; each blocks the final job entirely."""
    return ledger.filter(F.col("hotel_statement_id").isNull()).select(
        "id", "payment_order_id", "status_id"
    )


def duplicate_claims(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders claimed by two or more distinct lines (same supplier, exact code).

    Lines are grouped by (code, supplier) first, so orders meet only the few
    keys that repeat, and no pair of a line and an order is built.
    """
    key = ["record_locator", "supplier_id"]
    repeated = (
        lines.filter(F.col("record_locator").isNotNull() & F.col("supplier_id").isNotNull())
        .groupBy(*key)
        .agg(F.sort_array(F.collect_set("id")).alias("line_ids"))
        .filter(F.size("line_ids") >= 2)
    )
    return orders.join(repeated, key).select(
        F.col("id").alias("payment_order_id"), F.size("line_ids").cast("bigint").alias("lines"), "line_ids"
    )


def duplicate_ledger_decisions(ledger: DataFrame) -> DataFrame:
    """Lines named by two or more ledger rows, with their ids and codes in id order.

    Counting combines map-side; only the few repeated lines collect arrays.
    """
    named = ledger.filter(F.col("hotel_statement_id").isNotNull()).select(
        "hotel_statement_id", "id", "status_id"
    )
    repeated = (
        named.groupBy("hotel_statement_id")
        .agg(F.count("*").alias("decisions"))
        .filter(F.col("decisions") >= 2)
        .select("hotel_statement_id")
    )
    grouped = (
        named.join(repeated, "hotel_statement_id", "left_semi")
        .groupBy("hotel_statement_id")
        .agg(
            F.count("*").alias("decisions"),
            F.sort_array(F.collect_list(F.struct("id", "status_id"))).alias("_rows"),
        )
    )
    return grouped.select(
        "hotel_statement_id",
        "decisions",
        F.transform("_rows", lambda r: r["id"]).alias("ledger_ids"),
        F.transform("_rows", lambda r: r["status_id"]).alias("status_ids"),
    )


def legacy_status_drift(lines: DataFrame, ledger: DataFrame, status: DataFrame) -> DataFrame:
    """Lines whose own status disagrees with what the ledger records for them.

    The ledger's view of a line is the outcome of its naming row with the
    largest id (the dimension name of its code, else its own status text),
    or PENDING when no row names it.
    """
    names = broadcast_if_small(
        status.select(F.col("id").alias("status_id"), F.col("name").alias("_name"))
    )
    latest = (
        ledger.filter(F.col("hotel_statement_id").isNotNull())
        .join(names, "status_id", "left")
        .select(
            "hotel_statement_id",
            "id",
            F.coalesce(F.col("_name"), F.col("status")).alias("_outcome"),
        )
        .groupBy("hotel_statement_id")
        .agg(F.max_by("_outcome", "id").alias("_outcome"), F.lit(True).alias("_named"))
    )
    joined = lines.select(F.col("id").alias("hotel_statement_id"), "status").join(
        latest, "hotel_statement_id", "left"
    )
    line_status = F.trim(F.col("status"))
    ledger_status = F.when(F.col("_named").isNull(), F.lit("PENDING")).otherwise(F.col("_outcome"))
    out = joined.select(
        "hotel_statement_id",
        line_status.alias("line_status"),
        ledger_status.alias("ledger_status"),
    )
    differs = (
        F.col("line_status").isNull()
        | F.col("ledger_status").isNull()
        | (F.col("line_status") != F.col("ledger_status"))
    )
    return out.filter(differs)
