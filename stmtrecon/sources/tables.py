"""Typed, conformed access to the five tables.

Raw tables arrive as fixed-width text would be stored: often right-padded with
spaces, sometimes empty.  Conforming removes trailing spaces (U+0020 only),
turns empty text into NULL and keeps everything else (leading spaces, case,
Unicode, numbers and timestamps) unchanged.  Statement lines may be delivered
twice as exact copies of the same id; conformed lines hold each id once.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stmtrecon.functions.rules import conform_text
from stmtrecon.sources.schemas import (
    LEDGER,
    LINES,
    ORDERS,
    SCHEMAS,
    STATUS,
    SUPPLIERS,
    TABLE_NAMES,
)


def read_raw(spark: SparkSession, name: str, paths: list[str] | tuple[str, ...]) -> DataFrame:
    """Scan one table's Parquet files under its fixed schema (no inference).

    Several paths are read as one table; a file lacking a column (for example
    ledger rows written without the legacy columns) yields NULL for it.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(*paths)


def conform(df: DataFrame) -> DataFrame:
    """Right-trim spaces and null empty text in every string column."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(conform_text(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def one_per_id(df: DataFrame) -> DataFrame:
    """Keep one row per id; rows that share an id are exact copies.

    The result is hash-partitioned on id, so a following join on id shuffles
    only the other side.  Filter before, since Spark moves no filter below it.
    """
    return df.dropDuplicates(["id"])


@dataclass(frozen=True)
class TableSet:
    """Where each of the five tables lives; every accessor returns a lazy plan.

    ``paths`` maps a table name to one or more Parquet paths.  The ledger is
    usually the original table plus the batches appended by later runs.
    ``changes`` maps a table name to rows that replace those with the same id.
    ``order_buckets`` names a table of all conformed orders in buckets, which is
    then read instead of their files.
    ``ledger_set_aside`` holds rows taken out of the ledger, whose ids stay taken.
    """

    spark: SparkSession
    paths: dict[str, tuple[str, ...]] = field(default_factory=dict)
    changes: dict[str, tuple[str, ...]] = field(default_factory=dict)
    ledger_set_aside: tuple[str, ...] = ()
    order_buckets: str | None = None

    @classmethod
    def from_dir(
        cls, spark: SparkSession, tables_dir: str, files: dict[str, str] | None = None
    ) -> "TableSet":
        """The five tables as ``<tables_dir>/<name>.parquet``.

        ``files`` names the file of a table that is not called like the table.
        """
        root = tables_dir.rstrip("/")
        files = files or {}
        return cls(spark, {n: (f"{root}/{files.get(n, n)}.parquet",) for n in TABLE_NAMES})

    def with_paths(self, name: str, paths: list[str] | tuple[str, ...]) -> "TableSet":
        new = dict(self.paths)
        new[name] = tuple(paths)
        return replace(self, paths=new)

    # Raw scans, typed but not conformed.
    def raw(self, name: str) -> DataFrame:
        rows = read_raw(self.spark, name, self.paths[name])
        if name in self.changes:
            changed = read_raw(self.spark, name, self.changes[name])
            rows = rows.join(changed.select("id"), "id", "left_anti").unionByName(changed)
        return rows

    # Conformed tables.
    def lines(self) -> DataFrame:
        """Conformed statement lines, one row per id."""
        return one_per_id(conform(self.raw(LINES)))

    def lines_with_copies(self) -> DataFrame:
        """Conformed statement lines as delivered, copies included.

        For plans whose result does not change with exact copies (semi and
        anti joins, min/max), this skips the shuffle that removing them costs.
        """
        return conform(self.raw(LINES))

    def orders(self) -> DataFrame:
        return self.spark.table(self.order_buckets) if self.order_buckets else conform(self.raw(ORDERS))

    def suppliers(self) -> DataFrame:
        return conform(self.raw(SUPPLIERS))

    def ledger(self) -> DataFrame:
        return conform(self.raw(LEDGER))

    def ids_given(self, ledger: DataFrame | None = None) -> DataFrame:
        """Ids of the ledger (or of ``ledger``) and of rows set aside from it."""
        ids = (self.ledger() if ledger is None else ledger).select("id")
        if not self.ledger_set_aside:
            return ids
        return ids.unionByName(read_raw(self.spark, LEDGER, self.ledger_set_aside).select("id"))

    def status(self) -> DataFrame:
        return conform(self.raw(STATUS))
