"""The standing list of undecided lines that runs hand on to each other.

Every run publishes the lines it could not decide (their hotel is unknown, or a
ledger row without a line id blocks all lines) together with the list of files
it has read.  The next run takes these lines and those in files that are new
since, instead of comparing all lines ever received with the ledger.

That holds as long as files are only added.  If a file of the lines or of the
original ledger was changed or removed, decisions may have gone with it, and the
next run looks at all lines again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stmtrecon.operators.joins import broadcast_if_small
from stmtrecon.operators.matching import unnamed_lines
from stmtrecon.sources.schemas import LEDGER, LINES
from stmtrecon.sources.tables import TableSet, conform, read_raw
from stmtrecon.sources.workspace import Workspace, checkpointed

WAITING_LINES = "waiting_lines"
FILES_READ = "files_read"


def table_files(workspace: Workspace, tables: TableSet) -> DataFrame:
    """The files of the lines and of the ledger that runs append to, with size and age."""
    appended = set(workspace.appended_paths())
    ledger = [path for path in tables.paths[LEDGER] if path not in appended]
    found = None
    for name, paths in ((LINES, [*tables.paths[LINES], *tables.changes.get(LINES, ())]), (LEDGER, ledger)):
        files = tables.spark.read.format("binaryFile").load(paths)  # lists them; their content is not read
        files = files.select(F.lit(name).alias("table_name"), "path", "length", "modificationTime")
        found = files if found is None else found.unionByName(files)
    return found


def new_line_files(before: DataFrame, now: DataFrame) -> list[str] | None:
    """Files of lines added since; ``None`` if any file was changed or removed."""
    both = before.withColumn("was", F.lit(1)).unionByName(now.withColumn("was", F.lit(0)))
    changed = both.groupBy(*now.columns).agg(F.max("was").alias("was"), F.count("*").alias("n")).where("n = 1")
    rows = changed.select("table_name", "path", "was").collect()  # only files that differ
    if any(r.was for r in rows):
        return None
    return [r.path for r in rows if r.table_name == LINES]


def all_lines(workspace: Workspace, tables: TableSet) -> DataFrame:
    """The lines in files, copies included, and waiting ones that arrived as a stream.

    Those are in no file; other waiting lines count as they stand in the files now.
    """
    lines, held = tables.lines_with_copies(), workspace.latest(WAITING_LINES)
    if not held:
        return lines
    waiting = read_raw(tables.spark, LINES, [held])
    return lines.unionByName(waiting.join(lines.select("id"), "id", "left_anti"))


def open_work(workspace: Workspace, tables: TableSet) -> tuple[DataFrame, DataFrame]:
    """All lines that no ledger row names, stored, and the files that they come from."""
    files = checkpointed(table_files(workspace, tables))
    held, before = workspace.latest(WAITING_LINES), workspace.latest(FILES_READ)
    added = new_line_files(tables.spark.read.parquet(before), files) if before and held else None
    ledger = tables.ledger()
    if added is None:
        return checkpointed(unnamed_lines(all_lines(workspace, tables), ledger)), files
    waiting = read_raw(tables.spark, LINES, [held])
    lines = waiting.unionByName(conform(read_raw(tables.spark, LINES, added))) if added else waiting
    # The ledger is looked up for these lines alone, without shuffling all of it.
    ids = broadcast_if_small(lines.select(F.col("id").alias("hotel_statement_id")).distinct())
    return checkpointed(unnamed_lines(lines, ledger.join(ids, "hotel_statement_id", "left_semi"))), files


def without_hotel(work: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Lines whose hotel is missing or unknown, which a run cannot decide."""
    known = broadcast_if_small(suppliers.select(F.col("id").alias("supplier_id")))
    return work.join(known, "supplier_id", "left_anti").select(*work.columns)
