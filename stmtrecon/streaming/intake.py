"""Continuous intake of statement lines.

Each arriving line is checked against the declared column sizes on its raw
values, conformed, and de-duplicated by id across the whole stream (a
re-delivered copy is stored once however late it comes; the ids seen so far
live in the state store, partitioned by id).  Rows that break a size go to a
quarantine table with the names of the failing columns; the rest are
appended to the clean lines table.  The result does not depend on arrival
order or batch sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stmtrecon.operators.checks import bounds_failure_names
from stmtrecon.sources.schemas import LINES, SCHEMAS
from stmtrecon.sources.tables import conform
from stmtrecon.sources.workspace import write_once
from stmtrecon.streaming.sources import batch_folder, read_landing


def clean_line_stream(raw: DataFrame) -> DataFrame:
    """Raw line stream -> conformed, de-duplicated rows with ``failed_columns``."""
    flagged = raw.withColumn("failed_columns", bounds_failure_names(LINES))
    return conform(flagged).dropDuplicates(["id"])


def start_line_intake(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start the intake query; returns the StreamingQuery.

    ``out_dir`` receives ``lines/``, ``quarantine/`` and ``_checkpoint/``.
    """
    out = out_dir.rstrip("/")
    stream = clean_line_stream(read_landing(spark, landing_dir, LINES, files_per_batch))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        kept = batch.filter(F.size("failed_columns") == 0).drop("failed_columns")
        bad = batch.filter(F.size("failed_columns") > 0)
        write_once(kept, batch_folder(f"{out}/lines", batch_id))
        write_once(bad, batch_folder(f"{out}/quarantine", batch_id))
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", f"{out}/_checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def clean_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean lines table the intake has written so far."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/lines").select(*SCHEMAS[LINES].fieldNames())


def run_line_intake(
    spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Process everything in ``landing_dir`` now and return the clean lines."""
    query = start_line_intake(spark, landing_dir, out_dir, files_per_batch)
    query.awaitTermination()
    return clean_lines(spark, out_dir)
