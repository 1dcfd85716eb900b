"""Running outcome counts as ledger rows are appended.

The ledger stream joins the fixed five-row status dimension (stream-static
join, broadcast), and a complete-mode aggregate keeps one small state row
per outcome.  Each batch writes the whole current result into its own
folder, once; readers take the newest.  A restart resumes from the checkpointed
state, so no row is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stmtrecon.operators.views import ledger_view
from stmtrecon.sources.schemas import LEDGER
from stmtrecon.sources.tables import conform
from stmtrecon.sources.workspace import write_once
from stmtrecon.streaming.sources import batch_folder, read_landing


def outcome_counts(ledger_stream: DataFrame, status: DataFrame) -> DataFrame:
    view = ledger_view(conform(ledger_stream), status)
    return view.groupBy("status").agg(
        F.count("*").alias("decisions"),
        F.sum("adjustment_amount").cast("decimal(20,2)").alias("adjustment_sum"),
        F.max("created").alias("last_created"),
    )


def start_ledger_monitor(
    spark: SparkSession,
    landing_dir: str,
    status: DataFrame,
    out_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    out = out_dir.rstrip("/")
    counts = outcome_counts(read_landing(spark, landing_dir, LEDGER, files_per_batch), status)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, batch_folder(f"{out}/counts", batch_id))

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{out}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete result the monitor has written."""
    all_batches = spark.read.parquet(f"{out_dir.rstrip('/')}/counts")
    newest = all_batches.select(F.max("batch_id")).scalar()
    return all_batches.filter(F.col("batch_id") == newest).select(
        "status", "decisions", "adjustment_sum", "last_created"
    )


def run_ledger_monitor(
    spark: SparkSession,
    landing_dir: str,
    status: DataFrame,
    out_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    query = start_ledger_monitor(spark, landing_dir, status, out_dir, files_per_batch)
    query.awaitTermination()
    return latest_counts(spark, out_dir)
