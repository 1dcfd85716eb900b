"""Streaming scans of landing folders under the fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stmtrecon.sources.schemas import SCHEMAS


def read_landing(
    spark: SparkSession, landing_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream of the rows of ``<table>.parquet`` and every ``<table>-*.parquet`` in ``landing_dir``."""
    root = landing_dir.rstrip("/")
    reader = spark.readStream.schema(SCHEMAS[table]).option("basePath", root)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{root}/{table}{{,-*}}.parquet")


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"
