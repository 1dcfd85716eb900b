"""Reading inputs and storing intermediate tables where every executor sees them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stmtrecon.sources.workspace import new_run_dir

NO_ID = -(2**63)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    The result has no lineage: lost executors cost nothing, and plans that use
    it twice read it twice instead of computing it twice.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def placed(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """``doc`` and ``version``, a key of each text that survives recomputation.

    ``doc`` is the id, with null ids before all others; ``version`` tells
    different texts with one id apart.  Rows equal in both are copies.
    """
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
        F.xxhash64("text").alias("version"),
        *columns,
    )


def doc_id() -> Column:
    """The id that :func:`placed` made ``doc`` from."""
    return F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc_id")
