"""Physical layout: rewrite a table compacted and sorted by its lookup key.

Parquet has no indexes; instead rows sorted by the join key give tight
min/max statistics per row group, so filters and runtime Bloom filters on
the key skip most of the file, and range partitioning makes files of similar
size with disjoint key ranges.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Target rows per output file; a row of these tables is about 100 bytes, so
# files land near 100-200 MB.
ROWS_PER_FILE = 2_000_000


def cluster_table(
    df: DataFrame,
    keys: list[str],
    path: str,
    rows_per_file: int = ROWS_PER_FILE,
    rows: int | None = None,
) -> DataFrame:
    """Write ``df`` range-partitioned and sorted by ``keys``; return the new table.

    The file count comes from the row count (``rows`` when the caller knows
    an upper bound, else counted), so files are few and of similar size at
    any scale.  Rows and values are unchanged.  End ``keys`` with a unique
    column, so that rows with one repeated key can spread over files.
    """
    if rows is None:
        rows = df.count()
    files = max(1, math.ceil(rows / rows_per_file))
    (
        df.repartitionByRange(files, *keys)
        .sortWithinPartitions(*keys)
        .write.mode("errorifexists")
        .parquet(path)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Orders in buckets by these columns meet the pending lines without a shuffle.
BUCKET_KEYS = ["record_locator", "supplier_id"]


def write_buckets(df: DataFrame, keys: list[str], buckets: int, path: str) -> str:
    """Write ``df`` hashed by ``keys`` into ``buckets``; return the table's name.

    A join on exactly ``keys`` then reads matching buckets together and shuffles
    only the other side, provided that there are no fewer buckets than
    ``spark.sql.shuffle.partitions``.  One task writes each bucket as one file.
    """
    name = f"buckets_{uuid.uuid4().hex}"
    parted = df.repartition(buckets, *keys)
    parted.write.bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(name)
    return name


def open_buckets(spark: SparkSession, schema: T.StructType, keys: list[str], buckets: int, path: str) -> str:
    """Name a table that :func:`write_buckets` wrote in an earlier session."""
    name, location = f"buckets_{uuid.uuid4().hex}", path.replace("\\", "\\\\").replace("'", "\\'")
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({', '.join(keys)}) "
        f"SORTED BY ({', '.join(keys)}) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    return name
