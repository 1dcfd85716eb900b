"""The place of every row in a total order, without a task that sees all rows.

Rows are dealt out by ranges of the order and sorted within each range, so a
row's place is its place in its range plus the rows of all ranges before.  The
sorted rows are stored once with their range and place, and only the table of
range sizes, one row for each partition, is summed globally.  The work for a
row does not depend on how many ranges there are, and a busy key is cut like
any other, as long as the order tells its rows apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stmtrecon.sources.workspace import checkpointed

# monotonically_increasing_id holds the partition above these bits, the row within it below.
_ROW_BITS = 33


def ranked(rows: DataFrame, order: list[Column | str], name: str = "rank") -> DataFrame:
    """Add ``name``, each row's place in ``order``, counted from 0.

    Rows that tie get neighbouring places.  ``rows`` is read twice, once to
    find the ranges, so it should be a stored table or a plain scan.
    """
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = checkpointed(placed.withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", _ROW_BITS)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    within = F.col("_at").bitwiseAND((1 << _ROW_BITS) - 1)
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")  # one row for each partition
        .withColumn(name, F.col("_offset") + within)
        .drop("_at", "_part", "_offset")
    )
