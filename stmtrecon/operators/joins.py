"""Join helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stmtrecon.sources.workspace import checkpointed

# Dimension tables are broadcast only below this many rows.  The supplier
# table grows slowly with the business (thousands of hotels per unit of
# scale), so at very large scale it falls back to a shuffled join, which the
# adaptive executor may still turn into a broadcast from measured sizes.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast of ``df`` only after checking it has at most ``max_rows``.

    The check reads at most ``max_rows + 1`` rows of the (narrow, projected)
    side, so it is cheap both when the side is small and when it is not.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


#: A key is heavy if it holds more than one in this many rows, so there are fewer such keys.
HEAVY_SHARE = 1_000
#: Parts that the rows of a heavy key are spread over.
SALTS = 200


def join_dimension(
    rows: DataFrame, dimension: DataFrame, key: str, spread_by: str, stored: bool = False, max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Inner join with a dimension that holds each ``key`` once.

    It is broadcast if small.  Otherwise both sides shuffle, with the rows of
    heavy keys spread by a hash of ``spread_by`` and their few dimension rows
    repeated for each part.  ``rows`` are then read twice, so they are
    checkpointed unless they are ``stored`` already.
    """
    if dimension.limit(max_rows + 1).count() <= max_rows:
        return rows.join(F.broadcast(dimension), key)
    rows = rows if stored else checkpointed(rows)
    least = rows.count() // HEAVY_SHARE
    counts = rows.filter(F.col(key).isNotNull()).groupBy(key).count()
    heavy = F.col(key).isin([row[key] for row in counts.filter(F.col("count") > least).select(key).collect()])
    part = F.when(heavy, F.pmod(F.xxhash64(spread_by), F.lit(SALTS))).otherwise(0).cast("int")
    parts = F.when(heavy, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    copies = dimension.withColumn("_part", F.explode(parts))
    return rows.withColumn("_part", part).join(copies, [key, "_part"]).drop("_part")
