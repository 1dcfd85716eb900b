"""Column statistics of tables: rows, NULLs, distinct values and range.

Stands in for a database's statistics gathering.  The exact form counts
distinct values from (column, value) pairs that are de-duplicated map-side.
The approximate form keeps one row of *parts* for each batch of data: counts,
smallest and largest values, and a sketch of the distinct values of every
column.  Parts merge, so a table's profile stays up to date by reading only
the rows that are new, and is the form to use at cluster scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sketches of 2^12 registers: 1.6 % relative standard error, 2 KB for each column.
SKETCH_BITS = 12


def _per_column(stats: DataFrame, names: list[str], distinct: list[Column] | None = None) -> DataFrame:
    """One row for each column from ``_rows`` and ``_n``, ``_lo`` and ``_hi`` of each."""
    columns = [
        F.struct(
            F.lit(i).alias("_i"),
            F.lit(name).alias("column_name"),
            F.col("_rows").alias("rows"),
            (F.col("_rows") - F.col(f"_n{i}")).alias("nulls"),
            (distinct[i] if distinct else F.lit(0)).cast("bigint").alias("distinct_values"),
            F.col(f"_lo{i}").cast("string").alias("min_value"),
            F.col(f"_hi{i}").cast("string").alias("max_value"),
        )
        for i, name in enumerate(names)
    ]
    return stats.select(F.inline(F.array(*columns)))


def _ranges(names: list[str]) -> list[Column]:
    return [F.count(F.lit(1)).alias("_rows")] + [
        agg
        for i, name in enumerate(names)
        for agg in (F.count(name).alias(f"_n{i}"), F.min(name).alias(f"_lo{i}"), F.max(name).alias(f"_hi{i}"))
    ]


def table_profile(raw: DataFrame) -> DataFrame:
    """One row for each column: ``column_name``, ``rows``, ``nulls``,
    ``distinct_values``, ``min_value`` and ``max_value`` (as text).

    Exact.  Strings compare as stored (case and spaces matter), by code point.
    """
    names = raw.columns
    values = F.array(*[F.struct(F.lit(i).alias("_i"), F.col(c).cast("string").alias("_v")) for i, c in enumerate(names)])
    pairs = raw.select(F.inline(values)).filter(F.col("_v").isNotNull())
    distinct = pairs.distinct().groupBy("_i").agg(F.count("*").alias("_distinct"))
    return (
        _per_column(raw.agg(*_ranges(names)), names)
        .join(F.broadcast(distinct), "_i", "left")  # one row for each column
        .withColumn("distinct_values", F.coalesce("_distinct", F.lit(0)).cast("bigint"))
        .drop("_i", "_distinct")
    )


def profile_parts(raw: DataFrame) -> DataFrame:
    """The statistics of some rows of a table as one row that merges with others."""
    # Sketches pass over empty text, so every value gets a first character.
    sketches = [
        F.hll_sketch_agg(F.concat(F.lit("="), F.col(name).cast("string")), SKETCH_BITS).alias(f"_s{i}")
        for i, name in enumerate(raw.columns)
    ]
    return raw.agg(*_ranges(raw.columns), *sketches)


def merged_parts(parts: DataFrame) -> DataFrame:
    """Several rows of :func:`profile_parts` of the same table as one."""
    merge = {"_r": F.sum, "_n": F.sum, "_l": F.min, "_h": F.max, "_s": F.hll_union_agg}
    return parts.agg(*[merge[name[:2]](name).alias(name) for name in parts.columns])


def profile_of(parts: DataFrame, names: list[str]) -> DataFrame:
    """:func:`table_profile` from parts, with estimated distinct values.

    ``names`` are the columns of the table.
    """
    distinct = [F.coalesce(F.hll_sketch_estimate(f"_s{i}"), F.lit(0)) for i in range(len(names))]
    return _per_column(merged_parts(parts), names, distinct).drop("_i")
