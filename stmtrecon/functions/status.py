"""The five outcome codes of a reconciliation decision."""

from __future__ import annotations

from enum import IntEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Status(IntEnum):
    """Outcome of deciding one statement line.

    A line or order that no ledger row names has no code; views show it as
    ``PENDING``.
    """

    CHECKOUT_PENDING = 1
    WRONG_CURRENCY = 2
    ERROR_TOLERANCE = 3
    NOT_FOUND = 4
    CONCILIATED = 5


PENDING = "PENDING"

# Readable labels printed in decision traces, one per outcome code.
LABELS = {
    Status.CHECKOUT_PENDING: "Checkout Pending",
    Status.WRONG_CURRENCY: "Wrong Currency",
    Status.ERROR_TOLERANCE: "Error Tolerance",
    Status.NOT_FOUND: "Not Found",
    Status.CONCILIATED: "Conciliated",
}


def status_dimension_literal(spark: SparkSession) -> DataFrame:
    """The five (id, name) pairs as a small literal relation."""
    return spark.createDataFrame(
        [(int(s), s.name) for s in Status], "id int, name string"
    )


def name_of(code: Column) -> Column:
    """Outcome name of a status code column; NULL for unknown codes."""
    expr = F.lit(None).cast("string")
    for s in Status:
        expr = F.when(code == int(s), F.lit(s.name)).otherwise(expr)
    return expr


def label_of(code: Column) -> Column:
    """Readable label of a status code column; NULL for unknown codes."""
    expr = F.lit(None).cast("string")
    for s, text in LABELS.items():
        expr = F.when(code == int(s), F.lit(text)).otherwise(expr)
    return expr
