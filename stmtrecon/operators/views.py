"""Status views: the ledger with outcome names, and lines and orders with
their current outcome (or PENDING).

The views do not de-duplicate: two ledger rows for one line or order give
two view rows.  :func:`register_views` publishes them as named temporary
views for SQL users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stmtrecon.functions.rules import later_modified
from stmtrecon.functions.status import PENDING
from stmtrecon.operators.joins import broadcast_if_small
from stmtrecon.sources.schemas import LINES, ORDERS, SCHEMAS

LEDGER_VIEW_COLUMNS = (
    "id",
    "hotel_statement_id",
    "payment_order_id",
    "conciliated_amount",
    "conciliated_amount_currency",
    "adjustment_amount",
    "adjustment_amount_currency",
    "status",
    "created",
    "modified",
)


def ledger_view(ledger: DataFrame, status: DataFrame) -> DataFrame:
    """Ledger rows whose code names a dimension row, with that name.

    Rows with a NULL or unknown code drop out, even when their legacy status
    text is filled.  The five-row dimension is broadcast.
    """
    names = broadcast_if_small(
        status.select(F.col("id").alias("status_id"), F.col("name").alias("_name"))
    )
    return (
        ledger.drop("status")
        .join(names, "status_id", "inner")
        .withColumnRenamed("_name", "status")
        .select(*LEDGER_VIEW_COLUMNS)
    )


def _with_outcome(base: DataFrame, view: DataFrame, key: str, columns: list[str]) -> DataFrame:
    decisions = view.select(
        F.col(key).alias("id"),
        F.col("status").alias("_status"),
        F.col("modified").alias("_modified"),
    ).filter(F.col("id").isNotNull())
    joined = base.join(decisions, "id", "left")
    out = []
    for c in columns:
        if c == "status":
            out.append(F.coalesce(F.col("_status"), F.lit(PENDING)).alias("status"))
        elif c == "modified":
            out.append(later_modified(F.col("modified"), F.col("_modified")).alias("modified"))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def line_status_view(lines: DataFrame, view: DataFrame) -> DataFrame:
    """Each line with its outcome, or PENDING, and the later modified time.

    ``modified`` is NULL when the line's own is NULL.
    """
    columns = [c for c in SCHEMAS[LINES].fieldNames() if c != "statement_locator"]
    return _with_outcome(lines, view, "hotel_statement_id", columns)


def order_status_view(orders: DataFrame, view: DataFrame) -> DataFrame:
    """Each order with its outcome, or PENDING, from rows carrying its id."""
    return _with_outcome(orders, view, "payment_order_id", SCHEMAS[ORDERS].fieldNames())


def register_views(lines: DataFrame, orders: DataFrame, ledger: DataFrame, status: DataFrame) -> None:
    """Register the three views as ``ledger_view``, ``line_status_view`` and
    ``order_status_view`` for SQL."""
    view = ledger_view(ledger, status)
    view.createOrReplaceTempView("ledger_view")
    line_status_view(lines, view).createOrReplaceTempView("line_status_view")
    order_status_view(orders, view).createOrReplaceTempView("order_status_view")
