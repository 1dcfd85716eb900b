"""The decision rules as Spark Column expressions.

The first rule that holds decides a line (see :func:`decide`).  A rule whose
test involves a NULL does not hold, exactly like a SQL ``WHEN`` branch, so
NULLs fall through to the next rule and never raise.

Two behaviours are deliberate and documented for users:

* the tolerance is one-sided: ``diff = total_cost - amount`` has no absolute
  value, so a hotel claiming more than the cost is accepted;
* both limits are strict, and the percentage applies to the claimed amount.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from stmtrecon.functions.status import Status
from stmtrecon.sources.schemas import MONEY


def as_of_literal(as_of: str | datetime) -> Column:
    """One run clock as a ``timestamp_ntz`` literal."""
    if isinstance(as_of, datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(as_of)).cast("timestamp_ntz")


def not_found(order_id: Column) -> Column:
    """No open order matched the line."""
    return order_id.isNull()


def checkout_pending(checkout: Column, as_of: Column) -> Column:
    """The stay ends strictly after the run clock."""
    return checkout > as_of


def _pad3(text: Column) -> Column:
    """Right-pad to three characters with spaces, never truncating."""
    return F.when(F.length(text) < 3, F.rpad(text, 3, " ")).otherwise(text)


def currency_matches(cost_currency: Column, line_currency: Column) -> Column:
    """The order's cost currency matches the line currency read as a pattern.

    The line currency is a case-sensitive LIKE pattern (``_`` one character,
    ``%`` any run) with no escape character; both sides are padded to three
    characters as fixed-width text would be.  Backslashes are doubled so that
    Spark's default escape character stays literal.
    """
    pattern = F.replace(_pad3(line_currency), F.lit("\\"), F.lit("\\\\"))
    return F.like(_pad3(cost_currency), pattern)


def wrong_currency(cost_currency: Column, line_currency: Column) -> Column:
    return ~currency_matches(cost_currency, line_currency)


def difference(total_cost: Column, amount: Column) -> Column:
    """Cost minus claim in exact decimals."""
    return total_cost - amount


def within_tolerance(
    total_cost: Column, amount: Column, perc: Column, max_abs: Column
) -> Column:
    """Signed difference strictly under both the percentage and the maximum.

    ``diff * 100 < perc * amount`` keeps the test in decimals (no division).
    """
    diff = difference(total_cost, amount)
    return (diff * 100 < perc * amount) & (diff < max_abs)


def decide(
    order_id: Column,
    checkout: Column,
    cost_currency: Column,
    line_currency: Column,
    total_cost: Column,
    amount: Column,
    perc: Column,
    max_abs: Column,
    as_of: Column,
) -> Column:
    """Status code of a candidate: the first rule that holds wins."""
    return (
        F.when(not_found(order_id), F.lit(int(Status.NOT_FOUND)))
        .when(checkout_pending(checkout, as_of), F.lit(int(Status.CHECKOUT_PENDING)))
        .when(wrong_currency(cost_currency, line_currency), F.lit(int(Status.WRONG_CURRENCY)))
        .when(
            within_tolerance(total_cost, amount, perc, max_abs),
            F.lit(int(Status.CONCILIATED)),
        )
        .otherwise(F.lit(int(Status.ERROR_TOLERANCE)))
    )


def adjustment(status_id: Column, total_cost: Column, amount: Column) -> Column:
    """Cost minus claim on accepted rows, else NULL.

    Rounded to cents and cast to the ledger's decimal(10,2) only on accepted
    rows; with ANSI mode on, a value the ledger column cannot hold raises, as
    an insert into that column would.
    """
    return F.when(
        status_id == int(Status.CONCILIATED),
        F.round(difference(total_cost, amount), 2).cast(MONEY),
    )


def conform_text(text: Column) -> Column:
    """Remove trailing spaces (U+0020 only) and turn empty text into NULL."""
    return F.nullif(F.rtrim(text), F.lit(""))


def trimmed_equals(text: Column, value: str) -> Column:
    """Text with spaces removed at both ends equals ``value`` exactly."""
    return F.trim(text) == F.lit(value)


def later_modified(own: Column, other: Column) -> Column:
    """The later of two times, NULL whenever the row's own time is NULL."""
    return F.when(own.isNotNull(), F.greatest(own, other))


def text_of(value: Column) -> Column:
    """Text form of a value for messages, with NULL written as empty text."""
    return F.coalesce(value.cast("string"), F.lit(""))
