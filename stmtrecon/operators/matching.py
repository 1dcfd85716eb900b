"""Work lists and matching: which lines are undecided, which orders are open,
and which order each line pairs with.

Two profiles exist.  The *final* profile reads state from the ledger (a line
is pending when no ledger row names it; an order is open when no ledger row
carries its id) and matches booking codes exactly.  The *legacy* profile
reads the status columns of lines and orders and matches codes ignoring case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stmtrecon.functions.rules import trimmed_equals
from stmtrecon.functions.status import PENDING
from stmtrecon.operators.joins import broadcast_if_small, join_dimension
from stmtrecon.sources.tables import one_per_id
from stmtrecon.sources.workspace import checkpointed

ORDER_MATCH_COLUMNS = (
    "payment_order_id",
    "total_cost",
    "total_cost_currency",
    "checkin",
    "checkout",
)
CANDIDATE_COLUMNS = (
    "hotel_statement_id",
    "supplier_id",
    "record_locator",
    "amount",
    "currency",
    "tolerance_perc",
    "tolerance_max",
) + ORDER_MATCH_COLUMNS


# ---------------------------------------------------------------- final profile


def null_line_id_blocks(ledger: DataFrame) -> Column:
    """True when some ledger row has a NULL line id.

    An ``id NOT IN (ledger line ids)`` test is then unknown for every line,
    so nothing is pending.  Planned as a one-shot EXISTS subquery whose
    ``IS NULL`` filter is pushed into the ledger scan.
    """
    return ledger.filter(F.col("hotel_statement_id").isNull()).exists()


def unnamed_lines(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Lines whose id no ledger row names.

    An anti join on id, which sort-merges at any size (a nullable NOT IN
    subquery would broadcast the whole ledger).  Ledger rows naming lines that
    no longer exist do no harm.  Copies of a line are removed last, from the
    few lines that are left.
    """
    named = ledger.select(F.col("hotel_statement_id").alias("id")).filter(
        F.col("id").isNotNull()
    )
    return one_per_id(lines.join(named, "id", "left_anti"))


def pending_lines(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """:func:`unnamed_lines`, or none while a ledger row has no line id (final profile)."""
    return unnamed_lines(lines.filter(~null_line_id_blocks(ledger)), ledger)


def open_orders(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Orders whose id no ledger row carries (final profile).

    Any earlier decision that names an order uses it up, whatever its status
    (ERROR_TOLERANCE included); ledger rows without an order id are ignored.
    Applied before matching, so a line whose only order is used up still
    yields a NOT_FOUND row.
    """
    used = ledger.select(F.col("payment_order_id").alias("id")).filter(
        F.col("id").isNotNull()
    )
    return orders.join(used, "id", "left_anti")


def supplier_tolerances(suppliers: DataFrame) -> DataFrame:
    """(supplier_id, tolerance_perc, tolerance_max); status and criteria are never read."""
    return suppliers.select(
        F.col("id").alias("supplier_id"),
        F.col("conciliation_tolerance_perc").alias("tolerance_perc"),
        F.col("conciliation_tolerance_max").alias("tolerance_max"),
    )


def match_key(code: Column, row_id: Column) -> Column:
    """A join key that spreads rows with a NULL code and never matches them.

    A NULL code matches nothing, but as a join key all such rows would hash
    to the partitions of a few (NULL, supplier) keys.  They take their own id
    and a space instead: conformed codes never end in a space.
    """
    return F.coalesce(code, F.concat(row_id.cast("string"), F.lit(" ")))


def _order_side(orders: DataFrame) -> DataFrame:
    return orders.filter(
        F.col("record_locator").isNotNull() & F.col("supplier_id").isNotNull()
    ).select(
        F.col("record_locator").alias("_k"),
        "supplier_id",
        F.col("id").alias("payment_order_id"),
        "total_cost",
        "total_cost_currency",
        "checkin",
        "checkout",
    )


def match_candidates(
    pending: DataFrame,
    suppliers: DataFrame,
    open_orders_df: DataFrame,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Pair each pending line with its tolerances and its open order(s).

    Lines with a NULL or unknown supplier drop out (inner join to the
    supplier dimension, see :func:`join_dimension`).  Lines then left-join
    open orders on (record_locator, supplier_id) exactly; the composite key
    is near-unique, so a hotel holding a large share of orders does not skew
    the shuffle, and lines with a NULL code are spread by their own id (see
    :func:`match_key`).  Several matching orders give several rows; no match
    gives one row with NULL order columns.  ``carry`` names extra line
    columns kept on every row.
    """
    lines = pending.select(
        F.col("id").alias("hotel_statement_id"),
        "supplier_id",
        "record_locator",
        "amount",
        "currency",
        *carry,
        match_key(F.col("record_locator"), F.col("id")).alias("_k"),
    )
    lines = join_dimension(lines, supplier_tolerances(suppliers), "supplier_id", "hotel_statement_id")
    matched = lines.join(
        _order_side(open_orders_df), ["_k", "supplier_id"], "left"
    )
    return matched.select(*(CANDIDATE_COLUMNS + tuple(carry)))


def match_open_orders(
    pending: DataFrame,
    suppliers: DataFrame,
    orders: DataFrame,
    ledger: DataFrame,
    carry: tuple[str, ...] = (),
    stored: bool = False,
) -> DataFrame:
    """:func:`match_candidates` against :func:`open_orders`, planned so the
    order table is shuffled once.

    Only orders whose (code, supplier) some pending line carries can match,
    so orders are first semi-joined with those keys (one shuffle of the
    order table, by the match key); the ledger anti join and the final left
    join then run on that small remainder.  Orders stored in buckets (see
    ``operators/layout.py``) are not shuffled even then.  The pending lines are
    checkpointed once, since both the key side and the match read them, unless
    they are ``stored`` already.
    The result is the same as matching every pending line against every
    open order.
    """
    lines = pending.select(
        F.col("id").alias("hotel_statement_id"),
        "supplier_id",
        "record_locator",
        "amount",
        "currency",
        *carry,
        match_key(F.col("record_locator"), F.col("id")).alias("_k"),
    )
    lines = join_dimension(lines, supplier_tolerances(suppliers), "supplier_id", "hotel_statement_id", stored)
    lines = lines if stored else checkpointed(lines)
    key = ["_k", "supplier_id"]
    wanted = _order_side(orders).join(lines.select(*key), key, "left_semi")
    used = ledger.select(F.col("payment_order_id")).filter(F.col("payment_order_id").isNotNull())
    still_open = wanted.join(used, "payment_order_id", "left_anti")
    matched = lines.join(still_open, key, "left")
    return matched.select(*(CANDIDATE_COLUMNS + tuple(carry)))


# --------------------------------------------------------------- legacy profile


def filter_pending(df: DataFrame) -> DataFrame:
    """Rows whose status, with spaces removed at both ends, is exactly PENDING.

    Case matters and tabs are not spaces; a NULL status is not pending.
    """
    return df.filter(trimmed_equals(F.col("status"), PENDING))


def pending_statements(lines: DataFrame) -> DataFrame:
    """Statements with at least one pending line, and how many they have."""
    return (
        filter_pending(lines)
        .filter(F.col("statement_locator").isNotNull())
        .groupBy("statement_locator")
        .agg(F.count_distinct("id").alias("lines"))
    )


def statement_lines(lines: DataFrame, locator: str | None) -> DataFrame:
    """The pending lines of one statement, with the five decision fields."""
    if locator is None:
        return lines.limit(0).select("id", "supplier_id", "record_locator", "amount", "currency")
    return (
        filter_pending(lines)
        .filter(F.col("statement_locator") == F.rtrim(F.lit(locator)))
        .select("id", "supplier_id", "record_locator", "amount", "currency")
        .dropDuplicates(["id"])
    )


def lookup_order(
    orders: DataFrame, suppliers: DataFrame, supplier_id: int | None, code: str | None
) -> DataFrame:
    """Pending orders of one supplier whose code equals ``code`` ignoring case.

    More than one row means the legacy job must stop.
    """
    cols = ("id", "total_cost", "total_cost_currency", "status", "checkin", "checkout")
    if supplier_id is None or code is None:
        return orders.limit(0).select(*cols)
    known = suppliers.select(F.col("id").alias("supplier_id"))
    return (
        filter_pending(orders)
        .filter(
            (F.col("supplier_id") == F.lit(supplier_id))
            & (F.lower("record_locator") == F.lower(F.rtrim(F.lit(code))))
        )
        .join(known, "supplier_id", "left_semi")
        .select(*cols)
    )


def pending_order_keys(orders: DataFrame) -> DataFrame:
    """Pending orders grouped by (supplier_id, lower-cased code).

    ``orders`` counts them; ``order`` holds the lowest-id order's match
    fields, which is *the* order when the count is one.  The aggregate
    combines map-side, so a hotel with many orders costs no skew.
    """
    return (
        filter_pending(orders)
        .filter(F.col("record_locator").isNotNull() & F.col("supplier_id").isNotNull())
        .groupBy("supplier_id", F.lower("record_locator").alias("code_key"))
        .agg(
            F.count("*").alias("orders"),
            F.min_by(
                F.struct(
                    F.col("id").alias("payment_order_id"),
                    "total_cost",
                    "total_cost_currency",
                    "checkin",
                    "checkout",
                ),
                F.col("id"),
            ).alias("order"),
        )
    )


def legacy_candidates(
    lines: DataFrame, orders: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Every legacy work-list line with its supplier, tolerances and order key.

    The work list is lines whose status says PENDING and whose statement
    locator is set.  ``blocked`` is ``NO_SUPPLIER`` when the supplier is NULL
    or unknown, ``MANY_ORDERS`` when two or more pending orders share the
    line's supplier and code ignoring case, else NULL.  ``order_count`` is
    the number of such orders.  ``lines`` may hold copies; they are removed
    from the work list, not from the whole table.
    """
    tolerances = broadcast_if_small(
        supplier_tolerances(suppliers).withColumn("supplier_known", F.lit(True))
    )
    work = one_per_id(filter_pending(lines).filter(F.col("statement_locator").isNotNull()))
    keys = pending_order_keys(orders)
    joined = (
        work.select(
            F.col("id").alias("hotel_statement_id"),
            "statement_locator",
            "supplier_id",
            "record_locator",
            "amount",
            "currency",
            match_key(F.lower("record_locator"), F.col("id")).alias("code_key"),
        )
        .join(tolerances, "supplier_id", "left")
        .join(keys, ["supplier_id", "code_key"], "left")
    )
    order_count = F.coalesce(F.col("orders"), F.lit(0)).cast("bigint")
    blocked = F.when(F.col("supplier_known").isNull(), F.lit("NO_SUPPLIER")).when(
        order_count >= 2, F.lit("MANY_ORDERS")
    )
    return joined.select(
        "hotel_statement_id",
        "statement_locator",
        "supplier_id",
        "record_locator",
        "amount",
        "currency",
        "tolerance_perc",
        "tolerance_max",
        blocked.alias("blocked"),
        order_count.alias("order_count"),
        F.col("order.payment_order_id").alias("payment_order_id"),
        F.col("order.total_cost").alias("total_cost"),
        F.col("order.total_cost_currency").alias("total_cost_currency"),
        F.col("order.checkin").alias("checkin"),
        F.col("order.checkout").alias("checkout"),
    )


def legacy_blockers(lines: DataFrame, orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Work-list lines that would abort the legacy job, with the reason."""
    return legacy_candidates(lines, orders, suppliers).filter(
        F.col("blocked").isNotNull()
    ).select(
        "hotel_statement_id",
        F.col("blocked").alias("reason"),
        F.when(F.col("blocked") == "NO_SUPPLIER", F.lit(0).cast("bigint"))
        .otherwise(F.col("order_count"))
        .alias("orders"),
    )
