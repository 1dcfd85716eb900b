"""Headline figures and follow-up lists built from decisions and the ledger.

All are grouped aggregates that combine map-side before shuffling, so a
hotel that holds a large share of the rows adds no skewed task.  Money sums
are ``decimal(20,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stmtrecon.functions.status import Status, status_dimension_literal

SUM = "decimal(20,2)"
# Space of six-character codes over digits and letters: 36 to the sixth.
CODE_SPACE = 36**6


def _money_sum(col: str) -> Column:
    return F.sum(col).cast(SUM)


def outcome_summary(decided: DataFrame) -> DataFrame:
    """Rows and total adjustment per outcome, always all five outcomes."""
    spark = decided.sparkSession
    counts = decided.groupBy("status_id").agg(
        F.count("*").alias("rows"), _money_sum("adjustment_amount").alias("adjustment_sum")
    )
    return (
        F.broadcast(status_dimension_literal(spark))
        .withColumnRenamed("id", "status_id")
        .join(counts, "status_id", "left")
        .select(
            "status_id",
            "name",
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
            "adjustment_sum",
        )
    )


def outcome_summary_blocked(decided: DataFrame) -> DataFrame:
    """As :func:`outcome_summary`, over decided rows only, plus the number of
    blocked rows (NULL status) repeated on every row.

    One aggregate over the decisions; the five-row dimension is joined to
    its tiny result, so the decision plan runs once.
    """
    spark = decided.sparkSession
    counts = decided.groupBy("status_id").agg(
        F.count("*").alias("rows"), _money_sum("adjustment_amount").alias("adjustment_sum")
    )
    dim = status_dimension_literal(spark).withColumnRenamed("id", "status_id")
    everything = dim.join(counts, "status_id", "full")
    blocked = F.max(F.when(F.col("status_id").isNull(), F.col("rows"))).over(Window.partitionBy())
    return (
        everything.withColumn("blocked", F.coalesce(blocked, F.lit(0)).cast("bigint"))
        .filter(F.col("name").isNotNull())
        .select(
            "status_id",
            "name",
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
            "adjustment_sum",
            "blocked",
        )
    )


def supplier_outcome_summary(view: DataFrame, lines: DataFrame) -> DataFrame:
    """Per hotel and outcome: ledger rows and distinct lines decided."""
    suppliers = lines.select(F.col("id").alias("hotel_statement_id"), "supplier_id")
    return (
        view.select("hotel_statement_id", "status")
        .join(suppliers, "hotel_statement_id", "left")
        .groupBy("supplier_id", "status")
        .agg(
            F.count("*").alias("decisions"),
            F.count_distinct("hotel_statement_id").alias("lines"),
        )
    )


def _accepted(view: DataFrame) -> DataFrame:
    return view.filter(F.col("status") == Status.CONCILIATED.name)


def _order_supplier(rows: DataFrame, orders: DataFrame) -> DataFrame:
    owners = orders.select(F.col("id").alias("payment_order_id"), "supplier_id")
    return rows.join(owners, "payment_order_id", "left")


def payable_by_supplier(view: DataFrame, orders: DataFrame) -> DataFrame:
    """Accepted claims per hotel (of the named order) and currency."""
    return (
        _order_supplier(_accepted(view), orders)
        .groupBy("supplier_id", F.col("conciliated_amount_currency").alias("currency"))
        .agg(
            F.count_distinct("payment_order_id").alias("orders"),
            _money_sum("conciliated_amount").alias("amount"),
            _money_sum("adjustment_amount").alias("adjustment"),
        )
    )


def adjustment_by_currency(view: DataFrame) -> DataFrame:
    """Spread of accepted adjustments per adjustment currency."""
    return (
        _accepted(view)
        .filter(F.col("adjustment_amount").isNotNull())
        .groupBy(F.col("adjustment_amount_currency").alias("currency"))
        .agg(
            F.count("*").alias("rows"),
            _money_sum("adjustment_amount").alias("total"),
            F.min("adjustment_amount").alias("smallest"),
            F.max("adjustment_amount").alias("largest"),
            F.count(F.when(F.col("adjustment_amount") < 0, True)).alias("under"),
        )
    )


def adjustment_quantiles(view: DataFrame, orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of accepted adjustments per
    hotel and currency.

    ``percentile_approx`` keeps a mergeable quantile summary per group
    (rank error at most 1/``accuracy`` of the group), so a hotel holding a
    large share of rows is summarised map-side rather than collected.
    """
    rows = _order_supplier(
        _accepted(view).filter(F.col("adjustment_amount").isNotNull()), orders
    )
    return rows.groupBy(
        "supplier_id", F.col("adjustment_amount_currency").alias("currency")
    ).agg(
        F.count("*").alias("rows"),
        F.percentile_approx("adjustment_amount", 0.5, accuracy).cast("decimal(10,2)").alias("p50"),
        F.percentile_approx("adjustment_amount", 0.9, accuracy).cast("decimal(10,2)").alias("p90"),
    )


def statement_summary(lines: DataFrame) -> DataFrame:
    """Per statement: lines, pending lines, claimed total, first and last receipt."""
    pending = F.trim(F.col("status")) == "PENDING"
    return (
        lines.filter(F.col("statement_locator").isNotNull())
        .groupBy("statement_locator")
        .agg(
            F.count("*").alias("lines"),
            F.count(F.when(pending, True)).alias("pending"),
            _money_sum("amount").alias("claimed"),
            F.min("created").alias("first_created"),
            F.max("created").alias("last_created"),
        )
    )


def unclaimed_orders(open_orders: DataFrame, lines: DataFrame, as_of: Column) -> DataFrame:
    """Open orders whose stay has ended and that no line claims.

    An anti join on (supplier, exact code); copies of a line do not change
    an anti join, so lines need no de-duplication.
    """
    claims = lines.filter(
        F.col("record_locator").isNotNull() & F.col("supplier_id").isNotNull()
    ).select("supplier_id", "record_locator")
    return (
        open_orders.filter(F.col("checkout").isNotNull() & (F.col("checkout") <= as_of))
        .join(claims, ["supplier_id", "record_locator"], "left_anti")
        .select("id", "supplier_id", "record_locator", "total_cost", "total_cost_currency", "checkout")
    )


def ledger_daily_activity(view: DataFrame) -> DataFrame:
    """Decisions and adjustment total per calendar day of creation and outcome."""
    return view.groupBy(F.to_date("created").alias("day"), "status").agg(
        F.count("*").alias("decisions"), _money_sum("adjustment_amount").alias("adjustment_sum")
    )


def pending_backlog(pending: DataFrame) -> DataFrame:
    """Lines still undecided per hotel and currency, with the oldest receipt."""
    return pending.groupBy("supplier_id", "currency").agg(
        F.count("*").alias("lines"),
        _money_sum("amount").alias("claimed"),
        F.min("created").alias("oldest"),
    )


def heavy_suppliers(lines: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Hotels holding at least ``min_share`` of the distinct lines.

    Counts are exact: distinct ids per hotel (copies of an id share its
    hotel), combined map-side; the total is a scalar over that small result.
    NULL supplier is a value like any other.
    """
    per_supplier = lines.groupBy("supplier_id").agg(F.count_distinct("id").alias("lines"))
    total = per_supplier.select(F.sum("lines")).scalar()
    return (
        per_supplier.withColumn("share", (F.col("lines") / total).cast("double"))
        .filter(F.col("share") >= F.lit(min_share))
        .select("supplier_id", "lines", "share")
    )


def distinct_codes_approx(lines: DataFrame, orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct lower-cased codes per side, and the share of the
    six-character code space they use (HyperLogLog++, one pass)."""
    codes = lines.select(F.lit("lines").alias("side"), F.lower("record_locator").alias("code")).unionByName(
        orders.select(F.lit("orders").alias("side"), F.lower("record_locator").alias("code"))
    )
    return (
        codes.groupBy("side")
        .agg(F.approx_count_distinct("code", rsd).alias("codes"))
        .select("side", "codes", (F.col("codes") / F.lit(CODE_SPACE)).cast("double").alias("space_used"))
    )

