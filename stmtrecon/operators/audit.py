"""Looking back at accepted claims: what should not be paid, and how late it came."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stmtrecon.functions import rules
from stmtrecon.functions.status import Status
from stmtrecon.operators.joins import broadcast_if_small
from stmtrecon.operators.matching import supplier_tolerances
from stmtrecon.operators.ranks import ranked
from stmtrecon.sources.workspace import checkpointed


def accepted_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows that accept a claim, by code or, without one, by status name."""
    by_name = F.col("status_id").isNull() & (F.col("status") == Status.CONCILIATED.name)
    return ledger.filter((F.col("status_id") == int(Status.CONCILIATED)) | by_name)


def audit_ledger(ledger: DataFrame, lines: DataFrame, orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """One row per accepted ledger row and finding.

    PAID_TWICE: another accepted row names the order.  OTHER_HOTEL: order and
    line are of different hotels.  OTHER_AMOUNT: not what the line claims.
    WRONG_ADJUSTMENT: not the cost less the accepted amount.  WRONG_CURRENCY and
    OVER_TOLERANCE: the main job would not accept it.  A test that involves a
    NULL or a missing row finds nothing.
    """
    accepted = accepted_rows(ledger).select(
        F.col("id").alias("ledger_id"),
        "hotel_statement_id",
        "payment_order_id",
        "conciliated_amount",
        "conciliated_amount_currency",
        "adjustment_amount",
    )
    # Rows without an order or a line meet nothing, and stay out of the joins.
    named = accepted.filter(F.col("payment_order_id").isNotNull())
    uses = named.groupBy("payment_order_id").agg(F.count("*").alias("uses"))
    costs = orders.select(
        F.col("id").alias("payment_order_id"), F.col("supplier_id"), "total_cost", "total_cost_currency"
    )
    by_order = (
        named.join(uses, "payment_order_id")
        .join(costs, "payment_order_id", "left")
        .join(broadcast_if_small(supplier_tolerances(suppliers)), "supplier_id", "left")
    )
    claims = lines.select(
        F.col("id").alias("hotel_statement_id"), F.col("supplier_id").alias("line_supplier"), F.col("amount").alias("claimed")
    )
    no_order = accepted.filter(F.col("payment_order_id").isNull())
    rows = by_order.unionByName(no_order, allowMissingColumns=True).join(claims, "hotel_statement_id", "left")
    amount, difference = F.col("conciliated_amount"), F.col("total_cost") - F.col("conciliated_amount")
    findings = {
        "PAID_TWICE": F.col("uses") > 1,
        "OTHER_HOTEL": F.col("supplier_id") != F.col("line_supplier"),
        "OTHER_AMOUNT": amount != F.col("claimed"),
        "WRONG_ADJUSTMENT": F.col("adjustment_amount") != difference,
        "WRONG_CURRENCY": ~rules.currency_matches(F.col("total_cost_currency"), F.col("conciliated_amount_currency")),
        "OVER_TOLERANCE": (difference * 100 >= F.col("tolerance_perc") * amount) | (difference >= F.col("tolerance_max")),
    }
    found = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in findings.items()]))
    return rows.select("ledger_id", F.explode(found).alias("finding"), "payment_order_id", "conciliated_amount")


def order_settlement_lag(ledger: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per hotel, the days from check-out to the first accepted claim of each order.

    Orders without a check-out or a dated claim are left out; a claim before
    check-out gives a negative lag.  Medians are exact and come from the places
    of the lags in one order over all hotels, so a large hotel is spread out.
    """
    claims = accepted_rows(ledger).select("hotel_statement_id", "payment_order_id").dropna()
    received = lines.select(F.col("id").alias("hotel_statement_id"), F.col("created").alias("claimed"))
    first = (
        claims.join(received, "hotel_statement_id")
        .groupBy(F.col("payment_order_id").alias("id"))
        .agg(F.min("claimed").alias("claimed"))
    )
    micros = F.timestamp_diff("MICROSECOND", F.col("checkout"), F.col("claimed"))
    lags = orders.join(first, "id").select("supplier_id", (micros / F.lit(86_400_000_000)).alias("days")).dropna(subset=["days"])
    placed = ranked(checkpointed(lags), ["supplier_id", "days"], "place")
    hotels = placed.groupBy("supplier_id").agg(
        F.count("*").alias("orders"),
        F.avg("days").alias("mean_days"),
        F.max("days").alias("longest_days"),
        F.min("place").alias("first"),
    )
    # The median is the mean of the two middle places, which may be the same one.
    middle = [F.floor(F.col("first") + (F.col("orders") - k) / 2) for k in (1, 0)]
    middle = hotels.withColumn("place", F.explode(F.array(*middle))).join(placed.select("place", "days"), "place")
    return middle.groupBy("supplier_id", "orders", "mean_days", "longest_days").agg(F.avg("days").alias("median_days")).select(
        "supplier_id", "orders", "mean_days", "median_days", "longest_days"
    )
