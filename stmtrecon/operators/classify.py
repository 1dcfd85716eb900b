"""Deciding candidates, for both profiles, and shaping ledger rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stmtrecon.functions import rules
from stmtrecon.functions.status import Status, label_of, name_of
from stmtrecon.operators.ids import assign_ids, next_id_after
from stmtrecon.sources.workspace import checkpointed


def classify(candidates: DataFrame, as_of: Column) -> DataFrame:
    """Add ``status_id`` and ``adjustment_amount`` to every candidate row."""
    status = rules.decide(
        F.col("payment_order_id"),
        F.col("checkout"),
        F.col("total_cost_currency"),
        F.col("currency"),
        F.col("total_cost"),
        F.col("amount"),
        F.col("tolerance_perc"),
        F.col("tolerance_max"),
        as_of,
    )
    return candidates.withColumn("status_id", status).withColumn(
        "adjustment_amount",
        rules.adjustment(F.col("status_id"), F.col("total_cost"), F.col("amount")),
    )


def first_claim_wins(decided: DataFrame, position: Column) -> DataFrame:
    """Once a line is accepted for an order, later lines lose that order.

    ``position`` orders the lines as a sequential run would take them.  For
    each order the earliest accepted position is found with a map-side
    combined aggregate (so an order claimed by very many lines costs no
    skewed task), joined back, and every later line of that order becomes
    NOT_FOUND with no order.  Earlier lines keep their decision: they saw
    the order open.  Lines without an order join on a key of their own that
    matches nothing, so they neither gather in one partition nor need a
    second pass.
    """
    accepted = (
        decided.filter(F.col("status_id") == int(Status.CONCILIATED))
        .groupBy(F.col("payment_order_id").alias("_k"))
        .agg(F.min(position).alias("_first_accept"))
        .withColumn("_unmatchable", F.lit(False))
    )
    keyed = decided.withColumn(
        "_k", F.coalesce(F.col("payment_order_id"), F.col("hotel_statement_id"))
    ).withColumn("_unmatchable", F.col("payment_order_id").isNull())
    joined = keyed.join(accepted, ["_k", "_unmatchable"], "left")
    later = (
        F.col("status_id").isNotNull()
        & F.col("_first_accept").isNotNull()
        & (position > F.col("_first_accept"))
    )
    return (
        joined.withColumn("_later", later)
        .withColumn(
            "status_id",
            F.when(F.col("_later"), F.lit(int(Status.NOT_FOUND))).otherwise(F.col("status_id")),
        )
        .withColumn("adjustment_amount", F.when(~F.col("_later"), F.col("adjustment_amount")))
        .withColumn("payment_order_id", F.when(~F.col("_later"), F.col("payment_order_id")))
        .drop("_k", "_unmatchable", "_first_accept", "_later")
    )


def classify_legacy(candidates: DataFrame, as_of: Column) -> DataFrame:
    """Legacy decisions over :func:`legacy_candidates` rows.

    Blocked lines get a NULL status.  Every other line is decided as if its
    order were open, then the first accepted claim in statement order uses
    the order up.  ERROR_TOLERANCE leaves the order available.  The
    as-if-open decisions are checkpointed once, since the first-claim
    aggregate and the join back both read them.
    """
    decided = classify(candidates, as_of)
    blocked = F.col("blocked").isNotNull()
    decided = checkpointed(
        decided.withColumn("status_id", F.when(~blocked, F.col("status_id")).cast("int"))
        .withColumn("adjustment_amount", F.when(~blocked, F.col("adjustment_amount")))
    )
    position = F.struct("statement_locator", "hotel_statement_id")
    resolved = first_claim_wins(decided, position)
    carries_order = F.col("status_id").isin(int(Status.ERROR_TOLERANCE), int(Status.CONCILIATED))
    return resolved.withColumn(
        "payment_order_id", F.when(carries_order, F.col("payment_order_id"))
    )


def _ledger_fields(as_of: Column) -> list[Column]:
    carries_order = F.col("status_id").isin(int(Status.ERROR_TOLERANCE), int(Status.CONCILIATED))
    accepted = F.col("status_id") == int(Status.CONCILIATED)
    return [
        F.col("hotel_statement_id"),
        F.when(carries_order, F.col("payment_order_id")).alias("payment_order_id"),
        F.when(carries_order, F.col("amount")).alias("conciliated_amount"),
        F.when(carries_order, F.col("currency")).alias("conciliated_amount_currency"),
        F.when(accepted, F.col("adjustment_amount")).alias("adjustment_amount"),
        F.when(accepted, F.col("currency")).alias("adjustment_amount_currency"),
        F.col("status_id").cast("int").alias("status_id"),
        as_of.alias("created"),
        as_of.alias("modified"),
    ]


def ledger_rows(decided: DataFrame, ledger: DataFrame, as_of: Column) -> DataFrame:
    """Final-profile ledger rows with ids continuing the ledger.

    Ids follow (hotel_statement_id, payment_order_id with NULL first),
    starting after the ledger's largest id.  A line matching several orders
    can give rows that tie on both (no order kept); the candidate order id
    breaks the tie, so ids never depend on partitioning.
    """
    shaped = decided.select(
        *_ledger_fields(as_of), F.col("payment_order_id").alias("_candidate_order")
    )
    with_ids = assign_ids(
        shaped,
        [
            F.col("hotel_statement_id"),
            F.col("payment_order_id").asc_nulls_first(),
            F.col("_candidate_order").asc_nulls_first(),
        ],
        next_id_after(ledger),
    )
    return with_ids.select(
        "id",
        "hotel_statement_id",
        "payment_order_id",
        "conciliated_amount",
        "conciliated_amount_currency",
        "adjustment_amount",
        "adjustment_amount_currency",
        "status_id",
        "created",
        "modified",
    )


def legacy_ledger_rows(decided: DataFrame, ledger: DataFrame, as_of: Column) -> DataFrame:
    """Legacy-profile ledger rows: outcome names and statement locator, no code."""
    shaped = decided.filter(F.col("status_id").isNotNull()).select(
        *_ledger_fields(as_of), F.col("statement_locator")
    )
    with_ids = assign_ids(shaped, ["hotel_statement_id"], next_id_after(ledger))
    return with_ids.select(
        "id",
        "hotel_statement_id",
        "statement_locator",
        "payment_order_id",
        "conciliated_amount",
        "conciliated_amount_currency",
        "adjustment_amount",
        "adjustment_amount_currency",
        name_of(F.col("status_id")).alias("status"),
        "created",
        "modified",
    )


def decision_trace(decided: DataFrame) -> DataFrame:
    """A readable line per decision: ids, booking code and outcome label."""
    message = F.concat(
        F.lit("line "),
        rules.text_of(F.col("hotel_statement_id")),
        F.lit(" supplier "),
        rules.text_of(F.col("supplier_id")),
        F.lit(" code "),
        rules.text_of(F.col("record_locator")),
        F.lit(" order "),
        rules.text_of(F.col("payment_order_id")),
    )
    return decided.select(
        "hotel_statement_id",
        "payment_order_id",
        message.alias("message"),
        label_of(F.col("status_id")).alias("label"),
    )
