"""Booking-code coverage between statements and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def locator_coverage(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each lower-cased code labelled 'lines', 'orders' or 'both'.

    Set difference and intersection in one aggregate: both code columns are
    unioned with a side flag and grouped once (map-side combined), instead
    of two distincts and a full join.
    """
    tagged = lines.select(
        F.lower("record_locator").alias("code"), F.lit(1).alias("_l"), F.lit(0).alias("_o")
    ).unionByName(
        orders.select(F.lower("record_locator").alias("code"), F.lit(0).alias("_l"), F.lit(1).alias("_o"))
    )
    grouped = (
        tagged.filter(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.max("_l").alias("_l"), F.max("_o").alias("_o"))
    )
    side = (
        F.when((F.col("_l") == 1) & (F.col("_o") == 1), F.lit("both"))
        .when(F.col("_l") == 1, F.lit("lines"))
        .otherwise(F.lit("orders"))
    )
    return grouped.select("code", side.alias("side"))


def link_orders_to_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order with the one line sharing its code ignoring case and supplier.

    ``lines`` counts distinct line ids with that code; ``hotel_statement_id``
    is set only when exactly one does.  Lines are reduced to one row per
    code before the join; orders with a NULL code are keyed by their own id
    and marked unmatchable, so they spread evenly and match nothing.
    """
    per_code = (
        lines.filter(F.col("record_locator").isNotNull())
        .groupBy(F.lower("record_locator").alias("_code"))
        .agg(F.count_distinct("id").alias("_lines"), F.min("id").alias("_only"))
    )
    keyed = orders.select(
        "id",
        F.coalesce(F.lower("record_locator"), F.col("id").cast("string")).alias("_code"),
        F.col("record_locator").isNull().alias("_unmatchable"),
    )
    both = keyed.join(
        per_code.withColumn("_unmatchable", F.lit(False)), ["_code", "_unmatchable"], "left"
    ).select("id", "_lines", "_only")
    count = F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint")
    return both.select(
        "id",
        F.when(count == 1, F.col("_only")).alias("hotel_statement_id"),
        count.alias("lines"),
    )


def misdirected_claims(pending: DataFrame, open_orders: DataFrame) -> DataFrame:
    """Pending lines whose code has no open order at their own hotel but has
    one at another hotel, such as a claim filed under the wrong supplier.

    One row per line: ``orders`` counts the open orders carrying the code
    (all at other hotels; orders without a hotel do not count), and the lowest-id one is named with its hotel.
    Orders are reduced to one row per code before the join, so a code
    shared by many orders never multiplies the lines.
    """
    keyed = pending.filter(
        F.col("record_locator").isNotNull() & F.col("supplier_id").isNotNull()
    ).select(F.col("id").alias("hotel_statement_id"), "supplier_id", "record_locator")
    own = open_orders.select("record_locator", "supplier_id").filter(
        F.col("record_locator").isNotNull() & F.col("supplier_id").isNotNull()
    )
    unmatched = keyed.join(own, ["record_locator", "supplier_id"], "left_anti")
    per_code = (
        open_orders.filter(F.col("record_locator").isNotNull() & F.col("supplier_id").isNotNull())
        .groupBy("record_locator")
        .agg(
            F.count("*").alias("orders"),
            F.min_by(F.struct(F.col("id"), F.col("supplier_id")), F.col("id")).alias("_first"),
        )
    )
    return unmatched.join(per_code, "record_locator").select(
        "hotel_statement_id",
        "supplier_id",
        "record_locator",
        "orders",
        F.col("_first.id").alias("payment_order_id"),
        F.col("_first.supplier_id").alias("order_supplier_id"),
    )
