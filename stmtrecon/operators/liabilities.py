"""What was owed for ended stays at each month's end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stmtrecon.operators.audit import accepted_rows


def month_end_liabilities(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Orders owed per month's end, hotel and currency, and their cost.

    An order is owed from its check-out until its first accepted ledger row.
    Orders with no check-out, or accepted without any date, are left out.  Months
    end with that of the latest check-out.

    Each order adds to the month it ends in and takes away from the month it is
    settled in.  These changes are summed per group and month before a running
    total, so no order is repeated for every month that it stays open.
    """
    settled = (
        accepted_rows(ledger)
        .filter(F.col("payment_order_id").isNotNull())
        .groupBy(F.col("payment_order_id").alias("id"))
        .agg(F.min("created").alias("settled"), F.lit(True).alias("accepted"))
    )
    ended = orders.filter(F.col("checkout").isNotNull())
    last = ended.select(F.max(F.trunc("checkout", "month"))).scalar()
    owed = (
        ended.join(settled, "id", "left")
        .filter(F.col("accepted").isNull() | F.col("settled").isNotNull())
        .select(
            "supplier_id",
            F.col("total_cost_currency").alias("currency"),
            "total_cost",
            F.trunc("checkout", "month").alias("since"),
            F.trunc("settled", "month").alias("until"),
        )
        .filter(F.col("until").isNull() | (F.col("since") < F.col("until")))
    )
    change = F.array(
        F.struct(F.col("since").alias("month"), F.lit(1).alias("sign")),
        F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign")),
    )
    group = ["supplier_id", "currency"]
    changes = (
        owed.select(*group, "total_cost", F.inline(change))
        .filter(F.col("month").isNotNull())
        .groupBy(*group, "month")
        .agg(
            F.sum("sign").alias("orders"),
            F.sum(F.when(F.col("total_cost").isNotNull(), F.col("sign"))).alias("priced"),
            F.sum(F.col("total_cost") * F.col("sign")).cast("decimal(20,2)").alias("owed"),
        )
    )
    by_month = Window.partitionBy(*group).orderBy("month")
    totals = changes.select(
        *group,
        "month",
        F.least(F.add_months(F.lead("month").over(by_month), -1), last).alias("to_month"),
        *[F.sum(c).over(by_month).alias(c) for c in ("orders", "priced", "owed")],
    ).filter((F.col("orders") > 0) & (F.col("month") <= F.col("to_month")))
    months = F.explode(F.sequence("month", "to_month", F.expr("interval 1 month")))
    return totals.select(
        months.alias("month"),
        *group,
        F.col("orders").cast("bigint").alias("orders"),
        F.when(F.col("priced") > 0, F.col("owed")).cast("decimal(20,2)").alias("owed"),
    )
