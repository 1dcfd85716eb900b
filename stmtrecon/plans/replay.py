"""Rebuild history by repeating the main job month by month.

Run k uses as_of = the first instant of the month after month k, sees the
lines received before it and the ledger as earlier runs left it, and appends
its decisions.  Two forms are provided:

* :func:`replay_rows` computes every run's rows in one plan.  Each line is
  decided in the run of its receipt month (outcomes are final, and a line is
  never seen earlier).  Runs interact only through orders: an order that a
  decision of an earlier run carried (ERROR_TOLERANCE or CONCILIATED) is no
  longer open.  So every candidate is classified with its run's clock, the
  first run in which each order is carried is found with an aggregate, and
  candidates of later runs lose that order; a line left with no open order
  becomes NOT_FOUND.  Ids continue across runs in (run, line, order) order.
* :func:`run_replay` really runs month after month, publishing each run
  before the next starts, and resumes after the last published month.
* :func:`append_by_month` publishes the rows of the one plan run by run.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stmtrecon.functions.rules import as_of_literal
from stmtrecon.functions.status import Status
from stmtrecon.operators.classify import classify, ledger_rows
from stmtrecon.operators.ids import assign_ids, next_id_after
from stmtrecon.plans import final
from stmtrecon.sources.schemas import FINAL_LEDGER_COLUMNS, LINES
from stmtrecon.sources.tables import TableSet
from stmtrecon.sources.workspace import LEDGER_ROWS, Workspace, checkpointed, folders_in, new_run_dir

log = logging.getLogger(__name__)

RUN_LABEL = "run_label"


def _run_clock(created: Column) -> Column:
    """First instant of the month after ``created``, as timestamp_ntz."""
    return F.add_months(F.trunc(created, "month"), 1).cast("timestamp_ntz")


def _run_number(created: Column) -> Column:
    """Months since year 0, a small increasing run number."""
    return F.year(created) * 12 + F.month(created) - 1


def replay_rows(tables: TableSet) -> DataFrame:
    """All ledger rows the month-by-month replay appends, in one plan."""
    ledger = tables.ledger()
    lines = (
        tables.lines()
        .filter(F.col("created").isNotNull())
        .withColumn("_run", _run_number(F.col("created")))
        .withColumn("_as_of", _run_clock(F.col("created")))
    )
    cands = final.candidates_of(
        lines, tables.orders(), tables.suppliers(), ledger, carry=("_run", "_as_of")
    )
    decided = checkpointed(classify(cands, F.col("_as_of")))
    carries = F.col("status_id").isin(int(Status.ERROR_TOLERANCE), int(Status.CONCILIATED))
    first_use = (
        decided.filter(carries)
        .groupBy(F.col("payment_order_id").alias("_key"), F.lit(False).alias("_no_order"))
        .agg(F.min("_run").alias("_first_use"))
    )
    # Lines without an order spread by their own id instead of meeting at NULL.
    keyed = decided.withColumns(
        {"_key": F.coalesce("payment_order_id", "hotel_statement_id"), "_no_order": F.col("payment_order_id").isNull()}
    )
    marked = keyed.join(first_use, ["_key", "_no_order"], "left").withColumn(
        "_used",
        F.col("payment_order_id").isNotNull()
        & F.coalesce(F.col("_first_use") < F.col("_run"), F.lit(False)),
    )
    valid = marked.filter(~F.col("_used"))
    # Lines all of whose candidate orders were used up by earlier runs.
    lost = (
        marked.groupBy("hotel_statement_id")
        .agg(
            F.min(F.col("_used").cast("int")).alias("_all_used"),
            F.first("amount").alias("amount"),
            F.first("currency").alias("currency"),
            F.first("_run").alias("_run"),
            F.first("_as_of").alias("_as_of"),
        )
        .filter(F.col("_all_used") == 1)
        .select(
            "hotel_statement_id",
            F.lit(None).cast("bigint").alias("payment_order_id"),
            "amount",
            "currency",
            F.lit(int(Status.NOT_FOUND)).alias("status_id"),
            F.lit(None).cast("decimal(10,2)").alias("adjustment_amount"),
            "_run",
            "_as_of",
        )
    )
    cols = ["hotel_statement_id", "payment_order_id", "amount", "currency", "status_id",
            "adjustment_amount", "_run", "_as_of"]
    rows = valid.select(*cols).unionByName(lost)
    accepted = F.col("status_id") == int(Status.CONCILIATED)
    shaped = rows.select(
        "hotel_statement_id",
        F.when(carries, F.col("payment_order_id")).alias("payment_order_id"),
        F.when(carries, F.col("amount")).alias("conciliated_amount"),
        F.when(carries, F.col("currency")).alias("conciliated_amount_currency"),
        F.when(accepted, F.col("adjustment_amount")).alias("adjustment_amount"),
        F.when(accepted, F.col("currency")).alias("adjustment_amount_currency"),
        F.col("status_id").cast("int").alias("status_id"),
        F.col("_as_of").alias("created"),
        F.col("_as_of").alias("modified"),
        "_run",
        F.col("payment_order_id").alias("_candidate_order"),
    )
    with_ids = assign_ids(
        shaped,
        [
            F.col("_run"),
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


def _months(tables: TableSet) -> list[str]:
    """First days of the months from the earliest to the latest line receipt."""
    bounds = tables.raw(LINES).agg(F.min("created"), F.max("created")).first()
    if bounds[0] is None:
        return []
    y, m = bounds[0].year, bounds[0].month
    out = []
    while (y, m) <= (bounds[1].year, bounds[1].month):
        out.append(f"{y:04d}-{m:02d}-01")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def _next_month(first_day: str) -> str:
    y, m = int(first_day[:4]), int(first_day[5:7])
    y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return f"{y:04d}-{m:02d}-01 00:00:00"


def run_replay(workspace: Workspace, months: int | None = None) -> list[str]:
    """Run the main job once per month, publishing each run before the next.

    Months up to the newest published one are skipped, so a stopped replay
    resumes after its last completed month.  ``months`` stops after that
    many.  Returns the versions published by this call.
    """
    spark = workspace.spark
    published = []
    last = workspace.latest_label(RUN_LABEL)
    for month in _months(workspace.base):
        if last is not None and month <= last:
            continue
        if months is not None and len(published) == months:
            break
        as_of = _next_month(month)
        tables = workspace.current()
        lines_path = tables.paths[LINES]
        visible = tables.lines_with_copies().filter(F.col("created") < as_of_literal(as_of))
        rows = ledger_rows(
            classify(
                final.candidates_of(visible, tables.orders(), tables.suppliers(), tables.ledger()),
                as_of_literal(as_of),
            ),
            tables.ledger(),
            as_of_literal(as_of),
        )
        label = spark.createDataFrame([(month,)], "run_label string")
        published.append(workspace.publish({LEDGER_ROWS: rows, RUN_LABEL: label}))
        log.info("replayed %s from %s", month, lines_path)
    return published


def append_by_month(workspace: Workspace, months: int | None = None) -> list[str]:
    """Append the rows of :func:`replay_rows` run by run, each in its own publish.

    Gives the ledger that :func:`run_replay` gives, and resumes like it, but
    decides all months at once.  The original tables must not change between
    a stopped call and the next.
    """
    last = workspace.latest_label(RUN_LABEL)
    wanted = [month for month in _months(workspace.base) if last is None or month > last][:months]
    if not wanted:
        return []
    # Every month's rows and label are written at once, each to a folder of its own.
    spark, month = workspace.spark, "month"
    written = new_run_dir(spark, "replayed-months")
    rows = replay_rows(workspace.base).withColumn(month, F.date_format(F.add_months("created", -1), "yyyy-MM-dd"))
    rows = rows.filter(F.col(month).isin(wanted)).hint("rebalance", month)
    rows.write.partitionBy(month).parquet(f"{written}/rows")
    labels = spark.createDataFrame([(m, m) for m in wanted], f"{RUN_LABEL} string, {month} string").coalesce(1)
    labels.write.partitionBy(month).parquet(f"{written}/labels")
    filled, published = set(folders_in(spark, f"{written}/rows")), []
    for known, m in enumerate(wanted, len(workspace.versions())):
        outputs = {RUN_LABEL: f"{written}/labels/{month}={m}"}
        if f"{month}={m}" in filled:
            outputs[LEDGER_ROWS] = f"{written}/rows/{month}={m}"
        # Another run in between would have used orders that these rows use.
        published.append(workspace.publish(outputs, after=known))
    return published


def replayed_rows(workspace: Workspace) -> DataFrame:
    """All ledger rows appended in ``workspace`` (original ledger excluded)."""
    return workspace.appended().select(*FINAL_LEDGER_COLUMNS)
