"""Every named job as a function of ``(spark, tables_dir)``.

``tables_dir`` holds the five raw tables as ``<name>.parquet``.  Jobs that
need a run clock use the session setting ``stmtrecon.as_of`` when present,
else :data:`DEFAULT_AS_OF`.  Jobs that write (ledger appends, snapshots,
clustered tables, stream sinks) write under a fresh folder inside the
session's ``spark.checkpoint.dir`` and never touch ``tables_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stmtrecon.functions.rules import as_of_literal
from stmtrecon.operators import audit, checks, codes, layout, liabilities, matching, profile, summaries, views
from stmtrecon.operators.classify import decision_trace as _trace
from stmtrecon.plans import (
    archive,
    final,
    followup,
    ingest,
    legacy,
    linking,
    migrate,
    payment,
    profiles,
    repair,
    replay,
    strict,
    takeover,
)
from stmtrecon.sources.schemas import LEDGER, LEGACY_LEDGER_COLUMNS, LINES, ORDERS, SUPPLIERS, TABLE_NAMES
from stmtrecon.sources.tables import TableSet, one_per_id
from stmtrecon.sources.workspace import Workspace, new_run_dir
from stmtrecon.streaming import intake, monitor
from stmtrecon.streaming import reconcile as stream_reconcile

# Run clock of the named jobs when the session does not set stmtrecon.as_of.
DEFAULT_AS_OF = "2017-09-01 00:00:00"
# What was settled before this is archived by default.
ARCHIVE_BEFORE = "2017-01-01 00:00:00"


def run_clock(spark: SparkSession) -> str:
    return spark.conf.get("stmtrecon.as_of", None) or DEFAULT_AS_OF


def _tables(spark: SparkSession, tables_dir: str) -> TableSet:
    return TableSet.from_dir(spark, tables_dir)


def _workspace(spark: SparkSession, tables_dir: str, purpose: str) -> Workspace:
    return Workspace(_tables(spark, tables_dir), new_run_dir(spark, purpose))


# ------------------------------------------------------------------ conforming


def conform_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement lines under their fixed schema, conformed, one row per id."""
    return _tables(spark, tables_dir).lines()


def conform_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment orders under their fixed schema, conformed."""
    return _tables(spark, tables_dir).orders()


def conform_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotels under their fixed schema, conformed."""
    return _tables(spark, tables_dir).suppliers()


def conform_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows under their fixed schema, conformed."""
    return _tables(spark, tables_dir).ledger()


def status_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five outcome codes with their right-trimmed names."""
    return _tables(spark, tables_dir).status().select("id", "name")


# ------------------------------------------------------------- final profile


def pending_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines no ledger row names yet: the final profile's work list."""
    t = _tables(spark, tables_dir)
    return matching.pending_lines(t.lines_with_copies(), t.ledger())


def open_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders no ledger decision has used yet: the only ones a line may match."""
    t = _tables(spark, tables_dir)
    return matching.open_orders(t.orders(), t.ledger())


def match_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pending line with its hotel's tolerances and its open order(s)."""
    return final.candidates(_tables(spark, tables_dir))


def classify_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run: the outcome and adjustment each candidate would get."""
    return final.decisions(_tables(spark, tables_dir), run_clock(spark)).select(
        "hotel_statement_id", "payment_order_id", "status_id", "adjustment_amount"
    )


def decision_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A readable line per decision for operators checking a run."""
    return _trace(final.decisions(_tables(spark, tables_dir), run_clock(spark)))


def reconcile_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the main job into a fresh workspace; return the appended rows."""
    ws = _workspace(spark, tables_dir, "reconcile_all")
    return final.run_reconcile_all(ws, run_clock(spark)).appended


# ------------------------------------------------------------ legacy profile


def filter_pending_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy work list: lines whose own status still says PENDING."""
    return one_per_id(matching.filter_pending(_tables(spark, tables_dir).lines_with_copies()))


def filter_pending_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy open orders: orders whose own status still says PENDING."""
    return matching.filter_pending(_tables(spark, tables_dir).orders())


def pending_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements with pending lines, and how many: the legacy outer loop."""
    return matching.pending_statements(_tables(spark, tables_dir).lines_with_copies())


def legacy_blockers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work-list lines that would abort a legacy run, with the reason."""
    t = _tables(spark, tables_dir)
    return matching.legacy_blockers(t.lines_with_copies(), t.orders(), t.suppliers())


def classify_lines_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run of the legacy decision, first accepted claim per order winning."""
    return legacy.decisions(_tables(spark, tables_dir), run_clock(spark)).select(
        "hotel_statement_id", "payment_order_id", "status_id", "adjustment_amount"
    )


def update_line_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines as a legacy run would leave them."""
    t = _tables(spark, tables_dir)
    as_of = run_clock(spark)
    ws = Workspace(t, new_run_dir(spark, "update_line_status"))
    ws.publish({LINES: legacy.updated_lines(t.lines(), legacy.decisions(t, as_of), as_of_literal(as_of))})
    return ws.current().raw(LINES)


def update_order_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All orders as a legacy run would leave them."""
    t = _tables(spark, tables_dir)
    as_of = run_clock(spark)
    ws = Workspace(t, new_run_dir(spark, "update_order_status"))
    ws.publish({ORDERS: legacy.updated_orders(t.orders(), legacy.decisions(t, as_of), as_of_literal(as_of))})
    return ws.current().raw(ORDERS)


def reconcile_all_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the legacy job; no rows (and nothing written) when it is blocked."""
    t = _tables(spark, tables_dir)
    as_of = run_clock(spark)
    ws = Workspace(t, new_run_dir(spark, "reconcile_all_legacy"))
    try:
        return legacy.run_reconcile_legacy(ws, as_of).appended
    except legacy.LegacyRunBlocked:
        return ws.appended().select(*LEGACY_LEDGER_COLUMNS)


def _default_statement(lines: DataFrame) -> str | None:
    """The pending statement with the most pending lines (ties: smallest)."""
    top = (
        matching.pending_statements(lines)
        .orderBy(F.col("lines").desc(), F.col("statement_locator"))
        .select("statement_locator")
        .first()
    )
    return top[0] if top else None


def statement_lines(spark: SparkSession, tables_dir: str, locator: str | None = None) -> DataFrame:
    """Pending lines of ``locator`` (default: the largest pending statement)."""
    lines = _tables(spark, tables_dir).lines_with_copies()
    if locator is None:
        locator = _default_statement(lines)
    return matching.statement_lines(lines, locator)


def lookup_order(
    spark: SparkSession,
    tables_dir: str,
    supplier_id: int | None = None,
    code: str | None = None,
) -> DataFrame:
    """Pending orders of one supplier and code (default: those of the
    lowest-id pending line that has both)."""
    t = _tables(spark, tables_dir)
    if supplier_id is None and code is None:
        first = (
            matching.filter_pending(t.lines_with_copies())
            .filter(F.col("supplier_id").isNotNull() & F.col("record_locator").isNotNull())
            .orderBy("id")
            .select("supplier_id", "record_locator")
            .first()
        )
        if first:
            supplier_id, code = first[0], first[1]
    return matching.lookup_order(t.orders(), t.suppliers(), supplier_id, code)


def reconcile_statement(spark: SparkSession, tables_dir: str, locator: str | None = None) -> DataFrame:
    """Legacy run of one statement (default: the largest without a blocked line)."""
    t = _tables(spark, tables_dir)
    if locator is None:
        locator = legacy.default_statement(t)
    as_of = run_clock(spark)
    ws = Workspace(t, new_run_dir(spark, "reconcile_statement"))
    try:
        return legacy.run_reconcile_legacy(ws, as_of, locator=locator, all_lines=False).appended
    except legacy.LegacyRunBlocked:
        return ws.appended().select(*LEGACY_LEDGER_COLUMNS)


# ------------------------------------------------------------------- checks


def _raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return _tables(spark, tables_dir).raw(name)


def check_pk_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line ids held by several raw rows (exact copies included) or NULL."""
    return checks.primary_key_violations(_raw(spark, tables_dir, LINES))


def check_pk_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids held by several raw rows or NULL."""
    return checks.primary_key_violations(_raw(spark, tables_dir, ORDERS))


def check_pk_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotel ids held by several raw rows or NULL."""
    return checks.primary_key_violations(_raw(spark, tables_dir, SUPPLIERS))


def check_pk_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger ids held by several raw rows or NULL."""
    return checks.primary_key_violations(_raw(spark, tables_dir, LEDGER))


def check_fk_line_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines naming a hotel that does not exist."""
    t = _tables(spark, tables_dir)
    return checks.foreign_key_violations(t.lines_with_copies(), t.suppliers(), "supplier_id")


def check_fk_order_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders naming a hotel that does not exist."""
    t = _tables(spark, tables_dir)
    return checks.foreign_key_violations(t.orders(), t.suppliers(), "supplier_id")


def check_fk_ledger_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows whose status code names no outcome."""
    t = _tables(spark, tables_dir)
    return checks.foreign_key_violations(t.ledger(), t.status(), "status_id")


def check_unique_locator_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking codes carried by several lines, across hotels."""
    return checks.unique_code_violations(_tables(spark, tables_dir).lines_with_copies())


def check_unique_locator_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking codes carried by several orders, across hotels."""
    return checks.unique_code_violations(_tables(spark, tables_dir).orders())


def check_upper_locator_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose booking code is not upper case."""
    return checks.upper_code_violations(_tables(spark, tables_dir).lines_with_copies())


def check_upper_locator_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose booking code is not upper case."""
    return checks.upper_code_violations(_tables(spark, tables_dir).orders())


def check_bounds_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw line values too long or too large for their declared columns."""
    return checks.bounds_violations(_raw(spark, tables_dir, LINES), LINES)


def check_bounds_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order values too long or too large for their declared columns."""
    return checks.bounds_violations(_raw(spark, tables_dir, ORDERS), ORDERS)


def check_bounds_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw hotel values too long or too large for their declared columns."""
    return checks.bounds_violations(_raw(spark, tables_dir, SUPPLIERS), SUPPLIERS)


def check_bounds_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ledger values too long or too large for their declared columns."""
    return checks.bounds_violations(_raw(spark, tables_dir, LEDGER), LEDGER)


def orphan_ledger_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows naming a line or order that does not exist."""
    t = _tables(spark, tables_dir)
    return checks.orphan_ledger_rows(t.ledger(), t.lines_with_copies(), t.orders())


def ledger_null_line_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows without a line id; any one blocks the final job."""
    return checks.ledger_null_line_ids(_tables(spark, tables_dir).ledger())


def duplicate_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders claimed by several lines, with the claiming line ids."""
    t = _tables(spark, tables_dir)
    return checks.duplicate_claims(t.lines_with_copies(), t.orders())


def duplicate_ledger_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines decided more than once, with their ledger ids and codes."""
    return checks.duplicate_ledger_decisions(_tables(spark, tables_dir).ledger())


def legacy_status_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose own status disagrees with the ledger's latest decision."""
    t = _tables(spark, tables_dir)
    return checks.legacy_status_drift(t.lines(), t.ledger(), t.status())


# -------------------------------------------------------------------- views


def _register(spark: SparkSession, tables_dir: str) -> None:
    t = _tables(spark, tables_dir)
    views.register_views(t.lines(), t.orders(), t.ledger(), t.status())


def ledger_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger with outcome names, registered as the view ``ledger_view``."""
    _register(spark, tables_dir)
    return spark.table("ledger_view")


def line_status_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with their outcome or PENDING, registered as ``line_status_view``."""
    _register(spark, tables_dir)
    return spark.table("line_status_view")


def order_status_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with their outcome or PENDING, registered as ``order_status_view``."""
    _register(spark, tables_dir)
    return spark.table("order_status_view")


# ---------------------------------------------------------------- summaries


def _view(t: TableSet) -> DataFrame:
    return views.ledger_view(t.ledger(), t.status())


def outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and total adjustment per outcome of the main job's decisions."""
    return summaries.outcome_summary(final.decisions(_tables(spark, tables_dir), run_clock(spark)))


def outcome_summary_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same figures for the legacy decisions, with the blocked count."""
    decided = legacy.decisions(_tables(spark, tables_dir), run_clock(spark))
    return summaries.outcome_summary_blocked(decided)


def supplier_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hotel and outcome: ledger rows and distinct lines decided."""
    t = _tables(spark, tables_dir)
    return summaries.supplier_outcome_summary(_view(t), t.lines())


def payable_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted claims per hotel and currency: what the company owes."""
    t = _tables(spark, tables_dir)
    return summaries.payable_by_supplier(_view(t), t.orders())


def adjustment_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of accepted adjustments per currency."""
    return summaries.adjustment_by_currency(_view(_tables(spark, tables_dir)))


def adjustment_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile adjustment per hotel and currency."""
    t = _tables(spark, tables_dir)
    return summaries.adjustment_quantiles(_view(t), t.orders())


def statement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per statement: lines, pending lines, claimed total, first and last receipt."""
    return summaries.statement_summary(_tables(spark, tables_dir).lines())


def unclaimed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open orders whose stay has ended and that no line claims."""
    t = _tables(spark, tables_dir)
    open_ = matching.open_orders(t.orders(), t.ledger())
    return summaries.unclaimed_orders(open_, t.lines_with_copies(), as_of_literal(run_clock(spark)))


def ledger_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decisions and adjustments per day and outcome."""
    return summaries.ledger_daily_activity(_view(_tables(spark, tables_dir)))


def pending_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undecided lines per hotel and currency, with the oldest receipt."""
    t = _tables(spark, tables_dir)
    return summaries.pending_backlog(matching.pending_lines(t.lines_with_copies(), t.ledger()))


def heavy_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotels holding at least 2 % of the distinct lines, to plan for skew."""
    return summaries.heavy_suppliers(_tables(spark, tables_dir).lines_with_copies())


def distinct_codes_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct booking codes per side and share of the code space."""
    t = _tables(spark, tables_dir)
    return summaries.distinct_codes_approx(t.lines_with_copies(), t.orders())


def table_profile(spark: SparkSession, tables_dir: str, tables: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Exact column statistics of the raw tables (default: all five)."""
    found = None
    for name in tables:
        rows = profile.table_profile(_raw(spark, tables_dir, name))
        rows = rows.select(F.lit(name).alias("table_name"), *rows.columns)
        found = rows if found is None else found.unionByName(rows)
    return found


def table_profile_approx(spark: SparkSession, tables_dir: str, table: str = LINES) -> DataFrame:
    """Column statistics with estimated distinct counts (default: the lines)."""
    raw = _raw(spark, tables_dir, table)
    return profile.profile_of(profile.profile_parts(raw), raw.columns)


def locator_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each booking code labelled as on lines only, orders only, or both."""
    t = _tables(spark, tables_dir)
    return codes.locator_coverage(t.lines_with_copies(), t.orders())


def link_orders_to_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with the single line carrying its code, ignoring case and hotel."""
    version, _ = linking.run_link_orders(_workspace(spark, tables_dir, "link_orders_to_lines"))
    return spark.read.parquet(f"{version}/{linking.ORDER_LINKS}")


def cluster_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders rewritten sorted by (code, supplier) under the work folder."""
    path = new_run_dir(spark, "cluster_orders")
    return layout.cluster_table(_tables(spark, tables_dir).orders(), ingest.CLUSTER_KEYS[ORDERS], path)


def cluster_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines rewritten sorted by (code, supplier) under the work folder."""
    path = new_run_dir(spark, "cluster_lines")
    t = _tables(spark, tables_dir)
    return layout.cluster_table(t.lines(), ingest.CLUSTER_KEYS[LINES], path, rows=t.raw(LINES).count())


# ------------------------------------------------------------ whole-run jobs


def reconcile_all_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every check, then the main job only if all are clean."""
    ws = _workspace(spark, tables_dir, "reconcile_all_strict")
    return strict.run_reconcile_strict(ws, run_clock(spark)).counts


def migrate_to_final(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Migrate with back-fill into a fresh workspace; return the new ledger."""
    ws = _workspace(spark, tables_dir, "migrate_to_final")
    version, _ = migrate.run_migration(ws, backfill=True)
    return spark.read.parquet(f"{version}/{LEDGER}")


def reopened_after_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled lines and orders a migration without back-fill would reopen."""
    t = _tables(spark, tables_dir)
    return migrate.reopened_after_migration(t.lines(), t.orders(), t.ledger(), t.status())


def ingest_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the raw tables into a fresh folder; return per-table counts."""
    return ingest.run_ingest(_tables(spark, tables_dir), new_run_dir(spark, "ingest_tables")).summary


def replay_runs_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row a month-by-month replay of the main job appends."""
    ws = _workspace(spark, tables_dir, "replay_runs_by_arrival")
    replay.append_by_month(ws)
    return replay.replayed_rows(ws)


def profile_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines the final and legacy profiles decide differently."""
    return profiles.profile_disagreement(_tables(spark, tables_dir), run_clock(spark))


def audit_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted claims that should not be paid as they are, with the reason."""
    t = _tables(spark, tables_dir)
    return audit.audit_ledger(t.ledger(), t.lines(), t.orders(), t.suppliers())


def order_settlement_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from check-out to the accepted claim of each order, per hotel."""
    t = _tables(spark, tables_dir)
    return audit.order_settlement_lag(t.ledger(), t.lines_with_copies(), t.orders())


def retry_checkout_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide again lines that waited for a check-out; return the appended rows."""
    return followup.run_retry(_workspace(spark, tables_dir, "retry_checkout_pending"), run_clock(spark))


def suggest_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open orders whose code nearly equals that of a line without an order."""
    return followup.suggest_orders(_tables(spark, tables_dir))


def take_over_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settle, migrate and continue the books of an agency; return its ledger."""
    tables = TableSet.from_dir(spark, tables_dir, takeover.AGENCY_FILES)
    return takeover.run_take_over(Workspace(tables, new_run_dir(spark, "take_over_agency")), run_clock(spark))


def repair_and_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mend key and code violations, then do the strict run; return its ledger rows."""
    return repair.run_repair(_workspace(spark, tables_dir, "repair_and_reconcile"), run_clock(spark))


def payment_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide new and due lines; return what to pay and to hold back per hotel."""
    ws = _workspace(spark, tables_dir, "payment_run")
    return payment.payment_totals(ws, payment.run_payment(ws, run_clock(spark)))


def archive_settled(spark: SparkSession, tables_dir: str, before: str = ARCHIVE_BEFORE) -> DataFrame:
    """Move lines and orders settled before a date to an archive; return their ids."""
    return archive.run_archive(_workspace(spark, tables_dir, "archive_settled"), before)


def month_end_liabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each hotel was owed at every month's end for ended stays."""
    t = _tables(spark, tables_dir)
    return liabilities.month_end_liabilities(t.orders(), t.ledger())


# ---------------------------------------------------------------- streaming


def ingest_lines_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the lines of ``tables_dir`` through intake; return the clean table."""
    out = new_run_dir(spark, "ingest_lines_stream")
    return intake.run_line_intake(spark, tables_dir, out)


def ledger_monitor_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the ledger of ``tables_dir`` through the monitor; return its counts."""
    out = new_run_dir(spark, "ledger_monitor_stream")
    status = _tables(spark, tables_dir).status()
    return monitor.run_ledger_monitor(spark, tables_dir, status, out)


def reconcile_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide the lines of ``tables_dir`` as a stream; return the appended rows."""
    ws = _workspace(spark, tables_dir, "reconcile_stream")
    return stream_reconcile.run_stream_reconcile(
        ws, tables_dir, f"{ws.root}/_checkpoint", as_of=run_clock(spark)
    )


def misdirected_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending lines whose code is open only at another hotel."""
    t = _tables(spark, tables_dir)
    ledger = t.ledger()
    return codes.misdirected_claims(
        matching.pending_lines(t.lines_with_copies(), ledger), matching.open_orders(t.orders(), ledger)
    )
