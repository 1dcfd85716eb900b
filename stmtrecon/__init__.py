"""Statement reconciliation on Spark.

Hotels send statement lines that claim an amount for a booking; the company
holds one payment order per booking.  This package decides every unprocessed
line against its open order (accepted, outside tolerance, wrong currency,
check-out pending, or not found), appends the decision to an append-only
ledger, and provides the status views, integrity checks, profiling, schema
migration, clustering and streaming intake that surround that core.

Every job is a DataFrame plan: Catalyst and the adaptive executor choose join
strategies, and no row passes through Python.
"""

from stmtrecon.functions.status import Status

__all__ = ["Status"]
