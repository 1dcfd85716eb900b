"""Orders stored in buckets meet the pending lines without being shuffled.

Codes and amounts are made up for the tests.
"""

from __future__ import annotations

import re
from dataclasses import replace

import pytest

from stmtrecon.operators import layout, matching
from stmtrecon.sources.schemas import ORDERS, SCHEMAS
from tests.builders import line, order, supplier, write_tables
from tests.compare import plan_text


@pytest.fixture
def tables(spark, tmp_path):
    found = write_tables(
        spark, str(tmp_path / "tables"), suppliers=[supplier(1)],
        orders=[order(10, "AAA111"), order(11, "BBB222  "), order(12, None), order(13, "4")],
        lines=[line(1, "AAA111"), line(2, "BBB222"), line(3, "CCC333"), line(4, None)],
    )
    path = str(tmp_path / "buckets")
    layout.write_buckets(found.orders(), layout.BUCKET_KEYS, 8, path)
    name = layout.open_buckets(spark, SCHEMAS[ORDERS], layout.BUCKET_KEYS, 8, path)
    return replace(found, order_buckets=name)


def shuffled_before_a_join(df) -> bool:
    """Whether an exchange lies between the scan of the orders and their first join."""
    above = []  # the plan's lines, each with its depth, from the root to the scan
    for text in plan_text(df, "simple").splitlines():
        depth = len(re.match(r"[\s:+-]*", text)[0])
        above = [(d, t) for d, t in above if d < depth] + [(depth, text)]
        if "FileScan" in text and "total_cost" in text:
            for _, step in reversed(above):
                if "Join" in step:
                    return False
                if "Exchange" in step:
                    return True
    raise AssertionError("no scan of the orders")


def test_bucketed_orders_are_not_shuffled(spark, tables):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for found, shuffled in ((tables, False), (replace(tables, order_buckets=None), True)):
            pairs = matching.match_open_orders(found.lines(), found.suppliers(), found.orders(), found.ledger())
            assert shuffled_before_a_join(pairs) == shuffled
            rows = {(r["hotel_statement_id"], r["payment_order_id"]) for r in pairs.collect()}
            assert rows == {(1, 10), (2, 11), (3, None), (4, None)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
