"""The legacy profile equals a plain sequential loop over random claims.

Each example is a handful of made-up lines, orders and hotels with codes
that collide ignoring case, repeated claims and missing hotels.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stmtrecon.functions.rules import as_of_literal
from stmtrecon.operators.classify import classify_legacy
from stmtrecon.operators.matching import legacy_candidates
from stmtrecon.sources.schemas import LINES, ORDERS, SCHEMAS, SUPPLIERS

AS_OF = dt.datetime(2017, 9, 1)
CODES = ["AB1", "ab1", "CD2", "EF3", None]
CURRENCIES = ["USD", "EUR", "US_", None]
STATEMENTS = ["S-1", "S-2", "S-3", None]


def _pad(text: str) -> str:
    return text if len(text) >= 3 else text.ljust(3)


def _like(value: str, pattern: str) -> bool:
    pad = _pad
    regex = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in pad(pattern))
    return re.fullmatch(regex, pad(value), re.DOTALL) is not None


def _decide(order, line, sup):
    if order is None:
        return 4
    if order["checkout"] is not None and order["checkout"] > AS_OF:
        return 1
    if order["total_cost_currency"] is not None and line["currency"] is not None:
        if not _like(order["total_cost_currency"], line["currency"]):
            return 2
    cost, amount = order["total_cost"], line["amount"]
    perc, top = sup["conciliation_tolerance_perc"], sup["conciliation_tolerance_max"]
    if None not in (cost, amount, perc, top):
        diff = cost - amount
        if diff * 100 < perc * amount and diff < top:
            return 5
    return 3


def sequential(lines, orders, suppliers):
    sups = {s["id"]: s for s in suppliers}
    pending_orders = [o for o in orders if (o["status"] or "").strip(" ") == "PENDING"]
    work = sorted(
        (l for l in lines if (l["status"] or "").strip(" ") == "PENDING" and l["statement_locator"] is not None),
        key=lambda l: (l["statement_locator"], l["id"]),
    )
    used, out = set(), {}
    for l in work:
        matches = [
            o for o in pending_orders
            if l["record_locator"] is not None and o["record_locator"] is not None
            and o["supplier_id"] == l["supplier_id"]
            and o["record_locator"].lower() == l["record_locator"].lower()
        ]
        if l["supplier_id"] not in sups or len(matches) >= 2:
            out[l["id"]] = None
            continue
        cand = matches[0] if matches and matches[0]["id"] not in used else None
        status = _decide(cand, l, sups[l["supplier_id"]])
        if status == 5:
            used.add(cand["id"])
        out[l["id"]] = status
    return out


@st.composite
def claims(draw):
    suppliers = [
        {"id": i, "conciliation_tolerance_perc": Decimal(draw(st.sampled_from(["0", "5", "10"]))),
         "conciliation_tolerance_max": Decimal(draw(st.sampled_from(["1", "10", "50"])))}
        for i in (1, 2)
    ]
    orders = [
        {"id": 100 + i, "record_locator": draw(st.sampled_from(CODES)), "supplier_id": draw(st.sampled_from([1, 2, 3])),
         "total_cost": Decimal(draw(st.integers(90, 110))), "total_cost_currency": draw(st.sampled_from(["USD", "EUR"])),
         "status": draw(st.sampled_from(["PENDING", " PENDING ", "CONCILIATED"])),
         "checkout": draw(st.sampled_from([dt.datetime(2017, 8, 1), dt.datetime(2017, 10, 1), None]))}
        for i in range(draw(st.integers(0, 5)))
    ]
    lines = [
        {"id": i, "record_locator": draw(st.sampled_from(CODES)), "supplier_id": draw(st.sampled_from([1, 2, 3, None])),
         "amount": Decimal(draw(st.integers(85, 115))), "currency": draw(st.sampled_from(CURRENCIES)),
         "statement_locator": draw(st.sampled_from(STATEMENTS)),
         "status": draw(st.sampled_from(["PENDING", "PENDING", "pending", "NOT_FOUND"]))}
        for i in range(1, draw(st.integers(1, 8)) + 1)
    ]
    return lines, orders, suppliers


def _frame(spark, table, rows):
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(claims())
def test_legacy_equals_sequential_loop(spark, data):
    lines, orders, suppliers = data
    decided = classify_legacy(
        legacy_candidates(
            _frame(spark, LINES, lines), _frame(spark, ORDERS, orders), _frame(spark, SUPPLIERS, suppliers)
        ),
        as_of_literal(AS_OF),
    )
    got = {r[0]: r[1] for r in decided.select("hotel_statement_id", F.col("status_id")).collect()}
    assert got == sequential(lines, orders, suppliers)
