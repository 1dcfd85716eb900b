"""The single-line decision cases: the first rule that holds wins."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from stmtrecon.functions.rules import as_of_literal
from stmtrecon.operators.classify import classify
from tests.builders import money
from tests.compare import plan_text

AS_OF = dt.datetime(2017, 9, 1)
BASE = dict(
    payment_order_id=1,
    checkout=dt.datetime(2017, 8, 1),
    total_cost_currency="USD",
    currency="USD",
    total_cost=100,
    amount=100,
    tolerance_perc=5,
    tolerance_max=10,
)

# (change from the defaults, expected status, expected adjustment)
CASES = [
    ({}, 5, "0.00"),
    ({"amount": 97}, 5, "3.00"),
    ({"amount": 90}, 3, None),
    ({"total_cost": 105}, 3, None),
    ({"total_cost": "104.99"}, 5, "4.99"),
    ({"total_cost": 1010, "amount": 1000}, 3, None),
    ({"total_cost": "1009.99", "amount": 1000}, 5, "9.99"),
    ({"amount": 900}, 5, "-800.00"),
    ({"amount": "95.10"}, 3, None),
    ({"tolerance_perc": 0, "tolerance_max": 0}, 3, None),
    ({"total_cost": 0, "amount": 0}, 3, None),
    ({"total_cost": -100, "amount": -100}, 3, None),
    ({"tolerance_perc": None}, 3, None),
    ({"tolerance_max": None}, 3, None),
    ({"amount": None}, 3, None),
    ({"total_cost": None}, 3, None),
    ({"currency": "EUR"}, 2, None),
    ({"currency": "usd"}, 2, None),
    ({"currency": None}, 5, "0.00"),
    ({"total_cost_currency": None}, 5, "0.00"),
    ({"currency": "US_"}, 5, "0.00"),
    ({"currency": "%%%"}, 5, "0.00"),
    ({"currency": "%"}, 2, None),
    ({"currency": "U\\D"}, 2, None),
    ({"checkout": AS_OF + dt.timedelta(seconds=1)}, 1, None),
    ({"checkout": AS_OF}, 5, "0.00"),
    ({"checkout": None}, 5, "0.00"),
    ({"checkout": dt.datetime(2017, 10, 1), "currency": "EUR", "amount": 1}, 1, None),
    ({"currency": "EUR", "amount": 1}, 2, None),
    ({"payment_order_id": None}, 4, None),
]

SCHEMA = (
    "case int, payment_order_id bigint, checkout timestamp_ntz, total_cost_currency string, "
    "currency string, total_cost decimal(10,2), amount decimal(10,2), "
    "tolerance_perc decimal(10,2), tolerance_max decimal(10,2)"
)


@pytest.fixture(scope="module")
def decided(spark):
    rows = []
    for i, (change, _, _) in enumerate(CASES):
        r = dict(BASE, **change)
        rows.append(
            (
                i,
                r["payment_order_id"],
                r["checkout"],
                r["total_cost_currency"],
                r["currency"],
                money(r["total_cost"]),
                money(r["amount"]),
                money(r["tolerance_perc"]),
                money(r["tolerance_max"]),
            )
        )
    df = spark.createDataFrame(rows, SCHEMA)
    out = classify(df, as_of_literal(AS_OF)).select("case", "status_id", "adjustment_amount")
    return {r["case"]: (r["status_id"], r["adjustment_amount"]) for r in out.collect()}


@pytest.mark.parametrize("case", range(len(CASES)))
def test_decision_case(decided, case):
    _, status, adjustment = CASES[case]
    got_status, got_adjustment = decided[case]
    assert got_status == status
    assert got_adjustment == (None if adjustment is None else Decimal(adjustment))


def test_rules_stay_in_the_jvm(spark):
    """The decision is built-in expressions only: no Python UDF in the plan."""
    df = spark.createDataFrame([], SCHEMA)
    plan = plan_text(classify(df, as_of_literal(AS_OF)))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
