"""Small raw tables written as Parquet for scenario tests.

Every row here is made up for the tests; names, codes and amounts are
invented.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from stmtrecon.sources.schemas import LEDGER, LINES, ORDERS, SCHEMAS, STATUS, SUPPLIERS
from stmtrecon.sources.tables import TableSet

AS_OF = "2017-09-01 00:00:00"
PAST = dt.datetime(2017, 8, 1)
FUTURE = dt.datetime(2017, 10, 1)
DAY = dt.datetime(2017, 7, 1)

STATUS_ROWS = [
    {"id": 1, "name": "CHECKOUT_PENDING    "},
    {"id": 2, "name": "WRONG_CURRENCY      "},
    {"id": 3, "name": "ERROR_TOLERANCE     "},
    {"id": 4, "name": "NOT_FOUND           "},
    {"id": 5, "name": "CONCILIATED         "},
]


def money(value) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def supplier(id, perc=5, max_abs=10, status="ACTIVE", name="Hotel Invented"):
    return {
        "id": id,
        "legal_name": name,
        "tax_payer_id": "00-00000000-0",
        "country": "AR",
        "conciliation_criteria": None,
        "conciliation_tolerance_perc": money(perc),
        "conciliation_tolerance_max": money(max_abs),
        "status": status,
    }


def order(id, code, supplier_id=1, cost=100, currency="USD", checkout=PAST, status="PENDING", modified=DAY):
    return {
        "id": id,
        "record_locator": code,
        "supplier_id": supplier_id,
        "total_amount": money(cost),
        "total_amount_currency": currency,
        "total_cost": money(cost),
        "total_cost_currency": currency,
        "status": status,
        "checkin": DAY,
        "checkout": checkout,
        "created": DAY,
        "modified": modified,
    }


def line(id, code, supplier_id=1, amount=100, currency="USD", statement="S-1", status="PENDING", created=DAY, modified=DAY):
    return {
        "id": id,
        "record_locator": code,
        "supplier_id": supplier_id,
        "amount": money(amount),
        "currency": currency,
        "statement_locator": statement,
        "status": status,
        "created": created,
        "modified": modified,
    }


def decision(id, line_id, order_id=None, status_id=None, status=None, modified=DAY):
    return {
        "id": id,
        "hotel_statement_id": line_id,
        "statement_locator": None,
        "payment_order_id": order_id,
        "conciliated_amount": None,
        "conciliated_amount_currency": None,
        "adjustment_amount": None,
        "adjustment_amount_currency": None,
        "status": status,
        "created": DAY,
        "modified": modified,
        "status_id": status_id,
    }


def write_tables(
    spark: SparkSession,
    root: str,
    lines=(),
    orders=(),
    suppliers=(),
    ledger=(),
    status=tuple(STATUS_ROWS),
) -> TableSet:
    for name, rows in (
        (LINES, lines),
        (ORDERS, orders),
        (SUPPLIERS, suppliers),
        (LEDGER, ledger),
        (STATUS, status),
    ):
        schema = SCHEMAS[name]
        records = [tuple(r.get(f) for f in schema.fieldNames()) for r in rows]
        spark.createDataFrame(records, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return TableSet.from_dir(spark, root)
