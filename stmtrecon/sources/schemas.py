"""Fixed schemas of the raw tables and the declared sizes of their columns.

Tables are always read with these schemas (never inferred), so a file with a
drifted type fails at read time instead of silently changing a join key.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()

LINES = "hotel_statement"
ORDERS = "payment_order"
SUPPLIERS = "hotel_supplier"
LEDGER = "conciliation"
STATUS = "conciliation_status"

TABLE_NAMES = (LINES, ORDERS, SUPPLIERS, LEDGER, STATUS)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    LINES: _struct(
        ("id", T.LongType()),
        ("record_locator", T.StringType()),
        ("supplier_id", T.LongType()),
        ("amount", MONEY),
        ("currency", T.StringType()),
        ("statement_locator", T.StringType()),
        ("status", T.StringType()),
        ("created", TS),
        ("modified", TS),
    ),
    ORDERS: _struct(
        ("id", T.LongType()),
        ("record_locator", T.StringType()),
        ("supplier_id", T.LongType()),
        ("total_amount", MONEY),
        ("total_amount_currency", T.StringType()),
        ("total_cost", MONEY),
        ("total_cost_currency", T.StringType()),
        ("status", T.StringType()),
        ("checkin", TS),
        ("checkout", TS),
        ("created", TS),
        ("modified", TS),
    ),
    SUPPLIERS: _struct(
        ("id", T.LongType()),
        ("legal_name", T.StringType()),
        ("tax_payer_id", T.StringType()),
        ("country", T.StringType()),
        ("conciliation_criteria", T.StringType()),
        ("conciliation_tolerance_perc", MONEY),
        ("conciliation_tolerance_max", MONEY),
        ("status", T.StringType()),
    ),
    LEDGER: _struct(
        ("id", T.LongType()),
        ("hotel_statement_id", T.LongType()),
        ("statement_locator", T.StringType()),
        ("payment_order_id", T.LongType()),
        ("conciliated_amount", MONEY),
        ("conciliated_amount_currency", T.StringType()),
        ("adjustment_amount", MONEY),
        ("adjustment_amount_currency", T.StringType()),
        ("status", T.StringType()),
        ("created", TS),
        ("modified", TS),
        ("status_id", T.IntegerType()),
    ),
    STATUS: _struct(
        ("id", T.IntegerType()),
        ("name", T.StringType()),
    ),
}

# Columns of a ledger row as the final job writes it (no legacy columns).
FINAL_LEDGER_COLUMNS = (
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

# Columns of a ledger row as the legacy job writes it.
LEGACY_LEDGER_COLUMNS = (
    "id",
    "hotel_statement_id",
    "statement_locator",
    "payment_order_id",
    "conciliated_amount",
    "conciliated_amount_currency",
    "adjustment_amount",
    "adjustment_amount_currency",
    "status",
    "created",
    "modified",
)

# Declared sizes of the source columns: text limits are UTF-8 bytes after
# trailing spaces are removed; id columns hold at most ten decimal digits;
# small integer codes hold one signed digit.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    LINES: {"record_locator": 6, "currency": 3, "statement_locator": 20, "status": 200},
    ORDERS: {
        "record_locator": 6,
        "total_amount_currency": 3,
        "total_cost_currency": 3,
        "status": 20,
    },
    SUPPLIERS: {
        "legal_name": 100,
        "tax_payer_id": 20,
        "country": 2,
        "conciliation_criteria": 10,
        "status": 10,
    },
    LEDGER: {
        "statement_locator": 20,
        "conciliated_amount_currency": 3,
        "adjustment_amount_currency": 3,
        "status": 20,
    },
    STATUS: {},
}
ID_COLUMNS: dict[str, tuple[str, ...]] = {
    LINES: ("id", "supplier_id"),
    ORDERS: ("id", "supplier_id"),
    SUPPLIERS: ("id",),
    LEDGER: ("id", "hotel_statement_id", "payment_order_id"),
    STATUS: (),
}
SMALL_CODE_COLUMNS: dict[str, tuple[str, ...]] = {LEDGER: ("status_id",)}
MAX_ID = 9_999_999_999
MAX_SMALL_CODE = 9
