"""Every named job with an SQL specification returns exactly what the SQL
does, on the regular tables, on the tables with odd rows, and on a built
skewed table set."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from stmtrecon import catalog
from stmtrecon.sqlspec import sql_specs
from tests.builders import decision, line, order, supplier, write_tables
from tests.compare import assert_same

SQL = sql_specs()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_spec(spark, sf001, name):
    job = getattr(catalog, name)
    assert_same(job(spark, sf001), sf001, SQL[name])


@pytest.fixture(scope="module")
def odd(data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    return folder


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_spec_on_odd_rows(spark, odd, name):
    assert_same(getattr(catalog, name)(spark, odd), odd, SQL[name])


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """A third of all lines and orders belong to one hotel, many lines share
    one code, one line is delivered many times, and many codes are NULL.
    All rows are made up for the test."""
    root = str(tmp_path_factory.mktemp("skewed"))
    lines, orders = [], []
    for i in range(1, 601):
        hot = i % 3 == 0
        sup = 1 if hot else 2 + i % 7
        code = None if i % 11 == 0 else ("HOT001" if i % 13 == 0 else f"K{i:05d}")
        lines.append(line(i, code, supplier_id=sup, amount=100 + i % 9 - 4,
                          currency="USD" if i % 17 else "US_", statement=f"{sup}-2017{1 + i % 12:02d}",
                          status="PENDING" if i % 19 else "CONCILIATED",
                          created=dt.datetime(2017, 1 + i % 12, 1 + i % 27)))
        if i % 5:
            orders.append(order(1000 + i, code if code != "HOT001" else f"K{i:05d}", supplier_id=sup,
                                cost=100 + i % 6, checkout=dt.datetime(2017, 1 + i % 12, 10),
                                status="PENDING" if i % 23 else "CONCILIATED"))
    orders.append(order(5000, "HOT001", supplier_id=1))
    copies = [dict(lines[5]) for _ in range(200)]
    ledger = [decision(1 + j, 3 * j + 1, order_id=1000 + 3 * j + 1 if j % 2 else None,
                       status_id=3 if j % 2 else 4) for j in range(60)]
    return write_tables(
        spark, root, lines=lines + copies, orders=orders,
        suppliers=[supplier(k, perc=1 + k % 5, max_abs=10 * k) for k in range(1, 10)],
        ledger=ledger,
    ).paths["hotel_statement"][0].rsplit("/", 1)[0]


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_spec_on_skewed_rows(spark, skewed, name):
    assert_same(getattr(catalog, name)(spark, skewed), skewed, SQL[name])
