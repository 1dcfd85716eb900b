"""Approximate queries stay within their stated error of exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from stmtrecon import catalog
from stmtrecon.operators import profile, summaries, views
from stmtrecon.sources.schemas import LINES
from stmtrecon.sources.tables import TableSet


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return TableSet.from_dir(spark, sf001)


def test_table_profile_approx_is_close(spark, sf001):
    exact = {r["column_name"]: r for r in catalog.table_profile(spark, sf001, (LINES,)).collect()}
    approx = {r["column_name"]: r for r in catalog.table_profile_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys() == set(TableSet.from_dir(spark, sf001).raw(LINES).columns)
    for name, e in exact.items():
        a = approx[name]
        assert (a["rows"], a["nulls"], a["min_value"], a["max_value"]) == (
            e["rows"], e["nulls"], e["min_value"], e["max_value"])
        assert abs(a["distinct_values"] - e["distinct_values"]) <= 0.05 * e["distinct_values"]


def test_profile_of_few_rows_by_hand(spark):
    rows = [(1, "b ", None), (2, "b", None), (2, None, None), (None, "", None)]
    raw = spark.createDataFrame(rows, "id bigint, code string, amount decimal(10,2)")
    expected = [("id", 4, 1, 2, "1", "2"), ("code", 4, 1, 3, "", "b "), ("amount", 4, 4, 0, None, None)]
    assert sorted(map(tuple, profile.table_profile(raw).collect())) == sorted(expected)
    parts = profile.profile_parts(raw)
    assert sorted(map(tuple, profile.profile_of(parts, raw.columns).collect())) == sorted(expected)
    empty = profile.profile_of(profile.profile_parts(raw.limit(0)), raw.columns)
    assert {tuple(r)[1:] for r in empty.collect()} == {(0, 0, 0, None, None)}


def test_stored_parts_take_in_new_rows(spark, tmp_path):
    raw = spark.range(30_000).selectExpr("id % 20000 as id", "cast(id as string) as code")
    for batch in (raw.where("code < '5'"), raw.where("code >= '5'")):
        profile.profile_parts(batch).write.mode("append").parquet(f"{tmp_path}/parts")
    found = {r.column_name: r for r in profile.profile_of(spark.read.parquet(f"{tmp_path}/parts"), raw.columns).collect()}
    assert (found["id"].rows, found["id"].min_value, found["id"].max_value) == (30_000, "0", "19999")
    assert abs(found["id"].distinct_values - 20_000) < 1_000 and abs(found["code"].distinct_values - 30_000) < 1_500


def test_distinct_codes_are_close(spark, sf001, tables):
    got = {r["side"]: r for r in catalog.distinct_codes_approx(spark, sf001).collect()}
    exact = {
        "lines": tables.lines_with_copies().select(F.count_distinct(F.lower("record_locator"))).first()[0],
        "orders": tables.orders().select(F.count_distinct(F.lower("record_locator"))).first()[0],
    }
    for side, n in exact.items():
        assert abs(got[side]["codes"] - n) <= 0.02 * n
        assert math.isclose(got[side]["space_used"], got[side]["codes"] / 36**6)


def test_adjustment_quantile_ranks_are_close(spark, sf001, tables):
    view = views.ledger_view(tables.ledger(), tables.status())
    got = summaries.adjustment_quantiles(view, tables.orders()).collect()
    accepted = (
        view.filter((F.col("status") == "CONCILIATED") & F.col("adjustment_amount").isNotNull())
        .join(tables.orders().select(F.col("id").alias("payment_order_id"), "supplier_id"), "payment_order_id", "left")
        .select("supplier_id", F.col("adjustment_amount_currency").alias("currency"), "adjustment_amount")
        .collect()
    )
    groups: dict = {}
    for r in accepted:
        groups.setdefault((r["supplier_id"], r["currency"]), []).append(r["adjustment_amount"])
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r["supplier_id"], r["currency"])])
        n = len(values)
        assert r["rows"] == n
        for q, p in ((r["p50"], 0.5), (r["p90"], 0.9)):
            first = values.index(q) + 1
            last = n - values[::-1].index(q)
            slack = max(1.0, 0.01 * n)
            assert first - slack <= p * n <= last + slack


def test_heavy_suppliers_are_found(spark, sf001, tables):
    got = {r["supplier_id"]: r for r in catalog.heavy_suppliers(spark, sf001).collect()}
    lines = tables.lines()
    n = lines.count()
    for r in lines.groupBy("supplier_id").count().collect():
        share = r["count"] / n
        if share >= 0.02:
            assert r["supplier_id"] in got
            assert abs(got[r["supplier_id"]]["lines"] - r["count"]) <= 0.005 * n
        if share < 0.015:
            assert r["supplier_id"] not in got
