"""Ids are start + rank in the requested order, whatever the skew."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from stmtrecon.operators.ids import assign_ids
from stmtrecon.operators.ranks import ranked


def nulls_first(value):
    return (0, 0) if value is None else (1, value)


def test_ids_follow_the_order_with_hot_keys(spark):
    rnd = random.Random(7)
    rows = set()
    for line in [5, 6, 7, 8, 9, 1 << 21, (1 << 21) + 3, -4]:
        for _ in range(400 if line in (6, 9) else rnd.randint(1, 3)):
            order = rnd.choice([None, rnd.randint(-10**10 + 1, 10**10 - 1)])
            kept = order is not None and rnd.random() < 0.5
            rows.add((rnd.randint(0, 2), line, order if kept else None, order))
    df = spark.createDataFrame(list(rows), "g int, line bigint, kept bigint, cand bigint").repartition(5)
    out = assign_ids(df, ["g", "line", F.asc_nulls_first("kept"), F.asc_nulls_first("cand")], F.lit(100).cast("bigint"))
    got = {(r["g"], r["line"], r["kept"], r["cand"]): r["id"] for r in out.collect()}
    expected = sorted(rows, key=lambda r: (r[0], r[1], nulls_first(r[2]), nulls_first(r[3])))
    assert got == {r: 101 + i for i, r in enumerate(expected)}


def test_ranks_count_ties_and_take_empty_tables(spark):
    df = spark.createDataFrame([(k % 3, str(k)) for k in range(500)] + [(None, None)] * 4, "a int, b string")
    out = ranked(df, ["a"], "place")
    assert out.columns == ["a", "b", "place"]
    rows = sorted(out.collect(), key=lambda r: r.place)
    assert [r.place for r in rows] == list(range(504))
    assert [r.a for r in rows] == [None] * 4 + [0] * 167 + [1] * 167 + [2] * 166
    assert ranked(df.limit(0), ["a", "b"]).collect() == []
