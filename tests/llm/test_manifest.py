"""The manifest against one built row by row, over texts made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from stmtrecon.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, level string"


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    values = [row[k] for k in ("doc_id", "source", "lang", "n_chars", "text")]
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes: list[str], at: int) -> tuple[str, list[str]]:
    """The root over ``nodes`` and the siblings of node ``at``, one level after the other."""
    siblings = []
    while len(nodes) > 1:
        run = nodes[at // 16 * 16 : at // 16 * 16 + 16]
        siblings += run[: at % 16] + run[at % 16 + 1 :]
        nodes, at = [h(*nodes[k : k + 16]) for k in range(0, len(nodes), 16)], at // 16
    return nodes[0], siblings


def order(value):
    return (value is not None, value if value is None or isinstance(value, int) else value.encode())


@pytest.mark.parametrize("part_leaves", [16, 4096])
def test_proofs_equal_those_of_a_plain_tree(spark, monkeypatch, part_leaves):
    monkeypatch.setattr(manifest, "PART_LEAVES", part_leaves)
    rows = [(k, "hot", "de", k, f"Text {k}", "x") for k in range(290)]
    rows += [(1000 + k, f"s{k % 18}é", None, None, "É ß" if k % 3 else None, None) for k in range(40)]
    rows += [(2000, None, "en", 0, "", "y"), (None, None, "en", 1, "A", "y"), (3000, "one", "en", 1, "B", "y")]
    rows += [rows[5], rows[5]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    lower = F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))
    found = manifest.prove_rows(docs, {"text": lower}).collect()

    given = [dict(zip(("doc_id", "source", "lang", "n_chars", "text"), r)) for r in rows]
    sources = sorted({r["source"] for r in given}, key=order)
    trees = {s: sorted((order(r["doc_id"]), leaf(r)) for r in given if r["source"] == s) for s in sources}
    subroots = [climb([d for _, d in trees[s]], 0)[0] for s in sources]
    root = climb(subroots, 0)[0]
    expected = []
    for k, source in enumerate(sources):
        for at, (key, digest) in enumerate(trees[source]):
            siblings = climb([d for _, d in trees[source]], at)[1] + climb(subroots, k)[1]
            text = next(r["text"] for r in given if order(r["doc_id"]) == key and r["source"] == source)
            same = key[1] is None or key[1] % 2 == 1 or text is None or text == text.lower()
            expected.append((key[1], digest, subroots[k], root, h(*siblings), same))
    got = [(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert all((r.folded_root == root) == r.verified for r in found)


def test_neighbours_share_what_they_lack():
    for size, first, last in [(1, 0, 0), (40, 3, 20), (600, 256, 511), (600, 599, 599), (17, 0, 16)]:
        known = {(0, k) for k in range(first, last + 1)}
        lacking, level, width = set(), 0, size
        while width > 1:
            at = {k for lv, k in known if lv == level}
            runs = {k // 16 for k in at}
            lacking |= {(level, k) for r in runs for k in range(r * 16, min(r * 16 + 16, width)) if k not in at}
            known |= {(level + 1, r) for r in runs}
            level, width = level + 1, -(-width // 16)
        found = [(level, k) for level, a, b in manifest.missing_nodes(first, last, size) for k in range(a, b + 1)]
        assert len(found) == len(lacking) and set(found) == lacking


def test_single_row_and_empty_table(spark):
    docs = spark.createDataFrame([(7, "s", "en", 1, "A", None)], SCHEMA)
    row = manifest.prove_rows(docs).first()
    assert row.root == row.subroot == row.leaf == leaf(docs.first()) and row.proof_sha256 == h() and row.verified
    assert manifest.prove_rows(docs.limit(0)).collect() == []
