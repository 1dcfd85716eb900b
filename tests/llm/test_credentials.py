"""Verdicts on credentials; all of them are made up for the tests."""

from __future__ import annotations

import pytest

from stmtrecon.llm import credentials

DOCS = "doc_id long, text string, source string"
BEGIN, END = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"


@pytest.mark.parametrize(
    "layout",
    [
        "\n{}\n{}\n",
        "\\n{}\\n{}\\n",
        "\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n{}\n{}\n",
        '\\n" +\n  "{}\\n" +\n  "{}\\n" +\n  "',
    ],
)
def test_whole_keys_are_masked_however_they_are_written(spark, layout):
    keys = [layout.format(f"MIIEmadeUp{k}" * 500, "AbC+/9==") for k in range(5)]
    docs = spark.createDataFrame([(k, f'"key": "{BEGIN}{key}{END}", x', f"s{k}") for k, key in enumerate(keys)], DOCS)
    assert {r.text for r in credentials.mask_secrets(docs).collect()} == {'"key": "<secret>", x'}


def test_copies_of_a_key_are_one_example_and_cut_off_keys_are_found(spark):
    breaks = ["\n", "\\n", "\r\n", "\\r\\n"]
    rows = [(k, f"{BEGIN}{b}MIIEcopied{b}{END}", f"s{k}") for k, b in enumerate(breaks)]
    rows.append((9, f'{{"key": "{BEGIN}\\nMIIEcutOff", "x": 1}}', "s9"))
    docs = spark.createDataFrame(rows, DOCS)
    masked = {r.doc_id: r.text for r in credentials.mask_secrets(docs).collect()}
    assert masked == {**{k: t for k, t, _ in rows}, 9: '{"key": "<secret>", "x": 1}'}


def test_a_value_spread_within_one_source_is_an_example(spark):
    rows = [(k, f"page {k}: password=changeme1", "wiki") for k in range(30)]
    rows += [(k, f"file {k}: password=hunter22", "wiki") for k in range(30, 33)]
    found = credentials.secret_report(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id for r in found if r.n_live} == {30, 31, 32}
    assert sum(r.n_example for r in found) == 30
