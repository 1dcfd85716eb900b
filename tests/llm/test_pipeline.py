"""The whole corpus pipeline on documents made up so that every stage has work."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

ITEM = "which of these seven rivers flows through the largest number of capital cities in europe"
SECRET = "AKIA" + "Q7" * 10  # made up


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, path = random.Random(6), str(tmp_path_factory.mktemp("corpus"))
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7)))
    rows, labels = [], []
    for k in range(240):
        words = [word() for _ in range(90)]
        if bad := k % 4 == 0:
            words = [w.upper() + "%$#1" for w in words]
        rows.append((k, " ".join(words), "en", f"s{k % 3}", 7))
        labels.append((k, int(not bad), 0))
    good = [r for r in rows if r[0] % 4]
    rows.append((1000, good[0][1] + " end", "en", "s0", 7))
    rows.append((1001, f"{good[1][1][::-1]} {ITEM} and so on", "en", "s0", 7))
    rows.append((1002, f"{good[2][1][::-1]} {SECRET} was here", "en", "s0", 7))
    rows.append((1003, None, None, None, None))
    write(spark, path, "documents", rows, "doc_id long, text string, lang string, source string, n_chars long")
    write(spark, path, "labels", labels, "doc_id long, quality int, toxic int")
    write(spark, path, "benchmark", [(1, ITEM), (2, None)], "item_id long, text string")
    return path


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    first, copies, items, secrets, mixed = kept.values()
    good = {k for k in range(240) if k % 4}
    assert len(good - first.keys()) <= 3 and len([k for k in first if k < 240 and k % 4 == 0]) <= 3
    assert first.keys() - copies.keys() == {1000}
    assert copies.keys() == items.keys() and ITEM in copies[1001] and "rivers" not in items[1001]
    assert SECRET in items[1002] and SECRET not in secrets[1002] and secrets[1002].endswith("was here")
    assert [k for k in items if items[k] != copies[k]] == [1001]
    assert mixed.keys() <= secrets.keys() and len(mixed) > 100


def test_whole_run_on_an_empty_table(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
