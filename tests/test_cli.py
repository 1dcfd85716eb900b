"""The command line runs the jobs against a persistent workspace."""

from __future__ import annotations

from stmtrecon.__main__ import main, named_jobs
from stmtrecon.plans import linking
from tests.builders import line, order, supplier, write_tables


def test_named_jobs_cover_the_catalog():
    jobs = named_jobs()
    assert {"reconcile_all", "classify_lines", "ledger_view", "ingest_lines_stream"} <= set(jobs)


def test_reconcile_twice_then_query(spark, sf0001, tmp_path):
    ws = str(tmp_path / "ws")
    assert main(["reconcile", "--tables", sf0001, "--workspace", ws, "--as-of", "2017-09-01 00:00:00"]) == 0
    assert main(["reconcile", "--tables", sf0001, "--workspace", ws, "--as-of", "2018-01-01 00:00:00"]) == 0
    first, second = sorted((tmp_path / "ws" / "versions").iterdir())
    assert spark.read.parquet(str(first / "ledger_rows")).count() > 0
    assert spark.read.parquet(str(second / "ledger_rows")).count() == 0
    assert main(["reconcile", "--strict", "--tables", sf0001, "--workspace", ws]) == 1
    out = str(tmp_path / "summary")
    assert main(["query", "outcome_summary", "--tables", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 5
    assert spark.conf.get("stmtrecon.as_of", None) is None


def test_migrate_and_link_in_a_lasting_workspace(spark, tmp_path, capsys):
    """The codes and amounts are made up for the test."""
    rows = [line(1, "AAA111", status="CONCILIATED"), line(2, "AAA111"), line(3, "BBB222")]
    write_tables(spark, str(tmp_path / "tables"), suppliers=[supplier(1)], orders=[order(10, "aaa111"), order(20, "BBB222")], lines=rows)
    place = ["--tables", str(tmp_path / "tables"), "--workspace", str(tmp_path / "runs")]
    assert main(["migrate", *place]) == 0
    assert main(["link", "--strict", *place]) == 1
    assert main(["link", *place]) == 0
    assert main(["reconcile", "--as-of", "2017-09-01 00:00:00", *place]) == 0
    versions = [text.split()[1] for text in capsys.readouterr().out.splitlines() if text.startswith("published")]
    assert [v[-1] for v in versions] == ["1", "2", "3"]
    links = {r.id: r.lines for r in spark.read.parquet(f"{versions[1]}/{linking.ORDER_LINKS}").collect()}
    assert links == {10: 2, 20: 1}


def test_repair_pay_and_archive_share_a_workspace(spark, sf0001, tmp_path, capsys):
    where = ["--tables", sf0001, "--workspace", str(tmp_path / "ws")]
    assert main(["repair", "--as-of", "2017-09-01 00:00:00", *where]) == 0
    assert main(["pay", "--as-of", "2017-09-02 00:00:00", *where]) == 0
    assert main(["archive", "--before", "2017-01-01 00:00:00", *where]) == 0
    assert "order\t" in capsys.readouterr().out
