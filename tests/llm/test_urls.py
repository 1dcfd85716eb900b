"""Verdicts on made-up pages by what their hosts are linked with."""

from __future__ import annotations

from stmtrecon.llm import urls

PAGES = "page_id long, url string, html string"
RULES = [urls.Rule("block", "bad.one.example", "/"), urls.Rule("allow", "good.two.example", "/")]


def verdicts(spark, rows):
    return {r.page_id: r.verdict for r in urls.judge_pages(spark.createDataFrame(rows, PAGES), RULES).collect()}


def test_subdomains_are_joined_by_a_domain_without_pages(spark):
    rows = [
        (1, "http://bad.one.example/", ""),
        (2, "http://a.b.one.example/", ""),
        (3, "http://good.two.example/", ""),
        (4, "http://other.two.example/", ""),
        (5, "http://three.example/", ""),
    ]
    assert verdicts(spark, rows) == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow"}


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    link = '<a href="http://{}/">'
    chain = [(k, f"http://h{k}.example/", link.format(f"h{k - 1}.example")) for k in range(2, 20)]
    rows = [(0, "http://bad.one.example/", ""), (1, "http://h1.example/", link.format("bad.one.example")), *chain]
    assert set(verdicts(spark, rows).values()) == {"block"}


def test_addresses_and_top_level_domains_join_nothing(spark):
    rows = [(1, "http://10.0.0.1/", ""), (2, "http://a.example/", ""), (3, "http://x.b.example:80/", "")]
    pages = spark.createDataFrame(rows, PAGES).select(urls.host_of("url").alias("host"), "html")
    found = {(r.source, r.target) for r in urls.host_edges(pages).collect()}
    assert found == {("x.b.example:80", "b.example:80"), ("b.example:80", "x.b.example:80")}
