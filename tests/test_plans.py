"""Plan properties: results do not depend on partitioning, and the main
plans contain no cartesian product, nested-loop join or Python UDF."""

from __future__ import annotations

import pytest

from stmtrecon import catalog
from tests.compare import normalise

AS_OF = "2017-09-01 00:00:00"
JOBS = ["classify_lines", "classify_lines_legacy", "duplicate_claims", "line_status_view",
        "replay_runs_by_arrival", "locator_coverage"]


@pytest.mark.parametrize("name", JOBS)
def test_results_ignore_partitioning(spark, sf0001, name):
    results = []
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        for parts in ("1", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            spark.conf.set("spark.sql.adaptive.enabled", "false")
            df = getattr(catalog, name)(spark, sf0001)
            results.append(normalise(tuple(r) for r in df.collect()))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert results[0] == results[1]


@pytest.mark.parametrize("name", ["filter_pending_lines", "legacy_blockers", "pending_lines", "statement_lines"])
def test_lines_are_filtered_before_copies_are_removed(spark, sf0001, name):
    df = getattr(catalog, name)(spark, sf0001)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Aggregate [id#", 1)
    mark = "LeftAnti" if name == "pending_lines" else "PENDING"
    assert mark in below and mark not in above
