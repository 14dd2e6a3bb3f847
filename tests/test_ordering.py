"""Row numbers over many partitions, in written results, and ranks of top rows."""

from __future__ import annotations

import pytest
from offerlens.plans import pages


def test_union_of_sources_keeps_every_row(spark, sf_mid, tmp_path):
    from offerlens.plans.offers import union_sources

    union_sources(spark, sf_mid).write.parquet(str(tmp_path / "out"))
    got = spark.read.parquet(str(tmp_path / "out"))
    n = got.count()
    assert n == union_sources(spark, sf_mid).count() > 0
    assert got.selectExpr("min(seq)", "max(seq)", "count(distinct seq)").first() == (1, n, n)


def test_census_ranks_only_top_rows(spark, sf_small):
    census = pages.markup_census(spark, sf_small)
    plan = census._jdf.queryExecution().executedPlan().toString()
    assert plan.count("TakeOrderedAndProject") >= 2
    for kind, most in ("class", 25), ("testid", 30):
        rows = [r for r in census.collect() if r.kind == kind]
        assert 0 < len(rows) <= most and sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))
        assert [r.signature for r in sorted(rows, key=lambda r: r["rank"])] == [r.signature for r in sorted(rows, key=lambda r: (-r["count"], r.signature))]
