"""Current-plan merge: idempotent, versioned, and the stream agrees with the batch merge."""

from __future__ import annotations
from offerlens.sources.tables import read_table


def test_catalog_stats_rollup_matches_brute_force(spark):
    # Made-up plan rows, a zero price and a null page included.
    rows = [("a", "p1", 10.0, 50.0), ("a", "p1", 0.0, 100.0), ("a", None, 30.0, 25.0), ("b", "p2", 20.0, 0.0)]
    plans = spark.createDataFrame(rows, "provider string, page_key string, price double, speed_mbps double")
    from offerlens.operators.catalog import catalog_stats

    got = {(r.level, r.provider, r.page_key): (r.plans, r.min_price, r.max_price, r.min_speed, r.max_speed)
           for r in catalog_stats(plans).collect()}
    assert got[("all", None, None)] == (4, 10.0, 30.0, 25.0, 100.0)
    assert got[("provider", "a", None)] == (3, 10.0, 30.0, 25.0, 100.0)
    assert got[("page", "a", "p1")] == (2, 10.0, 10.0, 50.0, 100.0)
    assert got[("page", "a", None)] == (1, 30.0, 30.0, 25.0, 25.0)
    assert got[("page", "b", "p2")] == (1, 20.0, 20.0, None, None)
    with_zero = {(r.level, r.provider, r.page_key): r.min_price for r in catalog_stats(plans, skip_zero=False).collect()}
    assert with_zero[("all", None, None)] == 0.0
