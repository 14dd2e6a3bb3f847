"""Alerts between two runs, with expected rows written by hand."""

from __future__ import annotations

from offerlens.operators.alerts import new_plans, price_changes, promo_changes, removed_plans, run_alerts
from offerlens.operators.links import resolve_url

SCHEMA = "obs_id long, provider string, plan_name string, speed_mbps int, price double, promo_price double"


def test_changes_between_runs_with_missing_keys(spark):
    before = spark.createDataFrame(
        [(1, "ann", "a", 50, 60.0, None), (2, None, "b", 50, 70.0, 50.0), (3, "cy", None, None, 80.0, None), (4, "dan", "gone", 100, 90.0, None)], SCHEMA)
    after = spark.createDataFrame(
        [(5, "ann", "a", 50, 60.0, None), (6, None, "b", 50, 75.0, 55.0), (7, "cy", None, None, 80.0, None), (8, "eve", "new", 100, 90.0, None)], SCHEMA)
    assert [(r.provider, r.plan_name) for r in new_plans(after, before).collect()] == [("eve", "new")]
    assert [(r.provider, r.plan_name) for r in removed_plans(after, before).collect()] == [("dan", "gone")]
    assert [(r.plan_name, r.old_price, r.new_price, r.direction) for r in price_changes(after, before).collect()] == [("b", 70.0, 75.0, "increase")]
    assert [(r.plan_name, r.old_promo, r.new_promo) for r in promo_changes(after, before).collect()] == [("b", 50.0, 55.0)]


def test_malformed_link_is_kept(spark):
    links = spark.createDataFrame([("http://a.example/x/", "//[x"), ("http://a.example/x/", "y"), (None, "z")], "base string, ref string")
    assert [r[0] for r in links.select(resolve_url("base", "ref")).collect()] == ["//[x", "http://a.example/x/y", "z"]


def test_current_offers_are_compared_in_one_join(spark):
    before = spark.createDataFrame([(1, "ann", "a", 50, 60.0, 40.0), (2, "dan", "gone", 100, 90.0, None)], SCHEMA)
    after = spark.createDataFrame([(3, "ann", "a", 50, 75.0, 45.0), (4, "eve", "new", 100, 90.0, None)], SCHEMA)
    found = run_alerts(after, before, None, "ann")
    assert sorted((r.type, r.obs_id, r.severity) for r in found.collect()) == [
        ("new_plan", 4, "medium"), ("price_change", 3, "high"), ("promo_change", 3, "medium"), ("removed_plan", 2, "low")]
    # One join for changes and new plans, one for removed plans.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 2
