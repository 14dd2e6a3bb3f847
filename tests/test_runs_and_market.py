"""Jobs that keep something of every run, and the market as a whole, on small tables with expected rows written by hand."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from offerlens.plans import analysis, market, offers, runs
from offerlens.sources.store import RunTable, TableSet
from offerlens.sources.tables import RUNS, table_path

DAY = datetime(2026, 1, 1)
TEXTS = ("provider", "page_key", "plan_name", "network_type", "speed", "download_speed", "upload_speed", "price", "promo_price", "promo_period",
         "contract", "typical_evening_dl", "typical_evening_ul", "source_url")
OFFER = "obs_id long, run_id long, provider_id long, ingested_at timestamp, " + ", ".join(f"{c} string" for c in TEXTS)
TYPES = ("long", "long", "string", "string", "int", "int", "int", "decimal(10,2)", "decimal(10,2)", "string", "string", "string", "timestamp")


def _offer(obs, run, pid, provider, name, speed, price, promo=None, days=0):
    texts = dict.fromkeys(TEXTS) | {"provider": provider, "plan_name": name, "download_speed": speed, "price": price, "promo_price": promo, "source_url": "u"}
    return (obs, run, pid, DAY + timedelta(days=days), *texts.values())


def _market(spark, store: str) -> dict:
    tables = ("current", "comparison", "ranking", "alerts", "baseline", "quarantine", "log")
    return {t: sorted(map(str, df.collect())) for t in tables if (df := TableSet(spark, store).read(t)) is not None}


def test_quiet_runs_and_many_folders(spark, tmp_path):
    table = RunTable(spark, str(tmp_path / "table"))
    assert table.read() is None and runs.alert_counts(spark, table).count() == 0
    for run in (3, 1, 2, 5, 4):
        table.save(spark.createDataFrame([(run, "high")] * (run % 3), "run_id long, severity string"), [run])
    table.keep_latest(4, most_folders=2)
    assert [tuple(r) for r in runs.alert_counts(spark, table).orderBy("run_id").collect()] == [
        (2, 2, 2, 0, 0, 3), (3, 0, 0, 0, 0, 2), (4, 1, 1, 0, 0, 1), (5, 2, 2, 0, 0, 0)]
    assert len(table.unused()) == 5


def test_plans_in_readers_order(spark, tmp_path):
    names = ["Zone", "Café", "basic", "BASIC", "Basic", "cafe", "a b", "a-b"]
    rows = [_offer(i, 1, 1, p, n, s, "1") for i, (p, n, s) in enumerate(
        [("bob", n, "50") for n in names] + [("bob", "Basic", "9"), ("korvanet", "z", "1"), ("ann", "q", "1"), (None, "a", "1")])]
    spark.createDataFrame(rows, OFFER).write.parquet(table_path(str(tmp_path), "offer_observations"))
    got = [(r.position, r.provider, r.plan_name, r.speed_mbps) for r in offers.sort_plans(spark, str(tmp_path)).orderBy("position").collect()]
    assert got == [(i, *x) for i, x in enumerate([
        ("korvanet", "z", 1.0), ("ann", "q", 1.0), ("bob", "a b", 50.0), ("bob", "a-b", 50.0), ("bob", "BASIC", 50.0), ("bob", "Basic", 9.0), ("bob", "Basic", 50.0),
        ("bob", "basic", 50.0), ("bob", "cafe", 50.0), ("bob", "Café", 50.0), ("bob", "Zone", 50.0), (None, "a", 1.0)], 1)]


@pytest.fixture(scope="module")
def tiers(spark, tmp_path_factory):
    """Made-up offers of one run with a tie, a null provider, a free promotion, a lone provider and speeds outside every tier."""
    root = str(tmp_path_factory.mktemp("tiers"))
    rows = [_offer(i, 1, 1, *x) for i, x in enumerate([
        ("ann", "A", "100", "60"), ("bob", "B", "100", "60"), ("bob", "B2", "100", "80"), (None, "N", "100", "90", "30"), ("ann", "S", "250", "100"), ("bob", "S", "250", "75"),
        ("ann", "only", "500", "120", "0"), ("bob", "odd", "15.5", "70"), ("bob", "none", "200000", "50")], 1)]
    spark.createDataFrame(rows, OFFER).write.parquet(table_path(root, "offer_observations"))
    spark.createDataFrame([(1, "completed", DAY, DAY)], "run_id long, status string, started_at timestamp, finished_at timestamp").write.parquet(table_path(root, RUNS))
    return root


def test_comparison_by_tier(spark, tiers):
    rows = lambda df, *columns: [tuple(r) for r in df.select(*columns).collect()]
    table = rows(analysis.comparison_table(spark, tiers), "tier", "provider", "plan_name", "effective_price", "promo_price", "annual_cost", "value_score", "is_cheapest", "is_best_value")
    assert table == [
        ("Basic", "bob", "odd", 70.0, None, 840.0, 0.21, "Yes", "Yes"), ("Fast", "ann", "A", 60.0, None, 720.0, 1.67, "", ""), ("Fast", "bob", "B", 60.0, None, 720.0, 1.67, "", ""),
        ("Fast", None, "N", 30.0, 30.0, 1080.0, 3.33, "", ""), ("Superfast", "ann", "S", 100.0, None, 1200.0, 2.5, "", ""), ("Superfast", "bob", "S", 75.0, None, 900.0, 3.33, "Yes", "Yes"),
        ("Ultrafast", "ann", "only", 120.0, None, 1440.0, 4.17, "Yes", "Yes")]
    assert rows(analysis.tier_comparison(spark, tiers), "tier", "cheapest", "cheapest_price", "most_expensive", "most_expensive_price", "best_value", "providers") == [
        ("basic", "bob", 70.0, "bob", 70.0, "bob", 1), ("fast", None, 30.0, "ann", 60.0, None, 3), ("superfast", "bob", 75.0, "ann", 100.0, "bob", 2), ("ultrafast", "ann", 120.0, "ann", 120.0, "ann", 1)]
    assert sorted(rows(analysis.value_rankings(spark, tiers).where("tier = 'fast'"), "rank", "provider")) == [(1, None), (2, "ann"), (3, "bob")]
    assert rows(analysis.focal_advantages(spark, tiers, focal="bob"), "tier", "savings_vs_next", "savings_pct", "next_cheapest") == [("basic", None, None, None), ("superfast", 25.0, 25.0, "ann")]
    assert rows(analysis.focal_gaps(spark, tiers, focal="ann"), "tier", "gap_amount", "gap_pct", "cheapest_competitor") == [("superfast", 25.0, 33.3, "bob")]
    assert rows(analysis.comparison_summary(spark, tiers, focal="ann"), "*") == [(9, 2, 4, 1, 1, 25.0)]


def test_value_for_money(spark, tiers):
    ranking = [(r.rank, r.plan_name, r.roi_effective, r.relative_pct) for r in analysis.roi_ranking(spark, tiers).orderBy("rank").collect()]
    assert ranking[:4] == [(1, "none", 4000.0, 100.0), (2, "only", 4.17, 0.1), (3, "N", 3.33, 0.1), (4, "S", 3.33, 0.1)] and [r[0] for r in ranking] == list(range(1, 10))
    assert {(r.provider, r.plan_name) for r in analysis.best_value_per_provider(spark, tiers).collect()} == {("ann", "only"), ("bob", "none"), (None, "N")}
    summary = analysis.roi_summary(spark, tiers, focal="ann").first()
    assert (summary.total_plans, summary.providers, summary.best_overall.plan_name, summary.best_focal.plan_name, summary.max_roi) == (9, 2, "none", "only", 4000.0)
    facets = {(r.facet, r.value) for r in analysis.facets(spark, tiers).collect()}
    assert facets == {("provider", "ann"), ("provider", "bob"), *(("tier", t) for t in ("basic", "fast", "superfast", "ultrafast", "unknown"))}


def test_price_index_of_plans_on_sale_both_times(spark, tmp_path):
    rows = [(1, "A", "60"), (1, "B", "100"), (2, "A", "66"), (2, "B", "90"), (2, "new", "10"), (4, "gone", "10"), (5, "A", "1"), (5, "gone", "20"), (3, "A", "1")]
    spark.createDataFrame([_offer(i, run, 1, "ann", name, "100", price) for i, (run, name, price) in enumerate(rows)], OFFER).write.parquet(
        table_path(str(tmp_path), "offer_observations"))
    states = [(run, "failed" if run == 3 else "completed") for run in range(1, 7)]
    spark.createDataFrame(states, "run_id long, status string").write.parquet(table_path(str(tmp_path), RUNS))
    got = [tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in offers.market_price_index(spark, str(tmp_path)).orderBy("run_id").collect()]
    change = (1.1 * 0.9) ** 0.5
    assert got == [("Fast", 1, 2, 0, None, 100.0), ("Fast", 2, 3, 2, round(change, 6), round(100 * change, 6)), ("Fast", 4, 1, 0, None, round(100 * change, 6)),
                   ("Fast", 5, 2, 1, 2.0, round(200 * change, 6))]


def test_equal_pages_are_archived_once(spark, tmp_path):
    from offerlens.plans.pages import write_page_audit
    from offerlens.sources.page_archive import PageArchive

    page = "<title>A &amp; B</title> $60.00 $60.00 50 Mbps é\r\n"
    schema = "capture_id long, provider_id long, url string, html string, status int, captured_at timestamp, error string"
    tables = {"captured_pages": [(1, 1, "u", page, 200, DAY, None), (2, 9, "u", page, 403, DAY, None), (3, 1, "u", "", 0, DAY, "timeout")],
              "detail_pages": [(1, 1, "u", page, 200, DAY, None), (2, 1, "u", page + " ", 200, DAY, None)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(table_path(str(tmp_path), name))
    spark.createDataFrame([(1, "ann")], "provider_id long, provider_key string").write.parquet(table_path(str(tmp_path), "provider_registry"))
    store = str(tmp_path / "archive")
    for _ in range(2):
        rows = {(r.source, r.capture_id): r for r in write_page_audit(spark, str(tmp_path), store).collect()}
        assert {k: (r.site, r.success, r.body_bytes, r.captures_of_body) for k, r in rows.items()} == {
            ("captured", 1): ("ann", True, len(page.encode()), 3), ("captured", 2): (None, True, len(page.encode()), 3), ("captured", 3): ("ann", False, 0, None),
            ("detail", 1): ("ann", True, len(page.encode()), 3), ("detail", 2): ("ann", True, len(page.encode()) + 1, 1)}
        assert json.loads(rows["captured", 2].fields) == {"title": "A & B", "prices": ["$60.00"], "speeds": ["50 Mbps"]}
        assert sorted(r.html for r in PageArchive(spark, store).bodies().collect()) == [page, page + " "]


def test_small_providers_have_their_plans_counted_exactly(spark, tmp_path):
    rows = [_offer(1000 * p + i, 1, p, f"p{p}", f"plan {p} {i}", "100", "60") for p in range(10) for i in range(300)]
    spark.createDataFrame(rows, OFFER).write.parquet(table_path(str(tmp_path), "offer_observations"))
    found = offers.approx_distinct_plans(spark, str(tmp_path)).select("provider", "rows", "distinct_plans").collect()
    assert sorted(map(tuple, found)) == [(f"p{p}", 300, 300.0) for p in range(10)]
