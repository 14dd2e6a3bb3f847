"""Jobs that compare, filter or replace offers, on small tables with expected rows written by hand."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from offerlens.operators.profiling import page_endpoints
from offerlens.plans import analysis, sources
from offerlens.sources.tables import RUNS, table_path

OFFER = ("obs_id long, run_id long, provider_id long, provider string, page_key string, plan_name string, network_type string, speed string,"
         "download_speed string, upload_speed string, price string, promo_price string, promo_period string, contract string,"
         "typical_evening_dl string, typical_evening_ul string, source_url string")
DAY = datetime(2026, 1, 1)


def _offer(obs, run, pid, provider, name, speed, price, promo=None, network="NBN"):
    return (obs, run, pid, provider, "p", name, network, None, speed, None, price, promo, None, None, None, None, "u")


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Made-up tables: two completed runs, a failed one between them, three providers."""
    root = str(tmp_path_factory.mktemp("tables"))
    tables = {
        RUNS: ([(1, "completed", DAY, DAY), (2, "failed", DAY, None), (3, "completed", DAY, DAY)],
               "run_id long, status string, started_at timestamp, finished_at timestamp"),
        "provider_registry": ([(1, "ann", "Ann", True), (2, "bob", "Bob", True), (3, "off", "Off", False)],
                              "provider_id long, provider_key string, provider_name string, enabled boolean"),
        "offer_observations": ([
            _offer(1, 1, 1, "ann", "A", "100", "60"), _offer(2, 1, 2, "bob", "B", "100", "70"), _offer(3, 1, None, None, "C", "100", "80"),
            _offer(4, 3, None, " ANN ", "A ", "100", "$65.50"), _offer(4, 3, None, " ANN ", "A ", "100", "$65.50"),
            _offer(5, 3, 2, "bob", "B", "100", "64"), _offer(6, 3, 2, "bob", "slow", None, "50"), _offer(7, 3, 2, "bob", "free", "50", "free"),
            _offer(8, 2, 1, "ann", "lost", "50", "1"),
        ], OFFER),
        "api_payloads": ([(1, 1, 3, 200, "u", json.dumps({"plans": [{"name": "A", "downloadSpeed": "100", "monthlyPrice": "65"}]}))],
                         "payload_id long, provider_id long, run_id long, http_status int, url string, body string"),
        "captured_pages": ([(1, 2, 1, 200), (2, 2, 2, 0)], "capture_id long, run_id long, provider_id long, status int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(table_path(root, name))
    return root


def test_api_offers_displace_page_offers(spark, root):
    got = {(r.source, r.source_id, r.run_id, r.provider_id, r.price) for r in sources.prefer_source(spark, root).collect()}
    assert got == {("api", 1, 3, 1, 65.0), ("page", 1, 1, 1, 60.0), ("page", 2, 1, 2, 70.0), ("page", 3, 1, 0, 80.0), ("page", 5, 3, 2, 64.0),
                   ("page", 6, 3, 2, 50.0), ("page", 7, 3, 2, None), ("page", 8, 2, 1, 1.0)}


def test_price_difference_between_sources(spark, root):
    assert [tuple(r) for r in sources.source_price_check(spark, root).collect()] == [(3, 1, "A", 100.0, 65.0, 65.5, 0.5, False)]


def test_status_of_every_enabled_provider_in_every_run(spark, root):
    got = {(r.run_id, r.provider_key): tuple(r)[3:] for r in sources.provider_run_status(spark, root).collect()}
    assert got == {
        (1, "ann"): (0, 0, 1, 1, 0, "success"), (1, "bob"): (0, 0, 1, 1, 0, "success"), (2, "ann"): (1, 0, 1, 1, 0, "success"),
        (2, "bob"): (1, 1, 0, 0, 0, "error"), (3, "ann"): (0, 0, 1, 1, 1, "success"), (3, "bob"): (0, 0, 3, 1, 0, "success"),
    }


def test_filtered_plans_are_numbered_in_sort_order(spark, root):
    rows = lambda **how: [(r.position, r.obs_id) for r in analysis.filter_plans(spark, root, **how).orderBy("position").collect()]
    assert rows() == [(1, 5), (2, 4)]
    assert rows(ascending=False) == [(1, 4), (2, 5)]
    assert rows(max_price=0) == [] and rows(network="nbn") == [] and rows(min_speed=None, sort="plan_name") == [(1, 4), (2, 5)]


def test_filtered_value_ranking(spark, root):
    rows = lambda **how: [(r.position, r.overall_position, r.obs_id) for r in analysis.filter_roi(spark, root, **how).orderBy("position").collect()]
    assert rows() == [(1, 1, 5), (2, 2, 4)]
    assert rows(providers=["ann"]) == [(1, 2, 4)] and rows(tiers=[]) == [] and len(rows(max_budget=0)) == 2 and rows(max_budget=64) == [(1, 1, 5)]


def test_leaders_over_completed_runs(spark, root):
    got = sorted(tuple(r) for r in analysis.tier_leader_history(spark, root, focal="ann").collect())
    assert got == [(1, "Fast", 3, "ann", 60.0, None, 60.0, 1), (3, "Fast", 2, "bob", 64.0, True, 65.5, 2)]


def test_endpoints_in_calls_with_arguments_and_relative_ones(spark):
    html = """axios.post("/x", body) axios.get('//a.example/y') "a.example/z.json" fetch("https://a.example/w")"""
    pages = spark.createDataFrame([(1, "http://a.example/plans/nbn?x=1", html)], "capture_id long, url string, html string")
    assert {(r.endpoint, r.family) for r in page_endpoints(pages).collect()} == {
        ("http://a.example/x", "axios"), ("http://a.example/y", "axios"), ("http://a.example/plans/a.example/z.json", "json"),
        ("https://a.example/w", "fetch")}


def test_last_cell_of_a_repeated_header_counts(spark):
    from offerlens.operators.elements import html_elements
    from offerlens.operators.selection import extract_tables

    html = ("<table><thead><tr><th>a</th><th>b</th><th>a</th></tr></thead><tbody><tr><td>1</td><td>2</td><td>3</td><td>4</td></tr>"
            "<tr><td> </td></tr></tbody></table>")
    pages = spark.createDataFrame([(1, html)], "capture_id long, html string")
    assert [r.row for r in extract_tables(html_elements(pages)).collect()] == [{"a": "3", "b": "2", "col_3": "4"}]


def test_numbers_are_those_written_in_digits(spark):
    from offerlens.sources.api import offers_from_api

    prices = ["60", " 1.5 ", "6e1", "NaN", "Infinity", "50d", "1f", "0x10", ""]
    plans = [{"name": p, "monthlyPrice": p} for p in prices] + [{"name": "promo", "monthlyPrice": 5, "promoPrice": p} for p in ("NaN", "2d", "3")]
    payloads = spark.createDataFrame([(1, 1, 1, "u", json.dumps({"plans": plans}))], "payload_id long, provider_id long, run_id long, url string, body string")
    assert [(r.plan_name, r.price, r.promo_price) for r in offers_from_api(payloads).orderBy("pos").collect()] == [
        ("60", 60.0, None), (" 1.5 ", 1.5, None), ("6e1", 60.0, None), ("promo", 5.0, 3.0)]


def test_title_of_the_page_itself(spark):
    from offerlens.operators.profiling import capture_health

    html = {
        "<!-- <title>old</title> --><title> Fibre &amp; 5G </title><title>second</title>": "Fibre & 5G",
        '<script>x = "<title>no</title>"</script><TITLE lang="en">Yes': "Yes", "<titles>no</titles>": "N/A", "<title></title><title>x</title>": "", "": "N/A",
        "<!-- Just a moment <title>Just a moment</title>": "N/A"}
    pages = spark.createDataFrame([(i, 200, x) for i, x in enumerate(html)], "capture_id long, status int, html string")
    rows = capture_health(pages).orderBy("capture_id").collect()
    assert [r.title for r in rows] == list(html.values()) and not any(r.challenge for r in rows)


def test_shortest_endpoint(spark):
    pages = spark.createDataFrame([(1, "http://a.example/", """get("/api/"), 'https://a.example/api/'""")], "capture_id long, url string, html string")
    assert {r.endpoint for r in page_endpoints(pages).collect()} == {"http://a.example/api/", "https://a.example/api/"}
