"""Offer extraction from small pages built here, one per layout.

All markup, names and prices below are made up for the tests. Each page
holds the odd cases the layout has to survive: a repeated card, a card
without a price, a broken block, non-ASCII names.
"""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from offerlens.operators import elements, selection

PAGE_META = ("capture_id", "default_network", "provider_name", "url")


def _pages(spark, html_by_id, network="NBN"):
    rows = [(cid, network, "Testnet", f"https://www.testnet.example/p{cid}", html) for cid, html in html_by_id.items()]
    return spark.createDataFrame(rows, "capture_id long, default_network string, provider_name string, url string, html string")


def _cols(rows, *idx):
    return [tuple(r[i] for i in idx) for r in rows]


# Offer row layout: capture_id, pos, plan_name, network_type, download, upload,
# evening_dl, evening_ul, price, promo_price, promo_period, contract
NAME, NET, DOWN, UP, EDL, EUL, PRICE, PROMO, PERIOD, CONTRACT = range(2, 12)


def test_extract_tables_headers_and_positions(spark):
    html = (
        "<table><thead><tr><th>Plan</th><th>Price</th><th></th></tr></thead><tbody>"
        "<tr><td>Basic</td><td>$50</td><td>x</td></tr><tr><td></td><td></td><td></td></tr>"
        "<tr><td>Max</td><td>$90</td></tr></tbody></table><table><tr><td>second</td></tr></table>"
    )
    pages = _pages(spark, {1: html, 2: "<table><tr><th>A</th><th>A</th></tr><tr><td>1</td><td>2</td></tr></table>"})
    out = selection.extract_tables(elements.html_elements(pages))
    got = {(r.capture_id, r.row_pos): dict(r.row) for r in out.collect()}
    assert got == {
        (1, 0): {"Plan": "Basic", "Price": "$50", "col_2": "x"},
        (1, 1): {"Plan": "Max", "Price": "$90"},
        (2, 0): {"col_0": "A", "col_1": "A"},
        (2, 1): {"col_0": "1", "col_1": "2"},
    }


def test_follow_pagination_stops_at_cap_self_link_and_missing_page(spark):
    base = "https://www.testnet.example/plans"
    html = {
        1: '<a class="next" href="/plans?page=2">next</a>',
        2: '<a class="next" href="?page=3">next</a>',
        3: '<a class="next" href="?page=3">self</a>',
        4: '<a class="next" href="/gone">next</a>',
    }
    urls = {1: base, 2: base + "?page=2", 3: base + "?page=3", 4: "https://www.testnet.example/other"}
    pages = spark.createDataFrame(
        [(cid, 7, urls[cid], html[cid]) for cid in html], "capture_id long, run_id long, url string, html string"
    )
    els = elements.html_elements(pages)
    seeds = spark.createDataFrame([(1, 10), (4, 10)], "capture_id long, cap int")
    nxt = (F.col("tag") == "a") & elements.has_class("next")
    chain = selection.follow_pagination(pages.drop("html"), els, seeds, nxt, max_pages=10)
    got = sorted((r.seed_id, r.step, r.capture_id) for r in chain.collect())
    assert got == [(1, 0, 1), (1, 1, 2), (1, 2, 3), (4, 0, 4)]
    capped = selection.follow_pagination(
        pages.drop("html"), els, spark.createDataFrame([(1, 2)], "capture_id long, cap int"), nxt, max_pages=10
    )
    assert sorted((r.step, r.capture_id) for r in capped.collect()) == [(0, 1), (1, 2)]


def test_broken_markup_yields_elements(spark):
    # Made-up truncated and unclosed documents.
    pages = _pages(spark, {1: "<div><p>open <b>bold", 2: "<ul><li>a<li>b</ul><div", 3: ""})
    els = elements.html_elements(pages)
    tags = sorted((r.capture_id, r.tag) for r in els.collect())
    assert (1, "b") in tags and (2, "li") in tags
    assert not any(cid == 3 for cid, _ in tags)


def test_element_texts_are_those_of_all_pieces_inside():
    """Made-up markup: any mix of open, closed, stray and void tags."""
    chance = random.Random(4)
    parts = ["<div>", "</div>", "<b>", "</b>", "<p>", "</p>", "<br>", "<hr>", "<li>", " a  b\n c ", "x", " ", "&amp;", "<script>s <i> </script>", "<span/>"]
    for _ in range(300):
        page = elements.parse_page("".join(chance.choices(parts, k=30)))
        for row in elements._page_rows(1, page):
            i, tag, text, block = row[1], row[5], row[7], row[8]
            inside = page.chunks[page.chunk_start[i]:page.chunk_end[i]]
            if tag != "script":
                assert text == "".join(d.strip() for k, d in inside if k == 0)
                lines = (" ".join(x.split()) for x in "".join(d for k, d in inside if k != 1).split("\n"))
                assert block == "\n".join(x for x in lines if x)


def test_a_deeply_nested_page_leaves_in_bounded_batches():
    pages = pa.RecordBatch.from_pydict({"capture_id": [1, 2, 3], "html": ["<div>word " * 2000, None, "<p>x"], "layout": ["a", "b", "c"]})
    batches = list(elements._parser(("layout",))(iter([pages])))
    assert sum(map(len, batches)) == 2001 and len(batches) > 2
    assert all(b.nbytes < 4 * elements.BATCH_CHARS for b in batches)
    last = batches[-1].to_pylist()[-1]
    assert (last["capture_id"], last["text"], last["layout"]) == (3, "x", "c")


def test_parser_lets_go_of_a_batch_before_the_next():
    held, before = [], pa.total_allocated_bytes()

    def batches():
        for _ in range(3):
            held.append(pa.total_allocated_bytes() - before)
            yield pa.record_batch({"capture_id": pa.array(range(1000)), "html": pa.array(["<p>" + "x" * 10_000] * 1000)})

    assert sum(len(b) for b in elements._parser(())(batches())) == 3000
    assert max(held) < 5_000_000
