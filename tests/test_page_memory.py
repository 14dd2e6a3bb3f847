"""Page jobs whose tasks need no more memory when there are more pages."""

from __future__ import annotations

from offerlens.operators import census, elements
from offerlens.plans import pages

# Made-up page.
HTML = "<main class='a b'><div><p>x</p><h2>Fast NBN plan</h2></div><br></main><h1>Internet</h1><section><h3>News</h3></section>"


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_headings_bring_their_ancestors(spark):
    page = spark.createDataFrame([(7, HTML)], "capture_id long, html string")
    found = census.heading_context(elements.html_elements(page, ancestors_of=census.HEADING_TAGS))
    assert sorted(tuple(r) for r in found.collect()) == [
        (7, 3, "Fast NBN plan", 1, "div", "", 2), (7, 3, "Fast NBN plan", 2, "main", "a b", 2)]


def test_heading_context_moves_no_elements(spark, sf_small):
    plan = _plan(pages.heading_context(spark, sf_small))
    assert "Join" not in plan and "Aggregate" not in plan


def test_elements_of_a_layout_lie_together(spark, sf_small):
    """Elements are written as they come, and few files hold more than one layout."""
    stored = pages.stored_elements(spark, pages._layout_pages(spark, sf_small)).select("layout", "_metadata.file_path").distinct()
    n_layouts, n_files = (stored.select(c).distinct().count() for c in ("layout", "file_path"))
    assert stored.count() < n_files + n_layouts
