"""Jobs that use the elements of pages several times read them once; all pages are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from offerlens.operators import census, elements, selection

SCHEMA = "capture_id long, run_id long, url string, html string"


def _counted(spark, df):
    """``df`` and the number of its rows that were read so far."""
    seen = spark.sparkContext.accumulator(0)

    def run(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    return df.mapInArrow(run, df.schema), seen


def test_embedded_data_is_found_in_one_pass(spark):
    html = '<script type="application/ld+json">{"@type": "A"}</script><script>window.__x = {"plans": 1}</script>'
    found, seen = _counted(spark, elements.html_elements(spark.createDataFrame([(1, 1, "u", html)], SCHEMA)))
    rows = census.embedded_data_census(found).collect()
    assert sorted((r.kind, r.label) for r in rows) == [("blob", "window.__x"), ("json_ld", "A"), ("keyword", "plans")]
    assert seen.value == 2


def test_next_links_are_found_in_one_pass(spark):
    rows = [(k, 1, f"https://a.example/{k}", f'<a href="/{k + 1}">next</a>') for k in range(6)]
    pages = spark.createDataFrame(rows, SCHEMA)
    found, seen = _counted(spark, elements.html_elements(pages))
    seeds = pages.where("capture_id = 0").select("capture_id", F.lit(5).alias("cap"))
    chain = selection.follow_pagination(pages.drop("html"), found, seeds, F.col("tag") == "a", max_pages=5).collect()
    assert sorted((r.step, r.capture_id) for r in chain) == [(k, k) for k in range(5)]
    assert seen.value == 6
