"""Field, value, table and pagination extraction over the element table.

These are the generic extraction steps a site rule set is built from. Each
is a filter on the element table followed by per-page aggregation or an
equi-join on the page id; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.text import strip_ws
from offerlens.operators.elements import attr, inside
from offerlens.session import stored


def _value(spec: str) -> Column:
    """'text', 'block_text' or '@attribute'."""
    return attr(spec[1:]) if spec.startswith("@") else strip_ws(F.col(spec))


def extract_fields(elements: DataFrame, rules: dict[str, tuple[Column, str, str | None]]) -> DataFrame:
    """One record per page from a rule set.

    ``rules`` maps a field to (predicate, value, default). A field takes the
    value of the first matching element in document order, or the default
    when nothing matches. Empty values are omitted (null), and pages whose
    every field is empty are dropped. One aggregation keyed by page.
    """
    aggs, flags = [], []
    for name, (pred, spec, _default) in rules.items():
        aggs.append(F.min_by(_value(spec), F.when(pred, F.col("node_id"))).alias(f"_v_{name}"))
        aggs.append(F.max(pred).alias(f"_m_{name}"))
    per_page = elements.groupBy("capture_id").agg(*aggs)
    cols = []
    for name, (_pred, _spec, default) in rules.items():
        value = F.when(F.coalesce(F.col(f"_m_{name}"), F.lit(False)), F.col(f"_v_{name}")).otherwise(F.lit(default))
        cols.append(F.nullif(value, F.lit("")).alias(name))
        flags.append(F.col(name).isNotNull())
    out = per_page.select("capture_id", *cols)
    keep = flags[0]
    for f in flags[1:]:
        keep = keep | f
    return out.filter(keep)


def extract_values(elements: DataFrame, where: Column, spec: str = "text") -> DataFrame:
    """Every non-empty text (or present attribute value) of matching elements,
    per page in document order, numbered from 0."""
    vals = elements.filter(where).select("capture_id", "node_id", _value(spec).alias("value"))
    vals = vals.filter(F.col("value").isNotNull() & (F.col("value") != "") if not spec.startswith("@") else F.col("value").isNotNull())
    pos = F.row_number().over(Window.partitionBy("capture_id").orderBy("node_id")) - 1
    return vals.select("capture_id", pos.cast("int").alias("pos"), "node_id", "value")


def extract_tables(elements: DataFrame, where: Column | None = None) -> DataFrame:
    """Rows of the first matching table per page, as header-to-cell maps.

    Headers are the ``th`` cells of the table's ``thead`` by position; a
    column without a header is keyed ``col_i``. With a ``tbody``, rows are
    its ``tr`` elements; without one every ``tr`` (header rows included) is a
    data row. Cells are the ``td``/``th`` children of a row, their text
    stripped. All-empty rows are dropped; a repeated header keeps the last
    cell. Nested tables are not looked into.
    """
    tables = elements.filter((F.col("tag") == "table") & (F.lit(True) if where is None else where))
    first = tables.groupBy("capture_id").agg(F.min_by(F.struct("node_id", "end_id"), F.col("node_id")).alias("t")).select(
        "capture_id", F.col("t.node_id").alias("table_id"), F.col("t.end_id").alias("table_end")
    )
    inner = elements.join(first, "capture_id").filter(
        (F.col("node_id") > F.col("table_id")) & (F.col("node_id") <= F.col("table_end"))
    )
    cached_cols = ["capture_id", "table_id", "node_id", "end_id", "parent_id", "tag", "text"]
    inner = inner.select(*cached_cols)
    sections = inner.filter(F.col("tag").isin("thead", "tbody")).groupBy("capture_id", "table_id").agg(
        F.min(F.when(F.col("tag") == "tbody", F.col("node_id"))).alias("tbody_id"),
        F.min(F.when(F.col("tag") == "tbody", F.col("end_id"))).alias("tbody_end"),
        F.min(F.when(F.col("tag") == "thead", F.col("node_id"))).alias("thead_id"),
        F.min(F.when(F.col("tag") == "thead", F.col("end_id"))).alias("thead_end"),
    )
    rows = inner.filter(F.col("tag") == "tr").join(sections, ["capture_id", "table_id"], "left")
    in_body = (F.col("node_id") > F.col("tbody_id")) & (F.col("node_id") <= F.col("tbody_end"))
    in_head = (F.col("node_id") > F.col("thead_id")) & (F.col("node_id") <= F.col("thead_end"))
    data_rows = rows.filter(F.when(F.col("tbody_id").isNotNull(), in_body).otherwise(F.lit(True)))
    head_rows = rows.filter(F.coalesce(in_head, F.lit(False)))
    cells = inner.filter(F.col("tag").isin("td", "th")).select(
        "capture_id", "table_id", F.col("parent_id").alias("row_id"), F.col("node_id").alias("cell_id"),
        F.col("tag").alias("cell_tag"), strip_ws(F.col("text")).alias("cell"),
    )
    cell_pos = F.row_number().over(Window.partitionBy("capture_id", "row_id").orderBy("cell_id")) - 1
    cells = cells.withColumn("col", cell_pos)
    headers = cells.join(
        head_rows.select("capture_id", F.col("node_id").alias("row_id")), ["capture_id", "row_id"], "left_semi"
    ).filter(F.col("cell_tag") == "th").groupBy("capture_id", "col").agg(F.max_by("cell", "cell_id").alias("header"))
    body = cells.join(
        data_rows.select("capture_id", F.col("node_id").alias("row_id")), ["capture_id", "row_id"], "left_semi"
    ).join(headers, ["capture_id", "col"], "left")
    key = F.coalesce(F.nullif(F.col("header"), F.lit("")), F.concat(F.lit("col_"), F.col("col").cast("string")))
    # Map keys are unique: of the cells under a repeated header the last one counts.
    per_key = body.withColumn("key", key).groupBy("capture_id", "row_id", "key").agg(
        F.max_by("cell", "cell_id").alias("cell"), F.max("cell_id").alias("cell_id"),
        F.max(F.length(F.coalesce(F.col("cell"), F.lit("")))).alias("_longest"),
    )
    per_row = per_key.groupBy("capture_id", "row_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("cell_id").alias("i"), F.col("key").alias("k"), F.col("cell").alias("v")))).alias("cells"),
        F.max("_longest").alias("_longest"),
    ).filter(F.col("_longest") > 0)
    entries = F.transform(F.col("cells"), lambda c: F.struct(c["k"].alias("key"), c["v"].alias("value")))
    row_pos = F.row_number().over(Window.partitionBy("capture_id").orderBy("row_id")) - 1
    with_map = per_row.withColumn(
        "row", F.map_from_entries(entries)
    )
    return with_map.select("capture_id", row_pos.cast("int").alias("row_pos"), "row")


def follow_pagination(pages: DataFrame, elements: DataFrame, seeds: DataFrame, next_link: Column,
                      max_pages: int = 10) -> DataFrame:
    """Chains of next-page links among captured pages.

    ``pages`` has (capture_id, run_id, url); ``seeds`` has (capture_id,
    cap) — the first page of each chain and its page cap. A page's next link
    is its first element matching ``next_link`` with an ``href``, resolved
    against the seed's URL; it leads to the captured page of the same run
    whose URL equals it. A chain stops when there is no link, the link
    points at the page itself, no captured page has that URL, or the cap is
    reached; a longer cycle repeats pages until the cap. Each step is one
    join of the frontier with the edge table, at most ``max_pages`` steps.
    """
    from offerlens.operators.links import resolve_url

    firsts = elements.filter(next_link & F.map_contains_key(F.col("attrs"), "href")).groupBy("capture_id").agg(
        F.min_by(attr("href"), F.col("node_id")).alias("href")
    )
    # Every step needs the links; the pages are parsed for them once.
    firsts = stored(firsts, "next-links")
    by_url = pages.select(F.col("capture_id").alias("next_id"), "run_id", F.col("url").alias("next_url"))
    seed_rows = seeds.join(pages.select("capture_id", "run_id", F.col("url").alias("seed_url")), "capture_id")
    step = seed_rows.select(
        F.col("capture_id").alias("seed_id"), "run_id", "seed_url", "cap", F.lit(0).alias("step"),
        "capture_id", F.col("seed_url").alias("url"),
    )
    chain = step
    for i in range(1, max_pages):
        # The walk is at most ``max_pages`` joins long; checkpointing each
        # frontier keeps the plan flat and lets the loop stop once no chain
        # continues.
        step = step.checkpoint()
        if step.isEmpty():
            break
        frontier = step.join(firsts, "capture_id").withColumn("next_url", resolve_url(F.col("seed_url"), F.col("href")))
        moved = frontier.join(by_url, ["run_id", "next_url"]).filter(
            (F.col("next_url") != F.col("url")) & (F.lit(i) < F.col("cap"))
        )
        step = moved.select(
            "seed_id", "run_id", "seed_url", "cap", F.lit(i).alias("step"),
            F.col("next_id").alias("capture_id"), F.col("next_url").alias("url"),
        )
        chain = chain.unionByName(step)
    return chain.select("seed_id", "step", "capture_id", "url")


def select_with(elements: DataFrame, where: Column, within: Column | None = None, child: bool = False) -> DataFrame:
    """All matches of ``where`` (inside ``within`` if given) with ``is_first``
    marking each page's first match in document order."""
    found = elements.filter(where) if within is None else inside(elements, within, where, child)
    first = F.min("node_id").over(Window.partitionBy("capture_id"))
    return found.withColumn("is_first", F.col("node_id") == first)
