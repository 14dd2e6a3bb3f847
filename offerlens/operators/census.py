"""Corpus profiling over the element table: which markup carries the offers.

These jobs tune extraction rules. Each aggregates element rows by a
signature (selector name, tag and class, test id, class of a candidate
card) with partial aggregation before the shuffle, so a hot provider's many
pages collapse map-side; top-k lists rank the small aggregated result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.text import strip_ws
from offerlens.operators.elements import attr, class_list, has_attr
from offerlens.operators.pricing import SPEED_TIERS
from offerlens.operators.profiling import API_STRING
from offerlens.session import stored

SAMPLE_CHARS = 80


#: Selectors in the report on the markup that pages use most.
TOP_SELECTORS = 50


def used_selectors() -> Column:
    """The selectors that pick an element: one for its tag, each of its classes and each data attribute."""
    classes = F.transform(class_list(), lambda c: F.concat(F.lit("."), c))
    data = F.filter(F.map_keys("attrs"), lambda a: a.startswith("data-"))
    return F.array_distinct(F.concat(F.array("tag"), classes, F.transform(data, lambda a: F.concat(F.lit("["), a, F.lit("]")))))


def selector_coverage(elements: DataFrame, selectors: dict[str, Column] | None = None, top: int = TOP_SELECTORS) -> DataFrame:
    """Per selector: hits, pages hit, and the first hit's tag, class
    and text (first by page id and document order).

    Without named ``selectors``, the ``top`` ones by hits among all that the pages' own markup offers.
    """
    if selectors:
        names = F.filter(F.array(*[F.when(F.coalesce(p, F.lit(False)), F.lit(n)) for n, p in selectors.items()]), lambda x: x.isNotNull())
    else:
        names = F.coalesce(used_selectors(), F.array("tag"))
    hits = elements.select(
        "capture_id", "node_id", "tag", attr("class").alias("class"),
        F.substring(strip_ws(F.col("text")), 1, SAMPLE_CHARS).alias("sample"), F.explode(names).alias("selector"))
    order = F.struct("capture_id", "node_id")
    found = hits.groupBy("selector").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("capture_id").alias("pages"),
        F.min_by(F.struct("tag", "class", "sample"), order).alias("first"),
    ).select("selector", "hits", "pages", "first.tag", "first.class", "first.sample")
    return found if selectors else found.orderBy(F.desc("hits"), "selector").limit(top)


# What cards show, as words in their class names, in the order they are tried.
CLASS_KEYWORDS = ("price", "speed", "network", "contract", "promo", "plan", "card")


def markup_census(elements: DataFrame, keywords=CLASS_KEYWORDS, top_classes: int = 25,
                  top_testids: int = 30) -> DataFrame:
    """The most frequent 'tag.class' signatures and test-id values.

    An element counts under the first keyword its class attribute contains
    (any case); its signature is the tag plus those of its classes that
    contain that keyword. Test ids are counted as written. Ranks 1..k per
    kind, most frequent first, ties by signature.
    """
    cls = F.lower(F.coalesce(attr("class"), F.lit("")))
    keyword = None
    for kw in keywords:
        keyword = F.when(cls.contains(kw), F.lit(kw)) if keyword is None else keyword.when(cls.contains(kw), F.lit(kw))
    with_kw = elements.withColumn("keyword", keyword).filter(F.col("keyword").isNotNull())
    kept = F.filter(class_list(), lambda c: F.lower(c).contains(F.col("keyword")))
    classes = with_kw.select(
        F.lit("class").alias("kind"), F.concat(F.col("tag"), F.lit("."), F.array_join(kept, ".")).alias("signature"),
        "keyword",
    ).groupBy("kind", "signature", "keyword").agg(F.count(F.lit(1)).alias("count"))
    testids = elements.filter(has_attr("data-testid")).select(
        F.lit("testid").alias("kind"), attr("data-testid").alias("signature"), F.lit(None).cast("string").alias("keyword")
    ).groupBy("kind", "signature", "keyword").agg(F.count(F.lit(1)).alias("count"))
    # Every partition passes on its own top rows only, so the window sees few.
    order = F.col("count").desc(), F.col("signature")
    top = classes.orderBy(*order).limit(top_classes).unionByName(testids.orderBy(*order).limit(top_testids))
    return top.withColumn("rank", F.row_number().over(Window.partitionBy("kind").orderBy(*order)))


# Words that mark plan data inside an inline script, in the order they are tried.
SCRIPT_KEYWORDS = ("monthlyPrice", "promoPrice", "downloadSpeed", "uploadSpeed", "networkType", "contractTerm", "plans")
JSON_LD = "application/ld+json"
BLOB = r"(window\.__\w+|__NEXT_DATA__|__NUXT__)"


def embedded_data_census(elements: DataFrame) -> DataFrame:
    """Embedded data of every page: one row per finding.

    ``json_ld``: each item of each JSON-LD block with its @type and, for a
    product group, its variant count; a block that does not parse is one
    ``json_ld_error`` row. ``blob``: framework data assignments in inline
    scripts (``window.__x``, ``__NEXT_DATA__``), named in the text or the script's id. ``keyword``: the first plan
    keyword (case-insensitive) an inline script mentions, with 50 characters
    before and 200 after it.
    """
    # The pages are parsed once for all four kinds of findings.
    scripts = stored(elements.filter(F.col("tag") == "script").select("capture_id", "node_id", "attrs", "text"), "scripts")
    ld = scripts.filter(F.coalesce(attr("type") == JSON_LD, F.lit(False))).select(
        "capture_id", "node_id", "text", F.try_parse_json("text").alias("v")
    )
    items = ld.filter(F.col("v").isNotNull()).select(
        "capture_id", "node_id",
        F.posexplode(
            F.when(F.schema_of_variant("v").startswith("ARRAY"), F.try_variant_get("v", "$", "array<variant>"))
            .otherwise(F.array("v"))
        ).alias("item_pos", "item"),
    )
    n_variants = F.size(F.try_variant_get("item", "$.hasVariant", "array<variant>"))
    ld_rows = items.select(
        "capture_id", "node_id", F.lit("json_ld").alias("kind"),
        F.coalesce(F.try_variant_get("item", "$['@type']", "string"), F.lit("?")).alias("label"),
        F.when(n_variants >= 0, n_variants).cast("int").alias("variants"),
        F.lit(None).cast("string").alias("snippet"),
    )
    errors = ld.filter(F.col("v").isNull()).select(
        "capture_id", "node_id", F.lit("json_ld_error").alias("kind"), F.lit("parse error").alias("label"),
        F.lit(None).cast("int").alias("variants"), F.substring("text", 1, 200).alias("snippet"),
    )
    inline = scripts.filter(~F.coalesce(attr("type") == JSON_LD, F.lit(False)) & (F.length("text") > 0))
    named = F.concat_ws(" ", attr("id"), F.col("text"))
    blobs = inline.select(
        "capture_id", "node_id", F.explode(F.array_distinct(F.regexp_extract_all(named, F.lit(BLOB), 1))).alias("label")
    ).select(
        "capture_id", "node_id", F.lit("blob").alias("kind"), "label",
        F.lit(None).cast("int").alias("variants"), F.lit(None).cast("string").alias("snippet"),
    )
    low = F.lower(F.col("text"))
    kw = None
    for k in SCRIPT_KEYWORDS:
        kw = F.when(low.contains(k.lower()), F.lit(k)) if kw is None else kw.when(low.contains(k.lower()), F.lit(k))
    hits = inline.withColumn("label", kw).filter(F.col("label").isNotNull())
    at = F.position(F.lower(F.col("label")), low) - 1
    start = F.greatest(at - 50, F.lit(0))
    keywords = hits.select(
        "capture_id", "node_id", F.lit("keyword").alias("kind"), "label",
        F.lit(None).cast("int").alias("variants"),
        F.col("text").substr(start + 1, at - start + 200).alias("snippet"),
    )
    return ld_rows.unionByName(errors).unionByName(blobs).unionByName(keywords)


SPEED = r"\d+\s*Mbps"
PRICE = r"\$\d+"
MAX_CARD_CHARS = 800


def candidate_cards(elements: DataFrame) -> DataFrame:
    """Blocks that look like plan cards: under 800 characters of text holding a
    speed, a price and the word 'Download'. One row per class attribute with
    the number of such blocks and pages, and the first one's text."""
    text = F.regexp_replace(strip_ws(F.col("block_text")), r"\s*\n\s*", " ")
    blocks = elements.filter(F.col("tag") == "div").withColumn("t", text).filter(
        F.col("t").rlike(SPEED) & F.col("t").rlike(PRICE) & F.col("t").contains("Download")
        & (F.length("t") < MAX_CARD_CHARS)
    )
    order = F.struct("capture_id", "node_id")
    return blocks.groupBy(F.coalesce(attr("class"), F.lit("")).alias("class")).agg(
        F.count(F.lit(1)).alias("blocks"),
        F.count_distinct("capture_id").alias("pages"),
        F.min_by(F.substring("t", 1, 200), order).alias("sample"),
    )


# Words that mark a plan heading (compared in upper case).
HEADING_KEYWORDS = ("NBN", "FTTP", "FTTC", "HFC", "5G", "FIBRE", "INTERNET", "PLAN", *(label.upper() for _, label, *_ in SPEED_TIERS))
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
ANCESTORS = 5


def heading_context(elements: DataFrame, keywords=HEADING_KEYWORDS, levels: int = ANCESTORS) -> DataFrame:
    """Plan headings with up to ``levels`` ancestors: tag, class and child count.

    A heading counts when its text mentions a keyword. Level 1 is the parent.
    The headings bring their ``ancestors`` from the parse of their page, so no
    rows are joined, grouped or moved, however many pages there are.
    """
    upper = F.upper(F.col("text"))
    cond = None
    for k in keywords:
        cond = upper.contains(k) if cond is None else (cond | upper.contains(k))
    heads = elements.filter(F.col("tag").isin(*HEADING_TAGS) & cond).select(
        "capture_id", F.col("node_id").alias("heading_id"), strip_ws(F.col("text")).alias("heading"),
        F.posexplode(F.slice("ancestors", 1, levels)).alias("_pos", "_a"),
    )
    return heads.select(
        "capture_id", "heading_id", "heading", (F.col("_pos") + 1).alias("level"), F.col("_a.tag").alias("anc_tag"),
        F.col("_a.class").alias("anc_class"), F.col("_a.children").alias("child_count"),
    )


SCRIPT_SRC_JS = r"\.js"
MAX_SCRIPTS = 10


def script_endpoints(elements: DataFrame, pages: DataFrame, assets: DataFrame) -> DataFrame:
    """Distinct API URLs in the first ten scripts linked from each page.

    Linked scripts are ``script`` elements whose ``src`` names a '.js' file,
    in document order, resolved against the page URL. A script's body is the
    captured asset with that URL (``assets``: url, body); scripts without a
    captured body contribute nothing. No host filter is applied.
    """
    from offerlens.operators.links import resolve_url

    linked = elements.filter((F.col("tag") == "script") & F.coalesce(attr("src").rlike(SCRIPT_SRC_JS), F.lit(False)))
    ranked = linked.select(
        "capture_id", "node_id", attr("src").alias("src"),
        F.row_number().over(Window.partitionBy("capture_id").orderBy("node_id")).alias("n"),
    ).filter(F.col("n") <= MAX_SCRIPTS)
    with_url = ranked.join(pages.select("capture_id", F.col("url").alias("_base")), "capture_id").withColumn(
        "script_url", F.when(F.col("src").startswith("//"), F.concat(F.lit("https:"), F.col("src")))
        .otherwise(resolve_url(F.col("_base"), F.col("src")))
    )
    bodies = with_url.join(assets.select(F.col("url").alias("script_url"), "body"), "script_url")
    found = F.regexp_extract_all("body", F.lit(API_STRING), 1)
    return bodies.select("capture_id", "script_url", F.explode(found).alias("endpoint")).filter(
        F.col("endpoint") != ""
    ).groupBy("capture_id", "endpoint").agg(F.min("script_url").alias("script_url"))
