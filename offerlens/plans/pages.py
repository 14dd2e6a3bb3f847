"""Jobs over captured pages and endpoint probes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.shipping import ship_package
from offerlens.operators import catalog, elements, layouts, links, profiling
from offerlens.session import fresh_dir
from offerlens.sources.page_archive import PageArchive
from offerlens.sources.tables import read_table


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "captured_pages")


def _ok_pages(spark: SparkSession, root: str, table: str = "captured_pages") -> DataFrame:
    p = read_table(spark, root, table)
    return p.filter((F.col("status") == 200) & F.col("html").isNotNull() & (F.length("html") > 0))


def html_elements(spark: SparkSession, root: str) -> DataFrame:
    """Every captured page with HTML as one row per element."""
    return elements.html_elements(_pages(spark, root))


def capture_health(spark: SparkSession, root: str) -> DataFrame:
    return profiling.capture_health(_pages(spark, root))


def page_endpoints(spark: SparkSession, root: str) -> DataFrame:
    return profiling.page_endpoints(_pages(spark, root))


def price_speed_mentions(spark: SparkSession, root: str) -> DataFrame:
    return profiling.price_speed_mentions(_pages(spark, root), k=10)


def endpoint_catalog(spark: SparkSession, root: str) -> DataFrame:
    return catalog.endpoint_catalog(read_table(spark, root, "endpoint_probes"), read_table(spark, root, "provider_registry"))


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    ok = _ok_pages(spark, root).select("capture_id", "url", "html")
    return links.extract_links(elements.html_elements(ok), ok)


def _layout_pages(spark: SparkSession, root: str, layout: str | None = None) -> DataFrame:
    """Successful captures of offer pages, with the page's registry row and the provider's
    display name: those of one layout, or all pages of enabled providers."""
    reg = read_table(spark, root, "page_registry").filter(~F.col("info_only"))
    providers = read_table(spark, root, "provider_registry")
    if layout is None:
        providers = providers.filter(F.col("enabled"))
    else:
        reg = reg.filter(F.col("layout") == layout)
    providers = providers.select("provider_id", "provider_name")
    return (
        _ok_pages(spark, root)
        .join(reg.select("page_key", "default_network", "layout"), "page_key")
        .join(providers, "provider_id", "inner" if layout is None else "left")
        .select("capture_id", "run_id", "page_key", "provider_id", "url", "html", "default_network", "layout",
                "provider_name")
    )


def _layout_job(layout: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        pages = _layout_pages(spark, root, layout)
        return layouts.LAYOUTS[layout](elements.html_elements(pages), pages)
    job.__name__ = f"offers_from_{layout}"
    job.__doc__ = f"Offers extracted from captured pages registered with the {layout} layout."
    return job


def offers_from_json_ld(spark: SparkSession, root: str) -> DataFrame:
    """Variants of every product group in the JSON-LD of any successful capture; the registry only gives the network."""
    networks = read_table(spark, root, "page_registry").select("page_key", "default_network")
    pages = _ok_pages(spark, root).select("capture_id", "page_key", "html").join(networks, "page_key", "left")
    out = layouts.offers_from_json_ld(elements.html_elements(pages), pages)
    return out.select(
        "capture_id", "pos", "plan_name", "network_type",
        *[F.col(c).cast("bigint").alias(c) for c in
          ("download_speed", "upload_speed", "typical_evening_dl", "typical_evening_ul")],
        "price", "contract",
    )


offers_from_labelled_cards = _layout_job("labelled_cards")
offers_from_strike_cards = _layout_job("strike_cards")
offers_from_testid_cards = _layout_job("testid_cards")
offers_from_parallel_lists = _layout_job("parallel_lists")
offers_from_styled_cards = _layout_job("styled_cards")
offers_from_text_cards = _layout_job("text_cards")
offers_from_nested_cards = _layout_job("nested_cards")
offers_from_marker_blocks = _layout_job("marker_blocks")
offers_from_single_block = _layout_job("single_block")
offers_from_free_period_cards = _layout_job("free_period_cards")


def stored_elements(spark: SparkSession, pages: DataFrame, work: str | None = None) -> DataFrame:
    """Parse the pages once and store their elements, those of one layout together.

    The parse is the only Python step; storing its output in the shared work
    folder lets every layout read it without parsing again, and cuts the
    lineage back to the raw HTML, so a lost executor recomputes nothing upstream.
    Pages come to the parse by layout, so files hold one layout each but for a
    few, and a layout skips the others by their column statistics. Elements
    go straight to their file: a folder per layout would need them sorted first.
    """
    path = work or fresh_dir(spark, "elements")
    elements.html_elements(pages, carry=("layout",)).write.parquet(path)
    return spark.read.parquet(path)


def extract_page_offers(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Offers of every captured offer page of an enabled provider, routed by layout.

    Information-only pages and failed captures give nothing; the offers carry
    the capture's run, page, provider and URL.
    """
    pages = _layout_pages(spark, root)
    stored = stored_elements(spark, pages, work)
    offers = layouts.extract_offers(stored, pages.drop("html"))
    meta = pages.select("capture_id", "run_id", "page_key", "provider_id", F.col("url").alias("source_url"))
    return offers.join(meta, "capture_id").select(
        "capture_id", "pos", "run_id", "provider_id", "page_key", "layout", *layouts.OFFER_COLUMNS[2:], "source_url"
    )


def derive_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Attributes derived for cards that do not show them.

    For test-id cards: network from the speed disclaimer, marketing tier,
    composed name and upload from the download speed. For parallel-list
    headings: network from the plan name (else the page's default).
    """
    from offerlens.functions import attributes, speeds
    from offerlens.functions.text import strip_ws

    test_pages = _layout_pages(spark, root, "testid_cards")
    cards = layouts.cards_with_fields(
        elements.html_elements(test_pages), F.coalesce(layouts.testid_card(), F.lit(False)), layouts.testid_fields()
    ).join(test_pages.select("capture_id", "provider_name"), "capture_id")
    down = F.coalesce(speeds.first_int(strip_ws(F.col("speed"))), F.lit(0))
    from_cards = cards.select(
        "capture_id", F.col("card_id").alias("node_id"), F.lit("testid_cards").alias("layout"),
        strip_ws(F.col("disclaimer")).alias("source_text"),
        attributes.network_from_disclaimer(F.coalesce(strip_ws(F.col("disclaimer")), F.lit(""))).alias("network_type"),
        down.alias("download_speed"),
        attributes.marketing_tier(down).alias("marketing_tier"),
        attributes.composed_name(F.coalesce(F.col("provider_name"), F.lit("")), down).alias("plan_name"),
        attributes.upload_from_download(down).alias("upload_speed"),
    )
    list_pages = _layout_pages(spark, root, "parallel_lists")
    heads = elements.html_elements(list_pages).filter(layouts.list_kinds()["header"]).join(
        list_pages.select("capture_id", "default_network"), "capture_id"
    )
    name = elements.attr("data-plan-name")
    from_names = heads.select(
        "capture_id", "node_id", F.lit("parallel_lists").alias("layout"), name.alias("source_text"),
        attributes.network_from_name(name, F.col("default_network")).alias("network_type"),
        F.lit(None).cast("bigint").alias("download_speed"), F.lit(None).cast("string").alias("marketing_tier"),
        name.alias("plan_name"), F.lit(None).cast("bigint").alias("upload_speed"),
    )
    return from_cards.unionByName(from_names)


def parse_data_caps(spark: SparkSession, root: str) -> DataFrame:
    """Data allowances mentioned in the plan text of detail pages.

    Plan text is the text of headings, paragraphs, spans, list items and
    plan-name attributes; rows are those that mention a cap ('N GB DATA',
    'N TB DATA') or 'unlimited'.
    """
    from offerlens.functions.caps import data_cap, data_cap_gb

    els = _ok_elements(spark, root, "detail_pages")
    text = F.coalesce(elements.attr("data-plan-name"), F.col("block_text"))
    plan_text = els.filter(
        F.col("tag").isin("h1", "h2", "h3", "h4", "h5", "h6", "p", "span", "li", "small")
        | elements.has_attr("data-plan-name")
    ).select("capture_id", "node_id", "tag", text.alias("text"))
    caps = plan_text.withColumn("data_cap", data_cap(F.col("text"))).filter(F.col("data_cap").isNotNull())
    return caps.withColumn("data_cap_gb", data_cap_gb(F.col("data_cap")))


def _ok_elements(spark: SparkSession, root: str, table: str = "captured_pages") -> DataFrame:
    return elements.html_elements(_ok_pages(spark, root, table).select("capture_id", "html"))


def _plan_heading() -> "F.Column":
    return (
        F.col("tag").isin("h3", "h4")
        | elements.has_class("plans-name")
        | elements.has_attr("data-plan-name")
    )


def select_elements(spark: SparkSession, root: str) -> DataFrame:
    """Plan headings inside each page's ``main#plans``, all of them in document
    order, with the page's first one marked."""
    from offerlens.functions.text import strip_ws
    from offerlens.operators.selection import select_with

    found = select_with(_ok_elements(spark, root), _plan_heading(),
                        within=(F.col("tag") == "main") & elements.id_is("plans"))
    return found.select("capture_id", "node_id", "tag", strip_ws(F.col("block_text")).alias("text"), "is_first")


def extract_fields(spark: SparkSession, root: str) -> DataFrame:
    """One record per page: title, first plan heading, first price text, first
    link target and first linked script."""
    from offerlens.operators.selection import extract_fields as fields

    rules = {
        "title": (F.col("tag") == "title", "text", "N/A"),
        "heading": (_plan_heading(), "block_text", None),
        "first_price": (elements.has_attr("data-price") | elements.class_contains("price"), "text", None),
        "first_link": ((F.col("tag") == "a") & elements.has_attr("href"), "@href", None),
        "script": ((F.col("tag") == "script") & elements.has_attr("src"), "@src", None),
    }
    return fields(_ok_elements(spark, root), rules)


def extract_values(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty plan heading text of every page, in document order."""
    from offerlens.operators.selection import extract_values as values

    return values(_ok_elements(spark, root), _plan_heading(), "block_text")


def extract_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each detail page's first HTML table as header-to-cell maps."""
    from offerlens.operators.selection import extract_tables as tables

    return tables(_ok_elements(spark, root, "detail_pages"))


def _next_link() -> "F.Column":
    """Links to the next page by ``rel``, class or label; 'Next steps' and the like are other links."""
    named = lambda text, pattern: F.coalesce(F.lower(text).rlike(pattern), F.lit(False))
    return (F.col("tag") == "a") & (
        named(elements.attr("rel"), r"(^|\s)next(\s|$)")
        | named(elements.attr("class"), r"(^|\s)(next|next-page|page-next|pagination-next|pagination__next)(\s|$)")
        | named(elements.attr("aria-label"), r"^\s*next( page)?\s*$")
        | named(F.col("text"), r"^\s*next( page)?\s*[›»→>]*\s*$")
    )


def follow_pagination(spark: SparkSession, root: str) -> DataFrame:
    """Next-page chains of detail pages from every registered page URL, capped by its
    ``max_pages``; step 0 is the registered page itself."""
    from offerlens.operators.selection import follow_pagination as follow

    ok = _ok_pages(spark, root, "detail_pages")
    reg = read_table(spark, root, "page_registry").groupBy("url").agg(F.max("max_pages").alias("cap"))
    seeds = ok.join(reg, "url").select("capture_id", "cap")
    cap = reg.agg(F.max("cap")).first()[0] or 1
    return follow(ok.select("capture_id", "run_id", "url"), _ok_elements(spark, root, "detail_pages"), seeds, _next_link(), int(cap))


def select_cards(spark: SparkSession, root: str) -> DataFrame:
    """Per page, the plan cards of the first card selector that matches anything."""
    from offerlens.functions.text import strip_ws

    alternatives = [
        layouts.has_all_classes("plan-card", "newPlanDesign"),
        elements.has_class("plan-card"),
        layouts.has_all_classes("rounded-xl", "card"),
        layouts.has_all_classes("planLabels", "nbnLabels"),
        layouts.testid_card(),
    ]
    found = layouts.select_cards(_ok_elements(spark, root), alternatives)
    return found.select("capture_id", "node_id", "alternative", "tag", strip_ws(F.col("block_text")).alias("text"))


def selector_coverage(spark: SparkSession, root: str) -> DataFrame:
    from offerlens.operators import census

    return census.selector_coverage(_ok_elements(spark, root))


def markup_census(spark: SparkSession, root: str) -> DataFrame:
    from offerlens.operators import census

    return census.markup_census(_ok_elements(spark, root))


def embedded_data_census(spark: SparkSession, root: str) -> DataFrame:
    from offerlens.operators import census

    return census.embedded_data_census(_ok_elements(spark, root))


def candidate_cards(spark: SparkSession, root: str) -> DataFrame:
    from offerlens.operators import census

    return census.candidate_cards(_ok_elements(spark, root))


def heading_context(spark: SparkSession, root: str) -> DataFrame:
    from offerlens.operators import census

    pages = _ok_pages(spark, root).select("capture_id", "html")
    return census.heading_context(elements.html_elements(pages, ancestors_of=census.HEADING_TAGS, levels=census.ANCESTORS))


def script_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """API URLs in the captured bodies of the first ten scripts linked from each page."""
    from offerlens.operators import census

    ok = _ok_pages(spark, root)
    assets = read_table(spark, root, "script_assets").filter(F.col("status") == 200).select("url", "body")
    return census.script_endpoints(_ok_elements(spark, root), ok.select("capture_id", "url"), assets)


def page_extraction_report(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Per captured offer page of an enabled provider: status, element and offer
    counts, and a state of 'failed', 'unparsed', 'no_offers' or 'ok', so pages
    that yield nothing are visible instead of reading as removed plans."""
    reg = read_table(spark, root, "page_registry").filter(~F.col("info_only")).select("page_key", "default_network", "layout")
    providers = read_table(spark, root, "provider_registry").filter(F.col("enabled")).select("provider_id", "provider_name")
    every = _pages(spark, root).join(reg, "page_key").join(providers, "provider_id")
    usable = _layout_pages(spark, root)
    stored = stored_elements(spark, usable, work)
    offers = layouts.extract_offers(stored, usable.drop("html"))
    return layouts.extraction_report(every, stored, offers)


def write_page_audit(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Archive every capture of offer and detail pages, failed ones included, and return the archive's records.

    Equal pages are stored once. Archiving the same captures again adds nothing.
    """
    ship_package()
    columns = ("capture_id", "provider_id", "url", "html", "status", "captured_at", "error")
    tables = {"captured": "captured_pages", "detail": "detail_pages"}
    rows = [read_table(spark, root, table).select(F.lit(source).alias("source"), *columns) for source, table in tables.items()]
    sites = read_table(spark, root, "provider_registry").select("provider_id", F.col("provider_key").alias("site"))
    archive = PageArchive(spark, store_root or fresh_dir(spark, "page_archive"))
    archive.add(rows[0].unionByName(rows[1]).join(sites, "provider_id", "left"), profiling.page_fields)
    return archive.records().select(
        "source", "capture_id", "site", "url", "status", "captured_at", F.col("error").isNull().alias("success"), "error",
        "body_id", "body_bytes", "captures_of_body", "fields")
