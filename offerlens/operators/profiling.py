"""Corpus profiling over captured pages: health, endpoints and token mentions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.shipping import ship_package
from offerlens.functions.text import strip_ws, unescaped
from offerlens.operators.links import ABSOLUTE, resolve_url

#: Title elements, and what may hold text that only looks like one.
TITLE = r"(?is)<title\b[^>]*>(.*?)(?:</title|$)"
TITLE_OR_OPAQUE = r"(?is)<!--.*?(?:-->|$)|<(script|style)\b.*?(?:</\1|$)|" + TITLE.removeprefix("(?is)")
CHALLENGE_TITLE = "Just a moment"
CHALLENGE_MARKER = "challenge-platform"
CHALLENGE_WINDOW = 5000
TOO_SMALL = 500



def quoted(start: str) -> str:
    """A pattern for strings in quotes that begin with ``start``; what is inside is its first group."""
    return rf"""["']({start}[^"']*)"""


#: Where endpoints are named, best first: paths and addresses of APIs, calls with a literal, and data files.
API_STRING = quoted(r"(?:https?://[^\"']*)?/api/")
ENDPOINT_FAMILIES = {
    "api": API_STRING, "fetch": r"fetch\(" + quoted("") + r"""["']\)""", "axios": r"axios\.(?:get|post)\(\s*" + quoted(""),
    "graphql": quoted("/graphql"), "json": quoted(r"[^\"']*\.json")}

PRICE_TOKEN = r"\$\d+(?:\.\d{2})?"
SPEED_TOKEN = r"(?i)\d+\s*mbps"


def page_title(html: Column) -> Column:
    """The text of the first title element, null without one. Titles inside comments, scripts and styles don't count."""
    found = F.filter(F.regexp_extract_all(html, F.lit(TITLE_OR_OPAQUE), 0), lambda x: x.rlike("(?i)^<title"))
    return strip_ws(unescaped(F.regexp_extract(F.get(found, F.lit(0)), TITLE, 1)))


def page_fields(html: Column) -> Column:
    """A page's title and the different prices and speeds that it mentions, as a JSON object."""
    mentioned = lambda pattern: F.array_distinct(F.regexp_extract_all(html, F.lit(pattern), 0))
    return F.to_json(F.struct(page_title(html).alias("title"), mentioned(PRICE_TOKEN).alias("prices"), mentioned(SPEED_TOKEN).alias("speeds")))


def capture_health(pages: DataFrame) -> DataFrame:
    """Title, length, challenge, usable and too-small flags per captured page."""
    ship_package()
    html = F.coalesce(F.col("html"), F.lit(""))
    title = F.coalesce(page_title(html), F.lit("N/A"))
    length = F.length(html).cast("bigint")
    challenge = title.contains(CHALLENGE_TITLE) | F.substring(html, 1, CHALLENGE_WINDOW).contains(CHALLENGE_MARKER)
    return pages.select(
        "capture_id", "status",
        title.alias("title"),
        length.alias("html_length"),
        challenge.alias("challenge"),
        ((F.col("status") == 200) & ~challenge).alias("usable"),
        (length <= TOO_SMALL).alias("too_small"),
    )


def _tagger(rank: int, family: str):
    def tag(x):
        return F.struct(x.alias("cand"), F.lit(rank).alias("rank"), F.lit(family).alias("family"))
    return tag


def page_endpoints(pages: DataFrame) -> DataFrame:
    """Candidate data endpoints per page, kept if site-relative or on the page's host,
    made absolute, one row per distinct endpoint with its first family."""
    ship_package()
    src = pages.filter(F.col("html").isNotNull() & (F.length("html") > 0)).select("capture_id", "url", "html")
    found = []
    for rank, (family, pattern) in enumerate(ENDPOINT_FAMILIES.items()):
        found.append(F.transform(F.regexp_extract_all("html", F.lit(pattern), 1), _tagger(rank, family)))
    cands = src.select("capture_id", "url", F.explode(F.flatten(F.array(*found))).alias("c")).select(
        "capture_id", "url", "c.*"
    ).filter(F.col("cand") != "")
    host = F.parse_url(F.col("url"), F.lit("HOST"))
    kept = cands.filter(F.col("cand").startswith("/") | F.coalesce(F.col("cand").contains(host), F.lit(False)))
    absolute = F.when(F.col("cand").rlike(ABSOLUTE), F.col("cand")).otherwise(resolve_url(F.col("url"), F.col("cand")))
    return kept.withColumn("endpoint", absolute).groupBy("capture_id", "endpoint").agg(
        F.min_by("family", "rank").alias("family")
    )


def price_speed_mentions(pages: DataFrame, k: int = 10) -> DataFrame:
    """Distinct price and speed tokens per page in first-seen order, first ``k``."""
    src = pages.filter(F.col("html").isNotNull() & (F.length("html") > 0))
    price = F.slice(F.array_distinct(F.regexp_extract_all("html", F.lit(PRICE_TOKEN), 0)), 1, k)
    speed = F.slice(
        F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(SPEED_TOKEN), 0),
                                     lambda x: F.regexp_replace(x, r"\s+", ""))),
        1, k,
    )
    kinds = F.array(
        F.struct(F.lit("price").alias("kind"), price.alias("tokens")),
        F.struct(F.lit("speed").alias("kind"), speed.alias("tokens")),
    )
    return (
        src.select("capture_id", F.explode(kinds).alias("k"))
        .select("capture_id", "k.kind", F.posexplode("k.tokens").alias("pos", "token"))
        .withColumn("pos", F.col("pos").cast("int"))
    )
