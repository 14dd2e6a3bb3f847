"""Main text of web pages by deducing the template that the pages of a host share.

A page is a row of tokens: opening tags of containers with their names, and the
text blocks between them. Tokens with equal numbers of occurrences in every page of a host
form an equivalence class. A class that occurs in all pages is part of
the template; classes nest as their tags do, and the text between their
tokens lies in slots. Text that is a template token itself is the same on every page
and no content, inside an article too. Slots of menus, headers, footers, adverts, forms and the like are
told by the names in their path; what remains is the main text.

Occurrence vectors are compared by a hash that adds up page by page, so a host of any size
is never gathered in one place.

A null or empty page has an empty text; repeated rows each get a result.
"""

from __future__ import annotations

import functools
import hashlib
import html
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm import texts
from offerlens.session import stored

#: A class is part of the template if it occurs in this percentage of a host's pages, and in two at least.
#: Error pages and the like lack some of it.
TEMPLATE_PAGES = 80
LEAST_PAGES = 2
#: Stands for the page as a whole.
PAGE = 0

#: Comments, declarations and tags. What a page leaves open ends with the page, so that each sign is read once.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|"""
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))|=)*+)(?:>|\Z)""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is no text, and those whose tag ends a block of text.
SILENT = {"script", "style", "template", "noscript", "svg", "iframe", "head", "title", "textarea", "select", "button", "object", "canvas"}
RAW = {"script", "style", "textarea", "title"}
CONTAINERS = {"html", "body", "div", "section", "article", "main", "nav", "header", "footer", "aside", "form", "ul", "ol", "dl", "table", "figure", "dialog", "fieldset", "menu", "details"}
BLOCKS = CONTAINERS | SILENT | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "thead", "tbody", "caption", "figcaption", "blockquote", "pre", "hr", "address", "summary", "option", "center"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements and names of what stands around an article.
AROUND = {"nav", "footer", "aside", "form", "dialog", "menu"}
_NAME = r"(?:^|[\s_-])(?:%s)(?:$|[\s_-])"
AROUND_NAMES = re.compile(_NAME % (
    "ads?|adverts?|advertisements?|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|nav|navbar|navigation|newsletter|related|replies|"
    "share|sharing|sponsor(?:ed)?|subscribe|complementary|contentinfo"), re.I)
#: Names that frames of the article have as well. They count only where less than half of the page's text is inside.
FRAME_NAMES = re.compile(_NAME % "banner|modal|notices?|popup|promo|search|sidebar|social|toolbar|widget", re.I)
#: Headers belong to an article that they stand in.
HEADER_NAMES = re.compile(_NAME % "header|masthead", re.I)
#: Names that tell what else is on the page, such as "has-sidebar".
OTHER_NAMES = re.compile(r"(?<![\w-])(?:has|no|with|without)-\S*", re.I)
SPACE = re.compile(r"\s+")


@dataclass(slots=True)
class Container:
    tag: str
    place: int  # a hash of the tags that lead here
    key: int  # the same with its own names
    around: bool
    inside: bool  # an article
    frame: int  # the innermost container with one of the ``FRAME_NAMES``, by its number


@dataclass(slots=True)
class Block:
    """A text block, or without text the start of a container. ``key`` is the same for equal ones at equal places."""

    key: int
    text: str
    around: bool
    inside: bool
    frame: int


def _hash(text: str) -> int:
    """A 64-bit number for a text, the same in every process."""
    return int.from_bytes(hashlib.blake2b(text.encode(errors="replace"), digest_size=8).digest(), "little")


@functools.lru_cache(maxsize=10_000)
def _known(text: str) -> int:
    return _hash(text)


def _joined(place: int, inner: int) -> int:
    place = (place ^ inner) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF
    return place ^ place >> 29


def blocks(page: str) -> list[Block]:
    """The text blocks and containers of a page in order. The time grows with the length of the page, however deep it is nested."""
    found: list[Block] = []
    path = [Container("", 1, 1, False, False, -1)]
    opened: Counter[str] = Counter()
    frames: list[list[int]] = []  # outer frame, and how much text came before its start and its end
    silent, at, piece, size = "", 0, [], 0

    def add(text: str) -> None:
        x = path[-1]
        key = _joined(x.key, _hash(text)) if text else x.key
        found.append(Block(key - (1 << 63), text, x.around, x.inside, x.frame))

    def end() -> None:
        nonlocal size
        text = SPACE.sub(" ", html.unescape("".join(piece))).strip()
        piece.clear()
        if text:
            add(text)
            size += 0 if path[-1].around else len(text)

    def close() -> str:
        x = path.pop()
        opened[x.tag] -= 1
        if x.frame != path[-1].frame:
            frames[x.frame][2] = size
        return x.tag

    def open_(tag: str, attributes: str) -> None:
        outer = path[-1]
        names = " ".join(x or y or z for x, y, z in NAMED.findall(attributes)) if attributes else ""
        telling = OTHER_NAMES.sub("", names) if names and tag not in ("html", "body") else ""
        header = not outer.inside and (tag == "header" or telling and HEADER_NAMES.search(telling))
        around = outer.around or tag in AROUND or bool(header or telling and AROUND_NAMES.search(telling))
        frame = outer.frame
        if telling and FRAME_NAMES.search(telling):
            frames.append([frame, size, -1])
            frame = len(frames) - 1
        place = _joined(outer.place, _known(tag))
        path.append(Container(tag, place, _joined(place, _known(names)), around, outer.inside or tag in ("article", "main"), frame))
        opened[tag] += 1
        add("")

    for m in MARKUP.finditer(page):
        if m.start() < at:
            continue
        tag = (m[2] or "").lower()
        if silent:
            if not (m[1] and tag == silent):
                continue
            silent = ""
        elif m.start() > at:
            piece.append(page[at : m.start()])
        at = m.end()
        if tag == "br":
            piece.append(" ")
        if tag not in BLOCKS:
            continue
        end()
        if tag in SILENT and not m[1] and not m[3].endswith("/"):
            silent = tag
            if tag in RAW:  # markup inside is text of the element
                ends = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
                at, silent = (ends.end() if ends else len(page)), ""
        elif tag in CONTAINERS and m[1]:
            while opened[tag] and close() != tag:
                pass
        elif tag in CONTAINERS:
            open_(tag, m[3])
    if not silent:
        piece.append(page[at:])
        end()
    while len(path) > 1:
        close()
    return _without_large_frames(found, frames, size)


def _without_large_frames(found: list[Block], frames: list[list[int]], size: int) -> list[Block]:
    small: list[bool] = []
    for outer, start, stop in frames:
        small.append(2 * (stop - start) < size or outer >= 0 and small[outer])
    for x in found:
        x.around |= x.frame >= 0 and small[x.frame]
    return found


def main_text(page: str, template: frozenset[int]) -> str:
    """The text of the page's slots, without what the template holds itself.

    If slots inside an article have text, they are the main ones. A page with nothing of its own keeps its text.
    """
    slots = [x for x in blocks(page) if x.text and not x.around]
    slots = [x for x in slots if x.inside] or slots
    return "\n\n".join(x.text for x in [x for x in slots if x.key not in template] or slots)


def templates(pages: DataFrame) -> DataFrame:
    """For each host: the tokens of its template."""

    def run(batches):
        for part in texts.slices(batches, "html"):
            page, host, tokens, n = [], [], [], []
            for key, name, source in zip(*(part[x].to_pylist() for x in ("page", "host", "html"))):
                counts = Counter(x.key for x in blocks(source or "")) | {PAGE: 1}
                page += [key] * len(counts)
                host += [name] * len(counts)
                tokens += counts
                n += counts.values()
            yield pa.RecordBatch.from_arrays(
                [pa.array(page, pa.int64()), pa.array(host, pa.string()), pa.array(tokens, pa.int64()), pa.array(n, pa.int64())],
                ["page", "host", "token", "n"],
            )

    tokens = pages.mapInArrow(run, "page long, host string, token long, n long")
    classes = stored(
        tokens.groupBy("host", "token").agg(F.bit_xor(F.xxhash64("page", "n")).alias("vector"), F.count("*").alias("pages")), "page-tokens")
    whole = classes.groupBy("host").agg(F.max(F.when(F.col("token") == PAGE, F.col("pages"))).alias("all"), F.count("*").alias("tokens"))
    # Tokens of one vector are one class, and classes that nearly all pages have nest in the template.
    valid = classes.where((F.col("pages") >= LEAST_PAGES) & (F.col("token") != PAGE)).join(whole, "host").where(
        100 * F.col("pages") >= TEMPLATE_PAGES * F.col("all"))
    found = valid.groupBy("host", "vector", "tokens", "all").agg(F.collect_set("token").alias("class")).groupBy("host", "tokens", "all").agg(
        F.flatten(F.collect_list("class")).alias("template")
    )
    # Where pages are copies of one page, nothing tells its text from a template.
    return found.where(F.col("tokens") - F.size("template") > F.col("all")).select("host", "template")


def page_texts(pages: DataFrame) -> DataFrame:
    """The main text of each row of ``pages`` (page_id, url, html)."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)", 1))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    known = stored(templates(hosted.select(F.xxhash64("page_id", "url").alias("page"), "host", "html")), "templates")

    def run(batches):
        for part in texts.slices(batches, "html"):
            found = [main_text(page or "", frozenset(held or ())) for page, held in zip(part["html"].to_pylist(), part["template"].to_pylist())]
            yield pa.RecordBatch.from_arrays([part["page_id"], part["url"].cast(pa.string()), pa.array(found, pa.string())], ["page_id", "url", "text"])

    return hosted.withColumn("page_id", F.col("page_id").cast("long")).join(known, "host", "left").select("page_id", "url", "html", "template").mapInArrow(
        run, "page_id long, url string, text string"
    ).withColumn("n_chars", F.length("text").cast("long"))
