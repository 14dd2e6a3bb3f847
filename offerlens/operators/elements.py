"""Captured pages as an element table, and the selection steps over it.

``html_elements`` parses each page once, on the executors, with the standard
library's tolerant ``html.parser`` inside ``mapInArrow``. Element rows leave the
task in batches of bounded size, even in the middle of a page: deeply nested tags
repeat their page's text many times, but a task never holds more than the page
itself and one batch. Everything after that is plain
DataFrame work: selection is a filter, "inside" is an equi-join on the page id
with the descendant's ``node_id`` inside the ancestor's ``[node_id, end_id]``
interval, and "first match" is a ``min_by`` on ``node_id``.

Element columns: ``capture_id``, pre-order ``node_id`` from 0, ``end_id`` (the
last descendant's id), ``parent_id`` (null at top level), ``depth``, ``tag``
(lower case), ``attrs`` (name to value, entities decoded, first one wins),
``text`` (stripped text nodes joined with nothing between them, script and
style bodies excluded except on their own element) and ``block_text`` (text
with a line break at block boundaries and ``br``, one trimmed line per line).
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from offerlens.functions.shipping import ship_package
from pyspark.sql.types import (
    ArrayType, IntegerType, LongType, MapType, StringType, StructField, StructType,
)

ELEMENT_SCHEMA = StructType([
    StructField("capture_id", LongType()),
    StructField("node_id", IntegerType()),
    StructField("end_id", IntegerType()),
    StructField("parent_id", IntegerType()),
    StructField("depth", IntegerType()),
    StructField("tag", StringType()),
    StructField("attrs", MapType(StringType(), StringType())),
    StructField("text", StringType()),
    StructField("block_text", StringType()),
])
#: The nearest ancestors of an element, its parent first.
ANCESTORS_FIELD = StructField("ancestors", ArrayType(StructType([
    StructField("tag", StringType()), StructField("class", StringType()), StructField("children", LongType()),
])))

# Elements without content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose body is raw text, kept on the element itself only.
RAW_TEXT_TAGS = frozenset(("script", "style"))
# Elements that start and end a line of rendered text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul title".split()
)

_SPACES = re.compile(r"[^\S\n]+")


class _TreeBuilder(HTMLParser):
    """Collects elements and text chunks; tolerant of unclosed and stray tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags: list[str] = []
        self.attrs: list[dict] = []
        self.parents: list[int | None] = []
        self.depths: list[int] = []
        self.ends: list[int] = []
        self.chunk_start: list[int] = []
        self.chunk_end: list[int] = []
        self.chunks: list[tuple[int, str]] = []  # (kind, data): 0 text, 1 raw body, 2 line break
        self.stack: list[int] = []

    def _open(self, tag: str, attrs: list) -> int:
        idx = len(self.tags)
        amap: dict[str, str] = {}
        for name, value in attrs:
            if name not in amap:
                amap[name] = "" if value is None else value
        self.tags.append(tag)
        self.attrs.append(amap)
        self.parents.append(self.stack[-1] if self.stack else None)
        self.depths.append(len(self.stack))
        self.ends.append(idx)
        if tag in BLOCK_TAGS or tag == "br":
            self.chunks.append((2, "\n"))
        self.chunk_start.append(len(self.chunks))
        self.chunk_end.append(-1)
        self.stack.append(idx)
        return idx

    def _close_top(self) -> None:
        idx = self.stack.pop()
        self.chunk_end[idx] = len(self.chunks)
        last = len(self.tags) - 1
        self.ends[idx] = last
        if self.tags[idx] in BLOCK_TAGS:
            self.chunks.append((2, "\n"))

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs)
        if tag in VOID_TAGS:
            self._close_top()

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs)
        self._close_top()

    def handle_endtag(self, tag):
        for pos in range(len(self.stack) - 1, -1, -1):
            if self.tags[self.stack[pos]] == tag:
                while len(self.stack) > pos:
                    self._close_top()
                return

    def handle_data(self, data):
        raw = bool(self.stack) and self.tags[self.stack[-1]] in RAW_TEXT_TAGS
        self.chunks.append((1 if raw else 0, data))

    def finish(self) -> None:
        self.close()
        while self.stack:
            self._close_top()


def _block_lines(pieces: list[str]) -> str:
    lines = (_SPACES.sub(" ", line).strip() for line in "".join(pieces).split("\n"))
    return "\n".join(line for line in lines if line)


def parse_page(html: str) -> _TreeBuilder:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.finish()
    return builder


def _page_texts(chunks: list[tuple[int, str]]) -> tuple[str, list[int], str, list[int]]:
    """The page's text and its text by lines, and how much of each lies before every chunk.

    In the text by lines, the position after a line break is exact; a block element has a break on both sides.
    """
    text, text_at, lines, lines_at, line = [], [0], [], [0], []
    for kind, data in chunks:
        own = data.strip() if kind == 0 else ""
        text.append(own)
        text_at.append(text_at[-1] + len(own))
        done = ""
        if kind == 0:
            line.append(data)
        elif kind == 2:
            done = _block_lines(line)
            done += "\n" if done else ""
            line = []
        lines.append(done)
        lines_at.append(lines_at[-1] + len(done))
    return "".join(text), text_at, "".join(lines), lines_at


def _page_rows(capture_id: int, b: _TreeBuilder) -> Iterator[tuple]:
    """The elements of a parsed page, in the order of ``_ARROW_SCHEMA``."""
    texts, text_at, lines, lines_at = _page_texts(b.chunks)
    for i, tag in enumerate(b.tags):
        first, end = b.chunk_start[i], b.chunk_end[i]
        if tag in RAW_TEXT_TAGS:
            text = block = "".join(d for k, d in b.chunks[first:end] if k == 1).strip()
        else:
            text = texts[text_at[first]:text_at[end]]
            if tag in BLOCK_TAGS:
                block = lines[lines_at[first]:lines_at[end + 1]].removesuffix("\n")
            else:
                block = _block_lines([d for k, d in b.chunks[first:end] if k != 1])
        yield capture_id, i, b.ends[i], b.parents[i], b.depths[i], tag, list(b.attrs[i].items()), text, block


def _ancestors(b: _TreeBuilder, i: int, children: Counter, levels: int) -> list[dict]:
    found, at = [], b.parents[i]
    while at is not None and len(found) < levels:
        found.append({"tag": b.tags[at], "class": b.attrs[at].get("class", ""), "children": children[at]})
        at = b.parents[at]
    return found


#: Characters of text in the element rows that a task passes on together, and the most rows of them.
BATCH_CHARS, BATCH_ROWS = 1 << 20, 1 << 12

_ARROW_SCHEMA = pa.schema([
    ("capture_id", pa.int64()),
    ("node_id", pa.int32()),
    ("end_id", pa.int32()),
    ("parent_id", pa.int32()),
    ("depth", pa.int32()),
    ("tag", pa.string()),
    ("attrs", pa.map_(pa.string(), pa.string())),
    ("text", pa.string()),
    ("block_text", pa.string()),
])
_ARROW_ANCESTORS = pa.field("ancestors", pa.list_(pa.struct([("tag", pa.string()), ("class", pa.string()), ("children", pa.int64())])))


def _parser(carry: tuple[str, ...], ancestors_of: tuple[str, ...] = (), levels: int = 5):
    """The Arrow batch function; ``carry`` columns are copied from each page to its elements."""
    schema = pa.schema(list(_ARROW_SCHEMA) + [(c, pa.string()) for c in carry] + ([_ARROW_ANCESTORS] if ancestors_of else []))

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, chars = [], 0
        for batch in batches:
            columns = [batch.column(c) for c in ("capture_id", "html", *carry)]
            # One page at a time, as a batch may hold thousands of them.
            for cid, html, *extra in ([c[i].as_py() for c in columns] for i in range(len(batch))):
                try:
                    page = parse_page(html or "")
                except Exception:
                    # A page the parser cannot read yields no elements; the rest go on.
                    continue
                children = Counter(page.parents) if ancestors_of else None
                for row in _page_rows(cid, page):
                    above = [_ancestors(page, row[1], children, levels) if row[5] in ancestors_of else None] if ancestors_of else []
                    rows.append((*row, *extra, *above))
                    chars += len(row[-1]) + len(row[-2])
                    if chars >= BATCH_CHARS or len(rows) >= BATCH_ROWS:
                        yield batch_of(rows)
                        rows, chars = [], 0
            # The next batch is read before these names get new values.
            del batch, columns
        if rows:
            yield batch_of(rows)

    return parse_batches


def html_elements(pages: DataFrame, id_col: str = "capture_id", html_col: str = "html",
                  carry: tuple[str, ...] = (), ancestors_of: tuple[str, ...] = (), levels: int = 5) -> DataFrame:
    """One row per element of every page with non-empty HTML.

    Only the id, the HTML and the ``carry`` columns (copied to every element
    of the page as strings, e.g. the page's layout) cross into Python. When
    the pages lie in fewer files than the cluster has cores, they are spread
    by id first so the parse runs in parallel. With ``carry`` columns they are
    always spread, by ranges of these columns, so that equal values lie together.

    Elements with a tag in ``ancestors_of`` also get ``ancestors``: tag, class and
    number of children of up to ``levels`` ancestors, the parent first.
    """
    src = pages.select(
        F.col(id_col).cast("bigint").alias("capture_id"), F.col(html_col).alias("html"),
        *[F.col(c).cast("string").alias(c) for c in carry],
    ).filter(F.col("html").isNotNull() & (F.length("html") > 0))
    ship_package()
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if carry:
        src = src.repartitionByRange(4 * cores, *carry, "capture_id")
    elif len(src.inputFiles()) < cores:
        src = src.repartition(cores, "capture_id")
    schema = StructType(ELEMENT_SCHEMA.fields + [StructField(c, StringType()) for c in carry] + ([ANCESTORS_FIELD] if ancestors_of else []))
    out = src.mapInArrow(_parser(tuple(carry), tuple(ancestors_of), levels), schema)
    if id_col != "capture_id":
        out = out.withColumnRenamed("capture_id", id_col)
    return out


# ---------------------------------------------------------------- predicates

def tag_is(*tags: str) -> Column:
    return F.col("tag").isin(list(tags))


def has_class(cls: str) -> Column:
    """The element's class list holds ``cls``."""
    return F.array_contains(F.split(F.coalesce(F.col("attrs")["class"], F.lit("")), r"\s+"), cls)


def has_all_classes(*classes: str) -> Column:
    cond = F.lit(True)
    for c in classes:
        cond = cond & has_class(c)
    return cond


def attr(name: str) -> Column:
    return F.col("attrs")[name]


def has_attr(name: str) -> Column:
    return F.map_contains_key(F.col("attrs"), name)


def attr_equals(name: str, value: str) -> Column:
    return F.coalesce(attr(name) == value, F.lit(False))


def id_is(value: str) -> Column:
    return attr_equals("id", value)


# ---------------------------------------------------------------- selection

def inside(elements: DataFrame, ancestor: Column, target: Column, child: bool = False,
           id_col: str = "capture_id") -> DataFrame:
    """Targets inside an ancestor match (``child`` for a direct child step).

    Both sides are filtered first; the join is an equi-join on the page id with
    an interval condition, so it stays within pages. Each target appears once,
    tagged with its nearest matching ancestor (``anc_id``).
    """
    anc = elements.filter(ancestor).select(
        F.col(id_col).alias("_aid"), F.col("node_id").alias("anc_id"), F.col("end_id").alias("anc_end")
    )
    tgt = elements.filter(target)
    if child:
        cond = (tgt[id_col] == anc["_aid"]) & (tgt["parent_id"] == anc["anc_id"])
    else:
        cond = (tgt[id_col] == anc["_aid"]) & (tgt["node_id"] > anc["anc_id"]) & (tgt["node_id"] <= anc["anc_end"])
    joined = tgt.join(anc, cond).drop("_aid")
    keys = [id_col, "node_id"]
    return joined.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in tgt.columns if c not in keys]), F.col("anc_id")).alias("_t"),
        F.max("anc_id").alias("anc_id"),
    ).select(*keys, "_t.*", "anc_id")


def select_elements(elements: DataFrame, where: Column, within: Column | None = None,
                    child: bool = False, first: bool = False, id_col: str = "capture_id") -> DataFrame:
    """Elements matching ``where`` (optionally inside ``within``), all or the first per page."""
    found = elements.filter(where) if within is None else inside(elements, within, where, child, id_col)
    if first:
        cols = [c for c in found.columns if c not in (id_col,)]
        found = found.groupBy(id_col).agg(F.min_by(F.struct(*cols), F.col("node_id")).alias("_f")).select(
            id_col, "_f.*"
        )
    return found


def card_fields(elements: DataFrame, card: Column, fields: dict[str, tuple[Column, str]],
                id_col: str = "capture_id") -> DataFrame:
    """One row per card: for each field, the first matching descendant's value.

    ``fields`` maps a name to (predicate, value) where value is 'text',
    'block_text' or '@attr'. A field with no match is null. Cards keep their
    ``card_id`` (node id) so callers can order them.
    """
    cards = elements.filter(card).select(
        F.col(id_col).alias("_cid"), F.col("node_id").alias("card_id"), F.col("end_id").alias("_cend"),
        F.col("text").alias("card_text"), F.col("block_text").alias("card_block"),
    )
    any_field = None
    for pred, _v in fields.values():
        any_field = pred if any_field is None else (any_field | pred)
    cand = elements.filter(any_field)
    joined = cand.join(
        cards, (cand[id_col] == cards["_cid"]) & (cand["node_id"] > cards["card_id"]) & (cand["node_id"] <= cards["_cend"])
    )
    aggs = []
    for name, (pred, value) in fields.items():
        val = attr(value[1:]) if value.startswith("@") else F.col(value)
        aggs.append(F.min_by(val, F.when(pred, F.col("node_id"))).alias(name))
    per_card = joined.groupBy("_cid", "card_id").agg(*aggs)
    return cards.join(per_card, ["_cid", "card_id"], "left").withColumnRenamed("_cid", id_col).drop("_cend")


def class_contains(fragment: str) -> Column:
    """The class attribute holds ``fragment`` anywhere, case as written (``[class*=...]``)."""
    return F.coalesce(attr("class").contains(fragment), F.lit(False))


def attr_contains(name: str, fragment: str) -> Column:
    return F.coalesce(attr(name).contains(fragment), F.lit(False))


def class_list() -> Column:
    """The element's classes as an array (empty without a class attribute)."""
    return F.filter(F.split(F.coalesce(attr("class"), F.lit("")), r"\s+"), lambda c: c != "")
