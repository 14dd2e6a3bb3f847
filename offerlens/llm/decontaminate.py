"""Benchmark text in training documents, found with a suffix automaton of the benchmark items.

The automaton holds every run of words of every item. Document words stream
through it, and at each word it knows the longest run ending there that some
item contains. A run of ``WINDOW`` words or more is contamination; so is a whole
item that is shorter. Only stretches of words that all occur in the benchmark
are streamed, since any other word ends every match.

Null texts have no words and are clean. Items without words match nothing.
Benchmarks of any size work: they are taken in blocks of bounded size, each
with an automaton of its own, and the documents pass by each block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm import texts
from offerlens.session import stored

WINDOW = 10
#: Bytes of item text in one automaton.
BLOCK_BYTES = 1 << 20
#: Words are digits, letters and everything beyond ASCII; the table sees lower case.
WORDS = texts.byte_table(lambda b: 48 <= b <= 57 or 97 <= b <= 122 or b >= 128)


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words, each row's range of them, their starts and ends in bytes, and the bytes."""
    data, at = texts.laid_out(column)
    lower = texts.LOWER[data]
    starts, ends, rows = texts.spans(lower, at, WORDS)
    return texts.span_hashes(lower, starts, ends), rows, starts, ends, at


def stretches(hit: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """The bytes from the first to the last word of each run of hit words."""
    step = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    return [(int(starts[x]), int(ends[y - 1])) for x, y in zip(step[::2], step[1::2])]


def cut_out(text: str, cuts: list[tuple[int, int]]) -> str:
    """``text`` without the given bytes."""
    raw = text.encode()
    return "\n".join(raw[a:b].decode() for a, b in zip([0, *(b for _, b in cuts)], [*(a for a, _ in cuts), len(raw)]))


class Automaton:
    """A generalised suffix automaton over word numbers."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.window = window
        hashes, rows, *_ = hashed_words(pa.array([text for _, text in items], pa.string()))
        self.words, numbers = np.unique(hashes, return_inverse=True)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.size = [-1], [0]
        runs = [(name, numbers[a:b].tolist()) for (name, _), a, b in zip(items, rows[:-1], rows[1:]) if b > a]
        for _, run in runs:
            last = 0
            for word in run:
                last = self._extend(last, word)
        self.shortest = min([window, *(len(run) for _, run in runs)])
        #: Items by the state of each window, and by the state of a whole short item.
        self.holders: dict[int, set[str]] = {}
        self.wholes: dict[int, set[str]] = {}
        for name, run in runs:
            for _, size, state in self.follow(run):
                if size >= window:
                    self.holders.setdefault(self.ancestor(state), set()).add(name)
            if len(run) < window:
                self.wholes.setdefault(state, set()).add(name)

    def _state(self, size: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.size.append(size)
        return len(self.size) - 1

    def _split(self, parent: int, word: int, old: int) -> int:
        """A state for the shorter runs of ``old`` that end ``parent``'s runs with ``word``."""
        new = self._state(self.size[parent] + 1, self.link[old], dict(self.next[old]))
        self.link[old] = new
        while parent >= 0 and self.next[parent].get(word) == old:
            self.next[parent][word] = new
            parent = self.link[parent]
        return new

    def _extend(self, last: int, word: int) -> int:
        there = self.next[last].get(word)
        if there is not None:
            return there if self.size[there] == self.size[last] + 1 else self._split(last, word, there)
        new, parent = self._state(self.size[last] + 1, 0, {}), last
        while parent >= 0 and word not in self.next[parent]:
            self.next[parent][word] = new
            parent = self.link[parent]
        if parent >= 0:
            there = self.next[parent][word]
            self.link[new] = there if self.size[there] == self.size[parent] + 1 else self._split(parent, word, there)
        return new

    def follow(self, run: list[int]):
        """For each word: its index, the length of the longest run of an item that ends there, and its state."""
        state = size = 0
        for i, word in enumerate(run):
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.size[state]
            state = self.next[state].get(word, 0)
            size = size + 1 if state else 0
            yield i, size, state

    def ancestor(self, state: int) -> int:
        """The state of the last ``window`` words of a longer run."""
        while self.size[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def hits(self, run: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """Runs of words (start, end) that belong to occurrences, and the items that occur."""
        spans, items = [], set()
        for i, size, state in self.follow(run):
            if size >= self.window:
                spans.append((i + 1 - size, i + 1))
                items |= self.holders[self.ancestor(state)]
            if self.wholes:
                at = state if size == self.size[state] else self.link[state]
                while at > 0:
                    if at in self.wholes:
                        spans.append((i + 1 - self.size[at], i + 1))
                        items |= self.wholes[at]
                    at = self.link[at]
        return spans, items

    def search(self, column: pa.Array) -> list[tuple[np.ndarray, list[tuple[int, int]], set[str]]]:
        """For each text: which of its words are hit, the hit stretches as bytes, and the items."""
        hashes, rows, starts, ends, at = hashed_words(column)
        hit = np.zeros(len(hashes), bool)
        items: dict[int, set[str]] = {}
        if len(self.words):
            number = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            known = self.words[number] == hashes
            step = np.flatnonzero(np.diff(np.concatenate([[False], known, [False]]).astype(np.int8)))
            for a, b in zip(step[::2].tolist(), step[1::2].tolist()):
                cuts = rows[(rows > a) & (rows < b)].tolist() if b - a >= self.shortest else []
                for i, j in zip([a, *cuts], [*cuts, b]) if b - a >= self.shortest else ():
                    if j - i >= self.shortest:
                        found, names = self.hits(number[i:j].tolist())
                        for x, y in found:
                            hit[i + x : i + y] = True
                        if names:
                            items.setdefault(int(np.searchsorted(rows, i, "right")) - 1, set()).update(names)
        out = []
        for row, (a, b) in enumerate(zip(rows[:-1].tolist(), rows[1:].tolist())):
            out.append((hit[a:b], stretches(hit[a:b], starts[a:b] - at[row], ends[a:b] - at[row]), items.get(row, set())))
        return out


def item_blocks(benchmark: DataFrame, limit: int = BLOCK_BYTES):
    """The items (item_id, text) in lists of about ``limit`` bytes of text."""
    items = benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // limit)
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k) if blocks > 1 else items
        yield blocks, [tuple(row) for row in part.collect()]


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): its number of words, how many lie in benchmark windows, and the items.

    ``hit`` holds a bit for each word, the first word in the highest bit of the first byte.
    """
    schema = "doc_id long, text string, n_words long, n_hit long, hit binary, items array<string>"
    empty = {"n_words": "0L", "n_hit": "0L", "hit": "cast(null as binary)", "items": "cast(array() as array<string>)"}
    state = docs.select(F.col("doc_id").cast("long"), "text", *(F.expr(x).alias(name) for name, x in empty.items()))
    for blocks, items in item_blocks(benchmark):

        def run(batches, items=items, only=blocks == 1):
            automaton = Automaton(items, window)
            for part in texts.slices(batches):
                n_words, n_hit, hits, names = [], [], [], []
                for (hit, _, found), old, known in zip(automaton.search(part["text"]), part["hit"], part["items"].to_pylist()):
                    if old.is_valid:
                        hit = hit | np.unpackbits(np.frombuffer(old.as_py(), np.uint8), count=len(hit)).astype(bool)
                    n_words.append(len(hit))
                    n_hit.append(int(hit.sum()))
                    hits.append(np.packbits(hit).tobytes())
                    names.append(sorted(found | set(known)))
                text = pa.nulls(len(part), pa.string()) if only else part["text"].cast(pa.string())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "text": text, "n_words": n_words, "n_hit": n_hit,
                    "hit": pa.array(hits, pa.binary()), "items": pa.array(names, pa.list_(pa.string())),
                })

        state = state.mapInArrow(run, schema)
        if blocks > 1:
            state = stored(state, "benchmark-hits")
    return state.drop("text")


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Counts of words and hit words, the number and a digest of the occurring items, and the verdict."""
    return find_benchmark(docs, benchmark, window).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, most: float = 0.5) -> DataFrame:
    """``docs`` with all columns, benchmark passages cut out of ``text``.

    A document with more than ``most`` of its words in such passages is left out.
    """
    blocks, items = next(iter(item_blocks(benchmark)))
    if blocks > 1:
        return _without_blocks(docs, benchmark, window, most)

    def run(batches):
        automaton = Automaton(items, window)
        for part in texts.slices(batches):
            i = part.schema.get_field_index("text")
            column, keep = part["text"], np.ones(len(part), bool)
            found = automaton.search(column)
            changed = {row for row, (hit, *_) in enumerate(found) if hit.any()}
            if changed:
                new = column.to_pylist()
                for row in changed:
                    hit, cuts, _ = found[row]
                    keep[row] = hit.mean() <= most
                    while cuts:  # what a cut brings together may match again
                        new[row] = cut_out(new[row], cuts)
                        ((_, cuts, _),) = automaton.search(pa.array([new[row]]))
                part = part.set_column(i, part.schema.field(i), pa.array(new, part.schema.field(i).type))
            yield part.filter(pa.array(keep))

    return docs.mapInArrow(run, docs.schema)


def _without_blocks(docs: DataFrame, benchmark: DataFrame, window: int, most: float) -> DataFrame:
    """The same for items in several blocks: all of them mark words of the unchanged text before anything is judged or cut."""
    marks = "marks" + "_" * max(map(len, docs.columns))  # no column of ``docs`` has this name
    clean = None
    while True:
        state = docs.withColumn(marks, F.lit(None).cast("binary"))
        for _, items in item_blocks(benchmark):

            def mark(batches, items=items):
                automaton = Automaton(items, window)
                for part in texts.slices(batches):
                    new = []
                    for (hit, *_), old in zip(automaton.search(part["text"]), part[marks].to_pylist()):
                        if old is not None:
                            hit = hit | np.unpackbits(np.frombuffer(old, np.uint8), count=len(hit)).astype(bool)
                        new.append(np.packbits(hit).tobytes() if hit.any() else None)
                    i = part.schema.get_field_index(marks)
                    yield part.set_column(i, part.schema.field(i), pa.array(new, part.schema.field(i).type))

            state = stored(state.mapInArrow(mark, state.schema), "benchmark-marks")

        def cut(batches, most=most):
            for part in texts.slices(batches):
                i = part.schema.get_field_index("text")
                new, keep = part["text"].to_pylist(), []
                _, rows, starts, ends, at = hashed_words(part["text"])
                for row, (a, b, old) in enumerate(zip(rows[:-1], rows[1:], part[marks].to_pylist())):
                    hit = np.unpackbits(np.frombuffer(old, np.uint8), count=b - a).astype(bool)
                    keep.append(bool(hit.mean() <= most))
                    new[row] = cut_out(new[row], stretches(hit, starts[a:b] - at[row], ends[a:b] - at[row]))
                part = part.set_column(i, part.schema.field(i), pa.array(new, part.schema.field(i).type))
                yield part.drop_columns([marks]).filter(pa.array(keep))

        unmarked = state.where(F.col(marks).isNull()).drop(marks)
        clean = clean.unionAll(unmarked) if clean else unmarked
        # What a cut brings together may match again; the share is that of the original text.
        docs, most = stored(state.where(F.col(marks).isNotNull()).mapInArrow(cut, docs.schema), "benchmark-cuts"), 1.0
        if docs.isEmpty():
            return clean
