"""Text columns as numpy arrays: words, lines and windows of many rows at once.

Operators that read whole texts get them in Arrow batches. The functions here
lay a slice of rows end to end as UTF-8 bytes and find words, their hashes and
repeated windows with array operations, so no step runs once per word in Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WINDOW = np.uint64(0xD1342543DE82EF95)
_powers: dict[str, np.ndarray] = {}


def byte_table(inside: Callable[[int], bool]) -> np.ndarray:
    """For each byte value, whether it belongs to a word."""
    return np.array([inside(b) for b in range(256)])


#: Words end at white space only.
SPACED = byte_table(lambda b: b != 0x20 and not 9 <= b <= 13)
#: Lines end at a line feed.
LINES = byte_table(lambda b: b != 10)
#: A-Z to a-z, every other byte as it is.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows in slices of about ``limit`` bytes of text; a longer text gets a slice of its own."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(batch):
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + limit, "right")))
            yield batch.slice(start, end - start)
            start = end


def laid_out(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end as bytes, and where each row starts (and the last ends); null is empty."""
    a = pc.fill_null(column, "").cast(pa.large_string())
    at = np.frombuffer(a.buffers()[1], np.int64, len(a) + 1, a.offset * 8)
    data = np.frombuffer(a.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
    return data, at - at[0]


def spans(
    data: np.ndarray, at: np.ndarray, table: np.ndarray = SPACED, cuts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of bytes that ``table`` marks: starts, ends, and each row's range of them.

    Runs never cross rows: row ``i`` owns runs ``rows[i]`` to ``rows[i + 1]``.
    ``cuts`` marks bytes that begin a new run even inside one.
    """
    inside = table[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edge = at[(at > 0) & (at < len(data))]
    if cuts is not None:
        edge = np.append(edge, np.flatnonzero(cuts))
    first[edge] = inside[edge]
    last[edge - 1] = inside[edge - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, at)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(of: str, n: int) -> np.ndarray:
    if len(_powers.get(of, ())) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), _FACTOR if of == "up" else _INVERSE)
        steps[0] = 1
        _powers[of] = np.cumprod(steps)
    return _powers[of][:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, from one running sum over all bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power("up", len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power("down", len(data) + 1)[starts])


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive words, row ends not regarded (see ``window_starts``)."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    h = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        h = h * _WINDOW + words[k : len(words) - n + 1 + k]
    return mixed(h)


def row_of(rows: np.ndarray) -> np.ndarray:
    """The row that each word belongs to."""
    return np.repeat(np.arange(len(rows) - 1), np.diff(rows))


def window_starts(rows: np.ndarray, n: int) -> np.ndarray:
    """Whether the ``n`` words from each word on lie in one row; one entry for each window hash."""
    owner = row_of(rows)
    return owner[: max(0, len(owner) - n + 1)] == owner[n - 1 :]


def distinct(keys: np.ndarray) -> np.ndarray:
    """The different keys in order."""
    ordered = np.sort(keys)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])[: len(keys)]]


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return np.zeros(len(keys), bool)
    again = again[np.append(True, again[1:] != again[:-1])]
    return again[np.minimum(np.searchsorted(again, keys), len(again) - 1)] == keys


def row_sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of ``values`` from ``at[i]`` to ``at[i + 1]``, empty ranges included."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64 if values.dtype.kind in "bui" else np.float64))[at])


def characters(data: np.ndarray) -> np.ndarray:
    """Which bytes begin a code point."""
    return (data & 0xC0) != 0x80


class Vocabulary:
    """Token ids of words, each distinct word encoded once and then looked up.

    ``encode`` takes a list of words and returns a list of id sequences. The
    table starts anew beyond ``limit`` words, so memory stays bounded.
    """

    def __init__(self, encode: Callable[[list[str]], list], limit: int = 300_000):
        self.encode, self.limit = encode, limit
        self.clear()

    def clear(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, np.int32)
        self.start, self.size = np.zeros(1 << 12, np.int64), np.zeros(1 << 12, np.int64)
        self.used = 0

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the words in order, and the number of tokens of each word."""
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        if len(self.known) > self.limit:
            self.clear()
        order = np.argsort(hashes)
        ordered = hashes[order]
        head = np.append(True, ordered[1:] != ordered[:-1])
        first = order[head]
        row = np.fromiter(map(self.known.get, ordered[head].tolist(), iter(lambda: -1, None)), np.int64, len(first))
        new = np.flatnonzero(row < 0)
        if len(new):
            raw = data.tobytes()
            row[new] = self._add([raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())], hashes[first[new]])
        of = np.empty(len(hashes), np.int64)
        of[order] = row[np.cumsum(head) - 1]
        size = self.size[of]
        total = int(size.sum())
        shift = np.repeat(self.start[of] - np.append(0, np.cumsum(size)[:-1]), size)
        return self.ids[shift + np.arange(total)], size

    def _add(self, words: list[str], hashes: np.ndarray) -> np.ndarray:
        found = self.encode(words)
        n, size = len(self.known), np.fromiter(map(len, found), np.int64, len(found))
        flat = np.concatenate([np.asarray(x, np.int32) for x in found]) if len(found) < 64 else np.fromiter((i for x in found for i in x), np.int32, int(size.sum()))
        while self.used + len(flat) > len(self.ids):
            self.ids = np.append(self.ids, np.zeros_like(self.ids))
        while n + len(words) > len(self.start):
            self.start, self.size = (np.append(x, np.zeros_like(x)) for x in (self.start, self.size))
        self.ids[self.used : self.used + len(flat)] = flat
        self.size[n : n + len(words)] = size
        self.start[n : n + len(words)] = self.used + np.append(0, np.cumsum(size)[:-1])
        self.used += len(flat)
        rows = np.arange(n, n + len(words))
        self.known.update(zip(hashes.tolist(), rows.tolist()))
        return rows


def map_texts(docs: DataFrame, work: Callable, schema: str, columns: list[str], column: str = "text") -> DataFrame:
    """Apply ``work`` (a slice of rows to a record batch) to all rows where they lie, without a shuffle."""

    def run(batches):
        for part in slices(batches, column):
            yield work(part)

    return docs.select(*columns).mapInArrow(run, schema)
