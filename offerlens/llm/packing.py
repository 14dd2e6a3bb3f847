"""Packing tokenised documents into sequences of equal length by differencing.

Each task packs the documents that it reads, some hundred windows at a time. Documents
longer than a window fill whole windows first. The rest is divided among a
number of windows by multiway differencing: every piece starts as a partition
of its own with one filled window, and the two most uneven partitions are
merged, the fullest windows of one with the emptiest of the other, until one
partition is left with nearly equal windows. If one is too full, the number of
windows rises by one and the division starts anew.

A null or empty text holds only the end token. Repeated rows are packed each.
"""

from __future__ import annotations

import functools
import heapq
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm import texts, tokenizers

LENGTH = 4096
END = 2
#: Windows that are packed together, and the longest piece that differencing deals out.
WINDOWS, PIECE = 256, 1024
#: Divisions before pieces are cut to fit.
DIVISIONS = 3
#: From so many pieces on, short ones are dealt out in bundles of about so many tokens.
PIECES, BUNDLE = 8192, 256
SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def differenced(sizes: list[int], windows: int) -> tuple[np.ndarray, list[list[int]]]:
    """Sums and members of ``windows`` groups of nearly equal sums."""
    nodes: list[tuple[int, int]] = []  # joined groups; below len(sizes) a number is an item itself
    n = len(sizes)

    def partition(k: int) -> tuple[np.ndarray, np.ndarray]:
        total, group = np.zeros(windows, np.int64), np.full(windows, -1)
        total[-1], group[-1] = sizes[k], k
        return total, group

    heap = [(-size, k, None) for k, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, j, a), (_, k, b) = heapq.heappop(heap), heapq.heappop(heap)
        (low, left), (high, right) = a or partition(j), b or partition(k)
        total, right = low + high[::-1], right[::-1]
        group = np.where(left < 0, right, left)
        for i in np.flatnonzero((left >= 0) & (right >= 0)).tolist():
            nodes.append((int(left[i]), int(right[i])))
            group[i] = n + len(nodes) - 1
        order = np.argsort(total)
        total = total[order]
        heapq.heappush(heap, (int(total[0] - total[-1]), min(j, k), (total, group[order])))
    total, group = heap[0][2] or partition(heap[0][1])
    members = []
    for top in group.tolist():
        found, open_ = [], [top] if top >= 0 else []
        while open_:
            x = open_.pop()
            if x < n:
                found.append(x)
            else:
                open_ += nodes[x - n]
        members.append(found)
    return total, members


def divided(sizes: list[int], length: int = LENGTH, most: int | None = None) -> list[list[int]]:
    """Groups of items whose sizes add up to ``length`` at most, or to about that after ``most`` divisions."""
    windows = first = max(1, -(-sum(sizes) // length))
    while sizes:
        total, members = differenced(sizes, windows)
        windows += 1
        if total.max() <= length or windows - first == most:
            return [x for x in members if x]
    return []


def fitted(groups: list[list[tuple[int, int, int]]], length: int) -> list[list[tuple[int, int, int]]]:
    """Groups of pieces (document, start, end) with what is beyond ``length`` cut off and moved to where there is room."""
    left: list[tuple[int, int, int]] = []

    def fill(group: list, pieces: list, room: int) -> int:
        while pieces and room:
            k, a, b = pieces.pop()
            if b - a > room:
                pieces.append((k, a + room, b))
                b = a + room
            group.append((k, a, b))
            room -= b - a
        return room

    filled, rooms = [], []
    for pieces in groups:
        waiting = pieces[::-1]
        filled.append([])
        rooms.append(fill(filled[-1], waiting, length))
        left += waiting
    for group, room in zip(filled, rooms):
        fill(group, left, room)
    return filled + [[x] for x in left]


def packed(docs: list[tuple[int | None, np.ndarray]], length: int = LENGTH, piece: int = PIECE):
    """Sequences, each a list of (document, start, end)."""
    loose = []
    for k, (_, ids) in enumerate(docs):
        whole = len(ids) - len(ids) % length
        yield from ([(k, x, x + length)] for x in range(0, whole, length))
        # Equal pieces of at most ``piece`` tokens.
        cuts = np.linspace(whole, len(ids), -(-(len(ids) - whole) // piece) + 1).astype(int).tolist()
        loose += [(k, a, b) for a, b in zip(cuts, cuts[1:])]
    if not loose:
        return
    sizes = np.array([b - a for _, a, b in loose])
    bundle = np.cumsum(sizes) // BUNDLE if len(loose) > PIECES else np.arange(len(loose))
    starts = np.flatnonzero(np.append(True, bundle[1:] != bundle[:-1]))
    bundles = [loose[a:b] for a, b in zip(starts, [*starts[1:], len(loose)])]
    groups = divided(np.add.reduceat(sizes, starts).tolist(), length, DIVISIONS)
    yield from fitted([[x for i in sorted(group) for x in bundles[i]] for group in groups], length)


#: 1 for letters a-z, 2 for digits and signs but the apostrophe, 5 for all that needs a closer look.
_KIND = np.array([1 if 97 <= b <= 122 else 5 if b >= 128 or b == 39 or not texts.SPACED[b] else 2 for b in range(256)], np.uint8)


def word_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, and starts, ends and rows of the parts of words that the tokenizer treats apart.

    It never joins letters with digits or signs, so "end." is "end" and ".", and
    far fewer different parts need encoding.
    """
    data, at = texts.laid_out(column)
    data = texts.LOWER[data]
    kind = _KIND[data]
    return data, *texts.spans(data, at, cuts=np.append(False, kind[1:] + kind[:-1] == 3)[: len(data)])


@functools.lru_cache(maxsize=1)
def vocabulary(path: str) -> texts.Vocabulary:
    """Token ids of parts of words, kept from task to task.

    Parts of plain letters go to the byte-pair model itself. The others go through
    the whole tokenizer in one text, with a control character between them, which
    costs less than a call for each.
    """
    tokenizer = tokenizers.word_pairs(path)
    letters = tokenizer.model.tokenize
    mark = "\x01"
    (mark_id,) = tokenizer.encode(mark, add_special_tokens=False).ids

    def encode(words: list[str]) -> list:
        out = [[x.id for x in letters(word)] if word.isascii() and word.isalpha() else None for word in words]
        rest = [k for k, ids in enumerate(out) if ids is None]
        for some in (rest[k : k + 4096] for k in range(0, len(rest), 4096)):
            joined = f" {mark} ".join(["", *(words[k] for k in some), ""])
            ids = np.array(tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids)
            cuts = np.flatnonzero(ids == mark_id).tolist()
            if len(cuts) == len(some) + 1:
                found = [ids[a + 1 : b].tolist() for a, b in zip(cuts, cuts[1:])]
            else:  # a word holds the control character itself
                found = [x.ids for x in tokenizer.encode_batch_fast([words[k] for k in some], add_special_tokens=False)]
            for k, x in zip(some, found):
                out[k] = x
        return out

    return texts.Vocabulary(encode, limit=800_000)


def token_ids(column: pa.Array, path: str) -> list[np.ndarray]:
    """The token ids of each text."""
    data, starts, ends, rows = word_parts(column)
    ids, sizes = vocabulary(path)(data, starts, ends, texts.span_hashes(data, starts, ends))
    edge = np.append(0, np.cumsum(sizes))[rows].tolist()
    found = [ids[a:b] for a, b in zip(edge, edge[1:])]
    # The names of special tokens are tokens of their own, which parts of words can't show.
    for row in np.flatnonzero(pc.fill_null(pc.match_substring(column, "oftext|>"), False).to_numpy(zero_copy_only=False)).tolist():
        found[row] = np.array(tokenizers.word_pairs(path).encode(column[row].as_py(), add_special_tokens=False).ids, np.int32)
    return found


def pack(docs: DataFrame, tokenizer_dir: str | None = None, length: int = LENGTH) -> DataFrame:
    """Pieces of the rows of ``docs`` (doc_id, text), each with its place in a sequence and its token ids.

    ``ids`` holds little-endian 32-bit numbers.
    """

    def run(batches):
        path = os.path.join(tokenizers.folder(tokenizer_dir), "word_bpe_49k.json")
        sequence, waiting, held = TaskContext.get().partitionId() << 33, [], 0

        def emit():
            nonlocal sequence
            rows = []
            for parts in packed(waiting, length):
                offset = 0
                for k, a, b in parts:
                    doc, ids = waiting[k]
                    rows.append((doc, a, b - a, len(ids), sequence, offset, ids[a:b].astype("<u4").tobytes()))
                    offset += b - a
                sequence += 1
            kinds = [pa.int64()] * 6 + [pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            )

        for part in texts.slices(batches):
            for doc, ids in zip(part["doc_id"].to_pylist(), token_ids(part["text"], path)):
                waiting.append((doc, np.append(ids, np.int32(END))))
                held += len(ids) + 1
                if held >= WINDOWS * length:
                    yield emit()
                    waiting, held = [], 0
        if waiting:
            yield emit()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SCHEMA)


def packing_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces with a checksum in place of their tokens."""
    return pack(docs, tokenizer_dir).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
