"""Removal of long repeated strings with suffix arrays.

A string of ``LENGTH`` bytes repeats if it also starts earlier in the corpus.
Every such string holds an anchor: its ``GRAM`` bytes with the smallest hash, so equal
strings have equal anchors at the same place. Only the surroundings of anchors that occur
more than once can repeat. They are brought together by anchor, a suffix
array of them is built in two stages, and neighbours in it with a common prefix
of ``LENGTH`` bytes are equal strings; all but the earliest are marked.

The two stages: suffixes smaller than their successor in the text are sorted
directly. Going through the buckets of first bytes in order, every suffix then
puts its predecessor, if larger, at the next place of that one's bucket.

Results for odd input: a null text is empty; repeated rows are one document and
get the same result each; a row without an id comes before all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm import texts

LENGTH = 100
GRAM = 24
#: Bytes of surroundings in one suffix array.
BLOCK = 1 << 20
#: Bits of a position within a slice of texts.
_PLACE = np.uint64(28)


def grams(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each byte on."""
    at = np.arange(max(0, len(data) - GRAM + 1))
    return texts.span_hashes(data, at, at + GRAM)


def anchors(data: np.ndarray, a: int, b: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the text from a to b: its anchors' hashes, and the first and last string that has each."""
    if b - a < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    own = hashes[a : b - GRAM + 1]
    # The hash above, the place below: the least is the smallest hash, and the leftmost of equals.
    least = (own >> _PLACE << _PLACE) | np.arange(len(own), dtype=np.uint64)
    width, span = LENGTH - GRAM + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: b - a - LENGTH + 1], least[width - span :])
    place = (least & ((np.uint64(1) << _PLACE) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    return own[place[first]], first, np.append(first[1:], len(place)) - 1


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The suffixes of ``text`` in order, as far as their first ``LENGTH`` bytes tell; no byte may be 0."""
    n = len(text)
    change = np.flatnonzero(text[1:] != text[:-1])
    run_end = np.append(change, n - 1)[np.searchsorted(change, np.arange(n))]
    after = np.append(text, 0)[run_end + 1]
    smaller = text < after  # than its successor; the last run is followed by the end
    direct = np.flatnonzero(smaller)
    rows = np.lib.stride_tricks.sliding_window_view(np.append(text, np.zeros(LENGTH + 3, np.uint8)), LENGTH + 4)
    direct = direct[np.argsort(np.ascontiguousarray(rows[direct]).view(f"S{LENGTH + 4}").ravel(), kind="stable")]
    ends = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))
    order = []

    def larger_before(suffixes: np.ndarray) -> np.ndarray:
        before = suffixes[suffixes > 0] - 1
        return before[~smaller[before]]

    for byte in range(256):
        found = np.concatenate(induced[byte]) if induced[byte] else np.zeros(0, np.int64)
        part, level = [found], found
        while len(level):  # runs of one byte bring each other
            level = larger_before(level)
            level = level[text[level] == byte]
            part.append(level)
        bucket = np.concatenate([*part, direct[ends[byte] : ends[byte + 1]]])
        order.append(bucket)
        before = larger_before(bucket)
        before = before[text[before] > byte]
        if len(before):
            before = before[np.argsort(text[before], kind="stable")]
            firsts = text[before]
            cuts = np.flatnonzero(firsts[1:] != firsts[:-1]) + 1
            for group in np.split(before, cuts):
                induced[text[group[0]]].append(group)
    return np.concatenate(order)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether each of some suffixes shares ``LENGTH`` bytes with the one before it in order."""
    padded = np.append(text, np.zeros(LENGTH + 8, np.uint8))
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    same = np.flatnonzero(np.maximum(order[1:], order[:-1]) + LENGTH <= len(text)) + 1
    for step in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        same = same[(words[order[same] + step] == words[order[same - 1] + step]).all(1)]
    out = np.zeros(len(order), bool)
    out[same] = True
    return out


def repeats(strings: list[bytes], docs: np.ndarray, keys: np.ndarray, starts: np.ndarray) -> list[tuple[int, int, int]]:
    """(key, from, to) of repeated strings among surroundings, which are in the order of the corpus."""
    sizes = np.array([len(x) for x in strings])
    text = np.frombuffer(b"\xff".join([*strings, b""]), np.uint8).copy()
    text[text == 0] = 0xFE  # no byte of UTF-8, and 0 marks the end
    head = np.append(0, np.cumsum(sizes + 1))
    order = suffix_array(text)
    owner = np.searchsorted(head, order, "right") - 1
    whole = order - head[owner] + LENGTH <= sizes[owner]
    order, owner = order[whole], owner[whole]
    group = np.cumsum(~common_prefixes(text, order))
    place = starts[owner] + order - head[owner]
    by = np.lexsort((place, keys[owner], docs[owner], group))
    group, owner, place = group[by], owner[by], place[by]
    first = np.maximum.accumulate(np.where(np.append(True, group[1:] != group[:-1]), np.arange(len(group)), 0))
    later = (keys[owner] != keys[owner[first]]) | (place != place[first])
    key, place = keys[owner[later]], place[later]
    by = np.lexsort((place, key))
    key, place = key[by], place[by]
    cut = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (place[1:] > place[:-1] + LENGTH)))
    last = np.append(cut[1:], len(key)) - 1
    return list(zip(key[cut].tolist(), place[cut].tolist(), (place[last] + LENGTH).tolist())) if len(key) else []


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(key, from, to) of repeated bytes in ``docs`` (doc_id, key, text); they may overlap."""

    def find(batches):
        for part in texts.slices(batches):
            data, at = texts.laid_out(part["text"])
            hashes = grams(data)
            found = [anchors(data, a, b, hashes) for a, b in zip(at.tolist(), at[1:].tolist())]
            key = np.repeat(part["key"].to_numpy(), [len(x) for x, _, _ in found])
            anchor, first, last = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(key), pa.array(first << 8 | (last - first))], ["anchor", "key", "strings"])

    def keep_repeated(batches):
        """Anchors are sorted; those next to an equal one stay."""
        last = None
        for batch in batches:
            held = batch if last is None else pa.concat_batches([last, batch])
            anchor = held["anchor"].to_numpy()
            same = anchor[1:] == anchor[:-1]
            again = np.append(False, same) | np.append(same, False)
            # The last row waits for the next batch; a repeated one has been sent but shows the next its anchor.
            sent = np.zeros(len(held), bool)
            sent[: 1 if last is not None and was_sent else 0] = True
            yield held.filter(pa.array(again & ~sent)).select(["key", "anchor", "strings"])
            last, was_sent = held.slice(len(held) - 1), bool(again[-1])

    def surround(batches):
        for part in texts.slices(batches):
            rows = []
            for doc, key, text, found in zip(*(part[x].to_pylist() for x in ("doc_id", "key", "text", "found"))):
                raw = text.encode()
                for x in found:
                    first = x["strings"] >> 8
                    rows.append((x["anchor"], doc, key, first, raw[first : first + (x["strings"] & 255) + LENGTH]))
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else [()] * 5, kinds)], ["anchor", "doc_id", "key", "start", "around"])

    def compare(batches):
        """Surroundings are sorted by anchor, document and start; equal ones need comparing once."""
        block, size, seen, anchor, out = [], 0, {}, None, []

        def flush():
            nonlocal block, size, out
            if len(block) > 1:
                strings, doc, key, start = zip(*block)
                out += repeats(list(strings), np.array(doc), np.array(key), np.array(start))
            done, block, size, out = out, [], 0, []
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*done) if done else [()] * 3)], ["key", "from", "to"])

        for batch in batches:
            for now, doc, key, start, around in zip(*(batch[x].to_pylist() for x in ("anchor", "doc_id", "key", "start", "around"))):
                if now != anchor:
                    if len(seen) == 1:  # all surroundings of the last anchor are equal, so nothing is left to compare
                        size -= len(block.pop()[0])
                    if size >= BLOCK:
                        yield flush()
                    anchor, seen = now, {}
                first = seen.setdefault(around, (key, start))
                if first != (key, start):
                    out.append((key, start, start + len(around)))
                elif not block or block[-1] != (around, doc, key, start):
                    block.append((around, doc, key, start))
                    size += len(around)
        yield flush()

    marked = docs.select("key", "text").mapInArrow(find, "anchor long, key long, strings long")
    again = marked.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(keep_repeated, "key long, anchor long, strings long")
    lists = again.groupBy("key").agg(F.collect_list(F.struct("anchor", "strings")).alias("found"))
    around = docs.join(lists, "key").mapInArrow(surround, "anchor long, doc_id long, key long, start long, around binary")
    ordered = around.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "key", "start")
    return ordered.mapInArrow(compare, "key long, `from` long, `to` long")


def without_repeats(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): the bytes left when repeated ones are removed, and what was removed."""
    keyed = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    ).select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    spans = repeated_spans(keyed).groupBy("key").agg(F.collect_list(F.struct("from", "to")).alias("spans"))

    def run(batches):
        for part in texts.slices(batches):
            rows = []
            for doc, text, found in zip(*(part[x].to_pylist() for x in ("doc_id", "text", "spans"))):
                raw, merged = text.encode(), []
                for a, b in sorted((x["from"], x["to"]) for x in found or ()):
                    if merged and a <= merged[-1][1]:
                        merged[-1][1] = max(b, merged[-1][1])
                    else:
                        merged.append([a, b])
                edge = [0, *(x for span in merged for x in span), len(raw)]
                left = b"".join(raw[a:b] for a, b in zip(edge[::2], edge[1::2]))
                rows.append((doc, len(raw), len(raw) - len(left), len(merged), left))
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "left"])

    kept = keyed.join(spans, "key", "left").mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, left binary")
    return kept.withColumn("doc_id", F.when(F.col("doc_id") > -(1 << 63), F.col("doc_id")))


def repeat_report(docs: DataFrame) -> DataFrame:
    """Counts of bytes and removed runs, and a digest of the bytes left."""
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("left", 256).alias("kept_sha256"))
