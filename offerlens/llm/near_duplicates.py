"""Near-duplicate documents by a multi-index join of MinHash signatures.

A document is the set of its five-word shingles. Its signature holds ``HASHES``
minima of 16 bits each. Two documents with a similarity of 0.75 differ in a quarter
of these on average, and in ``MOST_ERRORS`` or more about once in 70,000 pairs.
The signature is split into ``CHUNKS`` chunks; if two signatures differ in
fewer than twice as many places as there are chunks, some chunk has one error at most.
So each chunk is indexed once without each of its values, and every pair
within the distance meets under some key.

Documents under a key are compared by signature, and the close ones are linked:
all of them in small groups, by a spanning tree in large ones. Every link is then
confirmed on the full shingle sets. Where a large group has more close pairs than its
tree, the components found so far are compared again in full, in blocks of
``BLOCK`` documents, and only links between different components come out.
Documents with equal sets are one node throughout.

Results for odd input: texts without words have no shingles and stand alone;
a text of fewer than five words is one shingle; repeated rows get the same result
each; a row without an id stands alone, with a null component, and is kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm import texts
from offerlens.llm.components import connected
from offerlens.session import stored

SHINGLE = 5
#: Percent of two documents' shingles that must be common.
SIMILARITY = 75
HASHES, CHUNKS = 64, 16
MOST_ERRORS = 2 * CHUNKS - 1
#: Bits of each minimum that travel with a key, a column for each.
BITS = ("bit0", "bit1", "bit2", "bit3")
KINDS = "".join(f", {x} long" for x in BITS)
#: Groups under a key of up to this size are compared pair by pair.
SMALL = 8
#: Documents in a block of a large group.
BLOCK = 2000

_chance = np.random.default_rng(11)
_FLIP = _chance.integers(0, 1 << 63, HASHES, dtype=np.uint64)
_TIMES = _chance.integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts as sorted hashes, and each row's range of them."""
    data, at = texts.laid_out(column)
    data = texts.LOWER[data]
    starts, ends, rows = texts.spans(data, at)
    words = texts.span_hashes(data, starts, ends)
    windows = texts.window_hashes(words, SHINGLE)
    found = []
    for a, b in zip(rows.tolist(), rows[1:].tolist()):
        found.append(texts.distinct(windows[a : b - SHINGLE + 1]) if b - a >= SHINGLE else texts.window_hashes(words[a:b], b - a)[: b > a])
    return np.concatenate(found) if found else windows[:0], np.append(0, np.cumsum([len(x) for x in found], dtype=np.int64))


def signatures(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): set size, a hash of the set, index keys, and the last bits of each minimum."""
    leave = [[x for x in range(4) if x != out] for out in range(4)]

    def run(batches):
        for part in texts.slices(batches):
            sets, at = shingle_sets(part["text"])
            full = np.flatnonzero(np.diff(at))
            least = np.zeros((len(part), HASHES), np.uint64)
            if len(full):
                for k in range(HASHES):
                    least[full, k] = np.minimum.reduceat((sets ^ _FLIP[k]) * _TIMES[k], at[full])
            least = texts.mixed(least) & np.uint64(0xFFFF)
            chunks = least.reshape(len(part), CHUNKS, 4)
            keys = np.zeros((len(part), CHUNKS, 4), np.uint64)
            for out, others in enumerate(leave):
                packed = chunks[:, :, others] << np.array([0, 16, 32], np.uint64)
                keys[:, :, out] = texts.mixed(packed.sum(2, dtype=np.uint64) * np.uint64(64) + np.arange(CHUNKS, dtype=np.uint64) * np.uint64(4) + np.uint64(out))
            place = np.uint64(1) << np.arange(HASHES, dtype=np.uint64)
            total = np.zeros((2, len(part)), np.uint64)
            if len(full):
                total[0, full] = np.add.reduceat(sets, at[full])
                total[1, full] = np.bitwise_xor.reduceat(texts.mixed(sets), at[full])
            long = lambda x: pa.array(np.ascontiguousarray(x).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(np.diff(at)), long(texts.mixed(total[0] + total[1] * _TIMES[0])),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, HASHES, dtype=np.int32)), long(keys.reshape(-1))),
                 *(long(((least >> np.uint64(k) & np.uint64(1)) * place).sum(1, dtype=np.uint64)) for k in range(len(BITS)))],
                ["doc_id", "n_shingles", "whole", "keys", *BITS],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, whole long, keys array<long>" + KINDS
    )


def _groups(batches, names: list[str]):
    """Rows sorted by key, as arrays that never split a key."""
    held = None
    for batch in batches:
        rows = [batch[name].to_numpy(zero_copy_only=False) for name in names]
        rows = rows if held is None else [np.append(a, b) for a, b in zip(held, rows)]
        cut = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
        if cut:
            yield [x[:cut] for x in rows]
        held = [x[cut:] for x in rows]
    if held is not None and len(held[0]):
        yield held


def _apart(rows: list[np.ndarray], i, j) -> np.ndarray:
    """In how many places the known bits of two signatures differ; ``HASHES`` if the sets' sizes differ too much."""
    n, differ = rows[2], 0
    for bits in rows[3 : 3 + len(BITS)]:
        differ = differ | (bits[i] ^ bits[j])
    apart = np.bitwise_count(differ.view(np.uint64))
    return np.where(100 * np.minimum(n[i], n[j]) >= SIMILARITY * np.maximum(n[i], n[j]), apart, HASHES)


def _tree(rows: list[np.ndarray], a: int, b: int) -> tuple[list[tuple[int, int]], bool]:
    """Shortest links that connect the close documents from a to b, and whether more of them are close."""
    left, parent, least = np.arange(a + 1, b), np.full(b - a - 1, a), np.full(b - a - 1, HASHES, np.int64)
    links, near, at = [], 0, a
    while len(left):
        apart = _apart(rows, at, left)
        near += int((apart <= MOST_ERRORS).sum())
        nearer = apart < least
        parent[nearer], least[nearer] = at, apart[nearer]
        k = int(np.argmin(least))
        at = int(left[k])
        if least[k] <= MOST_ERRORS:
            links.append((int(parent[k]), at))
        left, parent, least = (np.delete(x, k) for x in (left, parent, least))
    return links, near > len(links)


def candidates(nodes: DataFrame) -> DataFrame:
    """Links (a, b) to confirm, and without b the members of large groups that hold more close pairs."""
    columns = ["key", "doc", "n_shingles", *BITS]

    def run(batches):
        for rows in _groups(batches, columns):
            heads = np.flatnonzero(np.append(True, rows[0][1:] != rows[0][:-1]))
            sizes = np.diff(np.append(heads, len(rows[0])))
            a, b, crowd = [], [], []
            for size in range(2, SMALL + 1):
                i, j = np.triu_indices(size, 1)
                first = heads[sizes == size][:, None]
                i, j = (first + i).ravel(), (first + j).ravel()
                hit = _apart(rows, i, j) <= MOST_ERRORS
                a.append(i[hit])
                b.append(j[hit])
            for k in np.flatnonzero(sizes > SMALL).tolist():
                links, more = _tree(rows, int(heads[k]), int(heads[k] + sizes[k]))
                if links:
                    a.append(np.array([x for x, _ in links]))
                    b.append(np.array([x for _, x in links]))
                if more:
                    crowd.append(np.arange(heads[k], heads[k] + sizes[k]))
            a, b, crowd = (np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64) for x in (a, b, crowd))
            doc = rows[1]
            pairs = np.unique(np.stack([np.minimum(doc[a], doc[b]), np.maximum(doc[a], doc[b])], 1), axis=0)
            ends = np.append(pairs[:, 1], np.zeros(len(crowd), np.int64))
            missing = np.arange(len(ends)) >= len(pairs)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(pairs[:, 0], doc[crowd])), pa.array(ends, mask=missing)], ["a", "b"])

    keyed = nodes.select(F.explode("keys").alias("key"), *columns[1:])
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def links_within(sets: list[np.ndarray], named: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of similar sets that join the components ``named``, one for each two that meet."""
    sizes = np.array([len(x) for x in sets])
    shingle, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingle, kind="stable")
    ordered, owner = shingle[order], owner[order]
    names, counts = np.unique(named, return_counts=True)
    named, links = named.copy(), []
    for i in np.flatnonzero(named != names[np.argmax(counts)]).tolist():
        first, last = np.searchsorted(ordered, sets[i]), np.searchsorted(ordered, sets[i], "right")
        n = last - first
        holders = owner[np.repeat(first - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())]
        common = np.bincount(holders, minlength=len(sets))
        like = np.flatnonzero((100 * common >= SIMILARITY * (sizes + sizes[i] - common)) & (named != named[i]))
        for j in like.tolist():
            if named[j] != named[i]:
                links.append((i, j))
                named[named == named[j]] = named[i]
    return links


def across(crowd: DataFrame, close: DataFrame, named: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between different components among the members (doc) of large groups.

    Members that ``close`` links connect are compared in full, each block of them with each.
    """

    def run(batches):
        unit, rows = None, []

        def found():
            sets, at = shingle_sets(pa.array([x[2] for x in rows], pa.large_string()))
            links = links_within([sets[a:b] for a, b in zip(at, at[1:])], np.array([x[1] for x in rows])) if len(rows) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([rows[x[k]][0] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            for now, *row in zip(*(batch[x].to_pylist() for x in ("unit", "doc", "component", "text"))):
                if now != unit and rows:
                    yield found()
                    rows = []
                unit = now
                rows.append(row)
        if rows:
            yield found()

    groups = stored(connected(close), "close-groups").withColumnRenamed("component", "group")
    members = stored(crowd.distinct().join(groups, F.col("doc") == F.col("id")).select("doc", "group"), "crowd")
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block, other = F.pmod(F.xxhash64("doc"), F.col("blocks")), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (
        members.join(sizes, "group").join(named, F.col("doc") == F.col("id"), "left")
        .select("doc", "group", F.coalesce("component", "doc").alias("component"), block.alias("block"), other.alias("other"))
        .select("doc", "component", F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other")).alias("unit"))
    )
    texts_of = stored(docs.select(F.col("doc_id").cast("long").alias("doc"), "text").join(members, "doc", "left_semi").distinct(), "crowd-texts")
    return dealt.join(texts_of, "doc").repartition("unit").sortWithinPartitions("unit").mapInArrow(run, "a long, b long")


def confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def run(batches):
        for part in texts.slices(batches, "text_a"):
            (x, x_at), (y, y_at) = shingle_sets(part["text_a"]), shingle_sets(part["text_b"])
            keep = []
            for k in range(len(part)):
                p, q = x[x_at[k] : x_at[k + 1]], y[y_at[k] : y_at[k + 1]]
                both = np.sort(np.append(p, q))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(common > 0 and 100 * common >= SIMILARITY * (len(both) - common))
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = pairs.distinct()
    needed = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    held = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(needed, "doc_id", "left_semi").distinct(), "compared-texts")
    side = lambda x: held.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): set size, component, and whether it is the one to keep."""
    signed = stored(signatures(docs), "signatures")
    known = signed.where("doc_id is not null and n_shingles > 0")
    nodes = known.groupBy("whole").agg(
        F.min("doc_id").alias("doc"), *(F.any_value(x).alias(x) for x in ("n_shingles", "keys", *BITS))
    )
    found = stored(candidates(nodes), "candidate-links")
    links = stored(confirmed(found.where("b is not null").select("a", "b"), docs), "confirmed-links")
    named = stored(connected(links), "components")
    crowd = found.where("b is null").select(F.col("a").alias("doc"))
    if not crowd.isEmpty():
        more = stored(across(crowd, found.where("b is not null").select("a", "b"), named, docs), "links-across")
        if not more.isEmpty():
            named = stored(connected(links.union(more)), "components")
    first = nodes.select("whole", "doc").join(named, nodes["doc"] == named["id"], "left").select(
        F.col("whole"), F.coalesce("component", "doc").alias("component")
    )
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return (
        signed.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("whole")).alias("whole"))
        .join(first, "whole", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are the first of their component, with all their columns."""
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
