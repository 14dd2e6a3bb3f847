"""Scores of documents under a masked language model: how well each word fits its neighbours.

A small network sees the ``REACH`` words before and after a position, but not the
word itself, and predicts that word. A document's score is the sum of the
log-probabilities of all its words, each given both sides.

The network's vocabulary holds the most frequent words of the whole corpus and grows with the
cube root of its length; rarer words share buckets. A rare word's probability is that of its
bucket times the word's share of the bucket, from the counts of all words of the corpus.
All words of all documents are training targets: each task trains the network on its own
rows, in ``ROUNDS`` rounds over different positions, and the results of each round are averaged.

A null or empty text has no words and a score of 0. Repeated rows each get a score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm import texts
from offerlens.session import stored

#: The number 0 stands for what lies beyond a text; these many numbers after it are buckets of rare words.
RARE = 64
#: The most frequent words have numbers of their own: ``GROWTH`` times the cube root of the number of words in the
#: corpus, within these bounds. The upper one keeps numbers at 16 bits and the network at 32 MB.
GROWTH, LEAST, MOST = 4, 959, (1 << 16) - 1 - RARE
REACH, WIDTH = 2, 24
ROUNDS, BATCH, RATE = 2, 2048, 3.0
#: Values of the network that are averaged together.
PIECE = 1 << 14
#: Words counted in a task before the counts are passed on.
HELD = 1 << 21
#: Words whose counts every task holds; those of rarer words are joined.
COUNTED = 1 << 20
#: Added to the count of each word, and the count of all words that the corpus lacks.
UNSEEN = 0.5


def shapes(side: int) -> dict[str, tuple[int, ...]]:
    """The network's parts. Its output is a choice of one of ``side`` groups and then of one of as many words within it."""
    return {
        "seen": (2 * REACH, side * side, WIDTH), "shift": (WIDTH,), "group": (WIDTH, side), "group_shift": (side,),
        "word": (side, WIDTH, side), "word_shift": (side, side),
    }


def hashed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, at = texts.laid_out(column)
    data = texts.LOWER[data]
    starts, ends, rows = texts.spans(data, at)
    return texts.span_hashes(data, starts, ends), rows


def word_counts(docs: DataFrame) -> DataFrame:
    """The hash of each word of the corpus and how often it occurs."""

    def run(batches):
        held, size = [], 0

        def emit():
            words = np.sort(np.concatenate(held))
            heads = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
            return pa.RecordBatch.from_arrays([pa.array(words[heads].view(np.int64)), pa.array(np.diff(np.append(heads, len(words))))], ["word", "n"])

        for part in texts.slices(batches):
            held.append(hashed(part["text"])[0])
            size += len(held[-1])
            if size >= HELD:
                yield emit()
                held, size = [], 0
        if size:
            yield emit()

    return stored(docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def bucket_shares(counts: DataFrame, top: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Words in order with the logarithms of their counts, those of each bucket's total, and the least count among the words.

    ``top`` are the words that are in no bucket.
    """
    sizes = counts.groupBy(F.shiftrightunsigned("word", 58).alias("bucket"), F.length(F.bin("n")).alias("bits")).agg(
        F.sum("n").alias("n"), F.count("*").alias("words")
    ).collect()
    bucket = (top["word"].to_numpy().view(np.uint64) >> np.uint64(58)).astype(np.int64)
    total = -np.bincount(bucket, top["n"].to_numpy() + UNSEEN, RARE) + UNSEEN
    for x in sizes:
        total[x["bucket"]] += x["n"] + UNSEEN * x["words"]
    bits = max((x["bits"] for x in sizes), default=1)
    while bits > 1 and sum(x["words"] for x in sizes if x["bits"] >= bits - 1) <= COUNTED:
        bits -= 1
    held = counts.where(F.col("n") >= 1 << bits - 1).toArrow()
    words = held["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    return words[order], np.log(held["n"].to_numpy()[order] + UNSEEN).astype(np.float32), np.log(total), 1 << bits - 1


def numbered(column: pa.Array, words: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's number, the numbers around it, and each row's range of words. ``words`` are in order."""
    hashes, rows = hashed(column)
    return *placed(hashes, rows, words, numbers), rows


def placed(hashes: np.ndarray, rows: np.ndarray, words: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of hashed words, and the numbers around them."""
    ids = 1 + (hashes >> np.uint64(58)).astype(np.int64)
    if len(words):
        near = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
        ids = np.where(words[near] == hashes, numbers[near], ids)
    # Texts lie apart by gaps of zeros, so that no word sees another text.
    place = np.arange(len(ids)) + REACH * (texts.row_of(rows) + 1)
    wide = np.zeros(len(ids) + REACH * (len(rows) + 1), np.int64)
    wide[place] = ids
    return ids, np.stack([wide[place + k] for k in range(-REACH, REACH + 1) if k])


def hidden(net: dict[str, np.ndarray], around: np.ndarray) -> np.ndarray:
    total = net["seen"][0].take(around[0], 0) + net["shift"]
    for k in range(1, 2 * REACH):
        total += net["seen"][k].take(around[k], 0)
    return np.tanh(total)


def _softmax(z: np.ndarray) -> np.ndarray:
    z -= z.max(1, keepdims=True)
    np.exp(z, out=z)
    z /= z.sum(1, keepdims=True)
    return z


def log_chances(net: dict[str, np.ndarray], ids: np.ndarray, around: np.ndarray) -> np.ndarray:
    """The log-probability of each word given the words around it."""
    out, side = np.zeros(len(ids)), len(net["group_shift"])
    order = np.argsort((ids // side).astype(np.uint16), kind="stable")
    for part in (order[k : k + 4 * BATCH] for k in range(0, len(order), 4 * BATCH)):
        h, group, word = hidden(net, around[:, part]), ids[part] // side, ids[part] % side
        chance = _softmax(h @ net["group"] + net["group_shift"])[np.arange(len(part)), group]
        edges = np.searchsorted(group, np.arange(side + 1))
        for g in range(group[0], group[-1] + 1):
            a, b = edges[g], edges[g + 1]
            if b > a:
                chance[a:b] *= _softmax(h[a:b] @ net["word"][g] + net["word_shift"][g])[np.arange(b - a), word[a:b]]
        out[part] = np.log(np.maximum(chance, 1e-30))
    return out


def learn(net: dict[str, np.ndarray], ids: np.ndarray, around: np.ndarray, rate: float) -> None:
    """One step of gradient descent on a batch, in place."""
    n, side, h = len(ids), len(net["group_shift"]), hidden(net, around)
    group, word = ids // side, ids % side
    error = _softmax(h @ net["group"] + net["group_shift"])
    error[np.arange(n), group] -= 1
    back = error @ net["group"].T
    net["group"] -= rate * h.T @ error / n
    net["group_shift"] -= rate * error.mean(0)
    # In the order of their groups, the words of each lie together.
    order = np.argsort(group.astype(np.uint16), kind="stable")
    edges = np.searchsorted(group[order], np.arange(side + 1)).tolist()
    h_by, word, more = h.take(order, 0), word[order], np.empty_like(back)
    for g, (a, b) in enumerate(zip(edges, edges[1:])):
        if a < b:
            near, weights = h_by[a:b], net["word"][g]
            error = _softmax(near @ weights + net["word_shift"][g])
            error[np.arange(b - a), word[a:b]] -= 1
            np.matmul(error, weights.T, out=more[a:b])
            error *= np.float32(rate / n)
            weights -= near.T @ error
            net["word_shift"][g] -= error.sum(0)
    back[order] += more
    back *= 1 - h * h
    net["shift"] -= rate * back.mean(0)
    back *= np.float32(rate / np.sqrt(n))
    for k in range(2 * REACH):
        # Words that occur several times in the batch add up first.
        seen = around[k].astype(np.uint16)
        order = np.argsort(seen, kind="stable")
        seen = seen[order]
        heads = np.flatnonzero(np.append(True, seen[1:] != seen[:-1]))
        net["seen"][k][seen[heads]] -= np.add.reduceat(back.take(order, 0), heads)


def shaped(values: np.ndarray, side: int) -> dict[str, np.ndarray]:
    sizes = shapes(side)
    cuts = np.cumsum([int(np.prod(x)) for x in sizes.values()])[:-1]
    return {name: x.reshape(shape).copy() for (name, shape), x in zip(sizes.items(), np.split(values, cuts))}


def train(docs: DataFrame, words: np.ndarray, numbers: np.ndarray, side: int) -> np.ndarray:
    """The network's values after one pass over all words, a part of them in each round."""
    chance = np.random.default_rng(5)
    values = np.concatenate([chance.normal(0, 0.1, int(np.prod(x))) if len(x) > 1 else np.zeros(x) for x in shapes(side).values()]).astype(np.float32)
    schema, names = "piece int, weight double, sums binary", ["piece", "weight", "sums"]

    def rows(found):
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*found), (pa.int32(), pa.float64(), pa.binary()))], names)

    def summed(batches):
        total = {}
        for batch in batches:
            for piece, w, x in zip(*(batch[name].to_pylist() for name in names)):
                weight, sums = total.get(piece, (0.0, 0))
                total[piece] = weight + w, sums + np.frombuffer(x, np.float32)
        if total:
            yield rows([(piece, weight, sums.tobytes()) for piece, (weight, sums) in total.items()])

    for turn in range(ROUNDS):

        def run(batches, values=values, turn=turn):
            net, n = shaped(values, side), 0
            for part in texts.slices(batches):
                ids, around, _ = numbered(part["text"], words, numbers)
                some = np.random.default_rng(len(ids)).permutation(np.arange(turn, len(ids), ROUNDS))
                for k in range(0, len(some), BATCH):
                    learn(net, ids[some[k : k + BATCH]], around[:, some[k : k + BATCH]], RATE / (1 + turn))
                n += len(ids)
            if n:
                found = np.concatenate([net[name].ravel() for name in shapes(side)]).astype(np.float32) * np.float32(n)
                yield rows([(k // PIECE, float(n), found[k : k + PIECE].tobytes()) for k in range(0, len(found), PIECE)])

        # Each piece is summed by itself, so that the driver gets the network once, however many tasks there are.
        parts = stored(docs.select("text").mapInArrow(run, schema), "trained-parts")
        found = sorted(parts.repartition("piece").mapInArrow(summed, schema).collect())
        if found:
            values = np.concatenate([np.frombuffer(x["sums"], np.float32) / np.float32(x["weight"]) for x in found])
    return values


def pseudo_likelihood(docs: DataFrame, corpus: DataFrame | None = None) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): words, summed and mean log-probability.

    The network learns from ``corpus`` (text), or else from ``docs`` themselves.
    """
    corpus = docs if corpus is None else corpus
    counts = word_counts(corpus)
    size = min(max(int(GROWTH * (counts.agg(F.sum("n")).first()[0] or 0) ** (1 / 3)), LEAST), MOST)
    top = counts.orderBy(F.desc("n"), "word").limit(size).toArrow()
    side = int(np.ceil((1 + RARE + size) ** 0.5))
    words = top["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    words, numbers = words[order], order + 1 + RARE
    held, shares, totals, least = bucket_shares(counts, top)
    values = train(corpus, words, numbers, side)

    def run(batches):
        net = shaped(values, side)
        for part in texts.slices(batches):
            hashes, rows = hashed(part["text"])
            ids, around = placed(hashes, rows, words, numbers)
            chances = log_chances(net, ids, around)
            rare = np.flatnonzero(ids <= RARE)
            chances[rare] -= totals[ids[rare] - 1]
            if len(held):
                near = np.minimum(np.searchsorted(held, hashes[rare]), len(held) - 1)
                there = held[near] == hashes[rare]
                chances[rare[there]] += shares[near[there]]
                rare = rare[~there]
            others = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, rows), pa.int32()), pa.array(hashes[rare].view(np.int64)))
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "n_words": np.diff(rows), "log_probability": texts.row_sums(chances, rows), "others": others})

    scores = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_words long, log_probability double, others array<long>"
    )
    if least > 1:
        scores = stored(scores.withColumn("row", F.monotonically_increasing_id()), "word-scores")
        rarest = scores.select("row", F.explode("others").alias("word")).join(counts.where(F.col("n") < least), "word")
        added = rarest.groupBy("row").agg(F.sum(F.log(F.col("n") + UNSEEN)).alias("added"))
        scores = scores.join(added, "row", "left").withColumn("log_probability", F.col("log_probability") + F.coalesce("added", F.lit(0.0)))
    return scores.select("doc_id", "n_words", "log_probability", (F.col("log_probability") / F.greatest("n_words", F.lit(1))).alias("mean_log_probability"))
