"""A quality classifier over hashed words and character n-grams, trained from labels.

Each word and each n-gram of characters has a learned vector, found by hashing.
A document is the average of its vectors, and a softmax over the two classes
gives its score. Since both steps are linear, a trained model boils down to one
number for each hash bucket, and scoring a corpus is a table lookup.

Training uses at most ``SAMPLE`` labelled documents, chosen by a hash of their
id. A null text counts as empty; an empty text gets the score of the bias alone.
Without any labelled documents every score is 0.5.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm import texts

#: Labelled documents to train from at most.
SAMPLE = 3000
BUCKETS = 1 << 16
WIDTH, EPOCHS, RATE = 8, 6, 1.0
GRAMS = (3, 5)
STUTTER = np.uint64(0)
THRESHOLD = 0.3


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash buckets of all words and character n-grams, and each row's range of them."""
    data, at = texts.laid_out(column)
    starts, ends, rows = texts.spans(data, at)
    words, word_owner = texts.span_hashes(data, starts, ends), texts.row_of(rows)
    # A word right after itself counts as "a repeated word", whichever it is.
    stutter = np.append(False, (words[1:] == words[:-1]) & (word_owner[1:] == word_owner[:-1]))[: len(words)]
    found, owner = [np.where(stutter, STUTTER, words)], [word_owner]
    inside = texts.SPACED[data]
    plain = np.where(inside, data, 32).astype(np.uint64)
    gaps = np.append(0, np.cumsum(~inside))
    byte_owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    for n in GRAMS:
        if len(data) >= n:
            first = np.arange(len(data) - n + 1)
            # White space may only stand at either end, so n-grams know where words begin and end.
            whole = (gaps[first + n - 1] == gaps[first + 1]) & (byte_owner[first] == byte_owner[first + n - 1])
            found.append(texts.window_hashes(plain, n)[whole] ^ np.uint64(n))
            owner.append(byte_owner[first[whole]])
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return (np.concatenate(found)[order] >> np.uint64(64 - 16)).astype(np.int64), np.searchsorted(owner[order], np.arange(len(at)))


def trained(examples: list[tuple[np.ndarray, np.ndarray, int]]) -> tuple[np.ndarray, float]:
    """Weights by bucket and a bias, from (buckets, counts, label) of each document."""
    chance = np.random.default_rng(7)
    vectors = chance.normal(0, 0.1, (BUCKETS, WIDTH))
    output, bias = np.zeros((WIDTH, 2)), np.zeros(2)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for k in chance.permutation(len(examples)):
            buckets, counts, label = examples[k]
            share = counts / max(1, counts.sum())
            mean = share @ vectors[buckets]
            odds = np.exp((z := mean @ output + bias) - z.max())
            error = odds / odds.sum()
            error[label] -= 1
            back = output @ error
            output -= rate * np.outer(mean, error)
            bias -= rate * error
            vectors[buckets] -= 20 * rate * np.outer(share, back)
    return (vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, float]:
    """A model from at most ``sample`` rows of ``labels`` (doc_id, quality) and their texts in ``docs``."""
    chosen = (
        labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )

    def run(batches):
        for part in texts.slices(batches):
            buckets, at = features(part["text"])
            counted = [np.unique(buckets[a:b], return_counts=True) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["label"], pa.array([x for x, _ in counted], pa.list_(pa.int32())), pa.array([x for _, x in counted], pa.list_(pa.int32()))],
                ["doc_id", "label", "buckets", "counts"],
            )

    # At most ``sample`` small rows, hence safe to broadcast.
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")
    found = rows.mapInArrow(run, "doc_id long, label int, buckets array<int>, counts array<int>").toArrow()
    found = found.sort_by("doc_id")
    lists = ([np.asarray(x.values) for x in found[name]] for name in ("buckets", "counts"))
    return trained(list(zip(*lists, found["label"].to_pylist())))


def scored(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """The probability of label 1 for each row of ``docs`` (doc_id, text)."""
    weights, bias = model

    def run(batches):
        for part in texts.slices(batches):
            buckets, at = features(part["text"])
            z = texts.row_sums(weights[buckets], at) / np.maximum(1, np.diff(at)) + bias
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "score": 1 / (1 + np.exp(-z))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Scores of all documents; one fold of the labels, by a checksum of the id, is held out of training."""
    held_out = lambda: F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0
    model = train(docs, labels.where(~held_out()))
    return scored(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
