"""Small rows for the tests of the training-data operators; all texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter

import pyarrow.parquet as pq

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, n_words string, key string"


def documents(data_dir: str, table: str = "odd", n: int = 250) -> list[tuple]:
    """Rows of a given table, and odd ones: null, empty, repeated, without an id, short, long and periodic texts."""
    rows = pq.read_table(os.path.join(data_dir, table, "documents.parquet")).slice(0, n).to_pylist()
    found = [(r["doc_id"], r["text"], r["lang"], r["source"], r["n_chars"], "x", "y", "z") for r in rows]
    chance = random.Random(4)
    words = [chance.choice("the of and ion en er st ou".split()) + chance.choice("a b c d e f g h".split()) for _ in range(900)]
    near = " ".join(words[:300])
    odd = [
        None, "", " \n\t ", "one", "one two three", "One two  three", near, near.replace("ena", "xx", 1), near.upper(),
        near + " tail", " ".join(words) * 3, "ab" * 300, "a b " * 400, "é" * 150 + " " + "é" * 150, "\x00" * 120 + "x" + "\x00" * 120,
        "one\n\none\n  \none ", near + "\n" + near,
    ]
    found += [(10_000 + i, text, None, None, None, "x", "y", "z") for i, text in enumerate(odd)]
    found += [found[-1], found[-2], (None, near, "en", "s", 1, "x", "y", "z"), (None, None, None, None, None, None, None, None)]
    return found


def frame(spark, rows: list[tuple]):
    """The rows in several partitions; the last three columns clash with names that operators return."""
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def compared(frame, columns: str, expected: list[tuple]) -> None:
    """The chosen columns hold the expected rows, repeated ones included."""
    key = lambda row: tuple((x is not None, x) for x in row)
    got, expected = Counter(tuple(r) for r in frame.select(*columns.split()).collect()), Counter(expected)
    wrong = sorted(got - expected, key=key)[:5], sorted(expected - got, key=key)[:5]
    assert got == expected, f"got, expected: {wrong}"
