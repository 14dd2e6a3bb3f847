"""Near duplicates and repeated strings against comparisons of everything with everything."""

from __future__ import annotations

import hashlib
import re

import pytest

from offerlens.llm import near_duplicates, repeated_spans
from offerlens.llm.components import connected
from tests.llm.rows import SCHEMA, compared, documents, frame


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def components(rows):
    sets = [shingles(r[1]) for r in rows]
    parent = list(range(len(rows)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and rows[i][0] is not None and rows[j][0] is not None and 100 * len(a & b) >= 75 * len(a | b):
                parent[top(i)] = top(j)
    least: dict = {}
    for i, row in enumerate(rows):
        if row[0] is not None:
            least[top(i)] = min(least.get(top(i), row[0]), row[0])
    return [(r[0], len(sets[i]), None if r[0] is None else least[top(i)], r[0] is None or r[0] == least[top(i)]) for i, r in enumerate(rows)]


@pytest.mark.parametrize("small", [8, 2])
def test_near_duplicates(spark, data_dir, monkeypatch, small):
    """Chains, groups of copies, and a large group whose members share half of their text."""
    rows = documents(data_dir, "sf0.001", 200)
    base = [f"w{i}" for i in range(120)]
    rows += [(30_000 + k, " ".join([*base[:60], *(f"v{k}x{i}" for i in range(45))]), "en", "", 0, "", "", "") for k in range(25)]
    rows += [(31_000 + k, " ".join([*base[6 * k : 6 * k + 60], "end"]), "en", "", 0, "", "", "") for k in range(9)]
    rows += [(32_000 + k, " ".join([*base[::-1], f"x{k}"]), "en", "", 0, "", "", "") for k in range(30)]
    monkeypatch.setattr(near_duplicates, "SMALL", small)
    compared(near_duplicates.near_duplicates(frame(spark, rows)), "doc_id n_shingles component_id kept", components(rows))


def test_one_of_each_keeps_columns(spark, data_dir):
    rows = documents(data_dir, "sf0.001", 60)
    docs = frame(spark, rows)
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == sorted(r[0] or -1 for r in components(rows) if r[3])


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(7, 3), (3, 7), (5, 5)], "a long, b long")
    expected = [(i, 100) for i in range(100, 161)] + [(3, 3), (7, 3)]
    compared(connected(links), "id component", expected)


def test_repeated_strings(spark, data_dir):
    rows = documents(data_dir, "sf0.001", 120)
    chain = "".join(f"passage {i} of the chain, " for i in range(30))
    rows += [(40_000 + k, f"{k} begins " + chain[37 * k : 37 * k + 300] + f" and ends {k}", "en", "", 0, "", "", "") for k in range(12)]
    first: dict = {}
    rows = [r for r in rows if r[0] is not None]
    texts = {r[0]: r[1] or "" for r in rows}
    for doc in sorted(texts):
        raw = texts[doc].encode()
        for i in range(len(raw) - 99):
            first.setdefault(raw[i : i + 100], (doc, i))

    def expected(doc, text):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            if first[raw[i : i + 100]] != (doc, i):
                gone[i : i + 100] = b"\x01" * 100
        left = bytes(b for b, x in zip(raw, gone) if not x)
        return doc, len(raw), sum(gone), len(re.findall(b"\x01+", bytes(gone))), hashlib.sha256(left).hexdigest()

    compared(repeated_spans.repeat_report(frame(spark, rows)), "doc_id n_bytes n_removed n_spans kept_sha256", [expected(*r[:2]) for r in rows])


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicates(none).count() == repeated_spans.repeat_report(none).count() == 0
