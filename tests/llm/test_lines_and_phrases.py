"""Shared lines, collocations and token alignment against plain versions over all rows; all added texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from offerlens.llm import collocations, line_dedup, token_alignment, tokenizers
from tests.llm.rows import compared, documents, frame

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def line_key(line: str) -> str:
    return line.strip(" \t\n\x0b\f\r").translate(LOWER)


def without_lines(rows: list[tuple], least: int = 3) -> list[tuple]:
    holders = defaultdict(set)
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            if len(line_key(line)) >= 20:
                holders[line_key(line)].add(float("-inf") if doc is None else doc)
    found = []
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        own = float("-inf") if doc is None else doc
        kept = [x for x in lines if len(holders.get(line_key(x), ())) < least or max(holders[line_key(x)]) == own]
        found.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return found


def lined_rows(data_dir: str) -> list[tuple]:
    shared = "  All rights Reserved, every one of them\t"
    odd = [shared, f"one\n{shared}\r\n\n{shared}", shared.upper() + "\nZoë", "exactly twenty signs", "Exactly twenty signs", "exactly twenty signs\n" * 3,
           "é" * 19, "é" * 19, "é" * 19, "in two documents only", "in two documents only\n"]
    return documents(data_dir) + [(20_000 + i, text, None, None, None, "x", "y", "z") for i, text in enumerate(odd)]


def test_shared_lines(spark, data_dir):
    rows = lined_rows(data_dir)
    expected = without_lines(rows)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sum(x[2] for x in expected) > 10
    compared(line_dedup.line_report(frame(spark, rows)), "doc_id n_lines n_dropped kept_sha256", [(*x[:3], digest(x[3])) for x in expected])
    cleaned = line_dedup.without_shared_lines(frame(spark, rows))
    assert cleaned.columns == frame(spark, rows).columns
    compared(cleaned, "doc_id text kept n_words key",
             [(doc, None if row[1] is None else text, *row[5:]) for row, (doc, _, _, text) in zip(rows, expected)])
    assert line_dedup.line_report(frame(spark, rows).limit(0)).count() == 0


def test_lines_too_frequent_for_one_task_take_another_way_to_the_same_result(spark, monkeypatch):
    rows = [(i, f"a line that all documents hold\nshared by every fifth: {i % 5}\n{i}", None, None, None, None, None, None) for i in range(60)]
    expected = [x[:3] for x in without_lines(rows)]
    for most in (0, 1, 3, 20_000):
        monkeypatch.setattr(line_dedup, "BROADCAST_KEYS", most)
        compared(line_dedup.line_report(frame(spark, rows)), "doc_id n_lines n_dropped", expected)


def best_phrases(rows: list[tuple], top: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = []
    for lang, count in counts.items():
        often = {x: a for x, a in count.items() if len(x) > 1 and a >= 30}
        taken = {x[i : i + k] for x, b in often.items() for k in range(2, len(x)) for i in range(len(x) - k + 1) if 100 * b >= 80 * often[x[i : i + k]]}
        order = []
        for x in often.keys() - taken:
            score, k = min((2_000_000 * often[x] // (count[x[:k]] + count[x[k:]]), k) for k in range(1, len(x)))
            order.append((-score, -often[x], " ".join(x).encode(), count[x[:k]], count[x[k:]]))
        found += [(lang, i + 1, x.decode(), -a, l, r, total[lang], -score) for i, (score, a, x, l, r) in enumerate(sorted(order)[:top])]
    return found


@pytest.mark.parametrize("bits", [27, 7])
def test_collocations(spark, data_dir, monkeypatch, bits):
    monkeypatch.setattr(collocations, "BITMAP", bits)  # a crowded bitmap lets all phrases through
    chance = random.Random(5)
    words = ["New", "York", "city", "hall", "é", "of", "Of", "b-c", "\x00"]
    rows = documents(data_dir) + [
        (30_000 + i, "".join(chance.choice(words) + chance.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "."]) for _ in range(120)) + "new york city hall",
         chance.choice(["en", "", None, "xx"]), None, None, None, None, None) for i in range(60)]
    for top in (2000, 7):
        expected = best_phrases(rows, top)
        assert len(expected) > 20
        compared(collocations.collocations(frame(spark, rows), top), "lang rank phrase a l r n score", expected)


def test_collocations_of_little_text(spark):
    rows = [(1, None, "en", None, None, None, None, None), (2, "", None, None, None, None, None, None), (3, "one", "en", None, None, None, None, None)]
    assert collocations.collocations(frame(spark, rows)).count() == 0
    assert collocations.collocations(frame(spark, rows).limit(0)).count() == 0


def aligned_plainly(rows: list[tuple]) -> list[tuple]:
    first, second = token_alignment.vocabularies(tokenizers.folder())
    encoder = tokenizers.word_pairs(os.path.join(tokenizers.folder(), token_alignment.BYTE_FILE))
    encoder.encode_special_tokens = True
    other = tokenizers.pieces(os.path.join(tokenizers.folder(), token_alignment.PIECE_FILE))
    documents_, links = [], Counter()
    for doc, text, *_ in rows:
        a, b = (encoder.encode(" " + text, add_special_tokens=False).ids, other.encode(text)) if text else ([], [])
        spelled = [b"".join(v.spelling[i] for i in ids) for v, ids in ((first, a), (second, b))]
        if text and spelled != [(" " + text).encode()] * 2:
            a, b = [], []
        groups, pairs, ends = [], [], [0, 0]
        left, right = [], []
        a, b = a[::-1], b[::-1]
        n = len(a), len(b)
        while a or b:
            side = 0 if ends[0] <= ends[1] else 1
            token = (a, b)[side].pop()
            (left, right)[side].append(token)
            ends[side] += len((first, second)[side].spelling[token])
            if ends[0] == ends[1]:
                pairs.append((left[-1], right[-1]))
                groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
                left, right = [], []
        links.update(pairs)
        documents_.append((doc, *n, pairs, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    best = Counter()
    for (_, b), n in links.items():
        best[b] = max(best[b], n)
    return [(doc, n_a, n_b, len(p), len(p), sum(links[x] == best[x[1]] for x in p), sum(links[x] for x in p), digest) for doc, n_a, n_b, p, digest in documents_]


def test_token_alignment(spark, data_dir):
    chance = random.Random(6)
    signs = ["a", "Word", "é", "ß", " ", "  ", "\n", "\t", "\xa0", "　", " ", "”", "'s", "'", "12", "…", "中文", "кот", "🙂", "<s>", "<|endoftext|>",
             "<0x41>", "\x00", "́", "▁", ".", "_", "don't", "\r\n", "\x85", " "]
    odd = ["".join(chance.choice(signs[:24] if i % 3 else signs) for _ in range(chance.randint(1, 60))) for i in range(400)]
    rows = documents(data_dir) + [(40_000 + i, text, None, None, None, None, None, None) for i, text in enumerate(odd)]
    expected = aligned_plainly(rows)
    assert sum(x[1] == 0 for x in expected) > 20 and sum(x[1] > 0 for x in expected) > 400
    compared(token_alignment.alignment_report(frame(spark, rows)), "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256", expected)
    assert token_alignment.alignment_report(frame(spark, rows).limit(0)).count() == 0


def test_token_links(spark):
    text = "Unbelievable 12345 ünïcode"
    rows = [(7, text, *[None] * 6), (8, None, *[None] * 6), (9, text[:5], *[None] * 6)]
    first, second = token_alignment.vocabularies(tokenizers.folder())
    for kind in ("overlaps", "ending_together", "sharing_group"):
        links = token_alignment.token_links(frame(spark, rows), kind).where("doc_id = 7").collect()
        spans = [{}, {}]
        for x in links:
            spans[0][x.a_place], spans[1][x.b_place] = len(first.spelling[x.a_id]), len(second.spelling[x.b_id])
        assert [b"".join(v.spelling[i] for _, i in sorted({(x[k], x[k + 2]) for x in links})) for k, v in ((1, first), (2, second))] == [(" " + text).encode()] * 2 or kind == "ending_together"
        if kind == "overlaps":
            assert sum(x.shared for x in links) == len((" " + text).encode())
