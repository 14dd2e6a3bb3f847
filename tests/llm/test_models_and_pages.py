"""Packing, learned scores, page text and address verdicts."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa

from offerlens.functions.shipping import ship_package
from offerlens.llm import masked_lm, packing, tokenizers
from offerlens.llm.page_text import page_texts
from offerlens.llm.quality_classifier import quality_scores
from offerlens.llm.url_filter import RULES, url_verdicts
from tests.llm.rows import SCHEMA, documents, frame


def test_packed_pieces_hold_every_token_once(spark, data_dir):
    rows = [r for r in documents(data_dir) if r[0] is not None]
    rows = list({r[0]: r for r in rows}.values()) + [(50_000, "<|endoftext|> it's <|ENDOFTEXT|> a\x01b “q”. 3.14", "", "", 0, "", "", "")]
    model = tokenizers.word_pairs(os.path.join(tokenizers.folder(), "word_bpe_49k.json"))
    pieces = packing.packing_report(frame(spark, rows)).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    assert by_doc.keys() == {r[0] for r in rows}
    for doc, text, *_ in rows:
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for p in sorted(by_doc[doc], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            at += p.length
            assert p.ids_crc32 == zlib.crc32(ids[p.start : at].tobytes())
        assert at == len(ids)
    for parts in by_sequence.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= packing.LENGTH


def test_differencing_fills_windows_evenly():
    chance = random.Random(1)
    sizes = [chance.randint(1, 1000) for _ in range(2000)]
    groups = packing.divided(sizes, 4096)
    assert sorted(x for group in groups for x in group) == list(range(2000))
    assert max(sum(sizes[x] for x in group) for group in groups) <= 4096
    assert len(groups) <= 1.01 * sum(sizes) / 4096 + 1
    assert packing.divided([], 10) == []


def test_documents_of_awkward_lengths_are_cut_to_fit():
    for size, n in ((820, 300), (1025, 300), (1639, 300), (7, 9000)):
        docs = [(k, np.zeros(size, np.int32)) for k in range(n)]
        sequences = list(packing.packed(docs))
        pieces = sorted(x for parts in sequences for x in parts)
        assert all(a == (0 if k != before[0] else before[2]) for before, (k, a, _) in zip([(-1, 0, 0), *pieces], pieces))
        assert sum(b - a for _, a, b in pieces) == n * size
        assert max(sum(b - a for _, a, b in parts) for parts in sequences) <= 4096
        assert len(sequences) <= n * size / 4096 + packing.DIVISIONS


def test_quality_scores_on_held_out_labels(spark, sf_mid):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    scores = quality_scores(spark.read.parquet(f"{sf_mid}/documents.parquet"), labels)
    rows = scores.join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in scores.collect())


def test_scores_of_odd_rows(spark, data_dir):
    docs = frame(spark, documents(data_dir))
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality long")
    assert {r.score for r in quality_scores(docs, labels).collect()} == {0.5}
    found = masked_lm.pseudo_likelihood(docs).collect()
    assert len(found) == docs.count() and all(r.log_probability <= 0 for r in found)
    assert all(r.log_probability == 0 for r in found if r.n_words == 0)


def test_every_word_is_scored_from_both_sides():
    chance = np.random.default_rng(1)
    side = 9
    net = {name: chance.normal(size=shape).astype(np.float32) for name, shape in masked_lm.shapes(side).items()}
    column = pa.array(["a b c", None, "b", "c c a b b"])
    ids, around, rows = masked_lm.numbered(column, np.zeros(0, np.uint64), np.zeros(0, np.int64))
    assert rows.tolist() == [0, 3, 3, 4, 9]
    got = masked_lm.log_chances(net, ids, around)
    for a, b in zip(rows, rows[1:]):
        for i in range(a, b):
            near = [ids[i + k] if a <= i + k < b else 0 for k in (-2, -1, 1, 2)]
            assert around[:, i].tolist() == near
            h = np.tanh(sum(net["seen"][k][w] for k, w in enumerate(near)) + net["shift"])
            g, w = divmod(int(ids[i]), side)
            part = lambda z, k: z[k] - np.log(np.exp(z).sum())
            expected = part(h @ net["group"] + net["group_shift"], g) + part(h @ net["word"][g] + net["word_shift"][g], w)
            assert abs(got[i] - expected) < 1e-3


def test_shuffled_text_is_less_likely(spark):
    chance = random.Random(2)
    order = {a: chance.sample("abcdefghijklmnop", 2) for a in "abcdefghijklmnop"}

    def sentence(n):
        out = ["a"]
        while len(out) < n:
            out.append(chance.choice(order[out[-1]]))
        return out

    rows = [(i, " ".join(sentence(120))) for i in range(600)]
    rows += [(10_000 + i, " ".join(chance.sample(x := text.split(), len(x)))) for i, text in rows[:50]]
    scores = {r.doc_id: r.mean_log_probability for r in masked_lm.pseudo_likelihood(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(scores[i] > scores[10_000 + i] for i in range(50)) >= 48


def test_rare_words_have_chances_of_their_own(spark, monkeypatch):
    chance = random.Random(3)
    letters = lambda n: "".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    common, rare = [letters(4) for _ in range(1000)], [letters(6) for _ in range(1500)]
    text = lambda: " ".join(chance.choice(common if k % 2 else rare) for k in range(300))
    rows = [(1 + i, text()) for i in range(300)]
    # Made-up gibberish: each rare word is replaced by a string that occurs nowhere else.
    rows += [(1000 + i, " ".join(letters(9) if k % 2 == 0 else w for k, w in enumerate(text.split()))) for i, text in rows[:20]]
    docs = spark.createDataFrame(rows + rows[:1] + [(None, None)], "doc_id long, text string")
    scores = lambda: sorted((r.doc_id or -1, r.n_words, round(r.mean_log_probability, 4)) for r in masked_lm.pseudo_likelihood(docs).collect())
    found = scores()
    mean = {doc: x for doc, _, x in found}
    assert all(mean[i] > mean[1000 + i] + 1 for i in range(1, 21))
    monkeypatch.setattr(masked_lm, "COUNTED", 1100)
    joined = scores()
    assert [x[:2] for x in joined] == [x[:2] for x in found] and all(abs(a[2] - b[2]) < 1e-3 for a, b in zip(joined, found))


PAGE = """<!DOCTYPE html><html><head><title>T {n}</title><script>var a = "</p><p>no";</script></head><body>
<header class="site-header"><h2>Site</h2></header><nav><a href="/">Home {n}</a></nav><div class="cookie-notice">We use {n} cookies</div>
{open}<h1>Head &amp; {n}</h1><p>First <b>bold</b>
 text<br>more {n}.<p>Second &lt;b&gt; {n}<ul><li>item {n}</li></ul>{close}<div>Same everywhere</div>
<div id="comments"><p>A reader says {n}</p></div><form>Name <input name=x></form><aside>Side</aside><footer>&copy; {n}</footer></body></html>"""


def test_page_text(spark):
    def text(n):
        return f"Head & {n}\n\nFirst bold text more {n}.\n\nSecond <b> {n}\n\nitem {n}"

    pages = [(n, "http://a.example/x", PAGE.format(n=n, open="<article>", close="</article>")) for n in range(10)]
    pages += [(100 + n, "http://B.example/x", PAGE.format(n=n, open='<div class="c">', close="</div>")) for n in range(10)]
    pages += [(200, None, None), (201, "", ""), (202, "x", "plain text"), (203, "http://c.example", "<p>cut <b>off <!-- x"), (None, None, "<p>a<p>b")]
    pages += pages[:1]
    got = page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert len(got) == len(pages) and all(r.n_chars == len(r.text) for r in got)
    found = {r.page_id: r.text for r in got}
    for n in range(10):
        assert (found[n], found[100 + n]) == (text(n), text(n))
    assert [found[x] for x in (200, 201, 202, 203, None)] == ["", "", "plain text", "cut off", "a\n\nb"]


def test_repeated_notice_inside_an_article(spark):
    page = "<html><body><article><h1>Head {n}</h1><div class='k7'>Call us <b>today</b></div><p>Text {n}</p></article><footer>{m}</footer></body></html>"
    pages = [(n, "http://a.example/x", page.format(n=n, m=n)) for n in range(10)]
    pages += [(100 + n, "http://copies.example/x", page.format(n=1, m=n)) for n in range(10)]
    found = {r.page_id: r.text for r in page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for n in range(10):
        assert found[n] == f"Head {n}\n\nText {n}"
        assert found[100 + n] == "Head 1\n\nCall us today\n\nText 1"


def test_address_rules(spark, sf_mid):
    odd = [None, "", "no scheme", "http://", "HTTP://A.Example.ORG/en/12?x=/y", "x://example.org", "a://b://c.com/de/1", "http://org/", "http://xorg/", "http://é.com/fr/\n2#q"]
    pages = spark.read.parquet(f"{sf_mid}/pages.parquet").select("page_id", "url")
    rows = [tuple(r) for r in pages.collect()] + [(10_000 + i, x) for i, x in enumerate(odd)]

    def expected(url):
        m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host, path = (re.sub("[A-Z]", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[1:] if fits else (None, None)))

    got = {r.page_id: r for r in url_verdicts(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert len(got) == len(rows)
    for page, url in rows:
        r = got[page]
        host, path, rule, verdict = expected(url)
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict == (verdict or r.verdict)
        assert r.verdict in ("allow", "block")


def test_addresses_without_a_rule_go_by_their_form(spark):
    """Made-up addresses: those that a rule blocks are deep and full of digits, those that one allows are short."""
    chance = random.Random(6)
    deep = lambda: "/".join(str(chance.randrange(10**9)) for _ in range(5)) + "?a=1&b=2"
    short = lambda: "".join(chance.choices("abcdefgh", k=6))
    rows = [(i, f"http://s{i % 7}.com/" + (f"de/{deep()}" if i % 2 else f"fr/{short()}")) for i in range(400)]
    rows += [(1000 + i, f"http://s{i % 7}.net/" + (f"x/{deep()}" if i % 2 else f"x/{short()}")) for i in range(100)]
    found = {r.page_id: r for r in url_verdicts(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert all(found[1000 + i].rule is None for i in range(100))
    assert sum(found[1000 + i].verdict == ("block" if i % 2 else "allow") for i in range(100)) >= 95


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    labels = spark.createDataFrame([], "doc_id long, quality long")
    for result in (packing.pack(none), quality_scores(none, labels), masked_lm.pseudo_likelihood(none), page_texts(pages), url_verdicts(pages)):
        assert result.count() == 0


def test_page_text_after_the_package_is_shipped_with_tasks(spark):
    ship_package()
    pages = spark.createDataFrame([(1, "http://a.example", "<p>one<p>two")], "page_id long, url string, html string")
    assert [r.text for r in page_texts(pages).collect()] == ["one\n\ntwo"]
