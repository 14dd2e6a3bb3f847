"""Pages and texts as found in the wild, long and broken ones included; all of them are made up for the tests."""

from __future__ import annotations

import time

import pytest

from offerlens.llm import page_text, quality_rules, secret_scan
from offerlens.llm.page_text import main_text, page_texts
from offerlens.llm.url_filter import url_verdicts

PAGES = {
    '<body class="has-sidebar"><article><p>Text here</p></article>': "Text here",
    '<body class="single no-sidebar"><div><p>Text</p></div><aside>x</aside>': "Text",
    '<div class="elementor-widget"><p>The text itself</p></div><div class="widget">x</div>': "The text itself",
    '<article><header class="entry-header"><h1>Title</h1></header><p>Text</p><div class="comments">a long answer by a reader</div></article>': "Title\n\nText",
    '<article><div class="article-header"><h1>Title</h1></div><p>Text</p></article><header><h1>Site</h1></header>': "Title\n\nText",
    '<div class="search-results"><main>found</main></div>': "found",
    "<p title='a > b'>one</p><p class=x\">two</p><!-- <p>no</p>": "one\n\ntwo",
    "": "",
}


@pytest.mark.parametrize("page", PAGES)
def test_names_of_frames_do_not_hide_the_article(page):
    assert main_text(page, frozenset()) == PAGES[page]


@pytest.mark.parametrize("piece", ["<div>", "<a ", '<a href="', "<!x ", '<div class="widget">x', "<p>x", "<a = ", "<!--", "<script>", "</", "<section>x</div>"])
def test_time_grows_with_the_page(piece):
    seconds = []
    for n in (100_000, 400_000):
        started = time.process_time()
        main_text(piece * (n // len(piece)), frozenset())
        seconds.append(time.process_time() - started)
    assert seconds[1] < 12 * seconds[0] + 0.5


@pytest.mark.parametrize("n", [2, 4, 7, 30])
def test_repeated_notice_inside_articles(spark, n):
    page = "<html><body class='id-{0}'><article><h1>Title {0}</h1><div class='x'>The same note on every page</div><p>Text number {0}</p><p>More {0}</p></article></body></html>"
    rows = [(i, f"http://host{n}.example/{i}", page.format(i)) for i in range(n)]
    if n > 7:
        rows.append((n, f"http://host{n}.example/error", "<html><body><p>Not found</p></body></html>"))
    copies = [(100 + i, "http://copies.example/", page.format(0)) for i in range(3)]
    found = {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows + copies, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Title {i}\n\nText number {i}\n\nMore {i}" for i in range(n))
    assert all(found[100 + i] == "Title 0\n\nThe same note on every page\n\nText number 0\n\nMore 0" for i in range(3))
    assert found.get(n, "Not found") == "Not found"


def test_page_columns_with_clashing_names(spark):
    rows = [(1, "http://a.example/", "<p>x</p>", "h", "t", 5), (None, None, None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string, text string, template long")
    assert sorted((r.page_id or 0, r.text, r.n_chars) for r in page_texts(pages).collect()) == [(0, "", 0), (1, "x", 1)]
    assert page_texts(pages.limit(0)).count() == 0


def test_long_strings_are_scanned_in_linear_time():
    encoding = secret_scan._encoding(None)
    for piece in ("a", "aB", "a1", "token ", "0a-", "abcdefgh"):
        text = piece * (1_000_000 // len(piece)) + " xK9q2LmZ7pT4w"
        started = time.process_time()
        found = secret_scan.secrets_in(text, encoding)
        assert time.process_time() - started < 5
        assert text[found[-1][0] :] == "xK9q2LmZ7pT4w"


PROSE = {
    "Greek": "Τα παιδιά περπάτησαν μέχρι το ποτάμι το πρωί και κοίταξαν τις βάρκες να περνούν μέχρι που ήρθε η ώρα για φαγητό στο σπίτι με τη γιαγιά τους που είχε φτιάξει σούπα.",
    "Russian": "Дети утром пошли к реке и смотрели, как проплывают лодки, пока не пришло время обедать дома с бабушкой, которая сварила суп для всей семьи и ждала их у окна.",
    "Arabic": "مشى الأطفال إلى النهر في الصباح وشاهدوا القوارب تمر حتى حان وقت الغداء في البيت مع جدتهم التي أعدت الحساء لجميع أفراد الأسرة وانتظرتهم عند النافذة مع القهوة.",
    "Korean": "아이들은 아침에 강가로 걸어가서 배가 지나가는 것을 보았고 점심시간이 되자 집으로 돌아가 할머니가 끓여 주신 국을 먹으며 즐거운 시간을 보냈다. 오후에는 모두 함께 공원에 가서 꽃을 구경했다.",
    "Hindi": "बच्चे सुबह नदी तक पैदल गए और नावों को गुजरते हुए देखते रहे जब तक कि घर पर दादी के साथ दोपहर के खाने का समय नहीं हो गया जिन्होंने पूरे परिवार के लिए सूप बनाया था।",
}


def test_plain_prose_of_all_scripts_is_kept(spark):
    broken = "Ã©Ã¨ Â£Â§ Ã¼Ã¶ Ã¤ÃŸ " * 3 + " ".join(f"%{i}$#@{i}" for i in range(30))
    docs = [(script, text, lang) for script, text in PROSE.items() for lang in (None, "en")] + [("broken", broken, "en")]
    rows = quality_rules.good_documents(spark.createDataFrame(docs, "name string, text string, lang string")).collect()
    assert sorted(r.name for r in rows) == sorted([*PROSE] * 2)


def test_trees_judge_addresses_that_no_rule_fits(spark):
    good = [(i, f"https://site{i % 7}.org/articles/plain-title-{i}") for i in range(300)]
    bad = [(1000 + i, f"https://x{i % 7}.com/de/{i * 7919}?a={i}&b={i * 31}&c=1&id={i * 104729}") for i in range(300)]
    new = [(2000, "https://site3.net/articles/plain-title-5"), (2001, "https://x3.net/de/55433?a=7&b=217&c=1&id=733103")]
    verdicts = {r.page_id: (r.rule, r.verdict) for r in url_verdicts(spark.createDataFrame(good + bad + new, "page_id long, url string")).collect()}
    assert verdicts[2000] == (None, "allow") and verdicts[2001] == (None, "block")
