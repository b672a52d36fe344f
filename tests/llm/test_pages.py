"""Page operators on small pages that are made up for the tests."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from churnkit.llm.main_text import _forest, default_model, extract_main_text, infer, main_texts, parse, text_model
from churnkit.llm.url_trust import host_ranks, judge_urls


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/a>Menu</a><li><a href=/b>More</a></ul></nav>
      <div class="cookie-notice"><p>We use cookies</p></div>
      <article><h1>A &amp; B</h1><p>First <b>bold</b>\n  text.<p>Second<script>x("</p>")</script><ul><li>One<li>Two</ul>
      <div class="ad">Buy!</div><p>Last.</p><section class="comments"><p>I agree</p></section></article>
      <aside><p>Popular</p></aside><footer>&copy; Us</footer>"""
    rows = [(1, page, "old"), (2, None, None), (3, "", "x"), (4, "<nav><a href=/>only</a></nav>", None)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id int, html string, text string"))
    assert found.columns == ["page_id", "text"]
    assert dict(found.collect()) == {1: "A & B\n\nFirst bold text.\n\nSecond\n\nOne\n\nTwo\n\nLast.", 2: "", 3: "", 4: ""}
    assert main_texts(["<div>" * 3000 + "x"], default_model()) is not None


def test_a_head_ends_where_the_page_begins_without_its_tags():
    article = "<article><h1>A</h1><p>First text.<p>Second text.</article>"
    start = "<html><head><meta charset=utf-8><title>T</title><style>p{}</style>"
    assert main_texts([start + article], default_model()) == ["A\n\nFirst text.\n\nSecond text."]
    assert [text for *_, text in parse(start + "\nBare text").pieces] == ["\nBare text"]


STORY = "<h1>Rain again</h1><p>It rained all day in the north.</p><p>People moved their cars, and <a href=/x>some</a> stayed.</p>"


@pytest.mark.parametrize("page", [
    f"""<body><div class="navbar"><a href=/>Home</a> <a href=/b>News</a></div><div class="container"><div class="row"><div class="col-8">{STORY}</div>
        <div class="col-4"><ul><li><a href=/1>One story</a></li><li><a href=/2>Two stories</a></li></ul></div></div></div><div class="footer">Imprint</div></body>""",
    f'<body><div id="wrap"><div class="page-body">{STORY}</div></div></body>',
    f"<html><body>{STORY}</body></html>",
])
def test_the_article_is_found_in_boxes_without_telling_names(page):
    assert main_texts([page], default_model(), text_model()) == ["Rain again\n\nIt rained all day in the north.\n\nPeople moved their cars, and some stayed."]


def test_odd_markup_is_no_obstacle():
    pages = ['<article><h1>A</h1><p data-content="Some text">First <a data-content="7" href=/x>text</a> here.</p></article>',
             "<article><p>One.</p><![foo[ x ]]><p>Two.</p><![ x ]><p>Three.</p></article><![if", "<![endif]-->", "<!", "</", "<a b='"]
    assert main_texts(pages, default_model())[:2] == ["A\n\nFirst text here.", "One.\n\nTwo.\n\nThree."]


def test_messages_give_exact_marginals():
    model, tree = default_model(), parse("<article><p>a<b>b</b></p><div class=ad>c</div></article>")
    forest = _forest([tree], model.names)
    total, content = 0.0, np.zeros(len(tree.parent))
    for labels in product((0, 1), repeat=len(tree.parent)):
        score = sum(model.evidence[f] for o, f in zip(forest.owner, forest.feature, strict=True) if labels[o])
        score += sum(model.pairs[int(tree.inline[i]), labels[p], labels[i]] for i, p in enumerate(tree.parent) if p >= 0)
        total += np.exp(score)
        content += np.exp(score) * np.array(labels)
    assert infer(forest, model)[0][:, 1] == pytest.approx(content / total)


def test_rules_come_first_and_distrust_flows_back_to_linking_hosts(spark):
    bad = [(i, f"http://bad.com/de/{i}", "") for i in range(60)]
    fan = [(100 + i, f"https://Fan.net/{i}", "<a class=x href='http://bad.com/de/1'>x</a>") for i in range(3)]
    odd = [(200, "http://x.example.org/en/12?q", None), (201, "http://example.org", ""), (202, None, None), (203, "no scheme", ""), (204, "ftp://a.org/é#f", "")]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(bad + fan + odd, "page_id int, url string, html string")).collect()}
    assert found[0].verdict == "block" and found[0].rule == "com/de/"
    assert (found[100].host, found[100].rule, found[100].verdict) == ("fan.net", None, "block")
    assert (found[200].rule, found[200].path, found[200].verdict) == ("example.org/en/1", "/en/12", "block")
    assert (found[201].rule, found[201].path, found[201].verdict) == (None, "", "allow")
    assert (found[202].host, found[203].host, found[204].rule) == ("", "", "org/")


def test_host_ranks_without_links_are_the_seeds(spark):
    seeds = spark.createDataFrame([("a", 0.5, 0.0), ("b", 0.0, 0.25)], "host string, trust double, distrust double")
    links = spark.createDataFrame([], "source string, target string, n long")
    assert {tuple(r) for r in host_ranks(seeds, links).collect()} == {("a", 0.5, 0.0), ("b", 0.0, 0.25)}


def test_a_portal_is_not_blocked_for_a_few_links_among_many(spark):
    bad = [(i, f"http://bad{i % 20}.com/de/{i}", "") for i in range(1200)]
    blocked = "".join(f"<a href='http://bad{i}.com/'>x</a>" for i in range(20))
    portal, ring = blocked + "".join(f"<a href='http://fine{i}.net/'>x</a>" for i in range(400)), blocked + "<a href='http://fine1.net/'>x</a>"
    pages = bad + [(5000, "http://portal.net/", portal), (5001, "http://ring.net/", ring)]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(pages, "page_id int, url string, html string")).where("page_id >= 5000").collect()}
    assert found[5000].verdict == "allow" and found[5000].distrust < 0.05
    assert found[5001].verdict == "block" and found[5001].distrust <= 1


def test_ranks_settle_on_a_cycle(spark):
    seeds = spark.createDataFrame([("a", 0.5, 0.5), ("b", 0.0, 0.0)], "host string, trust double, distrust double")
    links = spark.createDataFrame([("a", "b", 3), ("b", "a", 1)], "source string, target string, n long")
    found = {r.host: (r.trust, r.distrust) for r in host_ranks(seeds, links).collect()}
    trust, distrust = 0.5 / (1 - 0.85 ** 2) * (1 - 0.85), 0.5 / (1 - 0.5 * 0.85 ** 2)
    assert found["a"] == pytest.approx((trust, distrust), rel=2e-3)
    assert found["b"] == pytest.approx((0.85 * trust, 0.85 * distrust), rel=2e-3)
