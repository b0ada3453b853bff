"""Main text of pages in two layouts, made up for the test."""

import pytest
from pyspark.sql import functions as F

from millrace.llm.main_text import Page, host_paths, with_main_text

PAGE = (
    "<html><head><title>T</title><script>var a='</p>';</script></head><body><header>Site</header>"
    "<div class='cookie-notice'>We use cookies</div><div class='post-{i}'><h1>Tides &amp; boats</h1><p>The tide\n turns "
    "twice a day, and boats wait for it.<p>Fishing &lt;starts&gt; early.</p><div class=ad>Buy now</div></div>"
    "<aside>Archive</aside><div id=comments><p>A comment that is far longer than the article, since its writer has a lot of "
    "time and opinions on everything, tides included, and on boats as well.</p></div><footer>Contact</footer></body></html>"
)
TEXT = "Tides & boats\nThe tide turns twice a day, and boats wait for it.\nFishing <starts> early."


def test_article_only(spark):
    rows = [(i, f"https://h.example/{i}", PAGE.replace("{i}", str(i)), "x") for i in range(5)]
    rows += [(9, None, "<p>Short <b>page", "x"), (10, "u", None, "x"), (11, "u", "", "x"), (12, "u", "<nav>Menu</nav>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = with_main_text(pages)
    assert found.columns == [*pages.columns, "main_text"]
    texts = {r.page_id: r.main_text for r in found.collect()}
    assert {texts[i] for i in range(5)} == {TEXT}
    assert texts[9] == "Short page" and texts[10] == texts[11] == texts[12] == ""
    assert with_main_text(pages.where(F.lit(False))).count() == 0


@pytest.mark.parametrize(
    "around",
    [
        "<div class='content-sidebar-wrap'>{}</div>", "<div class='page has-sidebar'>{}</div>", "<div id=x class=no-comments>{}</div>",
        "<body class='overflow-hidden'>{}</body>", "<body style='display: none'>{}</body>", "<div aria-hidden='false' data-hidden=1>{}</div>",
        "<main class='overflow-hidden'>{}</main>", "<div class=widget><article class='no-comments'>{}</article></div>",
        "<form id=search><div class=social><main>{}</main></div></form>",
    ],
)
def test_wrappers_keep_the_article(around):
    beside = "<div class='comment-list'>Nice</div><div id='ad-2'>Buy</div><div hidden>A</div><div aria-hidden=true>B</div><div style='display:none'>C</div>"
    page = Page(around.format(f"<div class=story><p>The tide turns.</p>{beside}</div>"))
    assert page.text() == "The tide turns."


def test_articles_beside_the_article():
    teaser = "<aside><article>More</article></aside><div id=comments><article class='comment-body'>A comment, longer than the text</article></div>"
    page = Page(f"<div class=sidebar><article><p>The tide turns.</p>{teaser}</article></div>")
    assert page.text() == "The tide turns."


def test_a_box_of_another_layout(spark):
    post, article = "<div class=post><p>{}</p></div>", "<div class=feature><p>The tide turns twice a day, and boats wait for it.</p></div>"
    html = [post.format(f"Boat {i} is in.") for i in range(5)] + [article + post.format("Newer: boats, and a few words on them")]
    rows = [(i, url and f"{url}/{i}", h) for url in ("https://h.example", None) for i, h in enumerate(html)]
    found = with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = sorted((r.page_id, r.main_text) for r in found)
    assert texts[::2] == texts[1::2] == [*((i, f"Boat {i} is in.") for i in range(5)), (5, "The tide turns twice a day, and boats wait for it.")]


def test_many_paths_are_cut_before_they_are_gathered(spark):
    names = ["b", "b", "b", "c", "c", *(f"x{chr(97 + i)}" for i in range(20))]
    rows = [("https://h.example/", f"<div class={n}>Text</div>") for n in names]
    paths = host_paths(spark.createDataFrame(rows, "url string, html string"), most=3)
    assert [tuple(r) for r in paths.collect()] == [("h.example", [">div.b", ">div.c", ">div.xa"])]
    plan = paths._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize(
    "html",
    [
        "<article><h1>Tides</h1><div class=entry-content><p>{long}</p></div></article>",
        "<main><div class=lead><p>Tides</p></div><div class=rest><p>{long}</p></div></main>",
        "<main><h1>Tides</h1><article><p>{long}</p></article></main>",
        "<body><div class=top>Harbour news</div><div><section class=a><p>Tides</p></section><section class=b><p>{long}</p></section></div></body>",
        "<article><section class=a><p>Tides</p></section><section class=b><p>{long}</p></section><div class=ad>Buy</div></article>",
        "<div class=post-body><div class=intro>Tides</div><div class=x><p>{long}</p></div><div class=comments><p>{long} {long}</p></div></div>",
        "<main><article class=full><h2>Tides</h2><div><p>{long}</p></div></article><article class=more><p>Another one</p></article></main>",
    ],
)
def test_no_part_of_the_article_is_lost(html):
    long = "The tide turns twice a day, and boats wait for it."
    assert Page(html.format(long=long)).text() == f"Tides\n{long}"


def test_depth_changes_nothing():
    inner = "<div class=a><p>The tide turns twice a day, and boats wait for it.</p></div><div class=b><div><p>Short box</p></div></div>"
    texts = {Page("<div>" * n + inner + "</div>" * n).text() for n in (1, 10, 49, 50, 60, 200)}
    assert texts == {"The tide turns twice a day, and boats wait for it."}
