"""Articles come out whole, and everything around them stays out."""

from __future__ import annotations

import random
import time

from rallylog.llm import templates


def page(title: str, *paragraphs: str, around: str = "") -> str:
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    return (f"<html><head><title>{title}</title><script>var t='</p>';</script></head><body>"
            f"<header>Site</header><nav><ul><li><a href='/'>Home</a></li></ul></nav><!-- <p>old</p> -->"
            f"<div class='cookie-notice'>Accept?</div>{around}<article><h1>{title}</h1>{body}"
            f"<div class=\"comments\"><p>First!</p></div></article>"
            f"<aside>More</aside><form><p>Join</p></form><footer>&copy; Site</footer></body></html>")


def test_articles(spark, tmp_path):
    pages = [
        (1, "http://A.example/1", page("T&amp;C", "one <b>two</b>\n\tthree", "a &lt; b<br>c")),
        (2, "http://a.example/2", page("Other", "text", around="<div class='sidebar'>x</div>")),
        (3, "http://a.example/3", page("Other", "text").removesuffix("</footer></body></html>")),
        (4, "http://a.example/3", page("Other", "text")),
        (5, "http://b.example/", "<p>no article<p>element here<footer>end</footer>"),
        (6, None, None), (7, "http://a.example/4", ""), (8, "", "just < text"),
        (9, "http://c.example/", page("Long", "word " * 50000)),
    ]
    spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, text string") \
        .write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: r.text for r in templates.page_articles(spark, str(tmp_path)).collect()}
    assert found == {
        1: "T&C\n\none two three\n\na < b c", 2: "Other\n\ntext", 3: "Other\n\ntext", 4: "Other\n\ntext",
        5: "no article\n\nelement here", 6: "", 7: "", 8: "just < text",
        9: "Long\n\n" + "word " * 49999 + "word"}


def test_two_layouts_on_one_host(spark):
    old = "<nav>Home</nav><div class='content'><p>old text</p></div><aside><article>More</article></aside>"
    pages = [(1, page("New", "text")), (2, old), (3, page("Empty").replace("<h1>Empty</h1>", ""))]
    found = templates.main_text(spark.createDataFrame(
        [(i, "http://h.example/", html) for i, html in pages], "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {1: "New\n\ntext", 2: "old text", 3: ""}


def extract(spark, pages: list[str]) -> list[str]:
    """The articles of pages of one host."""
    rows = spark.createDataFrame([(i, "http://h.example/", html) for i, html in enumerate(pages)],
                                 "page_id long, url string, html string")
    return [r.text for r in templates.main_text(rows).orderBy("page_id").collect()]


def test_names_around_the_article():
    article = "<article><header class='entry-header'><h1>Title</h1></header><p>text</p></article>"
    for html in (f"<body class='single no-sidebar has-comments'>{article}</body>",
                 f"<body class='sidebar'><nav>Home{article}</body>",  # the menu has no end tag
                 f"<header class='top'>Site</header><div class='content'><h1>Title</h1><hr><p>te<!-- x -->xt</p></div>",
                 article.replace("</article>", "<div class='comments'><p>First!</p></article><footer>Site"),
                 article + "<div class='post-comments'><article class='comment'>First!</article></div>"):
        assert templates.article(html, None) == "Title\n\ntext", html


def test_texts_of_the_template(spark):
    """A text that every page has belongs to the template, one broken page or not."""
    body = "<div class='content'><h1>Same title</h1><p>{0} and more {0}</p></div>"
    legal = "<div class='legal'><p>All rights reserved</p></div>"
    comments = "<div class='comments'><p>First, number {0}!</p></div>"
    pages = [(body + legal + comments).format(i) for i in range(6)]
    pages[3] = pages[3].removesuffix("</div>")
    assert extract(spark, pages) == [f"Same title\n\n{i} and more {i}" for i in range(6)]
    # Neither few pages nor copies of one page tell what the template is.
    kept = "Same title\n\n0 and more 0\n\nAll rights reserved"
    assert extract(spark, pages[:2])[0] == kept
    assert extract(spark, pages[:1] * 9) == [kept] * 9


def test_templates_equal_a_plain_comparison(spark):
    rng = random.Random(6)
    pages = [(i, f"http://h{i % 4}.example/", "".join(
        f"<div class='k{k}'>{rng.choice(['same'] * (k + 1) + ['other'])}</div>" for k in range(12)
        for _ in range(rng.random() < 0.97)) + f"<p>{i}</p>") for i in range(60)]
    expected = {}
    for name in {url for _, url, _ in pages}:
        seen = [{e["name"]: {x["text"] for x in templates.tokens(html) if x["name"] == e["name"]} - {None}
                 for e in templates.tokens(html)} for _, url, html in pages if url == name]
        for kind in {kind for page in seen for kind in page}:
            texts = [page[kind] for page in seen if kind in page]
            if len(texts) >= 5 and all(text == texts[0] for text in texts):
                expected.setdefault(name.split("/")[2], set()).add(kind)
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.host: set(r.template) for r in templates.host_templates(rows).collect()}
    assert found == expected and found


def test_broken_pages_take_no_longer():
    started = time.monotonic()
    for part in ("<a ", "<a '", "<a \"'>", "<!-- ", "<script>", "<div class='x'>", "</div>", "<", "<p"):
        templates.article(part * (1_000_000 // len(part)), None)
    assert time.monotonic() - started < 60


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert templates.page_articles(spark, str(tmp_path)).count() == 0
