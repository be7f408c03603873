from pyspark.sql import functions as F

from marquee.llm import jobs
from marquee.llm.site_text import extract_text, main_text, read_page

PAGE = """<!DOCTYPE html><html><head><title>No</title></head><body><div class="cookie-notice">No</div><header>No</header>
<nav><ul><li>No</ul></nav><article><h1>Title &amp; more</h1><p>One <a href="x>y">two</a>,<br>three&nbsp;four<p>Five <b>six
<span class=ad>No</span><ul><li>a<li>b</ul><form>No<input></form><div id="comments"><p>No</div></article>
<script>if (a < b) "</div>No"</script><aside>No</aside>No<footer>&copy; No</footer>"""


def test_article_without_the_rest():
    assert main_text(PAGE) == "Title & more\nOne two, three four\nFive six\na\nb"


def test_pages_that_mark_no_article_keep_their_text():
    assert main_text("<body><div>One</div>two < 3<p>Three</body>") == "One\ntwo < 3\nThree"
    assert main_text("plain") == "plain"


def test_classes_that_only_mention_a_sidebar_or_header_keep_the_text():
    for name in ("layout no-sidebar", "content has-sidebar", "entry-header"):
        assert main_text(f'<div class="{name}"><h1>Title</h1><p>Text</div>') == "Title\nText"
    for name in ("sidebar", "x site-footer", "cookie-notice", "related-posts", "widget-2"):
        assert main_text(f'<div class="{name}">No</div><p>Text') == "Text"


def test_no_class_removes_what_holds_the_article():
    for tag in ("article", "main"):
        page = f'<div class="sidebar">No<{tag}><header class="header">Title</header><p>Text<div class="share">No</div></{tag}></div>No'
        assert main_text(page) == "Title\nText"
    teaser = '<div class="related"><article>Other</article></div>'
    assert main_text(f"<article>Text</article>{teaser}") == "Text"
    assert main_text(f"<p>Whole text</p>{teaser}") == "Whole text"


def test_broken_markup():
    for html in (None, "", "<", "<!--", "<p", "<a href='", "</div></p>", "<script>x"):
        assert main_text(html) in ("", "<")
    assert main_text("<div>" * 50_000 + "deep") == "deep"
    assert main_text('<p class="x>One</p><p>Two</p>').endswith("Two")
    assert len(main_text("word " * 500_000)) == 2_499_999


def test_what_a_site_repeats_goes(spark):
    box = "<div>Read our app</div>"
    pages = [(i, "http://a.org/x", f"{box}<p>Text {i}</p>") for i in range(8)]
    # The same page at many addresses stays whole, and so does the box on a host that shows it once.
    pages += [(i, "http://b.org/x", "<div>Copied story</div>") for i in range(10, 30)] + [(40, "http://c.org", box), (41, None, None)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "id int, url string, html string, text string")
    found = {r.id: r.text for r in extract_text(table, ["id"], "url", "html").collect()}
    assert [found[i] for i in range(8)] == [f"Text {i}" for i in range(8)]
    assert {found[i] for i in range(10, 30)} == {"Copied story"}
    assert found[40] == "Read our app" and found[41] == ""
    assert extract_text(table.limit(0), ["id"], "url", "html").collect() == []


def test_a_box_on_few_pages_of_a_large_host_goes(spark):
    pages = [(i, "http://a.org/x", f"{'<div>Read our app</div>' if i < 6 else ''}<p>Text {i}</p>") for i in range(200)]
    found = extract_text(spark.createDataFrame(pages, "id int, url string, html string"), ["id"], "url", "html")
    assert {r.id: r.text for r in found.collect()} == {i: f"Text {i}" for i in range(200)}


def test_equal_subtrees_have_equal_hashes():
    (a, *_), (b, *_), (c, *_) = (read_page(h)[1] for h in ("<div>x<p>y</div>", "<p>1</p><div> x <p>y</p></div>", "<div>x y</div>"))
    assert a[0] == b[0] != c[0]


def words(text):
    return set(text.split())


def test_shapes_alone_find_menus_and_adverts(spark, sf01):
    pages = spark.read.parquet(f"{sf01}/pages.parquet")
    known = {r.page_id: r.text for r in jobs.page_texts(spark, sf01).collect()}
    hosts = {r.host: r["count"] for r in pages.groupBy(F.expr("lower(regexp_extract(url, '://([^/?#]*)', 1))").alias("host")).count().collect()}
    parts = F.expr("regexp_extract(html, '(?s)<nav>(.*?)</nav>', 1)"), F.expr("regexp_extract(html, '(?s)<article>(.*)</article>', 1)")
    html = {r.page_id: r for r in pages.select("page_id", "url", *[c.alias(n) for c, n in zip(parts, ("nav", "article"))]).collect()}
    found = {r.page_id: r.text for r in extract_text(pages, ["page_id"], "url", "html", marks=False).collect()}
    large = [i for i, r in html.items() if hosts[r.url.split("://")[1].split("/")[0].split("?")[0].split("#")[0].lower()] >= 12]
    assert len(large) > 50
    exact = sum(found[i] == known[i] for i in large)
    assert exact > 0.9 * len(large)
    # Whatever else stays, no article loses a word.
    assert all(words(known[i]) <= words(found[i]) for i in html)


def test_shapes_do_not_take_articles_apart(spark):
    # Made-up sites: articles cut into boxes of one shape, and articles with lists like those of the menu.
    boxes = [(i, "http://a.org", "".join(f"<div class=part><p>Part {i} {j} {'long ' * 30 * (j == 0)}</p></div>" for j in range(4))) for i in range(9)]
    menu = "<div class=top><ul><li>{0} a<li>{0} b</ul></div>"
    lists = [(i, "http://b.org", f"{menu.format(i)}<div><p>{f'text {i} ' * 50}</p><ul><li>one {i}<li>two {i}</ul></div>") for i in range(10, 19)]
    rows = spark.createDataFrame(boxes + lists, "id int, url string, html string")
    found = {r.id: r.text for r in extract_text(rows, ["id"], "url", "html").collect()}
    assert all(f"Part {i} {j}" in found[i] for i in range(9) for j in range(4))
    assert all(found[i].endswith(f"one {i}\ntwo {i}") and found[i].startswith("text") for i in range(10, 19))
