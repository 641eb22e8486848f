"""All pages here are made up for the tests."""

import os

from pyspark.sql import functions as F

from layerflow.llm.html_text import main_text, out_of_order, parsed
from layerflow.llm.queries import page_texts


def text(page):
    return "\n".join(words for _, words in parsed(page)[1])


def test_regions_apart_from_the_article():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no";</script></head><body class="no-sidebar">
    <header>Site</header><nav><ul><li><a href=/>Home</a></ul></nav><!-- <p>no</p> --><div class="cookie-notice">We use cookies</div>
    <article><header><h1>A &amp; B</h1></header><p>One <b>bold</b>\n\n word<br>after<p class="ad">Buy<p>2 < 3 &lt;p&gt; &eacute;</p>
    <form><input value=">">Name</form><ul><li>first<li>second</ul><section id="comments"><p>Nice!</p></section></article>
    <aside>More</aside><footer>&copy; x</footer></body>"""
    assert text(page) == "A & B\nOne bold word after\n2 < 3 <p> é\nfirst\nsecond"


def test_pages_without_marked_main_text():
    assert text("<div>Plain</div><div class='side-bar menu'>Home</div>tail <i>end") == "Plain\ntail end"
    assert text("") == text("<p") == text("<nav>a</nav>") == ""


def test_names_do_not_exclude_articles():
    assert text('<main class="with-sidebar sidebar">Story</main>') == text('<article class="post comment">Story</article>') == "Story"
    assert text('<article><p>Run <span class="token comment"># it</span></article>') == "Run # it"
    assert text('<div id="main-title">Headline</div><div class="content no-comments">Story</div>') == "Headline\nStory"
    assert text('<div class="widget"><main>Story</main></div><div>Menu</div>') == text('<div class="widget"><article>Story</article></div>') == "Story"
    assert text('<div>Story</div><div class="comments"><article>Nice!</article></div>') == "Story"


def test_anchors_in_articles_are_text():
    assert text('<article><h2 id="login">Login</h2><section id="discussion">We discuss</section><section id="search"><p>Find</p></section></article>') == "Login\nWe discuss\nFind"
    assert text('<div><h2 class="banner">News</h2>Story</div><div id="login">Name</div>') == "News\nStory"


def test_marked_articles_keep_what_a_host_repeats(spark):
    body = "<p>The first paragraph of all.</p><p>The second one, as long.</p><p>All times are in UTC time.</p>"
    rows = [(i, f"http://mirror.example/{i}", f"<div>Read our terms now</div><article>{body}<p>Copy {i}</p></article>") for i in range(4)]
    found = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"The first paragraph of all.\nThe second one, as long.\nAll times are in UTC time.\nCopy {i}" for i in range(4)}


def test_template_of_a_small_host(spark):
    menu, notice = "<div><ul><li>Home<li>About</ul></div>", "<div>We use cookies here</div>"
    rows = [(i, f"http://small.example/{i}", f"{menu}{notice}<div>Story {i}</div>" + notice * (i == 2)) for i in range(4)]
    rows += [(i, f"http://copies.example/{i}", "<div>The same story everywhere</div>") for i in range(4, 8)]
    found = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story {i}" if i < 4 else "The same story everywhere" for i in range(8)}


def test_classes_keep_their_order_and_nest():
    places, sizes = {1: (10, 0), 2: (10, 1), 3: (20, 0), 4: (20, 1)}, {10: 2, 20: 2}
    assert out_of_order([1, 3, 9, 4, 3, 4, 2], places, sizes) == set()
    assert out_of_order([2, 1, 3, 4], places, sizes) == {10}
    assert out_of_order([1, 3, 2, 4], places, sizes) == {20}


def test_template_blocks_of_a_host_are_removed(spark):
    rows = [(i, f"http://made-up.example/{i}", f"<div>Read our terms</div><div>Story {i}</div><div>Twice</div>" + "<div>Twice</div>" * (i % 2)) for i in range(20)]
    rows += [(100, "http://other.example/", "<div>Read our terms</div>"), (101, None, None), (None, "x", "<p>y</p>"), (None, "x", "<p>y</p>")]
    found = {(r["page_id"], r["url"]): (r["text"], r["n_chars"]) for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3, "http://made-up.example/3"] == ("Story 3\nTwice\nTwice", 19)
    assert found[100, "http://other.example/"] == ("Read our terms", 14)
    assert found[101, None] == ("", 0) and found[None, "x"] == ("y", 1)


def test_every_page_gives_its_article(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    found = page_texts(spark, folder).collect()
    assert len(found) == len(pages)
    for r in found:
        article = pages[r["page_id"]].split("<article>")[1].split("</article>")[0]
        assert r["text"] == text(article) and r["n_chars"] == len(r["text"]) > 0


def test_articles_that_no_tag_marks(spark):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))
    found = {r["page_id"]: r["text"] for r in main_text(pages.withColumn("html", F.regexp_replace("html", "<(/?)article\\b", "<$1div"))).collect()}
    assert found == {r["page_id"]: r["text"] for r in main_text(pages).collect()}
