import random
import time

import pytest

from riskline.llm import main_text

# Invented pages.
ARTICLE = """<!doctype html><html><head><title>T</title><style>p{}</style><script>var t="</article>";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
<div class="page with-sidebar"><article class="post"><header><h1>Title &amp; more</h1></header><p>One  &eacute;&#8364;
 two<br>three<p>Second <b>bold</b> text<div class="ad">Buy!</div><aside>See also</aside><ul><li>first<li>second</ul>
<form>Mail <input name=x></form><figure><img src=x><figcaption>Caption</figcaption></figure><p hidden>Secret</p>a &lt;tag&gt;
<section id="comments"><article><p>Nice!</p></article></section><footer>By me</footer></article></div>
<footer>&copy; Site</footer>"""


def test_article():
    text = main_text.main_text(main_text.blocks(ARTICLE), [])
    assert text.split("\n") == ["Title & more", "One é€ two three", "Second bold text", "first", "second", "Caption", "a <tag>"]


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain <b>words", "plain words"), ("<p>a</p><!-- <p>x</p> --><p>b &notanentity; &#0;", "a\nb ¬anentity; �"),
    ("<main><p>m</p><article>n</article></main>", "n"), ("<main><p>m</p></main><p>o", "m"), ("<div role='main'>m</div><p>o", "m"),
    ("<article></article><p>o", ""), ("</p></div>x", "x"), ("<script>if (a<b) {}", ""), ("<p>" + "x " * 200_000, " ".join(["x"] * 200_000))])
def test_odd_pages(html, text):
    assert main_text.main_text(main_text.blocks(html), []) == text


@pytest.mark.parametrize("html", [
    '<article class="post comments-open"><p>kept</p></article>', '<article class="tag-navy"><p>kept</p></article>',
    '<article class="related"><p>kept</p></article>', '<main id="search"><p>kept</p></main>',
    '<article><section id="related-work"><p>kept</p></section></article>', '<article><h2 id="Social_impact">kept</h2></article>',
    '<article><h2 id="comments">kept</h2></article>', '<article><section id="discussion">kept</section></article>'])
def test_names_that_only_resemble_hints(html):
    assert main_text.main_text(main_text.blocks(html), []) == "kept"


@pytest.mark.parametrize("name", ["ad", "ad-slot-2", "relatedPosts", "site-footer", "nav_links", "comment-list", "cookie-notice", "c-share__buttons"])
def test_names_of_what_stands_beside_an_article(name):
    assert main_text.main_text(main_text.blocks(f"<article><p>kept</p><div class='x {name}'>gone</div></article>"), []) == "kept"


@pytest.mark.parametrize("html", [
    "<html><head><title>T</title><body><article>kept</article>", "<head><meta x><title>T</title><article>kept</article>", "<head><title>T</title>kept",
    "<article>kept<![foo[x]]></article>", "<![CDATA[x]]><article>kept", "<article>kept</article><![if x",
    '<article>kept<p class="notice">gone</article>', '<article>kept<p class="site-notice">gone</article>', '<article>kept<p class="alert alert-warning">gone</article>',
    '<main><article>kept</article><article class="comment">gone</article></main>', '<article>kept</article><article id="reply-list">gone</article>'])
def test_open_heads_odd_sections_notices_and_comments(html):
    assert main_text.main_text(main_text.blocks(html), []) == "kept"


def test_broken_pages_never_fail_or_stall():
    rng = random.Random(6)
    pieces = ["<", ">", "</", "<!", "<![", "]]>", "<!--", "-->", "<?", "&", "&#", ";", "\"", "'", "=", " ", "a", "p", "article", "head", "title", "script",
              "textarea", "<p>", "<article>", "</article>", "<head>", "<title>", "<script>", "</script>", "DOCTYPE", "[", "x", "\n", "\x00", "é"]
    for _ in range(20_000):
        main_text.blocks("".join(rng.choice(pieces) for _ in range(rng.randint(1, 25))))
    began = time.process_time()
    main_text.blocks("<i>" * 40_000 + "</b>" * 40_000)
    assert time.process_time() - began < 10


def test_repeated_text_of_a_host_goes(spark):
    boiler = "<div>All rights reserved by the great example company</div>"
    rows = [(i, "http://a.com/", f"<body>{boiler}<div>Unique words number {i} stand here on page {i} alone</div>{boiler}") for i in range(5)]
    rows += [(9, "http://b.com/", f"<body>{boiler}<p>x</p>"), (10, "http://a.com/", None), (11, None, f"<article>{boiler}</article>"),
             (12, "http://a.com/", f"<article>{boiler}</article>")]
    rows += [rows[0], (13, *rows[0][1:])]
    pages = spark.createDataFrame([(*r, "own") for r in rows], "page_id long, url string, html string, text string")
    found = [(r.page_id, r.text) for r in main_text.extract(pages).collect()]
    company = "All rights reserved by the great example company"
    expected = [(i, f"Unique words number {i} stand here on page {i} alone") for i in [*range(5), 0]]
    expected += [(9, f"{company}\nx"), (10, ""), (11, company), (12, company), (13, expected[0][1])]
    assert sorted(found) == sorted(expected)
    assert main_text.extract(pages.limit(0)).count() == 0


def test_variants_of_a_page_keep_their_text(spark):
    """Invented pages: an article with different adverts, alone on its host and among other pages."""
    def words(name, n):
        return " ".join(f"{name}{i}" for i in range(n))

    menu = f"<div>{words('menu', 60)}</div>"
    rows = [(i, "http://two.com/", f"<div>{words('story', 80)}</div><div>{words(f'advert{i}x', 8)}</div>") for i in range(2)]
    rows += [(i, "http://many.com/", f"{menu}<div>{words('story', 80)}</div><div>{words(f'advert{i}x', 8)}</div>") for i in range(10, 14)]
    rows += [(i, "http://many.com/", f"{menu}<div>{words(f'page{i}x', 30)}</div>") for i in range(20, 50)]
    found = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in (0, 1, *range(10, 14)):
        assert found[i] == f"{words('story', 80)}\n{words(f'advert{i}x', 8)}"
    for i in range(20, 50):
        assert found[i] == words(f"page{i}x", 30)
