"""Main text of pages whose parts are known."""

import re
from html import unescape

import pytest

from reelsense.llm import page_text
from reelsense.sources.tables import read_table

SHAPE = "page_id long, url string, html string, text string, host string"


def page(paragraphs, extra="", comments=0):
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    replies = f"<section class='user-comments'>{'<div><p>Nice one!</p></div>' * comments}</section>" if comments else ""
    return (f"<!DOCTYPE html><html><head><title>T</title><style>p{{x:1}}</style><script>var a='</p>';</script></head><body class='page ad-free'>"
            f"<header>Site</header><nav><ul><li><a href=/>Home</a><li>More</ul></nav><div class='cookie-notice'>We use cookies</div>{extra}"
            f"<article><h1>A &amp; B</h1>{body}</article>{replies}<aside>Also read</aside><form><label>Mail</label></form><footer>End</footer></body></html>")


def test_article_without_its_surroundings(spark):
    rows = [
        (1, "https://a.example/1", page(["One  <b>bo</b>ld\n word", "Two<br>lines"])),
        (2, "https://a.example/2", page(["Only"], extra="<div class=ad>Buy!</div>", comments=3)),
        (3, "https://A.example/3?q=1", page(["x", "x", "", "&lt;tag&gt; &eacute;"], comments=1)),
        (4, "https://b.example/1", "<div><p>No article<p>here</div><div id=footer>No</div>"),
        (5, None, None), (6, "", ""), (7, "not an address", "plain text &amp"), (8, "https://a.example/8", "<article><p>cut of"),
        (1, "https://a.example/1", page(["One  <b>bo</b>ld\n word", "Two<br>lines"])),
        (9, "https://c.example/", "<article>" + "<div>" * 3000 + "deep" + "<p>para" * 3000),
    ]
    pages = spark.createDataFrame([(*r, "t", "h") for r in rows], SHAPE)
    found = page_text.extract_text(spark, pages).collect()
    assert len(found) == len(rows)
    texts = {r["page_id"]: r["text"] for r in found}
    assert texts == {1: "A & B\nOne bold word\nTwo lines", 2: "A & B\nOnly", 3: "A & B\nx\nx\n<tag> é", 4: "No article\nhere", 5: "", 6: "",
                     7: "plain text &", 8: "cut of", 9: "\n".join(["deep"] + ["para"] * 3000)}
    assert all(r["n_chars"] == len(r["text"]) for r in found)
    assert page_text.extract_text(spark, pages.limit(0)).count() == 0


def texts_of(spark, pages):
    """Main texts of (address, page) pairs, in their order."""
    table = spark.createDataFrame([(i, url, html, "t", "h") for i, (url, html) in enumerate(pages)], SHAPE)
    return [r["text"] for r in page_text.extract_text(spark, table).orderBy("page_id").collect()]


def test_a_host_with_several_templates(spark):
    pages = [("https://a.example/1", page(["One"])), ("https://a.example/2", "<nav>Menu</nav><div><p>No article</div>"),
             ("https://a.example/3", "<main><p>Main</main><p>Other"), (None, page(["Two"])), (None, "<p>No address")]
    assert texts_of(spark, pages) == ["A & B\nOne", "No article", "Main", "A & B\nTwo", "No address"]


def test_names_on_and_around_an_article_do_not_exclude_it(spark):
    pages = ["<article class='post tag-social'><p>One</article>", "<main class='no-comments'><p>Two</main>",
             "<div class='site has-sidebar'><article><p>Three</article></div>", "<div class='site sidebar'><article class=social><p>Four</article></div>",
             "<div class='has-sidebar'><p>Five</div><div class='x sidebar'>No</div>",
             "<article><p>Six<div class=share>No</div></article><div class=comments><article class=comment>No</article></div>"]
    assert texts_of(spark, [(f"https://{i}.example/", p) for i, p in enumerate(pages)]) == ["One", "Two", "Three", "Four", "Five", "Six"]


def test_text_that_all_pages_of_a_host_have_is_template(spark):
    """The elements have no telling names here; copies of a page are no evidence."""
    menu = "<div><ul><li>Home<li>About</ul></div><div><b>We use cookies</b></div>"
    own = [["One"], ["Two", "Three"], ["Four"], ["Five"], ["Six", "Seven", "Eight"]]
    pages = [("https://a.example/", f"{menu if n else menu + '<h4>Sale</h4>'}<section>{''.join(f'<p>{t}' for t in texts)}</section><div>Imprint</div>")
             for n, texts in enumerate(own)]
    pages += [("https://b.example/", "<p>Copy<p>of a page")] * 6
    pages += [("https://c.example/", f"<article><p>Own {n}<p>Read more</article>") for n in range(5)]
    found = texts_of(spark, pages)
    assert found == ["Sale\nOne", "Two\nThree", "Four", "Five", "Six\nSeven\nEight"] + ["Copy\nof a page"] * 6 + [f"Own {n}\nRead more" for n in range(5)]


@pytest.mark.parametrize("pages", [1, 3, 4, 100])
def test_an_article_is_the_same_however_many_pages_its_host_has(spark, pages):
    """Headings and lines that recur on all pages stay, in article elements and in nameless ones."""
    recipe = "<h2>Ingredients</h2><ul><li>Salt<li>Item {0}</ul><h2>Steps</h2><p>Stir {0}<p>Enjoy!"
    articles = [("https://a.example/", f"<div>Menu</div><article>{recipe.format(n)}</article><div>Imprint</div>") for n in range(pages)]
    nameless = [("https://b.example/", f"<div>{recipe.format(n)}</div>") for n in range(pages)]
    expected = "Ingredients\nSalt\nItem {0}\nSteps\nStir {0}\nEnjoy!"
    assert texts_of(spark, articles + nameless) == [expected.format(n) for n in range(pages)] * 2


def test_sample_pages(spark, root):
    """In the sample pages the article element holds all main text and has no nested blocks."""
    pages = read_table(spark, f"{root}/odd", "pages")
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(spark, pages).collect()}
    for row in pages.collect():
        article = re.search(r"<article>(.*?)(</article>|\Z)", row["html"] or "", re.S)
        parts = re.split(r"</?(?:p|h1)>", article[1]) if article else []
        blocks = [" ".join(unescape(re.sub(r"<[^>]*(>|\Z)", "", p.replace("<br>", " "))).split()) for p in parts]
        assert found[row["page_id"]] == "\n".join(b for b in blocks if b)


def test_a_wrapper_covers_optional_and_repeated_parts():
    one = [(i, False) for i in page_text.folded(["h", "h#", "p", "p#", "f"])]
    two = [(i, False) for i in page_text.folded(["h", "h#", "ad", "ad#", "p", "p#", "p", "p#", "p", "p#", "f"])]
    assert page_text.aligned(one, two) == [("h", False), ("h#", False), ("ad", True), ("ad#", True), ("( p p# )+", False), ("f", False)]


def test_parts_stay_small_on_a_host_with_many_patterns(spark):
    patterns = spark.range(20_000).selectExpr("'a.example' AS host", "concat('p', id) AS pattern")
    sizes = [r["count"] for r in page_text.in_parts(patterns).groupBy("host", "part").count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) < 3 * page_text.FAN_IN


def test_one_wrapper_after_several_rounds(spark):
    pages = [(i, "https://a.example/", "".join(f"<h{1 + (i >> bit) % 2}>x</h{1 + (i >> bit) % 2}>" for bit in range(7)), "t", "h") for i in range(128)]
    wrappers = page_text.infer_wrappers(spark, spark.createDataFrame(pages, SHAPE)).collect()
    assert [r["host"] for r in wrappers] == ["a.example"]
