"""Archive round trips and page texts; all pages are made up for the tests."""

import hashlib
import time

import pytest

from driftwood.llm.pages import extract_pages, main_text, match_trees, parse
from driftwood.llm.warc import archive_round_trip

PAGE = """<html><head><title>t</title></head><body><header>Site</header><div class="cookie-notice">We use cookies</div><div id=main>
<div class="story"><h1>Head {0}</h1><p>{1} &amp; more<br>line&nbsp;two<p>Second {0}<ul><li>a{0}<li>b{0}</ul><p class=x>Read our terms</p></div>
<section class="comments"><p>Nice {0}</p></section></div><aside>Side {0}</aside><script>var a="</p>"</script><footer>f</footer></body></html>"""


def test_archives_return_every_page(spark):
    tricky = "x\r\n\r\nWARC/1.1\r\n\n" * 90
    pages = [(1, "http://a/b c", tricky), (2, None, tricky), (7, "u\nv", tricky), (3, "u", None), (5, "u", "\r\n\r\n"), (6, "u", "é\n"), (8, "u", "a" * 999), (9, "u", "a" * 999), (10, "u", "a" * 1000), (11, "u", "a" * 1000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in archive_round_trip(frame).collect()}
    original = {1: 7, 2: 7, 10: 11}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        kind = "revisit" if page_id in original else "response"
        assert found[page_id] == (len(payload), hashlib.sha1(payload).hexdigest(), kind, original.get(page_id))
    assert archive_round_trip(frame.limit(0)).count() == 0


def test_wrapper_leaves_the_article(spark):
    pages = [(i, f"http://host/{i}", PAGE.format(i, f"text{i} " * 40)) for i in range(10)]
    pages += [(50, None, None), (51, "no address", ""), (52, "http://one/", "<p>a<p>b  c<script>x</script><!-- d --> 1 < 2")]
    found = {r.page_id: r for r in extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for number in range(10):
        assert found[number].text == f"Head {number}\n{f'text{number} ' * 40}& more line two\nSecond {number}\na{number}\nb{number}"
    assert (found[50].text, found[51].text, found[52].text, found[52].n_chars) == ("", "", "a\nb c 1 < 2", 11)


def test_tree_matching_counts_shared_nodes():
    one, two = parse("<div><p>a</p><p>b</p><ul><li>c</ul></div>"), parse("<div><p>a</p><ul><li>c<li>d</ul></div>")
    assert match_trees(one, two)[0] == 5


@pytest.mark.parametrize("html, text", [
    ('<body class="single no-sidebar"><article>A b</article><div class="sidebar">no</div></body>', "A b"),
    ('<article><div class="article-header"><h1>Head</h1></div><p>Body</div></article>', "Head\nBody"),
    ("<div><article>One</article><article>Two</article></div>", "One\nTwo"),
    ("<p title=it's>A</p><p title='x > y'>B</p>", "A\nB"),
    ("<font>" * 1500 + "deep" + "<p>er", "deep\ner"),
    ("text <a href='", "text"),
    ("", ""),
])
def test_odd_pages(html, text):
    assert main_text(html, []) == text


def test_long_broken_pages_take_linear_time():
    began = time.process_time()
    assert main_text("<a " * 300_000, []) == main_text("<!-" * 300_000, []) == ""
    assert main_text("<p a='" * 50_000 + "x" * 1_000_000, []) == ""
    assert time.process_time() - began < 10


def test_template_is_learned_not_named(spark):
    # Nothing but its repetition tells the second paragraph from the article's.
    page = "<html><body><div class='x{}'><p>{}</p><p>Always here, on every page.</p></div></body></html>"
    pages = [(i, f"http://host/{i}", page.format(i, f"text{i} " * 20)) for i in range(6)]
    # One article under many addresses stays whole, and so do hosts with a single page.
    pages += [(10 + i, f"http://copies/{i}", "<div><p>The same long article everywhere.</p><p>The end.</p></div>") for i in range(6)]
    pages += [(20, "http://alone/", page.format(0, "text"))]
    found = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(6)] == [f"text{i} " * 19 + f"text{i}" for i in range(6)]
    assert {found[10 + i] for i in range(6)} == {"The same long article everywhere.\nThe end."}
    assert found[20] == "text\nAlways here, on every page."
