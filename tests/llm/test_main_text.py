"""Main text of hand-written pages (all invented)."""

import pytest

from recordsmith.llm.main_text import extract_main_text, main_text

AROUND = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h1>Site name</h1></header><nav><ul><li><a href="/a">One, two</a><li><a href=/b>Two</a></ul></nav>
<div class="ad">Buy this, that, and more, now, today, at once, please.</div>%s
<div id='comments'><p>First, I disagree, as always, with everything, and at great length, too.</p></div>
<aside><p>More, and more, and more reading.</p></aside><form><p>Your name, please</p><input></form>
<footer>&copy; somebody, 2020</footer></body></html>"""


@pytest.mark.parametrize("article, text", [
    ("<article><h1>A  title</h1><p>One, &amp; two.\n<p>It&#39;s <b>bo</b>ld<br>text</article>", "A title One, & two. It's bold text"),
    ("<article><header><h1>Own header</h1></header><p>Of.</p></article>", "Own header Of."),
    ("<div class=post><h2>Head</h2><p>First paragraph, with words.</p><div><p>Second, with <a href='x>y'>a link</a>, too.</p>"
     "</div><script>document.write('<p>no</p>')</script></div>", "Head First paragraph, with words. Second, with a link, too."),
    ("<main><section><p>Part, one.</p></section><section><p>Part, two, longer, than one.</p></section></main>",
     "Part, one. Part, two, longer, than one."),
    ("<article><p title=O'Brien>Plain<!-- <p>hidden --> words</p><div class='share-tools'>Share</div><p>Last &nbsp; words",
     "Plain words Last words"),
    ("<article><table><tr><td>a<td>b<tr><td>c</table><pre> x\n y </pre></article>", "a b c x y"),
    ("<article><h2 id='side-effects'>Side effects</h2><p>Few.</p><h2 id=related-work class=header>Related work</h2><p>Much.</p>"
     "<section id='discussion'><h2>Discussion</h2><p>We agree.</p></section><div class='related'><a href=/x>Next. One.</a></div>"
     "<table><tr class=header><th id=search>Search<th>Reply</table></article>",
     "Side effects Few. Related work Much. Discussion We agree. Search Reply"),
    ("<div><h2 id='side-effects'>Side effects</h2><p>Some, but few, and mild, as far as we know.</p><div id='discussion'><p>We agree."
     "</p></div><div class=social>Follow us</div></div>",
     "Side effects Some, but few, and mild, as far as we know. We agree."),
])
def test_articles(article, text):
    assert main_text(AROUND % article).startswith(text) and (main_text(AROUND % article) == text or "Last" in text)


@pytest.mark.parametrize("parts", ["<div>%s</div><div>%s</div>", "<div><h2>A</h2><div>%s</div></div><div><h2>B</h2><div>%s</div></div>"])
def test_short_part_beside_a_long_one_without_article_element(parts):
    long = "".join(f"<p>Paragraph {i}, with words, and more words, and a comma, or two.</p>" for i in range(40))
    found = main_text(AROUND % (parts % (long, "<p>That is all.</p>") + "<div><a href=/x>More</a> <a href=/y>Even more</a></div>"))
    assert found.count("Paragraph") == 40 and found.endswith("That is all.")
    assert ("A Paragraph" in found and "B That" in found) == ("<h2>" in parts)


PROSE = "<h1>On tides</h1><p>The sea rises, and falls, twice a day.</p><p>Nobody minds.</p>"


@pytest.mark.parametrize("frame", [
    "<form id='aspnetForm' method=post>%s</form>", "<div class='content no-sidebar'>%s</div>", "<div class='wrap has-sidebar'>%s</div>",
    "<div class='post comments-open'>%s</div>", "<div class='ads-page'><main>%s</main></div>"])
@pytest.mark.parametrize("article", ["%s", "<article>%s</article>", "<div class=text>%s</div>"])
def test_frames_around_the_page(frame, article):
    """Page frames whose tag or class could also name surroundings (invented pages)."""
    menu = "<nav><a href=/>Home</a></nav><div id=sidebar><p>Also read this, and that.</p></div>"
    page = "<body>" + frame % (menu + article % PROSE + "<form><p>Search, please.</p></form>") + "<footer>Imprint</footer>"
    assert main_text(page) == "On tides The sea rises, and falls, twice a day. Nobody minds."


@pytest.mark.parametrize("extra", [
    "<div class='cookie-notice'><p>We use cookies. Please accept them to go on reading, or leave, as you like.</p></div>",
    "<div id='cookie-banner'><p>We use cookies. Please accept them to go on reading, or leave, as you like.</p></div>",
    "<div class='box promo'><p>Only today: our book, with all, really all, of the tides. Buy it now.</p></div>",
    "<div id=comments><ol><li><article class='comment-body'><p>I was there, and it was low, not high. Truly.</p></article></ol></div>"])
@pytest.mark.parametrize("article", ["<article>%s%s</article>", "<article>%s</article>%s", "<div>%s</div>%s"])
def test_notices_adverts_and_comments_that_read_like_prose(extra, article):
    assert main_text("<body>" + article % (PROSE, extra)) == "On tides The sea rises, and falls, twice a day. Nobody minds."


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<html><body></body></html>", ""), ("just text", "just text"), ("<p", "<p"), ("a < b", "a < b"),
    ("<script>never closed", ""), ("<p>one</p>" * 3, "one one one"),
])
def test_odd_pages(page, text):
    assert main_text(page) == text


def test_very_long_and_deep_pages():
    assert len(main_text("<p>word, </p>" * 100_000).split()) == 100_000
    assert main_text("<div>" * 3000 + "deep" + "</div>" * 3000) == "deep"
    assert main_text('<p a="' * 5000) is not None


def test_every_row_has_a_text(spark):
    rows = [(1, "u", "<article>one</article>"), (1, "u", "<article>one</article>"), (None, None, None)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    assert sorted(map(tuple, extract_main_text(pages).collect()), key=str) == [(1, "u", "one"), (1, "u", "one"), (None, None, "")]
    assert extract_main_text(pages.where("page_id > 5")).count() == 0
