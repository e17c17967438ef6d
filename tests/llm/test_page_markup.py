"""What markup keeps and drops, on pages made up here."""

from __future__ import annotations

import re

import pytest

from hearthgrid.llm.maintext import main_text, page_blocks
from hearthgrid.sources.tables import read_table

CASES = {
    "attributes whose names only end alike": (
        '<article><p data-id="search">Kept.</p><p data-role=menu>Too.</p></article>', "Kept.\nToo."),
    "marks inside a quoted value": ('<p title="a class=ad b">Kept.</p>', "Kept."),
    "elements that end themselves": ("<article>One <svg width='1'/> two<p>three</p></article>", "One two\nthree"),
    "elements with drawings": ("<article>One <svg><text>no</text></svg> two</article>", "One two"),
    "elements that never end": ("<article>One <object>two<p>three</article>", "One\ntwo\nthree"),
    "headlines in an article's header": (
        '<header>Site</header><article><header><h1>Title</h1></header><div class="entry-header">By A</div>'
        "<p>Text</p><footer>tags</footer></article>", "Title\nBy A\nText"),
    "comments": (
        '<article><p>Text</p><div class="reader-comments">no</div><section id="post-comments"><article class='
        '"comment">no</article></section></article><article class="comment">no</article>', "Text"),
    "adverts": ('<article><div class="ad-banner-top">no</div><p class="big ads_2">no</p><p>Text</p></article>', "Text"),
    "names that describe a page": (
        '<body class="has-sidebar no-comments"><article class="post comments-open"><p class="ad-free">A</p>'
        '<div class="search-results">B</div></article></body>', "A\nB"),
}


@pytest.mark.parametrize("case", CASES)
def test_markup(case):
    page, text = CASES[case]
    assert "\n".join(b.text for b in page_blocks(page)) == text


def test_pages_match_a_plain_version(spark, sf001):
    """The articles of the given pages hold no asides, so their text is what
    is left between tags."""
    from html import unescape

    pages = read_table(spark, sf001, "pages")
    got = {r.page_id: r.text for r in main_text(pages).collect()}
    for page_id, _, page in pages.select("page_id", "url", "html").collect():
        article = re.search(r"<article>(.*)</article>", page or "", re.S)
        if article:
            lines = re.split(r"</?(?:p|h1|h2|h3|div|ul|li|blockquote)\b[^>]*>", article[1])
            plain = [" ".join(re.split(r"[\x20\x09-\x0d]+", unescape(
                re.sub(r"<br[^>]*>", " ", line) if "<" in line else line))).strip(" ") for line in lines]
            assert got[page_id] == "\n".join(filter(None, (re.sub(r" +", " ", re.sub(
                r"<[^>]*>", "", p)).strip(" ") for p in plain)))
