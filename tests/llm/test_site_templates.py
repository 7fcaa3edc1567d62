"""Test main text extraction on synthetic pages, with and without semantic markup."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from callstrata.llm.corpus import read_table
from callstrata.llm.markup import read_outline
from callstrata.llm.queries import page_texts
from callstrata.llm.site_templates import extract_main_text
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def extract_content_blocks(page):
    outline = read_outline(page)
    return [outline.blocks[index] for index in outline.content()]


def extract_page_texts(spark, pages):
    rows = [(page_id, url, page) for page_id, (url, page) in enumerate(pages)]
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(make_df(spark, rows, PAGES_SCHEMA)), "page_id", "text"
        )
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p><b>o</b>ne\n two<br>three<P>&lt;four&gt; &amp;amp; &#233;</p>",
            ["one two three", "<four> &amp; é"],
        ),
        ("1 < 2", ["1 < 2"]),
        (
            '<title>t</title><script>"</p><p>x"</SCRIPT ><!-- <p>c --><p title="a>b">kept<style>p{}',
            ["kept"],
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table></div>f",
            list("abcdef"),
        ),
        (
            "<header>x</header><nav>x</nav><p>a</p><aside>x</aside><form>x</form><footer>x",
            ["a"],
        ),
        (
            '<div class="top-ad">x</div><div id=cookieNotice>x</div><p class="read">a</p><p hidden>x',
            ["a"],
        ),
        (
            '<p>one <span class="ad">x</span>two <a class="x" href="/menu">three</a></p>',
            ["one two three"],
        ),
        ('<p>one <span class="ad"><span>x</span> x</span>two</p>', ["one two"]),
        (
            'x<article><header><h1>a</h1></header>b<div id="comments"><article>x</article></div></article>',
            ["a", "b"],
        ),
        (
            '<body class="nav-open"><form><div class="sidebar-layout"><main>a</main>x</div></form>',
            ["a"],
        ),
        (
            '<div class="has-sidebar"><p>a</p><div role="navigation">x</div></div>',
            ["a"],
        ),
        (
            '<p><a href="/">Other story</a> »</p><p>see <a href="/">this</p><p>b</p>',
            ["see this", "b"],
        ),
        ('<p>x</p><div class="wide post-body"><p><a href="/">a</a></p></div>', ["a"]),
        ("<nav>only furniture</nav>", []),
    ],
)
def test_extracts_content_blocks_from_markup(page, blocks):
    assert extract_content_blocks(page) == blocks


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>pa",
                "</",
                "li",
                "nav",
                " class=ad",
                '="',
                "<!--",
                "&#9",
                "9" * 5000,
                "x ",
            ]
        )
    )
)
def test_arbitrary_input_parses_to_normalised_non_empty_blocks(fragments):
    assert all(
        block == " ".join(block.split()) != ""
        for block in extract_content_blocks("".join(fragments))
    )


def test_parses_deeply_nested_and_unclosed_markup_in_linear_time():
    assert len(extract_content_blocks("<div>a" * 50_000)) == 50_000
    assert (
        extract_content_blocks("<nav>a" * 50_000)
        == extract_content_blocks("<a b='" * 50_000)
        == []
    )


def test_removes_per_host_boilerplate_without_semantic_markup(spark):
    def make_page(story):
        return f"<div><div>Home</div><div>News</div></div><div><p>{story}</p><p>Follow us</p></div><p>Imprint</p>"

    stories = [
        f"story {index}" + "</p><p>a common quote" * (index >= 5) for index in range(8)
    ]
    pages = [
        (f"https://user@Site.example:80/{index}", make_page(story))
        for index, story in enumerate(stories)
    ]
    *same_host_texts, other_host_text = extract_page_texts(
        spark, [*pages, ("http://other.example/", make_page("alone"))]
    )
    assert same_host_texts == [story.replace("</p><p>", "\n\n") for story in stories]
    assert other_host_text == "Home\n\nNews\n\nalone\n\nFollow us\n\nImprint"


def test_duplicate_and_revised_articles_are_not_treated_as_boilerplate(spark):
    duplicates = [("http://a.example/", "<p>one</p><p>two</p>")] * 5
    story = "<article><p>story</p><p>update {}</p><div>Print</div></article>"
    revisions = [("http://b.example/", story.format(n)) for n in range(5)]
    assert extract_page_texts(spark, duplicates + revisions) == ["one\n\ntwo"] * 5 + [
        f"story\n\nupdate {n}" for n in range(5)
    ]


def test_preserves_edge_case_rows(spark):
    rows = [(None, "no url", "<p>é😀"), (1, None, "text"), (1, None, "text")]
    rows += [(2, "http://a/", None), (3, "http://a/", "")]
    extracted_df = extract_main_text(
        with_conflicting_columns(
            make_df(spark, [*rows, (4, "//a", "<p>word" * 100_000)], PAGES_SCHEMA)
        )
    )
    assert collect_sorted_rows(extracted_df, "page_id", "url", "n_chars") == [
        (None, "no url", 2),
        (1, None, 4),
        (1, None, 4),
        (2, "http://a/", 0),
        (3, "http://a/", 0),
        (4, "//a", 599_998),
    ]
    assert extract_main_text(make_df(spark, [], PAGES_SCHEMA)).count() == 0


def test_extracts_article_text_from_sample(spark, sample):
    def extract_article_text(page):
        body = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        fragments = re.split("</?(?:p|h1)>", re.sub("</?br?>", "", body))
        return "\n\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )

    pages = collect_sorted_rows(read_table(spark, sample, "pages"), "page_id", "html")
    assert collect_sorted_rows(page_texts(spark, sample), "page_id", "text") == [
        (page_id, extract_article_text(page)) for page_id, page in pages
    ]
