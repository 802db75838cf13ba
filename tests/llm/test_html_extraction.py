"""Tests for main text extraction and boilerplate removal, using synthetic sites and pages."""

import html
import re

import pytest

from blotter.llm.html_extraction import extract_main_text, page_main_texts
from blotter.llm.page_outline import PageOutline
from tests.llm.made_up import make_corpus_df, generate_text, read_sample_rows
from tests.support import assert_same_rows

ARTICLE_HTML = "<h1>Title</h1><p>The story itself, at some length.</p>"
ARTICLE_BLOCKS = ["Title", "The story itself, at some length."]


def line(seed, num_words=30):
    return " ".join(generate_text(seed, num_words).split())


def make_non_semantic_page(page_number, story_id):
    """Build a page with no semantic markup to distinguish the article from boilerplate."""
    return f"""
        <table><tr><td>Home | Archive | About us<td>
          <div class="x1"><h1>Story {story_id}</h1></div>
          <div class="x2"><h2>Summary</h2><p>{line(story_id)}<div class="x3">Tell a friend</div></div>
        </table>
        <div class="x4">All rights reserved by the owners of this site.
          <div>No. {page_number}</div></div>"""


def run_extraction(spark, rows):
    extracted = extract_main_text(make_corpus_df(spark, rows, "pages")).collect()
    return [(row.page_id, row.text) for row in extracted]


def test_learns_templates_per_host(spark):
    pages = [
        (n, f"https://News.example:{n}/{n}", make_non_semantic_page(n, n))
        for n in range(6)
    ]
    pages += [(6, "https://lone.example/", make_non_semantic_page(6, 6))]
    pages += [
        (n, "https://mirror.example/", f"<div>{ARTICLE_HTML}</div>") for n in (7, 8, 9)
    ]
    texts = dict(run_extraction(spark, pages))
    for page_id in range(6):
        assert texts[page_id] == f"Story {page_id}\n\nSummary\n\n{line(page_id)}"
    assert "Tell a friend" in texts[6]
    assert texts[7] == "\n\n".join(ARTICLE_BLOCKS)


@pytest.mark.parametrize(
    "page",
    [
        f"<title>T</title><style>p{{}}</style><script>'</p>'</script><!-- c -->{ARTICLE_HTML}<![odd]>",
        f"<header><h1>Site</h1></header><nav>Menu</nav>{ARTICLE_HTML}<aside>A</aside><footer>F</footer>",
        f'<div class="ad-slot">Buy</div>{ARTICLE_HTML}<form>Search</form><p id="cookieNotice">Accept</p>',
        f'<article>{ARTICLE_HTML}</article><section id="comments"><article>First!</article></section>',
        f"<div>Unmarked teaser</div><article><header>{ARTICLE_HTML}</header></article>",
        f'<form><div class="has-sidebar"><main>{ARTICLE_HTML}</main><div>Side</div></div></form>',
        f'<ul><li><a href="/">One</a><li><a href="/">Two</a></ul>{ARTICLE_HTML}<p hidden>Unseen</p>',
    ],
)
def test_detects_boilerplate_from_markup(page):
    outline = PageOutline("", page)
    assert [
        text for idx, text in outline.blocks if not outline.regions[idx].doubtful
    ] == ARTICLE_BLOCKS


def test_decodes_entities_and_normalizes_whitespace():
    page = (
        "<p><b>A &amp;\n B&#233;<br>c<i>d</i><p> </p><li>one<li>two</ul>tail &lt;p&gt;"
    )
    blocks = [text for _, text in PageOutline("", page).blocks]
    assert blocks == ["A & Bé cd", "one", "two", "tail <p>"]


def test_handles_edge_case_rows(spark):
    long_page = "<div>" * 3000 + "<p>word" * 20_000
    rows = [(1, None, None), (2, "http://[", ""), (None, "no url", "bare text")]
    rows += [(4, "//a", long_page)] + [
        (5, "http://b.example", "<nav>only a menu</nav>")
    ] * 2
    expected = [
        (1, ""),
        (2, ""),
        (None, "bare text"),
        (4, "\n\n".join(["word"] * 20_000)),
    ]
    assert_same_rows(run_extraction(spark, rows), [*expected, (5, ""), (5, "")])


def test_handles_empty_input(spark):
    assert run_extraction(spark, []) == []


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_sample_rows(sample_dir, "pages"):
        blocks = re.split(
            "<p>|<h1>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        normalized = (
            " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, normalized))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_main_texts(spark, sample_dir).collect(), expected)
