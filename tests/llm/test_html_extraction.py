"""Test that extraction returns the full article without boilerplate across page layouts. The pages are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from beatwatch.llm import jobs
from beatwatch.llm.__main__ import main
from beatwatch.llm.html_extraction import extract_main_text, extract_page_text
from tests.llm.support import (
    preserves_clashing_columns,
    physical_plan,
    read_stored_rows,
    with_clashing_columns,
)

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower town was under water. Nobody was hurt, the mayor said."
SECOND_PARAGRAPH = "Crews worked until noon, pumping out cellars, clearing drains and moving cars. The bridge, though, is shut."
BODY = f"<p>{FIRST_PARAGRAPH}</p><h2>Repairs</h2><ul><li>Sand<li>Pumps</ul><p>{SECOND_PARAGRAPH}<p>Ends."
ARTICLE_HTML = f"<h1>Flood</h1>{BODY}"
EXPECTED = f"Flood {FIRST_PARAGRAPH} Repairs Sand Pumps {SECOND_PARAGRAPH} Ends."
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{i}">Another story, number {i}.</a></li>' for i in range(30)
    )
    + "</ul>"
)
COMMENTS_HTML = (
    "<p>I was there, and let me tell you, it was wet. Very wet, in fact, and cold, too. Never, I say.</p>"
    * 9
)
HTML_FRAGMENTS = [
    *"<>/=\"'& x",
    "<p>",
    "</p>",
    "<div",
    "</div>",
    "<li>",
    "<td>",
    "<a href",
    "</a>",
    "<b>",
    "</b>",
]

LAYOUTS = {
    "semantic": f"<header><h1>Daily</h1><nav>{LINKS}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><article>{COMMENTS_HTML}</article></section></main><aside>{COMMENTS_HTML}</aside><footer>Us.</footer>",
    "classes": f'<div class="site-header"><h1>Daily</h1></div><div class="cookie-bar">We use cookies, sorry.</div>'
    f'<div class="post">{ARTICLE_HTML}</div><div class="sidebar">{COMMENTS_HTML}</div><div class="userComments">{COMMENTS_HTML}</div>',
    "meaningless names": f'<div class="a">{LINKS}</div><div class="b"><div class="c">Buy now, pay later!</div>'
    f'<div class="d"><h1>Flood</h1><div class="e">{BODY}</div></div></div><div class="f"><p>(c) Us, 2020.</p></div>',
    "bare divs": f"<div><div>{LINKS}</div><div>{ARTICLE_HTML}</div><div><p>About us.</p></div></div><div>(c) Us, 2020.</div>",
    "table": f"<table><tr><td colspan=2>The Daily<tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td>(c) Us, 2020.</table>",
    "no container": f"<nav>{LINKS}</nav>{ARTICLE_HTML}<div>(c) Us, 2020.</div>",
    "wrapped in a form": f'<form><div class="has-sidebar">{ARTICLE_HTML}<div class="sidebar">More.</div></div></form>',
    "furniture within": f"<article><header><h1>Flood</h1></header><div class='ad'>Buy!</div>{BODY}{LINKS}"
    f"<form><label>Mail</label><button>Go</button></form><div class=comments>{COMMENTS_HTML}</div></article>",
    "long neighbour": f"<div class=x>{COMMENTS_HTML}</div><article>{ARTICLE_HTML}</article>",
    "unmarked comments": f"<div class=x>{ARTICLE_HTML}</div>"
    + "<div class=y><p>So wet, and cold. No more!</p></div>" * 40,
    "blog theme": f'<div class="post has-comments"><header class="entry-header"><h1>Flood</h1></header>'
    f'<div class="entry-content">{BODY}</div></div><ol class="commentlist"><li>{COMMENTS_HTML}</ol>',
    "wrapped paragraphs": f"<div id=x><h1>Flood</h1><div><p>{FIRST_PARAGRAPH}</div><div><h2>Repairs</h2><p>Sand Pumps</div>"
    f"<div><p>{SECOND_PARAGRAPH}</div><div><p>Ends.</div></div><div id=y>(c) Us, 2020.</div>",
    "line breaks in a cell": f"<table><tr><td>The Daily<tr><td>{EXPECTED.replace('. ', '.<br>')}<tr><td>Us.</table>",
    "teasers": f"<div class=x>{ARTICLE_HTML}</div><div class=y><article><h3>Next</h3><p>A teaser.</p></article></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = "<head><title>Daily</title><style>p{}</style><script>var end='</p><p>no';</script></head>"
    assert (
        extract_page_text(
            f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>"
        )
        == EXPECTED
    )


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a&amp;b &lt;p&gt; &#233;&#x1F600; &amp;amp; &nosuch; 1 < 2",
            "a&b <p> é😀 &amp; &nosuch; 1 < 2",
        ),
        (
            "<P>un<B>bro</B>ken<br>line \n\t and&nbsp;more<!-- <p>no --></P>",
            "unbroken line and more",
        ),
        (
            '<p title="a > b">Seen, with <a href=x>a link</a> in it.<span hidden>No.</span>',
            "Seen, with a link in it.",
        ),
        (
            "<p>Kept.<svg><text>No</text></svg><svg/> Too.<p style='display: none'>No.<p>Last.",
            "Kept. Too. Last.",
        ),
        ("<article><table><tr><td>a<td>b</table><pre>c\n d</pre></article>", "a b c d"),
        (
            f"<div class=a><p>{FIRST_PARAGRAPH}<div class=b><pre>x = 1</pre></div><p>{SECOND_PARAGRAPH}</div>",
            f"{FIRST_PARAGRAPH} x = 1 {SECOND_PARAGRAPH}",
        ),
        ("Plain text, no tags.", "Plain text, no tags."),
        ("<p>Cut off <a href='", "Cut off"),
        ("</div></p><p>Stray ends.<script>never closed", "Stray ends."),
        (f"<nav>{LINKS}</nav><footer>Only furniture.</footer>", ""),
        (LINKS, ""),
    ],
)
def test_parses_markup_like_a_browser(page, text):
    assert extract_page_text(page) == text


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_whitespace_normalized_text(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_empty_invalid_large_and_deeply_nested_pages(table):
    expected = {
        None: "",
        "": "",
        f"<p>&#{'9' * 5000};": "�",
        "<div>" * 20_000 + "Deep.": "Deep.",
        "<article>"
        + f"<p>{FIRST_PARAGRAPH}" * 10_000: " ".join([FIRST_PARAGRAPH] * 10_000),
    }
    pages = with_clashing_columns(
        table([(None, page) for page in expected] * 2, "page_id bigint, html string"),
        "text",
    )
    rows = extract_main_text(pages).collect()
    assert len(rows) == 2 * len(expected) and all(
        row.text == expected[row.html] for row in rows
    )
    assert preserves_clashing_columns(rows)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_extract_command_writes_article_text_for_sample_pages(
    spark, sample_archive, tmp_path
):
    expected = []
    for page_id, url, page in read_stored_rows(
        sample_archive, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    main(["extract", "--tables", sample_archive, "--result", str(tmp_path / "texts")])
    assert sorted(spark.read.parquet(str(tmp_path / "texts")).collect()) == sorted(
        expected
    )
    assert "Exchange" not in physical_plan(jobs.page_texts(spark, sample_archive))
