"""Tests for main-text extraction across HTML layouts. All pages defined here are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from railcast.llm import queries
from railcast.llm.extraction import extract_main_text, extract_page_text
from tests.comparison import get_final_plan, collect_sorted
from tests.llm.corpus import generate_text, read_stored_rows, with_conflicting_columns

ONE, TWO, THREE, NOISE = (generate_text(seed, 50) for seed in range(4))
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p>"
ARTICLE = f"Title\n{ONE}\nShort.\n{TWO}"
LINKS = "".join(f"<li><a href='/{n}'>{generate_text(n, 12)}</a>" for n in range(30))
BODY_WITHOUT_H1 = BODY.replace("h1>", "h2>")
COMMENTS = f"<article><p>{NOISE}</p><p>{NOISE}</p></article>" * 9

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{BODY}</article><aside>{NOISE}</aside>",
    "nameless divs": f"<div><ul>{LINKS}</ul></div><div><div>{BODY}</div></div><div>All rights reserved.</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>Imprint</table>",
    "no container": f"<title>Ignored</title>{BODY}",
    "longer comments": f"<main><div class=post>{BODY}</div><section id=comments>{COMMENTS}</section></main>",
    "comments inside": f"<article>{BODY}<div class='comment-list'>{COMMENTS}</div></article>",
    "form around all": f"<form><div class=menu>{NOISE}</div><div>{BODY}</div></form><form>{NOISE[:80]}</form>",
    "layout class": f"<div class='has-sidebar'><main>{BODY}</main><div class=sidebar><p>{NOISE}</div></div>",
    "header in article": f"<article><header><h1>Title</h1><p>By Someone</header>{BODY[14:]}<footer>Tags</article>",
    "sections": f"<article><h1>Title</h1><section><p>{ONE}<p>Short.</section><section><p>{TWO}</section></article>",
    "split by an advert": (
        f"<div><h1>Title</h1><div class=part><p>{ONE}<p>Short.</div><div class=ad>{NOISE}</div>"
        f"<div class=part><p>{TWO}</div></div>"
    ),
    "clutter inside": (
        f"<article><script>a = '</p>'</script><style>p {{}}</style><!-- <p>{NOISE} --><p hidden>{NOISE}</p>"
        f"<div style='display: none'>{NOISE}</div>{BODY}<ul>{LINKS}</ul><form><p>{NOISE}</form></article>"
    ),
    "nameless comments": (
        f"<div><div>{BODY}</div><div>{f'<div><b>Someone</b><p>{NOISE}</div>' * 5}</div></div><div>{NOISE[:90]}</div>"
    ),
    "divs as paragraphs": f"<div>{BODY.replace('p>', 'div>')}</div><div><ul>{LINKS}</ul></div><div>Imprint</div>",
    "teasers beside": f"<div>{BODY}</div><div>{f'<article><h2>More</h2><p>{NOISE[:90]}</article>' * 3}</div>",
    "joined names": f"<div class='post tag-cookies'>{BODY}<p class=cookieBanner>{NOISE}<p id=sitefooter>{NOISE}</div>",
    "notice beside": f"<p>{NOISE}</p><article>{BODY}</article><div role=dialog>{NOISE}</div>",
    "mostly a list": f"<div><h1>Title</h1><ul><li>{ONE}</ul><p>Short.</p><ul><li>{TWO}</ul></div><ul>{LINKS}</ul>",
    "title in a box": f"<div><div><h1>Title</h1></div><div>{BODY[14:]}</div></div><div>Imprint</div>",
    "linked title": f"<div class=post><div><h1><a href=/>Title</a></h1></div>{BODY[14:]}</div>",
    "site name above": f"<div><div><h1>Site</h1></div><div>{BODY_WITHOUT_H1}</div></div>",
    "header in section": f"<header><h1>Site</h1></header><section><header><h1>Title</h1></header>{BODY[14:]}</section>",
    "short section": f"<main><h1>Title</h1><div><p>{ONE}</div><div><p>Short.</div><div><p>{TWO}</div></main>",
    "last part": f"<div><h1>Title</h1><div class=b><p>{ONE}<p>Short.</div><div class='b last'><p>{TWO}</div></div>",
    "more links than text": f"<div><ul>{LINKS}</ul>{BODY}</div>",
    "longer text beside": f"<main>{BODY}</main><div>{f'<p>{NOISE}' * 30}</div>",
    "comments by heading": f"<div><div>{BODY}</div><div><h3>Comments</h3>{f'<p>{NOISE}' * 30}</div></div>",
    "counted comments inside": f"<article>{BODY}<h2>Kommentare (2)</h2><h3>Someone</h3><p>{NOISE}</article>",
    "comments as articles": f"<article>{BODY}<section>{COMMENTS}</section></article>",
    "comments by property": f"<div>{BODY}<div itemprop=comment><p>{NOISE}</div></div>",
    "titled comments": f"<div>{BODY}</div><div id=comments>{COMMENTS.replace('<p>', '<h1>Re</h1><p>')}</div>",
    "open for comments": f"<article class='post comments-open'>{BODY_WITHOUT_H1}</article>",
    "misnamed wrapper": f"<div class=sidebar-wrap><article>{BODY}</article></div><footer>{NOISE * 9}</footer>",
    "widget without h1": f"<div class=widget><div class=post>{BODY_WITHOUT_H1}</div></div><div class=widget>{NOISE}</div>",
    "unclosed menu": f"<nav><ul>{LINKS}</ul><main>{BODY}</main>",
    "unclosed header": f"<header><p>Site<article>{BODY}</article>",
    "unclosed link": f"<div><a href=/>Home<div>{BODY}</div></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        extract_page_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>")
        == ARTICLE
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p> a\n\t<b>b</b>c&nbsp;&amp;lt; &#x1F600;&eacute; </p>", "a bc &lt; 😀é"),
        ("<P CLASS=x>a<br>b<BR/> <br>c<hr>d", "a b\nc\nd"),
        ("<p><b>a<p>b</b></i></div> c", "a\nb c"),
        ("<p title='a > b'>1 < 2 and 3 > 2<img alt=\">\"/>", "1 < 2 and 3 > 2"),
        (
            "<ul><li>a<ol><li>b</ol>c<li>d</ul><blockquote>e</blockquote>",
            "a\nb\nc\nd\ne",
        ),
        (
            "<p>See <a href=x>the other page</a>.<p><a href=y>A whole link</a>",
            "See the other page.\nA whole link",
        ),
        ("<h2 id=related-work>Related work</h2>", "Related work"),
        ("<h1>a</h2>b</p>c", "a\nb\nc"),
        ("<table><tr class=header><th>a<tr><td>b</table>", "a\nb"),
        ("<pre>a <span class=comment># b</span></pre>", "a # b"),
        ("<p>a<h2>Comments</h2><p>b<h2>Comments on c</h2><p>d", "a\nComments on c\nd"),
        ("<p>cut off <a href='x", "cut off"),
        ("<p>cut off</", "cut off"),
        ("<p>a<script>never closed <p>b", "a"),
        (f"<p>a&#{'9' * 5_000};", "a�"),
    ],
)
def test_parses_markup_like_a_browser(markup, text):
    assert extract_page_text(f"<article>{markup}") == text


def test_scores_unnamed_containers_by_commas_and_length():
    labels = "<p>Label</p>" * 8
    assert (
        extract_page_text(
            f"<div><div>{labels}</div><p>x</div><span><div><p>{THREE}</div></span>"
        )
        == THREE
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div><ul>{LINKS}</ul></div>",
        "<p><a href=a>Home</a> | <a href=b>About us</a>",
        f"<div id=comments><article><h4>Someone</h4><p>{NOISE}</article></div>",
    ],
    ids=["menu", "line of links", "comments"],
)
def test_returns_empty_text_without_article(page):
    assert extract_page_text(page) == ""


@pytest.mark.parametrize(
    "repeated",
    [
        "<div>",
        "<b>",
        "</p>",
        "<a href=x>",
        "<",
        "<!--",
        "<i x='",
        "<li>",
        "<nav>",
        "<article>",
        "<h2>1",
    ],
)
def test_parses_pathological_pages_in_linear_time(repeated):
    assert extract_page_text(f"<article><p>{ONE}</p>{repeated * 100_000}").startswith(
        ONE
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/'\"=& a",
                "<p>",
                "</p>",
                "<div>",
                "</div>",
                "<td>",
                "<tr>",
                "<a href>",
                "<h1>",
            ]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


def test_job_extracts_article_from_every_page(spark, medium_dir):
    def extract_article(page: str) -> str:
        inner_html = page.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            re.sub("<[^>]*>?", "", block)
            for block in re.split("</?(?:p|h1)>", inner_html)
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    texts_df = queries.main_texts(spark, medium_dir)
    input_rows = read_stored_rows(medium_dir, "pages", "page_id", "url", "html")
    assert collect_sorted(texts_df) == sorted(
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in input_rows
    )
    assert "Exchange" not in get_final_plan(texts_df)


def test_handles_edge_cases(spark):
    paragraphs = [generate_text(seed, 400) for seed in range(1_200)]
    rows = [
        (None, None, "<p>a"),
        (1, "u", None),
        (2, "u", ""),
        (3, "u", "<nav>a</nav>"),
        *[(4, "u", "plain")] * 2,
    ]
    pages_df = spark.createDataFrame(
        [*rows, (5, "u", "<p>".join(paragraphs))],
        "page_id long, url string, html string",
    )
    pages_df = with_conflicting_columns(pages_df).selectExpr("*", "'mine' AS text")
    assert collect_sorted(extract_main_text(pages_df)) == [
        (None, None, "a"),
        *[(page_id, "u", "") for page_id in (1, 2, 3)],
        *[(4, "u", "plain")] * 2,
        (5, "u", "\n".join(paragraphs)),
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()
