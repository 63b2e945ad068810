"""Tests for HTML main-text extraction. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import html_text
from tests.comparison import assert_same_rows
from tests.llm.rows import generate_text, table, with_conflicting_columns

ONE, TWO, OTHER = (
    f"{generate_text(seed, 30)}, {generate_text(seed + 9, 30)}." for seed in range(3)
)
LINKS = '<ul><li><a href="/a">Home</a><li><a href="/b">About us</a></ul>'
BODY = f"<p>{ONE}</p><p>{TWO}</p>"
BODY_WITH_HEADING = f"<h1>Head</h1>{BODY}"
COMMENTS_HTML = f"<div><b>Someone</b><p>{OTHER}</p></div>" * 30
BOILERPLATE_PAGE = f"""<!DOCTYPE html><html><head><title>Title</title><style>p {{ margin: 0 }}</style>
<script>var end = "</p>";</script><body class="has-sidebar"><header><h1>Site</h1></header>
<nav>{LINKS}</nav><div id="cookieNotice"><p>{OTHER}</div><!-- <p>{OTHER}</p> -->
<div class="ad">{OTHER}</div> %s <div class="sidebar"><p>{OTHER}</p></div>
<section id="comments">{f"<article><p>{OTHER}</p></article>" * 9}</section>
<form><label>Mail <input></label></form><footer>{OTHER}</footer>"""
TAGS = (
    "html body main article header div section h1 h2 p pre ul li td a span form".split()
)
FRAGMENTS = [
    *(
        f"<{tag}{attrs}>"
        for tag in TAGS
        for attrs in ("", " class=post", " id=nav", " href=x")
    ),
    *(f"</{tag}>" for tag in TAGS),
    "<h2>Comments</h2>",
]


@pytest.mark.parametrize(
    "article",
    [
        f"<article><h1>Head</h1><p><b>{ONE}<br><p>{TWO}</p></article>",
        f"<article><header><h1>Head</h1></header><div><p>{ONE}</div>{LINKS}{TWO}</article>",
        f'<div class="sidebar-left"><article class="tag-ads"><h1>Head</h1><p>{ONE}<p>{TWO}</div>'
        f"<aside><article><h1>More</h1><p>{OTHER}</article></aside>",
        f"<form><div><h1>Head</h1><p>{ONE}<p>{TWO}</div></form>",
        f"<div><h1>Head</h1><div><p>{ONE}</p><p>{TWO}</p></div></div><div>{LINKS}</div>",
        f"<div><div>Head</div><div>{ONE}</div><div>{TWO}</div></div><div>Printed today</div>",
        f"<main><section><h2>Head</h2></section><section><p>{ONE}<p>{TWO}</section></main>",
        f"<table><tr><td>{LINKS}<td><h1>Head</h1><p>{ONE}<p>{TWO}</table>",
        f"<form><article><h1>Head</h1><ul><li>{ONE}<li>{TWO}</ul></article></form>",
        f'<div class="post"><h1>Head</h1><p>{ONE}<span class="ad">Buy</span><aside>{OTHER}</aside>'
        f'<p hidden>{OTHER}<p style="display: none">{OTHER}<p title="a > hidden b">{TWO}</div>',
        f'<div class="post"><div class="entry-header"><h1>Head</h1></div><div>{BODY}</div></div>',
        f"<main><header><h1>Head</h1></header>{BODY}</main>",
        f"<main><header><h1>Site</h1></header><article>{BODY_WITH_HEADING}</article></main>",
        f"<article><div><header><h1>Head</h1></header>{BODY}</div></article>",
        f"<div><h1>Head</h1><div><div>{BODY}</div></div></div>",
        f'<div class="content-sidebar-wrap"><div class="content">{BODY_WITH_HEADING}</div></div>',
        f'<div class="sidebar-right"><div role="main"><h2>Head</h2>{BODY}</div></div>',
        f'<div class="post category-social tag-cookies"><h2>Head</h2>{BODY}</div>',
        f'<div><a href="/">Home<a href="/b">Blog</a><article>{BODY_WITH_HEADING}</article></div>',
        f'<article>{BODY_WITH_HEADING}<div class="adslot">{OTHER}</div><div id=sharebar>Share</div>'
        f'<div aria-hidden="true">{OTHER}</div><video>No player</video></article>',
        f'<div><div class="a"><div class="b"><h1>Head</h1><p>{ONE}</div></div>'
        f'<div class="a"><div class="b"><p>{TWO}</div></div>'
        '<div class="a"><div class="b"><p>Imprint</div></div></div>',
    ],
)
def test_extracts_only_article_text(article):
    assert html_text.main_text(BOILERPLATE_PAGE % article) == f"Head\n\n{ONE}\n\n{TWO}"


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{BODY_WITH_HEADING}</div><div><h3>Comments</h3>{COMMENTS_HTML}</div>",
        f"<div>{BODY_WITH_HEADING}<h3>2 Kommentare</h3><p>{OTHER}<p>{OTHER}</div>",
        f"<article>{BODY_WITH_HEADING}</article><div>{f'<p>{OTHER}' * 30}</div>",
        f"<article>{BODY_WITH_HEADING}{f'<article><p>{OTHER}</article>' * 5}</article>",
        f'<div>{BODY_WITH_HEADING}</div><ol class="commentlist">{f"<li>{OTHER}" * 9}</ol>',
        f'<main>{BODY_WITH_HEADING}<div itemprop="comment"><p>{OTHER}</div></main>',
    ],
    ids=range(6),
)
def test_removes_comments_even_when_longer_than_article(page):
    assert html_text.main_text(page) == f"Head\n\n{ONE}\n\n{TWO}"


@pytest.mark.parametrize(
    ("chapter", "title"),
    [
        ('<h2 id="social-history">Social history</h2><p>%s', "Social history"),
        (
            '<section id="related-work"><h2>Related work</h2><p>%s</section>',
            "Related work",
        ),
        ("<h2>Comments</h2><p>%s", "Comments"),
        ('<pre>x = 1 <span class="comment"># one</span></pre><p>%s', "x = 1 # one"),
        (f"<h2>Comments (30)</h2>{COMMENTS_HTML}<h2>Update</h2><p>%s", "Update"),
    ],
    ids=range(5),
)
def test_keeps_content_that_resembles_boilerplate(chapter, title):
    page = f"<article><h1>Head</h1><p>{ONE}</p>{chapter % TWO}</article>"
    assert html_text.main_text(page) == f"Head\n\n{ONE}\n\n{title}\n\n{TWO}"


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30))
@settings(max_examples=500, deadline=None, derandomize=True)
def test_preserves_word_order_in_malformed_html(fragments):
    page = "".join(f"{fragment} w{index} " for index, fragment in enumerate(fragments))
    indices = [
        int(word[1:])
        for word in html_text.main_text(page).split()
        if word != "Comments"
    ]
    assert indices == sorted(set(indices))


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (BOILERPLATE_PAGE % "", ""),
        (BOILERPLATE_PAGE % "<article><p>Hi</p></article>", "Hi"),
        ("bare 1 < 2", "bare 1 < 2"),
        ("<p> a&amp;b\n &lt;i&gt;&#233;&#x41; <I>c</I>d<br/>e </p>", "a&b <i>éA cd e"),
        ('<p>See <a href="/x">this</a>.<p><a href="/y">That</a>', "See this.\n\nThat"),
        ("<p>cut off<a href=", "cut off"),
        ("<p>kept</p><script>never closed", "kept"),
        (f"<p>&#{'9' * 5000};&#{'0' * 20}65;", "\ufffdA"),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
    ],
    ids=range(9),
)
def test_handles_edge_case_markup(page, text):
    assert html_text.main_text(page) == text


def test_link_density_outweighs_length():
    teasers = f'<p><a href="/more">{OTHER}</a></p>' * 20
    assert html_text.main_text(f"<div>{teasers}</div><div><p>{ONE}</p></div>") == ONE


def test_extracts_full_text_for_every_row(spark):
    rows = [(1, None), (2, ""), (None, "<p>x"), (None, "<p>x"), (3, f"<p>{ONE}" * 3000)]
    pages_df = with_conflicting_columns(
        table(spark, "page_id long, html string", rows), "text"
    )
    actual = html_text.extract(pages_df).select("page_id", "text").collect()
    expected = [
        (1, ""),
        (2, ""),
        (None, "x"),
        (None, "x"),
        (3, "\n\n".join([ONE] * 3000)),
    ]
    assert_same_rows(actual, expected)
    assert html_text.extract(pages_df.limit(0)).collect() == []
