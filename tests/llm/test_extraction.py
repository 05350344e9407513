"""Tests for main text extraction from synthetic HTML pages with varied layouts."""

import html
import re
import time

import pytest

from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import with_conflicting_columns
from tests.made_up import create_df
from vitrine.llm import plans
from vitrine.llm.extraction import extract_main_text, main_text

TEXTS = [
    "A first paragraph that goes on. " * 6 + "End.",
    "Short.",
    "And one more. " * 9 + "End.",
]
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in TEXTS)
MENU_HTML = "<ul>" + '<li><a href="/">A section of the site</a>' * 12 + "</ul>"
COOKIE_NOTICE = (
    "This site stores small files on your device, and by going on you agree to that."
)
COMMENTS_HTML = (
    '<div class="q"><p>A reader</p><p>I have my own view, and it is a long one.</p></div>'
    * 9
)


def extract_lines(page: str) -> list[str]:
    return main_text(page, window=3, surge=80).splitlines()


@pytest.mark.parametrize(
    "page",
    [
        f"<nav>{COOKIE_NOTICE}</nav><article>{PARAGRAPHS}</article><footer>{COOKIE_NOTICE * 9}</footer>",
        f'<div id="cookieBar">{COOKIE_NOTICE * 9}</div>{PARAGRAPHS}<ol class="user-comments">{COMMENTS_HTML}',
        f"<div>{MENU_HTML}</div><div>{COOKIE_NOTICE}</div><div>{PARAGRAPHS}</div><div>{COMMENTS_HTML}</div>",
        f"<div>{COOKIE_NOTICE}</div><div>{PARAGRAPHS.replace('p>', 'div>')}</div><div>{COOKIE_NOTICE}</div>",
        f"<table><tr><td>{MENU_HTML}<td>{'<br><br>'.join(TEXTS)}<td>{COOKIE_NOTICE}</table>",
        f"<p>Welcome</p>{MENU_HTML}{PARAGRAPHS}{MENU_HTML}<p>All rights reserved</p>",
        "".join(f'<div class="x"><p>{text}</p></div>' for text in TEXTS)
        + f"<div>{COOKIE_NOTICE}</div>",
        "<div>" + "<div><p>Buy this</p></div>".join(f"<p>{text}" for text in TEXTS),
        "<article>"
        + f"<aside>{COOKIE_NOTICE}</aside><p hidden>{COOKIE_NOTICE}<p>".join(TEXTS),
        f"<article>{PARAGRAPHS}<section><h3>Replies</h3><article>{COOKIE_NOTICE}</article></section>",
        f"<div><p>{TEXTS[0]}<table><tr><td>{TEXTS[1]}<td>{TEXTS[2]}</table></div><p>{COOKIE_NOTICE}",
        f"<script>a = '<p>{COOKIE_NOTICE}'</SCRIPT >{PARAGRAPHS}<form>{COOKIE_NOTICE}</form><!-- <p>{COOKIE_NOTICE}",
    ],
)
def test_extracts_article_text(page):
    assert extract_lines(page) == TEXTS


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><article><header><h1>Title</h1>By me</header>{PARAGRAPHS}",
        f"<main><header><h1>Title</h1>By me</header>{PARAGRAPHS}</main>",
        f"<div><h1>Title</h1><div>Today</div><div>{PARAGRAPHS}</div></div>",
        f"<div><h1>Title</h1>{TEXTS[0]}<div><p>{TEXTS[1]}<p>{TEXTS[2]}</div></div><p>{COOKIE_NOTICE}",
        "<main><h1>Title</h1>"
        + "".join(f"<section><p>{text}</section>" for text in TEXTS),
        f'<form><div class="with-sidebar"><h1>Title</h1>{PARAGRAPHS}</div></form>',
        f"<div><h1>Title</h1>{PARAGRAPHS}</div><div><p>{COOKIE_NOTICE * 8}</p></div>",
    ],
)
def test_includes_article_title(page):
    assert extract_lines(page) == ["Title", *TEXTS]


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="has-sidebar"><div>{PARAGRAPHS}</div><div class="sidebar">{COOKIE_NOTICE * 9}</div>',
        f'<div class="page-with-ads"><article>{PARAGRAPHS}</article></div><div>{COOKIE_NOTICE}</div>',
        f'<article class="post tag-social category-notice">{PARAGRAPHS}</article><p>{COOKIE_NOTICE}',
        f"<form>{MENU_HTML}<div>{PARAGRAPHS}</div><div>{COOKIE_NOTICE}</div></form>",
        f"<body><nav>{MENU_HTML}<main>{PARAGRAPHS}</main><div>{COOKIE_NOTICE}</div></body>",
        f"<header>Our site<article>{PARAGRAPHS}</article>",
        f"<nav><article>{COOKIE_NOTICE * 9}</article></nav><div>{PARAGRAPHS}</div>",
        f'<div class="sidebar has-border">{COOKIE_NOTICE * 9}</div><div>{PARAGRAPHS}</div>',
        f'<article class="post comments-open">{PARAGRAPHS}</article><footer>{COOKIE_NOTICE}</footer>',
        f'<div class="content-sidebar-wrap"><article>{PARAGRAPHS}</article><aside>{COOKIE_NOTICE}',
    ],
)
def test_distinguishes_content_wrappers_from_boilerplate(page):
    assert extract_lines(page) == TEXTS


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{PARAGRAPHS}</div><div><h3>Comments</h3><p>{COOKIE_NOTICE * 20}</div>",
        f"<div>{PARAGRAPHS}<h3><span>Kommentare</span> (2)</h3><p>{COOKIE_NOTICE}<p>{COOKIE_NOTICE}</div>",
        f"<main><section>{PARAGRAPHS}</section><section><h2>Reader comments</h2><p>{COOKIE_NOTICE * 2}",
        f'<div>{PARAGRAPHS}</div><ol class="commentlist"><li>{COOKIE_NOTICE * 20}</ol>',
        f"<div><h4>3 comments</h4></div><div>{PARAGRAPHS}</div>",
    ],
)
def test_excludes_user_comments_regardless_of_length(page):
    assert extract_lines(page) == TEXTS


@pytest.mark.parametrize(
    "start", ['<a name="top">', '<a id="top"/>', "<!-->", "<!-- note --!>"]
)
def test_keeps_text_after_unclosed_anchor_or_malformed_comment(start):
    assert extract_lines(f"<div>{start}{PARAGRAPHS}</div>") == TEXTS


@pytest.mark.parametrize(
    "heading",
    [
        '<h2><a href="#effects">Side effects</a></h2>',
        '<h2><a name="effects">Side effects</a></h2>',
        '<h2 id="side-effects">Side effects</h2>',
        '<h2 class="section-header">Side effects</h2>',
        "<header><h2>Side effects</h2>By me</header>",
        '<table><tr class="header"><th>Side effects</table>',
        '<pre>Side <span class="comment">effects</span></pre>',
    ],
)
def test_article_elements_are_not_treated_as_boilerplate(heading):
    assert (
        extract_lines(f"<article>{(heading + PARAGRAPHS) * 2}")
        == ["Side effects", *TEXTS] * 2
    )


@pytest.mark.parametrize(
    "insert",
    [
        f'<div class="advertising">{COOKIE_NOTICE * 2}</div>',
        f'<div aria-label="Advertisement">{COOKIE_NOTICE * 2}</div>',
        f'<div aria-hidden="true">{COOKIE_NOTICE * 2}</div>',
        f"<aside><header><h2>See also</h2></header>{COOKIE_NOTICE}</aside>",
        '<h3 class="widget-title">See also</h3>',
        MENU_HTML,
    ],
)
def test_removes_embedded_boilerplate_and_keeps_following_text(insert):
    assert extract_lines(f"<article>{PARAGRAPHS}{insert}<p>Last.</article>") == [
        *TEXTS,
        "Last.",
    ]


def test_comments_heading_does_not_truncate_article():
    page = f"<article>{PARAGRAPHS}<h2>Comments</h2>{PARAGRAPHS}</article>"
    assert extract_lines(page) == [*TEXTS, "Comments", *TEXTS]
    assert extract_lines(f"<div><h4>3 comments</h4><h1>Title</h1>{PARAGRAPHS}") == [
        "Title",
        *TEXTS,
    ]
    assert (
        extract_lines(f"<div><h1>Title</h1><h4>3 comments</h4>{PARAGRAPHS}")[-3:]
        == TEXTS
    )


def test_decodes_entities_once_and_normalizes_whitespace():
    page = '<p title="a>b"> 1 &lt;b&gt;\n 2 &amp;amp; <a href=x>li</a>nk&#33; 3 < 4 '
    assert extract_lines(f"{page}<button>Go</button>") == ["1 <b> 2 &amp; link! 3 < 4"]
    assert extract_lines(f"a&#{'9' * 5_000};&#{'0' * 5_000}66;") == ["a\ufffdB"]


@pytest.mark.parametrize(
    "junk", ["<a ", '<a b="', "<div>", "</b>", "<!--", "<script ", "<b>x<p>"]
)
def test_parses_malformed_html_in_linear_time(junk):
    start = time.process_time()
    assert (
        extract_lines(f"<article>{PARAGRAPHS * 300}</article>" + junk * 40_000)[-1]
        == TEXTS[-1]
    )
    assert time.process_time() - start < 10


def test_handles_edge_case_pages(spark):
    long_text = "word " * 300_000 + "last"
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{COOKIE_NOTICE}</nav>{MENU_HTML}", ""),
        (f"<p>{long_text}", long_text),
    ]
    cases += [("<div><p>one</div><div><p>two</div>", "one")] * 2
    pages_df = with_conflicting_columns(create_df(spark, cases, "html string"), "text")
    assert_same_rows(extract_main_text(pages_df).select("html", "text"), cases)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_plan_extracts_sample_articles_exactly(spark, sample_dir):
    expected = []
    for page_id, url, page in rows_of(
        plans.read_table(spark, sample_dir("0.1"), "pages")
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(x).split()) for x in blocks if x.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(plans.page_texts(spark, sample_dir("0.1")), expected)
