"""Tests for main text extraction from HTML. All pages, including the malformed ones, are synthetic."""

import math
import time

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import assert_rows_equal, create_df, get_query_plan
from tillroll.llm.html_text import composite_density, extract_main_text, main_text
from tillroll.llm.html_tree import Element

TITLE = "A title"
FIRST = prose(1, 80)
SECOND = prose(2, 50)
LAST = "Short."
ARTICLE = f"{TITLE}\n\n{FIRST}\n\n{SECOND}\n\n{LAST}"
HEADING = f"<h1>{TITLE}</h1>"
BODY = f"<p>{FIRST}</p><p>{SECOND}</p><p>{LAST}</p>"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{number}">Section {number}</a>' for number in range(8))
    + "</ul>"
)
COMMENTS = f"<div><b>A reader</b><p>{prose(3, 200)}</p></div>" * 6
NOTICE = f"<div><p>{prose(9, 30)} <a href=/policy>Policy</a></p></div>"
TEASERS = (
    "<div><h3>Popular</h3>"
    + f"<div><a href=/more>{prose(20, 7)}</a><p>{prose(30, 18)}</p></div>" * 5
    + "</div>"
)
REPLIES = (
    "<div>"
    + f"<div><a href=/reader>A reader</a><p>{prose(50, 20)}</p><a href=#r>Reply</a></div>"
    * 4
    + "</div>"
)
IMPRINT = f"<div><p>{prose(40, 35)}</p>{LINKS}</div>"
SITE_NAME = '<h1><a href="/">The name of the site</a></h1>'

PAGE_LAYOUTS = {
    "nameless_furniture": f"{NOTICE}{LINKS}<div><div>{HEADING}{BODY}</div>{TEASERS}</div>{REPLIES}{IMPRINT}",
    "second_rank_title": f"{SITE_NAME}{LINKS}<div><div><h2>{TITLE}</h2>{BODY}</div>{TEASERS}</div>{REPLIES}{IMPRINT}",
    "site_name_beside_the_article": f"<div>{SITE_NAME}{LINKS}<div>{HEADING}{BODY}</div>{IMPRINT}</div>",
    "linked_title": f'{SITE_NAME}<div><h1><a href="/a-title">{TITLE}</a></h1>{BODY}</div>{IMPRINT}',
    "header_of_a_div": f"<header>{LINKS}</header><div><header>{HEADING}</header>{BODY}</div>",
    "header_of_a_post": f"<div class=post><header>{HEADING}</header><div>{BODY}</div></div>{IMPRINT}",
    "comments_as_articles": f"""<article>{HEADING}{BODY}<section><h2>Responses</h2>
        <article><p>{prose(3, 200)}<p>{prose(4, 200)}</article><article>Thanks</article></section></article>""",
    "text_in_an_inner_article": f"<article>{HEADING}<article>{BODY}</article></article>",
    "layout_named_for_its_sidebar": f"""<div class=sidebar-left><article>{HEADING}{BODY}</article></div>
        <div id=comments>{COMMENTS}</div>""",
    "titled_teaser_in_a_sidebar": f"""<div>{HEADING}{BODY}</div>
        <div class=sidebar><article><h1>A much longer title</h1><p>{prose(6)}</article></div>""",
    "semantic_tags": f"""<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style>
        <script>var end = "</p>";</script></head><body><header><h1>The site</h1></header><nav>{LINKS}</nav>
        <!-- <p>no</p> --><main><article><header>{HEADING}</header>{BODY}<footer>Filed</footer></article>
        <aside><p>{prose(4, 300)}</p></aside></main><form><label>Mail</label></form><footer>&copy; Us</footer>""",
    "named_divs": f"""<div class="page has-sidebar"><div id=cookieNotice>{prose(5)}</div><div class="post">{HEADING}
        <p>{FIRST}</p><div class='ad-slot'>Buy</div><p>{SECOND}</p><p hidden>No</p><p>{LAST}</p></div>
        <section id="comments">{COMMENTS}</section></div>""",
    "nameless_divs": f"<div>{LINKS}</div><div>Buy now</div><div>{HEADING}{BODY}</div><div>All rights reserved</div>",
    "layout_table": f"<table><tr><td>{LINKS}<td>{HEADING}{BODY}<tr><td>Imprint <a href=/>Home</a></table>",
    "title_apart": f"<div>{LINKS}</div><div><div>{HEADING}</div><div>{BODY}</div>{LINKS}</div><div>Imprint</div>",
    "title_in_the_body": f"{HEADING}<div>{BODY}</div><div>Imprint</div>",
    "sections": f"""<article>{HEADING}<section><p>{FIRST}<p>{SECOND}</section><section>{LAST}</section></article>""",
    "nameless_comments": f"<article>{HEADING}{BODY}</article><div>{COMMENTS}</div>",
    "nameless_article_and_comments": f"<div>{HEADING}{BODY}</div><div><h3>Replies</h3><p>{prose(3, 200)}</div>",
    "thread_longer_than_the_article": f"{LINKS}<div>{HEADING}{BODY}</div><div>{COMMENTS}</div>",
    "thread_in_a_list": f"<div><h2>{TITLE}</h2>{BODY}</div><div><h3>Talk</h3><ol>{COMMENTS.replace('div', 'li')}</ol>",
    "thread_among_the_paragraphs": f"<main>{HEADING}{BODY}<section><h2>Comments (6)</h2>{COMMENTS}</section></main>",
    "layout_shaped_like_a_thread": f"""{NOTICE}<div><div><a href=/>Home</a><div>{HEADING}{BODY}</div></div>
        <div><a href=/us>About</a><p>All rights reserved</p></div></div>""",
    "article_in_two_boxes": f"""{LINKS}<div class=x>{HEADING}<p>{FIRST}</div><div class=y>Buy now</div>
        <div class=x><p>{SECOND}<p>{LAST}</div>""",
    "line_breaks": f"<div>{LINKS}</div><div>{TITLE}<br><br>{FIRST}<br/> <br/>{SECOND}<hr>{LAST}</div>",
    "all_in_a_form": f'<form action="/">{LINKS}<div>{HEADING}{BODY}</div></form>',
    "unclosed_tags": f"<NAV>{LINKS}</NAV><ARTICLE><H1>{TITLE}</H2><P><B>{FIRST}<BR><P>{SECOND}</I><P>{LAST}<a href='",
}


@pytest.mark.parametrize("page", PAGE_LAYOUTS.values(), ids=PAGE_LAYOUTS)
def test_extracts_only_the_article(page):
    assert main_text(page) == ARTICLE


@pytest.mark.parametrize(
    "page",
    [
        f"{NOTICE}{LINKS}<div><div>{BODY}</div>{TEASERS}</div>{REPLIES}{IMPRINT}",
        f"<nav>{LINKS}</nav><article class='post comments-open'>{BODY}</article>",
        f"<div class=sidebar-right><article>{BODY}</article><div class=sidebar>{LINKS}</div></div>",
        f"<form action=/post>{LINKS}<div>{BODY}</div></form>",
        f"<div>{BODY}</div><section id=comments><article>{COMMENTS}</article></section>",
        f"{LINKS}<main><div>{BODY}</div>{REPLIES}{TEASERS}</main>",
        f"<div>{BODY}</div><div><article><a href=/more>{prose(20, 7)}</a><p>{prose(30, 18)}</p></article></div>",
    ],
    ids=[
        "nameless",
        "open_for_comments",
        "in_a_layout",
        "in_a_form",
        "long_comments",
        "in_main",
        "beside_a_teaser",
    ],
)
def test_extracts_article_without_title(page):
    assert main_text(page) == ARTICLE.removeprefix(f"{TITLE}\n\n")


def test_prefers_short_main_element_over_longer_text_outside_it():
    assert (
        main_text(f"{NOTICE}{LINKS}<main>{HEADING}<p>{LAST}</p></main>{IMPRINT}")
        == f"{TITLE}\n\n{LAST}"
    )


@pytest.mark.parametrize("tag", ["article", "div"])
def test_prefers_short_titled_article_over_unlabeled_notices_and_comments(tag):
    page = f"{NOTICE}{LINKS}<{tag}>{HEADING}<p>{LAST}</p></{tag}>{REPLIES}<div>{COMMENTS}</div>{IMPRINT}"
    assert main_text(page) == f"{TITLE}\n\n{LAST}"


@pytest.mark.parametrize(
    "box",
    [
        "<article>{}</article>",
        "<div role=main>{}</div>",
        "<div role='article'>{}</div>",
    ],
)
def test_extracts_short_untitled_article_with_semantic_markup(box):
    assert main_text(NOTICE + LINKS + box.format(f"<p>{LAST}</p>") + IMPRINT) == LAST


@pytest.mark.parametrize(
    "layout",
    [
        f"<div>{HEADING}{BODY}<div>{{}}</div></div>",
        f"<article>{HEADING}<div>{BODY}</div><div>{{}}</div></article>",
        f"{NOTICE}<div>{HEADING}</div><div>{{}}</div>",
    ],
    ids=["among_paragraphs", "in_an_article", "right_after_the_title"],
)
def test_interview_is_not_misclassified_as_comments(layout):
    assert (
        main_text(layout.format(f"<div><b>Guest</b><p>{SECOND}</p></div>" * 3)).count(
            f"Guest\n\n{SECOND}"
        )
        == 3
    )


def test_keeps_section_about_comments_and_body_separate_from_byline():
    section = f"<section><h2>Comments</h2><p>{SECOND}</p></section>"
    assert (
        main_text(f"<main>{HEADING}{BODY}{section}</main>")
        == f"{ARTICLE}\n\nComments\n\n{SECOND}"
    )
    page = f"<div>{HEADING}<p>By us</p></div><div>{BODY}<p>See <a href=/more>more</a></p></div>"
    assert f"{FIRST}\n\n{SECOND}" in main_text(page)


def test_heading_anchors_and_highlighted_code_are_not_boilerplate():
    page = f"<article>{HEADING}{BODY}<h2 id=related-work>Related work</h2><pre>x = 1 <span class=comment># one</span>"
    assert main_text(page) == f"{ARTICLE}\n\nRelated work\n\nx = 1 # one"


def test_keeps_sibling_of_densest_element_only_if_it_meets_threshold():
    page = f"<div><p>{FIRST}<p>{FIRST}</div><div>Buy now</div>{LINKS}<div><p>{SECOND}</div>"
    assert main_text(page) == f"{FIRST}\n\n{FIRST}\n\n{SECOND}"


@pytest.mark.parametrize(
    "layout",
    [
        "{}",
        f"{NOTICE}{LINKS}<div>{{}}{TEASERS}</div>{REPLIES}{IMPRINT}",
        f"<main>{{}}</main><div><p>{FIRST}</p></div>",
    ],
    ids=["bare", "among_furniture", "in_main"],
)
@pytest.mark.parametrize(
    "boxes",
    [[[FIRST, SECOND]], [[FIRST, SECOND] * 10], [[SECOND] * 20, [FIRST]]],
    ids=["short_body", "long_body", "long_body_and_ending"],
)
def test_extracts_full_lead_and_body_from_sibling_containers(layout, boxes):
    lead = prose(7, 80)
    body = "".join(
        f"<div><p>{'</p><p>'.join(paragraphs)}</p></div>" for paragraphs in boxes
    )
    page = layout.format(f"<div>{HEADING}<p>{lead}</p></div>{body}")
    assert main_text(page) == "\n\n".join(
        [TITLE, lead, *(text for paragraphs in boxes for text in paragraphs)]
    )


def test_decodes_entities_once_and_collapses_whitespace():
    page = '<p title="a > b">\n a &amp;lt; &#x41;&eacute;\t<a href="/">li</a>nk<br>1 < 2 </p><ul><li>x<li> y</ul>'
    assert main_text(page) == "a &lt; Aé link 1 < 2\n\nx\n\ny"


def test_composite_density_matches_manual_calculation():
    body = Element("body", "", None, 0, chars=1000, link_chars=300)
    element = Element("div", "", body, 0, chars=100, link_chars=20, tags=4, link_tags=2)
    assert composite_density(element, body) == pytest.approx(
        25 * math.log(10) / math.log(math.log(55 + math.e))
    )


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<b></i>", "<", "<a b='", "<!--", "<script>", "<nav><h1>", "<br> ", "1"],
)
def test_pathological_markup_takes_linear_time(piece):
    start_time = time.process_time()
    assert main_text(f"<p>{FIRST} &#{piece * 50_000}").startswith(FIRST)
    assert time.process_time() - start_time < 10


def test_deeply_nested_comments_take_linear_time():
    start_time = time.process_time()
    assert (
        main_text(
            f"<div>{HEADING}{BODY}</div><div><h2>Replies</h2>"
            + "<div><b>A</b><p>B</p>" * 30_000
        )
        == ARTICLE
    )
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows(spark):
    long_page = "<article>" + f"<p>{FIRST}</p>" * 10_000
    pages = [
        (1, None),
        (2, ""),
        (None, f"<nav>{LINKS}</nav>"),
        (3, "plain"),
        (3, "plain"),
        (4, long_page),
    ]
    df = with_conflicting_columns(
        create_df(spark, "page_id bigint, html string", pages)
    ).withColumn("text", F.lit(0))
    extracted_df = extract_main_text(df)
    assert extracted_df.columns == df.columns
    expected = [
        (1, ""),
        (2, ""),
        (None, ""),
        (3, "plain"),
        (3, "plain"),
        (4, "\n\n".join([FIRST] * 10_000)),
    ]
    assert_rows_equal(extracted_df.select("page_id", "text"), expected)
    assert "Exchange" not in get_query_plan(extracted_df)
    assert extract_main_text(df.limit(0)).isEmpty()
