"""Tests for main text extraction on synthetic HTML pages."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringside.llm import queries
from ringside.llm.html_text import extract_main_text, main_text
from tests.llm.conftest import EDGE_CASE_ROWS, prose
from tests.llm.layouts import NAMING_STYLES, SiteGenerator
from tests.support.compare import collect_sorted_tuples

PARAGRAPHS = [prose(seed, 60) for seed in range(4)]
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
    )
    + "</ul>"
)
HTML_FRAGMENTS = [
    f"<{slash}{tag}>"
    for slash in ("", "/")
    for tag in "div p h1 ul li td section article nav".split()
]
HTML_FRAGMENTS += ["<a href=x>", "</a>", "Label", *PARAGRAPHS]


def test_finds_article_by_ratios_without_semantic_hints():
    page = (
        f"<div class=a>{MENU}</div><div class=b>Buy now, pay later!</div>"
        f"<div class=c><h2>Short headline</h2>{BODY}<ul><li>One<li>Two</ul><ol><li><a href=x>Read more</a></ol></div>"
        "<div class=d><div class=e><p>Nice post, thanks.</p></div><div class=e><p>I do not agree.</p></div></div>"
        "<div class=f>Example Ltd. All rights reserved.</div>"
    )
    assert main_text(page).split("\n\n") == [
        "Short headline",
        *PARAGRAPHS,
        "One",
        "Two",
    ]


def test_removes_labelled_boilerplate_even_if_longer_than_article():
    page = (
        f'<body class="sidebar"><header>{BODY}</header><div id=cookieNotice>{BODY}</div><main class="has-sidebar">'
        f"<article><header><h1><a href=/>Title</a></h1></header><p>Brief.<div class='box ad-slot'>{BODY}</div>"
        f"<form><p>Sign up, now.</p></form><section id=comments><article>{BODY}</article></section></article></main>"
        f"<aside>{BODY}</aside><div role=contentinfo>{BODY}</div><footer>{BODY}"
    )
    assert main_text(page) == "Title\n\nBrief."


def test_excludes_long_unlabelled_comments_by_distance_from_headline():
    comments = "".join(
        f"<div class=y><b>Reader</b><p>{prose(seed, 70)}</p></div>"
        for seed in range(10, 20)
    )
    page = f"<div class=w><div class=v><h1>Headline</h1>{BODY}</div><div class=x>{comments}</div></div>"
    assert main_text(page).split("\n\n") == ["Headline", *PARAGRAPHS]


def test_site_name_is_not_treated_as_headline():
    assert (
        main_text(
            f"<div class=t><h1>Example</h1>Since 1999.</div><div>{BODY}</div>"
        ).split("\n\n")
        == PARAGRAPHS
    )


@pytest.mark.parametrize("wrapper", ["form", "div class=content-sidebar-wrap"])
def test_page_wrapper_is_not_boilerplate_regardless_of_tag_or_class(wrapper):
    page = f"<{wrapper}><div><h1>Headline</h1>{BODY}</div><div class=sidebar>Elsewhere, more.</div>"
    assert main_text(page).split("\n\n") == ["Headline", *PARAGRAPHS]


def test_extracts_full_article_in_order_across_containers():
    containers = "".join(
        f"<div class={name}><p>{text}</p></div>"
        for name, text in zip("wxyx", PARAGRAPHS, strict=True)
    )
    assert (
        main_text(f"<div>{MENU}</div><div class=story>{containers}</div>").split("\n\n")
        == PARAGRAPHS
    )


@pytest.mark.parametrize("naming", NAMING_STYLES)
@pytest.mark.parametrize(("paragraphs", "least_exact"), [(1, 65), (2, 85), (8, 97)])
def test_exact_match_rate_meets_threshold_on_generated_layouts(
    naming, paragraphs, least_exact
):
    pages = [SiteGenerator(seed, naming).page(paragraphs) for seed in range(100)]
    assert (
        sum(main_text(page).split("\n\n") == blocks for page, blocks in pages)
        >= least_exact
    )


@pytest.mark.parametrize(
    ("thread", "comment"), [("div", "div"), ("ol", "li"), ("div", "article")]
)
def test_removes_unlabelled_comment_thread_and_its_heading_inside_article(
    thread, comment
):
    comments = "".join(
        f"<{comment}><div>Reader {seed}</div><p>{prose(seed, 70)}</{comment}>"
        for seed in range(9, 20)
    )
    page = f"<article><h1>Headline</h1>{BODY}<section><h3>11 thoughts</h3><{thread}>{comments}</{thread}></section>"
    assert main_text(page).split("\n\n") == ["Headline", *PARAGRAPHS]


@pytest.mark.parametrize(("opening", "entry"), [("", "div"), ("<ul>", "li")])
def test_labelled_entries_among_paragraphs_are_not_treated_as_comments(opening, entry):
    entries = "".join(
        f"<{entry}><b>Guest</b><p>{text}</p></{entry}>" for text in PARAGRAPHS[1:]
    )
    blocks = main_text(
        f"<article><p>{PARAGRAPHS[0]}</p>{opening}{entries}</article>"
    ).split("\n\n")
    assert (blocks[::2], blocks[1::2]) == (PARAGRAPHS, ["Guest"] * 3)


def test_keeps_body_when_headline_and_summary_share_a_container():
    summary = prose(9, 50)
    page = f"<div>{MENU}</div><div><div><h1>Headline</h1><p>{summary}</p></div><div>{BODY}</div></div>"
    assert main_text(page).split("\n\n") == ["Headline", summary, *PARAGRAPHS]


def test_keeps_wrapped_headings_tables_and_code_but_removes_unlabelled_ad():
    wrapped = "<div><h2>Part two</h2></div><div><div><pre>x = 1</pre></div></div><div><table><td>7</table></div>"
    page = f"<article>{BODY}{wrapped}<div>Buy now!</div><div><h3>More</h3>{MENU}</div></article>"
    assert main_text(page).split("\n\n") == [*PARAGRAPHS, "Part two", "x = 1", "7"]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40))
def test_arbitrary_markup_yields_a_subsequence_of_input_words(parts):
    words = iter(" ".join(part for part in parts if "<" not in part).split())
    assert all(word in words for word in main_text(" ".join(parts)).split())


def test_extracts_article_from_table_layout():
    page = f"<table><tr><td class=l>{MENU}Open daily.<td class=r>{BODY}</table>"
    assert main_text(page).split("\n\n") == PARAGRAPHS


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>A &amp;amp; B&nbsp;&#x1F98A; &lt;p&gt;\n\t c<b>d</b>e<br>f",
            "A &amp; B 🦊 <p> cde f",
        ),
        (
            '<SCRIPT>var t="</p><p>no";</SCRIPT ><style>p{}</style><title>No</title><!-- <p>no --><P>Yes',
            "Yes",
        ),
        (
            """<p title="a>b" lang=it's>1 < 2 <i hidden>no <i>no</i> no</i>and 3 > 2</p>""",
            "1 < 2 and 3 > 2",
        ),
        (
            '<p><b>One.<br><p>Two.</div></p></p>Three.<p style="display: none">No.',
            "One.\n\nTwo.\n\nThree.",
        ),
        ("<p>Cut off.</p><a href='x", "Cut off."),
        ("<p>Open.</p><script>never closed", "Open."),
        (f"<nav>{MENU}</nav><article></article><footer>Only this.</footer>", ""),
        (f"<p>&#{'9' * 5000};", "\ufffd"),
    ],
)
def test_parses_markup_like_a_browser(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("piece", ["<div>", "<p><b>", "</div>", "<!--", "<a b='", "<"])
def test_handles_pathological_markup_without_deep_recursion_or_quadratic_time(piece):
    assert main_text("<main><p>Start, of it.</p></main>" + piece * 100_000).startswith(
        "Start, of it."
    )


def test_returns_one_row_per_edge_case_row(documents):
    extracted_df = extract_main_text(documents(EDGE_CASE_ROWS), html_col="text")
    expected = ((doc_id, (text or "").strip()) for doc_id, text in EDGE_CASE_ROWS)
    assert Counter(collect_sorted_tuples(extracted_df, "doc_id", "text")) == Counter(
        expected
    )
    assert extract_main_text(documents([]), html_col="text").collect() == []


def test_query_extracts_sample_articles_exactly(spark, sample_dir, sample_rows):
    def build_expected_row(row):
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        return row["page_id"], row["url"], text, len(text)

    assert collect_sorted_tuples(queries.page_main_text(spark, sample_dir)) == sorted(
        map(build_expected_row, sample_rows("pages"))
    )
