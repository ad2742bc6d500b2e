"""Tests for main text extraction across page layouts. All pages are synthetic, and malformed markup is intentional."""

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratecast.llm import jobs
from ratecast.llm.main_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_weights,
    extract_page_text,
)
from ratecast.llm.min_cut import min_cut_labels
from ratecast.session import create_local_df
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import generate_text, with_conflicting_columns

# Opening tag for each page section, in three markup styles.
STYLES = {
    "semantic": {
        **{
            section: section
            for section in ("header", "nav", "main", "article", "aside", "footer")
        },
        **{
            "notice": 'div role="dialog"',
            "advert": 'div class="ad-slot"',
            "comments": "section",
            "comment": "article",
        },
    },
    "named": {
        **{
            section: f'div id="{section}"'
            for section in ("header", "nav", "main", "footer", "comments", "advert")
        },
        **{
            "article": 'div class="post has-comments"',
            "aside": 'div class="sideBar"',
            "notice": 'p class="cookie"',
        },
    },
    "anonymous": {},
}

FRAGMENTS = [
    *"<>/!-[&#;= x",
    "<p>",
    "</p>",
    "<li>",
    "<a href>",
    "<h1>",
    "<form>",
    "<script>",
    "<![x",
]


def generate_page(style, seed):
    """Return an HTML page with assorted boilerplate, along with its expected article text."""
    rng = random.Random(seed)

    def render_section(name, *content):
        opening_tag = STYLES[style].get(name, f'div class="c{rng.randrange(99)}"')
        return f"<{opening_tag}>{''.join(content)}</{opening_tag.split()[0]}>"

    def make_text(min_words, max_words):
        return generate_text(rng.random(), rng.randint(min_words, max_words))

    def render_links():
        return f"<ul>{''.join(f'<li><a href=/{i}>{make_text(1, 6)}</a>' for i in range(5))}</ul>"

    blocks = [("h1", make_text(3, 9))] + [
        ("p", f"{make_text(25, 90)}.") for _ in range(rng.randint(2, 7))
    ]
    blocks[2:2] = [
        ("h2", make_text(1, 4)),
        ("p", "Yes."),
        ("blockquote", make_text(5, 20)),
    ]
    article = [f"<{tag}>{text}</{tag}>" for tag, text in blocks]
    article.insert(
        4,
        render_section(
            "advert",
            (
                f"{make_text(8, 20)}."
                if style != "anonymous"
                else f"<a href=/>{make_text(8, 20)}</a>"
            ),
        ),
    )
    n_comments = rng.randint(0, 9)
    comments = [
        render_section(
            "comment", f"<a href=/u>{make_text(1, 2)}</a><p>{make_text(10, 70)}.</p>"
        )
        for _ in range(n_comments)
    ]
    html = "".join(
        [
            f"<html><head><title>{make_text(3, 5)}</title><script>a='<p>b</p>'</script></head><body>",
            render_section("notice", f"{make_text(15, 40)}. <button>OK</button>"),
            render_section(
                "header",
                f"<p>{make_text(2, 6)}</p>",
                render_section("nav", render_links()),
            ),
            render_section(
                "main",
                render_section("article", *article, render_links()),
                render_section("comments", "<h3>Replies</h3>", *comments),
            ),
            render_section(
                "aside",
                f"<h3>{make_text(1, 3)}</h3><p>{make_text(10, 30)}.</p>",
                render_links(),
            ),
            f"<form><label>{make_text(3, 12)}</label><input></form>",
            render_section("footer", f"<p>&copy; {make_text(5, 25)}.</p>"),
        ]
    )
    return html, "\n\n".join(text for _, text in blocks)


def make_pages_df(spark, html_pages):
    return create_local_df(
        spark, list(enumerate(html_pages)), "page_id bigint, html string"
    ).repartition(3)


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 9)), max_size=15
    ),
)
def test_min_cut_cost_matches_brute_force(node_scores, edges):
    def compute_cost(labels):
        unary_cost = sum(
            abs(score)
            for score, label in zip(node_scores, labels)
            if (score > 0) != label
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        )

    assert compute_cost(min_cut_labels(node_scores, edges)) == min(
        map(compute_cost, product([False, True], repeat=7))
    )


@pytest.mark.parametrize("style", STYLES)
def test_extracts_article_without_boilerplate(style):
    for html, article in (generate_page(style, seed) for seed in range(100)):
        assert extract_page_text(html) == article


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("just text", "just text"),
        (
            "<p>A&amp;B &lt;i&gt; &#233;&eacute; un<b>cut</b>\n\t a<br>b</p>",
            "A&B <i> éé uncut a b",
        ),
        (
            "<article><p><b>one<br><p>two</b> more<br> <br>three</span></article>",
            "one\n\ntwo more\n\nthree",
        ),
        (
            "<p>seen<!-- no --><span hidden>no</span><i style='display: none'>no</i><![if no]><a href='cut",
            "seen",
        ),
        ("<nav><a href=/>only</a></nav><footer>furniture</footer>", ""),
        (
            "<article><header><h1>Title</h1>share</header><p>Text.</p></article>",
            "Title\n\nText.",
        ),
        (f"<form><div>{generate_text(1, 60)}</div></form>", generate_text(1, 60)),
        (
            f"<table><tr><td><a href=/>menu<td>{generate_text(1, 60)}<tr><td>imprint</table>",
            generate_text(1, 60),
        ),
    ],
    ids=[
        "bare",
        "references",
        "unclosed",
        "hidden",
        "furniture",
        "header",
        "form",
        "table",
    ],
)
def test_extracts_expected_text_from_small_pages(html, expected):
    assert extract_page_text(html) == expected


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_malformed_markup(fragments):
    assert isinstance(extract_page_text("".join(fragments)), str)


def test_weights_fitted_on_semantic_markup_generalize_to_unlabeled_pages(spark):
    training_df = make_pages_df(
        spark, [generate_page("semantic", seed)[0] for seed in range(60)]
    )
    weights = fit_weights(training_df, sample_pages=30)
    assert (
        weights
        != PRIOR_WEIGHTS
        == fit_weights(make_pages_df(spark, [None, "<p>unmarked</p>"]))
    )
    for html, article in (generate_page("anonymous", seed) for seed in range(100, 200)):
        assert extract_page_text(html, weights) == article


def test_handles_edge_case_rows_and_large_pages(spark):
    paragraphs = [f"{generate_text(i, 12)}." for i in range(20_000)]
    html_pages = [
        None,
        "",
        "<p>same</p>",
        "<p>same</p>",
        "<div>" * 20_000 + "deep",
        "<p>".join(["<article>", *paragraphs]),
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(make_pages_df(spark, html_pages)).selectExpr(
            "*", "1 AS text"
        )
    )
    expected = ["", "", "same", "same", "deep", "\n\n".join(paragraphs)]
    assert collect_sorted_rows(extracted_df, "page_id", "text") == list(
        enumerate(expected)
    )


def test_sample_page_text_matches_article_element(spark, sample_tables):
    pages_df = spark.read.parquet(f"{sample_tables}/pages.parquet")
    normalized_article_expr = r"regexp_replace(regexp_extract(html, '(?s)<article>(.*)</article>'), '<[^>]*>|&\\w+;|[\\s&\"]', '')"
    normalized_text_expr = r"regexp_replace(text, '[\\s&\"<>]', '')"
    extracted_df = jobs.page_texts(spark, sample_tables)
    assert collect_sorted_rows(
        extracted_df.selectExpr("page_id", normalized_text_expr)
    ) == collect_sorted_rows(pages_df.selectExpr("page_id", normalized_article_expr))
