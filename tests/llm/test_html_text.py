"""Tests for main-text extraction from HTML pages. All sites and pages here are synthetic."""

import html
import re
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexitally.llm import html_text
from lexitally.llm.adjacency import add_lag_lead_columns
from lexitally.llm.html_text import extract_main_text, page_texts
from lexitally.llm.tasks.alignment import longest_common_subsequence
from tests.llm.support import prose, read_stored_rows, with_clashing_columns
from tests.support.compare import assert_rows_equal, create_df

SEQUENCES = st.lists(st.integers(0, 4), max_size=14)


def run_extraction(spark, rows):
    pages_df = create_df(spark, "page_id bigint, url string, html string", *rows)
    return extract_main_text(with_clashing_columns(pages_df)).select("page_id", "text")


def make_unmarked_page(site, *paragraphs):
    """Build a page whose markup does not distinguish template lines from content."""
    lines = [
        f"Welcome to {site}",
        "Home | About",
        *paragraphs,
        "Home | About",
        f"(c) {site}",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


@given(SEQUENCES, SEQUENCES)
def test_lcs_is_a_common_subsequence_of_maximum_length(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        diagonal = lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(diagonal, lcs_length(i + 1, j), lcs_length(i, j + 1))

    positions = longest_common_subsequence(left, right)
    remaining = iter(right)
    assert positions == sorted(set(positions)) and all(
        left[p] in remaining for p in positions
    )
    assert len(positions) == lcs_length(0, 0)


@pytest.mark.parametrize("n_slices", [1, 4, 100])
def test_lag_and_lead_cross_partition_boundaries(spark, n_slices):
    df = spark.range(41).withColumn("key", F.floor(F.col("id") * 0.7))
    offset_specs = {"before": ("id", -2), "after": ("id", 1)}
    result = add_lag_lead_columns(
        df, df.select("key"), offset_specs, n_slices, ["id"]
    ).drop("key")
    expected = [
        (n, n - 2 if n > 1 else None, n + 1 if n < 40 else None) for n in range(41)
    ]
    assert_rows_equal(result, expected)


def test_page_diffing_removes_section_templates_without_markup_hints(
    spark, monkeypatch
):
    monkeypatch.setattr(html_text, "shuffle_partitions_for", lambda pages: 7)
    sections = [
        "https://a.example/news",
        "http://A.example/shop",
        "https://b.example/news",
    ]
    articles = {n: [prose(n, 9), prose(-n, 5) + "."] for n in range(1, 46)}
    # Two adjacent pages quote the same sentence, and one article repeats a template line.
    articles[12].append("A well-known saying.")
    articles[15].append("A well-known saying.")
    articles[30].insert(1, f"Welcome to {sections[0]}")
    rows = [
        (
            n,
            f"{sections[n % 3]}/{n}?ref=x#top",
            make_unmarked_page(sections[n % 3], *article),
        )
        for n, article in articles.items()
    ]
    assert_rows_equal(
        run_extraction(spark, rows),
        [(n, "\n".join(lines)) for n, lines in articles.items()],
    )


def test_duplicate_pages_keep_their_content(spark):
    page = make_unmarked_page("a", "The story.")
    other_page = make_unmarked_page("a", "Another.")
    urls = [f"https://a.example/{path}" for path in ("1", "1?utm=x", "2")]
    rows = list(zip(range(3), urls, [page, page, other_page], strict=True))
    assert_rows_equal(
        run_extraction(spark, rows), enumerate(["The story.", "The story.", "Another."])
    )


@pytest.mark.usefixtures("as_if_large")
def test_removes_template_from_long_runs_of_duplicate_pages(spark, monkeypatch):
    monkeypatch.setattr(html_text, "shuffle_partitions_for", lambda pages: 3)
    pages = [
        *[("1", "Repeated.", "")] * 7,
        *[(f"2?utm={n}", f"Seen {n} times.", "") for n in range(7)],
        *[(f"3/{n}", "Mirrored.", "<nav>More</nav>" * n) for n in range(7)],
        ("4", "Alone.", ""),
    ]
    rows = [
        (n, f"https://a.example/{path}", menu + make_unmarked_page("a", article))
        for n, (path, article, menu) in enumerate(pages)
    ]
    expected = [(n, article) for n, (_, article, _) in enumerate(pages)]
    assert_rows_equal(run_extraction(spark, rows + rows[:1]), expected + expected[:1])


def test_markup_rules_remove_page_specific_boilerplate(spark):
    page = """<!DOCTYPE html><html><head><title>Title</title><style>p {}</style>
        <script>var s = "</p>";</script></head><body class="sidebar-left">
        <header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a><li>News</ul></nav>
        <div class="page has-sidebar"><div id="cookie-bar">We use cookies</div><!-- <p>old</p> -->
        <article><header><h1>Fish &amp; chips</h1></header>
        <p>One <b>bold</b>,\n  <a href="/x">linked</a>&nbsp;word <span class="ad">Buy</span>here.
        <p>1 &lt; 2 &amp;amp; caf&#233;<br>Next<div class="ad-slot">Buy now</div>
        <ul><li>first<li>second</ul><form><label>Name</label><input></form>
        <section class="comments"><article><p>Nice!</p></article></section></article>
        <aside>More</aside><div>Unnamed teaser</div></div><footer>Legal</footer>"""
    text = "Fish & chips\nOne bold, linked word here.\n1 < 2 &amp; café\nNext\nfirst\nsecond"
    assert_rows_equal(
        run_extraction(spark, [(1, "https://a.example/", page)]), [(1, text)]
    )


@pytest.mark.parametrize(
    "page",
    [
        '<div id="header">Site</div><div class="entry-header">Title</div><div>Text</div>',
        '<form><div>Site</div><div role="main"><header>Title</header>Text</div></form>',
        '<article class="topic-social"><h2>Title</h2>Text</article><article class="comment">Hi',
        "<table><tr><td><a>Home</a> <a>News</a><td><b>Title</b><br>Text<p hidden>Old</table>",
    ],
)
def test_extracts_text_from_single_page_layouts(spark, page):
    assert_rows_equal(
        run_extraction(spark, [(1, "https://a.example/", page)]), [(1, "Title\nText")]
    )


def test_handles_edge_case_rows(spark):
    lines = [f"line {n}" for n in range(20_000)]
    rows = [
        (1, "https://a.example/1", None),
        (2, "https://a.example/2", ""),
        *[(3, "https://a.example/3", "<p>same</p>")] * 3,
        (None, None, "<p>no address</p><p>one"),
        (4, None, "<p>no address</p></b></div>two"),
        (5, "not a url \n", "plain <i>text"),
        (6, "https://b.example/6", make_unmarked_page("b", *lines)),
        (7, "https://b.example/7", make_unmarked_page("b", "<div>" * 20_000 + "deep")),
    ]
    texts = ["", "", *["same"] * 3, "no address\none", "no address\ntwo", "plain text"]
    expected = zip(
        [row[0] for row in rows], [*texts, "\n".join(lines), "deep"], strict=True
    )
    assert_rows_equal(run_extraction(spark, rows), expected)


def test_empty_input_returns_empty_result(spark):
    assert run_extraction(spark, []).isEmpty()


def test_text_of_stored_pages_matches_article_elements(spark, larger_dir):
    expected = []
    for page_id, url, page_html in read_stored_rows(
        larger_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(page_texts(spark, larger_dir).drop("n_template_lines"), expected)
