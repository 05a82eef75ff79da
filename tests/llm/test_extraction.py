"""Tests for HTML main text extraction. All pages are synthetic; some are deliberately malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import queries
from forecourt.llm.batches import text_udf
from forecourt.llm.extraction import rank_content_paths, with_main_text
from forecourt.llm.markup import Page
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    generate_words,
    with_clashing_columns,
)
from tests.support.rows import create_df, to_multiset

PAGE_SCHEMA = "url string, html string"


def extract_main_text(source):
    page = Page(source)
    return "\n".join(
        text for path, text in page.blocks if path.startswith(page.best_path or "?")
    )


def make_post_page(page_id, article_words, thread_words, css_class="story"):
    """Return (html, article text) for a page with an article above a comment thread.

    The two can only be distinguished using other pages from the same host.
    """
    article, thread = (
        " ".join(generate_words(num_words, page_id))
        for num_words in (article_words, thread_words)
    )
    body = f'<div class="{css_class} n-{page_id}"><p>{article}</div><div class=talk><p>{thread}</div>'
    return f"<body class=p{page_id}>{body}", article


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            "<p>a\n\t b&nbsp;&amp;lt; &#233;<b>c</b><br>d<p> e </p>f",
            "a b &lt; éc\nd\ne\nf",
        ),
        (
            '<title>t</title><script>x="</p>"</script><STYLE>p{}</STYLE><!-- <p>c --><p>a',
            "a",
        ),
        (
            '<p title="x>y">1 < 2<img src=a/><p><b>open<p>cut<a href="',
            "1 < 2\nopen\ncut",
        ),
        (
            "<header>h</header><article><h1>T</h1><div>a</div></article><footer>f",
            "T\na",
        ),
        (
            "<header><h1>site</h1></header><article><header><h1>T</h1>by</header><p>a",
            "T\na",
        ),
        (
            "<article>a<aside>s</aside><form>f</form><div class='top-ad'>x</div>b</article>",
            "a\nb",
        ),
        (
            "<main><p>a <span class=share>x</span>b<p hidden>x<p><button>x</button>c",
            "a b\nc",
        ),
        (
            "<article>a</article><div id=comments><article>much longer talk</article></div>",
            "a",
        ),
        ("<p>see <a>this</a><ul><li><a>x</a><li><a>y</a><li><a>z</a></ul>", "see this"),
        ("<form><div class='page sidebar-left'><h1>T</h1>a</div></form>", "T\na"),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>",
            "a\nb\nc\nd\ne",
        ),
        ("<nav>n</nav><div class=cookie-notice>c</div>", ""),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text_from_single_page(source, expected):
    assert extract_main_text(source) == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from("<p> </p> <div> </div> <b> </b> <li> <td> <br> </ul> w".split())
    )
)
def test_preserves_all_words_for_any_tag_order(tokens):
    blocks = Page(" ".join(tokens)).blocks
    assert " ".join(text for _, text in blocks).split() == ["w"] * tokens.count("w")


@pytest.mark.usefixtures("either_plans")
def test_host_content_paths_override_top_scoring_comment_thread(spark):
    posts = [make_post_page(n, 80, 10) for n in range(8)] + [
        make_post_page(n, 80, 10, "recipe") for n in range(8, 12)
    ]
    posts += [
        make_post_page(12, 5, 200),
        make_post_page(13, 5, 200, "recipe"),
        make_post_page(14, 80, 10, "unique"),
    ]
    pages_df = create_df(
        spark,
        PAGE_SCHEMA,
        [(f"http://A.test/{n}", page) for n, (page, _) in enumerate(posts)],
    )
    assert extract_main_text(posts[12][0]) != posts[12][1]
    assert rank_content_paths(pages_df).collect() == [
        ("a.test", ["/div.n.story/", "/div.n.recipe/"])
    ]
    assert to_multiset(with_main_text(pages_df).select("html", "text")) == to_multiset(
        posts
    )


def test_handles_edge_case_rows(spark):
    lines = [f"line {n}" for n in range(30_000)]
    expected = [(None, None, ""), ("no host", "", ""), (None, "plain", "plain")]
    expected += [("http://a.test", "<div>same", "same")] * 3 + [
        ("http://a.test", None, "")
    ]
    expected += [
        ("http://a.test", "<article><p>" + "<p>".join(lines), "\n".join(lines))
    ]
    pages_df = create_df(
        spark, f"{PAGE_SCHEMA}, text string", [(*row[:2], "old") for row in expected]
    )
    actual = with_main_text(with_clashing_columns(pages_df)).collect()
    assert_conflicting_columns_preserved(actual)
    assert to_multiset(row[:3] for row in actual) == to_multiset(expected)


def test_python_udf_filter_chains_without_materialization(spark):
    extracted_df = with_main_text(
        create_df(spark, PAGE_SCHEMA, [(None, "<p>one"), (None, "<nav>two")])
    )
    filtered_df = extracted_df.filter(
        text_udf(lambda texts: texts, "string")("text") != ""
    )
    assert filtered_df.select("text").collect() == [("one",)]


def test_empty_input_returns_no_rows(spark):
    assert with_main_text(create_df(spark, PAGE_SCHEMA, [])).count() == 0


def test_query_extracts_text_of_each_article_element(spark, medium_export):
    expected = []
    for page_id, url, source in queries.table(spark, medium_export, "pages").collect():
        article = source.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(
        queries.page_texts(spark, medium_export).drop("content_path")
    ) == to_multiset(expected)
