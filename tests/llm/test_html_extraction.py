import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.support import generate_random_text, stored, table
from txlens.llm import queries
from txlens.llm.html_extraction import extract_main_text
from txlens.llm.html_tokens import CLOSE, OPEN, tokenize_page


def create_pages_df(spark, rows):
    return table(spark, "page_id long, url string, html string", rows).coalesce(2)


def make_non_semantic_page(n):
    """Return HTML without semantic markup and its article text. Every fifth article is shorter than its boilerplate."""
    blocks = [
        generate_random_text(n, 4),
        *(
            generate_random_text(100 * n + i, 60 if n % 5 else 2)
            for i in range(1 + n % 3)
        ),
    ]
    promo = "<div class='d'><p>Subscribe today</p></div>" if n % 2 else ""
    links = "".join(
        f"<li><a href='/{link_id}'>{generate_random_text(n + link_id, 2)}</a>"
        for link_id in range(1 + n % 4)
    )
    body = "".join(f"<p>{block}" for block in blocks[1:])
    page_html = (
        f"<div class='a'>{generate_random_text(-1, 200)}</div><div class='b post-{n}'><h1>{blocks[0]}</h1>{body}{promo}"
        f"<ul>{links}</ul><p>Thanks for reading</p></div><div class='c'>{generate_random_text(-n - 2, 20)}</div>"
    )
    return page_html, "\n\n".join(blocks)


def test_query_extracts_sample_articles(spark, medium_dir):
    expected = []
    for page_id, url, page_html in stored(
        medium_dir, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted(queries.html_extraction(spark, medium_dir).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("broadcast_tokens", [10**6, 0])
def test_template_detection_extracts_article_without_semantic_markup(
    spark, broadcast_tokens
):
    pages = {n: make_non_semantic_page(n) for n in range(1, 25)}
    rows = [
        (n, f"https://Plain.example/{n}", page_html)
        for n, (page_html, _) in pages.items()
    ]
    result_df = extract_main_text(
        create_pages_df(spark, [*rows, *[rows[0]] * 40, (99, None, pages[5][0])]),
        broadcast_tokens,
    )
    actual = dict(result_df.select("page_id", "text").collect())
    assert actual.pop(99) != pages[5][1]
    assert actual == {n: text for n, (_, text) in pages.items()}


def test_template_excludes_unordered_or_improperly_nested_equivalence_classes(spark):
    def make_page(n):
        headings = (
            ["<h2>Pros</h2>", "<h3>Cons</h3>"][:: 1 if n % 2 else -1] if n < 4 else []
        )
        outer_headings = (
            ("<h4>Opening</h4>", "<h5>Closing</h5>") if n >= 6 else ("", "")
        )
        return f"<article>{outer_headings[0]}<h1>{generate_random_text(n, 5)}</h1>{''.join(headings)}{outer_headings[1]}</article>"

    rows = [(n, "http://a.example/", make_page(n)) for n in range(10)]
    actual = dict(
        extract_main_text(create_pages_df(spark, rows))
        .select("page_id", "text")
        .collect()
    )
    assert actual[1] == f"{generate_random_text(1, 5)}\n\nPros\n\nCons"
    assert actual[6] == f"Opening\n\n{generate_random_text(6, 5)}\n\nClosing"


def test_handles_edge_cases(spark):
    semantic_html = (
        "<title>No</title><script>a = '</p>'</script><header>No</header><div class='cookie-notice'>No</div><form>"
        "<ARTICLE><header><h1>A &amp;amp; B</h1></header><!-- <p>No --><p title='a > b'>1 < 2,\n <b>bo</b>ld<br>&#233;"
        "<div id=ad-7>No</div><form>No<button>No</button></form><section class=comments><article>No</article></section>"
        "</ARTICLE></form><aside>No</aside><footer>No"
    )
    paragraphs = [generate_random_text(n, 30) for n in range(3000)]
    rows = [
        (None, None, None),
        (1, "nonsense", ""),
        (2, "http://b.example", semantic_html),
        (3, None, "just text"),
    ]
    rows += [(4, "http://c.example", "<div>" * 3000 + "<p>".join(paragraphs))]
    rows += [
        (5, "http://d.example", f"<!-- {n // 2} --><p>The same story</p>")
        for n in range(8)
    ]
    pages_df = create_pages_df(spark, rows).withColumns(
        {"host": lit(1), "text": lit(2), "article": lit(3)}
    )
    expected = [
        "",
        "",
        "A &amp; B\n\n1 < 2, bold é",
        "just text",
        "\n\n".join(paragraphs),
        *["The same story"] * 8,
    ]
    assert [row.text for row in extract_main_text(pages_df).collect()] == expected
    assert extract_main_text(pages_df.limit(0)).collect() == []


FRAGMENTS = [
    "<p>",
    "</p>",
    "<div a='",
    "'>",
    "</div>",
    "<li>",
    "<!--",
    "<script>",
    "<",
    "x",
    "&#0;",
    "&#" + "9" * 5000,
]


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_tokenizer_balances_tags_for_any_input(fragments):
    kinds = [token.kind for token in tokenize_page("".join(fragments))]
    assert kinds.count(OPEN) == kinds.count(CLOSE)
