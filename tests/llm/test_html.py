"""Tests for wrapper induction. All sites and pages are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starload.llm.html.content import ContentRules, extract_page_text
from starload.llm.html.dom import parse_page
from starload.llm.html.extraction import extract_main_text, induce_wrappers
from starload.llm.html.wrappers import Slot, WrapperRetention, match_trees
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import to_multiset, create_df


def tree(html: str) -> Slot:
    return Slot.of_page(parse_page(html))


def extract_with_shared_wrapper(html_pages: list[str]) -> list[str]:
    wrapper, *other_trees = map(tree, html_pages)
    for other_tree in other_trees:
        wrapper.absorb(other_tree)
    wrapper.forget_the_rare(WrapperRetention())
    return [
        extract_page_text(tree(html), wrapper, ContentRules()) for html in html_pages
    ]


def pages(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    )


def make_article_paragraphs(page_id: int) -> list[str]:
    return [
        generate_text(100 * page_id + index, 25) for index in range(1 + page_id % 4)
    ]


def make_page_without_semantic_markup(page_id: int) -> str:
    """Build a page with no semantic markup and more boilerplate than article text."""
    promo_banner = "<div>Half price this week</div>" * (page_id % 2)
    body = "".join(
        f"<p>{line}"
        for line in [*make_article_paragraphs(page_id), "Thanks for reading."]
    )
    return (
        f"<div><a href=/{page_id}>{generate_text(-page_id, 4)}</a></div>{promo_banner}"
        f"<div><div>{body}</div><div>{generate_text(7777, 400)}</div><div>Visitor {page_id}</div></div>"
        "<div>All rights reserved.</div>"
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp;lt; &#x1F600;\n\t b<br>c<b>d</b><p> <P>e < f",
            "a &lt; 😀 b cd\ne < f",
        ),
        (
            '<title>t</title><script>"</p><p>x"</script><!-- <p>y --><p title="a>b">z',
            "z",
        ),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul><table><tr><td>e<td>f", "a\nb\nc\nd\ne\nf"),
        (
            "<p>one <button>Share</button>two</p><p hidden>no</p><p>cut <a hre",
            "one two\ncut",
        ),
        (
            '<article class="tag-social"><h1>Short</h1></article><aside>Far longer</aside>',
            "Short",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        (
            '<form><div class="with-sidebar"><h1>Title</h1><p>Body</p></div></form>',
            "Title\nBody",
        ),
        (
            "<header><h1>A site with a long name and motto</h1></header><nav>Menu</nav>"
            '<div id="cookieNotice">OK?</div><article><header><h1>Title</h1></header><p>Body'
            '<div class="ad-slot">Buy</div><p>Body</p><form>Mail</form></article>'
            '<section class="comments"><article><p>First!</article></section><aside>More</aside>',
            "Title\nBody\nBody",
        ),
    ],
)
def test_extracts_single_page_using_markup(html, text):
    assert extract_with_shared_wrapper([html]) == [text]


@given(
    st.lists(
        st.sampled_from(["<", ">", "/", "p", "div", "li", "a", " ", '="', "&", "!--"])
    )
)
def test_malformed_markup_never_raises(fragments):
    [text] = extract_with_shared_wrapper(["".join(fragments)])
    assert text == text.strip()


def test_tree_matching_preserves_order_and_depth():
    left = tree("<h1>a</h1><section><ul><li>b</ul></section><dl><dt>c</dl>")
    right = tree("<dl><dt>x</dl><h1>y</h1><section><div><ul><li>z</ul></div></section>")
    assert match_trees(left, right).score == 3


def test_near_duplicate_articles_are_not_treated_as_boilerplate():
    shared_lines = [generate_text(seed, 30) for seed in range(5)]
    articles = [[*shared_lines, f"edition {number}"] for number in range(8)] + [
        shared_lines
    ]
    html_pages = ["".join(f"<p>{line}</p>" for line in lines) for lines in articles]
    assert extract_with_shared_wrapper(html_pages) == [
        "\n".join(lines) for lines in articles
    ]


def test_removes_boilerplate_of_any_length():
    boilerplate = "".join(f"<p>Clause {number} applies.</p>" for number in range(1000))
    html_pages = [
        f"<div><p>{'<p>'.join(make_article_paragraphs(n))}</div><div>{boilerplate}</div>"
        for n in range(6)
    ]
    assert extract_with_shared_wrapper(html_pages) == [
        "\n".join(make_article_paragraphs(n)) for n in range(6)
    ]


def test_wrapper_merged_with_small_fan_in_extracts_unseen_pages(any_spark):
    rows = [
        (n, f"https://Site.example/{n}", make_page_without_semantic_markup(n))
        for n in range(60)
    ]
    wrappers = induce_wrappers(pages(any_spark, rows[:40]), fan_in=4)
    assert [Slot.from_json(row.wrapper).pages for row in wrappers.collect()] == [40]
    assert to_multiset(
        extract_main_text(pages(any_spark, rows), wrappers)
    ) == to_multiset(
        (page_id, url, "\n".join(make_article_paragraphs(page_id)))
        for page_id, url, _ in rows
    )


def test_learns_template_for_small_section_with_distinct_layout(any_spark):
    def make_section_page(page_id: int) -> str:
        body = "<p>".join(make_article_paragraphs(page_id))
        boilerplate = generate_text(8888, 600)
        return f"<table><tr><td><p>{body}</td><td>{boilerplate}</td></tr></table>"

    html_pages = [
        make_section_page(n) if n < 6 else make_page_without_semantic_markup(n)
        for n in range(400)
    ]
    rows = [(n, f"https://site.example/{n}", html) for n, html in enumerate(html_pages)]
    pages_df = pages(
        any_spark, [*rows, (400, "https://site.example/", "<dl><dd>One of a kind</dl>")]
    )
    wrappers = induce_wrappers(pages_df)
    slots = Slot.from_json(wrappers.first().wrapper).children
    assert [(slot.label, slot.pages) for slot in slots if slot.label != "div"] == [
        ("table", 6)
    ]
    assert to_multiset(
        extract_main_text(pages_df, wrappers).select("page_id", "text")
    ) == to_multiset(
        [
            *((n, "\n".join(make_article_paragraphs(n))) for n in range(400)),
            (400, "One of a kind"),
        ]
    )


def test_extracts_text_from_edge_case_rows(spark):
    lines = [generate_text(seed, 20) for seed in range(3000)]
    expected = [
        *(
            (page_id, "http://copies.example/", "the same article")
            for page_id in range(8)
        ),
        (10, None, "no address"),
        (11, "not a url", "no host"),
        (12, "http://long.example/", "\n".join(lines)),
    ]
    rows = [(i, url, "<p>" + text.replace("\n", "<p>")) for i, url, text in expected]
    pages_df = pages(
        spark, [*rows, rows[0], (None, None, "x"), (13, None, None), (14, None, "")]
    )
    texts = extract_main_text(pages_df, induce_wrappers(pages_df))
    assert to_multiset(texts) == to_multiset(
        [*expected, (13, None, ""), (14, None, "")]
    )


def test_empty_input_returns_no_texts(spark):
    assert extract_main_text(
        pages(spark, []), induce_wrappers(pages(spark, []))
    ).isEmpty()
