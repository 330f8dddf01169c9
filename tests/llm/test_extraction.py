"""Tests for wrapper induction on synthetic sites with known article text."""

import html
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fillbook.llm import queries
from fillbook.llm.articles import select_article_blocks, get_content_blocks
from fillbook.llm.dom import Page
from fillbook.llm.extraction import apply_wrappers, extract_main_text, induce_wrappers
from fillbook.llm.tree_matching import align, extract_layout, merge_layouts, size_of
from tests.llm.support import frame, make_text, with_clashing_columns, words
from tests.support.compare import collect_sorted_rows

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
HTML_FRAGMENTS = '<div> </div> <p> </p> <li> <ul> <h1> <article> </article> <nav> <td> <!-- --> <script> < > = " x'.split()
TAG_SOUP = st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join)
LABELS = st.sampled_from("abc")
FORESTS = st.recursive(
    st.just(()),
    lambda children: st.lists(st.tuples(LABELS, children), max_size=6).map(tuple),
)


def extract_by_markup(page_html: str) -> list[str]:
    blocks = get_content_blocks(Page(page_html))
    return [
        block.text
        for block in select_article_blocks(blocks, [block.unlinked for block in blocks])
    ]


def make_unmarked_page(n: int) -> tuple[str, str]:
    """Return HTML with no markup identifying the article, and its expected main text. Every fifth article is short."""
    blocks = [
        make_text(4, f"title {n}"),
        *(make_text(3 if n % 5 == 0 else 60, (n, part)) for part in range(1 + n % 3)),
    ]
    comments = "".join(
        f"<div class='k7'><p>{make_text(12, (n, 'comment', c))}</p></div>"
        for c in range(n % 4)
    )
    page_html = (
        f"<div class='k1'><a href='/'>Home</a> <a href='/{n}'>{make_text(1, n)}</a></div><div class='wrap'>"
        f"<div class='x'><h1>{blocks[0]}</h1><div class='y'>{make_text(8, f'offer {n % 2}')}</div>"
        f"{''.join(f'<p>{text}' for text in blocks[1:])}<p>Please tell your friends.</div>"
        f"<div class='z'>{comments}</div><div class='w'><p>{make_text(400, 'about us')}</p></div></div>"
    )
    return page_html, "\n\n".join(blocks)


@pytest.mark.parametrize(
    "source, expected",
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&nbsp;\n x<b>y</b><br>z<p>1 < 2",
            ["a&b <i> é xy z", "1 < 2"],
        ),
        (
            '<title>t</title><script>var t="</p>x";</script><style>p{}</style><!-- <p>c --><p title="a>b">kept',
            ["kept"],
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>A</h1></header>b<aside>c</aside></article>d",
            ["A", "b"],
        ),
        (
            "<article><h1>A</h1><p>b</p><div id='readerComments'><article>long comment</article></div>",
            ["A", "b"],
        ),
        (
            "<div class='with-sidebar'><h1>A</h1><p>body</p><form>Mail</form><p hidden>x</div>",
            ["A", "body"],
        ),
        (
            "<div><h1>A</h1><div><p>body</p><ul><li>x<li>y</ul></div><div><p>more</p></div>",
            ["A", "body", "x", "y"],
        ),
        (
            "<main><h1>A</h1><section><p>first</section><section><p>next</section></main>",
            ["A", "first", "next"],
        ),
        (
            "<article><p id='navío'>a<p class='adéquat'>b<p class='ad-été'>c</article>",
            ["a", "b"],
        ),
        ("plain text", ["plain text"]),
        ("<p>cut off <a href='", ["cut off"]),
        ("<div>" * 5000 + "deep", ["deep"]),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"]),
    ],
    ids=range(12),
)
def test_extracts_single_page_using_markup(source, expected):
    assert extract_by_markup(source) == expected


def test_tree_matching_preserves_order_and_depth():
    leaf_b, leaf_c = ("b", ()), ("c", ())
    layout = ("r", (("a", (leaf_b, leaf_c)), leaf_b))
    template = ("r", (leaf_b, ("a", (leaf_c,)), ("a", (leaf_b, ("x", ()), leaf_c))))
    assert align(layout, template) == {0: 0, 1: 4, 2: 5, 3: 7}


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TAG_SOUP, min_size=1, max_size=3))
def test_arbitrary_markup_parses_and_merged_template_contains_every_layout(html_pages):
    layouts = [
        extract_layout(Page(page_html).elements[0])[0] for page_html in html_pages
    ]
    assert all(
        text for page_html in html_pages for text in extract_by_markup(page_html)
    )
    assert [len(align(layout, merge_layouts(layouts))) for layout in layouts] == list(
        map(size_of, layouts)
    )


@settings(deadline=None, database=None, max_examples=300)
@given(FORESTS, FORESTS)
def test_alignment_is_maximum_matching_that_preserves_order_and_depth(
    left_forest, right_forest
):
    @cache
    def max_matching_size(left: tuple, right: tuple) -> int:
        if not (left and right):
            return 0
        head_match_size = (
            1 + max_matching_size(left[0][1], right[0][1])
            if left[0][0] == right[0][0]
            else 0
        )
        return max(
            max_matching_size(left[1:], right),
            max_matching_size(left, right[1:]),
            head_match_size + max_matching_size(left[1:], right[1:]),
        )

    assert len(align(("r", left_forest), ("r", right_forest))) == 1 + max_matching_size(
        left_forest, right_forest
    )


@pytest.mark.parametrize(
    "record, nodes",
    [
        ("<div class='q'>{0}</div><div class='a'>{0}</div>", 3),
        ("<section><h2 id='{0}'></section>", 3),
    ],
)
def test_layout_does_not_grow_with_alternating_or_anchored_records(record, nodes):
    page = Page("".join(map(record.format, words(500, "records"))))
    assert size_of(extract_layout(page.elements[0])[0]) == nodes


def test_extracts_full_text_from_pages_with_thousands_of_distinct_sections(spark):
    names_by_page = [words(6_000, n) for n in range(4)]
    bodies = [
        "".join(f"<section id='{name}'>{name}</section>" for name in section_names)
        for section_names in names_by_page
    ]
    pages_df = frame(
        spark,
        [
            (n, "//example.org", f"<article>{body}</article>")
            for n, body in enumerate(bodies)
        ],
        PAGES_SCHEMA,
    )
    assert collect_sorted_rows(extract_main_text(pages_df), "page_id", "text") == list(
        enumerate(map("\n\n".join, names_by_page))
    )


def test_removes_host_boilerplate_without_markup_hints(spark, either_size):
    rows = [
        (n, f"https://News.example.org:8080/{n}", make_unmarked_page(n)[0])
        for n in range(30)
    ]
    wrappers_df = induce_wrappers(frame(spark, rows[:20], PAGES_SCHEMA))
    assert collect_sorted_rows(wrappers_df, "host") == [("news.example.org",)]
    texts = collect_sorted_rows(
        apply_wrappers(frame(spark, rows, PAGES_SCHEMA), wrappers_df), "page_id", "text"
    )
    assert texts == [(n, make_unmarked_page(n)[1]) for n in range(30)]


def test_preserves_full_text_when_host_has_only_versions_of_one_article(spark):
    html_template = "<article><h1>Same</h1><p>story</p><p>version {}</p></article>"
    pages_df = frame(
        spark,
        [(n, "http://example.org/", html_template.format(n)) for n in range(6)],
        PAGES_SCHEMA,
    )
    assert collect_sorted_rows(extract_main_text(pages_df), "text") == [
        (f"Same\n\nstory\n\nversion {n}",) for n in range(6)
    ]


def test_preserves_all_paragraphs_when_long_article_has_near_duplicates(spark):
    long_paragraphs = [make_text(500, ("long", part)) for part in range(20)]
    rows = []
    for num_copies in (2, 25):
        bodies = [[make_text(20, (n, part)) for part in range(2)] for n in range(10)]
        bodies += [[*long_paragraphs, f"update {n}"] for n in range(num_copies)]
        for n, body in enumerate(bodies):
            page_html = f"<article><h1>Title {n}</h1><p>{'<p>'.join(body)}</article>"
            rows.append(
                (
                    len(rows),
                    f"//{num_copies}.example.org",
                    page_html,
                    "\n\n".join([f"Title {n}", *body]),
                )
            )
    texts = dict(
        collect_sorted_rows(
            extract_main_text(frame(spark, [row[:3] for row in rows], PAGES_SCHEMA)),
            "page_id",
            "text",
        )
    )
    assert [page_id for page_id, *_, text in rows if texts[page_id] != text] == []


def test_preserves_unique_text_in_rotating_boilerplate_slot(spark):
    notices = [make_text(30, n % 2) for n in range(39)] + ["A correction."]
    html_template = (
        "<article><h1>Title {0}</h1><div class='y'>{1}</div><p>story {0}</article>"
    )
    pages_df = frame(
        spark,
        [
            (n, "//example.org", html_template.format(n, text))
            for n, text in enumerate(notices)
        ],
        PAGES_SCHEMA,
    )
    expected = [f"Title {n}\n\nstory {n}" for n in range(39)] + [
        "Title 39\n\nA correction.\n\nstory 39"
    ]
    assert collect_sorted_rows(extract_main_text(pages_df), "page_id", "text") == list(
        enumerate(expected)
    )


@pytest.mark.parametrize("options", [{}, {"template_layouts": 3}])
def test_removes_boilerplate_from_site_section_with_rare_layouts(spark, options):
    notice = f"<div class='w'><p>{make_text(100, 'about us')}</div>"
    rows = []
    for n in range(128):
        rows.append(
            (
                n,
                "//example.org",
                f"<div class='x'><h1>Title {n}</h1><p>story {n}</div>",
                n // 2,
            )
        )
    for n in range(128, 700):
        rows.append(
            (
                n,
                "//example.org",
                f"<div class='y'><h1>Title {n}</h1><p>story {n}</div>{notice}",
                n,
            )
        )

    def add_layout_divs(page_html: str, layout_mask: int) -> str:
        return page_html + "".join(
            f"<div class='{name}'></div>"
            for n, name in enumerate("abcdefghij")
            if layout_mask >> n & 1
        )

    pages_df = frame(
        spark,
        [
            (n, url, add_layout_divs(page_html, layout_mask))
            for n, url, page_html, layout_mask in rows
        ],
        PAGES_SCHEMA,
    )
    texts = collect_sorted_rows(
        extract_main_text(pages_df, **options), "page_id", "text"
    )
    assert sum(text == f"Title {n}\n\nstory {n}" for n, text in texts) == len(rows)


def test_removes_only_notices_shared_by_all_pages_on_small_hosts(spark):
    notice, rows = "Please tell your friends.", []

    def add_page(host: str, blocks: list[str], boilerplate: list[str]) -> None:
        page_html = (
            f"<div><h1>{blocks[0]}</h1><p>{'<p>'.join(blocks[1:] + boilerplate)}</div>"
        )
        rows.append(
            (len(rows), f"//{host}.example.org", page_html, "\n\n".join(blocks))
        )

    for n in range(2):
        add_page("two", [f"Title {n}", make_text(40, n)], [notice])
        add_page("versions", [f"Title {n}", make_text(40, "story"), f"update {n}"], [])
    for n in range(3):
        add_page("three", [f"Title {n}", make_text(40, n), f"quote {n // 2}"], [notice])
    pages_df = frame(spark, [row[:3] for row in rows], PAGES_SCHEMA)
    assert collect_sorted_rows(extract_main_text(pages_df), "page_id", "text") == [
        (row[0], row[3]) for row in rows
    ]


def test_handles_edge_case_rows(spark):
    duplicate_template = "<nav>{}</nav><article><h1>Same</h1><p>story</p></article>"
    long_text = make_text(300_000, "long")
    rows = [
        (n, "http://copies.example.org/", duplicate_template.format(n), "Same\n\nstory")
        for n in range(30)
    ]
    rows += [
        (
            30 + n,
            "http://copies.example.org/",
            f"<article><h1>{n}</h1></article>",
            str(n),
        )
        for n in range(4)
    ]
    rows += [
        (40, None, "<p>no url", "no url"),
        (None, "no host", "", ""),
        (41, "http://copies.example.org/", None, ""),
    ]
    rows += [(42, "//long.example.org", f"<p>{long_text}", long_text)] * 2
    pages_df = with_clashing_columns(
        frame(spark, [row[:3] for row in rows], PAGES_SCHEMA)
    ).selectExpr("*", "1 host", "2 text")
    assert sorted(collect_sorted_rows(extract_main_text(pages_df)), key=str) == sorted(
        [(*row[:2], row[3]) for row in rows], key=str
    )


def test_page_texts_query_returns_all_article_blocks(spark, data_dir):
    corpus_dir, expected = str(data_dir / "sf0.1"), []
    for page_id, url, page_html in collect_sorted_rows(
        queries.read_corpus_table(spark, corpus_dir, "pages")
    ):
        parts = re.split(
            r"</?(?:p|h1)>",
            re.search(r"<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        blocks = [
            " ".join(html.unescape(re.sub(r"<[^>]*>", "", part)).split())
            for part in parts
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, corpus_dir)) == expected
