"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from breedlens.llm import queries
from breedlens.llm.extraction import extract_main_text
from breedlens.llm.html_tree import parse
from breedlens.llm.wrappers import Slot, Wrapper, match_trees
from tests.comparing import assert_rows_equal
from tests.llm.samples import (
    LONG_TEXT,
    create_df,
    generate_text,
    read_stored_rows,
    add_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def extract_main_texts(*pages: str) -> list[str]:
    trees = [parse(page) for page in pages]
    wrapper = Wrapper(trees)
    return [wrapper.main_text(tree) for tree in trees]


def generate_paragraphs(seed: int) -> list[str]:
    return [generate_text((seed, i), 12) for i in range(1 + seed % 4)]


def anonymous_page(seed: int) -> str:
    """Build a page with no semantic markup, so its template must be inferred from other pages."""
    ad_banner = "<div><h3>Half price today</h3></div>" if seed % 3 else ""
    body = "".join(f"<p>{text}" for text in generate_paragraphs(seed))
    return (
        f"<div><div>The Daily Example</div><div>All the news that fits</div></div>{ad_banner}"
        f"<div><p>Filed by our staff{body}<p>Thanks for reading</div>"
        f"<ul><li><a href=/a>{generate_text(seed, 3)}</a><li><a href=/b>{generate_text(-seed, 4)}</a></ul>"
        f"<div>{generate_text('legal', 80)}</div>"
    )


def test_tree_matching_preserves_order_and_depth():
    page = parse("<h2>a</h2><div><p>b</p><ul><li>c</ul></div><p>d</p>")
    heading, container, paragraph = (child.label for child in page.children)
    slots = [
        Slot(container, [Slot(paragraph), Slot(heading)]),
        Slot(heading),
        Slot(paragraph),
    ]
    assert match_trees(Slot("body", slots), page) == (
        4,
        ((0, 1, ((0, 0, ()),)), (2, 2, ())),
    )


def test_classifies_constant_nodes_as_template_and_varying_slots_as_content():
    assert extract_main_texts(*map(anonymous_page, range(6))) == [
        "\n".join(generate_paragraphs(n)) for n in range(6)
    ]
    assert "Thanks for reading" in extract_main_texts(anonymous_page(1))[0]


def test_duplicate_articles_are_not_treated_as_template():
    assert (
        extract_main_texts("<p>Same story</p>", "<p>Same story</p><nav>x</nav>")
        == ["Same story"] * 2
    )


def test_removes_only_fully_constant_nodes_within_article():
    pages = [
        f"<article><h1>Diary</h1><p>Dear diary<p>{generate_text(n, 9)}<div>Print me</div></article>"
        for n in range(8)
    ]
    assert extract_main_texts(*pages) == [
        f"Diary\nDear diary\n{generate_text(n, 9)}" for n in range(8)
    ]


@pytest.mark.parametrize("container", ["article", "div"])
def test_removes_boilerplate_from_middle_of_long_pages(container):
    pages, expected = [], []
    for seed, n_sections in enumerate([3, 4, 30, 45, 60, 90, 150]):
        sections = [
            (generate_text((seed, n), 3), generate_text((n, seed, 0), 9))
            for n in range(n_sections)
        ]
        parts = [f"<h2>{heading}</h2><p>{text}</p>" for heading, text in sections]
        parts.insert(n_sections // 2, "<div>Half price today</div>")
        pages.append(f"<{container}>{''.join(parts)}</{container}>")
        expected.append("\n".join(sum(sections, ())))
    assert extract_main_texts(*pages) == expected


def test_aligns_all_children_of_long_list():
    page = parse("".join(f"<h2>{n}</h2><p>{n}</p>" for n in range(200)))
    slots = [Slot(child.label) for child in page.children]
    assert match_trees(Slot("body", slots), page)[1] == tuple(
        (n, n, ()) for n in range(400)
    )
    slots[100].opening = page.children[300].opening
    assert (100, 300, ()) in match_trees(Slot("body", slots), page)[1]


def test_large_page_does_not_prevent_template_detection_for_later_pages():
    large_page = f"<section>{'<h2>a</h2><p>b</p>' * 24}</section>" * 48
    pages = [
        f"<div><div>The Daily Example</div><p>{generate_text(n, 9)}</div>"
        for n in range(6)
    ]
    assert extract_main_texts(large_page, *pages)[1:] == [
        generate_text(n, 9) for n in range(6)
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;amp; b&#233;&nbsp;\n c&lt;p&gt; 1 < 2", "a &amp; bé c<p> 1 < 2"),
        ("<p><b>un<i>bro</i>ken<br>next<P>last</b></p></div>", "unbroken\nnext\nlast"),
        (
            '<title>t</title><script>a="</p><p>x"</script><!-- <p>y --><p title="a>b">z',
            "z",
        ),
        (
            "<p>a<button><b>Buy</b></button> b<span hidden><span>c</span>d</span> e",
            "a b e",
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>d", "a\nb\nc\nd"),
        (
            "<header><h1>Site</h1></header><div class='cookie-notice'>Agree</div><main><article>"
            "<header><h1>Title</h1></header><p>See <a href=x>this long link</a></p>"
            "<aside>Also</aside><div class='ad-slot'>Buy</div><footer>Tags</footer></article>"
            "<section id=comments><article><p>First!</article></section></main><form>Mail</form>",
            "Title\nSee this long link",
        ),
        (
            "<form><div class=with-sidebar><h1>A</h1><p>Story</p><div id=sidebar>S</div>",
            "A\nStory",
        ),
        (
            f"<div>Offer</div><div><h1>T</h1><p>{'word ' * 9}</div>",
            f"T\n{'word ' * 8}word",
        ),
        ("<div>" * 50_000 + "deep", "deep"),
        ("<h2>a</h2><p>b" * 5_000, "\n".join("ab" * 5_000)),
        ("cut <a href='" + "<a " * 50_000, "cut"),
        ("&#" + "9" * 5_000 + "; &#0000000065;", "� A"),
    ],
    ids=lambda value: value[:24],
)
def test_single_page_extraction_uses_markup(page, text):
    assert extract_main_texts(page) == [text]


@pytest.mark.parametrize("unclosed", ["<div>", "<main>", "<div class=with-sidebar>"])
def test_semantic_roles_apply_at_any_nesting_depth(unclosed):
    pages = [
        f"{unclosed * 3_000}<nav>Menu {n}</nav><article><h1>Day {n}</h1><p>{generate_text(n, 9)}</p>"
        f"<div class=comments><div>First {n}</div>Second {n}</div></article><footer>{n}</footer>"
        for n in range(2)
    ]
    assert extract_main_texts(*pages) == [
        f"Day {n}\n{generate_text(n, 9)}" for n in range(2)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from("<p> </p> <div> </div> <li> <h1> <a <!-- > x &".split())
        )
    )
)
def test_malformed_html_yields_normalized_lines(token_lists):
    for text in extract_main_texts(*map(" ".join, token_lists)):
        assert not text or all(
            line and line == " ".join(line.split()) for line in text.split("\n")
        )


def test_detects_template_in_each_cohort_of_large_site(spark):
    pages = [
        (n, f"HTTP://User@News.example:80/{n}", anonymous_page(3 * n + 1))
        for n in range(200)
    ]
    result = extract_main_text(create_df(spark, pages, PAGES_SCHEMA)).select(
        "page_id", "text"
    )
    assert_rows_equal(
        result, [(n, "\n".join(generate_paragraphs(3 * n + 1))) for n in range(200)]
    )


@pytest.mark.parametrize("cohort_pages", [1, 32])
def test_template_is_inferred_from_all_pages_of_host(spark, cohort_pages):
    pages, expected = [], []
    for tag, threshold in [("div", 100), ("article", 180)]:
        for n in range(200):
            body = generate_text(n, 30)
            boilerplate = "Just often enough" * (n < threshold)
            below_threshold_text = "Just too rare" * (n < threshold - 1)
            page = f"<{tag}><h3>{boilerplate}</h3><p>{body}</p><h4>{below_threshold_text}</h4></{tag}>"
            for copy_index in range(1 if n else 5):
                expected.append((len(pages), f"{body}\n{below_threshold_text}".strip()))
                pages.append(
                    (len(pages), f"http://{tag}.example/{n}/{copy_index}", page)
                )
    result = extract_main_text(
        create_df(spark, pages, PAGES_SCHEMA), cohort_pages=cohort_pages
    )
    assert_rows_equal(result.select("page_id", "text"), expected)


def test_extract_main_text_handles_edge_cases(spark):
    long_page = "<article><p>" + LONG_TEXT.replace("\n", "<p>")
    cases = [
        (1, None, "<p>é🙂<p>shared", "é🙂\nshared"),
        (2, "no host", "<p>other<p>shared", "other\nshared"),
        (3, "http://a.example/", None, ""),
        (None, "http://a.example/", "", ""),
        *[(4, "http://a.example/4", "<p>repeated", "repeated")] * 2,
        (4, "http://a.example/long", long_page, LONG_TEXT),
    ]
    pages_df = add_conflicting_columns(
        create_df(spark, [case[:3] for case in cases], PAGES_SCHEMA),
        "text",
        "host",
        "share",
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert_rows_equal(extract_main_text(pages_df), expected)
    assert extract_main_text(create_df(spark, [], PAGES_SCHEMA)).collect() == []


def test_query_extracts_exact_article_blocks(spark, small_dir):
    expected = []
    for page_id, url, page in read_stored_rows(
        small_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.main_text(spark, small_dir), expected)
