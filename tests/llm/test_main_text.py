"""All pages in these tests are synthetic, and some are intentionally malformed."""

import re
from html import escape, unescape
from itertools import product

import numpy as np
import pytest

from starledger.llm import dom
from starledger.llm.dom import Forest
from starledger.llm.main_text import TrainingConfig, train_extractor
from starledger.llm.page_layouts import compose_page
from starledger.llm.queries import page_main_texts
from starledger.llm.tables import read_table
from starledger.llm.tree_field import (
    CLUTTER,
    CONTENT,
    FRAME,
    TRANSITIONS,
    Trees,
    compute_log_potentials,
    negative_log_likelihood,
    sum_product,
)
from tests.llm.corpus import prose
from tests.support import assert_rows_equal, collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string"
HEADLINE = "Rain returns to the valley"
ONE, TWO, THREE = (
    " ".join(prose(i, size).split()) for i, size in enumerate((60, 25, 90))
)
BODY = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
LINKS = "".join(f'<li><a href="/{i}">Topic {i}</a></li>' for i in range(8))
COMMENTS = [prose(10 + i, 70) for i in range(12)]
LAYOUTS = {
    "semantic": f"""<header><h1>Daily</h1><nav><ul>{LINKS}</ul></nav></header><main><article><header><h1>{HEADLINE}</h1>
        </header><p>{ONE}<aside>{prose(5, 40)}</aside><p>{TWO}</p><div class="ad-slot">{prose(6, 20)}</div>
        <p>{THREE}</p>
        <section id="comments">{"".join(f"<article><p>{text}</p></article>" for text in COMMENTS)}</section></article>
        </main><footer><p>{prose(7, 50)}</p></footer>""",
    "classes": f"""<div id="cookieBar"><p>{prose(5, 45)}</p></div><ul class="topMenu">{LINKS}</ul>
        <div class="layout has-sidebar"><div class="post"><h2>{HEADLINE}</h2><div class="post-body">{BODY}</div></div>
        <div class="sidebar"><p>{prose(6, 200)}</p></div></div>
        {"".join(f'<div class="comment"><p>{text}</p></div>' for text in COMMENTS)}
        <div id="foot">{prose(7, 30)}</div>""",
    "meaningless classes": f"""<div class="x1"><ul>{LINKS}</ul></div><div class="x2">{prose(5, 30)}</div>
        <div class="x3"><div class="x4"><h1>{HEADLINE}</h1>{BODY}</div><div class="x5"><h3>More</h3><ul>{LINKS}</ul></div>
        <div class="x6">{"".join(f'<div class="x7"><span>Kim</span><p>{text}</p></div>' for text in COMMENTS)}</div>
        </div><div class="x8"><p>{prose(7, 30)}</p></div>""",
    "table": f"""<table><tr><td colspan=2><a href="/">Daily</a><tr><td><ul>{LINKS}</ul><td><h2>{HEADLINE}</h2>
        {ONE}<br><br>{TWO}<br><br>{THREE}<tr><td colspan=2><font size=1>{prose(7, 12)}</font></table>""",
    "inside one form": f"""<form id="page"><ul>{LINKS}</ul><div><h1>{HEADLINE}</h1>{BODY}</div><div><p>{prose(5, 15)}
        <input name="mail"><button>Send</button></div></form>""",
    "bare": f"<h1>{HEADLINE}</h1>{BODY}",
}
# Each value is (page template, paragraph template, comment template).
SITE_TEMPLATES = {
    "named": (
        "<ul class=menu>{links}</ul><div class=cookie>{other}</div><div id=content><h1>{head}</h1>{body}</div>"
        "<div class=sidebar><p>{other}</div><div class=comments>{comments}</div><div class=foot>{other}</div>",
        "<p>{}",
        "<div><b>Kim</b><p>{}</div>",
    ),
    "clutter inside main": (
        "<header><p>{other}</header><main><h1>{head}</h1>{body}<div class=advert>{other}</div>"
        "<section class=comments>{comments}</section><form>{other}<input></form></main><footer>{other}</footer>",
        "<div class=block><div><p>{}</p></div></div>",
        "<article><h4>Kim</h4><p>{}</article>",
    ),
    "coded": (
        "<div class=a1><ul>{links}</ul></div><div class=b2>{other}</div><div class=c3><h1>{head}</h1>{body}</div>"
        "<div class=d4><h3>More</h3><ul>{links}</ul></div><div class=e5>{comments}</div><div class=g7>{other}</div>",
        "<p>{}",
        "<div class=f6><b>Kim</b><p>{}</div>",
    ),
    "only teasers are articles": (
        "<div><ul>{links}</ul></div><div><h1>{head}</h1>{body}</div><div>{comments}</div><div>{other}</div>",
        "<p>{}",
        "<article><h3><a href=/>Read on</a></h3><p>{}</article>",
    ),
}


def extract_blocks(spark, extractor, pages: list[str | None]) -> list[list[str]]:
    pages_df = spark.createDataFrame(
        [(i, None, html) for i, html in enumerate(pages)], PAGE_SCHEMA
    ).coalesce(2)
    return [
        blocks
        for _, blocks in collect_sorted_rows(
            extractor.extract(pages_df), "page_id", "blocks"
        )
    ]


@pytest.fixture(scope="module")
def extractor(spark):
    """Return an extractor trained only on synthetic layouts."""
    return train_extractor(spark.createDataFrame([], PAGE_SCHEMA))


@pytest.fixture
def small_trees() -> tuple[Trees, np.ndarray]:
    rng = np.random.default_rng(0)
    parent = np.array([0, 0, 1, 1, 0, 4, 6, 6])
    depth = np.array([0, 1, 2, 2, 1, 2, 0, 1])
    return Trees(parent, depth, rng.normal(size=(8, 3))), rng.normal(
        size=(3, len(TRANSITIONS))
    )


def test_marginals_match_brute_force_enumeration(small_trees):
    trees, weights = small_trees
    potentials = compute_log_potentials(trees, weights)
    nodes = np.arange(8)
    expected = np.zeros_like(potentials)
    for states in map(np.array, product(range(3), repeat=8)):
        indices = np.where(trees.depth > 0, states[trees.parent], FRAME), states, nodes
        expected[indices] += np.exp(potentials[indices].sum())
    marginals, log_partition = sum_product(trees, potentials)
    assert np.exp(log_partition) == pytest.approx(expected[:, :, 0].sum())
    assert marginals == pytest.approx(expected / expected[:, :, 0].sum())


def test_gradient_matches_finite_differences(small_trees):
    trees, weights = small_trees
    states = np.array(
        [FRAME, CONTENT, CONTENT, CLUTTER, CLUTTER, CLUTTER, CONTENT, CONTENT]
    )
    loss, gradient = negative_log_likelihood(trees, states, weights)
    deltas = 1e-7 * np.eye(weights.size).reshape(-1, *weights.shape)
    numerical_gradient = [
        (negative_log_likelihood(trees, states, weights + delta)[0] - loss) / 1e-7
        for delta in deltas
    ]
    assert gradient.ravel() == pytest.approx(numerical_gradient, abs=1e-5)


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<P>un<b>bro</B>ken<br>line\t\n&amp;lt; &#x41;&eacute;&nbsp;<p>next",
            ["unbroken", "line &lt; Aé", "next"],
        ),
        (
            "<script>a='</p>'</script><!-- <p>x --><style>p{}</style ><title>t</title>1 < 2 <3",
            ["1 < 2 <3"],
        ),
        (
            """<div title="a > b" x='"'>in</span></div></div>out<p>cut <a href=" """,
            ["in", "out", "cut"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul>d</ul><table><tr><td>e<td>f<tr><td>g",
            list("abcdefg"),
        ),
        (
            "<div>" * 2000 + "deep<p>er" + "</div>" * 9 + "<script>never closed",
            ["deep", "er"],
        ),
    ],
    ids=["text", "no text", "stray", "implied", "deep"],
)
def test_html_parsing_matches_browser_behavior(html, texts):
    assert Forest([None, html, ""]).texts == texts


def test_extracts_same_article_from_every_layout(spark, extractor):
    pages = [
        f"<html><head><title>{HEADLINE} | Daily</title></head><body>{body}</body>"
        for body in LAYOUTS.values()
    ]
    actual = dict(zip(LAYOUTS, map(" ".join, extract_blocks(spark, extractor, pages))))
    assert actual == dict.fromkeys(LAYOUTS, f"{HEADLINE} {ONE} {TWO} {THREE}")


def test_extracts_all_article_blocks_and_none_without_article(spark, extractor):
    page_template = f"<nav><ul>{LINKS}</ul></nav>{{}}<footer>{prose(7, 40)}</footer>"
    article = f"""<article><h1>{HEADLINE}</h1><p>{ONE}<span hidden>unseen</span></p><h2>Why</h2><ul><li>Wind<li>Sea</ul>
        <blockquote>{TWO}</blockquote><table><tr><th>May<td>3</table><p>See <a href="/x">the map</a>.</p></article>"""
    expected_blocks = [
        HEADLINE,
        ONE,
        "Why",
        "Wind",
        "Sea",
        TWO,
        "May",
        "3",
        "See the map.",
    ]
    pages = [
        page_template.format(content)
        for content in (article, "<article><p>Yes.</article>", "")
    ]
    assert extract_blocks(spark, extractor, pages) == [expected_blocks, ["Yes."], []]


@pytest.mark.parametrize(
    ("naming", "error"),
    [("tags", 0.03), ("classes", 0.03), ("codes", 0.2), ("none", 0.2)],
)
def test_extraction_error_on_held_out_synthetic_pages_is_within_tolerance(
    spark, extractor, naming, error
):
    labelled_pages = [compose_page(10**6 + i, naming) for i in range(300)]
    actual = extract_blocks(
        spark,
        extractor,
        [re.sub(f' {dom.LABEL_ATTRIBUTE}="\\w+"', "", html) for html in labelled_pages],
    )
    forest = Forest(labelled_pages)
    expected = np.bincount(forest.page, forest.chars * (forest.label == 1))
    abs_errors = np.abs([sum(map(len, blocks)) for blocks in actual] - expected)
    assert abs_errors.sum() < error * expected.sum()


@pytest.mark.parametrize("site", SITE_TEMPLATES)
def test_extracts_varied_documents_from_unseen_site_templates(
    spark, extractor, generated_rows, site
):
    pages, expected = [], []
    for i, (_, text, *_) in enumerate(generated_rows[:300]):
        headline, (page_template, paragraph_template, comment_template) = (
            " ".join(text.split()[:7]),
            SITE_TEMPLATES[site],
        )
        body = "".join(
            paragraph_template.format(escape(line)) for line in text.splitlines()
        )
        comments = "".join(map(comment_template.format, COMMENTS[: i % 7]))
        page_html = page_template.format(
            head=escape(headline),
            body=body,
            links=LINKS,
            other=prose(i, 20),
            comments=comments,
        )
        pages.append(f"<title>{escape(headline)}</title>{page_html}")
        expected.append(" ".join(f"{headline} {text}".split()))
    assert (
        np.mean(
            [
                " ".join(blocks) == text
                for blocks, text in zip(
                    extract_blocks(spark, extractor, pages), expected
                )
            ]
        )
        >= 0.95
    )


def test_extractor_learns_from_manual_labels(spark):
    def make_page(page_id: int, label: str = "") -> str:
        return f"<article><p>{prose(page_id)}</p></article><aside {label}><p>note {page_id}</p></aside>"

    pages_df = spark.createDataFrame(
        [(i, None, make_page(i, f'{dom.LABEL_ATTRIBUTE}="yes"')) for i in range(30)],
        PAGE_SCHEMA,
    )
    assert extract_blocks(
        spark,
        train_extractor(pages_df, TrainingConfig(composed_pages=0)),
        [make_page(99)],
    ) == [["note 99"]]
    with pytest.raises(ValueError, match="no page is labelled"):
        train_extractor(pages_df.limit(0), TrainingConfig(composed_pages=0))


def test_extracts_exact_articles_from_generated_and_edge_case_pages(
    spark, corpus_dir, data_root
):
    def get_article_text(html: str | None) -> str:
        match = re.search("<article>(.*)</article>", html or "", re.DOTALL)
        return (
            " ".join(unescape(re.sub("<[^>]*>", " ", match[1])).split())
            if match
            else ""
        )

    rows = collect_sorted_rows(read_table(spark, data_root / "sf0.1", "pages"))
    long_page = f"<nav><ul>{LINKS * 500}</ul></nav><article><h1>😀</h1>{BODY * 2000}<p>{'x' * 300_000}</article>"
    rows += [
        rows[0],
        (None, None, rows[1][2]),
        (-1, "a", None),
        (-2, "b", ""),
        (-3, "c", " <p> "),
        (-4, "", long_page),
    ]
    expected = [
        (page_id, url, get_article_text(html), len(get_article_text(html)))
        for page_id, url, html in rows
    ]
    assert_rows_equal(page_main_texts(spark, corpus_dir([], pages=rows)), expected)


def test_empty_input_returns_no_rows(spark, extractor):
    assert extract_blocks(spark, extractor, []) == []
