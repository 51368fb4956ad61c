"""Check the batch HTML parser against a reference DOM parser. All pages, including malformed ones, are synthetic."""

from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starledger.layout import BLOCK_FIELDS, COUNT_FIELDS, SELECTORS
from starledger.operators.markup import PageBatch
from tests.support import make_review_html, make_page_html

COUNT = '<div data-hook="cr-filter-info-review-rating-count">'


def parse_pages(pages: list[str]) -> list[dict]:
    batch = PageBatch(pa.array(["<div>skipped", *pages]).slice(1), SELECTORS)
    spans = batch.find("block")
    counts = pa.table(
        {name: batch.first_text(name, batch.pages) for name in COUNT_FIELDS}
    ).to_pylist()
    blocks = pa.table(
        {name: batch.first_text(name, spans) for name in BLOCK_FIELDS}
    ).to_pylist()
    return [
        page
        | {
            "blocks": [
                block
                for block, position in zip(blocks, spans.opens)
                if start < position < end
            ]
        }
        for page, start, end in zip(counts, *batch.pages)
    ]


@dataclass
class Element:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )

    def find_all(self, name: str) -> list["Element"]:
        tag, attribute, value, match_token = SELECTORS[name]
        elements = []
        for child in self.children:
            if isinstance(child, Element):
                raw_value = child.attributes.get(attribute) or ""
                normalized_value = (
                    " ".join(raw_value.split()) if attribute == "class" else raw_value
                )
                matches = (
                    value in raw_value.split()
                    if match_token
                    else normalized_value == value
                )
                elements += [child] * (child.tag == tag and matches) + child.find_all(
                    name
                )
        return elements

    def first_texts(self, names) -> dict:
        return {
            name: next(
                (element.text().strip() for element in self.find_all(name)), None
            )
            for name in names
        }


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.stack = [Element("", {})]

    def handle_starttag(self, tag, attrs):
        if tag not in ("br", "img", "input", "meta", "hr", "link"):
            element = Element(tag, dict(attrs))
            self.stack[-1].children.append(element)
            self.stack.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.stack) if element.tag == tag
        ]
        if depths:
            del self.stack[depths[-1] :]

    def handle_data(self, data):
        if self.stack[-1].tag not in ("script", "style"):
            self.stack[-1].children.append(data)


def parse_with_tree(page: str) -> dict:
    builder = TreeBuilder()
    builder.feed(page)
    builder.close()
    root = builder.stack[0]
    return root.first_texts(COUNT_FIELDS) | {
        "blocks": [b.first_texts(BLOCK_FIELDS) for b in root.find_all("block")]
    }


HTML_FRAGMENTS = [
    *(
        COUNT,
        '<div class=" a-row  a-spacing-base\na-size-base">',
        '<div class="a-row a-size-base a-spacing-base">',
    ),
    *(
        '<div data-hook="review">',
        "<DIV id=x DATA-HOOK = 'review'>",
        "<div data-hook=review>",
    ),
    *('<div data-hook="reviews">', "</em>", "</br>"),
    *(
        '<span data-hook="review-date">',
        '<span data-hook="review-body">',
        '<span data-hook="review&#45;title">',
    ),
    *(
        '<a title="1 > 0 <!--" data-hook="review-title">',
        '<a data-hook="review-title" href=/x/>',
    ),
    *(
        '<span class="x a-profile-name">',
        '<span class="a-profile-name-badge">',
        '<span data-hook="review-body"/>',
    ),
    *(
        "<div>",
        "<span>",
        "<p>",
        "<b hidden>",
        "</div>",
        "</DIV >",
        "</span>",
        "</span>",
        "</a>",
        "</p>",
    ),
    *(
        "<br>",
        "<br/>",
        '<img src="a.png">',
        "<!DOCTYPE html>",
        "<?xml x?>",
        "<div title='data-hook=\"review\"'>",
    ),
    *(
        f"<!-- {COUNT}9</div> -->",
        "<script>if (a<b) x = '</div><!--';</script>",
        "<STYLE media=x>a>b{}</style >",
    ),
    *(
        "1,234 ",
        "text",
        " \n",
        "&amp;",
        "&nbsp;",
        "&#x27;",
        "&am",
        "p; ",
        "a < b",
        " <3 ",
        ">",
        "é😡",
        "\x1c",
    ),
]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_malformed_html_matches_reference_parser(pages):
    assert parse_pages(pages) == [parse_with_tree(page) for page in pages]


@settings(deadline=None, database=None)
@given(st.text(), st.text(), st.text())
def test_rendered_text_round_trips(customer, title, body):
    (page,) = parse_pages(
        [make_page_html(5, make_review_html(customer, "today", title, body))]
    )
    assert [list(block.values()) for block in page["blocks"]] == [
        ["today", customer.strip(), body.strip(), title.strip(), None]
    ]


@pytest.mark.parametrize("table", ["captures", "pages"])
def test_stored_pages_match_reference_parser(data_root, table):
    pages = (
        pq.read_table(data_root / "sf0.001" / f"{table}.parquet")["html"]
        .drop_null()
        .to_pylist()
    )
    assert parse_pages(pages) == [parse_with_tree(page) for page in pages]


@pytest.mark.parametrize(
    "ending",
    ["", "<span cla", '<a href="x>y', "<!-- 8", "<script>8", "<script>8</scr", "</di"],
)
def test_truncated_page_closes_open_elements_without_affecting_next_page(ending):
    pages = parse_pages([f"{COUNT}7{ending}", f'{COUNT}"9"</div>--></script>'])
    assert [page["count_hook"] for page in pages] == ["7", '"9"']


def test_oversized_character_reference_does_not_fail_batch():
    assert (
        parse_pages([f"{COUNT}&#{'9' * 5000};!"])[0]["count_hook"]
        == "\N{REPLACEMENT CHARACTER}!"
    )
    assert parse_pages([f"{COUNT}&#{'0' * 5000}65;!"])[0]["count_hook"] == "A!"


def test_empty_pages():
    assert (
        parse_pages(["", ""])
        == [{"count_hook": None, "count_class": None, "blocks": []}] * 2
    )


def test_deep_nesting_and_unmatched_end_tags_parse_in_linear_time():
    page = (
        COUNT + "<b>" * 100_000 + "3" + "</i>" * 100_000 + "</b>" * 50_000 + "</div>4"
    )
    assert parse_pages([page])[0]["count_hook"] == "3"
