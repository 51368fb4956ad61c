"""Tests for the HTML parser's peak memory usage. The pages and their padding are synthetic."""

from random import Random
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.types import LongType, StringType, StructType

from starledger.operators import markup
from starledger.operators.extraction import extract_fields
from starledger.queries.registry import get_all_queries
from tests.support import (
    DAY,
    assert_matches_sql,
    make_review_html,
    listed,
    make_page_html,
    make_review_captures,
    make_snapshot,
    write_tables,
)

MEGABYTE = 1 << 20
HTML_PARSING_QUERIES = [
    "run_rollback",
    "run_dispatch",
    "selector_drift",
    "text_or_sentinel",
    "critical_reviews",
    "review_title",
    "extract_counts_and_reviews",
]


def test_slicing_preserves_rows_and_does_not_split_oversized_pages():
    batch = pa.record_batch(
        {"html": ["skipped", "ab", None, "é", "c", "too long", "", "defg"]}
    )
    slices = markup.slice_page_batches([batch.slice(0, 0), batch.slice(1)], 4)
    assert [part["html"].to_pylist() for part in slices] == [
        ["ab", None, "é"],
        ["c"],
        ["too long"],
        ["", "defg"],
    ]


def test_results_do_not_accumulate_in_worker_memory():
    pages_df = Mock(
        schema=StructType().add("number", LongType()).add("html", StringType())
    )
    extract_fields(pages_df)
    parse_batches, _ = pages_df.mapInArrow.call_args.args
    body = "x" * MEGABYTE
    baseline_bytes = pa.total_allocated_bytes()
    memory_samples = []

    def generate_batches():
        for number in range(80):
            memory_samples.append(pa.total_allocated_bytes() - baseline_bytes)
            yield pa.record_batch(
                {
                    "number": [number],
                    "html": [
                        make_page_html(5, make_review_html(body=f"{body}{number}"))
                    ],
                }
            )

    rows = (
        row for batch in parse_batches(generate_batches()) for row in batch.to_pylist()
    )
    actual = [
        (row["number"], row["blocks"][0]["comment"].removeprefix(body)) for row in rows
    ]
    assert actual == [(number, str(number)) for number in range(80)]
    assert max(memory_samples) < 8 * MEGABYTE


@pytest.mark.parametrize("page_count", [0, 1, 160])
def test_worker_consumes_all_input_before_yielding_results(page_count):
    pages_df = Mock(
        schema=StructType().add("number", LongType()).add("html", StringType())
    )
    extract_fields(pages_df)
    parse_batches, _ = pages_df.mapInArrow.call_args.args
    high_entropy_body = Random(0).randbytes(MEGABYTE // 2).hex()
    html = make_page_html(5, make_review_html(body=high_entropy_body))
    events = []

    def generate_batches():
        for number in range(page_count):
            yield pa.record_batch({"number": [number], "html": [html]})
        events.append("all pages read")

    for batch in parse_batches(generate_batches()):
        events.extend(batch["number"].to_pylist())
    assert events == ["all pages read", *range(page_count)]


@pytest.mark.parametrize("name", HTML_PARSING_QUERIES)
def test_large_pages_are_parsed_in_small_batches(spark, tmp_path, monkeypatch, name):
    def parse_with_size_limit(html, selectors):
        if pc.sum(pc.binary_length(html)).as_py() > 2 * MEGABYTE:
            raise MemoryError("too much html at once")
        return markup.PageBatch(html, selectors)

    monkeypatch.setattr(
        "starledger.operators.extraction.PageBatch", parse_with_size_limit
    )
    padding = f"<p>{'x' * (MEGABYTE // 4)}</p></body>"
    captures = [
        (*keys, html.replace("</body>", padding))
        for *keys, html in make_review_captures("A", make_review_html(), depth=5)
    ]
    data_dir = write_tables(
        tmp_path,
        product_catalog=[listed("A")],
        captures=captures,
        rating_history=make_snapshot("A", DAY.replace(day=1), 1, [1, 2, 3, 4, 5]),
        run_requests=[(2, DAY, "2", "5")],
    )
    assert_matches_sql(get_all_queries()[name](spark, data_dir), name, data_dir)
