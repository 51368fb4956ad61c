"""Test data builders and result assertions. All shops, products, people and reviews are synthetic."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from html import escape
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from starledger.plans.workspace import Workspace
from starledger.queries import load_reference_sql
from starledger.schemas import INPUT_SCHEMAS
from starledger.sources.files import Folder
from starledger.sources.versioned import VersionedTable

ANONYMOUS_NAMES = (None, "", "NoneValue", "Shop Customer")
DAY = date(2024, 3, 7)
STAR_SLUGS = {
    1: "one_star",
    2: "two_star",
    3: "three_star",
    4: "four_star",
    5: "five_star",
}
BLOCKED_PAGE = (
    '<html><body><form id="robot-check"><p>Type the letters shown.</form></body></html>'
)

_capture_ids = count(1)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Append one Parquet file to each given input table and create any other missing tables as empty."""
    for name, schema in INPUT_SCHEMAS.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            rows = [
                dict(zip(schema.fieldNames(), row, strict=True))
                for row in tables.get(name, [])
            ]
            part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
            pq.write_table(
                pa.Table.from_pylist(rows, to_arrow_schema(schema)), part_path
            )
    return str(data_dir)


def make_url_stem(product: str) -> str:
    return f"https://shop.example/{product}?"


def listed(product: str) -> tuple:
    return product, make_url_stem(product) + "ie=UTF8&ref=list"


def make_page_url(stem: str, star: int, page: int | None = None) -> str:
    paging = f"&sortBy=recent&pageNumber={page}" if page else ""
    return f"{stem}ie=UTF8&reviewerType=all_reviews{paging}&filterByStar={STAR_SLUGS[star]}"


def make_review_html(
    customer="Ann",
    when="Reviewed in Gabon on March 3, 2022",
    title="Poor",
    body="It broke.",
) -> str:
    parts = [
        ('<span class="a-profile-name">{}</span>', customer),
        ('<a data-hook="review-title"><span>{}</span></a>', title),
        ('<span data-hook="review-date">{}</span>', when),
        ('<span data-hook="review-body">\n <span>{}</span>\n</span>', body),
    ]
    inner_html = "".join(
        template.format(escape(text)) for template, text in parts if text is not None
    )
    return f'<div data-hook="review">{inner_html}</div>'


def make_page_html(count_text: object = None, *blocks: str) -> str:
    attributes = 'data-hook="cr-filter-info-review-rating-count" class="a-row a-spacing-base a-size-base"'
    count_html = (
        ""
        if count_text is None
        else f"<div {attributes}>\n {count_text} total ratings</div>"
    )
    return f"<html><body>{count_html}{''.join(blocks)}</body></html>"


def make_capture(
    product: str,
    star: int,
    page: int | None,
    html: str | None,
    day: date = DAY,
    second: int = 0,
) -> tuple:
    fetched_at = datetime(day.year, day.month, day.day, tzinfo=UTC) + timedelta(
        seconds=second
    )
    return (
        next(_capture_ids),
        make_page_url(make_url_stem(product), star, page),
        day,
        fetched_at,
        html,
    )


def make_rating_captures(product: str, counts: list, day: date = DAY) -> list[tuple]:
    return [
        make_capture(product, star, None, make_page_html(text), day)
        for star, text in enumerate(counts, 1)
    ]


def make_review_captures(
    product: str, *blocks: str, depth: int = 1, day: date = DAY
) -> list[tuple]:
    """Build captures for all review pages of a product.

    Pages for star k show a rating count of 10 * k. The review blocks appear on the first one-star page.
    """
    return [
        make_capture(
            product,
            star,
            page,
            make_page_html(10 * star, *(blocks if star == page == 1 else ())),
            day,
        )
        for page in range(1, depth + 1)
        for star in STAR_SLUGS
    ]


def make_snapshot(
    product: str, day: date, run_seq: int, counts: list, status: str = "ok"
) -> list[tuple]:
    return [
        (product, day, run_seq, star, value, status)
        for star, value in enumerate(counts, 1)
    ]


def review(
    product,
    position=0,
    customer="Bo",
    day=date(2023, 5, 1),
    rating=1,
    comment="Old.",
    title="Old",
    page=1,
):
    return (
        product,
        day,
        customer,
        rating,
        comment,
        title,
        page,
        position,
        "ok" if day else "bad_date",
    )


def tokenize(text: str | None) -> list[str]:
    return (
        []
        if text in (None, "NoneValue")
        else [word.lower() for word in regex.findall(r"\p{L}+", text)]
    )


@contextmanager
def failing_write(
    table: str, after: int = 0, once_written: bool = False
) -> Iterator[None]:
    """Inject a failure just before a write to the table commits, or just after if ``once_written`` is set.

    The first ``after`` writes succeed.
    """
    original_touch = Folder.touch
    write_counter = count()

    def touch_or_fail(folder: Folder, name: str) -> None:
        should_fail = folder.path.endswith(f"/{table}") and next(write_counter) >= after
        if once_written or not should_fail:
            original_touch(folder, name)
        if should_fail:
            raise InterruptedError(table)

    with patch.object(Folder, "touch", touch_or_fail):
        yield


def read_output_table(workspace: Workspace, name: str) -> DataFrame:
    """Read the current version of an output table as plain Parquet files."""
    return workspace.spark.read.parquet(
        *VersionedTable(workspace.spark, workspace.path(name), "unused int").folders()
    )


def get_parquet_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("part-*.parquet")
    }


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite files with zeros so that any job reading one of them fails."""
    original_contents = {path: path.read_bytes() for path in files}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as a sorted list of tuples."""
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=_sort_key
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(statement))


def assert_matches_sql(
    df: DataFrame, query_name: str, data_dir: str, allow_empty: bool = False
) -> None:
    """Assert that column names, types and rows match the reference SQL, comparing doubles to nine digits."""
    actual = df.toArrow()
    expected = run_sql(load_reference_sql(query_name), data_dir)
    assert (
        len(expected) or allow_empty
    ), f"{query_name} has no rows to compare on {data_dir}"
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    actual_rows, expected_rows = (
        sorted(
            (tuple(row.values()) for row in table.cast(expected.schema).to_pylist()),
            key=_sort_key,
        )
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_rows_equal(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the DataFrame has the expected rows in any order, comparing doubles to nine digits."""
    actual, expected = collect_sorted_rows(df), sorted(expected, key=_sort_key)
    matches = [
        len(got) == len(wanted) and all(map(_close, got, wanted))
        for got, wanted in zip(actual, expected)
    ]
    assert len(actual) == len(expected) and all(matches), f"{actual} != {expected}"


def _close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: tuple) -> list:
    def to_comparable(value: object) -> object:
        return (
            round(value, 6)
            if isinstance(value, float)
            else repr(value) if isinstance(value, list) else value
        )

    return [(value is not None, to_comparable(value)) for value in row]
