"""Extract fields, rating counts and review rows from captured HTML.

Fields are extracted in the same task that scans the pages, so HTML is never shuffled.
"""

from collections.abc import Collection, Iterator
from itertools import chain
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from starledger.functions.parsing import parse_count, parse_review_date
from starledger.functions.text import or_placeholder
from starledger.layout import BLOCK_FIELDS, COUNT_FIELDS, DEFAULT_LAYOUT, SiteLayout
from starledger.operators import markup
from starledger.operators.markup import PageBatch, slice_page_batches
from starledger.schemas import BAD_COUNT, BAD_DATE, DEFAULTED, NO_CAPTURE, OK

# Pickle the HTML parser by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)

PAGE_FIELDS = (*COUNT_FIELDS, "blocks")
_BLOCKS_TYPE = ArrayType(
    StructType([StructField(name, StringType()) for name in BLOCK_FIELDS])
)
# Parsing uses many times the HTML's size in memory, so cap the bytes parsed at once regardless of Spark's batch size.
_SLICE_BYTES = 2 << 20


def extract_fields(
    pages: DataFrame,
    requested_fields: Collection[str] = PAGE_FIELDS,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Replace ``html`` with the raw text fields ``count_hook``, ``count_class`` and ``blocks``.

    A missing element yields null and an empty element yields an empty string. Null HTML is treated as
    an empty page, and fields not in ``requested_fields`` are null. Spark cannot push filters or
    projections down through this step, so apply both beforehand.
    """
    selectors = {
        name: selector
        for name, selector in layout.selectors.items()
        if (name if name in COUNT_FIELDS else "blocks") in requested_fields
    }
    passthrough_fields = [field for field in pages.schema if field.name != "html"]
    extracted_fields = [
        *(StructField(name, StringType()) for name in COUNT_FIELDS),
        StructField("blocks", _BLOCKS_TYPE),
    ]

    def parse_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        text_type = batch["html"].type
        parsed = PageBatch(batch["html"].fill_null(""), selectors)
        # Copy the passthrough columns, because they share a buffer with the HTML.
        result = batch.drop_columns("html").take(np.arange(len(batch)))
        for name in COUNT_FIELDS:
            texts = (
                parsed.first_text(name, parsed.pages)
                if name in requested_fields
                else pa.nulls(len(batch))
            )
            result = result.append_column(name, texts.cast(text_type))
        if "blocks" in requested_fields:
            spans = parsed.find("block")
            field_arrays = [
                parsed.first_text(name, spans).cast(text_type) for name in BLOCK_FIELDS
            ]
            offsets = np.r_[0, np.searchsorted(spans.opens, parsed.pages.closes)]
            blocks = pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(field_arrays, BLOCK_FIELDS)
            )
        else:
            blocks = pa.nulls(
                len(batch), pa.list_(pa.struct(dict.fromkeys(BLOCK_FIELDS, text_type)))
            )
        return result.append_column("blocks", blocks)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = map(parse_batch, slice_page_batches(batches, _SLICE_BYTES))
        if (first_result := next(results, None)) is None:
            return
        # Input and output share one socket, which can deadlock when both directions are full. Buffer the
        # results until the task has read all its input, spilling to a temporary file beyond _SLICE_BYTES.
        write_options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with SpooledTemporaryFile(_SLICE_BYTES) as output_buffer:
            with pa.ipc.new_stream(
                output_buffer, first_result.schema, options=write_options
            ) as writer:
                for result in chain([first_result], results):
                    writer.write_batch(result)
            output_buffer.seek(0)
            yield from pa.ipc.open_stream(
                output_buffer, options=pa.ipc.IpcReadOptions(use_threads=False)
            )

    return pages.mapInArrow(
        parse_partition, StructType(passthrough_fields + extracted_fields)
    )


def parse_rating_count(
    is_captured: Column, text: Column, absent_is_zero: Column
) -> list[Column]:
    """Parse the text of a count element into ``rating_count`` and ``status`` columns.

    The shop omits the element for a star with no ratings, but it is also missing from the bot-check page.
    When a missing element defaults to zero, the status distinguishes it from an observed zero.
    """
    parsed_count = parse_count(text)
    is_defaulted = is_captured & text.isNull() & absent_is_zero
    status = (
        F.when(~is_captured, NO_CAPTURE)
        .when(is_defaulted, DEFAULTED)
        .when(parsed_count.isNull(), BAD_COUNT)
        .otherwise(OK)
    )
    return [
        F.when(is_defaulted, 0).otherwise(parsed_count).alias("rating_count"),
        status.alias("status"),
    ]


def parse_review_block(block: Column) -> list[Column]:
    """Parse a review block into ``review_date``, ``customer``, ``comment`` and ``overall`` columns."""
    return [
        parse_review_date(block["date_text"]).alias("review_date"),
        or_placeholder(block["customer"]).alias("customer"),
        or_placeholder(block["comment"]).alias("comment"),
        or_placeholder(block["title_a"], block["title_span"]).alias("overall"),
    ]


def explode_reviews(pages: DataFrame) -> DataFrame:
    """Explode each page's ``blocks`` into one row per review, repeating the page's other columns.

    ``rating`` is the ``star`` that the page was requested for; it is never parsed from the markup.
    """
    passthrough_columns = [
        name for name in pages.columns if name not in ("blocks", "star")
    ]
    blocks = pages.select(
        *passthrough_columns, "star", F.posexplode("blocks").alias("position", "block")
    )
    reviews = blocks.select(
        *passthrough_columns,
        F.col("star").alias("rating"),
        "position",
        *parse_review_block(F.col("block")),
    )
    return reviews.withColumn(
        "status", F.when(F.col("review_date").isNull(), BAD_DATE).otherwise(OK)
    )


def count_invalid_dates(blocks: Column) -> Column:
    """Count a page's review blocks whose date is missing or cannot be parsed."""
    return F.size(
        F.filter(blocks["date_text"], lambda text: parse_review_date(text).isNull())
    )
