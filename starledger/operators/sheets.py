"""Convert between the long-format rating history and wide-format sheets with one column per run."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions.dates import date_label
from starledger.functions.parsing import parse_count, parse_header_date
from starledger.functions.text import first_token
from starledger.operators.snapshots import (
    get_last_run_per_day,
    build_run_histograms,
    with_averages,
)
from starledger.schemas import BAD_COUNT, HISTORY_KEY, OK, STAR_COLUMNS, STARS

METRICS = (*STAR_COLUMNS, "total", "average")

# Workbook layout: headers in row 1, stars 1 to 5 below them, runs within columns B to OO.
_HEADER_ROW = 1
_FIRST_COLUMN = 2
_LAST_COLUMN = 405
# Added to sheet column numbers so that imported runs sort before every real run of the same date.
_IMPORTED_RUN_OFFSET = -(1 << 62)


def _run_cells() -> Column:
    return F.slice("cells", _FIRST_COLUMN, _LAST_COLUMN - _FIRST_COLUMN + 1)


def parse_sheet_headers(sheets: DataFrame) -> DataFrame:
    """Return every header in the run columns, with its first token as ``label`` and the date parsed from it."""
    headers = sheets.filter(F.col("row_no") == _HEADER_ROW).select(
        "merchandise", F.posexplode(_run_cells()).alias("offset", "header")
    )
    header = F.col("header")
    return headers.filter(header.isNotNull()).select(
        "merchandise",
        (F.col("offset") + _FIRST_COLUMN).alias("column_no"),
        header,
        first_token(header).alias("label"),
        parse_header_date(header).alias("snapshot_date"),
    )


def import_sheets(sheets: DataFrame) -> DataFrame:
    """Convert the non-empty count cells under date headers to history rows.

    Sheets have no run numbers, so the column number serves as ``run_seq``, which distinguishes runs on
    the same date. Headers are parsed once per sheet and joined to whole rows; the cells are
    exploded after the shuffle.
    """
    dates = sheets.filter(F.col("row_no") == _HEADER_ROW).select(
        "merchandise",
        F.transform(_run_cells(), parse_header_date).alias("snapshot_date"),
    )
    stars = sheets.filter(
        F.col("row_no").isin([_HEADER_ROW + star for star in STARS])
    ).select(
        "merchandise",
        (F.col("row_no") - _HEADER_ROW).alias("star"),
        _run_cells().alias("cell"),
    )
    columns = stars.join(dates, "merchandise").select(
        "merchandise",
        "star",
        F.posexplode(F.arrays_zip("snapshot_date", "cell")).alias("offset", "column"),
    )
    return _cells_to_history(
        columns.select(
            "*", "column.*", (F.col("offset") + _FIRST_COLUMN).alias("run_seq")
        )
    )


def assign_imported_run_seq(imported: DataFrame) -> DataFrame:
    """Offset the ``run_seq`` of rows from ``import_sheets`` so that it cannot collide with a real run."""
    return imported.withColumn("run_seq", F.col("run_seq") + _IMPORTED_RUN_OFFSET)


def is_imported() -> Column:
    """Return whether a history row was imported from the workbook."""
    return F.col("run_seq").between(
        _IMPORTED_RUN_OFFSET + _FIRST_COLUMN, _IMPORTED_RUN_OFFSET + _LAST_COLUMN
    )


def import_wide_table(wide_table: DataFrame) -> DataFrame:
    """Unpivot a table with ``merchandise``, ``line`` and one column per run, such as a saved report, into history rows.

    Lines 1 to 5 are the stars. Columns without a date header are skipped. Columns are addressed by
    position, which also gives the ``run_seq``, because reruns produce duplicate date headers.
    """
    names = [
        name if name in ("merchandise", "line") else f"_{position}"
        for position, name in enumerate(wide_table.columns, 1)
    ]
    stars = (
        wide_table.toDF(*names)
        .withColumn("star", F.col("line").try_cast("int"))
        .filter(F.col("star").isin(*STARS))
    )
    texts = F.array(*(F.col(name).cast("string") for name in names))
    cells = stars.select(
        "merchandise", "star", F.posexplode(texts).alias("offset", "cell")
    )

    # One row per column of the schema, so its size does not depend on the data.
    column_metadata = {
        "offset": range(len(names)),
        "header": wide_table.columns,
        "type": [dtype for _, dtype in wide_table.dtypes],
    }
    columns = wide_table.sparkSession.createDataFrame(
        pa.table(column_metadata)
    ).withColumns(
        {
            "snapshot_date": parse_header_date(F.col("header")),
            "run_seq": F.col("offset") + 1,
        }
    )
    number = F.when(
        F.col("type").isin("double", "float"), F.col("cell").try_cast("double")
    )
    integer_text = F.when(
        number == F.rint(number), number.try_cast("bigint").cast("string")
    )
    dated_cells = cells.join(F.broadcast(columns), "offset")
    return _cells_to_history(
        dated_cells.withColumn("cell", F.coalesce(integer_text, "cell"))
    )


def _cells_to_history(cells: DataFrame) -> DataFrame:
    non_empty_cells = cells.filter(
        F.col("snapshot_date").isNotNull() & (first_token(F.col("cell")) != "")
    )
    counts = non_empty_cells.withColumns(
        {
            "run_seq": F.col("run_seq").cast("bigint"),
            "rating_count": parse_count(F.col("cell")),
        }
    )
    status = F.when(F.col("rating_count").isNull(), BAD_COUNT).otherwise(OK)
    return counts.select(*HISTORY_KEY, "rating_count", status.alias("status"))


def merge_with_history(imported: DataFrame, history: DataFrame) -> DataFrame:
    """Merge to one count per product, date and star, preferring the history and reporting conflicting sheet values."""
    combined = imported.withColumn("from_sheet", F.lit(True)).unionByName(
        history.withColumn("from_sheet", F.lit(False))
    )

    def get_latest_count(condition: Column) -> Column:
        return F.max_by("rating_count", F.when(condition, F.col("run_seq")))

    keys = ["merchandise", "snapshot_date", "star"]
    counts_by_source = (
        combined.filter(F.col("rating_count").isNotNull() & F.col("star").isin(*STARS))
        .groupBy(*keys)
        .agg(
            get_latest_count(~F.col("from_sheet")).alias("history"),
            get_latest_count(F.col("from_sheet")).alias("sheet"),
        )
    )
    history_count = F.col("history")
    sheet_count = F.col("sheet")
    return counts_by_source.select(
        *keys,
        F.coalesce(history_count, sheet_count).alias("rating_count"),
        F.when(history_count.isNull(), "sheet").otherwise("history").alias("source"),
        F.when(history_count != sheet_count, sheet_count).alias("overruled_count"),
    )


def unpivot_snapshots(snapshots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot each snapshot into the seven lines of a sheet column: five counts, total and average."""
    values = snapshots.select(
        *keys, *(F.col(metric).cast("double") for metric in METRICS)
    )
    lines = values.unpivot(list(keys), list(METRICS), "metric", "value")
    line = F.array_position(F.lit(list(METRICS)), F.col("metric")).cast("int")
    return lines.select(*keys, line.alias("line"), "metric", "value")


def rating_sheets(products: DataFrame, history: DataFrame) -> DataFrame:
    """Build one row per product in the catalog or history, with ``days``: each date's seven metrics, oldest first.

    Each date uses its last run, complete or not, so the array size is bounded by the number of calendar days.
    """
    days = with_averages(get_last_run_per_day(build_run_histograms(history)))
    day = F.struct(
        "snapshot_date",
        *(F.col(metric).cast("double").alias(metric) for metric in METRICS),
    )
    entries = days.select("merchandise", day.alias("day")).unionByName(
        products.select("merchandise"), allowMissingColumns=True
    )
    # Partial aggregation does not reduce shuffle size for collect_list, so repartition the raw rows first.
    by_product = entries.repartition("merchandise").groupBy("merchandise")
    return by_product.agg(F.sort_array(F.collect_list("day")).alias("days"))


def explode_sheet_lines(sheets: DataFrame) -> DataFrame:
    """Explode each ``rating_sheets`` row into seven lines, with the date ``labels`` and the line's ``cells``."""
    labelled = sheets.withColumn(
        "labels", F.transform("days.snapshot_date", date_label)
    )
    return _with_lines(labelled).select(
        "merchandise", "line", "metric", "labels", "cells"
    )


def pivot_sheets_by_date(sheets: DataFrame) -> DataFrame:
    """Pivot each ``rating_sheets`` row into seven lines, with one column per date found in any sheet."""
    dates = sheets.select(F.explode("days.snapshot_date").alias("date")).distinct()
    # The schema must be known up front; this collect is bounded by the number of calendar days.
    headers = sorted(dates.select("date", date_label(F.col("date"))).collect())
    all_dates = F.lit([day.isoformat() for day, _ in headers]).cast("array<date>")
    metrics_by_date = F.map_from_arrays("days.snapshot_date", "days")
    aligned = F.map_zip_with(
        F.map_from_arrays(all_dates, all_dates),
        metrics_by_date,
        lambda key, date, day: day,
    )
    lines = _with_lines(sheets.withColumn("days", F.map_values(aligned)))
    cells = (
        F.col("cells")[offset].alias(label) for offset, (_, label) in enumerate(headers)
    )
    return lines.select("merchandise", "line", "metric", *cells)


def _with_lines(sheets: DataFrame) -> DataFrame:
    lines = [
        F.struct(
            F.lit(line).alias("line"),
            F.lit(metric).alias("metric"),
            F.col("days")[metric].alias("cells"),
        )
        for line, metric in enumerate(METRICS, 1)
    ]
    return sheets.select("*", F.inline(F.array(*lines))).drop("days")
