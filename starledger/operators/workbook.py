"""Extend the legacy workbook's sheets with one column per stored run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions.dates import date_label
from starledger.operators.skew import skew_aware_join
from starledger.operators.snapshots import with_run_numbers, build_run_histograms
from starledger.schemas import STAR_COLUMNS
from starledger.sources.spreadsheet import column_letters

# The column limit of spreadsheet applications (column XFD).
MAX_COLUMNS = 16_384
# Column B of a new sheet. The star values are the weights in the average formula. Column A is empty.
_ROW_LABELS = ("Stars", "1", "2", "3", "4", "5", "Total", "Average")
_NEW_SHEET_WIDTH = 2
_FORMULA_TEMPLATES = (
    "=SUM(%1$s2:%1$s6)",
    "=ROUND(SUMPRODUCT(%1$s2:%1$s6,$B$2:$B$6)/SUM(%1$s2:%1$s6),3)",
)
_CELL_RANGE_PATTERN = r"\$?[A-Z]{1,3}\$?[1-8]:\$?[A-Z]{1,3}\$?[1-8]"
# Matches the total and average formulas in both existing and new columns.
FORMULA_PATTERN = rf"=SUM\({_CELL_RANGE_PATTERN}\)|=ROUND\(SUMPRODUCT\({_CELL_RANGE_PATTERN}, ?{_CELL_RANGE_PATTERN}\)/SUM\({_CELL_RANGE_PATTERN}\), ?3\)"


def append_runs_to_sheets(
    sheets: DataFrame,
    history: DataFrame,
    products: DataFrame,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Return one row per product and ``sheet_no``, with the sheet's eight ``rows`` as equal-length arrays.

    Existing sheets keep their cells, and missing sheets are created. Each run adds a column with its date,
    five counts and the total and average formulas. Runs past ``max_columns`` overflow to the product's next sheet.
    """
    row_numbers = range(1, len(_ROW_LABELS) + 1)
    existing_rows = F.array(
        *(
            F.max(F.when(F.col("row_no") == row_no, F.col("cells")))
            for row_no in row_numbers
        )
    )
    by_sheet = sheets.filter(F.col("row_no").isin(*row_numbers)).groupBy("merchandise")
    existing_sheets = by_sheet.agg(
        existing_rows.alias("old_rows"), F.max(F.size("cells")).alias("width")
    )

    widths = existing_sheets.select("merchandise", "width")
    runs = skew_aware_join(
        with_run_numbers(build_run_histograms(history)), widths, ["merchandise"], "left"
    )
    absolute_column_no = F.least(
        F.coalesce("width", F.lit(_NEW_SHEET_WIDTH)), F.lit(max_columns)
    ) + F.col("run_no")
    overflow_index = absolute_column_no - max_columns - 1
    runs_per_sheet = max_columns - _NEW_SHEET_WIDTH
    sheet_no = (
        F.when(overflow_index < 0, 1)
        .otherwise(F.floor(overflow_index / runs_per_sheet) + 2)
        .cast("int")
    )
    column_no = F.when(overflow_index < 0, absolute_column_no).otherwise(
        overflow_index % runs_per_sheet + _NEW_SHEET_WIDTH + 1
    )
    run = F.struct(
        column_no.alias("column_no"),
        "snapshot_date",
        F.array(*STAR_COLUMNS).alias("counts"),
    )
    entries = (
        runs.select("merchandise", sheet_no.alias("sheet_no"), run.alias("run"))
        .unionByName(existing_sheets, allowMissingColumns=True)
        .unionByName(products.select("merchandise"), allowMissingColumns=True)
        .fillna({"sheet_no": 1})
    )
    keys = ["merchandise", "sheet_no"]
    aggregated = (
        entries.repartition(*keys)
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list("run")).alias("runs"),
            *(
                F.first(name, ignorenulls=True).alias(name)
                for name in ("old_rows", "width")
            ),
        )
    )

    def build_row(index: int) -> Column:
        existing_cells = F.coalesce(F.col("old_rows")[index], F.array())
        padded = F.concat(
            existing_cells,
            F.array_repeat(F.lit(None), F.col("width") - F.size(existing_cells)),
        )
        leading_cells = F.when(
            F.col("width").isNull(), F.lit([None, _ROW_LABELS[index]])
        ).otherwise(padded)
        return F.concat(
            leading_cells,
            F.transform("runs", lambda entry: _build_run_cells(entry)[index]),
        )

    return aggregated.select(
        *keys, F.array(*map(build_row, range(len(_ROW_LABELS)))).alias("rows")
    )


def explode_sheet_rows(sheets: DataFrame) -> DataFrame:
    """Explode the output of ``append_runs_to_sheets`` into one row of ``cells`` per ``row_no``."""
    rows = sheets.select(
        "merchandise", "sheet_no", F.posexplode("rows").alias("row_no", "cells")
    )
    return rows.withColumn("row_no", F.col("row_no") + 1)


def _build_run_cells(run: Column) -> list[Column]:
    counts = (run["counts"][index].cast("string") for index in range(len(STAR_COLUMNS)))
    formulas = (
        F.format_string(template, column_letters(run["column_no"]))
        for template in _FORMULA_TEMPLATES
    )
    return [date_label(run["snapshot_date"]), *counts, *formulas]
