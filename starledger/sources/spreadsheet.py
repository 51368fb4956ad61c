"""Write sheets as .xlsx workbooks. Spark renders the cell XML, and each task zips consecutive sheets into workbooks."""

import io
import zipfile
from collections.abc import Iterator, Sequence
from xml.sax.saxutils import quoteattr

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starledger.sources.delimited import write_delimited
from starledger.sources.files import Folder
from starledger.sources.scratch import materialize

SHEETS_PER_WORKBOOK = 256
_MAX_WORKBOOK_CHARS = 64 << 20
# Maximum length and disallowed characters for tab names.
_TAB_CHARS = 31
_NOT_IN_TABS = r"[\[\]:*?/\\'_\p{C}\x{10000}-\x{10FFFF}]"
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]{0,18})(?:\.[0-9]{1,18})?"
# Matches characters that XML cannot preserve, and underscores that would be read as the start of an escape sequence.
_ESCAPE_PATTERN = r"[\x00-\x08\x0B-\x1F￾￿]|_(?=x\p{XDigit}{4})"

# Namespaces and content types defined by the Office Open XML format.
_SPREADSHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NAMESPACE = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_RELATIONSHIPS_CONTENT_TYPE = "application/vnd.openxmlformats-package.relationships+xml"
_PART_CONTENT_TYPE = (
    "application/vnd.openxmlformats-officedocument.spreadsheetml.{}+xml"
)


def write_workbooks(
    sheets: DataFrame, keys: Sequence[str], formula: str, path: str
) -> None:
    """Write sheets to workbooks in key order. Each sheet's ``rows`` are string arrays of equal length.

    Cells matching the ``formula`` regex are written as formulas and plain numbers as numbers. All others
    remain text, which prevents formula injection. Each tab is named with its number and the first key,
    truncated to fit. The CSV files under ``index`` map each exact key to its ``file`` and ``tab``.
    """
    title = F.regexp_replace(keys[0], _NOT_IN_TABS, " ").alias("title")
    ordered = sheets.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rendered = ordered.select(
        F.struct(*keys).alias("key"),
        title,
        _build_worksheet_xml(F.col("rows"), formula).alias("xml"),
    )
    workbooks = materialize(_build_workbooks(rendered, SHEETS_PER_WORKBOOK))

    # Spark's text writer preserves raw bytes. Drop the zip file's trailing zero byte, as the line separator restores it.
    content = F.substring("content", 1, F.length("content") - 1).cast("string")
    workbooks.select("book", content).write.partitionBy("book").text(
        f"{path}/workbooks", "none", lineSep="\0"
    )
    for entry in Folder(sheets.sparkSession, f"{path}/workbooks").names():
        if entry.startswith("book="):
            partition_dir = Folder(sheets.sparkSession, f"{path}/workbooks/{entry}")
            (part_file,) = (
                name for name in partition_dir.names() if name.startswith("part-")
            )
            partition_dir.rename(part_file, f"{entry.removeprefix('book=')}.xlsx")

    file = F.format_string("workbooks/book=%1$s/%1$s.xlsx", "book").alias("file")
    index = workbooks.select(file, F.inline("tabs")).select("key.*", "file", "tab")
    write_delimited(index.orderBy(*keys), f"{path}/index")


def column_letters(column_number: Column) -> Column:
    """Convert a column number to spreadsheet letters: 1 is A, 27 is AA and 703 is AAA."""

    def get_letter(exponent: int, first_column: int) -> Column:
        return F.when(
            column_number >= first_column,
            F.char(
                F.floor((column_number - first_column) / 26**exponent) % 26 + ord("A")
            ),
        )

    return F.concat_ws("", get_letter(2, 703), get_letter(1, 27), get_letter(0, 1))


def _build_worksheet_xml(rows: Column, formula: str) -> Column:
    def wrap(prefix: str, content: Column, suffix: str) -> Column:
        return F.concat(F.lit(prefix), content, F.lit(suffix))

    def render_cell(text: Column, address: Column) -> Column:
        value = (
            F.when(
                text.rlike(rf"\A{_NUMBER_PATTERN}\z"), wrap("><v>", text, "</v></c>")
            )
            .when(
                text.rlike(rf"\A(?:{formula})\z"),
                wrap("><f>", F.substr(text, F.lit(2)), "</f></c>"),
            )
            .otherwise(
                wrap(
                    ' t="inlineStr"><is><t xml:space="preserve">',
                    _escape_cell_text(text),
                    "</t></is></c>",
                )
            )
        )
        return F.concat(wrap('<c r="', address, '"'), value)

    def render_row(cells: Column, row_index: Column) -> Column:
        row_number = (row_index + 1).cast("string")
        cells_xml = F.transform(
            cells,
            lambda text, col_index: render_cell(
                text, F.concat(column_letters(col_index + 1), row_number)
            ),
        )
        return F.concat(
            wrap('<row r="', row_number, '">'),
            F.array_join(cells_xml, ""),
            F.lit("</row>"),
        )

    content = F.array_join(F.transform(rows, render_row), "")
    return wrap(
        f'<worksheet xmlns="{_SPREADSHEET_NAMESPACE}"><sheetData>',
        content,
        "</sheetData></worksheet>",
    )


def _escape_cell_text(text: Column) -> Column:
    def append_escaped_char(segment: Column, character: Column) -> Column:
        return F.concat_ws(
            "",
            segment,
            F.concat(
                F.lit("_x"), F.lpad(F.hex(F.ascii(character)), 4, "0"), F.lit("_")
            ),
        )

    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(character), F.lit(entity))
    chars_to_escape = F.regexp_extract_all(text, F.lit(_ESCAPE_PATTERN), 0)
    return F.array_join(
        F.zip_with(
            F.split(text, _ESCAPE_PATTERN), chars_to_escape, append_escaped_char
        ),
        "",
    )


def _build_workbooks(sheets: DataFrame, sheets_per_workbook: int) -> DataFrame:
    """Pack each partition's sheets (key, title, xml) into workbooks, returning one (book, content, tabs) row each."""
    key_type = sheets.schema["key"].dataType.simpleString()
    schema = StructType.fromDDL(
        f"book string, content binary, tabs array<struct<key: {key_type}, tab: string>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def render_relationships(relationship_type: str, targets: Sequence[str]) -> str:
        template = f'<Relationship Id="rId{{}}" Type="{_RELATIONSHIPS_NAMESPACE}/{relationship_type}" Target="{{}}"/>'
        relationships_xml = "".join(
            template.format(*id_and_target) for id_and_target in enumerate(targets, 1)
        )
        return f'<Relationships xmlns="{_PACKAGE_NAMESPACE}/relationships">{relationships_xml}</Relationships>'

    def build_xlsx(worksheets: dict[str, str]) -> bytes:
        sheet_files = [
            f"worksheets/sheet{sheet_id}.xml"
            for sheet_id in range(1, len(worksheets) + 1)
        ]
        sheets_xml = "".join(
            f'<sheet name={quoteattr(tab)} sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
            for sheet_id, tab in enumerate(worksheets, 1)
        )
        content_types_xml = "".join(
            f'<Override PartName="/xl/{file}" ContentType="{_PART_CONTENT_TYPE.format(part_type)}"/>'
            for file, part_type in (
                {"workbook.xml": "sheet.main"} | dict.fromkeys(sheet_files, "worksheet")
            ).items()
        )
        members = {
            "[Content_Types].xml": f'<Types xmlns="{_PACKAGE_NAMESPACE}/content-types">'
            f'<Default Extension="rels" ContentType="{_RELATIONSHIPS_CONTENT_TYPE}"/>{content_types_xml}</Types>',
            "_rels/.rels": render_relationships("officeDocument", ["xl/workbook.xml"]),
            "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">'
            f'<sheets>{sheets_xml}</sheets><calcPr fullCalcOnLoad="1"/></workbook>',
            "xl/_rels/workbook.xml.rels": render_relationships(
                "worksheet", sheet_files
            ),
            **{
                f"xl/{file}": xml for file, xml in zip(sheet_files, worksheets.values())
            },
        }
        with zipfile.ZipFile(
            buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED
        ) as archive:
            for name, xml in members.items():
                archive.writestr(name, f'<?xml version="1.0" encoding="UTF-8"?>{xml}')
        return buffer.getvalue()

    def build_partition_workbooks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sheet_iterator = (sheet for batch in batches for sheet in batch.to_pylist())
        for workbook_index, first_sheet in enumerate(sheet_iterator):
            chunk, num_chars = [first_sheet], len(first_sheet["xml"])
            while (
                len(chunk) < sheets_per_workbook
                and num_chars < _MAX_WORKBOOK_CHARS
                and (sheet := next(sheet_iterator, None))
            ):
                chunk.append(sheet)
                num_chars += len(sheet["xml"])
            tabs = {
                f"{sheet_id} {sheet['title']}"[:_TAB_CHARS].rstrip(): sheet
                for sheet_id, sheet in enumerate(chunk, 1)
            }
            workbook = {
                "book": f"{TaskContext.get().partitionId():05}-{workbook_index:03}",
                "content": build_xlsx(
                    {tab: sheet["xml"] for tab, sheet in tabs.items()}
                ),
                "tabs": [
                    {"key": sheet["key"], "tab": tab} for tab, sheet in tabs.items()
                ],
            }
            yield pa.RecordBatch.from_pylist([workbook], arrow_schema)

    return sheets.mapInArrow(build_partition_workbooks, schema)
