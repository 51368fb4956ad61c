"""Read and write spreadsheet-compatible CSV that round-trips values exactly.

Null is written as an empty field and the empty string as ``""``. Whitespace, quotes and line breaks are preserved.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(df: DataFrame, path: str) -> None:
    df.write.csv(path, header=True, **_CSV_OPTIONS)


def sort_by_file_order(df: DataFrame) -> DataFrame:
    """Sort rows from ``read_delimited`` by Spark part file number, then by position within the file."""
    part_number = F.regexp_extract("_metadata.file_name", r"^part-(\d+)-", 1).try_cast(
        "bigint"
    )
    with_sort_key = df.select(
        "*",
        F.struct(
            part_number, "_metadata.file_name", F.monotonically_increasing_id()
        ).alias("_place"),
    )
    return with_sort_key.orderBy("_place").drop("_place")


def read_delimited(
    spark: SparkSession, path: str, schema: str | None = None, header: bool = True
) -> DataFrame:
    """Read CSV files. Without ``schema``, all columns are strings."""
    # Spark also reads "" as null unless nullValue is set to a string that never occurs in the data.
    return spark.read.csv(
        path,
        schema,
        header=header,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        **_CSV_OPTIONS
    )
