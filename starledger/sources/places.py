"""Late materialization: select rows using narrow columns, then fetch the wide columns without a shuffle.

A *row ID* (the ``place`` column) is a hash of the row's file path plus its index in that file. The selected IDs
are packed into a bitmap, one bit per row, and broadcast to the tasks that rescan the files. Duplicate rows
have distinct IDs, so a selection can also deduplicate them.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.sources.scratch import materialize

# Broadcast size budget per pass, measured as JSON. Fits a bitmap of about 25 million rows.
BYTES_PER_PASS = 32 << 20
_ROW_WISE_PLAN_NODES = ("Project", "Filter", "SubqueryAlias")


def ensure_row_ids(df: DataFrame) -> DataFrame:
    """Ensure ``df`` supports row IDs, materializing it unless it only filters and projects a Parquet scan."""
    node = plan = df._jdf.queryExecution().analyzed()
    while node.nodeName() in _ROW_WISE_PLAN_NODES:
        node = node.child()
    metadata_columns = plan.metadataOutput()
    is_parquet = (
        metadata_columns.nonEmpty()
        and "row_index" in metadata_columns.head().dataType().catalogString()
    )
    return (
        df
        if is_parquet and node.nodeName() == "LogicalRelation" and plan.deterministic()
        else materialize(df)
    )


def row_id_column(df: DataFrame) -> Column:
    """Build the row ID column ``place`` for an ``ensure_row_ids`` result. Valid for ``df`` and its filters and projections."""
    metadata = df.metadataColumn("_metadata")
    return F.struct(
        F.xxhash64(metadata["file_path"]).alias("file"),
        metadata["row_index"].alias("row"),
    ).alias("place")


def rows_at(df: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return the full rows of ``df`` whose row ID is in ``selected_ids``. ``df`` must come from ``ensure_row_ids``."""
    word_key = F.struct("place.file", F.shiftright("place.row", 6).alias("word"))
    bit_mask = F.expr("shiftleft(1L, int(place.row & 63))")
    bitmap = materialize(
        selected_ids.groupBy(word_key.alias("target")).agg(
            F.bit_or(bit_mask).alias("bits")
        )
    )
    is_selected = (word_key == F.col("target")) & (
        F.col("bits").bitwiseAND(bit_mask) != 0
    )
    return _broadcast_join_by_file(bitmap, df, is_selected).select("row.*")


def join_by_row_location(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Inner join an ``ensure_row_ids`` result to a materialized table on row ID, adding the table's other columns."""
    keyed_lookup = lookup_df.withColumnRenamed("place", "target")
    return _broadcast_join_by_file(
        keyed_lookup, df, F.col("place") == F.col("target")
    ).select("row.*", *lookup_df.drop("place").columns)


def _broadcast_join_by_file(
    lookup_df: DataFrame, df: DataFrame, join_condition: Column
) -> DataFrame:
    """Broadcast join lookup rows to the rows of their ``target`` file.

    A lookup table larger than ``BYTES_PER_PASS`` is split by file into sequential passes. Each pass scans
    only its own files, so the broadcast size stays bounded and no row is scanned twice.
    """
    rows_with_ids = df.select(row_id_column(df), F.struct("*").alias("row"))
    (size_bytes,) = lookup_df.select(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    if not size_bytes or size_bytes <= BYTES_PER_PASS:
        return rows_with_ids.join(
            F.broadcast(lookup_df if size_bytes else lookup_df.limit(0)), join_condition
        )
    num_passes = size_bytes // BYTES_PER_PASS + 1

    def run_pass(pass_index: int) -> DataFrame:
        pass_lookup = lookup_df.filter(
            F.pmod("target.file", F.lit(num_passes)) == pass_index
        )
        pass_rows = rows_with_ids.filter(
            F.pmod("place.file", F.lit(num_passes)) == pass_index
        )
        return materialize(pass_rows.join(F.broadcast(pass_lookup), join_condition))

    return reduce(DataFrame.union, map(run_pass, range(num_passes)))
