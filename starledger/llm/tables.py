"""Helpers for reading corpus tables, excluding documents by key, and numbering rows within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.columns import row_struct
from starledger.operators.skew import broadcast_if_small, with_prefix_sum
from starledger.sources.scratch import materialize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``conversations`` from any filesystem Spark supports."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def exclude_keys(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join against a materialized single-column key table. Documents are shuffled only if that table is large."""
    keyed = docs.select(key.alias("key"), row_struct())
    return keyed.join(
        broadcast_if_small(excluded_keys.toDF("key")), "key", "left_anti"
    ).select("row.*")


def with_group_index(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``place``, each distinct row's zero-based index in its group, without sorting a group in a single task.

    Rows are range-partitioned about evenly and numbered within each partition. The partitions are materialized
    so that their sizes and their rows are read with the same boundaries, even if a task is retried.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumns(
        {"range": F.spark_partition_id(), "count": F.lit(1)}
    )
    numbered = with_prefix_sum(materialize(partitioned), keys, F.col("range"), order_by)
    return numbered.select(*df.columns, F.col("rows_before").alias("place"))
