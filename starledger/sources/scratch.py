"""Materialize intermediate results to storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from starledger.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_materialized_dirs: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()
_intermediate_tables: ContextVar[list[DataFrame]] = ContextVar(
    "tables written within materialize_only"
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="starledger-"))
    return context.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to temporary Parquet files and read it back for reuse across steps.

    This truncates the lineage like ``checkpoint()``, and also enables column pruning and gives the
    planner accurate size statistics. The files are deleted by ``release`` or on application exit.
    """
    spark = df.sparkSession
    folder = Folder(spark, make_scratch_path(spark, "stage"))
    folder.create_temporary()
    df.write.parquet(folder.path, mode="append")
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    _materialized_dirs[materialized_df] = folder
    _intermediate_tables.get([]).append(materialized_df)
    return materialized_df


def materialize_with_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build``, then release the intermediate tables it materialized."""
    token = _intermediate_tables.set(intermediates := [])
    try:
        df = build()
    finally:
        _intermediate_tables.reset(token)
    result = materialize(df)
    release(*intermediates)
    return result


def release(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results, which must no longer be in use. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _materialized_dirs.pop(df, None):
            folder.remove()
