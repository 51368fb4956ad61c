"""SparkSession setup with the recommended settings for these jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on hot keys rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A page can be hundreds of kilobytes, so batches sized by row count must stay small.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # Pages compress about 10x, so even 1 MB of input justifies a separate task.
    "spark.sql.files.openCostInBytes": "512k",
    # Recording the Python call site of every expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Cache generated code: jobs share most of their stages, and streams repeat theirs every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("starledger").config(
        map=RECOMMENDED_SETTINGS
    )
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(settings or {})).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so their jobs share the cluster, and return their results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
