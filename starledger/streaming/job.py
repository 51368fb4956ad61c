"""Shared streaming infrastructure: state store settings, checkpointing and idempotent writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starledger.plans.workspace import Workspace
from starledger.sources.versioned import UpsertTable

# There is no watermark, so state is never evicted and must be stored on disk rather than on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for jobs that stream an input table and apply new or changed rows to an output table.

    The checkpoint is stored in the workspace alongside the table, and the two must be kept together.
    Writes are labelled with the micro-batch ID, so a replayed batch skips those it has already committed.
    """

    name: str
    source: str

    def __init__(self, workspace: Workspace):
        self.workspace = workspace

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's stateful or stateless streaming transformation. Runs in update output mode."""

    @abstractmethod
    def write(self, batch_df: DataFrame, label: str) -> None:
        """Apply one micro-batch of changed rows to the output table."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current output. Safe to read while the stream is running."""

    def start(
        self, files_per_batch: int | None = None, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. Without a trigger ``interval`` such as ``"1 minute"``, process available data and stop."""
        transformed_df = self.transform(
            self.workspace.inputs.stream(self.source, files_per_batch)
        )
        writer = (
            transformed_df.writeStream.outputMode("update")
            .foreachBatch(self._process)
            .option(
                "checkpointLocation", self.workspace.path(f"checkpoints/{self.name}")
            )
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        with _apply_default_settings(self.workspace.spark, _STATE_STORE_SETTINGS):
            return writer.start()

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process the files that have arrived since the last checkpoint, and return the result."""
        self.start(files_per_batch).awaitTermination()
        return self.result()

    def _table(
        self,
        name: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        partition_by: str | None = None,
    ) -> UpsertTable:
        return UpsertTable(
            self.workspace.spark, self.workspace.path(name), schema, merge, partition_by
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # count() forces every partition to commit its state, even if the write is skipped on replay.
        batch_df.persist()
        try:
            if batch_df.count():
                self.write(batch_df, f"batch-{batch_id}")
        finally:
            batch_df.unpersist()


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Emit each distinct key once, with its ``agg_exprs``, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a key to the single task that holds its state, whereas
    an aggregation combines duplicates map-side. In a stream, ``current_timestamp`` is the micro-batch's
    checkpointed timestamp, so a key is new if it has only one such timestamp. This also holds on replay.
    """
    timestamped_df = stream_df.withColumn("batch_time", F.current_timestamp())
    agg_df = timestamped_df.groupBy(*keys).agg(
        *agg_exprs, (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return agg_df.filter("is_new").drop("is_new")


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are unset in the session. A streaming query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
