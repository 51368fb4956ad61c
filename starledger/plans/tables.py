"""The rating history and review tables. Each has a product name index that is committed and restored with its data."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starledger.operators.reviews import replace_reviews
from starledger.operators.sheets import is_imported
from starledger.schemas import RATING_HISTORY_SCHEMA, REVIEWS
from starledger.session import run_concurrently
from starledger.sources.commits import (
    APPEND,
    COMPACTION,
    REPLACE,
    REWRITE,
    RUN_LABEL,
    SIDE_TABLE,
    VERSION,
    Part,
    State,
)
from starledger.sources.versioned import VersionedTable

ROWS_PER_BUCKET = 1 << 18
MIN_BUCKETS, MAX_BUCKETS = 16, 1 << 16


class NameIndexedTable(VersionedTable):
    """A versioned table that indexes its product names so they can be listed without a table scan."""

    def names(self, version: int | None = None) -> DataFrame:
        """Return every ``merchandise`` ever written, even if it now has no rows, and its first version (``since``).

        Before the first write there is no index, so the names come from the seed. Only that case scans the seed.
        """
        index_part = _get_name_index(self.state(version))
        if index_part is None:
            return (
                self._seed().select("merchandise", F.lit(0).alias("since")).distinct()
            )
        return self.spark.read.schema("merchandise string, since int").parquet(
            f"{self.path_of(index_part)}/names"
        )

    def _save(
        self,
        action: str,
        label: str,
        df: DataFrame,
        replaced_parts: Collection[Part] = (),
    ) -> list[Part]:
        """Write and commit ``df``, updating the name index from the written rows."""

        def write(version: int) -> State:
            state = self._write(version, action, df, replaced_parts)
            written_rows = self._rows(
                [part for part in state.parts if part.version == version]
            )
            return _with_name_index(state, self._write_names(version, written_rows))

        return self._commit(action, label, write)

    def _save_named(
        self,
        action: str,
        label: str,
        df: DataFrame,
        products: DataFrame,
        replaced_parts: Collection[Part] = (),
        **metadata: int,
    ) -> list[Part]:
        """Write ``df`` and add ``products`` to the name index concurrently, then commit both atomically."""

        def write(version: int) -> State:
            state, index_part = run_concurrently(
                self.spark,
                lambda: self._write(version, action, df, replaced_parts),
                lambda: self._write_names(version, products),
            )
            return _with_name_index(state._replace(notes=metadata), index_part)

        return self._commit(action, label, write)

    def _write_names(self, version: int, products: DataFrame) -> Part:
        """Write an updated name index to this version's folder, or reuse the existing one if no product is new."""
        index_part = _get_name_index(self.state())
        existing_names = self.names()
        incoming_names = products.select("merchandise", F.lit(version).alias("since"))
        if (
            index_part
            and incoming_names.distinct()
            .join(existing_names, "merchandise", "left_anti")
            .isEmpty()
        ):
            return index_part
        new_index_part = Part(version, SIDE_TABLE)
        merged_names = (
            existing_names.union(incoming_names)
            .groupBy("merchandise")
            .agg(F.min("since").alias("since"))
        )
        merged_names.write.parquet(f"{self.path_of(new_index_part)}/names")
        return new_index_part


class HistoryTable(NameIndexedTable):
    """The rating history, partitioned by date. Runs after the first do not scan existing rows."""

    def __init__(self, spark: SparkSession, path: str, seed: Callable[[], DataFrame]):
        super().__init__(
            spark, path, RATING_HISTORY_SCHEMA, seed, partition_by="snapshot_date"
        )

    def next_run_seq(self) -> int:
        """Return a ``run_seq`` above all stored ones, using the last run's commit label as a high-water mark."""
        run_commits = [
            commit for commit in self.in_effect() if commit.label.startswith(RUN_LABEL)
        ]
        last_run_seq = (
            int(run_commits[-1].label.removeprefix(RUN_LABEL)) if run_commits else None
        )
        if run_commits and run_commits[-1].version == self.last_change():
            return last_run_seq + 1
        df = self.read_since(run_commits[-1].version) if run_commits else self.read()
        max_run_seq = F.greatest(F.max("run_seq"), F.lit(last_run_seq).cast("bigint"))
        return (
            df.filter(~is_imported())
            .select(F.coalesce(max_run_seq, F.lit(0)) + 1)
            .first()[0]
        )

    def append_run(self, df: DataFrame, products: DataFrame, run_seq: int) -> DataFrame:
        """Append a run's rows, add its products to the name index and return the written rows."""
        written_parts = self._save_named(APPEND, f"{RUN_LABEL}{run_seq}", df, products)
        self._compact_crowded()
        return self._rows(written_parts)


class ReviewTable(NameIndexedTable):
    """Critical reviews, hash-bucketed by product name so that a refresh rewrites only the affected buckets.

    The first write partitions the seed into buckets of about ``ROWS_PER_BUCKET`` rows. The bucket count is
    recomputed whenever all buckets have to be rewritten anyway.
    """

    def __init__(self, spark: SparkSession, path: str, seed: Callable[[], DataFrame]):
        schema = (
            StructType(list(REVIEWS))
            .add("refreshed", "boolean")
            .add("bucket", "integer")
        )
        super().__init__(spark, path, schema, seed, partition_by="bucket")

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest), with ``refreshed`` flagging the last refresh's rows."""
        if not self.in_effect(version):
            return self._seed().withColumn("refreshed", F.lit(False))
        is_refreshed = F.col("refreshed") & (
            F.col(VERSION) >= self.last_change(version)
        )
        return self._scan(self.parts(version)).select(
            *REVIEWS.fieldNames(), is_refreshed.alias("refreshed")
        )

    def refresh(
        self, products: DataFrame, new_reviews: DataFrame, label: str = "rows"
    ) -> None:
        """Replace the reviews of ``products`` in one commit. Those absent from ``new_reviews`` end up with no rows."""
        num_buckets = self.state().notes.get("buckets", 0)
        # Safe to collect: the result size is bounded by the bucket count.
        affected_buckets = (
            [
                bucket
                for (bucket,) in products.select(_bucket_id(num_buckets))
                .distinct()
                .collect()
            ]
            if num_buckets
            else []
        )
        if len(affected_buckets) < num_buckets:
            existing_reviews = self.read_partitions(affected_buckets).drop("bucket")
            self._deal(
                replace_reviews(existing_reviews, products, new_reviews),
                products,
                num_buckets,
                label,
                affected_buckets,
            )
        else:
            existing_reviews = self.read()
            num_buckets = _choose_bucket_count(
                existing_reviews.select().union(new_reviews.select()).count()
            )
            self._deal(
                replace_reviews(existing_reviews, products, new_reviews),
                products,
                num_buckets,
                label,
            )

    def replace(self, df: DataFrame, label: str = "rows") -> None:
        self._deal(df, df, _choose_bucket_count(df.count()), label)

    def compact(self) -> None:
        """Deduplicate and rewrite the whole table with a bucket count suited to its size."""
        self.replace(self.read().distinct(), COMPACTION)

    def _deal(
        self,
        df: DataFrame,
        products: DataFrame,
        num_buckets: int,
        label: str,
        affected_buckets: list[int] | None = None,
    ) -> None:
        """Partition ``df`` into buckets and overwrite ``affected_buckets`` (default: all buckets)."""
        action = REPLACE if affected_buckets is None else REWRITE
        # Rebalancing writes one file per bucket and splits buckets skewed by a product with very many reviews.
        bucketed = df.withColumn("bucket", _bucket_id(num_buckets)).hint(
            "rebalance", "bucket"
        )
        self._save_named(
            action,
            label,
            bucketed,
            products,
            self.parts(only=affected_buckets or []),
            buckets=num_buckets,
        )


def _get_name_index(state: State) -> Part | None:
    return next((part for part in state.parts if part.name == SIDE_TABLE), None)


def _with_name_index(state: State, index_part: Part) -> State:
    return state._replace(
        parts=[*(part for part in state.parts if part.name != SIDE_TABLE), index_part]
    )


def _bucket_id(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("merchandise"), F.lit(num_buckets)).cast("int")


def _choose_bucket_count(row_count: int) -> int:
    return min(
        max(1 << (row_count // ROWS_PER_BUCKET).bit_length(), MIN_BUCKETS), MAX_BUCKETS
    )
