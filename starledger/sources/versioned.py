"""Versioned Parquet tables with atomic commits, time travel and partition-level writes."""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starledger.sources.commits import (
    APPEND,
    COMPACTION,
    REPLACE,
    REWRITE,
    SIDE_TABLE,
    VERSION,
    CommitLog,
    Part,
    State,
)
from starledger.sources.inputs import empty_table

_TARGET_FILE_BYTES = 128 << 20


class VersionedTable(CommitLog):
    """A versioned table partitioned by ``partition_by``. Write cost depends only on the affected partitions.

    ``seed`` supplies the data at version 0, so a table can extend one stored elsewhere without copying
    or modifying it. Once a partition reaches ``max_parts`` parts, its most recent parts are compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        seed: Callable[[], DataFrame] | None = None,
        partition_by: str | None = None,
        max_parts: int = 32,
    ):
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.max_parts = max_parts
        self._seed = seed
        self._partition_by = partition_by

    def parts(
        self, version: int | None = None, only: Iterable[object] | None = None
    ) -> list[Part]:
        """Return the data parts, optionally restricted to the partition values in ``only``."""
        parts = [part for part in self.state(version).parts if part.name != SIDE_TABLE]
        partition_names = (
            None
            if only is None
            else {f"{self._partition_by}={value}" for value in only}
        )
        return [
            part
            for part in parts
            if partition_names is None or part.name in partition_names
        ]

    def partitions(self) -> list[str]:
        """Return the partition values that have written rows, as strings."""
        return sorted({part.name.partition("=")[2] for part in self.parts()})

    def folders(self) -> list[str]:
        """Return the data directories of the current version. Older ones are needed only for time travel."""
        return list(map(self.path_of, self.parts()))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        parts = self.parts(version)
        if self._seed is None or any(
            commit.action == REPLACE for commit in self.in_effect(version)
        ):
            return self._rows(parts)
        return self._seed().unionByName(self._rows(parts)) if parts else self._seed()

    def read_partitions(self, partition_values: Iterable[object]) -> DataFrame:
        """Read the rows written to the given partitions, without listing other partitions' directories."""
        return self._rows(self.parts(only=partition_values))

    def read_since(self, version: int) -> DataFrame:
        """Read the rows written after ``version``. Older rows are included if they have been compacted since."""
        return self._rows([part for part in self.parts() if part.version > version])

    def read_written(self, label: str) -> DataFrame:
        """Read the rows written by commits with this label, provided their directories are still retained."""
        versions = {
            commit.version for commit in self.in_effect() if commit.label == label
        }
        retained = {
            part
            for version in (None, *(versions - self._expired_versions()))
            for part in self.parts(version)
        }
        return self._scan(
            sorted(part for part in retained if part.version in versions)
        ).drop(VERSION)

    def append(self, df: DataFrame, label: str = "rows") -> DataFrame:
        """Append the rows and return a DataFrame backed by the written files."""
        written_parts = self._save(APPEND, label, df)
        self._compact_crowded()
        return self._rows(written_parts)

    def rewrite(
        self, df: DataFrame, partition_values: Iterable[object], label: str = "rows"
    ) -> None:
        """Atomically clear the given partitions and write ``df``. Seed rows belong to no partition and are kept."""
        self._save(REWRITE, label, df, self.parts(only=partition_values))

    def replace(self, df: DataFrame, label: str = "rows") -> None:
        self._save(REPLACE, label, df)

    def compact_partitions(self) -> None:
        """Compact every partition that has multiple parts. No other files are read or written."""
        self._merge_parts(
            [
                part
                for parts in _group_parts_by_partition(self.parts()).values()
                for part in parts
            ]
        )

    def compact(self) -> None:
        """Rewrite the whole table, including the seed, as one self-contained version."""
        df = self.read()
        self.replace(
            df.hint("rebalance", self._partition_by) if self._partition_by else df,
            COMPACTION,
        )

    def _compact_crowded(self) -> None:
        """Compact partitions that reach ``max_parts``, leaving older parts unread (see ``count_parts_to_skip``)."""
        recent_parts = []
        for parts in _group_parts_by_partition(self.parts(), self.max_parts).values():
            recent_parts += parts[
                count_parts_to_skip([self._subfolder(part).size() for part in parts]) :
            ]
        self._merge_parts(recent_parts)

    def _merge_parts(self, parts: Sequence[Part]) -> None:
        """Compact the given parts. They must be the latest in their partitions to preserve write order."""
        if parts:
            self._save(
                REWRITE,
                COMPACTION,
                self._rows(parts).coalesce(self._files_for(parts)),
                parts,
            )

    def _rows(self, parts: Sequence[Part]) -> DataFrame:
        return self._scan(parts).drop(VERSION)

    def _scan(self, parts: Sequence[Part]) -> DataFrame:
        schema = StructType(list(self.schema)).add(VERSION, "integer")
        if not parts:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self._folder.path)
        return reader.parquet(*map(self.path_of, parts)).select(*schema.fieldNames())

    def _files_for(self, parts: Sequence[Part]) -> int:
        return (
            sum(self._subfolder(part).size() for part in parts) // _TARGET_FILE_BYTES
            + 1
        )

    def _save(
        self, action: str, label: str, df: DataFrame, replaced: Collection[Part] = ()
    ) -> list[Part]:
        return self._commit(
            action, label, lambda version: self._write(version, action, df, replaced)
        )

    def _write(
        self, version: int, action: str, df: DataFrame, replaced: Collection[Part]
    ) -> State:
        """Write ``df`` to the version's directory and return the table state to commit."""
        # The directory is new, but a side table write to it may already be in progress.
        df.select(*self.schema.fieldNames()).write.parquet(
            self.path_of(Part(version)), "append", self._partition_by
        )
        (parts, notes), replaced = self.state(), set(replaced)
        retained = [
            part
            for part in parts
            if (part.name == SIDE_TABLE if action == REPLACE else part not in replaced)
        ]
        return State(
            retained
            + (self._subparts(version) if self._partition_by else [Part(version)]),
            notes,
        )


class UpsertTable(VersionedTable):
    """A keyed merge-on-read table. Upsert cost scales with the size of the update rather than the table.

    Updates are appended, and ``merge`` reduces each key to one row when a partition with multiple parts is
    read or compacted. Its input includes the ``version`` column. A key must stay in one partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
        partition_by: str | None = None,
        max_parts: int = 32,
    ):
        super().__init__(
            spark, path, schema, partition_by=partition_by, max_parts=max_parts
        )
        self._merge = merge

    def read_unmerged(self, only: Iterable[object] | None = None) -> DataFrame:
        """Read both current and superseded rows. Cheaper when the caller aggregates anyway."""
        return super()._rows(self.parts(only=only))

    def upsert(self, df: DataFrame, once: str | None = None) -> None:
        """Upsert rows with unique keys. ``once`` is an idempotency key: a repeated write with it is skipped."""
        if not (once and self.has(once)):
            self._save(APPEND, once or "rows", df)
        self._compact_crowded()

    def compact(self) -> None:
        """Pass all rows through ``merge``, which may also drop some, and write them as one version."""
        parts = self.parts()
        self.replace(
            self._merge(self._scan(parts)).coalesce(self._files_for(parts)), COMPACTION
        )

    def _rows(self, parts: Sequence[Part]) -> DataFrame:
        partitions_to_merge = _group_parts_by_partition(parts)
        single_part_df = super()._rows(
            [part for part in parts if part.name not in partitions_to_merge]
        )
        if not partitions_to_merge:
            return single_part_df
        merged_df = self._merge(
            self._scan([part for part in parts if part.name in partitions_to_merge])
        )
        return single_part_df.union(merged_df.select(*single_part_df.columns))


def deduplicate_by_max(
    keys: Sequence[str], order: Sequence[str] = ()
) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that keeps the row with the highest ``order`` per key, breaking ties by latest write."""

    def merge(df: DataFrame) -> DataFrame:
        values = F.struct(*(name for name in df.columns if name not in keys))
        deduplicated_df = df.groupBy(*keys).agg(
            F.max_by(values, F.struct(*order, VERSION)).alias("winner")
        )
        return deduplicated_df.select(*keys, "winner.*")

    return merge


def count_parts_to_skip(sizes: Sequence[int]) -> int:
    """Return how many of a partition's oldest parts to exclude from compaction, given part sizes oldest first.

    Parts are skipped while each is larger than all later parts combined; the last two are always compacted.
    Compaction thus doubles the oldest part it includes, so n equal writes cost about O(n log n), not O(n^2).
    """
    skip_count = 0
    while skip_count < len(sizes) - 2 and sizes[skip_count] > sum(
        sizes[skip_count + 1 :]
    ):
        skip_count += 1
    return skip_count


def _group_parts_by_partition(
    parts: Iterable[Part], min_parts: int = 2
) -> dict[str, list[Part]]:
    """Group parts by partition, oldest first, keeping only partitions with at least ``min_parts`` parts."""
    parts_by_partition = defaultdict(list)
    for part in sorted(parts):
        parts_by_partition[part.name].append(part)
    return {
        name: group
        for name, group in parts_by_partition.items()
        if len(group) >= min_parts
    }
