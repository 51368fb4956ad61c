"""Streaming jobs that monitor failed and blocked captures per storefront."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.analytics.captures import sessionize_blocked_captures
from starledger.functions.dates import date_literal, utc_date, utc_hour
from starledger.functions.parsing import is_blocked
from starledger.functions.urls import host
from starledger.operators.skew import skew_aware_join
from starledger.plans.workspace import Workspace
from starledger.sources.versioned import deduplicate_by_max
from starledger.streaming.job import StreamJob, deduplicate_stream

_HOUR_KEY = ["host", "hour_start"]
_EPISODE_KEY = ["host", "first_at"]


def _sum_per_hour(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_HOUR_KEY).agg(
        *(
            F.sum(col_name).alias(col_name)
            for col_name in ("capture_count", "no_html", "blocked")
        )
    )


class CaptureHealth(StreamJob):
    """Counts total, failed and blocked captures per storefront and UTC hour."""

    name = "capture_health"
    source = "captures"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        schema = "host string, hour_start timestamp, capture_count bigint, no_html bigint, blocked bigint"
        self.table = self._table(self.name, schema, _sum_per_hour)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        status_df = stream_df.select(
            "capture_id",
            host(F.col("url")).alias("host"),
            utc_hour(F.col("fetched_at")).alias("hour_start"),
            F.col("html").isNull().cast("int").alias("no_html"),
            is_blocked(F.col("html")).cast("int").alias("blocked"),
        )
        return deduplicate_stream(status_df, status_df.columns).drop("capture_id")

    def write(self, batch_df: DataFrame, label: str) -> None:
        self.table.upsert(
            _sum_per_hour(batch_df.withColumn("capture_count", F.lit(1))), once=label
        )

    def result(self) -> DataFrame:
        failure_count = F.col("no_html") + F.col("blocked")
        return self.table.read().withColumn(
            "failure_share", failure_count / F.col("capture_count")
        )


class BlockEpisodes(StreamJob):
    """Sessionizes blocked captures into episodes per storefront, marking periods of unreliable page data.

    Episodes below ``min_captures`` are stored too, because a late-arriving capture can extend one or
    merge two. Each micro-batch recomputes only the affected time range for each storefront.
    """

    name = "block_episodes"
    source = "captures"

    def __init__(
        self, workspace: Workspace, max_gap_seconds: int = 300, min_captures: int = 3
    ):
        super().__init__(workspace)
        self.max_gap_seconds = max_gap_seconds
        self.min_captures = min_captures
        self.blocked = self._table(
            "blocked_captures",
            "capture_id bigint, host string, url string, fetched_at timestamp, utc_date date",
            merge=lambda df: df,
            partition_by="utc_date",
        )
        self.table = self._table(
            self.name,
            "host string, first_at timestamp, last_at timestamp, capture_count bigint, url_count bigint",
            deduplicate_by_max(_EPISODE_KEY),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        blocked_df = deduplicate_stream(
            stream_df.filter(is_blocked(F.col("html"))),
            ["capture_id", "url", "fetched_at"],
        )
        return blocked_df.withColumns(
            {"host": host(F.col("url")), "utc_date": utc_date(F.col("fetched_at"))}
        )

    def write(self, batch_df: DataFrame, label: str) -> None:
        self.blocked.upsert(batch_df, once=label)

        max_gap = F.make_dt_interval(secs=F.lit(self.max_gap_seconds))
        batch_ranges_df = _get_time_range_per_host(
            batch_df, F.col("fetched_at") - max_gap, F.col("fetched_at") + max_gap
        )
        overlaps_range = (F.col("last_at") >= F.col("since")) & (
            F.col("first_at") <= F.col("until")
        )
        stale_episodes_df = skew_aware_join(
            self.table.read(), batch_ranges_df, ["host"]
        ).filter(overlaps_range)
        combined_ranges_df = batch_ranges_df.union(
            stale_episodes_df.select("host", "first_at", "last_at")
        )
        affected_ranges_df = _get_time_range_per_host(
            combined_ranges_df, F.col("since"), F.col("until")
        )
        in_range = F.col("fetched_at").between(F.col("since"), F.col("until"))
        start_date = affected_ranges_df.select(utc_date(F.min("since"))).first()[0]
        recent_blocked_df = self.blocked.read().filter(
            F.col("utc_date") >= date_literal(start_date)
        )
        recomputed_df = sessionize_blocked_captures(
            skew_aware_join(recent_blocked_df, affected_ranges_df, ["host"]).filter(
                in_range
            ),
            self.max_gap_seconds,
        )

        # Stale episodes whose key matches no recomputed episode get null counts, which soft-deletes them.
        updates_df = recomputed_df.unionByName(
            stale_episodes_df.select(*_EPISODE_KEY), allowMissingColumns=True
        )
        agg_exprs = [
            F.max(col_name).alias(col_name)
            for col_name in recomputed_df.columns
            if col_name not in _EPISODE_KEY
        ]
        self.table.upsert(updates_df.groupBy(*_EPISODE_KEY).agg(*agg_exprs), once=label)

    def result(self) -> DataFrame:
        return self.table.read().filter(F.col("capture_count") >= self.min_captures)


def _get_time_range_per_host(
    rows: DataFrame, start_time: Column, end_time: Column
) -> DataFrame:
    return rows.groupBy("host").agg(
        F.min(start_time).alias("since"), F.max(end_time).alias("until")
    )
