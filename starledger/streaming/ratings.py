"""Streaming jobs that derive current ratings and rating drop alerts from incoming history rows.

A snapshot's rows may span micro-batches, so they are buffered in state until all five star counts are present.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.analytics.trends import with_drop_alerts
from starledger.functions.dates import date_literal
from starledger.operators.snapshots import (
    DAY_KEY,
    get_complete_runs,
    get_last_run_per_day,
    get_latest_per_group,
    filter_observed_counts,
    with_averages,
)
from starledger.plans.workspace import Workspace
from starledger.schemas import STAR_COLUMNS
from starledger.sources.versioned import deduplicate_by_max
from starledger.streaming.job import StreamJob

_SNAPSHOT_SCHEMA = ", ".join(
    [
        "merchandise string",
        "snapshot_date date",
        *(f"{name} bigint" for name in ("run_seq", *STAR_COLUMNS)),
    ]
)
_ALERT_SCHEMA = """merchandise string, snapshot_date date, total bigint, average double, peak_average double,
    is_alert boolean"""


class CurrentRatings(StreamJob):
    """Maintains each product's latest complete snapshot, with its total and average."""

    name = "current_ratings"
    source = "rating_history"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.table = self._table(
            self.name,
            f"{_SNAPSHOT_SCHEMA}, total bigint, average double",
            deduplicate_by_max(["merchandise"], order=["snapshot_date", "run_seq"]),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return get_complete_runs(stream_df)

    def write(self, batch_df: DataFrame, label: str) -> None:
        self.table.upsert(with_averages(get_latest_per_group(batch_df)), once=label)

    def result(self) -> DataFrame:
        return self.table.read()


class RatingDrops(StreamJob):
    """Raises an alert when a product's daily average drops by the threshold from its peak in the lookback window.

    A late row can change a day's average and therefore the peaks of the following days. Those days are
    re-evaluated, and an alert that no longer applies is overwritten by a retraction row.
    """

    name = "rating_alerts"
    source = "rating_history"

    def __init__(
        self,
        workspace: Workspace,
        lookback_days: int = 7,
        min_drop_thousandths: int = 50,
    ):
        super().__init__(workspace)
        self.lookback_days = lookback_days
        self.min_drop_thousandths = min_drop_thousandths
        self.days = self._table(
            "daily_snapshots",
            f"{_SNAPSHOT_SCHEMA}, month date",
            deduplicate_by_max([*DAY_KEY, "month"], order=["run_seq"]),
            partition_by="month",
        )
        self.table = self._table(
            self.name,
            f"{_ALERT_SCHEMA}, month date",
            deduplicate_by_max([*DAY_KEY, "month"]),
            partition_by="month",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return get_complete_runs(filter_observed_counts(stream_df))

    def write(self, batch_df: DataFrame, label: str) -> None:
        day = F.col("snapshot_date")
        month = F.trunc("snapshot_date", "month")
        self.days.upsert(
            get_last_run_per_day(batch_df).withColumn("month", month), once=label
        )

        min_date, max_date = map(
            date_literal, batch_df.select(F.min(day), F.max(day)).first()
        )
        since = F.date_sub(min_date, self.lookback_days)
        until = F.date_add(max_date, self.lookback_days)
        in_range = F.col("month").between(F.trunc(since, "month"), until) & day.between(
            since, until
        )
        changed_products = batch_df.select("merchandise").distinct()
        snapshots = (
            self.days.read()
            .filter(in_range)
            .join(changed_products, "merchandise", "left_semi")
        )
        evaluated_df = with_drop_alerts(
            snapshots, self.lookback_days, self.min_drop_thousandths
        )
        is_affected = day.between(min_date, until)
        alerts = self.table.read().filter(in_range & is_affected & F.col("is_alert"))
        previous_alerts = alerts.select(*DAY_KEY, F.lit(True).alias("was_alert"))
        updates = (
            evaluated_df.filter(is_affected)
            .join(previous_alerts, DAY_KEY, "left")
            .filter(F.col("is_alert") | F.col("was_alert"))
        )
        self.table.upsert(updates.withColumn("month", month), once=label)

    def result(self) -> DataFrame:
        return self.table.read().filter("is_alert").drop("is_alert", "month")
