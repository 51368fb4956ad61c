"""Aggregate history rows into per-run, daily and latest rating histograms.

Every step uses partial aggregation before the shuffle. A product that is polled all day
is reduced to one row per calendar day before any window function runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starledger.functions import ratings
from starledger.operators.skew import with_prefix_sum
from starledger.schemas import OK, SNAPSHOT_KEY, STAR_COLUMNS, STARS
from starledger.sources.scratch import materialize

DAY_KEY = ["merchandise", "snapshot_date"]


def filter_observed_counts(history: DataFrame) -> DataFrame:
    """Keep the rows whose count actually appeared on a page. A defaulted zero may come from a blocked page."""
    return history.filter(F.col("status") == OK)


def star_counts() -> list[Column]:
    """Return aggregates that pivot a run's rows into ``star_1`` to ``star_5``. A missing count is null."""
    star, count = F.col("star"), F.col("rating_count")
    return [
        F.max(F.when(star == value, count)).alias(name)
        for value, name in zip(STARS, STAR_COLUMNS)
    ]


def build_run_histograms(history: DataFrame) -> DataFrame:
    """Aggregate the history to one row per product and run, with its ``star_counts``."""
    return (
        history.filter(F.col("star").between(STARS[0], STARS[-1]))
        .groupBy(*SNAPSHOT_KEY)
        .agg(*star_counts())
    )


def with_run_numbers(histograms: DataFrame) -> DataFrame:
    """Add ``run_no``, numbering each product's runs from 1. Each date is numbered in its own task."""
    counts = materialize(histograms).withColumn("count", F.lit(1))
    ranked = with_prefix_sum(
        counts, ["merchandise"], F.col("snapshot_date"), ["run_seq"]
    )
    return ranked.select(
        *histograms.columns, (F.col("rows_before") + 1).alias("run_no")
    )


def get_complete_runs(history: DataFrame) -> DataFrame:
    """Return the run histograms that have a non-negative count for every star."""
    return build_run_histograms(history.filter(F.col("rating_count") >= 0)).dropna(
        subset=STAR_COLUMNS
    )


def get_last_run_per_day(histograms: DataFrame) -> DataFrame:
    """Return the run histogram with the highest ``run_seq`` for each product and date."""
    counts = [F.max_by(name, "run_seq").alias(name) for name in STAR_COLUMNS]
    return histograms.groupBy(*DAY_KEY).agg(F.max("run_seq").alias("run_seq"), *counts)


def get_daily_snapshots(history: DataFrame) -> DataFrame:
    """Return the last complete run for each product and date."""
    return get_last_run_per_day(get_complete_runs(history))


def get_latest_per_group(
    histograms: DataFrame,
    keys: Sequence[str] = ("merchandise",),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return each group's latest run histogram by date and ``run_seq``, plus any extra aggregates in ``also``."""
    latest = F.max(F.struct("snapshot_date", "run_seq", *STAR_COLUMNS))
    return (
        histograms.groupBy(*keys)
        .agg(latest.alias("latest"), *also)
        .select("*", "latest.*")
        .drop("latest")
    )


def get_latest_snapshots(history: DataFrame) -> DataFrame:
    """Return the latest complete run for each product."""
    return get_latest_per_group(get_complete_runs(history))


def with_averages(histograms: DataFrame) -> DataFrame:
    """Add ``total``, ``points`` (the weighted star sum), ``average`` and the average in integer ``thousandths``."""
    return (
        histograms.withColumns(
            {"total": ratings.total(), "points": ratings.weighted_star_sum()}
        )
        .withColumn(
            "thousandths", ratings.average_thousandths(F.col("points"), F.col("total"))
        )
        .withColumn("average", F.col("thousandths") / 1000)
    )


def build_run_snapshots(history: DataFrame) -> DataFrame:
    """Return the histogram, total and both rounding variants of the average for every product and run."""
    average_float = ratings.average_float(F.col("points"), F.col("total"))
    return with_averages(build_run_histograms(history)).select(
        *SNAPSHOT_KEY,
        *STAR_COLUMNS,
        "total",
        "average",
        average_float.alias("average_float")
    )


def max_snapshot_date(history: DataFrame) -> Column:
    """Return the latest date in the history as a scalar subquery."""
    return history.select(F.max("snapshot_date")).scalar()


def product_date_window(date_column: str = "snapshot_date") -> WindowSpec:
    """Return a per-product window ordered by date, with range frames in days. Meant for tables with one row per day."""
    return Window.partitionBy("merchandise").orderBy(F.unix_date(date_column))
