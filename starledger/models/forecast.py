"""Forecasts of each product's total rating count."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions import ratings
from starledger.operators.snapshots import (
    product_date_window,
    get_daily_snapshots,
    filter_observed_counts,
)


def forecast_totals(
    history: DataFrame,
    cutoff_date: date,
    horizon_days: int = 14,
    half_life_days: float = 14,
) -> DataFrame:
    """Forecast each product's total for the ``horizon_days`` after ``cutoff_date``, using only data through that date.

    Totals are cumulative, so the forecast extrapolates the last total at a daily rate. The rate is an exponentially
    weighted average of past increases with a half-life of ``half_life_days``. Intervals in which the total decreased
    are excluded: they reflect ratings removed by the shop, not the arrival rate of new ones.
    """
    train_df = filter_observed_counts(history).filter(
        F.col("snapshot_date") <= cutoff_date
    )
    daily_totals = (
        get_daily_snapshots(train_df)
        .withColumn("total", ratings.total())
        .filter(F.col("total").isNotNull())
    )
    full_window = product_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    deltas = daily_totals.withColumns(
        {
            "gain": F.col("total") - F.lag("total").over(product_date_window()),
            "days": F.datediff(
                "snapshot_date", F.lag("snapshot_date").over(product_date_window())
            ),
            "age": F.datediff(
                F.max("snapshot_date").over(full_window), "snapshot_date"
            ),
        }
    )
    weight = F.when(F.col("gain") >= 0, F.pow(0.5, F.col("age") / half_life_days))
    rate = F.coalesce(
        F.try_divide(F.sum(weight * F.col("gain")), F.sum(weight * F.col("days"))),
        F.lit(0.0),
    )
    fitted = deltas.groupBy("merchandise").agg(
        F.max("snapshot_date").alias("last_date"),
        F.max_by("total", "snapshot_date").alias("last_total"),
        rate.alias("rate"),
    )

    horizon = F.sequence(
        F.date_add(F.lit(cutoff_date), 1), F.date_add(F.lit(cutoff_date), horizon_days)
    )
    forecast = F.col("last_total") + F.col("rate") * F.datediff(
        "forecast_date", "last_date"
    )
    return fitted.withColumn("forecast_date", F.explode(horizon)).select(
        "merchandise", "forecast_date", "last_total", forecast.alias("forecast_total")
    )
