"""Rating history maintenance: compaction, forward filling, gap detection and polling interval estimation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.operators.snapshots import (
    DAY_KEY,
    product_date_window,
    get_daily_snapshots,
    max_snapshot_date,
)
from starledger.schemas import (
    BAD_COUNT,
    DEFAULTED,
    HISTORY_KEY,
    NO_CAPTURE,
    OK,
    SNAPSHOT_KEY,
    STAR_COLUMNS,
    STARS,
)

MAX_FILL_AGE_DAYS = 7


def build_validity_periods(history: DataFrame) -> DataFrame:
    """Collapse each product's consecutive daily snapshots with identical star counts into SCD Type 2 periods.

    ``valid_to`` is the start of the next period, or null for the current period.
    """
    counts = F.struct(*STAR_COLUMNS)
    has_changed = ~counts.eqNullSafe(F.lag(counts).over(product_date_window()))
    daily_snapshots = get_daily_snapshots(history).withColumn(
        "changed_on", F.when(has_changed, F.col("snapshot_date"))
    )
    periods = (
        daily_snapshots.withColumn(
            "valid_from", F.max("changed_on").over(product_date_window())
        )
        .groupBy("merchandise", "valid_from", *STAR_COLUMNS)
        .agg(F.max("snapshot_date").alias("last_seen"), F.count("*").alias("snapshots"))
    )
    valid_to = (
        F.lead("valid_from").over(product_date_window("valid_from")).alias("valid_to")
    )
    return periods.select(
        "merchandise", "valid_from", "last_seen", valid_to, "snapshots", *STAR_COLUMNS
    )


def forward_fill_counts(
    history: DataFrame, max_age_days: int = MAX_FILL_AGE_DAYS
) -> DataFrame:
    """Forward-fill failed or defaulted counts with the last valid count for the same product and star.

    Valid rows pass through unchanged; invalid rows are deduplicated. ``stored_count`` holds the original
    value and ``source_date`` the date of the fill value. A row keeps its count if there is no valid row
    in the preceding ``max_age_days``.

    Dates are bucketed by ``max_age_days`` to spread frequently polled products across tasks. Each row
    looks back within its own bucket, then falls back to the last valid row of the previous bucket.
    """
    is_valid = F.col("is_good")
    flagged = history.withColumn(
        "is_good", (F.col("status") == OK) & F.col("rating_count").isNotNull()
    )

    bucket_window = Window.partitionBy("merchandise", "star", "block")
    running_window = bucket_window.orderBy("snapshot_date", "run_seq").rowsBetween(
        Window.unboundedPreceding, 0
    )
    last_valid = F.last(
        F.when(is_valid, F.struct("snapshot_date", "rating_count")), ignorenulls=True
    )
    bucketed = (
        flagged.distinct()
        .withColumn(
            "block", F.floor(F.unix_date("snapshot_date") / max(max_age_days, 1))
        )
        .withColumn("source", last_valid.over(running_window))
        .withColumn(
            "ends_block",
            F.lead("star")
            .over(bucket_window.orderBy("snapshot_date", "run_seq"))
            .isNull(),
        )
    )

    # Keep only the invalid rows and each bucket's last row, which carries its fill value into the next bucket.
    carryover_flags = F.array(
        F.when(~is_valid, False), F.when(F.col("ends_block"), True)
    )
    carryover_source = F.max(F.when(F.col("is_handover"), F.col("source"))).over(
        bucket_window
    )
    is_recent = F.datediff("snapshot_date", "source.snapshot_date") <= max_age_days
    filled = (
        bucketed.withColumn("is_handover", F.explode(carryover_flags))
        .dropna(subset="is_handover")
        .withColumn("block", F.col("block") + F.col("is_handover").cast("int"))
        .withColumn("source", F.coalesce("source", carryover_source))
        .filter(~F.col("is_handover"))
        .select(*flagged.columns, F.when(is_recent, F.col("source")).alias("source"))
    )
    return (
        flagged.filter(is_valid)
        .unionByName(filled, allowMissingColumns=True)
        .select(
            *HISTORY_KEY,
            F.coalesce("source.rating_count", "rating_count").alias("rating_count"),
            "status",
            is_valid,
            F.col("rating_count").alias("stored_count"),
            F.col("source.snapshot_date").alias("source_date"),
        )
    )


def find_snapshot_gaps(history: DataFrame) -> DataFrame:
    """Find date ranges with no daily snapshot between each product's first row and the history's latest date.

    ``attempted_days`` distinguishes failed runs from runs that never happened. Gaps are derived from
    the stored dates without generating a date spine.
    """
    run_status = history.groupBy(*SNAPSHOT_KEY).agg(
        (_count_distinct_stars_if(F.col("rating_count") >= 0) == len(STARS)).alias(
            "usable"
        )
    )
    daily_status = run_status.groupBy(*DAY_KEY).agg(F.bool_or("usable").alias("usable"))

    last_usable_date = F.max(F.when(F.col("usable"), F.col("snapshot_date"))).over(
        product_date_window()
    )
    intervals = (
        daily_status.withColumn("last_usable", last_usable_date)
        .groupBy("merchandise", "last_usable")
        .agg(
            F.min("snapshot_date").alias("first_day"),
            F.count_if(~F.col("usable")).alias("attempted_days"),
        )
        .withColumn(
            "next_usable",
            F.lead("last_usable").over(product_date_window("last_usable")),
        )
    )
    gaps = intervals.withColumns(
        {
            "gap_start": F.coalesce(F.date_add("last_usable", 1), "first_day"),
            "gap_end": F.coalesce(
                F.date_sub("next_usable", 1), max_snapshot_date(history)
            ),
        }
    )
    return gaps.filter(F.col("gap_start") <= F.col("gap_end")).select(
        "merchandise",
        "gap_start",
        "gap_end",
        (F.datediff("gap_end", "gap_start") + 1).alias("days"),
        F.col("attempted_days").cast("int"),
        F.col("next_usable").isNull().alias("is_open"),
    )


def summarize_daily_quality(history: DataFrame) -> DataFrame:
    """Count attempted products, products with a daily snapshot, and distinct rows by status, per run date."""
    status_columns = {
        status: f"{status}_rows" for status in (OK, DEFAULTED, BAD_COUNT, NO_CAPTURE)
    }
    status_sums = [F.sum(name).alias(name) for name in status_columns.values()]
    run_stats = history.groupBy(*SNAPSHOT_KEY).agg(
        (_count_distinct_stars_if(F.col("rating_count") >= 0) == len(STARS)).alias(
            "usable"
        ),
        *(
            _count_distinct_stars_if(F.col("status") == status).alias(name)
            for status, name in status_columns.items()
        ),
    )
    daily_stats = run_stats.groupBy(*DAY_KEY).agg(
        F.bool_or("usable").alias("usable"), *status_sums
    )
    return daily_stats.groupBy("snapshot_date").agg(
        F.count("*").alias("products"),
        F.count_if("usable").alias("usable_products"),
        *status_sums,
    )


def polling_intervals(
    history: DataFrame, lookback_days: int = 28, max_interval_days: int = 14
) -> DataFrame:
    """Estimate each product's polling interval, targeting about one fetch per change in its counts.

    ``steps`` counts consecutive snapshot pairs in the last ``lookback_days``, and ``changes`` counts those
    that differ. One step can span several changes, so the rate is estimated from the fraction of unchanged
    steps, following Cho and Garcia-Molina, "Estimating Frequency of Change" (2003). The interval is capped
    at the number of days observed, so products with little history get short intervals. A defaulted zero
    within a week after a positive count is treated as a blocked page rather than a change.
    """
    snapshot_date = F.col("snapshot_date")
    start_date = F.date_sub(max_snapshot_date(history), lookback_days)
    filled = forward_fill_counts(
        history.filter(snapshot_date >= F.date_sub(start_date, MAX_FILL_AGE_DAYS))
    )
    is_false_zero = (F.col("stored_count") == 0) & (F.col("rating_count") > 0)
    recent_history = filled.filter(
        (snapshot_date >= start_date) & ~is_false_zero
    ).withColumn("rating_count", F.col("stored_count"))
    counts = F.struct(*STAR_COLUMNS)
    change_stats = (
        get_daily_snapshots(recent_history)
        .withColumn("changed", counts != F.lag(counts).over(product_date_window()))
        .groupBy("merchandise")
        .agg(
            F.count("changed").alias("steps"),
            F.count_if("changed").alias("changes"),
            F.datediff(F.max("snapshot_date"), F.min("snapshot_date")).alias("days"),
        )
        .filter(F.col("steps") > 0)
    )
    steps = F.col("steps")
    change_rate = (
        F.log((steps + 0.5) / (steps - F.col("changes") + 0.5)) * steps / F.col("days")
    )
    interval_days = F.least(
        F.floor(F.try_divide(F.lit(1), change_rate)),
        F.col("days"),
        F.lit(max_interval_days),
    )
    return change_stats.withColumns(
        {
            "changes_per_day": change_rate,
            "interval_days": F.greatest(interval_days, F.lit(1)).cast("int"),
        }
    )


def _count_distinct_stars_if(condition: Column) -> Column:
    """Build an aggregate expression that counts distinct star ratings among rows matching ``condition``."""
    star_bit = F.call_function("shiftleft", F.lit(1), F.col("star"))
    return F.bit_count(
        F.bit_or(F.when(F.col("star").isin(*STARS) & condition, star_bit).otherwise(0))
    )
