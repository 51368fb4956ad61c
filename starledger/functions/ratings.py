"""Arithmetic on a five-star histogram.

Sums use decimals so that no parsed count can overflow them. Null counts propagate
to the result, so a partial sum is never reported.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from starledger.schemas import STAR_COLUMNS


def total(count_cols: Sequence[str] = STAR_COLUMNS) -> Column:
    """Return the total rating count, or null if it overflows a bigint."""
    return reduce(
        add, (F.col(name).cast("decimal(19,0)") for name in count_cols)
    ).try_cast("bigint")


def weighted_star_sum(count_cols: Sequence[str] = STAR_COLUMNS) -> Column:
    """Return the sum of star * count as an exact decimal. ``count_cols`` must be ordered from one star up."""
    return reduce(
        add,
        (
            F.col(name).cast("decimal(19,0)") * star
            for star, name in enumerate(count_cols, 1)
        ),
    )


def mean_star(weighted_sum: Column, rating_count: Column) -> Column:
    """Return the unrounded mean rating, or null if there are no ratings."""
    return F.try_divide(weighted_sum.cast("double"), rating_count.cast("double"))


def average_thousandths(weighted_sum: Column, rating_count: Column) -> Column:
    """Return the mean rating in integer thousandths, rounded half away from zero, or null if there are no ratings.

    Reports compare and subtract averages in this exact fixed-point form to avoid floating-point error.
    """
    divisor = rating_count.cast("decimal(19,0)")
    rounding_offset = F.when(weighted_sum < 0, -F.abs(divisor)).otherwise(
        F.abs(divisor)
    )
    return F.when(
        rating_count != 0,
        F.call_function("div", weighted_sum * 2000 + rounding_offset, divisor * 2),
    )


def average_float(weighted_sum: Column, rating_count: Column) -> Column:
    """Return the mean rating as a double, with its binary value rounded half even to three decimals.

    This matches Python's ``round`` and is used for combined runs. ``bround`` would round the double's
    shortest decimal representation instead, giving 1.088 for 87/80, whose double is just below 1.0875.
    """
    return F.replace(
        F.format_number(mean_star(weighted_sum, rating_count), 3), F.lit(",")
    ).cast("double")
