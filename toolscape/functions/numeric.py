"""Arithmetic on prices, counts and ratings."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    log1p,
    nanvl,
    rint,
    signum,
    try_divide,
    when,
)

_NOISE_PLACES = 10


def round_half_even(value: Column, decimals: int = 0) -> Column:
    """Round as NumPy does: scale the double, round half to even, and scale back.

    Spark's ``round`` and ``bround`` use the decimal representation and can break ties differently.
    """
    scale = float(10**decimals)
    return rint(value * scale) / scale


def round_statistic(value: Column, decimals: int) -> Column:
    """Round an aggregate of doubles, removing floating-point noise first so summation order cannot affect ties."""
    denoised = rint(value * float(10**_NOISE_PLACES))
    return rint(denoised / float(10 ** (_NOISE_PLACES - decimals))) / float(
        10**decimals
    )


def nan_to_null(value: Column) -> Column:
    """Cast to double and replace NaN with null."""
    return nanvl(value.cast("double"), lit(None))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range. Unlike ``greatest`` and ``least``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def percent_of(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part, total) * 100


def to_wide_count(count: Column) -> Column:
    """Cast an integer to a wide decimal so that sums stay exact and do not overflow."""
    return count.cast("decimal(38,0)")


def clipped_spread(high: Column, low: Column) -> Column:
    """Return ``high - low`` floored at 0, or null if either input is null."""
    return when(high < low, 0.0).otherwise(high - low)


def safe_ratio(amount: Column, count: Column, decimals: int) -> Column:
    """Return the rounded ratio ``amount / count``, or 0 if ``count`` is null or not positive."""
    return when(count > 0, round_half_even(amount / count, decimals)).otherwise(0.0)


def freemium_flag(free_plan: Column, starting_price: Column) -> Column:
    """Flag products with both a free plan and a positive starting price. Null inputs yield false."""
    return coalesce(free_plan & (starting_price > 0), lit(False))


def log_price(price: Column) -> Column:
    """Return ln(1 + price), or null if undefined."""
    return log1p(price)


def log_amount(amount: Column) -> Column:
    """Return ln(1 + amount), treating negative amounts as 0."""
    return when(amount < 0, 0.0).otherwise(log1p(amount))


def magnitude(value: Column, resolution: int = 1) -> Column:
    """Map a value to a log-scale bucket. The mapping is monotonically non-decreasing.

    The full range of doubles spans about 1,420 * ``resolution`` buckets, which gives a grouping
    or join key of bounded cardinality without scanning the data.
    """
    return rint(signum(value) * log1p(F.abs(value.cast("double"))) * resolution)


def in_integers(expression: str, integers: Iterable[int]) -> Column:
    """Build a SQL ``IN`` predicate over integers. Unlike ``isin``, this builds thousands of literals in one call."""
    in_list = ", ".join(map(str, integers))
    return expr(f"{expression} IN ({in_list})") if in_list else lit(False)
