"""Rounding, binning and statistical functions that handle null, NaN and extreme values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    covar_pop,
    greatest,
    isnan,
    isnotnull,
    least,
    lit,
    nanvl,
    rint,
    stddev_pop,
    try_divide,
    when,
)

from contrail.functions import ColumnOrName, as_column

# Below this magnitude, a double still has several decimal places of precision.
_SAFE_MAGNITUDE = 1e12


def is_number(value: ColumnOrName) -> Column:
    """Return true unless the value is null or NaN."""
    return isnotnull(value) & ~isnan(value)


def is_finite(value: ColumnOrName) -> Column:
    """Return true unless the value is null, NaN or infinite."""
    return isnotnull(value) & (F.abs(value) < float("inf"))


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null so that aggregate functions ignore it."""
    return nanvl(value, lit(None).cast("double"))


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp the value to [`low`, `high`]. Null becomes `low` and NaN becomes `high`."""
    return least(greatest(value, lit(low)), lit(high))


def round_half_away(value: ColumnOrName, scale: int) -> Column:
    """Round half away from zero to `scale` decimal places, matching Spark's `round`.

    `round` allocates a decimal for every row. Floating-point arithmetic is about five times faster
    and gives the same double, so only near-ties and very large values fall back to `round`.
    """
    value = as_column(value)
    factor = float(10 ** abs(scale))
    scaled = value * factor if scale >= 0 else value / factor
    nearest = rint(scaled)
    rounded = nearest / factor if scale >= 0 else nearest * factor
    use_fast_path = (F.abs(scaled - nearest) < 0.499) & (
        F.abs(scaled) < _SAFE_MAGNITUDE
    )
    # Adding zero normalizes -0.0 to 0.0.
    return when(use_fast_path, rounded + 0.0).otherwise(F.round(value, scale))


def round_down(value: ColumnOrName, step: float) -> Column:
    """Round a double down to a multiple of `step`."""
    quotient = as_column(value) / step
    nearest = rint(quotient)
    return (nearest - (nearest > quotient).cast("double")) * step + 0.0


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform integer floor division, exact over the full bigint range."""
    value = as_column(value)
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def sum_or_zero(value: ColumnOrName) -> Column:
    """Aggregate function: return the sum, or 0 instead of null if there are no values."""
    return coalesce(F.sum(value), lit(0))


def mean_to_hundredths(value: ColumnOrName) -> Column:
    """Aggregate function: return the mean of two-decimal values, rounded to two decimal places.

    Values are summed as whole hundredths, so ties round deterministically regardless of
    partitioning. Nulls are ignored and NaN propagates.
    """
    return F.round(avg(rint(as_column(value) * 100))) / 100


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate function: return the Pearson correlation of non-null pairs, or null if undefined.

    Spark's `corr` raises an error on a constant column when ANSI mode is enabled.
    """
    both_not_null = isnotnull(x) & isnotnull(y)
    x = when(both_not_null, as_column(x))
    y = when(both_not_null, as_column(y))
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(
        has_variance, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    )
