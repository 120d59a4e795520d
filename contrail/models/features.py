"""Shared feature engineering utilities for the aircraft state models."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, count, stddev_pop

from contrail.functions.numbers import clamp
from contrail.operators.cleaning import is_airborne, drop_missing_measures
from contrail.quality.checks import breaks_limits
from contrail.sources.scratch import checkpoint

# Clamp values to this magnitude so that their sum of squares cannot overflow.
_MAX_MAGNITUDE = 1e9

_ROWS_PER_TASK = 500_000


def filter_airborne(flights: DataFrame) -> DataFrame:
    """Return airborne states whose speed and altitude are neither null nor NaN."""
    return drop_missing_measures(
        flights.where(is_airborne()), "velocity_kmh", "baro_altitude", keep_nan=False
    )


def filter_plausible_airborne(flights: DataFrame) -> DataFrame:
    """Return airborne states whose speed and altitude are within the data quality limits."""
    return filter_airborne(flights).where(~breaks_limits())


def compute_z_scores(
    df: DataFrame, measures: Sequence[str]
) -> tuple[int, list[Column]]:
    """Return the row count and a z-score expression for each measure."""
    values = [clamp(name, -_MAX_MAGNITUDE, _MAX_MAGNITUDE) for name in measures]
    row_count, *moments = df.agg(
        count("*"), *(array(avg(value), stddev_pop(value)) for value in values)
    ).first()

    def standardize(value: Column, mean: float | None, stddev: float | None) -> Column:
        # Round to eight significant digits to remove floating-point noise from summation order.
        return (value - float(f"{mean or 0:.8g}")) / float(f"{stddev or 1:.8g}")

    return row_count, [
        standardize(value, *moment) for value, moment in zip(values, moments)
    ]


def order_deterministically(examples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition and sort distinct examples by `keys` so that seeded training is reproducible."""
    examples = checkpoint(examples)
    num_partitions = max(1, math.ceil(examples.count() / _ROWS_PER_TASK))
    return checkpoint(
        examples.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    )
