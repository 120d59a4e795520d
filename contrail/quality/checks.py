"""Standard quality checks. They count rows and assign PASS, WARN or FAIL without dropping any.

A row count below the minimum is a FAIL, out-of-range speeds or altitudes are a WARN, and null
counts are informational. Comparisons are strict, null never violates a limit, and NaN is greater
than any limit.
"""

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from contrail.functions.geo import is_valid_position
from contrail.functions.numbers import nan_to_null
from contrail.operators.cleaning import (
    has_coordinates,
    is_complete,
    has_callsign_and_position,
    with_speed_kmh,
)
from contrail.schemas import THRESHOLDS
from contrail.sources.scratch import materialize

PASS = "PASS"
WARN = "WARN"
FAIL = "FAIL"

NULL_COUNT_COLUMNS = ("null_longitude", "null_latitude", "null_origin_country")
RANGE_COUNT_COLUMNS = ("negative_speed_rows", "overspeed_rows", "over_altitude_rows")


@dataclass(frozen=True)
class Thresholds:
    """Quality thresholds: maximum speed (km/h), maximum altitude (m) and minimum row count."""

    max_velocity_kmh: float = 1500.0
    max_baro_altitude: float = 20000.0
    min_rows: int = 1

    @classmethod
    def from_overrides(
        cls, overrides: Mapping[str, float | None] | None
    ) -> "Thresholds":
        """Apply overrides to the defaults. None keeps a default; unknown keys raise ValueError."""
        overrides = overrides or {}
        unknown_keys = sorted(set(overrides) - {field.name for field in fields(cls)})
        if unknown_keys:
            raise ValueError(f"unknown thresholds: {', '.join(unknown_keys)}")
        return cls(
            **{name: value for name, value in overrides.items() if value is not None}
        )

    def columns(self) -> dict[str, Column]:
        """Return the thresholds as typed literal columns for inclusion in a report."""
        values = asdict(self)
        return {
            field.name: lit(values[field.name]).cast(field.dataType)
            for field in THRESHOLDS
        }


DEFAULT_THRESHOLDS = Thresholds()


def build_range_rules(thresholds: Thresholds) -> dict[str, Column]:
    """Map each range check to its violation condition."""
    return {
        "negative_speed": col("velocity_kmh") < 0,
        "overspeed": col("velocity_kmh") > thresholds.max_velocity_kmh,
        "over_altitude": col("baro_altitude") > thresholds.max_baro_altitude,
    }


def breaks_limits(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return a non-null predicate that is true if a state violates any range check."""
    return coalesce(
        reduce(Column.__or__, build_range_rules(thresholds).values()), lit(False)
    )


def build_check_aggregates(
    thresholds: Thresholds, row_filter: Column | None = None
) -> dict[str, Column]:
    """Build the aggregates for all checks, counting only rows that match `row_filter` if given."""
    row_filter = lit(True) if row_filter is None else row_filter
    conditions = {
        "row_count": lit(True),
        **{name: isnull(name.removeprefix("null_")) for name in NULL_COUNT_COLUMNS},
        **{
            f"{name}_rows": violation
            for name, violation in build_range_rules(thresholds).items()
        },
    }
    return {
        name: count_if(row_filter & condition) for name, condition in conditions.items()
    }


def with_status(counts: DataFrame, thresholds: Thresholds | None = None) -> DataFrame:
    """Add the threshold columns and `status`. Omit `thresholds` if `counts` already has them."""
    violation_count = sum(col(name) for name in RANGE_COUNT_COLUMNS)
    status = when(col("row_count") < col("min_rows"), FAIL).when(
        violation_count > 0, WARN
    )
    report = counts.withColumns(thresholds.columns()) if thresholds else counts
    return report.withColumn("status", status.otherwise(PASS))


def _named(aggregates: Mapping[str, Column]) -> list[Column]:
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]


def evaluate_quality(
    states: DataFrame,
    *group_cols: Column | str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run all checks in one pass, per group or globally. Requires a `velocity_kmh` column."""
    return with_status(
        states.groupBy(*group_cols).agg(*_named(build_check_aggregates(thresholds))),
        thresholds,
    )


def compute_snapshot_metrics(
    raw: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count, per snapshot, the rows that cleaning drops by reason, and run the checks on the rest.

    This is a single pass over the raw data, so a snapshot gets a row even if cleaning would empty
    it. Mean altitude covers all states with a callsign and position, even those without a country.
    """
    has_callsign = isnotnull("callsign")
    altitude = when(has_callsign_and_position(), nan_to_null("baro_altitude"))
    aggregates = {
        "raw_rows": count("*"),
        "no_callsign": count_if(~has_callsign),
        "no_position": count_if(has_callsign & ~has_coordinates()),
        "no_country": count_if(
            has_callsign & has_coordinates() & isnull("origin_country")
        ),
        "altitude_rows": count(altitude),
        "mean_altitude": avg(altitude),
        **build_check_aggregates(
            thresholds, has_callsign_and_position() & is_complete()
        ),
    }
    return with_speed_kmh(raw).groupBy("snapshot_id").agg(*_named(aggregates))


def evaluate_snapshots(
    raw: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return `compute_snapshot_metrics` with the thresholds and each snapshot's status."""
    return with_status(compute_snapshot_metrics(raw, thresholds), thresholds)


def evaluate_threshold_sets(raw: DataFrame, threshold_sets: DataFrame) -> DataFrame:
    """Evaluate every snapshot against each `set_name`. Null thresholds fall back to the defaults.

    Regardless of the number of sets, one pass reduces the states to a histogram of the values that
    exceed at least one limit. The limits are then unioned with the histogram and sorted, and a
    running sum counts the rows above each limit.
    """
    defaults = DEFAULT_THRESHOLDS.columns()
    threshold_sets = threshold_sets.select(
        "set_name", *_named({n: coalesce(n, defaults[n]) for n in defaults})
    )
    limit_checks = {
        "overspeed_rows": ("velocity_kmh", "max_velocity_kmh"),
        "over_altitude_rows": ("baro_altitude", "max_baro_altitude"),
    }

    def explode_by_check(values: list[Column]) -> Column:
        rows = (
            {"check": lit(name), "value": value}
            for name, value in zip(limit_checks, values)
        )
        return inline(array(*(struct(*_named(row)) for row in rows)))

    passes_cleaning = has_callsign_and_position() & is_complete()
    candidate_values = [
        when(
            passes_cleaning
            & (col(measure) > threshold_sets.agg(F.min(limit)).scalar()),
            col(measure),
        )
        for measure, limit in limit_checks.values()
    ]
    aggregates = build_check_aggregates(DEFAULT_THRESHOLDS, passes_cleaning)
    shared_aggs = {
        name: aggregates[name] for name in ("row_count", "negative_speed_rows")
    }
    exploded = with_speed_kmh(raw).select("*", explode_by_check(candidate_values))
    histogram = materialize(
        exploded.groupBy("snapshot_id", "check", "value").agg(*_named(shared_aggs))
    )

    # Each state is counted once per check, so any single check gives the totals.
    by_snapshot = histogram.where(col("check") == next(iter(limit_checks))).groupBy(
        "snapshot_id"
    )
    totals = by_snapshot.agg(*(F.sum(name).alias(name) for name in shared_aggs))
    # The cross join yields one row per snapshot and set, so it is no larger than the result.
    snapshot_sets = totals.join(threshold_sets)
    limits = snapshot_sets.select(
        "*", explode_by_check([col(limit) for _, limit in limit_checks.values()])
    )
    value_counts = histogram.select(
        "snapshot_id", "check", "value", col("row_count").alias("rows")
    )
    # Limits sort before equal values, which makes the comparison strict.
    desc_window = Window.partitionBy("snapshot_id", "check").orderBy(
        desc("value"), "rows"
    )
    cumulative = limits.unionByName(value_counts, allowMissingColumns=True).withColumn(
        "above", coalesce(F.sum("rows").over(desc_window), lit(0))
    )
    violation_aggs = {
        name: F.max(when(col("check") == name, col("above"))) for name in limit_checks
    }
    return with_status(
        cumulative.where(isnull("rows"))
        .groupBy(snapshot_sets.columns)
        .agg(*_named(violation_aggs))
    )


def compute_relative_min_rows(raw: DataFrame, fraction: float = 0.5) -> int:
    """Compute `min_rows` as a fraction of the mean processed row count per snapshot."""
    totals = compute_snapshot_metrics(raw).agg(F.sum("row_count"), count("*"))
    row_count, snapshot_count = totals.first()
    return (
        max(1, math.ceil(fraction * row_count / snapshot_count))
        if snapshot_count
        else 1
    )


def with_violation_reasons(
    flights: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add `reasons`, a comma-separated list of violated rules, or null for a valid state."""
    rules = build_range_rules(thresholds) | {"off_map": ~is_valid_position()}
    reasons = concat_ws(
        ",", *(when(violation, name) for name, violation in rules.items())
    )
    return flights.withColumn("reasons", nullif(reasons, lit("")))
