"""Per-aircraft track analytics, built from reports across snapshots and days."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    try_subtract,
    unix_micros,
    unix_seconds,
    when,
)

from contrail.functions.codes import normalize_code
from contrail.functions.geo import (
    MAX_DISTANCE_KM,
    distance_km,
    is_valid_position,
    wrap_degrees,
)
from contrail.functions.numbers import floor_div, nan_to_null
from contrail.functions.times import DAY, HOUR, WEEK, follows_within
from contrail.operators.cleaning import (
    is_airborne,
    drop_missing_measures,
    get_state_key,
)
from contrail.operators.legs import get_latest_legs, has_invalid_times, is_cancelled
from contrail.operators.runs import RunSpec, label_runs
from contrail.operators.skew import apply_within_keys
from contrail.operators.timeline import (
    with_time_blocks,
    prefilter_by_time,
    summarize_intervals,
)
from contrail.quality.checks import DEFAULT_THRESHOLDS
from contrail.sources.scratch import materialize

# The transponder codes for unlawful interference, radio failure and general emergency.
EMERGENCY_SQUAWKS = ("7500", "7600", "7700")

# Session timeout: a longer gap between reports ends a flight, an episode or a contact period.
MAX_GAP_SECONDS = 1800


def _distance_from_previous() -> Column:
    return distance_km(
        "previous.longitude", "previous.latitude", "longitude", "latitude"
    )


def sessionize_positions(
    raw: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Sessionize the airborne positions of each aircraft and callsign into flights.

    A flight is identified by its `start_time`. `previous` holds the preceding position in the
    same flight.
    """
    state_key = get_state_key(raw)
    airborne = drop_missing_measures(
        raw.where(is_airborne() & is_valid_position()), "icao24", "time_position"
    )
    positions = drop_missing_measures(
        airborne.withColumn("callsign", normalize_code("callsign")), "callsign"
    ).select(
        *state_key,
        "icao24",
        "callsign",
        "time_position",
        "longitude",
        "latitude",
        "baro_altitude",
    )
    run_spec = RunSpec(
        keys=["icao24", "callsign"],
        order=["time_position", *state_key],
        look_back=["time_position", "longitude", "latitude"],
        linked=follows_within(
            "previous.time_position", "time_position", max_gap_seconds
        ),
        head=["time_position"],
    )
    return label_runs(positions, run_spec).withColumn(
        "start_time", col("head.time_position")
    )


def flight_segments(
    raw: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Return one row per flight with its time range, report count, distance and max altitude."""
    return (
        sessionize_positions(raw, max_gap_seconds)
        .groupBy("icao24", "callsign", "start_time")
        .agg(
            F.max("time_position").alias("end_time"),
            count("*").alias("reports"),
            coalesce(F.sum(_distance_from_previous()), lit(0.0)).alias("distance_km"),
            F.max(nan_to_null("baro_altitude")).alias("max_altitude"),
        )
    )


def find_emergency_episodes(
    raw: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Find runs of consecutive reports in which an aircraft sent the same emergency squawk.

    Any other squawk ends an episode. Reports without a squawk are ignored.
    """
    state_key = get_state_key(raw)
    is_emergency = col("squawk").isin(*EMERGENCY_SQUAWKS)
    reports = drop_missing_measures(raw, "icao24", "last_contact", "squawk")
    # Other reports can only end an episode, so only those shortly after an emergency are needed.
    emergencies = reports.where(is_emergency)
    reports = prefilter_by_time(
        reports, emergencies, "icao24", "last_contact", max_gap_seconds
    )
    reports = materialize(
        reports.select(
            *state_key,
            "icao24",
            "last_contact",
            *(
                when(is_emergency, col(name)).alias(name)
                for name in ("callsign", "squawk")
            ),
        )
    )
    run_spec = RunSpec(
        keys=["icao24"],
        order=["last_contact", *state_key],
        look_back=["last_contact", "squawk"],
        linked=(col("previous.squawk") == col("squawk"))
        & follows_within("previous.last_contact", "last_contact", max_gap_seconds),
        head=[*state_key, "callsign"],
    )
    return (
        drop_missing_measures(label_runs(reports, run_spec), "squawk")
        .groupBy(
            *(col(f"head.{name}") for name in state_key),
            "icao24",
            "head.callsign",
            "squawk",
        )
        .agg(
            F.min("last_contact").alias("start_time"),
            F.max("last_contact").alias("end_time"),
            count("*").alias("reports"),
        )
    )


def _deduplicate_positions(positions: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate positions by aircraft and second, keeping the first one delivered."""
    value_cols = ["longitude", "latitude", *extra_cols]
    first_record = F.min(struct(*get_state_key(positions), *value_cols)).alias("first")
    deduplicated = positions.groupBy("icao24", "time_position").agg(first_record)
    return deduplicated.select(
        "icao24", "time_position", *(f"first.{name}" for name in value_cols)
    )


def position_jumps(
    raw: DataFrame, max_kmh: float = DEFAULT_THRESHOLDS.max_velocity_kmh
) -> DataFrame:
    """Find consecutive positions of an aircraft that imply a speed above `max_kmh`.

    Positions in the same second are deduplicated, keeping the first one delivered. The lookback
    is bounded by the time needed to cover `MAX_DISTANCE_KM` at `max_kmh`, since no longer gap can
    imply a higher speed.
    """
    lookback_seconds = math.ceil(MAX_DISTANCE_KM / max_kmh * HOUR)
    track_window = Window.partitionBy("icao24", "block").orderBy("time_position")
    previous_position = lag(struct("time_position", "longitude", "latitude")).over(
        track_window
    )

    def with_previous_position(df: DataFrame) -> DataFrame:
        blocks = with_time_blocks(
            _deduplicate_positions(df),
            "time_position",
            max(WEEK, lookback_seconds),
            back=lookback_seconds,
        )
        return blocks.withColumn("previous", previous_position).where("at_home")

    positions = drop_missing_measures(
        raw.where(is_valid_position()), "icao24", "time_position"
    )
    elapsed_hours = (col("time_position") - col("previous.time_position")) / HOUR
    return (
        apply_within_keys(positions, ["icao24"], with_previous_position)
        .select(
            "icao24",
            "time_position",
            col("previous.time_position").alias("previous_time"),
            _distance_from_previous().alias("distance_km"),
            (_distance_from_previous() / elapsed_hours).alias("implied_kmh"),
        )
        .where(col("implied_kmh") > max_kmh)
    )


def resample_tracks(
    raw: DataFrame,
    interval: int = 300,
    max_gap_seconds: int = MAX_GAP_SECONDS,
    max_kmh: float = DEFAULT_THRESHOLDS.max_velocity_kmh,
) -> DataFrame:
    """Resample each aircraft's track at every `grid_time`, a multiple of `interval` seconds.

    Only grid times on a step are returned. A step is a pair of consecutive positions at most
    `max_gap_seconds` apart with an implied speed of at most `max_kmh`, so gaps and jumps are not
    interpolated and nothing is extrapolated. Rows that coincide with a report are flagged as
    `observed`. The rest are linearly interpolated in time, with longitude along the shorter arc.
    """
    if interval < 1:
        raise ValueError(f"the interval must be at least 1 second, got {interval}")
    time = col("time_position")
    previous_time = col("previous.time_position")
    track_window = Window.partitionBy("icao24", "block").orderBy(time)
    previous_position = lag(
        struct(time, "longitude", "latitude", "baro_altitude")
    ).over(track_window)
    is_plausible_speed = (
        _distance_from_previous() / ((time - previous_time) / HOUR) <= max_kmh
    )
    ends_step = when(
        follows_within(previous_time, time, max_gap_seconds), is_plausible_speed
    ).otherwise(False)

    def with_steps(df: DataFrame) -> DataFrame:
        deduplicated = _deduplicate_positions(df, "baro_altitude")
        return (
            with_time_blocks(
                deduplicated,
                "time_position",
                max(WEEK, max_gap_seconds),
                max_gap_seconds,
                max_gap_seconds,
            )
            .withColumn("previous", previous_position)
            .withColumn("ends_step", ends_step)
            .withColumn("starts_step", lead("ends_step", 1, False).over(track_window))
            .where("at_home and (ends_step or starts_step)")
        )

    positions = drop_missing_measures(
        raw.where(is_valid_position()), "icao24", "time_position"
    )
    positions = positions.withColumn("baro_altitude", nan_to_null("baro_altitude"))
    # To avoid duplicates, a position that ends a step emits the ticks in (previous_time, time].
    # Any other position emits only its own time, if that falls on the grid.
    last_tick = floor_div(time, interval)
    on_grid_count = (time % interval == 0).cast("long")
    tick_count = when(
        col("ends_step"), last_tick - floor_div(previous_time, interval)
    ).otherwise(on_grid_count)
    ticks = when(tick_count > 0, sequence(last_tick - (tick_count - 1), last_tick))
    resampled = apply_within_keys(positions, ["icao24"], with_steps).withColumn(
        "tick", explode(ticks)
    )

    grid_time = col("tick") * interval
    is_observed = grid_time == time

    def interpolate(
        name: str, wrap: Callable[[Column], Column] = lambda x: x
    ) -> Column:
        start = col(f"previous.{name}")
        fraction = (grid_time - previous_time) / (time - previous_time)
        interpolated = wrap(start + fraction * wrap(col(name) - start))
        return when(is_observed, col(name)).otherwise(interpolated).alias(name)

    return resampled.select(
        "icao24",
        grid_time.alias("grid_time"),
        interpolate("longitude", wrap_degrees),
        interpolate("latitude"),
        interpolate("baro_altitude"),
        is_observed.alias("observed"),
    )


def impute_altitudes(raw: DataFrame, tolerance_seconds: int = 900) -> DataFrame:
    """Impute the altitude of each airborne state that lacks one.

    Uses the aircraft's mean altitude in the same second if available. Otherwise, interpolates
    between its nearest known altitudes before and after, provided both are within
    `tolerance_seconds`. The result is null if neither applies.
    """
    join_keys = ["icao24", "last_contact"]
    states = drop_missing_measures(raw.where(is_airborne()), *join_keys).select(
        *get_state_key(raw), *join_keys, nan_to_null("baro_altitude").alias("altitude")
    )
    missing = materialize(states.where(isnull("altitude")).drop("altitude").distinct())
    # Shift back by the tolerance so the prefilter keeps states on both sides of each missing value.
    range_starts = missing.withColumn(
        "last_contact", try_subtract("last_contact", lit(tolerance_seconds))
    )
    nearby_states = materialize(
        prefilter_by_time(
            states, range_starts, "icao24", "last_contact", 2 * tolerance_seconds
        )
    )

    known_reading = when(isnotnull("altitude"), struct("last_contact", "altitude"))
    track_window = Window.partitionBy("icao24", "block")
    previous_known, next_known = (
        last(known_reading, ignorenulls=True).over(
            track_window.orderBy(direction("last_contact"))
        )
        for direction in (asc, desc)
    )
    gap_before = col("last_contact") - col("before.last_contact")
    gap_after = col("after.last_contact") - col("last_contact")
    altitude_change = col("after.altitude") - col("before.altitude")
    interpolated = col("before.altitude") + altitude_change * try_divide(
        gap_before, gap_before + gap_after
    )
    filled_altitude = coalesce(
        "altitude",
        when(
            (gap_before <= tolerance_seconds) & (gap_after <= tolerance_seconds),
            interpolated,
        ),
    )

    def estimate_altitudes(df: DataFrame) -> DataFrame:
        per_second = (
            df.distinct().groupBy(join_keys).agg(avg("altitude").alias("altitude"))
        )
        return (
            with_time_blocks(
                per_second,
                "last_contact",
                max(DAY, tolerance_seconds),
                back=tolerance_seconds,
                ahead=tolerance_seconds,
            )
            .withColumns({"before": previous_known, "after": next_known})
            .where("at_home")
            .select(*join_keys, filled_altitude.alias("filled_altitude"))
        )

    imputed = missing.join(
        apply_within_keys(nearby_states, ["icao24"], estimate_altitudes),
        join_keys,
        "left",
    )
    return imputed.select(*missing.columns, "filled_altitude")


def compute_leg_coverage(revisions: DataFrame, raw: DataFrame) -> DataFrame:
    """For each flown leg, summarize its aircraft's reports between departure and arrival."""
    flown_legs = get_latest_legs(revisions).where(
        ~is_cancelled() & ~has_invalid_times()
    )
    legs = materialize(
        drop_missing_measures(
            flown_legs, "icao24", "actual_departure", "actual_arrival"
        ).select(
            "leg_id",
            "icao24",
            (-floor_div(-unix_micros("actual_departure"), 1_000_000)).alias("first"),
            unix_seconds("actual_arrival").alias("last"),
        )
    )
    start, end, max_duration = legs.agg(
        F.min("first"), F.max("last"), F.max(col("last") - col("first") + 1)
    ).first()
    in_range = drop_missing_measures(raw, "icao24").where(
        col("last_contact").between(start, end)
    )
    reports = in_range.select(
        *get_state_key(raw),
        "icao24",
        col("last_contact").alias("time"),
        nan_to_null("baro_altitude").alias("altitude"),
    )
    coverage = summarize_intervals(
        legs,
        reports,
        "icao24",
        max_duration or 1,
        partial=[
            count("*").alias("reports"),
            F.min("time").alias("first_contact"),
            F.max("time").alias("last_contact"),
            F.max("altitude").alias("max_altitude"),
        ],
        final=[
            F.sum("reports").alias("reports"),
            F.min("first_contact").alias("first_contact"),
            F.max("last_contact").alias("last_contact"),
            F.max("max_altitude").alias("max_altitude"),
        ],
    )
    legs_with_coverage = legs.select("leg_id", "icao24").join(
        coverage.drop("icao24"), "leg_id", "left"
    )
    return legs_with_coverage.drop("first", "last").fillna({"reports": 0})
