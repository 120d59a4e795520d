"""Clean, deduplicate and standardize raw aircraft states."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from contrail.functions import codes
from contrail.functions.numbers import is_number, round_half_away
from contrail.functions.times import snapshot_seconds, seconds_to_timestamp

KMH_PER_METRE_PER_SECOND = 3.6


def has_callsign_and_position() -> Column:
    """True if the callsign and both coordinates are non-null. Blank strings and NaN pass."""
    return isnotnull("callsign") & isnotnull("longitude") & isnotnull("latitude")


def has_coordinates() -> Column:
    """True if neither coordinate is null or NaN."""
    return is_number("longitude") & is_number("latitude")


def is_complete() -> Column:
    """True for a state with usable coordinates and a country."""
    return has_coordinates() & isnotnull("origin_country")


def is_airborne() -> Column:
    """True if `on_ground` is false; null if it is unknown."""
    return ~col("on_ground")


def with_speed_kmh(states: DataFrame) -> DataFrame:
    """Add `velocity_kmh`, the ground speed in km/h rounded to two decimal places."""
    kmh = col("velocity") * KMH_PER_METRE_PER_SECOND
    return states.withColumn("velocity_kmh", round_half_away(kmh, 2))


def clean_states(states: DataFrame) -> DataFrame:
    """Filter to states with a callsign, coordinates and a country, and add the speed in km/h.

    Nothing is trimmed or deduplicated, and invalid values are kept for the quality checks to flag.
    """
    return with_speed_kmh(states.where(has_callsign_and_position() & is_complete()))


def drop_missing_measures(
    df: DataFrame, *measures: str, keep_nan: bool = True
) -> DataFrame:
    """Drop rows where any of `measures` is null. Also drop NaN if `keep_nan` is False."""
    is_present = isnotnull if keep_nan else is_number
    for measure in measures:
        df = df.where(is_present(measure))
    return df


def get_state_key(states: DataFrame) -> list[str]:
    """Return the key columns that identify a state. Rows with the same key are duplicates.

    For states extracted from responses, `state_pos` is unique only within a response.
    """
    return [
        name
        for name in ("snapshot_id", "response_id", "state_pos")
        if name in states.columns
    ]


def deduplicate_states(states: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the state key and the given columns, dropping duplicate deliveries."""
    return states.select(*get_state_key(states), *columns).distinct()


def renumber_within_snapshots(states: DataFrame) -> DataFrame:
    """Renumber `state_pos` to run across all responses in a snapshot, ordered by `response_id`.

    Input without a `response_id` column is already numbered this way. The window runs over one row
    per response rather than over the individual states.
    """
    if "response_id" not in states.columns:
        return states
    response_key = struct("snapshot_id", "response_id")
    max_positions = states.groupBy("snapshot_id", "response_id").agg(
        F.max("state_pos").alias("last")
    )
    size = col("last").cast("long") + 1
    offset = (
        F.sum(size).over(Window.partitionBy("snapshot_id").orderBy("response_id"))
        - size
    )
    offsets = max_positions.select(
        response_key.alias("response"), offset.alias("offset")
    )
    return (
        states.join(offsets, response_key == col("response"))
        .withColumn("state_pos", (col("state_pos") + col("offset")).cast("int"))
        .drop("response_id", "response", "offset")
    )


def standardize_flights(flights: DataFrame) -> DataFrame:
    """Convert state times to timestamps and split the callsign into carrier and flight number."""
    contact_time = seconds_to_timestamp("last_contact")
    return flights.withColumn("flight_id", codes.normalize_code("callsign")).select(
        *get_state_key(flights),
        timestamp_seconds(snapshot_seconds()).alias("snapshot_time"),
        seconds_to_timestamp("time_position").alias("position_time"),
        contact_time.alias("contact_time"),
        (snapshot_seconds() - unix_seconds(contact_time)).alias("contact_age_s"),
        "flight_id",
        codes.carrier_code("flight_id").alias("carrier_code"),
        codes.flight_number("flight_id").alias("flight_number"),
    )


def deduplicate_reports(states: DataFrame) -> DataFrame:
    """Keep the first occurrence of each report and count its occurrences in `copies`.

    When an aircraft is out of contact, the feed repeats its last report in later snapshots.
    """
    report_key = ["icao24", "last_contact", "longitude", "latitude"]
    return (
        drop_missing_measures(states, "icao24", "last_contact")
        .groupBy(report_key)
        .agg(
            F.min(struct("snapshot_id", "state_pos", "callsign")).alias("first"),
            count("*").alias("copies"),
            F.max("snapshot_id").alias("last_snapshot_id"),
        )
        .select(
            "first.snapshot_id",
            "first.state_pos",
            *report_key,
            "first.callsign",
            "copies",
            "last_snapshot_id",
        )
    )
