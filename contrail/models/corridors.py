"""Discover commonly flown corridors from partial tracks, since the feed has no route information.

Tracks are never compared pairwise. Each is mapped to a sequence of graph nodes, where a node is a
3D grid cell combined with a heading sector. Each high-traffic node gets an edge to its most frequent
successor, and each connected component is a corridor. This clusters partially overlapping tracks
together while keeping crossing and opposite-direction traffic separate.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    ceil,
    col,
    count,
    count_distinct,
    degrees,
    explode,
    floor,
    hypot,
    lit,
    max_by,
    pmod,
    rint,
    sequence,
    struct,
    when,
    xxhash64,
)

from contrail.analytics.tracks import sessionize_positions
from contrail.functions.geo import EARTH_RADIUS_KM, cartesian_km, distance_km
from contrail.functions.numbers import floor_div, nan_to_null
from contrail.functions.times import HOUR
from contrail.operators.graph import connected_components
from contrail.quality.checks import DEFAULT_THRESHOLDS
from contrail.sources.scratch import materialize

TRACK_KEY = ["icao24", "callsign", "track_start"]

_CELL_SIZE_KM = 60
_NUM_SECTORS = 24

# Minimum length and straightness (end-to-end distance / path length) for a reliable heading.
_MIN_TRACK_KM = 50
_MIN_STRAIGHTNESS = 0.9


def extract_straight_tracks(raw_states: DataFrame) -> DataFrame:
    """Return flight segments of up to one hour that are nearly straight from `start` to `end`."""
    hour = floor_div(col("time_position") - col("start_time"), HOUR)
    is_same_hour = (
        floor_div(col("previous.time_position") - col("start_time"), HOUR) == hour
    )
    step_km = distance_km(
        "previous.longitude", "previous.latitude", "longitude", "latitude"
    )
    position = struct("time_position", "longitude", "latitude")
    length_km = distance_km(
        "start.longitude", "start.latitude", "end.longitude", "end.latitude"
    )
    duration_hours = (col("end.time_position") - col("start.time_position")) / HOUR
    return (
        sessionize_positions(raw_states)
        .groupBy("icao24", "callsign", "start_time", hour)
        .agg(
            F.min(position).alias("start"),
            F.max(position).alias("end"),
            F.sum(when(is_same_hour, step_km)).alias("path_km"),
            avg(nan_to_null("baro_altitude")).alias("altitude"),
        )
        .withColumns(
            {"length_km": length_km, "track_start": col("start.time_position")}
        )
        .where(col("length_km") >= _MIN_TRACK_KM)
        .where(col("length_km") <= DEFAULT_THRESHOLDS.max_velocity_kmh * duration_hours)
        .where(col("length_km") >= _MIN_STRAIGHTNESS * col("path_km"))
        .select(*TRACK_KEY, "start", "end", "length_km", "altitude")
    )


def _to_cartesian(position_col: str) -> list[Column]:
    return cartesian_km(f"{position_col}.longitude", f"{position_col}.latitude")


def _node_at_fraction(fraction: Column) -> Column:
    """Return the node id at `fraction` of the way along a track from point `a` to point `b`."""
    start = [col(f"a{axis}") for axis in "xyz"]
    dx, dy, dz = (col(f"b{axis}") - col(f"a{axis}") for axis in "xyz")
    x, y, z = (coord + delta * fraction for coord, delta in zip(start, (dx, dy, dz)))
    east = (x * dy - y * dx) * EARTH_RADIUS_KM
    north = (x * x + y * y) * dz - z * (x * dx + y * dy)
    heading = atan2(east, north)
    sector = pmod(
        rint(heading * (_NUM_SECTORS / math.tau)).cast("int"), lit(_NUM_SECTORS)
    )
    return xxhash64(*(floor(coord / _CELL_SIZE_KM) for coord in (x, y, z)), sector)


def assign_corridors(tracks: DataFrame, min_tracks: int = 3) -> DataFrame:
    """Add the `corridor_id` at each track's midpoint, dropping tracks that match no corridor.

    An edge between two nodes is only considered if at least `min_tracks` tracks traverse it.
    """
    endpoint_cols = zip(
        ("ax", "ay", "az", "bx", "by", "bz"),
        [*_to_cartesian("start"), *_to_cartesian("end")],
    )
    cartesian_tracks = materialize(tracks.withColumns(dict(endpoint_cols)))
    num_steps = ceil(col("length_km") / (_CELL_SIZE_KM / 2))
    edges = (
        cartesian_tracks.withColumn("steps", num_steps)
        .withColumn("step", explode(sequence(lit(1), col("steps"))))
        .groupBy(
            _node_at_fraction((col("step") - 1) / col("steps")).alias("source"),
            _node_at_fraction(col("step") / col("steps")).alias("target"),
        )
        .count()
        .where((col("source") != col("target")) & (col("count") >= min_tracks))
        .groupBy("source")
        .agg(max_by("target", struct("count", "target")).alias("target"))
    )
    corridors = materialize(connected_components(edges).toDF("node", "corridor_id"))
    midpoints = cartesian_tracks.select(
        *tracks.columns, _node_at_fraction(lit(0.5)).alias("node")
    )
    return midpoints.join(corridors, "node").drop("node")


def summarize_corridors(assigned_tracks: DataFrame, min_tracks: int = 3) -> DataFrame:
    """Return one row per corridor with its traffic statistics and mean start and end positions."""

    def mean_position(position_col: str) -> list[Column]:
        x, y, z = map(avg, _to_cartesian(position_col))
        return [
            degrees(atan2(y, x)).alias(f"{position_col}_longitude"),
            degrees(atan2(z, hypot(x, y))).alias(f"{position_col}_latitude"),
        ]

    corridors = assigned_tracks.groupBy("corridor_id").agg(
        count("*").alias("tracks"),
        count_distinct("icao24").alias("aircraft"),
        *mean_position("start"),
        *mean_position("end"),
        F.sum("length_km").alias("flown_km"),
        avg("altitude").alias("avg_altitude"),
    )
    return corridors.where(col("tracks") >= min_tracks)
