"""Query plans for aircraft tracks and the spatial distribution of traffic."""

from pyspark.sql import DataFrame, SparkSession

from contrail.analytics import airspace, tracks
from contrail.jobs.history import run_track_resample
from contrail.plans import inputs
from contrail.sources.scratch import create_scratch_folder
from contrail.sources.tables import read_table


def flight_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group position reports into flight segments and compute the distance flown."""
    return tracks.flight_segments(inputs.raw(spark, data_dir))


def emergency_squawks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes in which an aircraft repeatedly transmitted an emergency squawk code."""
    return tracks.find_emergency_episodes(inputs.raw(spark, data_dir))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive positions of an aircraft that imply a speed above the quality threshold."""
    return tracks.position_jumps(inputs.raw(spark, data_dir))


def track_resample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return tracks resampled to five-minute intervals, excluding gaps and jumps."""
    output_dir = create_scratch_folder(spark, "tracks")
    return run_track_resample(inputs.raw(spark, data_dir), output_dir).drop("day")


def fill_missing_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing altitudes of airborne aircraft from adjacent reports."""
    return tracks.impute_altitudes(inputs.raw(spark, data_dir))


def leg_tracking_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's tracking coverage for each flown leg."""
    leg_revisions = read_table(spark, data_dir, "flight_legs")
    return tracks.compute_leg_coverage(leg_revisions, inputs.raw(spark, data_dir))


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic on a one-degree grid, with the top country in each cell."""
    return airspace.compute_density_grid(inputs.load_flights(spark, data_dir))


def traffic_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent high-traffic grid cells into connected hotspots."""
    return airspace.find_hotspots(inputs.load_flights(spark, data_dir))


def airport_ground_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count aircraft on the ground by nearest airport and day."""
    airports = read_table(spark, data_dir, "airports")
    return airspace.count_ground_traffic(inputs.raw(spark, data_dir), airports)


def nearest_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest other aircraft within 25 km and 300 m of altitude per airborne report."""
    return airspace.find_nearest_aircraft(inputs.raw(spark, data_dir))


def airport_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily take-offs and landings per airport, inferred from position reports."""
    airports = read_table(spark, data_dir, "airports")
    return airspace.airport_movements(inputs.raw(spark, data_dir), airports)
