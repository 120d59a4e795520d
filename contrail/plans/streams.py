"""Queries that run each streaming job until it has processed all available input."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if
from pyspark.sql.streaming import StreamingQuery

from contrail import schemas
from contrail.operators.cleaning import has_coordinates
from contrail.plans import inputs
from contrail.quality.checks import RANGE_COUNT_COLUMNS
from contrail.sources.files import join
from contrail.sources.merge_table import MergeTable
from contrail.sources.scratch import create_scratch_folder
from contrail.sources.tables import table_path
from contrail.sources.zones import open_processed_zone, open_raw_zone
from contrail.streaming import legs, monitors, zones
from contrail.streaming.runner import read_raw_stream, read_stream


def _load_raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_stream(spark, table_path(data_dir, "raw_states"))


def _run_until_caught_up(
    start_query: Callable[..., StreamingQuery], stream: DataFrame
) -> MergeTable:
    """Run a streaming query over all available input and return its sink table."""
    scratch_dir = create_scratch_folder(stream.sparkSession, "stream")
    table = MergeTable(stream.sparkSession, join(scratch_dir, "table"))
    start_query(stream, table, join(scratch_dir, "checkpoint")).awaitTermination()
    return table


def stream_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode a stream of API responses into the raw zone and summarize each snapshot."""
    locations = inputs.create_empty_zones(spark)
    responses = read_stream(
        spark, table_path(data_dir, "api_responses"), schemas.RESPONSES
    )
    zones.start_extract(
        responses, locations.raw, locations.rejects, locations.state
    ).awaitTermination()
    return (
        open_raw_zone(spark, locations.raw)
        .read()
        .groupBy("snapshot_id")
        .agg(
            count_if(col("state_pos") == 0).alias("responses"),
            count("*").alias("row_count"),
            count_distinct("icao24").alias("aircraft"),
            count_if(has_coordinates()).alias("positioned_rows"),
        )
    )


def stream_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean streamed raw states, write each to the processed zone once, and return the zone."""
    locations = inputs.create_empty_zones(spark)
    zones.start_transform(
        _load_raw_stream(spark, data_dir), locations.processed, locations.state
    ).awaitTermination()
    return (
        open_processed_zone(spark, locations.processed)
        .read()
        .select(
            "snapshot_id",
            "state_pos",
            "icao24",
            "callsign",
            "origin_country",
            "last_contact",
            "longitude",
            "latitude",
            "baro_altitude",
            "velocity_kmh",
        )
    )


def stream_quality_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each snapshot's quality report as its rows arrive."""
    reports = _run_until_caught_up(
        monitors.start_quality_reports, _load_raw_stream(spark, data_dir)
    ).read()
    return reports.select(
        "snapshot_id", "raw_rows", "row_count", *RANGE_COUNT_COLUMNS, "status"
    )


def stream_country_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and mean speed per country over sliding one-hour event-time windows."""
    table = _run_until_caught_up(
        monitors.start_country_traffic, _load_raw_stream(spark, data_dir)
    )
    return table.read().drop("speed_rows")


def stream_contact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed reports into periods of continuous contact per aircraft."""
    table = _run_until_caught_up(
        monitors.start_contact_sessions, _load_raw_stream(spark, data_dir)
    )
    return monitors.contact_sessions(table)


def stream_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per aircraft and hour with repeated limit violations."""
    table = _run_until_caught_up(
        monitors.start_limit_alerts, _load_raw_stream(spark, data_dir)
    )
    return monitors.limit_alerts(table)


def stream_leg_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of leg revisions and return the latest version of each leg."""
    revisions = read_stream(
        spark, table_path(data_dir, "flight_legs"), schemas.FLIGHT_LEGS
    )
    return _run_until_caught_up(legs.start_leg_upsert, revisions).read()
