"""Queries that run individual job stages on a data directory so their output can be inspected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, count, lit

from contrail import schemas
from contrail.analytics import standard
from contrail.jobs.analysis import FLIGHTS_VIEW, register_flights
from contrail.jobs.extract import write_rejects, run_extract
from contrail.jobs.load import load_raw
from contrail.operators import cleaning, conform, responses
from contrail.plans import inputs
from contrail.sources import reports
from contrail.sources.files import base_name, join
from contrail.sources.lake import Lake
from contrail.sources.literals import create_empty_df
from contrail.sources.parts import read_dataset
from contrail.sources.scratch import materialize, create_scratch_folder
from contrail.sources.selection import Selection
from contrail.sources.tables import read_table, table_path
from contrail.sources.zones import (
    by_snapshot,
    open_raw,
    open_processed_zone,
    open_raw_zone,
)


def _load_classified_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.classify_responses(inputs.responses(spark, data_dir))


def _write_processed_zone(spark: SparkSession, data_dir: str) -> str:
    zone_path = inputs.create_empty_zones(spark).processed
    open_processed_zone(spark, zone_path).replace(
        by_snapshot(inputs.load_flights(spark, data_dir))
    )
    return zone_path


def ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode accepted responses into one row per state, leaving its values as a string array."""
    return responses.unnest_states(_load_classified_responses(spark, data_dir))


def decode_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the states of accepted responses into named, typed columns without writing them."""
    return responses.extract_states(_load_classified_responses(spark, data_dir))


def reject_bad_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed or malformed responses with their bodies and rejection reasons."""
    return responses.get_rejected_responses(_load_classified_responses(spark, data_dir))


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as accepted, empty or rejected, and write the rejected ones."""
    classified = materialize(_load_classified_responses(spark, data_dir).drop("states"))
    write_rejects(classified, inputs.create_empty_zones(spark).rejects)
    return classified.select(
        "response_id", "snapshot_id", "deliveries", "outcome", "state_count"
    )


def cap_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 200 states of each accepted response, matching a capped extract."""
    capped = responses.unnest_states(
        _load_classified_responses(spark, data_dir), responses.DEFAULT_STATE_LIMIT
    )
    return responses.decode_states(capped).select(
        "response_id",
        "state_pos",
        "states_in_response",
        "icao24",
        "callsign",
        "origin_country",
        "last_contact",
    )


def empty_snapshot_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polls that the extract job omits from the raw zone because they have no states."""
    zones = inputs.create_empty_zones(spark)
    polls = run_extract(inputs.responses(spark, data_dir), zones.raw, zones.rejects)
    return (Selection(polls) - open_raw_zone(spark, zones.raw).stored()).table


def write_raw_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw states to a zone partitioned by snapshot and read them back."""
    zone = open_raw_zone(spark, inputs.create_empty_zones(spark).raw)
    zone.replace(by_snapshot(inputs.raw(spark, data_dir)))
    return zone.read().drop("response_id")


def scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw states with their stored types and conform them to the declared schema."""
    raw_df = read_dataset(spark, table_path(data_dir, "raw_states"))
    return conform.conform_to_schema(raw_df, schemas.RAW_STATES)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw states of the latest snapshot."""
    source = open_raw(spark, table_path(data_dir, "raw_states"))
    return source.read([source.latest_id()]).drop("response_id")


def conform_legacy_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform legacy raw files, whose inferred types have drifted, to the declared schema."""
    return conform.conform_legacy(read_table(spark, data_dir, "legacy_states"))


def filter_positioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw states that have a callsign and both coordinates."""
    return inputs.raw(spark, data_dir).where(cleaning.has_callsign_and_position())


def derive_velocity_kmh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw state's speed in m/s and km/h."""
    states = cleaning.with_speed_kmh(inputs.raw(spark, data_dir))
    return states.select("snapshot_id", "state_pos", "velocity", "velocity_kmh")


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw states with a missing country or with null or NaN coordinates."""
    return inputs.raw(spark, data_dir).where(cleaning.is_complete())


def filter_measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return speed and altitude for the processed states that have both."""
    measures = ("velocity_kmh", "baro_altitude")
    flights = cleaning.drop_missing_measures(
        inputs.load_flights(spark, data_dir), *measures
    )
    return flights.select("snapshot_id", "state_pos", *measures)


def clean_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned states for the full history, with speed in km/h."""
    return inputs.load_flights(spark, data_dir)


def standardize_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the processed states' times to timestamps and extract carrier and flight number."""
    return cleaning.standardize_flights(inputs.load_flights(spark, data_dir))


def dedupe_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports across snapshots and count the occurrences of each."""
    return cleaning.deduplicate_reports(inputs.raw(spark, data_dir))


def write_processed_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed states to a zone partitioned by snapshot and read them back."""
    zone = open_processed_zone(spark, _write_processed_zone(spark, data_dir))
    return zone.read().drop("response_id")


def scan_processed_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the processed zone as a SQL view and query it for row counts per snapshot."""
    register_flights(spark, _write_processed_zone(spark, data_dir))
    return spark.sql(
        f"SELECT snapshot_id, count(*) AS row_count FROM {FLIGHTS_VIEW} GROUP BY ALL"
    )


def scan_parts_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively scan the processed zone's Parquet files and count rows per partition folder."""
    zone_path = _write_processed_zone(spark, data_dir)
    if not open_processed_zone(spark, zone_path).stored():
        return create_empty_df(spark, "folder string, row_count long")
    states = read_dataset(spark, zone_path)
    folder = concat(lit("snapshot_id="), "snapshot_id").alias("folder")
    return states.groupBy(folder).agg(count("*").alias("row_count"))


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export per-country totals as CSV and read the file back."""
    totals = standard.compute_country_totals(
        inputs.load_flights(spark, data_dir)
    ).orderBy("origin_country")
    csv_path = reports.export_csv(
        totals, create_scratch_folder(spark, "export"), "country_totals"
    )
    return reports.read_csv(spark, csv_path, totals.schema)


def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest raw snapshot directly from the table and read it back from the lake."""
    zones = inputs.create_zones_from_raw_table(spark, data_dir)
    load_raw(spark, zones.raw, zones.lake)
    return Lake(spark, zones.lake).raw.read().drop("response_id")


def publish_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed states as one dataset, publish it and read it back from the lake."""
    zones = inputs.create_empty_zones(spark)
    dataset_path = join(zones.processed, "flights.parquet")
    inputs.load_flights(spark, data_dir).write.parquet(dataset_path)
    lake = Lake(spark, zones.lake)
    lake.publish_dataset(dataset_path)
    return lake.read_dataset(base_name(dataset_path))
