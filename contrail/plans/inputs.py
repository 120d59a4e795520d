"""Input tables and scratch locations shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from contrail.jobs.locations import Locations
from contrail.operators import legs as leg_operators
from contrail.operators.cleaning import clean_states
from contrail.sources.scratch import create_scratch_folder
from contrail.sources.tables import read_table, table_path


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw states."""
    return read_table(spark, data_dir, "raw_states")


def load_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean all raw states, returning the processed states."""
    return clean_states(raw(spark, data_dir))


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed API responses."""
    return read_table(spark, data_dir, "api_responses")


def load_legs(
    spark: SparkSession, data_dir: str, carriers: bool = False, airports: bool = False
) -> DataFrame:
    """Load each leg's latest version with delays, optionally standardizing carriers and airports."""
    latest_legs = leg_operators.get_latest_legs(
        read_table(spark, data_dir, "flight_legs")
    )
    if carriers:
        lookup_df = read_table(spark, data_dir, "carriers")
        latest_legs = leg_operators.with_standard_carrier(latest_legs, lookup_df)
    if airports:
        lookup_df = read_table(spark, data_dir, "airports")
        latest_legs = leg_operators.with_standard_airports(latest_legs, lookup_df)
    return leg_operators.with_delays(latest_legs)


def create_empty_zones(spark: SparkSession) -> Locations:
    """Create empty zone locations in a new scratch folder."""
    return Locations.under(create_scratch_folder(spark, "zones"))


def create_zones_from_raw_table(spark: SparkSession, data_dir: str) -> Locations:
    """Create scratch zone locations that use the `raw_states` table as the raw zone."""
    return Locations.under(
        create_scratch_folder(spark, "zones"), raw=table_path(data_dir, "raw_states")
    )
