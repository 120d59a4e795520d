"""Summary tables that are updated incrementally, without rereading earlier loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, struct, try_divide

from contrail.functions.numbers import nan_to_null
from contrail.operators.cleaning import drop_missing_measures, get_state_key
from contrail.sources.layered_table import LayeredTable
from contrail.sources.merge_table import MergeTable

_CURRENT_STATE_COLUMNS = (
    "callsign",
    "origin_country",
    "last_contact",
    "longitude",
    "latitude",
    "baro_altitude",
    "on_ground",
    "velocity_kmh",
)

_MEASURE_COLUMNS = {"velocity": "velocity_kmh", "altitude": "baro_altitude"}


def _get_latest_states(states: DataFrame) -> DataFrame:
    latest_state = max_by(
        struct(*states.columns), struct("last_contact", *get_state_key(states))
    )
    return states.groupBy("icao24").agg(latest_state.alias("state")).select("state.*")


def open_current_states(spark: SparkSession, folder: str) -> LayeredTable:
    """Open the table that holds the latest state of each aircraft."""
    return LayeredTable(spark, folder, _get_latest_states)


def merge_current_states(flights: DataFrame, table: LayeredTable) -> None:
    """Upsert a load into the current states table, writing one row per aircraft in the load.

    The latest state has the greatest `last_contact`, with ties going to the later feed position.
    An older state never replaces a newer one, so loads may arrive out of order or be replayed.
    """
    states = drop_missing_measures(flights, "icao24", "last_contact")
    table.append(
        _get_latest_states(
            states.select("icao24", *get_state_key(states), *_CURRENT_STATE_COLUMNS)
        )
    )


def merge_country_totals(flights: DataFrame, table: MergeTable, load_id: str) -> bool:
    """Add a load to each country's running totals, unless `load_id` has already been merged."""
    additive_aggs = {"flight_count": count("*")}
    for name, column in _MEASURE_COLUMNS.items():
        additive_aggs[f"{name}_sum"] = F.sum(nan_to_null(column))
        additive_aggs[f"{name}_rows"] = count(nan_to_null(column))
    load_totals = flights.groupBy("origin_country").agg(
        *(aggregate.alias(name) for name, aggregate in additive_aggs.items()),
        F.min("snapshot_id").alias("first_snapshot"),
        F.max("snapshot_id").alias("last_snapshot"),
    )

    def merge_totals(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(updates_df)
            .groupBy("origin_country")
            .agg(
                *(F.sum(name).alias(name) for name in additive_aggs),
                F.min("first_snapshot").alias("first_snapshot"),
                F.max("last_snapshot").alias("last_snapshot"),
            )
        )

    return table.merge(load_totals, merge_totals, load_id)


def compute_country_summary(table: MergeTable) -> DataFrame:
    """Return per-country counts and averages, equivalent to a full recompute over all loads."""
    return table.read().select(
        "origin_country",
        "flight_count",
        *(
            try_divide(f"{name}_sum", f"{name}_rows").alias(f"avg_{name}")
            for name in _MEASURE_COLUMNS
        ),
        "first_snapshot",
        "last_snapshot",
    )
