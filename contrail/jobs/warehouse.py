"""Star schema of processed reports, with stable surrogate keys for aircraft and countries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull
from pyspark.sql.types import LongType, StructField, StructType

from contrail.operators.cleaning import clean_states, get_state_key
from contrail.operators.ranking import with_sequential_ids
from contrail.operators.skew import deduplicate_by_key
from contrail.schemas import PROCESSED_ZONE
from contrail.sources.files import join
from contrail.sources.layered_table import LayeredTable
from contrail.sources.scratch import materialize
from contrail.sources.zones import Zone

_MEASURE_COLUMNS = [
    "last_contact",
    "longitude",
    "latitude",
    "baro_altitude",
    "on_ground",
    "velocity_kmh",
]

FACT_SCHEMA = StructType(
    [
        *(PROCESSED_ZONE[name] for name in ("snapshot_id", "response_id", "state_pos")),
        *(StructField(name, LongType()) for name in ("aircraft_key", "country_key")),
        *(PROCESSED_ZONE[name] for name in _MEASURE_COLUMNS),
    ]
)


class Dimension:
    """A dimension table mapping each natural key to its surrogate key and first-seen snapshot.

    A run writes only new or changed members, and records the last assigned key in the same commit.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, name: str, natural_key: str
    ):
        self.member = natural_key
        self.key = f"{name}_key"
        self.first = f"{name}_first_snapshot"
        self.table = LayeredTable(spark, join(base_path, name), self._earliest)

    def merge(self, flights_df: DataFrame) -> None:
        """Upsert members: insert new ones, and backdate the first snapshot of existing ones as needed."""
        first_seen_df = flights_df.groupBy(self.member).agg(
            F.min("snapshot_id").alias("seen")
        )
        needs_upsert = isnull(self.key) | (col("seen") < col(self.first))
        changes_df = (
            self._looked_up(first_seen_df, "left")
            .where(needs_upsert)
            .withColumn(self.first, col("seen"))
        )
        changes_df = materialize(changes_df.select(self.member, self.first, self.key))
        change_count, update_count = changes_df.agg(count("*"), count(self.key)).first()
        if change_count:
            last_key = self.table.notes.get("last_key", 0)
            inserts_df = with_sequential_ids(
                changes_df.where(isnull(self.key)), self.key, last_key + 1
            )
            upserts_df = inserts_df.union(changes_df.where(isnotnull(self.key)))
            self.table.append(
                upserts_df, last_key=last_key + change_count - update_count
            )

    def read(self) -> DataFrame:
        """Return all members of the dimension."""
        schema = StructType().add(self.member, "string").add(self.first, "string")
        return self.table.read(schema.add(self.key, "long"))

    def with_keys(self, flights_df: DataFrame) -> DataFrame:
        """Add the surrogate key to each row. The join is null-safe, so null is a regular member."""
        return self._looked_up(flights_df, "inner").drop(self.first)

    def _looked_up(self, df: DataFrame, how: str) -> DataFrame:
        dimension_df = self.read().withColumnRenamed(self.member, "member")
        join_condition = col(self.member).eqNullSafe(col("member"))
        return df.join(dimension_df, join_condition, how).drop("member")

    def _earliest(self, versions_df: DataFrame) -> DataFrame:
        grouped = versions_df.groupBy(self.member)
        return grouped.agg(
            F.max(self.key).alias(self.key), F.min(self.first).alias(self.first)
        )


class Warehouse:
    """The `facts`, `aircraft` and `country` tables under one base path. Supports a single writer."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.facts = Zone(spark, join(base_path, "facts"), FACT_SCHEMA)
        self.aircraft = Dimension(spark, base_path, "aircraft", "icao24")
        self.countries = Dimension(spark, base_path, "country", "origin_country")

    def load(self, raw: DataFrame) -> None:
        """Clean, deduplicate and append a run's states without rewriting existing facts.

        Dimensions are committed before facts, so an interrupted run leaves no orphaned facts.
        The load is idempotent: a rerun inserts only the missing rows.
        """
        flights_df = clean_states(raw)
        key_columns = get_state_key(raw)
        dimensions = self.aircraft, self.countries
        facts_df = flights_df.select(
            *key_columns,
            *_MEASURE_COLUMNS,
            *(dimension.member for dimension in dimensions),
        )
        for dimension in dimensions:
            dimension.merge(flights_df)
            facts_df = dimension.with_keys(facts_df)
        self.facts.add_missing(deduplicate_by_key(facts_df, key_columns), key_columns)

    def read(self) -> DataFrame:
        """Return the fact table joined with both dimensions."""
        df = self.facts.read()
        for dimension in (self.aircraft, self.countries):
            df = df.join(dimension.read(), dimension.key)
        return df
