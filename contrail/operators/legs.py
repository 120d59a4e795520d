"""Transform carriers' raw leg records into the latest legs with standard codes and delays.

Lookup tables are joined without a broadcast hint. Spark broadcasts them when their files are small
enough, and otherwise uses a shuffle join and splits skewed partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, when

from contrail.functions.codes import normalize_code
from contrail.functions.numbers import floor_div
from contrail.functions.times import minutes_between, utc_date

# Minimum delay at which a departure or arrival counts as late.
LATE_MINUTES = 15

_IDS_PER_BUCKET = 2**24


def leg_bucket() -> Column:
    """Bucket legs by id range so that revisions of recent legs touch few buckets."""
    return floor_div("leg_id", _IDS_PER_BUCKET)


def get_latest_legs(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each leg. Unused columns can still be pruned from the scan."""
    value_cols = [name for name in revisions.columns if name != "leg_id"]
    return revisions.groupBy("leg_id").agg(
        *(max_by(name, "revision").alias(name) for name in value_cols)
    )


def _with_standard_code(
    legs: DataFrame, column: str, lookup: DataFrame, code_col: str
) -> DataFrame:
    code_mapping = lookup.select(
        col("short_code").alias(column), col(code_col).alias("standard")
    )
    return (
        legs.withColumn(column, normalize_code(column))
        .join(code_mapping, column, "left")
        .withColumn(column, coalesce("standard", column))
        .select(legs.columns)
    )


def with_standard_carrier(legs: DataFrame, carriers: DataFrame) -> DataFrame:
    """Normalize `carrier` and map short codes to standard ones. Unknown codes are kept."""
    return _with_standard_code(legs, "carrier", carriers, "carrier_code")


def with_standard_airports(
    legs: DataFrame,
    airports: DataFrame,
    airport_cols: tuple[str, ...] = ("origin", "destination"),
) -> DataFrame:
    """Normalize airport codes and map short codes to standard ones. Unknown codes are kept."""
    for column in airport_cols:
        legs = _with_standard_code(legs, column, airports, "airport_code")
    return legs


def is_cancelled() -> Column:
    """True if the leg is cancelled. Null is treated as not cancelled."""
    return coalesce("cancelled", lit(False))


def has_invalid_times() -> Column:
    """True if the leg arrives before it departs."""
    return coalesce(col("actual_arrival") < col("actual_departure"), lit(False))


def with_delays(legs: DataFrame) -> DataFrame:
    """Add departure, arrival and total delay in minutes; null if cancelled or times are invalid."""
    is_flown = ~is_cancelled() & ~has_invalid_times()
    delays = {
        f"{event}_delay": when(
            is_flown, minutes_between(f"sched_{event}", f"actual_{event}")
        )
        for event in ("departure", "arrival")
    }
    total_delay = col("departure_delay") + col("arrival_delay")
    return legs.withColumns(delays).withColumn("total_delay", total_delay)


def build_delay_table(
    revisions: DataFrame, carriers: DataFrame, airports: DataFrame
) -> DataFrame:
    """Build a table with one row per leg, containing its flight date, standard codes and delays."""
    legs = with_standard_carrier(get_latest_legs(revisions), carriers)
    legs = with_standard_airports(legs, airports)
    return with_delays(legs).select(
        "leg_id",
        utc_date("sched_departure").alias("flight_date"),
        "carrier",
        "origin",
        "destination",
        is_cancelled().alias("cancelled"),
        "departure_delay",
        "arrival_delay",
        "total_delay",
        has_invalid_times().alias("invalid_times"),
    )
