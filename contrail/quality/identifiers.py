"""Identifier checks for shared transponder addresses, spelling variants and unknown codes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collate,
    count,
    count_distinct,
    desc,
    first,
    inline,
    lit,
    struct,
    trim,
)

from contrail.functions.codes import normalize_code
from contrail.operators.cleaning import drop_missing_measures


def find_shared_addresses(raw: DataFrame) -> DataFrame:
    """Find transponder addresses that have multiple callsigns within a single snapshot.

    Such an address is a placeholder or is misconfigured, so its track mixes several aircraft.
    """
    return (
        drop_missing_measures(
            raw.withColumn("callsign", normalize_code("callsign")), "icao24", "callsign"
        )
        .groupBy("icao24", "snapshot_id")
        .agg(count_distinct("callsign").alias("callsigns"))
        .where(col("callsigns") > 1)
        .groupBy("icao24")
        .agg(
            count("*").alias("shared_snapshots"),
            F.max("callsigns").alias("most_callsigns"),
            F.min("snapshot_id").alias("first_snapshot"),
            F.max("snapshot_id").alias("last_snapshot"),
        )
    )


def find_country_variants(raw: DataFrame) -> DataFrame:
    """Find variant spellings of country names and map each to the most frequent spelling.

    Variants differ only in case, leading or trailing spaces, or Unicode normalization form.
    """
    country_window = Window.partitionBy(collate(trim("origin_country"), "UNICODE_CI"))
    top_spelling = first("origin_country").over(
        country_window.orderBy(desc("reports"), "origin_country")
    )
    return (
        drop_missing_measures(raw, "origin_country")
        .groupBy("origin_country")
        .agg(count("*").alias("reports"))
        .withColumn("usual_spelling", top_spelling)
        .where(col("origin_country") != col("usual_spelling"))
    )


def find_unknown_codes(
    legs: DataFrame, carriers: DataFrame, airports: DataFrame
) -> DataFrame:
    """Find carrier and airport codes in standardized legs that are not in the reference tables."""
    kind_by_column = {
        "carrier": "carrier",
        "origin": "airport",
        "destination": "airport",
    }
    code_refs = [
        struct(lit(kind).alias("kind"), col(column).alias("code"))
        for column, kind in kind_by_column.items()
    ]
    known_codes = carriers.select(
        lit("carrier").alias("kind"), col("carrier_code").alias("code")
    )
    known_codes = known_codes.union(airports.select(lit("airport"), "airport_code"))
    return (
        drop_missing_measures(
            legs.select("leg_id", inline(array_distinct(array(*code_refs)))), "code"
        )
        .groupBy("kind", "code")
        .agg(count("*").alias("legs"), F.min("leg_id").alias("example_leg_id"))
        .join(known_codes, ["kind", "code"], "left_anti")
    )
