import math
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from contrail.functions import codes, geo, numbers, times
from tests.comparison import assert_same_rows
from tests.rows import NAN, make_df

INF = float("inf")


def evaluate(spark, expression, values, data_type="double"):
    df = make_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("places", [2, 0, -1])
def test_round_half_away_matches_spark_round(spark, places):
    thousandths_df = spark.range(-200_000, 200_000).select(
        (col("id") / 1000).alias("x")
    )
    speeds_df = spark.range(100_000).select((col("id") / 100 * 3.6).alias("x"))
    extremes_df = make_df(
        spark, [(x,) for x in (None, NAN, INF, -INF, 1e300, 1e13 + 0.5)], "x double"
    )
    actual = numbers.round_half_away("x", places)
    expected = F.round("x", places)
    is_mismatch = ~actual.cast("string").eqNullSafe(expected.cast("string"))
    assert (
        thousandths_df.union(speeds_df).union(extremes_df).where(is_mismatch).collect()
        == []
    )


def test_bins_round_half_away_from_zero_without_negative_zero(spark):
    bins = evaluate(spark, numbers.round_half_away("x", -1), [845, 854.99, -45, -3, 3])
    assert list(map(str, bins)) == ["850.0", "850.0", "-50.0", "0.0", "0.0"]


def test_round_down(spark):
    bands = evaluate(
        spark, numbers.round_down("x", 1000), [-60, -1000, 999.99, -0.0, 1e30, INF]
    )
    assert bands == [-1000, -1000, 0, 0, 1e30, INF]


def test_floor_div_is_exact_across_bigint_range(spark):
    values = [-(2**63), -8, -7, -1, 0, 6, 7, 2**63 - 1]
    assert evaluate(spark, numbers.floor_div("x", 7), values, "long") == [
        v // 7 for v in values
    ]


def test_mean_rounds_ties_away_from_zero(spark):
    mean = numbers.mean_to_hundredths("x")
    assert evaluate(spark, mean, [1.0, 1.01, None]) == [1.01]
    assert evaluate(spark, mean, [-1.0, -1.01]) == [-1.01]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([], None),
        ([(1, 2)], None),
        ([(0.1, 1), (0.1, 2), (0.1, 4), (5, None)], None),
        ([(1, 6), (2, 4), (3, 2)], -1.0),
        ([(1, 1), (2, NAN), (3, 2)], NAN),
    ],
)
def test_correlation(spark, pairs, expected):
    result_df = make_df(spark, pairs, "x double, y double").agg(
        numbers.correlation("x", "y")
    )
    assert_same_rows(result_df.collect(), [(expected,)])


def test_session_time_zone_is_not_utc(spark):
    assert (
        spark.newSession().conf.get("spark.sql.session.timeZone") == "America/St_Johns"
    )


def test_snapshot_ids_are_utc_during_session_dst_gap(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 59, 999999, timezone.utc),
        datetime(1969, 12, 31, 23, 59, 59, 500000, timezone.utc),
    ]
    ids = evaluate(spark, times.timestamp_to_snapshot_id("x"), timestamps, "timestamp")
    assert ids == ["20250309_023059", "19691231_235959"]
    assert evaluate(spark, times.snapshot_seconds("x"), ids, "string") == [
        1741487459,
        -1,
    ]
    assert evaluate(spark, times.snapshot_day("x"), ids[:1], "string") == [
        date(2025, 3, 9)
    ]


def test_extract_snapshot_id_requires_valid_timestamp_and_extension(spark):
    timestamps = ["20240229_235959", "20250229_000000", "20250101_240000", "2025_1"]
    file_names = [f"raw_{ts}.parquet" for ts in timestamps] + [
        f"raw_{timestamps[0]}xparquet"
    ]
    actual = evaluate(
        spark, times.extract_snapshot_id("x", "raw_"), file_names, "string"
    )
    assert actual == [timestamps[0], None, None, None, None]


def test_snapshot_filter_rejects_sql_injection(spark):
    with pytest.raises(ValueError, match="not a snapshot id"):
        times.is_in_snapshots(["') OR true OR ('"])


def test_distance_handles_antimeridian_antipodes_and_pole(spark):
    pairs = [(179.5, 0, -179.5, 0), (10, 20, -170, -20), (0, 90, 77, 90)]
    df = make_df(spark, pairs, "a double, b double, c double, d double")
    distances = [
        row[0] for row in df.select(geo.distance_km("a", "b", "c", "d")).collect()
    ]
    assert distances == pytest.approx(
        [6371 * math.pi / 180, 6371 * math.pi, 0], abs=1e-3
    )


def test_only_airline_callsigns_have_carrier_and_flight_number(spark):
    callsigns = [" abc0012 ", "ABC12345", "AB1", "ABC1\n", "ABC", "  "]
    normalized = codes.normalize_code("x")
    parsed = struct(codes.carrier_code(normalized), codes.flight_number(normalized))
    assert (
        evaluate(spark, parsed, callsigns, "string")
        == [("ABC", 12)] + [(None, None)] * 5
    )
