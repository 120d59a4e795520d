"""Tests for cleaning, quality checks and standard queries against hand-computed results."""

import pytest
from pyspark.sql.functions import col

from contrail.analytics import standard
from contrail.operators import cleaning
from contrail.operators.conform import conform_to_schema
from contrail.quality import checks
from contrail.quality.checks import Thresholds
from contrail.quality.identifiers import find_country_variants
from contrail.schemas import RAW_STATES, THRESHOLD_SETS
from tests.rows import FIRST, NAN, SECOND, make_df, raw_states, state, collect_sorted

COLUMNS = (
    "callsign",
    "origin_country",
    "longitude",
    "latitude",
    "baro_altitude",
    "velocity",
)
ROWS = [
    ("AAA1", "Alpha", 10, 50, 10000, 250),
    ("AAA2", "Alpha", 11, 51, 8000, 262.5),
    ("", "Alpha", 12, 52, None, 0),
    (None, "Alpha", 13, 53, 9000, 200),
    ("BBB1", "Beta", None, 40, 9000, 200),
    ("BBB2", "Beta", 20, None, 9000, 200),
    ("NOC1", None, 21, 41, 2000, 100),
    ("BBB3", "Beta", 22, 42, 20000, 416.6667),
    ("BBB4", "Beta", 23, 43, 20001, 450),
    ("CCC1", "Gamma", 30, 30, -50, -12.5),
    ("DDD1", "Delta", 31, 31, 5000, None),
    ("CCC2", "Gamma", NAN, 32, 3000, 100),
]


@pytest.fixture(scope="module")
def raw(spark):
    return raw_states(spark, [state(**dict(zip(COLUMNS, row))) for row in ROWS])


@pytest.fixture(scope="module")
def flights(raw):
    return cleaning.clean_states(raw)


def select_positions(raw, *positions):
    return cleaning.with_speed_kmh(raw).where(col("state_pos").isin(*positions))


def totals_of(spark, states):
    return standard.compute_country_totals(
        cleaning.clean_states(raw_states(spark, states))
    )


def test_cleaning(raw, flights):
    valid_df = raw.where(cleaning.has_callsign_and_position())
    assert [row[0] for row in collect_sorted(valid_df, "state_pos")] == [
        0,
        1,
        2,
        6,
        7,
        8,
        9,
        10,
        11,
    ]
    speeds = dict(collect_sorted(flights, "state_pos", "velocity_kmh"))
    assert speeds == {0: 900, 1: 945, 2: 0, 7: 1500, 8: 1620, 9: -45, 10: None}
    assert collect_sorted(cleaning.clean_states(flights)) == collect_sorted(flights)


def test_snapshot_metrics_account_for_every_row(raw):
    metrics = checks.compute_snapshot_metrics(raw).first()
    dropped_counts = metrics.no_callsign, metrics.no_position, metrics.no_country
    assert (metrics.raw_rows, dropped_counts, metrics.row_count) == (12, (1, 3, 1), 7)
    assert (metrics.altitude_rows, metrics.mean_altitude) == (8, 8493.875)


def test_standard_queries(flights):
    totals_df = standard.compute_country_totals(flights)
    assert standard.top_countries(totals_df).collect() == [
        ("Alpha", 3, 615),
        ("Beta", 2, 1560),
        ("Delta", 1, None),
        ("Gamma", 1, -45),
    ]
    expected_altitudes = [
        ("Beta", 20001),
        ("Alpha", 9000),
        ("Delta", 5000),
        ("Gamma", -50),
    ]
    assert (
        standard.get_top_countries_by_altitude(totals_df).collect()
        == expected_altitudes
    )
    assert standard.fastest_countries(totals_df).collect() == []
    bins = [-50, 0, 900, 950, 1500, 1620]
    assert standard.compute_speed_histogram(flights).collect() == [
        (speed, 1) for speed in bins
    ]
    correlation = standard.compute_speed_altitude_correlation(flights).first()[0]
    assert correlation == pytest.approx(0.973238, abs=1e-6)


def test_speed_ranking_requires_more_than_thirty_non_null_speeds(spark):
    states = [state(origin_country="Enough")] * 31 + [
        state(origin_country="Short")
    ] * 30
    states += [state(origin_country="Short", velocity=None)] * 5
    assert standard.fastest_countries(totals_of(spark, states)).collect() == [
        ("Enough", 900)
    ]


def test_ties_are_broken_by_country_in_byte_order(spark):
    countries = [f"C{index:02}" for index in range(19)] + ["a", "É"]
    top_df = standard.top_countries(
        totals_of(spark, [state(origin_country=c) for c in countries[::-1]])
    )
    assert [row.origin_country for row in top_df.collect()] == countries[:20]


def test_nan_mean_ranks_highest(spark):
    states = [
        state(),
        state(origin_country="Odd"),
        state(origin_country="Odd", baro_altitude=NAN),
    ]
    assert (
        standard.get_top_countries_by_altitude(totals_of(spark, states))
        .first()
        .origin_country
        == "Odd"
    )


def test_values_equal_to_threshold_pass(raw):
    assert (
        checks.evaluate_quality(select_positions(raw, 0, 1, 2, 7)).first().status
        == "PASS"
    )


def test_nulls_are_counted_but_pass(raw):
    report = checks.evaluate_quality(select_positions(raw, 4, 5, 6, 11)).first()
    assert [report[name] for name in checks.NULL_COUNT_COLUMNS] + [report.status] == [
        1,
        1,
        1,
        "PASS",
    ]


def test_anomalies_warn_and_too_few_rows_fail(flights):
    report = checks.evaluate_quality(flights).first()
    assert [report[name] for name in checks.RANGE_COUNT_COLUMNS] + [report.status] == [
        1,
        1,
        1,
        "WARN",
    ]
    assert (
        checks.evaluate_quality(flights, thresholds=Thresholds(min_rows=8))
        .first()
        .status
        == "FAIL"
    )


def test_empty_input_fails_unless_min_rows_is_zero(flights):
    empty_df = flights.limit(0)
    assert checks.evaluate_quality(empty_df).first().status == "FAIL"
    assert (
        checks.evaluate_quality(empty_df, thresholds=Thresholds(min_rows=0))
        .first()
        .status
        == "PASS"
    )


def test_threshold_overrides_preserve_other_defaults(flights):
    thresholds = Thresholds.from_overrides({"max_velocity_kmh": 900, "min_rows": None})
    report = checks.evaluate_quality(flights, thresholds=thresholds).first()
    assert (report.overspeed_rows, report.max_baro_altitude, report.min_rows) == (
        3,
        20000,
        1,
    )
    with pytest.raises(ValueError, match="max_speed"):
        Thresholds.from_overrides({"max_speed": 1})


def test_evaluates_many_threshold_sets_in_single_scan(spark, raw, tmp_path):
    threshold_sets = [
        (f"set {n}", 20.0 * n - 100, [None, 10000, NAN][n % 3], n) for n in range(100)
    ]
    raw.write.parquet(states_path := str(tmp_path / "states"))
    reports_df = checks.evaluate_threshold_sets(
        spark.read.parquet(states_path), make_df(spark, threshold_sets, THRESHOLD_SETS)
    )
    assert not any(states_path in file for file in reports_df.inputFiles())
    speeds = [900, 945, 0, 1500, 1620, -45]
    assert collect_sorted(
        reports_df, "min_rows", "overspeed_rows", "over_altitude_rows", "status"
    ) == [
        (
            n,
            sum(speed > max_speed for speed in speeds),
            [1, 2, 0][n % 3],
            "WARN" if n <= 7 else "FAIL",
        )
        for _, max_speed, _, n in threshold_sets
    ]
    assert (
        checks.evaluate_threshold_sets(
            raw, make_df(spark, [], THRESHOLD_SETS)
        ).collect()
        == []
    )


def test_relative_min_rows_includes_snapshots_empty_after_cleaning(spark):
    states = [state(snapshot_id=FIRST)] * 9 + [state(snapshot_id=SECOND, callsign=None)]
    assert checks.compute_relative_min_rows(raw_states(spark, states)) == 3


def test_country_variants_map_to_most_common_spelling(spark):
    spellings = ["Côte"] * 3 + [
        "côte",
        "Côte ",
        "Co\u0302te",
        "Ｃôte",
        "Cote",
        "",
        "B",
        "b",
        None,
    ]
    raw_df = raw_states(
        spark, [state(origin_country=spelling) for spelling in spellings]
    )
    variants = dict(
        collect_sorted(
            find_country_variants(raw_df), "origin_country", "usual_spelling"
        )
    )
    assert variants == dict.fromkeys(spellings[3:7], "Côte") | {"b": "B"}


def test_conform_to_schema_preserves_declared_types_and_requires_all_columns(raw):
    assert conform_to_schema(raw, RAW_STATES).exceptAll(raw).isEmpty()
    with pytest.raises(ValueError, match="squawk"):
        conform_to_schema(raw.drop("squawk"), RAW_STATES)
