"""Tests for the batch jobs: stored output, quality gating and rerun behavior."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from contrail import schemas
from contrail.jobs import summaries
from contrail.jobs.analysis import run_analysis
from contrail.jobs.check import run_quarantine
from contrail.jobs.extract import EmptySnapshotError, run_extract
from contrail.jobs.history import compact_history, read_history, run_leg_delays
from contrail.jobs.load import load_processed, load_raw
from contrail.jobs.reconcile import reconcile
from contrail.jobs.transform import (
    QualityError,
    read_handled_snapshots,
    run_backfill,
    run_catch_up,
    run_transform,
)
from contrail.operators.cleaning import clean_states
from contrail.quality.checks import Thresholds
from contrail.sources.lake import Lake
from contrail.sources.merge_table import MergeTable
from contrail.sources.reports import QualityReportStore
from contrail.sources.zones import open_processed_zone, open_raw_zone, open_rejects_zone
from tests.odd_tables import LEGACY_SCHEMA
from tests.rows import (
    FIRST,
    NAN,
    SECOND,
    THIRD,
    make_body,
    data_files,
    make_df,
    make_leg,
    raw_states,
    make_response,
    responses,
    count_rows_per_snapshot,
    session_setting,
    state,
    collect_statuses,
    collect_sorted,
    values,
    write_parquet_file,
)

PASSING_STATES = [state(snapshot_id=FIRST), state(snapshot_id=FIRST, callsign=None)]
FAILING_STATES = [state(snapshot_id=SECOND, longitude=None)]
WARNING_STATES = [state(snapshot_id=THIRD), state(snapshot_id=THIRD, velocity=900)]


def write_raw_snapshots(spark, zones, *snapshots):
    open_raw_zone(spark, zones.raw).replace(
        raw_states(spark, [row for rows in snapshots for row in rows])
    )


def count_published_rows(spark, zones):
    return count_rows_per_snapshot(Lake(spark, zones.lake).processed.read())


def test_extract_overwrites_only_its_own_snapshots_and_rejects(spark, zones):
    def extract(*rows, **options):
        return run_extract(responses(spark, rows), zones.raw, zones.rejects, **options)

    two_state_body = make_body(values(), values())
    first_poll = make_response(1, two_state_body), make_response(2, "<html>")
    polls_df = extract(
        *first_poll,
        make_response(3, two_state_body, day=1),
        make_response(4, make_body(), day=2),
    )
    assert collect_sorted(polls_df) == [(FIRST, 2, 1), (SECOND, 2, 0), (THIRD, 0, 0)]
    rejects_zone = open_rejects_zone(spark, zones.rejects)
    assert collect_sorted(rejects_zone.read(), "response_id", "body", "reason") == [
        (2, "<html>", "bad_json")
    ]

    extract(make_response(1, two_state_body), limit=1)
    assert count_rows_per_snapshot(open_raw_zone(spark, zones.raw).read()) == {
        FIRST: 1,
        SECOND: 2,
    }
    assert list(open_raw_zone(spark, zones.raw).stored()) == [FIRST, SECOND]
    assert rejects_zone.read().isEmpty()


def test_extract_rerun_removes_states_of_newly_rejected_poll(spark, zones):
    polls = [make_response(day, make_body(values()), day) for day in (0, 1)]
    run_extract(responses(spark, polls), zones.raw, zones.rejects)
    rerun_df = run_extract(
        responses(spark, [make_response(1, "<html>", 1)]), zones.raw, zones.rejects
    )
    assert collect_sorted(rerun_df) == [(SECOND, 0, 1)]
    assert list(open_raw_zone(spark, zones.raw).stored()) == [FIRST]


@pytest.mark.parametrize(
    "rows", [[], [make_response(1, make_body(values())), make_response(2, None, day=1)]]
)
def test_extract_raises_on_empty_poll_when_configured(spark, zones, rows):
    with pytest.raises(EmptySnapshotError):
        run_extract(responses(spark, rows), zones.raw, zones.rejects, on_empty="raise")
    assert list(open_raw_zone(spark, zones.raw).stored()) == [FIRST][: len(rows)]


def test_transform_publishes_full_latest_snapshot_and_is_idempotent(
    spark, zones, caplog
):
    write_raw_snapshots(spark, zones, PASSING_STATES, WARNING_STATES)
    caplog.set_level("INFO", "contrail")
    for _ in range(2):
        assert collect_statuses(run_transform(spark, zones).grades) == {THIRD: "WARN"}
    assert count_published_rows(spark, zones) == {THIRD: 2}
    assert Path(
        zones.lake, "raw", "processed", f"processed_flights_raw_{THIRD}.parquet"
    ).is_dir()
    assert list(open_processed_zone(spark, zones.processed).stored()) == [THIRD]
    assert "mean barometric altitude 10000.00 m" in caplog.text


def test_transform_reports_failing_snapshot_without_falling_back(spark, zones):
    with pytest.raises(FileNotFoundError):
        run_transform(spark, zones)
    write_raw_snapshots(spark, zones, PASSING_STATES, FAILING_STATES)
    with pytest.raises(FileNotFoundError):
        run_transform(spark, zones, THIRD)
    with pytest.raises(QualityError):
        run_transform(spark, zones)
    reports_df = QualityReportStore(spark, zones.reports).history()
    assert collect_sorted(reports_df, "snapshot_id", "status") == [(SECOND, "FAIL")]
    assert count_published_rows(spark, zones) == {}


def test_transform_removes_newly_failing_snapshot_from_lake(spark, zones):
    write_raw_snapshots(spark, zones, PASSING_STATES, WARNING_STATES)
    run_backfill(spark, zones)
    with pytest.raises(QualityError):
        run_transform(spark, zones, thresholds=Thresholds(min_rows=3))
    assert count_published_rows(spark, zones) == {FIRST: 1}


def test_empty_raw_file_fails_quality_checks(spark, zones):
    write_parquet_file(
        Path(zones.raw, f"flights_raw_{FIRST}.parquet"), [], schemas.STATE
    )
    with pytest.raises(QualityError):
        run_transform(spark, zones)


def test_backfill_respects_date_range_and_continues_after_failure(spark, zones):
    write_raw_snapshots(spark, zones, PASSING_STATES, FAILING_STATES, WARNING_STATES)
    assert list(run_backfill(spark, zones, last_day=date(2025, 3, 11)).blocked) == [
        SECOND
    ]
    assert count_published_rows(spark, zones) == {FIRST: 1}
    assert (
        collect_statuses(run_backfill(spark, zones, first_day=date(2025, 4, 1)).grades)
        == {}
    )
    assert list(run_backfill(spark, zones).cleared) == [FIRST, THIRD]
    assert count_published_rows(spark, zones) == {FIRST: 1, THIRD: 2}


def test_snapshot_below_min_rows_is_stored_but_not_published(spark, zones):
    write_raw_snapshots(spark, zones, PASSING_STATES, WARNING_STATES)
    assert list(
        run_backfill(spark, zones, thresholds=Thresholds(min_rows=2)).blocked
    ) == [FIRST]
    assert count_rows_per_snapshot(
        open_processed_zone(spark, zones.processed).read()
    ) == {FIRST: 1, THIRD: 2}
    assert count_published_rows(spark, zones) == {THIRD: 2}


def test_backfill_removes_stale_rows_when_cleaned_snapshot_is_empty(spark, zones):
    write_raw_snapshots(spark, zones, PASSING_STATES, [state(snapshot_id=SECOND)])
    run_backfill(spark, zones)
    write_raw_snapshots(spark, zones, FAILING_STATES)
    run_backfill(spark, zones, first_day=date(2025, 3, 11))
    assert count_rows_per_snapshot(
        open_processed_zone(spark, zones.processed).read()
    ) == {FIRST: 1}


def test_catch_up_processes_each_snapshot_once_including_late_arrivals(
    spark, zones, tmp_path
):
    write_raw_snapshots(spark, zones, FAILING_STATES, WARNING_STATES)
    assert collect_statuses(run_catch_up(spark, zones).grades) == {
        SECOND: "FAIL",
        THIRD: "WARN",
    }
    initial_files = data_files(zones.processed)
    write_raw_snapshots(spark, zones, PASSING_STATES)
    with pytest.raises(ValueError, match="no lake location"):
        run_catch_up(spark, replace(zones, lake=None))
    assert collect_statuses(run_catch_up(spark, zones).grades) == {FIRST: "PASS"}
    assert initial_files < data_files(zones.processed)

    paths_before = set(tmp_path.rglob("*"))
    assert collect_statuses(run_catch_up(spark, zones).grades) == {}
    assert set(tmp_path.rglob("*")) == paths_before
    expected = [(FIRST, 2, "PASS"), (SECOND, 1, "FAIL"), (THIRD, 1, "WARN")]
    assert collect_sorted(read_handled_snapshots(spark, zones)) == expected


def test_load_raw_overwrites_only_target_object(spark, zones):
    with pytest.raises(FileNotFoundError):
        load_raw(spark, zones.raw, zones.lake)
    write_raw_snapshots(spark, zones, PASSING_STATES, WARNING_STATES)
    file_name = f"flights_raw_{THIRD}.parquet"
    write_parquet_file(
        Path(zones.lake, "box", file_name), [state()] * 9, schemas.RAW_STATES
    )
    Path(zones.lake, "box", "other.txt").write_text("kept")
    assert collect_sorted(load_raw(spark, zones.raw, zones.lake, "box")) == [
        (THIRD, "published", None)
    ]
    assert spark.read.parquet(f"{zones.lake}/box/{file_name}").count() == 2
    assert count_rows_per_snapshot(Lake(spark, zones.lake, "box").raw.read()) == {
        THIRD: 2
    }
    assert Path(zones.lake, "box", "other.txt").read_text() == "kept"


def test_load_raw_raises_on_failed_upload(spark, zones):
    write_raw_snapshots(spark, zones, PASSING_STATES)
    Path(zones.lake).write_text("a file where the lake should be")
    with pytest.raises(Exception, match="(?i)directory|create"):
        load_raw(spark, zones.raw, zones.lake)


def test_load_processed_reads_nested_files(spark, zones):
    with pytest.raises(FileNotFoundError):
        load_processed(spark, zones.processed, zones.lake)
    snapshot_dir = Path(zones.processed, f"processed_flights_raw_{FIRST}.parquet")
    for part in ("top.parquet", "a/b/deep.parquet"):
        write_parquet_file(
            snapshot_dir / part, [state(velocity_kmh=900)], schemas.PROCESSED_STATES[2:]
        )
    (snapshot_dir / "_SUCCESS").touch()
    for _ in range(2):
        load_processed(spark, zones.processed, zones.lake)
    assert count_published_rows(spark, zones) == {FIRST: 2}

    Path(zones.processed, f"processed_flights_raw_{SECOND}.parquet").mkdir()
    with pytest.raises(FileNotFoundError, match=SECOND):
        load_processed(spark, zones.processed, zones.lake)


def test_analysis_exports_four_tables_for_selected_snapshots(spark, zones, tmp_path):
    output_dir = tmp_path / "analysis"

    def export_top_countries(**options):
        run_analysis(spark, zones.processed, str(output_dir), **options)
        (part_file,) = (output_dir / "top_countries.csv").glob("*.csv")
        return part_file.read_text().splitlines()

    with pytest.raises(FileNotFoundError):
        export_top_countries()
    write_raw_snapshots(
        spark, zones, [state(origin_country='Beta, "Free"')], WARNING_STATES
    )
    run_backfill(spark, zones, thresholds=Thresholds(min_rows=2))
    header = "origin_country,flight_count,avg_velocity"
    alpha_line = "Alpha,2,2070.0"
    beta_line = '"Beta, ""Free""",1,900.0'
    assert export_top_countries() == [header, alpha_line, beta_line]
    assert export_top_countries(reports=zones.reports) == [header, alpha_line]
    assert export_top_countries(snapshot_id=FIRST) == [header, beta_line]
    assert spark.sql("SELECT count(*) FROM flights").first()[0] == 1
    expected_tables = {
        "top_countries",
        "speed_distribution",
        "avg_altitude",
        "fastest_countries",
    }
    assert {path.stem for path in output_dir.iterdir()} == expected_tables


def test_each_state_is_either_valid_or_quarantined(spark, tmp_path):
    invalid_state = state(velocity=NAN, baro_altitude=20001, latitude=91)
    flights_df = clean_states(
        raw_states(spark, [state(), invalid_state, state(velocity=None, longitude=180)])
    )
    quarantined_df = run_quarantine(
        flights_df, str(tmp_path / "valid"), str(tmp_path / "invalid")
    )
    assert collect_sorted(quarantined_df, "state_pos", "reasons") == [
        (1, "overspeed,over_altitude,off_map")
    ]
    assert quarantined_df.columns == [*flights_df.columns, "reasons"]
    assert collect_sorted(spark.read.parquet(str(tmp_path / "valid")), "state_pos") == [
        (0,),
        (2,),
    ]


def test_history_compaction_is_idempotent(spark, tmp_path):
    history_path = str(tmp_path / "history")
    legacy_rows = [
        state(file_name=f"flights_raw_{snapshot_id}.parquet", state_pos=7, sensors=None)
        for snapshot_id in (FIRST, SECOND, SECOND)
    ]
    legacy_df = make_df(spark, legacy_rows, LEGACY_SCHEMA)
    compact_history(raw_states(spark, PASSING_STATES), legacy_df, history_path)
    files_before = data_files(history_path)
    compact_history(
        raw_states(spark, PASSING_STATES + FAILING_STATES), legacy_df, history_path
    )
    actual = collect_sorted(
        read_history(spark, history_path), "snapshot_id", "state_pos", "is_legacy"
    )
    assert actual == [(FIRST, 0, False), (FIRST, 1, False), (SECOND, 7, True)]
    assert data_files(history_path) == files_before


def test_delay_table_keeps_undated_legs_and_is_fully_overwritten(spark, tmp_path):
    def run_job(*legs):
        tables = (
            (schemas.FLIGHT_LEGS, legs),
            (schemas.CARRIERS, []),
            (schemas.AIRPORTS, []),
        )
        input_dfs = (make_df(spark, rows, schema) for schema, rows in tables)
        return collect_sorted(
            run_leg_delays(*input_dfs, str(tmp_path)), "leg_id", "flight_date"
        )

    (tmp_path / "other.txt").write_text("kept")
    assert run_job(make_leg(1), make_leg(2, sched_departure=None)) == [
        (1, date(2025, 3, 10)),
        (2, None),
    ]
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        assert run_job(make_leg(3, departs=720)) == [(3, date(2025, 3, 11))]
    assert (tmp_path / "other.txt").read_text() == "kept"


def test_upsert_keeps_latest_state_regardless_of_load_order(spark, tmp_path):
    batches = {
        "new": [state(last_contact=9, baro_altitude=None), state(icao24=None)],
        "old": [state(last_contact=8, snapshot_id=THIRD), state(icao24="other")],
    }
    for load_order in (["new", "old"], ["old", "new", "old"]):
        table = summaries.open_current_states(spark, str(tmp_path / load_order[0]))
        for batch_id in load_order:
            flights_df = clean_states(raw_states(spark, batches[batch_id]))
            summaries.merge_current_states(flights_df, table)
        actual = collect_sorted(table.read(), "icao24", "snapshot_id", "baro_altitude")
        assert actual == [("abc001", FIRST, None), ("other", FIRST, 10000)]


def test_small_upsert_writes_only_updated_aircraft(spark, tmp_path):
    def upsert_and_count_written(num_aircraft, last_contact):
        files_before = data_files(tmp_path)
        states = [
            state(icao24=str(n), last_contact=last_contact) for n in range(num_aircraft)
        ]
        summaries.merge_current_states(clean_states(raw_states(spark, states)), table)
        assert files_before <= data_files(tmp_path)
        return spark.read.parquet(
            *map(str, data_files(tmp_path) - files_before)
        ).count()

    table = summaries.open_current_states(spark, str(tmp_path))
    assert [
        upsert_and_count_written(5000, 1),
        upsert_and_count_written(200, 2),
        upsert_and_count_written(1, 3),
    ] == [5000, 200, 1]
    assert collect_sorted(table.read().groupBy("last_contact").count()) == [
        (1, 4800),
        (2, 199),
        (3, 1),
    ]


def test_country_totals_count_retried_batch_once(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path))
    batches = {
        "a": [state(velocity=100), state(velocity=NAN)],
        "b": [state(snapshot_id=THIRD)] * 3,
    }
    for batch_id in "aba":
        summaries.merge_country_totals(
            clean_states(raw_states(spark, batches[batch_id])), table, batch_id
        )
    assert summaries.compute_country_summary(table).collect() == [
        ("Alpha", 5, 765, 10000, FIRST, THIRD)
    ]


def test_reconcile_detects_missing_duplicated_and_changed_rows(spark):
    unchanged = state(snapshot_id=FIRST, state_pos=0, velocity=NAN, squawk=None)
    missing, duplicated, changed = (
        state(snapshot_id=SECOND, state_pos=n) for n in range(3)
    )
    source_df = raw_states(spark, [unchanged, missing, missing, duplicated, changed])
    reordered = changed | {"sensors": [2, 1]}
    lake_df = raw_states(
        spark,
        [unchanged, missing, duplicated, duplicated, reordered, WARNING_STATES[0]],
    )
    assert collect_sorted(reconcile(source_df, lake_df)) == [
        (FIRST, 1, 1, 0, 0, True),
        (SECOND, 4, 4, 2, 2, False),
        (THIRD, 0, 1, 0, 1, False),
    ]
