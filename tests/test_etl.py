"""End-to-end ETL tests: normal runs, stage retries and crash recovery at every stage."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest

from contrail.jobs import etl
from contrail.jobs.etl import Journal, run_etl
from contrail.sources.files import GlobMatches
from contrail.sources.lake import Lake
from contrail.sources.reports import QualityReportStore
from contrail.sources.selection import SMALL_TABLE_SETTING
from contrail.sources.zones import open_processed_zone
from tests.rows import (
    FIRST,
    NOON,
    SECOND,
    THIRD,
    SimulatedCrash,
    make_body,
    make_response,
    responses,
    count_rows_per_snapshot,
    session_setting,
    collect_statuses,
    collect_sorted,
    values,
)

POLLS = [
    make_response(1, make_body(values(), values(callsign=None))),
    make_response(2, make_body(values(velocity=-1))),
    make_response(3, make_body(values(latitude=None)), day=1),
    make_response(4, make_body(values()), day=2, status=503),
]
EXPECTED_STATUSES = {FIRST: "WARN", SECOND: "FAIL", THIRD: "EMPTY"}
EXPECTED_LAKE_COUNTS = {FIRST: 3}, {FIRST: 2}
STAGES = ["run_extract", "process_snapshots", "load_raw", "publish_processed"]


def count_lake_rows(spark, zones):
    lake = Lake(spark, zones.lake)
    return count_rows_per_snapshot(lake.raw.read()), count_rows_per_snapshot(
        lake.processed.read()
    )


@pytest.fixture
def stages(monkeypatch):
    """Patch each stage to count its calls and raise any queued error after writing its output."""
    call_counts = Counter()
    queued_errors = {name: [] for name in STAGES}

    def wrap_stage(name, stage_fn):
        def wrapper(*args):
            call_counts[name] += 1
            result = stage_fn(*args)
            if queued_errors[name]:
                raise queued_errors[name].pop()
            return result

        return wrapper

    for name in STAGES:
        monkeypatch.setattr(etl, name, wrap_stage(name, getattr(etl, name)))
    return call_counts, queued_errors


def test_etl_publishes_only_passing_snapshots_and_is_idempotent(spark, zones):
    for _ in range(2):
        assert (
            collect_statuses(run_etl(responses(spark, POLLS), zones))
            == EXPECTED_STATUSES
        )
        assert count_lake_rows(spark, zones) == EXPECTED_LAKE_COUNTS
    assert count_rows_per_snapshot(
        QualityReportStore(spark, zones.reports).current()
    ) == {FIRST: 1, SECOND: 1}


@pytest.mark.parametrize("stop_at", STAGES)
def test_interrupted_run_resumes_and_skips_completed_stages(
    spark, zones, stages, stop_at
):
    call_counts, queued_errors = stages
    queued_errors[stop_at].append(SimulatedCrash())
    with pytest.raises(SimulatedCrash):
        run_etl(responses(spark, POLLS), zones, Journal(spark, zones, "daily"))
    if stop_at in STAGES[:2]:
        assert count_lake_rows(spark, zones) == ({}, {})
    for _ in range(2):
        result_df = run_etl(
            responses(spark, POLLS), zones, Journal(spark, zones, "daily")
        )
        assert collect_statuses(result_df) == EXPECTED_STATUSES
    assert collect_sorted(Lake(spark, zones.lake).versions(), "version") == [(1,), (1,)]
    assert count_lake_rows(spark, zones) == EXPECTED_LAKE_COUNTS
    assert call_counts == {name: 1 + (name == stop_at) for name in STAGES}


def test_failed_stage_is_retried_once(spark, zones, stages):
    call_counts, queued_errors = stages
    queued_errors["run_extract"].append(OSError("once"))
    queued_errors["load_raw"].extend([OSError("twice")] * 2)
    with pytest.raises(OSError, match="twice"):
        run_etl(responses(spark, POLLS), zones)
    assert call_counts == {"run_extract": 2, "process_snapshots": 1, "load_raw": 2}


def test_rerun_removes_failed_and_empty_snapshots_from_lake(spark, zones):
    run_etl(
        responses(
            spark, [make_response(day, make_body(values()), day) for day in range(3)]
        ),
        zones,
    )
    assert (
        collect_statuses(run_etl(responses(spark, POLLS), zones)) == EXPECTED_STATUSES
    )
    assert count_lake_rows(spark, zones) == EXPECTED_LAKE_COUNTS
    assert list(open_processed_zone(spark, zones.processed).stored()) == [FIRST]


def test_driver_collects_bounded_rows_for_thousands_of_polls(spark, zones, monkeypatch):
    def record_result_sizes(cls, method_name):
        def wrapper(*args):
            result_sizes.append(len(result := original(*args)))
            return result

        original = getattr(cls, method_name)
        monkeypatch.setattr(cls, method_name, wrapper)

    bodies = [
        make_body(values()),
        make_body(values(latitude=None)),
        *[make_body()] * 18,
    ]
    result_sizes = []
    polls = [
        make_response(n, bodies[n % 20]) | {"fetched_at": NOON + timedelta(hours=n)}
        for n in range(3000)
    ]
    record_result_sizes(type(spark.range(0)), "collect")
    record_result_sizes(GlobMatches, "locations")
    with session_setting(spark, SMALL_TABLE_SETTING, "20"):
        result_df = run_etl(responses(spark, polls), zones)
        assert Lake(spark, zones.lake).raw.read().count() == 150
    assert max(result_sizes) == 21
    assert max(path.stat().st_size for path in Path(zones.state).rglob("*.json")) < 1000
    assert Counter(collect_statuses(result_df).values()) == {
        "PASS": 150,
        "FAIL": 150,
        "EMPTY": 2700,
    }
