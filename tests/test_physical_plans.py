"""Tests for physical plan properties that can't be verified from query results."""

import re

import pytest

from contrail.plans.catalog import get_all_queries
from contrail.sources import scratch
from contrail.sources.lake import Lake
from contrail.sources.selection import SMALL_TABLE_SETTING
from contrail.sources.zones import open_raw, open_raw_zone
from tests.rows import (
    FIRST,
    SECOND,
    THIRD,
    data_files,
    raw_states,
    count_rows_per_snapshot,
    session_setting,
    snapshots,
    state,
)

QUERIES = get_all_queries()


def get_physical_plan(df) -> str:
    with session_setting(df.sparkSession, "spark.sql.maxMetadataStringLength", "10000"):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of each DataFrame materialized to scratch space."""
    plans, original_store = [], scratch._stored

    def record_plan_and_store(df, folder):
        plans.append(get_physical_plan(df))
        return original_store(df, folder)

    monkeypatch.setattr(scratch, "_stored", record_plan_and_store)
    return plans


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


def test_top_countries_prunes_columns_and_pushes_down_filters(spark, odd_dir):
    plan = get_physical_plan(QUERIES["top_countries"](spark, odd_dir))
    assert get_scanned_columns(plan) == {
        "callsign",
        "origin_country",
        "longitude",
        "latitude",
        "velocity",
    }
    assert "IsNotNull(callsign)" in plan and "TakeOrderedAndProject" in plan


def test_current_legs_scan_prunes_unused_columns(spark, odd_dir):
    plan = get_physical_plan(QUERIES["delay_distribution"](spark, odd_dir))
    assert get_scanned_columns(plan).isdisjoint(
        {"carrier", "origin", "icao24", "updated_at"}
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("clean_states", 0),
        ("standardize_states", 0),
        ("quality_status", 1),
        ("dedupe_reports", 1),
        ("flight_segments", 1),
        ("position_jumps", 1),
    ],
)
def test_query_has_one_scan_and_expected_shuffle_count(spark, odd_dir, name, shuffles):
    plan = get_physical_plan(QUERIES[name](spark, odd_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert "Python" not in plan


def test_threshold_sets_share_one_raw_states_scan(spark, odd_dir, stored_plans):
    plan = get_physical_plan(QUERIES["quality_custom_thresholds"](spark, odd_dir))
    assert "raw_states" not in plan and "".join(stored_plans).count("raw_states") == 1


def test_shuffles_only_duplicate_response_bodies(spark, odd_dir):
    result_df = QUERIES["decode_states"](spark, odd_dir)
    result_df.collect()
    final_plan = get_physical_plan(result_df).partition("Initial Plan")[0]
    (shuffle,) = re.findall(
        r"Exchange hash.*\n.*partial_min\(struct.*body.*\n.*\n.*", final_plan
    )
    assert "BroadcastHashJoin" in shuffle and "LeftSemi" in shuffle
    assert "SortMergeJoin" not in final_plan and "Python" not in final_plan


def test_no_graph_step_is_forced_into_one_partition(spark, odd_dir, stored_plans):
    for name in ("airport_hub_rank", "airport_hops", "traffic_hotspots"):
        QUERIES[name](spark, odd_dir)
    assert len(stored_plans) > 10
    assert not re.search(r"Coalesce 1|SinglePartition", "".join(stored_plans))


def test_valid_body_is_parsed_once(spark, odd_dir):
    plan = get_physical_plan(QUERIES["decode_states"](spark, odd_dir))
    assert plan.count("StructField(states,ArrayType") == 1


def test_country_sample_applies_group_limit_before_shuffle(spark, odd_dir):
    plan = get_physical_plan(QUERIES["country_sample"](spark, odd_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_single_snapshot_read_prunes_other_snapshots(spark, zones, odd_dir):
    zone = open_raw_zone(spark, zones.raw)
    zone.replace(
        raw_states(spark, [state(snapshot_id=FIRST), state(snapshot_id=SECOND)])
    )
    assert all(SECOND in file for file in zone.read([SECOND]).inputFiles())
    unpartitioned_df = open_raw(spark, f"{odd_dir}/raw_states.parquet").read([FIRST])
    assert f"EqualTo(snapshot_id,{FIRST})" in get_physical_plan(unpartitioned_df)


def test_large_snapshot_selection_uses_dynamic_partition_pruning(
    spark, zones, tmp_path
):
    raw_df = snapshots(spark, first=1, second=2, third=3)
    zone = open_raw_zone(spark, zones.raw)
    lake_table = Lake(spark, zones.lake).raw
    zone.replace(raw_df)
    lake_table.write(raw_df, raw_df)
    for file in data_files(tmp_path):
        if SECOND in str(file):
            file.write_text("made-up damage, which a scan of this file would fail on")
    with session_setting(spark, SMALL_TABLE_SETTING, "1"):
        for store in (zone, lake_table):
            selected_df = store.read(raw_df.where(raw_df.snapshot_id != SECOND))
            assert "dynamicpruning" in get_physical_plan(selected_df)
            assert count_rows_per_snapshot(selected_df) == {FIRST: 1, THIRD: 3}
