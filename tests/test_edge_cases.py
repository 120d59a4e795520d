"""Tests that queries handle empty tables and numeric boundary values."""

from pathlib import Path

import pytest

from contrail import schemas
from contrail.plans.catalog import get_all_queries
from tests.odd_tables import SNAPSHOTS, write_edge_case_tables
from tests.rows import NAN, with_state_pos, state, write_parquet_file

QUERIES = get_all_queries()

QUERIES_REQUIRING_SNAPSHOT = {
    "analysis_job",
    "latest_snapshot",
    "publish_snapshot",
    "scan_processed_view",
    "transform_job",
}
EMPTY_INPUT_ROW_COUNTS = {
    "cancellation_rates": 1,
    "column_profile": 17,
    "monthly_country_rollup": 1,
    "speed_altitude_corr": 1,
    "write_quality_report": 1,
}
STATE_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.endswith(
        ("traffic", "tracks", "quality", "streams", "estimates", "models")
    )
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(data_dir, empty=True)
    return str(data_dir)


@pytest.fixture(scope="module")
def extreme_dir(tmp_path_factory):
    data_dir: Path = tmp_path_factory.mktemp("extreme")
    write_edge_case_tables(data_dir)
    doubles = [float("inf"), float("-inf"), NAN, 1e308, -1e308, 5e-324, 100.0]
    timestamps = [-(2**63), -(2**63) + 1, 0, 2**63 - 2, 2**63 - 1]
    states = [
        state(
            snapshot_id=snapshot_id,
            icao24=f"abc00{len(str(timestamp)) % 2}",
            squawk="7700",
            time_position=timestamp,
            last_contact=timestamp,
            **{measure: value},
        )
        for snapshot_id in SNAPSHOTS
        for timestamp in timestamps
        for measure in ("velocity", "baro_altitude", "vertical_rate", "longitude")
        for value in doubles
    ]
    write_parquet_file(
        data_dir / "raw_states.parquet", with_state_pos(states), schemas.RAW_STATES
    )
    return str(data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input(side_by_side, empty_dir, name):
    def collect_rows(spark, query):
        return QUERIES[query](spark, empty_dir).collect()

    if name in QUERIES_REQUIRING_SNAPSHOT:
        with pytest.raises(FileNotFoundError):
            side_by_side(collect_rows)
    else:
        assert len(side_by_side(collect_rows)) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", STATE_QUERIES)
def test_query_handles_extreme_values(side_by_side, extreme_dir, name):
    def run_query(spark, query):
        QUERIES[query](spark, extreme_dir).write.format("noop").mode("overwrite").save()

    side_by_side(run_query)
