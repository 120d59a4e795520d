"""Tests that each query with a reference SQL statement returns the same result as that SQL."""

import pytest

from contrail.plans.catalog import get_all_queries
from contrail.plans.statements import load_statement, list_statement_names
from tests.comparison import assert_matches_sql

QUERIES = get_all_queries()

HOT_KEY_QUERIES = [
    "airport_movements",
    "airport_turnarounds",
    "emergency_squawks",
    "fill_missing_altitude",
    "flight_segments",
    "history_compaction",
    "knock_on_delays",
    "leg_tracking_coverage",
    "position_jumps",
    "track_resample_job",
]


def matches_its_statement(data_dir):
    def check_query(spark, name):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, load_statement(name)
        )

    return check_query


@pytest.mark.parametrize("name", list_statement_names())
def test_matches_sql_on_edge_cases(side_by_side, odd_dir, name):
    side_by_side(matches_its_statement(odd_dir))


@pytest.mark.parametrize("name", HOT_KEY_QUERIES)
def test_matches_sql_with_hot_keys(spark, odd_dir, hot_keys, name):
    matches_its_statement(odd_dir)(spark, name)


@pytest.mark.parametrize("name", list_statement_names())
def test_matches_sql_on_sample_feed(side_by_side, data_root, name):
    side_by_side(matches_its_statement(f"{data_root}/sf0.01"))
