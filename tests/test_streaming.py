"""Test each stream on shuffled edge-case rows across micro-batches, a restart and a replay.

The output must match the result of the query's SQL statement over the full input.
"""

import os
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from contrail import schemas
from contrail.plans.statements import load_statement
from contrail.sources.merge_table import MergeTable
from contrail.sources.zones import open_processed_zone, open_raw_zone, open_rejects_zone
from contrail.streaming import legs, monitors
from contrail.streaming import zones as zone_streams
from contrail.streaming.runner import read_raw_stream, read_stream
from tests.comparison import assert_matches_sql, connect
from tests.rows import (
    FIRST,
    SECOND,
    make_body,
    make_response,
    count_rows_per_snapshot,
    values,
    write_parquet_file,
)


class StreamHarness:
    """Splits a table into three input files and processes them in two streaming runs."""

    def __init__(self, odd_dir: str, base_dir: Path):
        self.odd_dir = odd_dir
        self.landing = base_dir / "landing"
        self.checkpoint = str(base_dir / "checkpoint")
        self.landing.mkdir()

    def run(self, table_name: str, start_query) -> None:
        rows = pq.read_table(f"{self.odd_dir}/{table_name}.parquet")
        batch_size = len(rows) // 3
        pq.write_table(rows[:batch_size], self.landing / "first.parquet")
        start_query().awaitTermination()
        self._forget_that_the_batch_finished()

        pq.write_table(
            rows[batch_size : 2 * batch_size], self.landing / "second.parquet"
        )
        pq.write_table(rows[2 * batch_size :], self.landing / "late.parquet")
        os.utime(self.landing / "late.parquet", (1e9, 1e9))
        query = start_query()
        query.awaitTermination()
        assert [progress.batchId for progress in query.recentProgress] == [0, 1, 2]
        assert not any(progress.stateOperators for progress in query.recentProgress)

    def _forget_that_the_batch_finished(self) -> None:
        """Delete checkpoint commits to simulate a crash between writing and committing a batch."""
        for commit_file in Path(self.checkpoint, "commits").iterdir():
            commit_file.unlink()

    def assert_gives(self, result_df, query_name: str) -> None:
        with connect(self.odd_dir) as connection:
            columns = connection.sql(load_statement(query_name)).columns
        assert_matches_sql(
            result_df.select(columns), self.odd_dir, load_statement(query_name)
        )


@pytest.fixture
def feed(odd_dir, tmp_path):
    return StreamHarness(odd_dir, tmp_path)


def test_extract_matches_sql(spark, feed, zones):
    responses_df = read_stream(
        spark, str(feed.landing), schemas.RESPONSES, files_per_batch=1
    )
    feed.run(
        "api_responses",
        lambda: zone_streams.start_extract(
            responses_df, zones.raw, zones.rejects, feed.checkpoint
        ),
    )
    feed.assert_gives(open_raw_zone(spark, zones.raw).read(), "decode_states")
    feed.assert_gives(
        open_rejects_zone(spark, zones.rejects).read(), "reject_bad_responses"
    )


def test_transform_matches_sql(spark, feed, zones):
    raw_df = read_raw_stream(spark, str(feed.landing), files_per_batch=1)
    start_query = partial(
        zone_streams.start_transform, raw_df, zones.processed, feed.checkpoint
    )
    feed.run("raw_states", start_query)
    feed.assert_gives(
        open_processed_zone(spark, zones.processed).read(), "stream_transform"
    )


@pytest.mark.parametrize(
    ("name", "start", "read"),
    [
        ("stream_quality_reports", monitors.start_quality_reports, MergeTable.read),
        ("stream_country_traffic", monitors.start_country_traffic, MergeTable.read),
        (
            "stream_contact_sessions",
            monitors.start_contact_sessions,
            monitors.contact_sessions,
        ),
        ("stream_limit_alerts", monitors.start_limit_alerts, monitors.limit_alerts),
    ],
)
def test_monitors_match_sql(spark, feed, zones, name, start, read):
    raw_df = read_raw_stream(spark, str(feed.landing), files_per_batch=1)
    table = MergeTable(spark, zones.state)
    feed.run("raw_states", lambda: start(raw_df, table, feed.checkpoint))
    feed.assert_gives(read(table), name)


def test_leg_upsert_matches_sql(spark, feed, zones):
    revisions_df = read_stream(
        spark, str(feed.landing), schemas.FLIGHT_LEGS, files_per_batch=1
    )
    table = MergeTable(spark, zones.state)
    feed.run(
        "flight_legs",
        lambda: legs.start_leg_upsert(revisions_df, table, feed.checkpoint),
    )
    feed.assert_gives(table.read(), "stream_leg_upsert")


def test_running_transform_consumes_extract_output(spark, feed, zones):
    Path(zones.raw).mkdir()
    raw_df = read_raw_stream(spark, zones.raw)
    transform_query = zone_streams.start_transform(
        raw_df, zones.processed, zones.state, every="1 second"
    )
    try:
        responses = [
            make_response(i, make_body(values(), values()), day=i // 2)
            for i in range(3)
        ]
        write_parquet_file(feed.landing / "polls.parquet", responses, schemas.RESPONSES)
        responses_df = read_stream(spark, str(feed.landing), schemas.RESPONSES)
        extract_query = zone_streams.start_extract(
            responses_df, zones.raw, zones.rejects, feed.checkpoint
        )
        extract_query.awaitTermination()
        transform_query.processAllAvailable()
    finally:
        transform_query.stop()
    assert count_rows_per_snapshot(
        open_processed_zone(spark, zones.processed).read()
    ) == {FIRST: 4, SECOND: 2}
