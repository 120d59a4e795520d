"""Tests that replaying the change feed reproduces the current contents of the lake."""

from collections import Counter
from datetime import date

import pytest

from contrail.sources.changes import ChangeFeed
from contrail.sources.lake import Lake
from contrail.sources.layered_table import LayeredTable
from contrail.sources.versions import VersionUnavailableError
from tests.rows import (
    FIRST,
    NAN,
    SECOND,
    THIRD,
    data_files,
    read_file_contents,
    raw_states,
    snapshots,
    state,
    stopping,
    collect_sorted,
)


@pytest.fixture
def published(spark, zones):
    return Lake(spark, zones.lake).raw


@pytest.fixture
def feed(published, tmp_path):
    return ChangeFeed(published, str(tmp_path / "feed"))


def assert_replay_matches(feed, published):
    replayed_counts = Counter()
    for *row, weight in feed.read().select(*published.schema.names, "weight").collect():
        replayed_counts[repr(row)] += weight
    assert replayed_counts == Counter(
        repr(list(row)) for row in published.read().collect()
    )


def test_replays_corrections_rollbacks_and_withdrawals(
    spark, published, feed, either_plan
):
    edge_case_row = state(state_pos=0, callsign=None, latitude=NAN, sensors=[None, 1])
    invalid_row, corrected_row = (
        state(state_pos=1, velocity=speed) for speed in (-1.0, 1.0)
    )
    other_row = state(snapshot_id=SECOND, state_pos=0)
    published.write(
        raw_states(spark, [edge_case_row, invalid_row, invalid_row, other_row]),
        [FIRST, SECOND],
    )
    assert feed.export() == 1

    late_row = state(snapshot_id=THIRD, state_pos=0)
    published.write(
        raw_states(spark, [edge_case_row, corrected_row, late_row]), [FIRST, THIRD]
    )
    published.withdraw([SECOND])
    assert feed.export() == 2
    assert collect_sorted(
        feed.read(after=1), "snapshot_id", "velocity", "weight", "batch"
    ) == [
        (FIRST, -1.0, -2, 2),
        (FIRST, 1.0, 1, 2),
        (SECOND, 250.0, -1, 2),
        (THIRD, 250.0, 1, 2),
    ]

    published.roll_back([FIRST, SECOND])
    assert feed.export() == 3
    assert_replay_matches(feed, published)


def test_export_does_not_read_or_write_unchanged_snapshots(
    spark, published, feed, tmp_path
):
    assert feed.export() is None and collect_sorted(feed.read()) == []
    published.write(snapshots(spark, first=1), [FIRST])
    feed.export()
    exported_files = read_file_contents(tmp_path / "feed")
    assert (
        feed.export() is None
        and read_file_contents(tmp_path / "feed") == exported_files
    )

    for part_file in data_files(published.folder):
        if FIRST in str(part_file):
            part_file.write_text("made-up damage, which any read would trip over")
    published.write(snapshots(spark, second=2), [SECOND])
    assert feed.export() == 2
    assert (
        collect_sorted(feed.read(after=1), "snapshot_id", "weight") == [(SECOND, 1)] * 2
    )


def test_uncommitted_batch_is_ignored_and_rewritten(spark, published, feed):
    published.write(snapshots(spark, first=3), [FIRST])
    with stopping(LayeredTable, "append"):
        feed.export()
    assert collect_sorted(feed.read()) == []
    published.write(snapshots(spark, first=2), [FIRST])
    assert feed.export() == 1
    assert_replay_matches(feed, published)


def test_export_raises_on_source_mismatch_or_expired_version(
    spark, zones, published, feed, tmp_path
):
    published.write(snapshots(spark, first=1), [FIRST])
    feed.export()
    with pytest.raises(ValueError, match="is the feed of"):
        ChangeFeed(Lake(spark, zones.lake).processed, str(tmp_path / "feed")).export()

    published.write(snapshots(spark, first=2), [FIRST])
    published.expire(date.max)
    with pytest.raises(VersionUnavailableError, match=f"version 1 of {FIRST}"):
        feed.export()
    assert collect_sorted(feed.read(), "batch", "weight") == [(1, 1)]
