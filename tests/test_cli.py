"""End-to-end CLI tests that run commands in sequence against the same root directory."""

from pathlib import Path

import pytest

from contrail import schemas
from contrail.cli import main
from contrail.sources.merge_table import MergeTable
from tests.rows import (
    FIRST,
    SECOND,
    THIRD,
    make_body,
    make_response,
    values,
    write_parquet_file,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    bodies = [make_body(values(), values()), make_body(values()), ""]
    responses = [make_response(day, body, day) for day, body in enumerate(bodies)]
    write_parquet_file(
        tmp_path / "landed" / "polls.parquet", responses, schemas.RESPONSES
    )

    def run_command(command: str, status: int = 0) -> list[str]:
        assert (
            main([*command.format(tmp_path).split(), "--root", str(tmp_path)]) == status
        )
        captured = capsys.readouterr()
        return (captured.err if status else captured.out).splitlines()

    return run_command


def test_individual_job_commands(run, tmp_path):
    assert run("transform", status=1) == [f"error: no snapshot in {tmp_path}/raw"]
    assert "does not exist" in run("extract --responses {}/nowhere", status=1)[-1]
    expected_output = [f"{FIRST} written", f"{SECOND} written", f"{THIRD} empty"]
    assert run("extract --responses {}/landed") == expected_output
    assert "needs 2" in run("transform --min-rows 2", status=1)[-1]
    assert run("load-raw") == [f"{SECOND} blocked 1 usable rows where 2 are needed"]
    assert run("transform") == [f"{SECOND} PASS"]
    assert run("load") == [
        f"{FIRST} unchecked no quality report",
        f"{SECOND} published",
    ]
    assert run("backfill --last-day 2025-03-10 --max-velocity-kmh 800") == [
        f"{FIRST} WARN"
    ]
    assert run("report") == run("catch-up") == [f"{FIRST} PASS", f"{SECOND} PASS"]
    assert run("load-raw --container box") == [f"{SECOND} published"]
    assert Path(tmp_path, "lake", "box", f"flights_raw_{SECOND}.parquet").is_dir()
    assert run("reconcile --container box") == [f"{FIRST} missing=2 extra=0"]
    assert len(run("load-processed")) == 2
    assert run("analyze --output {}/analysis") == ["corr_speed_altitude None"]


def test_etl_command_runs_full_pipeline(run, tmp_path):
    statuses = run(
        "etl --responses {0}/landed --run-id daily --limit 1 --lake {0}/elsewhere"
    )
    assert statuses == [f"{FIRST} PASS", f"{SECOND} PASS", f"{THIRD} EMPTY"]
    assert Path(tmp_path, "elsewhere", "raw", f"flights_raw_{FIRST}.parquet").is_dir()


def test_versions_rollback_expiry_and_erasure(run, tmp_path):
    def get_version_statuses():
        return [line.split()[1:3] for line in run("versions")[:2]]

    run("etl --responses {}/landed")
    run("etl --responses {}/landed --limit 1")
    assert run("index-reports") == [f"{FIRST} PASS", f"{SECOND} PASS"]
    run(f"rollback raw {FIRST}")
    assert get_version_statuses() == [["1", "current"], ["2", "retained"]]
    assert run("expire --keep-days 7") == []
    assert "has expired" in run(f"rollback raw {FIRST} --version 2", status=1)[-1]
    write_parquet_file(
        tmp_path / "listed.parquet", [{"icao24": "abc001"}], schemas.STATE[:1]
    )
    assert f"lake_raw {FIRST} 2 0" in run("erase --addresses {}/listed.parquet")


def test_stream_commands(spark, run, tmp_path):
    run("stream extract", status=1)
    run("stream extract --input {}/landed")
    run("stream quality")
    reports_df = MergeTable(
        spark, str(tmp_path / "state" / "streams" / "quality" / "table")
    ).read()
    assert dict(reports_df.select("snapshot_id", "row_count").collect()) == {
        FIRST: 2,
        SECOND: 1,
    }


def test_commands_build_derived_tables(spark, odd_dir, tmp_path):
    for command in [
        f"resample --input {odd_dir}/raw_states.parquet --output {tmp_path} --interval 60",
        f"warehouse --input {odd_dir}/raw_states.parquet --output {tmp_path}",
        f"leg-history --input {odd_dir}/flight_legs.parquet --output {tmp_path}/history",
        f"legs-as-of --input {tmp_path}/history --output {tmp_path}/legs --instant 2030-01-01",
    ]:
        assert main(command.split()) == 0
    for table_name in ("tracks", "facts", "legs"):
        assert spark.read.parquet(f"{tmp_path}/{table_name}").count()


def test_query_commands(spark, odd_dir, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "top_countries: The 20 countries" in capsys.readouterr().out
    output_path = str(tmp_path / "result")
    assert (
        main(["query", "column_profile", "--data", odd_dir, "--output", output_path])
        == 0
    )
    assert spark.read.parquet(output_path).count() == 17
