"""Helpers for building small test tables. All aircraft, carriers and countries are fictional."""

import itertools
import json
import uuid
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from contrail import schemas

NAN = float("nan")
NOON = datetime(2025, 3, 10, 12, tzinfo=timezone.utc)
FIRST = "20250310_120000"
SECOND = "20250311_120000"
THIRD = "20250312_120000"

_DEFAULT_STATE = {
    "icao24": "abc001",
    "callsign": "AAA1    ",
    "origin_country": "Alpha",
    "time_position": 1741608000,
    "last_contact": 1741608001,
    "longitude": 8.5,
    "latitude": 47.0,
    "baro_altitude": 10000.0,
    "on_ground": False,
    "velocity": 250.0,
    "true_track": 90.0,
    "vertical_rate": 0.0,
    "sensors": [1, 2],
    "geo_altitude": 10075.0,
    "squawk": "0100",
    "spi": False,
    "position_source": 0,
}


def state(**overrides) -> dict:
    """Build a default airborne state with optional field overrides."""
    return {"snapshot_id": FIRST} | _DEFAULT_STATE | overrides


def with_state_pos(states: Iterable[dict]) -> list[dict]:
    """Return the states with `state_pos` defaulting to each row's index."""
    return [{"state_pos": position} | row for position, row in enumerate(states)]


def values(**overrides) -> list:
    """Build a default state vector in the API's array format."""
    return list((_DEFAULT_STATE | overrides).values())


def make_body(*states: list) -> str:
    return json.dumps({"time": 1741608000, "states": list(states)})


def make_response(
    response_id: int, body: str | None, day: int = 0, status: int | None = 200
) -> dict:
    """Build an API response row for the poll `day` days after `NOON`."""
    return {
        "response_id": response_id,
        "fetched_at": NOON + timedelta(days=day, microseconds=response_id),
        "http_status": status,
        "body": body,
    }


def make_leg(leg_id: int, departs: float = 0, late: float = 0, **overrides) -> dict:
    """Build a one-hour leg scheduled `departs` minutes after noon and delayed by `late` minutes."""
    departure = NOON + timedelta(minutes=departs)
    arrival = departure + timedelta(hours=1)
    delay = timedelta(minutes=late)
    return {
        "leg_id": leg_id,
        "revision": 1,
        "updated_at": NOON,
        "carrier": "AAA",
        "flight_number": 1,
        "icao24": "abc001",
        "origin": "XAAA",
        "destination": "XBBB",
        "sched_departure": departure,
        "sched_arrival": arrival,
        "actual_departure": departure + delay,
        "actual_arrival": arrival + delay,
        "cancelled": False,
    } | overrides


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = (
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    )
    return spark.createDataFrame(make_arrow_table(row_dicts, schema), schema)


def raw_states(spark: SparkSession, states: Iterable[dict]) -> DataFrame:
    return make_df(spark, with_state_pos(states), schemas.RAW_STATES)


def responses(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.RESPONSES)


def write_parquet_file(path: Path, rows: Iterable[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def count_rows_per_snapshot(df: DataFrame) -> dict[str, int]:
    return dict(df.groupBy("snapshot_id").count().collect())


def collect_statuses(df: DataFrame) -> dict[str, str]:
    return dict(df.select("snapshot_id", "status").collect())


def snapshots(spark: SparkSession, **row_counts: int) -> DataFrame:
    """Build raw states with the given row counts for the `first`, `second` and `third` snapshots."""
    snapshot_ids = {"first": FIRST, "second": SECOND, "third": THIRD}
    states = [
        state(snapshot_id=snapshot_ids[name])
        for name, count in row_counts.items()
        for _ in range(count)
    ]
    return raw_states(spark, states)


def read_file_contents(folder: str | Path) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def data_files(folder: str) -> set[Path]:
    return {path for path in Path(folder).rglob("*.parquet") if path.is_file()}


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str):
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        (
            spark.conf.unset(name)
            if previous_value is None
            else spark.conf.set(name, previous_value)
        )


@contextmanager
def recorded_stages(spark: SparkSession):
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jvm_context = sc._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stages += map(jvm_context.statusStore().lastStageAttempt, stage_ids)


class SimulatedCrash(BaseException):
    """A simulated process crash that bypasses retry handlers."""


@contextmanager
def stopping(owner: object, method: str, after_calls: int = 0):
    """Inject a crash into `method` after `after_calls` calls and assert that the block raises it."""
    original_method = getattr(owner, method)
    call_counter = itertools.count()

    def call_or_crash(*args, **kwargs):
        if next(call_counter) >= after_calls:
            raise SimulatedCrash
        return original_method(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, method, call_or_crash)
        yield
