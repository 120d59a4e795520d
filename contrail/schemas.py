"""Schema definitions for the tables that the library reads and writes."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The fields of an aircraft state, in the order used by the feed.
STATE = _build_schema(
    icao24=StringType(),
    callsign=StringType(),
    origin_country=StringType(),
    time_position=LongType(),
    last_contact=LongType(),
    longitude=DoubleType(),
    latitude=DoubleType(),
    baro_altitude=DoubleType(),
    on_ground=BooleanType(),
    velocity=DoubleType(),
    true_track=DoubleType(),
    vertical_rate=DoubleType(),
    sensors=ArrayType(IntegerType()),
    geo_altitude=DoubleType(),
    squawk=StringType(),
    spi=BooleanType(),
    position_source=IntegerType(),
)
STATE_COLUMNS = tuple(STATE.fieldNames())

RAW_STATES = _build_schema(
    _build_schema(snapshot_id=StringType(), state_pos=IntegerType()), STATE
)
PROCESSED_STATES = _build_schema(RAW_STATES, velocity_kmh=DoubleType())

# Zones also record each state's source `response_id`, which is null for states from other sources.
RAW_ZONE = _build_schema(
    _build_schema(
        snapshot_id=StringType(), response_id=LongType(), state_pos=IntegerType()
    ),
    STATE,
)
PROCESSED_ZONE = _build_schema(RAW_ZONE, velocity_kmh=DoubleType())

RESPONSES = _build_schema(
    response_id=LongType(),
    fetched_at=TimestampType(),
    http_status=IntegerType(),
    body=StringType(),
)
REJECTS = _build_schema(
    _build_schema(snapshot_id=StringType()), RESPONSES, reason=StringType()
)

THRESHOLDS = _build_schema(
    max_velocity_kmh=DoubleType(),
    max_baro_altitude=DoubleType(),
    min_rows=LongType(),
)
THRESHOLD_SETS = _build_schema(_build_schema(set_name=StringType()), THRESHOLDS)

QUALITY_REPORT = _build_schema(
    snapshot_id=StringType(),
    timestamp=StringType(),
    row_count=LongType(),
    null_longitude=LongType(),
    null_latitude=LongType(),
    null_origin_country=LongType(),
    negative_speed_rows=LongType(),
    overspeed_rows=LongType(),
    over_altitude_rows=LongType(),
    thresholds=THRESHOLDS,
    status=StringType(),
)

HANDLED_SNAPSHOTS = _build_schema(
    snapshot_id=StringType(),
    handled_in_run=IntegerType(),
    status=StringType(),
)

# Adds each snapshot's content signature at processing time and the commit that recorded it.
CATCH_UP_RECORD = _build_schema(
    HANDLED_SNAPSHOTS, signature=StringType(), commit=LongType()
)

# The last version of each snapshot exported by a change feed, or null if it was withdrawn.
EXPORTED_VERSIONS = _build_schema(
    snapshot_id=StringType(), version=IntegerType(), batch=IntegerType()
)

# Audit log of the row counts each erasure deleted from live data and from retained copies.
ERASURES = _build_schema(
    erasure=IntegerType(),
    finished_at=TimestampType(),
    store=StringType(),
    snapshot_id=StringType(),
    erased_rows=LongType(),
    erased_from_old_copies=LongType(),
)

# One row per version of each lake entry. `commit` is the last commit that modified the row.
MANIFEST = _build_schema(
    name=StringType(),
    version=IntegerType(),
    state=StringType(),
    copy=StringType(),
    published_at=TimestampType(),
    changed_at=TimestampType(),
    commit=LongType(),
)

FLIGHT_LEGS = _build_schema(
    leg_id=LongType(),
    revision=IntegerType(),
    updated_at=TimestampType(),
    carrier=StringType(),
    flight_number=IntegerType(),
    icao24=StringType(),
    origin=StringType(),
    destination=StringType(),
    sched_departure=TimestampType(),
    sched_arrival=TimestampType(),
    actual_departure=TimestampType(),
    actual_arrival=TimestampType(),
    cancelled=BooleanType(),
)

AIRPORTS = _build_schema(
    airport_code=StringType(),
    short_code=StringType(),
    airport_name=StringType(),
    country=StringType(),
    longitude=DoubleType(),
    latitude=DoubleType(),
)

CARRIERS = _build_schema(
    carrier_code=StringType(),
    short_code=StringType(),
    carrier_name=StringType(),
)
