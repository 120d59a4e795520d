"""Spatial analytics: traffic density, airport activity and aircraft proximity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    grouping,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    when,
)

from contrail.analytics.tracks import MAX_GAP_SECONDS
from contrail.functions.codes import normalize_code
from contrail.functions.geo import is_valid_position
from contrail.functions.numbers import nan_to_null
from contrail.functions.times import follows_within, snapshot_day
from contrail.operators.cleaning import (
    deduplicate_states,
    is_airborne,
    drop_missing_measures,
    renumber_within_snapshots,
    get_state_key,
)
from contrail.operators.graph import connected_components
from contrail.operators.proximity import NeighbourSearch, with_nearest_place
from contrail.operators.runs import RunSpec, label_runs
from contrail.sources.scratch import checkpoint


def _grid_cell(cells_per_degree: int) -> tuple[Column, Column]:
    """Return a position's grid column and row, indexed from the antimeridian and the south pole."""
    grid_col = (floor(col("longitude") * cells_per_degree) + 180 * cells_per_degree) % (
        360 * cells_per_degree
    )
    grid_row = floor(col("latitude") * cells_per_degree) + 90 * cells_per_degree
    return grid_col.cast("int"), least(grid_row, lit(180 * cells_per_degree - 1)).cast(
        "int"
    )


def compute_density_grid(flights: DataFrame) -> DataFrame:
    """Compute report and aircraft counts, mean altitude and top country per one-degree cell.

    The first aggregation groups each cell by aircraft and by country using grouping sets. The
    second combines both sets into one row per cell.
    """
    grid_col, grid_row = _grid_cell(1)
    cell_keys = ["cell_lon", "cell_lat"]
    dimensions = ["icao24", "origin_country"]
    by_country = col("by_country")
    top_country = F.min(when(by_country, struct(-col("reports"), "origin_country")))
    return (
        flights.where(is_valid_position())
        .withColumns({"cell_lon": grid_col - 180, "cell_lat": grid_row - 90})
        .withColumn("altitude", nan_to_null("baro_altitude"))
        .groupingSets(
            [[*cell_keys, name] for name in dimensions], *cell_keys, *dimensions
        )
        .agg(
            (grouping("icao24") == 1).alias("by_country"),
            count("*").alias("reports"),
            F.sum("altitude").alias("altitude_sum"),
            count("altitude").alias("altitudes"),
        )
        .groupBy(cell_keys)
        .agg(
            F.sum(when(by_country, col("reports"))).alias("flight_count"),
            count("icao24").alias("aircraft"),
            try_divide(
                F.sum(when(by_country, col("altitude_sum"))),
                F.sum(when(by_country, col("altitudes"))),
            ).alias("avg_altitude"),
            top_country["origin_country"].alias("top_country"),
        )
    )


def find_hotspots(flights: DataFrame, density_divisor: int = 2000) -> DataFrame:
    """Find dense half-degree cells and label each with its connected component (hotspot).

    A cell is dense if it holds at least 1/`density_divisor` of all reports, so there are at most
    `density_divisor` dense cells. Cells are adjacent at edges and corners and across the
    antimeridian, but not across the poles.
    """
    grid_width = 720
    grid_col, grid_row = _grid_cell(2)
    cells = checkpoint(
        flights.where(is_valid_position())
        .groupBy((grid_row * grid_width + grid_col).alias("cell_id"))
        .agg(count("*").alias("flight_count"))
    )
    total_reports = cells.agg(F.sum("flight_count")).first()[0] or 0
    dense_cells = cells.where(col("flight_count") * density_divisor >= total_reports)

    cell_id = col("cell_id")
    row_start = cell_id - cell_id % grid_width
    neighbour_ids = [
        row_start
        + row_offset * grid_width
        + pmod(cell_id + col_offset, lit(grid_width))
        for row_offset in (-1, 0, 1)
        for col_offset in (-1, 0, 1)
    ]
    edges = dense_cells.select(
        cell_id.alias("source"), explode(array(*neighbour_ids)).alias("target")
    )
    edges = edges.join(
        dense_cells.select(cell_id.alias("target")), "target", "left_semi"
    )
    components = connected_components(edges).toDF("cell_id", "hotspot_id")
    component_size = count("*").over(Window.partitionBy("hotspot_id"))
    return dense_cells.join(
        components.withColumn("hotspot_cells", component_size), "cell_id"
    )


def count_ground_traffic(
    raw: DataFrame, airports: DataFrame, radius_km: float = 10
) -> DataFrame:
    """Count daily ground reports and aircraft, assigning each report to its nearest airport."""
    ground_reports = raw.where(col("on_ground") & is_valid_position())
    ground_reports = ground_reports.select(
        *get_state_key(raw), "icao24", "longitude", "latitude"
    )
    return (
        with_nearest_place(
            ground_reports,
            airports.where(is_valid_position()),
            "airport_code",
            radius_km,
        )
        .groupBy("airport_code", snapshot_day().alias("day"))
        .agg(count("*").alias("reports"), count_distinct("icao24").alias("aircraft"))
    )


def airport_movements(
    raw: DataFrame, airports: DataFrame, radius_km: float = 10
) -> DataFrame:
    """Count take-offs and landings per airport and day, inferred from position reports alone.

    A movement is a change in `on_ground` between consecutive reports of the same aircraft and
    callsign, at most `MAX_GAP_SECONDS` apart. It is attributed to the airport nearest the ground
    report and to the snapshot day of the later report.
    """
    state_key = get_state_key(raw)
    positions = raw.where(is_valid_position()).withColumn(
        "callsign", normalize_code("callsign")
    )
    reports = drop_missing_measures(
        positions, "icao24", "callsign", "time_position", "on_ground"
    ).select(
        *state_key,
        "icao24",
        "callsign",
        "time_position",
        "on_ground",
        "longitude",
        "latitude",
    )
    run_spec = RunSpec(
        keys=["icao24", "callsign"],
        order=["time_position", *state_key],
        look_back=["time_position", "on_ground", "longitude", "latitude"],
        linked=follows_within(
            "previous.time_position", "time_position", MAX_GAP_SECONDS
        ),
        head=["time_position"],
    )
    on_ground = col("on_ground")
    ground_coords = [
        when(on_ground, col(axis)).otherwise(col(f"previous.{axis}")).alias(axis)
        for axis in ("longitude", "latitude")
    ]
    movements = label_runs(reports, run_spec).where(
        on_ground != col("previous.on_ground")
    )
    movements = movements.select(*state_key, "on_ground", *ground_coords)
    return (
        with_nearest_place(
            movements, airports.where(is_valid_position()), "airport_code", radius_km
        )
        .groupBy("airport_code", snapshot_day().alias("day"))
        .agg(
            count_if(~on_ground).alias("take_offs"),
            count_if(on_ground).alias("landings"),
        )
    )


def find_nearest_aircraft(
    raw: DataFrame, radius_km: float = 25, height_metres: float = 300
) -> DataFrame:
    """Find each airborne state's nearest other aircraft at a similar altitude in the same snapshot.

    Both states are identified by their index within the snapshot, not within a response.
    """
    states = renumber_within_snapshots(raw)
    airborne = drop_missing_measures(
        states.where(is_airborne() & is_valid_position()), "icao24"
    )
    points = deduplicate_states(
        drop_missing_measures(airborne, "baro_altitude", keep_nan=False),
        col("icao24").alias("owner"),
        "longitude",
        "latitude",
        col("baro_altitude").alias("height"),
    ).withColumnsRenamed({"snapshot_id": "group", "state_pos": "id"})
    nearest = NeighbourSearch(radius_km, height_metres).nearest(points)
    return nearest.toDF(
        "snapshot_id",
        "state_pos",
        "icao24",
        "other_state_pos",
        "other_icao24",
        "distance_km",
    )
