"""Exact nearest-neighbour search on the globe, without a cross join of all points in an area.

Points are indexed by the cells of a 3D Cartesian grid, and a search probes only the cells that its
radius intersects. Candidates are compared by chord distance, which gives the same ordering as
great-circle distance but needs no trigonometry.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asin,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    rint,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from contrail.functions.geo import EARTH_RADIUS_KM, cartesian_km
from contrail.sources.scratch import materialize

_AXES = ["x", "y", "z"]
_POINT_COLUMNS = ["group", "id", "owner", "height", *_AXES]

# Cell size in search radii. Wider cells mean fewer probes per search but more pairs per cell.
_CELL_WIDTH_FACTOR = 4
_BAND_HEIGHT_FACTOR = 4

# Dense cells are first searched with the radius divided by this factor, down to a few metres.
_RADIUS_SCALE_FACTOR = 5
_MIN_RADIUS_KM = 0.001

# The bounding boxes that subdivide a dense cell shrink by this factor at each level.
_BOX_SPLIT_FACTOR = 4

# A candidate's rank packs its quantized distance and then its id into one bigint. Unlike a struct,
# this lets Spark use hash aggregation to pick the best candidate for each query point.
_DISTANCE_STEPS = 2**31
_ID_RANGE = 2**31

# Widens each search slightly, so that rounding never excludes a point exactly on the boundary.
_TOLERANCE_FACTOR = 1 + 1e-6


def _with_cartesian_coords(points: DataFrame) -> DataFrame:
    return points.withColumns(dict(zip(_AXES, cartesian_km())))


def _vector_norm(vector: list[Column]) -> Column:
    dx, dy, dz = vector
    return sqrt(dx * dx + dy * dy + dz * dz)


def _chord_km() -> Column:
    """Return the Euclidean distance from `x`, `y`, `z` to `other_x`, `other_y`, `other_z`."""
    return _vector_norm([col(axis) - col(f"other_{axis}") for axis in _AXES])


def _arc_to_chord(arc_km: float) -> float:
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def _chord_to_arc(chord_km: Column) -> Column:
    return 2 * EARTH_RADIUS_KM * asin(chord_km / (2 * EARTH_RADIUS_KM))


def _explode_bins_in_range(coordinate: Column, radius: float, width: float) -> Column:
    low = coordinate - radius * _TOLERANCE_FACTOR
    high = coordinate + radius * _TOLERANCE_FACTOR
    return explode(sequence(floor(low / width), floor(high / width)))


def _with_grid_cell(
    points: DataFrame, radius_km: float, *extra_keys: Column | str
) -> DataFrame:
    """Add `cell`, a hash of each point's grid indices and `extra_keys`.

    A single hash shuffles and sorts faster than a composite key. A collision only adds candidate
    pairs that later filters remove.
    """
    grid_indices = (
        floor(col(axis) / (_CELL_WIDTH_FACTOR * radius_km)) for axis in _AXES
    )
    return points.withColumn("cell", xxhash64(*grid_indices, *extra_keys))


def _explode_probe_cells(
    points: DataFrame, radius_km: float, *extra_keys: Column | str, share: float = 1
) -> DataFrame:
    """Explode each point into one row per `cell` within `share * radius_km` of it."""
    index_cols = [f"cube_{axis}" for axis in _AXES]
    for name, axis in zip(index_cols, _AXES):
        bins = _explode_bins_in_range(
            col(axis), share * radius_km, _CELL_WIDTH_FACTOR * radius_km
        )
        points = points.withColumn(name, bins)
    return points.withColumn("cell", xxhash64(*index_cols, *extra_keys)).drop(
        *index_cols
    )


def with_nearest_place(
    points: DataFrame, places: DataFrame, name_col: str, radius_km: float
) -> DataFrame:
    """Add the `name_col` of the nearest place within the radius to each distinct point.

    Both inputs need `longitude` and `latitude` columns. Ties are broken by the smallest name, and
    points with no place in range are dropped. Only the places are exploded into probe cells, so
    the points are not duplicated and, if there are few places, not shuffled for the join.
    """
    place_cells = _explode_probe_cells(
        _with_cartesian_coords(places), radius_km
    ).select("cell", name_col, *(col(axis).alias(f"other_{axis}") for axis in _AXES))
    return (
        _with_grid_cell(_with_cartesian_coords(points), radius_km)
        .join(place_cells, "cell")
        .where(_chord_km() <= _arc_to_chord(radius_km))
        .groupBy(points.columns)
        .agg(min_by(name_col, struct(_chord_km(), name_col)).alias(name_col))
    )


@dataclass(frozen=True)
class NeighbourSearch:
    """Finds each point's nearest neighbour with a different owner, same group and similar height.

    Points have a `group`, an `id` that is a non-negative int and unique within the group, an
    `owner`, a `longitude`, a `latitude` and a `height`. Ties are broken by the smallest id.

    A plain join on cells is quadratic in dense cells, those with more than `crowd` points. A point
    with a very close neighbour needs no wider search, so dense cells are first searched with
    recursively smaller radii. Unmatched points then traverse a hierarchy of bounding boxes, pruning
    any box that is farther away than their best known neighbour.
    """

    radius_km: float
    height_reach: float
    crowd: int = 256

    def nearest(self, points: DataFrame) -> DataFrame:
        """Return `group`, `id`, `owner` and the match's `other_id`, `other_owner`, `distance_km`."""
        points = materialize(_with_cartesian_coords(points).select(_POINT_COLUMNS))
        owners = points.select("group", "id", "owner").toDF(
            "group", "other_id", "other_owner"
        )
        return (
            self._search_among(points)
            .withColumn("other_id", (col("rank") % _ID_RANGE).cast("int"))
            .withColumn("distance_km", _chord_to_arc(col("chord")))
            .join(owners, ["other_id", "group"])
            .select("group", "id", "owner", "other_id", "other_owner", "distance_km")
        )

    def _search_among(self, points: DataFrame) -> DataFrame:
        """Return the `rank` and `chord` of each point's best candidate, using a self-join.

        Two points in range of each other share a cell if each probes half the radius. Both sides
        of the join are therefore identical, and Spark reads and shuffles them only once.
        """
        radius_km = self.radius_km
        probes = self._probes(points, radius_km, share=0.5)
        indexed = self._cells(points, radius_km)
        dense_cells = materialize(self._overfull(indexed, ["cell"]))
        if dense_cells.isEmpty():
            return _select_nearest(self._pairs(probes, probes, radius_km))

        # Points in a dense cell also make every other cell they probe dense.
        dense_probes = self._probes(
            indexed.join(dense_cells, "cell", "left_semi"), radius_km, share=0.5
        )
        dense_cells = materialize(dense_probes.select("cell").distinct())
        dense_queries = materialize(
            probes.join(dense_cells, "cell", "left_semi")
            .select(_POINT_COLUMNS)
            .distinct()
        )
        dense_points = materialize(self._without_shadowed(dense_queries))
        probes = probes.join(dense_cells, "cell", "left_anti")
        return self._with_crowd(
            self._pairs(probes, probes, radius_km),
            dense_queries,
            dense_points,
            radius_km,
        )

    def _search(
        self, queries: DataFrame, points: DataFrame, radius_km: float
    ) -> DataFrame:
        """Return the `rank` and `chord` of each query point's best candidate within the radius."""
        probes, indexed = self._probes(queries, radius_km), self._cells(
            points, radius_km
        )
        dense_cells = materialize(self._overfull(indexed, ["cell"]))
        if dense_cells.isEmpty():
            return _select_nearest(self._pairs(probes, indexed, radius_km))

        dense_points = materialize(
            indexed.join(dense_cells, "cell", "left_semi").select(_POINT_COLUMNS)
        )
        dense_queries = materialize(
            probes.join(dense_cells, "cell", "left_semi")
            .select(_POINT_COLUMNS)
            .distinct()
        )
        probes, indexed = (
            df.join(dense_cells, "cell", "left_anti") for df in (probes, indexed)
        )
        return self._with_crowd(
            self._pairs(probes, indexed, radius_km),
            dense_queries,
            dense_points,
            radius_km,
        )

    def _with_crowd(
        self,
        pairs: DataFrame,
        queries: DataFrame,
        dense_points: DataFrame,
        radius_km: float,
    ) -> DataFrame:
        """Search `dense_points` for `queries`, union the results with `pairs` and keep the nearest."""
        candidates = [pairs]
        if radius_km / _RADIUS_SCALE_FACTOR >= _MIN_RADIUS_KM:
            matches = materialize(
                self._search(queries, dense_points, radius_km / _RADIUS_SCALE_FACTOR)
            )
            queries = materialize(queries.join(matches, ["id", "group"], "left_anti"))
            candidates.append(matches)
        candidates += self._pairs_in_crowd(queries, dense_points, radius_km)
        return _select_nearest(reduce(DataFrame.unionByName, candidates))

    def _cells(self, points: DataFrame, radius_km: float) -> DataFrame:
        band = floor(col("height") / (_BAND_HEIGHT_FACTOR * self.height_reach))
        return _with_grid_cell(points, radius_km, band, "group")

    def _probes(
        self, points: DataFrame, radius_km: float, share: float = 1
    ) -> DataFrame:
        max_height_diff = self.height_reach
        bands = _explode_bins_in_range(
            col("height"),
            share * max_height_diff,
            _BAND_HEIGHT_FACTOR * max_height_diff,
        )
        banded = points.withColumn("band", bands)
        return _explode_probe_cells(
            banded, radius_km, "band", "group", share=share
        ).drop("band")

    def _overfull(self, indexed: DataFrame, keys: list[str]) -> DataFrame:
        return (
            indexed.groupBy(keys).count().where(col("count") > self.crowd).select(keys)
        )

    def _pairs(
        self, probes: DataFrame, indexed: DataFrame, radius_km: float
    ) -> DataFrame:
        """Join each query point to the in-range candidates in the cells it probes."""
        # Rename after the join, because Spark only reuses a shuffle if both sides are identical.
        other_cols = (
            col(f"other.{name}").alias(f"other_{name}") for name in _POINT_COLUMNS
        )
        quantized_distance = rint(
            col("chord") * (_DISTANCE_STEPS / self.radius_km)
        ).cast("long")
        return (
            probes.alias("own")
            .join(indexed.alias("other"), "cell")
            .select(*(f"own.{name}" for name in _POINT_COLUMNS), *other_cols)
            .withColumn("chord", _chord_km())
            .where(F.abs(col("height") - col("other_height")) <= self.height_reach)
            .where(col("chord") <= _arc_to_chord(radius_km))
            # Use BETWEEN, because an equality would become a second join key to sort by.
            .where("owner != other_owner and group between other_group and other_group")
            .withColumn("rank", quantized_distance * _ID_RANGE + col("other_id"))
            .select("group", "id", "owner", "rank", "chord")
        )

    def _pairs_in_crowd(
        self, queries: DataFrame, dense_points: DataFrame, radius_km: float
    ) -> Iterator[DataFrame]:
        """Yield candidate pairs level by level, only from boxes that may contain the nearest point.

        Each box lies within one layer of thickness `height_reach`, so a query in height range of
        any of its points is also in height range of its lowest or highest point. An owner with more
        than `crowd` points in a cell gets separate boxes, which that owner's queries skip.
        """
        probes = self._probes(queries, radius_km).withColumn(
            "bound", lit(float(radius_km))
        )
        indexed = self._cells(dense_points, radius_km)
        owner_keys = ["cell", "owner"]
        dense_owners = self._overfull(indexed, owner_keys).withColumn(
            "herd", col("owner")
        )
        indexed = indexed.join(dense_owners, owner_keys, "left")
        layer, side_km = (
            floor(col("height") / self.height_reach),
            _CELL_WIDTH_FACTOR * radius_km,
        )
        while not probes.isEmpty():
            side_km /= _BOX_SPLIT_FACTOR
            grid_indices = (floor(col(axis) / side_km) for axis in _AXES)
            indexed = materialize(
                indexed.withColumn(
                    "box", xxhash64("cell", "herd", layer, *grid_indices)
                )
            )
            is_leaf = (count("*") <= self.crowd) | lit(side_km < _MIN_RADIUS_KM)
            box_probes = materialize(
                self._boxes_in_bound(probes, indexed, is_leaf.alias("is_leaf"))
            )
            indexed = indexed.withColumn("cell", col("box"))
            yield self._pairs(box_probes.where("is_leaf"), indexed, radius_km)
            probes = box_probes.where("not is_leaf").drop("is_leaf")

    def _boxes_in_bound(
        self, probes: DataFrame, indexed: DataFrame, is_leaf: Column
    ) -> DataFrame:
        """Tighten each query's `bound` and return a row per box within it, with the box as `cell`."""
        point = struct(*_POINT_COLUMNS)
        dimensions = [*_AXES, "height"]
        boxes = indexed.groupBy("cell", "box").agg(
            is_leaf,
            when(F.min("owner") == F.max("owner"), F.min("owner")).alias("sole_owner"),
            min_by(point, "height").alias("lowest"),
            max_by(point, "height").alias("highest"),
            *(F.min(name).alias(f"min_{name}") for name in dimensions),
            *(F.max(name).alias(f"max_{name}") for name in dimensions),
        )

        def distance_to_box(name: str) -> Column:
            coord = col(name)
            return greatest(
                col(f"min_{name}") - coord, coord - col(f"max_{name}"), lit(0.0)
            )

        def distance_to_candidate(other: Column) -> Column:
            in_range = F.abs(other["height"] - col("height")) <= self.height_reach
            is_eligible = (other["group"] == col("group")) & (
                other["owner"] != col("owner")
            )
            return when(
                in_range & is_eligible,
                _vector_norm([other[axis] - col(axis) for axis in _AXES]),
            )

        # Candidates within one quantization step can tie on distance, so keep their boxes too.
        max_distance = (
            col("bound") * _TOLERANCE_FACTOR + self.radius_km / _DISTANCE_STEPS
        )
        in_bound = (
            _vector_norm([distance_to_box(axis) for axis in _AXES]) <= max_distance
        )
        new_bound = least(
            "bound",
            distance_to_candidate(col("lowest")),
            distance_to_candidate(col("highest")),
        )
        return (
            probes.join(materialize(boxes), "cell")
            .where(in_bound & (distance_to_box("height") <= self.height_reach))
            .where(~col("owner").eqNullSafe(col("sole_owner")))
            .withColumn(
                "bound", F.min(new_bound).over(Window.partitionBy("group", "id"))
            )
            .where(in_bound)
            .select(*_POINT_COLUMNS, "bound", col("box").alias("cell"), "is_leaf")
        )

    def _without_shadowed(self, points: DataFrame) -> DataFrame:
        """Drop dominated points, which always lose the tie-break to others at the same location.

        Shrinking the radius cannot separate co-located points. Within a layer of thickness
        `height_reach`, a query in range of a point is also in range of all points below it or all
        points above it. A point is therefore dominated if, in both directions, there are two
        smaller ids with different owners. Owners are hashed into two buckets, and the minimum id
        of each bucket provides such a pair.
        """
        location_keys = [*_AXES, "group"]
        height_keys = [*location_keys, "height"]
        owner_bucket = pmod(xxhash64("owner"), lit(2))
        bucket_ids = {
            f"least_{bucket}": when(owner_bucket == bucket, col("id"))
            for bucket in (0, 1)
        }
        layer_window = Window.partitionBy(
            *location_keys, floor(col("height") / self.height_reach)
        )
        running_min_ids = [
            F.min(name).over(layer_window.orderBy(direction("height")))
            for direction in (asc, desc)
            for name in bucket_ids
        ]
        id_thresholds = (
            points.groupBy(height_keys)
            .agg(*(F.min(ids).alias(name) for name, ids in bucket_ids.items()))
            .select(*height_keys, array(*running_min_ids).alias("shadows"))
        )
        is_dominated = forall(
            "shadows", lambda min_id: coalesce(min_id < col("id"), lit(False))
        )
        candidates = points.join(id_thresholds, height_keys).where(~is_dominated)
        return (
            candidates.groupBy(*height_keys, "owner")
            .agg(F.min("id").alias("id"))
            .select(_POINT_COLUMNS)
        )


def _select_nearest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("group", "id", "owner").agg(
        F.min("rank").alias("rank"), min_by("chord", "rank").alias("chord")
    )
