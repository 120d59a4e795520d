"""Unsupervised anomaly scoring on the joint distribution of speed and altitude, with no fixed thresholds."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    floor,
    hypot,
    inline,
    log,
    log1p,
    struct,
)

from contrail.functions.numbers import clamp
from contrail.models.features import filter_airborne, compute_z_scores
from contrail.operators.cleaning import deduplicate_states, get_state_key
from contrail.quality.checks import breaks_limits
from contrail.sources.scratch import materialize

_MEASURES = ("velocity_kmh", "baro_altitude")

# Minimum cell size and the grid's extent from the mean, both in standard deviations.
_MIN_CELL_SIZE = 0.05
_GRID_EXTENT = 20

# Binomial approximation of a Gaussian kernel, used to smooth each cell's count over its neighbours.
_SMOOTHING_KERNEL = {-2: 1, -1: 4, 0: 6, 1: 4, 2: 1}


def anomaly_scores(flights: DataFrame) -> DataFrame:
    """Score each airborne state by the negative log density of the states around it.

    Uses a binned kernel density estimate (KDE). `breaks_limits` is included only for evaluation.
    """
    states = materialize(deduplicate_states(filter_airborne(flights), *_MEASURES))
    num_states, z_scores = compute_z_scores(states, _MEASURES)
    # Scott's rule for the bandwidth in two dimensions.
    bandwidth = max(_MIN_CELL_SIZE, math.pow(max(num_states, 1), -1 / 6))
    x, y = (
        floor(clamp(z_score, -_GRID_EXTENT, _GRID_EXTENT) / bandwidth)
        for z_score in z_scores
    )
    binned_states = states.withColumns({"x": x, "y": y})

    kernel_contributions = [
        struct(
            (col("x") + dx).alias("x"),
            (col("y") + dy).alias("y"),
            (col("count") * (x_weight * y_weight)).alias("mass"),
        )
        for dx, x_weight in _SMOOTHING_KERNEL.items()
        for dy, y_weight in _SMOOTHING_KERNEL.items()
    ]
    density = F.sum("mass") / (
        sum(_SMOOTHING_KERNEL.values()) ** 2 * num_states * bandwidth**2
    )
    cells = (
        binned_states.groupBy("x", "y")
        .count()
        .select(inline(array(*kernel_contributions)))
    )
    cells = cells.groupBy("x", "y").agg(density.alias("density"))

    # Break ties between states of equal density: the one farther from the mean scores higher.
    distance_penalty = log1p(hypot(*z_scores)) / 10
    # Safe to broadcast: at most (2 * _GRID_EXTENT / _MIN_CELL_SIZE + 5) ** 2 cells, under 650,000.
    return binned_states.join(broadcast(cells), ["x", "y"]).select(
        *get_state_key(flights),
        breaks_limits().alias("breaks_limits"),
        (distance_penalty - log("density")).alias("anomaly_score"),
    )
