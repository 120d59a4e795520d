"""Cluster aircraft states into flight phases, such as climb, cruise and approach."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, rint

from contrail.models.features import (
    order_deterministically,
    filter_plausible_airborne,
    compute_z_scores,
)
from contrail.operators.cleaning import (
    deduplicate_states,
    drop_missing_measures,
    get_state_key,
)
from contrail.sources.scratch import materialize

_MEASURES = ("baro_altitude", "velocity_kmh", "vertical_rate")

# Grid cell width, in standard deviations.
_CELL_SIZE = 0.05

# K-means can converge to a poor local optimum, so keep the best of several restarts.
_NUM_RESTARTS = 4


def _fit_centroids(
    states: DataFrame, z_scores: list[Column], phases: int, seed: int
) -> list:
    axes = [f"axis_{index}" for index in range(len(z_scores))]
    cell_cols = [
        (rint(z / _CELL_SIZE) * _CELL_SIZE).alias(axis)
        for z, axis in zip(z_scores, axes)
    ]
    cells = order_deterministically(states.groupBy(cell_cols).count(), axes)
    cells = cells.select(array_to_vector(array(*axes)).alias("features"), "count")

    def fit_kmeans(restart: int) -> KMeansModel:
        kmeans = KMeans(
            k=phases, weightCol="count", maxIter=50, tol=0.005, seed=seed + restart
        )
        return kmeans.fit(cells)

    with ThreadPoolExecutor(_NUM_RESTARTS) as pool:
        models = list(pool.map(fit_kmeans, range(_NUM_RESTARTS)))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def cluster_phases(flights: DataFrame, phases: int = 5, seed: int = 0) -> DataFrame:
    """Assign a `cluster` to each plausible airborne state using k-means.

    The features are standardized altitude, speed and vertical rate. Clusters are numbered by
    ascending centroid altitude.
    """
    valid_states = drop_missing_measures(
        filter_plausible_airborne(flights), "vertical_rate", keep_nan=False
    )
    states = materialize(deduplicate_states(valid_states, *_MEASURES))
    row_count, z_scores = compute_z_scores(states, _MEASURES)
    centroids = (
        _fit_centroids(states, z_scores, phases, seed)
        if row_count
        else [[0.0] * len(z_scores)]
    )
    distances = array(
        *(
            sum(F.pow(z - coord, 2) for z, coord in zip(z_scores, centroid))
            for centroid in centroids
        )
    )
    nearest = array_position(distances, array_min(distances)) - 1
    return states.select(*get_state_key(flights), nearest.cast("int").alias("cluster"))
