"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from contrail.plans import (
    batch,
    estimates,
    legs,
    models,
    quality,
    stages,
    streams,
    tracks,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (stages, batch, quality, traffic, tracks, legs, streams, estimates, models)


def get_all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
