"""Streaming upsert of flight leg revisions into a table of current legs."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from contrail.operators.legs import get_latest_legs, leg_bucket
from contrail.sources.merge_table import MergeTable
from contrail.streaming.runner import start_merge_stream


def start_leg_upsert(
    revisions: DataFrame, table: MergeTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the highest revision of each leg, ignoring lower revisions that arrive late."""

    def combine(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return get_latest_legs(existing.unionByName(updates))

    return start_merge_stream(
        revisions, table, checkpoint, every, combine, leg_bucket()
    )
