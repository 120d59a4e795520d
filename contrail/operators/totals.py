"""Rollups and cubes with named levels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, struct, when

from contrail.sources.literals import create_string_df


def aggregate_grouping_sets(
    df: DataFrame, levels: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate by several grouping sets in one pass, labelling each set in the `level` column.

    Columns that a level doesn't group by are null. Unlike Spark's built-in grouping sets, a level
    with no columns (a grand total) returns one row even when the input is empty.
    """
    keys = list(dict.fromkeys(name for names in levels.values() for name in names))
    grouping_sets = [
        struct(
            lit(level).alias("level"),
            *(when(lit(key in names), col(key)).alias(key) for key in keys),
        )
        for level, names in levels.items()
    ]
    expanded = df.withColumn("group", explode(array(*grouping_sets))).drop(*keys)
    # Placeholder rows are null in every measure, so they add a group without affecting its aggregates.
    grand_total_levels = [level for level, names in levels.items() if not names]
    placeholders = create_string_df(df.sparkSession, "level", grand_total_levels)
    return (
        expanded.select("group.*", *expanded.columns[:-1])
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("level", *keys)
        .agg(*aggregates)
    )
