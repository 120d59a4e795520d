"""Readers for the input tables, each stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from contrail import schemas
from contrail.sources.files import join

_SCHEMAS = {
    "raw_states": schemas.RAW_STATES,
    "api_responses": schemas.RESPONSES,
    "flight_legs": schemas.FLIGHT_LEGS,
    "airports": schemas.AIRPORTS,
    "carriers": schemas.CARRIERS,
    "threshold_sets": schemas.THRESHOLD_SETS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    reader = spark.read.schema(_SCHEMAS[name]) if name in _SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_responses(
    spark: SparkSession, location: str, file_format: str = "parquet"
) -> DataFrame:
    """Read landed feed responses.

    `location` is either a Parquet table or, with `file_format="json"`, a directory in which each
    `*.json` file is the body of one successful response. Its modification time is the fetch time.
    """
    if file_format == "parquet":
        return spark.read.schema(schemas.RESPONSES).parquet(location)
    if file_format != "json":
        raise ValueError(
            f"responses are stored as parquet or json, not {file_format!r}"
        )
    files_df = spark.read.text(
        location, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return files_df.select(
        xxhash64("_metadata.file_path").alias("response_id"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        lit(200).alias("http_status"),
        col("value").alias("body"),
    )
