"""Read all Parquet files under a set of directories, even if their columns and types differ.

Spark either applies one file's schema to all files or fails to merge conflicting types. This module
runs a job that reads every footer, groups the files by schema, and scans each group separately.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    replace,
    split,
    transform,
    try_url_decode,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from contrail.operators.declarations import NO_OVERRIDES, Declarations
from contrail.operators.widening import union_widened
from contrail.sources.files import FileSystem, run_concurrently, escape_glob
from contrail.sources.footers import layout_at, schema_digest_from_bytes
from contrail.sources.scratch import materialize
from contrail.sources.tuning import batched_listing

# Spark already skips marker files, checksums and directories whose names start with "_" or ".".
_PART_READ_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.parquet"}
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Above this size, a dedicated task that reads only the footer is cheaper than fetching the file.
_MAX_FETCHED_BYTES = 16 << 20
# Spark packs at most 32 files into a task, however small. With many files, use these limits instead.
_FILES_PER_TASK = 500
_BYTES_PER_TASK = 32 << 20


class CorruptPartFilesError(ValueError):
    """Raised when files are named like Parquet part files but have no readable footer."""


def read_part_files(
    spark: SparkSession, patterns: Iterable[str], schema: StructType
) -> DataFrame:
    """Recursively read all Parquet files under the glob patterns, using a known schema."""
    with batched_listing(spark):
        return spark.read.schema(schema).parquet(*patterns, **_PART_READ_OPTIONS)


class PartFiles:
    """The Parquet files at or under a set of glob patterns. `files` lists the `path` of each."""

    def __init__(self, spark: SparkSession, patterns: Sequence[str]):
        self._spark = spark
        self._patterns = list(patterns)
        with batched_listing(spark):
            self.files = spark.read.load(
                self._patterns, "binaryFile", **_PART_READ_OPTIONS
            )
        self._count = len(self.files._jdf.inputFiles())

    def __len__(self) -> int:
        return self._count

    def in_batches(self, df: DataFrame, size: int = 0) -> DataFrame:
        """Coalesce a DataFrame derived from these files, based on file count and `size` in bytes."""
        if self._count <= _FILES_PER_TASK:
            return df
        num_cores = self._spark.sparkContext.defaultParallelism
        num_tasks = max(self._count / _FILES_PER_TASK, size / _BYTES_PER_TASK)
        return df.coalesce(num_cores * math.ceil(num_tasks / num_cores))

    def packed(self, rows: DataFrame) -> DataFrame:
        """Coalesce rows from `scans` so that each task reads many small files, without a shuffle."""
        if self._count <= _FILES_PER_TASK:
            return rows
        (total_bytes,) = (
            self.in_batches(self.files.select("length")).agg(F.sum("length")).first()
        )
        return self.in_batches(rows, total_bytes)

    def scans(self) -> list[DataFrame]:
        """Return one DataFrame per distinct file schema.

        If all files share a schema, their paths are not collected to the driver. Otherwise each
        scan gets an explicit list of paths. Raises CorruptPartFilesError if any file is unreadable.
        """
        if self._count == 1:
            return [self._spark.read.parquet(*self._patterns, **_PART_READ_OPTIONS)]
        layouts_df, groups = self._layouts()
        layouts_by_schema = self._layouts_by_schema(groups)
        if len(layouts_by_schema) == 1:
            return [read_part_files(self._spark, self._patterns, *layouts_by_schema)]
        paths = defaultdict(list)
        for path, layout in layouts_df.toLocalIterator():
            paths[layout].append(escape_glob(path))
        return [
            read_part_files(
                self._spark,
                (path for layout in layouts for path in paths[layout]),
                schema,
            )
            for schema, layouts in layouts_by_schema.items()
        ]

    def _layouts_by_schema(self, groups: list[Row]) -> dict[StructType, list[str]]:
        """Group layouts by the schema that Spark infers from each one's sample file.

        Spark reads each footer in a task. Layouts that differ only in details Spark ignores map to
        the same schema.
        """
        schemas, layouts_by_schema = {}, defaultdict(list)

        def infer_schema(group: Row) -> None:
            try:
                schemas[group.layout] = self._spark.read.parquet(
                    escape_glob(group.sample)
                ).schema
            except Py4JJavaError as error:
                if "CANNOT_READ_FILE_FOOTER" not in str(error):
                    raise
                raise CorruptPartFilesError(
                    f"the part {group.sample} can't be read"
                ) from error

        run_concurrently(infer_schema, groups)
        for layout in sorted(schemas):
            layouts_by_schema[schemas[layout]].append(layout)
        return layouts_by_schema

    def _layouts(self) -> tuple[DataFrame, list[Row]]:
        """Return the `layout` (schema digest) of each `path`, and a summary row per layout.

        Files that Arrow can't read fall back to Spark, which has the cluster's credentials. Spark
        fetches the small files in one job, and each large file is treated as a separate layout.
        """
        paths_df = self.in_batches(self.files.select("path", "_metadata.file_path"))
        layouts_df = materialize(
            paths_df.select("path", layout_at(col("file_path")).alias("layout"))
        )
        groups = _collect_schema_groups(layouts_df)
        if groups and groups[0].layout is None:
            unread_files = layouts_df.where(isnull("layout")).toLocalIterator()
            fallback_df = PartFiles(
                self._spark, [escape_glob(row.path) for row in unread_files]
            ).files
            is_small = col("length") <= _MAX_FETCHED_BYTES
            small_df = fallback_df.where(is_small).select(
                "path", schema_digest_from_bytes(col("content"))
            )
            large_df = fallback_df.where(~is_small).select("path", "path")
            layouts_df = materialize(
                layouts_df.where(isnotnull("layout")).union(small_df).union(large_df)
            )
            groups = _collect_schema_groups(layouts_df)
        if groups and (corrupt := groups[0]).layout is None:
            raise CorruptPartFilesError(
                f"{corrupt.files} parts can't be read, first {corrupt.sample}"
            )
        if num_empty := self._count - sum(group.files for group in groups):
            raise CorruptPartFilesError(
                f"{num_empty} of the parts are empty files, in {self._patterns[0]}"
            )
        return layouts_df, groups


def find_part_files(spark: SparkSession, location: str) -> PartFiles:
    """Find the Parquet files at or under `location`. Raises FileNotFoundError if there are none."""
    exists = FileSystem(spark, location).exists(location)
    if not exists or not (part_files := PartFiles(spark, [escape_glob(location)])):
        raise FileNotFoundError(f"no Parquet files in {location}")
    return part_files


def read_dataset(
    spark: SparkSession,
    location: str,
    round_large_integers: bool = False,
    declared: Declarations = NO_OVERRIDES,
) -> DataFrame:
    """Read all rows and columns of a Parquet file, or of all part files under a directory.

    Columns and types that aren't `declared` are inferred from the files, as in `union_widened`.
    A `<name>=<value>` partition directory adds a string column to its files, unless they already
    have a column of that name. Raises FileNotFoundError if there are no part files.
    """
    part_files = find_part_files(spark, location)
    matched_paths = (
        FileSystem(spark, location).matching(escape_glob(location)).locations()
    )
    base_depth = matched_paths[0].count("/") + 1
    keys = explode(
        transform(_parse_partition_folders(base_depth), lambda partition: partition[0])
    )
    keys = sorted(key for (key,) in part_files.files.select(keys).distinct().collect())

    def add_partition_columns(rows: DataFrame) -> DataFrame:
        existing_columns = {name.lower() for name in rows.columns}
        column_names = {key: unquote(unquote(key)) for key in keys}
        missing = {
            key: name
            for key, name in column_names.items()
            if name.lower() not in existing_columns
        }
        partition_cols = (
            _parse_partition_value(base_depth, key).alias(name)
            for key, name in missing.items()
        )
        return rows.select("*", *partition_cols)

    dfs = declared.apply([add_partition_columns(rows) for rows in part_files.scans()])
    return union_widened(dfs, round_large_integers)


def _collect_schema_groups(layouts_df: DataFrame) -> list[Row]:
    """Collect the file count and a sample path for each layout, with the null layout first."""
    aggregations = count("*").alias("files"), F.min("path").alias("sample")
    groups = layouts_df.groupBy("layout").agg(*aggregations).collect()
    return sorted(groups, key=lambda group: group.layout or "")


def _parse_partition_folders(base_depth: int) -> Column:
    """Parse the `<name>=<value>` directories below `base_depth` in a file's path into pairs."""
    segments = split("_metadata.file_path", "/")
    folders = F.slice(
        segments, base_depth + 1, greatest(F.size(segments) - base_depth - 1, lit(0))
    )
    partition_folders = F.filter(folders, lambda folder: folder.rlike("^[^=]+="))
    return transform(partition_folders, lambda folder: split(folder, "=", 2))


def _parse_partition_value(base_depth: int, key: str) -> Column:
    """Decode a partition value, which is escaped twice: for the directory name and for the URI."""
    raw_value = get(
        F.filter(
            _parse_partition_folders(base_depth), lambda partition: partition[0] == key
        ),
        0,
    )[1]
    uri_decoded = url_decode(replace(raw_value, lit("+"), lit("%2B")))
    decoded = coalesce(
        try_url_decode(replace(uri_decoded, lit("+"), lit("%2B"))), uri_decoded
    )
    return when(raw_value != NULL_PARTITION, decoded)
