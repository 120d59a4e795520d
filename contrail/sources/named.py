"""Access to files and folders whose names contain snapshot ids.

These include a zone's partitions, and the legacy files and folders that older tools wrote to it.
"""

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract
from pyspark.sql.types import StructType

from contrail.naming import SNAPSHOT_ID_PATTERN, snapshot_id_glob
from contrail.operators.conform import conform_to_schema
from contrail.sources.files import FileSystem, base_name, join, escape_glob
from contrail.sources.literals import create_empty_df
from contrail.sources.parts import PartFiles
from contrail.sources.selection import (
    Selection,
    create_locations_df,
    get_small_table_limit,
)


class NamedSnapshots:
    """The entries in a folder that are named `<prefix><snapshot id><suffix>`."""

    def __init__(self, spark: SparkSession, folder: str, prefix: str, suffix: str = ""):
        self._spark = spark
        self._folder = folder
        self._prefix, self._suffix = prefix, suffix
        self._name_pattern = (
            f"{re.escape(prefix)}({SNAPSHOT_ID_PATTERN}){re.escape(suffix)}"
        )
        self._fs = FileSystem(spark, folder)

    def pattern(self, selection: Selection | None = None) -> str:
        """Return a glob for the selected entries (default: all). It may also match others."""
        id_glob = snapshot_id_glob() if selection is None else selection.glob()
        return join(escape_glob(self._folder), self._name(id_glob))

    def may_hold(self, selection: Selection | None = None) -> bool:
        """Return whether the selection's glob matches anything, without starting a Spark job."""
        return bool(self._fs.matching(self.pattern(selection)))

    def stored(self, selection: Selection | None = None) -> Selection:
        """Return the selected snapshots (default: all) that have an entry, even an empty one."""
        matches = self._fs.matching(self.pattern(selection))
        if len(matches) <= get_small_table_limit(self._spark):
            names = map(base_name, matches.locations())
            found = Selection.of(
                self._spark, (re.match(self._name_pattern, n)[1] for n in names)
            )
        else:
            found = Selection(
                create_locations_df(self._spark, matches).select(
                    self._id_in("location")
                )
            )
        return found if selection is None else found & selection

    def files(self, selection: Selection | None = None) -> DataFrame:
        """List each part file's `snapshot_id`, `name`, `size` and `changed_at`, without opening it.

        The result may include entries outside the selection. `name` is relative to the folder, so
        it stays the same if the folder moves.
        """
        if not self.may_hold(selection):
            schema = "snapshot_id string, name string, size long, changed_at timestamp"
            return create_empty_df(self._spark, schema)
        return PartFiles(self._spark, [self.pattern(selection)]).files.select(
            self._id_in("path"),
            regexp_extract("path", f".*/({self._name_pattern}(?:/.*|$))", 1).alias(
                "name"
            ),
            col("length").alias("size"),
            col("modificationTime").alias("changed_at"),
        )

    def read_conformed(self, snapshots: Selection, schema: StructType) -> DataFrame:
        """Read entries from any writer and conform them to `schema`. Part files may differ in types.

        Raises FileNotFoundError for an entry with no part files, and ValueError for a missing column.
        """
        patterns = [self.pattern(snapshots)]
        if len(self._fs.matching(*patterns)) > len(snapshots):
            patterns = [
                escape_glob(join(self._folder, self._name(id_))) for id_ in snapshots
            ]
        parts = PartFiles(self._spark, patterns)
        if len(snapshots) > 1 or not parts:
            ids = parts.in_batches(parts.files.select(self._id_in("path")))
            if missing := snapshots - Selection.of(self._spark, ids):
                raise FileNotFoundError(
                    f"no Parquet files for {missing} in {self._folder}"
                )
        conformed_dfs = [self._conformed(df, schema) for df in parts.scans()]
        return parts.packed(reduce(DataFrame.union, conformed_dfs))

    def withdraw(self, selection: Selection) -> None:
        """Archive the selected snapshots' entries under `_superseded`, if they exist."""
        if existing := self.stored(selection):
            self._fs.set_aside(self._folder, map(self._name, existing))

    def _name(self, snapshot_id: str) -> str:
        return f"{self._prefix}{snapshot_id}{self._suffix}"

    def _id_in(self, path_col: str) -> Column:
        return regexp_extract(path_col, f".*/{self._name_pattern}(?:/|$)", 1).alias(
            "snapshot_id"
        )

    def _conformed(self, df: DataFrame, schema: StructType) -> DataFrame:
        """Conform to `schema`, deriving legacy files' id and position from path and row index."""
        defaults = {
            "snapshot_id": self._id_in("_metadata.file_path"),
            "state_pos": col("_metadata.row_index"),
            "response_id": lit(None),
        }
        missing_cols = {
            name: value for name, value in defaults.items() if name not in df.columns
        }
        return conform_to_schema(df.withColumns(missing_cols), schema)
