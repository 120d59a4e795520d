"""Append-only keyed tables with merge-on-read semantics.

Each append writes only its own rows, as a new layer of Parquet files, and then commits the list of
layers. Similarly sized layers are compacted once a few accumulate, so both read amplification and
write amplification are logarithmic. Layers are immutable, which gives readers snapshot isolation.
"""

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from contrail.sources.commits import CommitLog
from contrail.sources.files import FileSystem, join, escape_glob
from contrail.sources.literals import create_empty_df

_COMPACTION_THRESHOLD = 4
_LAYER_PREFIX = "layer-"

MergeFn = Callable[[DataFrame], DataFrame]


def keep_latest_by(keys: list[str], order_col: str) -> MergeFn:
    """Return a merge function that deduplicates by key, keeping the highest `order_col` row."""

    def merge(df: DataFrame) -> DataFrame:
        latest = max_by(struct(*df.columns), order_col).alias("last")
        return df.groupBy(keys).agg(latest).select("last.*")

    return merge


class LayeredTable:
    """A merge-on-read table, pinned to the version it was opened at and advanced by its own commits.

    `merge_fn` must reduce rows to one per key, with the same result however they are split into
    layers. Keys must already be unique within each layer.

    `as_of` opens the table at an earlier timestamp, readable as long as its layers are retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        merge_fn: MergeFn,
        as_of: datetime | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._merge = merge_fn
        self._fs = FileSystem(spark, folder)
        self._commits = CommitLog(spark, join(folder, "_commits"))
        self._state = (
            self._commits.last() if as_of is None else self._commits.as_of(as_of)
        )
        if not self.version:
            self._state |= {"layers": [], "schema": None, "notes": {}}
        elif "layers" not in self._state:
            raise ValueError(f"{folder} holds another kind of table")

    @property
    def version(self) -> int:
        """The number of commits."""
        return self._state["version"]

    @property
    def notes(self) -> dict:
        """The small metadata values committed along with the rows."""
        return self._state["notes"]

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the merged rows. Raises FileNotFoundError if there are no layers and no `schema`.

        Columns in `schema` that the table doesn't have yet are null.
        """
        if self._state["layers"]:
            state = (
                self._state if schema is None else _evolve_schema(self._state, schema)
            )
            return self._merged(state, state["layers"])
        if schema is None:
            raise FileNotFoundError(f"nothing has been added to {self.folder}")
        return create_empty_df(self.spark, schema)

    def append(self, df: DataFrame | None, **notes: object) -> None:
        """Commit rows and metadata atomically. Raises FileExistsError on a commit conflict.

        `df` may add new columns, which read as null in earlier layers.
        """
        state = self._state | {"notes": self.notes | notes}
        if df is not None:
            state = _evolve_schema(state, df.schema)
            df = df.to(StructType.fromJson(state["schema"]))
            layers = [*state["layers"], self._write(df)]
            if (
                num_compactable := _count_compactable_layers(layers)
            ) >= _COMPACTION_THRESHOLD:
                layers[-num_compactable:] = [
                    self._write(self._merged(state, layers[-num_compactable:]))
                ]
            state["layers"] = layers
        self._state = self._commits.add(self._state, state)

    def commits(self, notes_ddl: str) -> DataFrame:
        """List each commit's `version`, `committed_at` and the metadata fields in `notes_ddl`."""
        commits = self._commits.table(f"notes struct<{notes_ddl}>")
        return commits.select("version", "committed_at", "notes.*")

    def unused_layers(self) -> list[str]:
        """List layer folders this version doesn't reference. The owner may delete them between runs."""
        unused = set(self._fs.names(self.folder)) - {
            name for name, _ in self._state["layers"]
        }
        return [
            join(self.folder, name)
            for name in sorted(unused)
            if name.startswith(_LAYER_PREFIX)
        ]

    def _write(self, df: DataFrame) -> tuple[str, int]:
        name = f"{_LAYER_PREFIX}{self.version + 1}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(join(self.folder, name))
        return name, self._fs.size(join(self.folder, name))

    def _merged(self, state: dict, layers: list[tuple[str, int]]) -> DataFrame:
        paths = [escape_glob(join(self.folder, name)) for name, _ in layers]
        df = self.spark.read.schema(StructType.fromJson(state["schema"])).parquet(
            *paths
        )
        return self._merge(df).select(df.columns) if len(layers) > 1 else df


def _evolve_schema(state: dict, schema: StructType) -> dict:
    stored_schema = (
        StructType.fromJson(state["schema"]) if state["schema"] else StructType()
    )
    new_fields = (
        field for field in schema.toNullable() if field.name not in stored_schema.names
    )
    return state | {"schema": StructType([*stored_schema, *new_fields]).jsonValue()}


def _count_compactable_layers(layers: list[tuple[str, int]]) -> int:
    """Count layers from the newest, stopping at one that is over twice their combined size."""
    total_size = 0
    for count, (_, size) in enumerate(reversed(layers)):
        if count and size > 2 * total_size:
            return count
        total_size += size
    return len(layers)
