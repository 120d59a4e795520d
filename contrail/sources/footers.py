"""Read Parquet footers on the executors to identify files that share a schema."""

from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    conv,
    least,
    length,
    lit,
    substr,
    substring,
)

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Spark stores its own schema under this metadata key, and prefers it to the Parquet schema on read.
_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
# A Parquet file ends with its footer, the footer length (4 bytes, little-endian), and "PAR1".
_TRAILER_BYTES = 8


def layout_at(uri: Column) -> Column:
    """Return the schema digest of the file at a URI, reading only its footer.

    The digest is null if the file is corrupt or Arrow can't access its file system.
    """
    return _layout(uri, lit(None).cast("binary"))


def schema_digest_from_bytes(content: Column) -> Column:
    """Return the schema digest from a file's full contents. Only the footer leaves the JVM."""
    length_hex = concat(
        *(F.hex(substring(content, -offset, 1)) for offset in range(5, 9))
    )
    size = least(
        conv(length_hex, 16, 10).try_cast("long") + _TRAILER_BYTES, length(content)
    )
    return _layout(lit(None).cast("string"), substr(content, -size.cast("int")))


def _layout(uri: Column, footer: Column) -> Column:
    # The helpers are nested in the UDF so that executors don't need this package installed.
    @arrow_udf("string")
    def layout(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        fs_cache, unreachable_roots = {}, set()

        def open_file(location: str) -> pa.NativeFile | None:
            scheme, host, path = urlsplit(location)[:3]
            root = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/"
            if root in unreachable_roots:
                return None
            try:
                if root not in fs_cache:
                    fs_cache[root] = FileSystem.from_uri(root)
                file_system, base_path = fs_cache[root]
                return file_system.open_input_file(
                    base_path.rstrip("/") + unquote(path)
                )
            except (OSError, pa.ArrowException):
                unreachable_roots.add(root)
                return None

        def compute_digest(
            location: str | None, footer_bytes: bytes | None
        ) -> str | None:
            if (
                file := (
                    open_file(location)
                    if footer_bytes is None
                    else pa.BufferReader(footer_bytes)
                )
            ) is None:
                return None
            try:
                with file:
                    metadata = pq.read_metadata(file)
            except (OSError, pa.ArrowException):
                return None
            schema_bytes = str(metadata.schema).partition("\n")[2].encode()
            return sha256(
                schema_bytes + (metadata.metadata or {}).get(_SPARK_SCHEMA_KEY, b"")
            ).hexdigest()

        for locations, footers in batches:
            yield pa.array(
                map(compute_digest, locations.to_pylist(), footers.to_pylist()),
                pa.string(),
            )

    return layout(uri, footer)
