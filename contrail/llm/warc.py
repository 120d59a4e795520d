"""Read and write Zstandard-compressed WARC archives.

Tasks only serialize and deserialize rows. File I/O goes through Spark's built-in reader and writer,
so archives can live on any Hadoop file system and task retries don't produce duplicate output.
"""

import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    length,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from contrail.llm import warc_format
from contrail.llm.common import (
    to_record_batch,
    join_with_bloom_filter,
    null_to_empty,
    packed,
    rows_of,
    store,
)
from contrail.sources.files import FileSystem, join

SUFFIX = ".warc.zst"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("payload", pa.binary()),
        ("error", pa.string()),
    ]
)

_PAGE_FIELDS = ["page_id", "url", "payload", "original_id", "original_url"]
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_DICTIONARY_BYTES = 64 << 10
_SAMPLE_BYTES = 8 << 10
_BATCH_BYTES = 4 << 20

# Make the text reader stream a file's raw bytes, delimited by the frame magic number.
# The passthrough codec stops Hadoop from splitting the file or decompressing it based on its extension.
_FRAME_SPLIT_OPTIONS = {
    "lineSep": warc_format.FRAME_MAGIC.decode("ISO-8859-1"),
    "encoding": "ISO-8859-1",
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".zst",
    # The same option under its name in the shaded Hadoop client that ships with Spark.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".zst",
}


def write_archives(
    pages: DataFrame,
    output_dir: str,
    capture_time: datetime | None = None,
    min_revisit_bytes: int = 1000,
    dictionary_pages: int = 500,
    archive_bytes: int = 16 << 20,
) -> None:
    """Write one WARC record per row of `page_id`, `url` and `html` to a new or empty directory.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at
    least `min_revisit_bytes` are deduplicated: the page with the highest id is written as a
    `response`, and the others as `revisit` records that refer to it and have no payload. Every
    record stores its page id in `WARC-Page-ID`. A missing URL becomes `urn:page:<id>`, and unsafe
    characters are percent-encoded. Duplicate rows produce duplicate records, and rows with a null
    id are dropped. Pages are never split across records, and other columns are ignored regardless
    of name.

    The compression dictionary is trained on at most `dictionary_pages` pages, and omitted if there
    are too few. A new archive is started once the current one reaches `archive_bytes`.
    `capture_time` defaults to the current time.
    """
    fs = FileSystem(pages.sparkSession, output_dir)
    if fs.names(output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    date = (capture_time or datetime.now(timezone.utc)).astimezone(timezone.utc)
    date = date.strftime("%Y-%m-%dT%H:%M:%SZ")
    payloads = pages.where(isnotnull("page_id")).select(
        "page_id",
        null_to_empty("url").alias("url"),
        null_to_empty("html").cast("binary").alias("payload"),
    )
    dictionary = _train_dictionary(payloads, dictionary_pages, date)

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compression_dict = (
            zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        )
        compressor = zstandard.ZstdCompressor(
            dict_data=compression_dict, write_checksum=True
        )
        dictionary_frame = (
            warc_format.encode_dictionary_frame(dictionary) if dictionary else b""
        )
        frames = (
            compressor.compress(_record(date, *page)) for page in rows_of(batches)
        )
        for archive_frames in packed(frames, len, archive_bytes):
            yield pa.record_batch(
                {"archive": [b"".join([dictionary_frame, *archive_frames])]}
            )

    pages_with_refs = _with_original_refs(payloads, min_revisit_bytes).select(
        _PAGE_FIELDS
    )
    archives = pages_with_refs.mapInArrow(compress, "archive binary").selectExpr(
        "cast(archive as string)"
    )
    # The text writer copies bytes verbatim but appends a separator to each row. Use an empty
    # skippable frame as the separator, since every Zstandard reader ignores it.
    writer = archives.write.mode("append").option("maxRecordsPerFile", 1)
    writer.text(
        output_dir, compression="none", lineSep=warc_format.EMPTY_FRAME.decode()
    )

    def rename_part_file(filename: str) -> None:
        fs.move(
            join(output_dir, filename),
            join(output_dir, filename.removesuffix(".txt") + SUFFIX),
        )

    with ThreadPoolExecutor(16) as pool:
        list(
            pool.map(
                rename_part_file,
                (n for n in fs.names(output_dir) if n.endswith(".txt")),
            )
        )


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = 256 << 20
) -> DataFrame:
    """Recursively read the `.warc.zst` files at `path` into one `RECORD_SCHEMA` row per record.

    Header names are lower-cased, and `payload` is the content block without its HTTP headers.
    Frames that are corrupt, truncated or larger than `max_record_bytes`, and records with invalid
    headers or a length or digest mismatch, produce a row with an `error` and no payload. The
    surrounding records are still read. Each archive is streamed frame by frame in a single task,
    so there is no limit on archive size.
    """

    def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for (file_path, file_size), rows in groupby(rows_of(batches), itemgetter(0, 1)):
            chunks = _reassemble_file(map(itemgetter(2), rows), file_size)
            for record in warc_format.decode_archive(chunks, max_record_bytes):
                type_and_id = map(record.headers.get, ("warc-type", "warc-record-id"))
                content_fields = record.headers, record.payload, record.error
                yield file_path, record.offset, *type_and_id, *content_fields

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in packed(
            iter_records(batches), lambda row: 1024 + len(row[5] or b""), _BATCH_BYTES
        ):
            yield to_record_batch(batch, RECORD_SCHEMA)

    reader = spark.read.options(**_FRAME_SPLIT_OPTIONS)
    raw_chunks = reader.text(
        path, pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    ).select("_metadata.file_path", "_metadata.file_size", col("value").cast("binary"))
    return raw_chunks.mapInArrow(decode, from_arrow_schema(RECORD_SCHEMA))


def _reassemble_file(chunks: Iterable[bytes], file_size: int) -> Iterator[bytes]:
    """Yield a file's bytes, restoring the magic numbers it was split on, including any trailing one."""
    separator, remaining_bytes = b"", file_size
    for chunk in chunks:
        yield separator + chunk
        remaining_bytes -= len(separator) + len(chunk)
        separator = warc_format.FRAME_MAGIC
    yield separator[:remaining_bytes]


def _with_original_refs(payloads: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the canonical page's `original_id` and `original_url` to pages with a duplicated payload."""
    with_digest = payloads.withColumn("digest", unhex(sha2("payload", 256)))
    large_payloads = with_digest.where(length("payload") >= min_revisit_bytes)
    original = F.max(struct("page_id", "url")).alias("original")
    digest_groups = large_payloads.groupBy("digest").agg(
        original, count("*").alias("copies")
    )
    originals = digest_groups.where("copies > 1").select("digest", "original.*")
    originals = store(originals.toDF("digest", "original_id", "original_url"))
    return join_with_bloom_filter(with_digest, originals, ["digest"], "left")


def _train_dictionary(payloads: DataFrame, max_pages: int, date: str) -> bytes | None:
    """Train a dictionary on the start of sampled pages, where markup and boilerplate repeat most."""
    id_hash = xxhash64("page_id").alias("draw")
    # Sample on the id alone, so only the selected pages' payloads leave the executors.
    max_hash = (
        payloads.select(id_hash)
        .orderBy("draw")
        .limit(max_pages)
        .agg(F.max("draw"))
        .scalar()
    )
    prefixes = (substring(name, 1, _SAMPLE_BYTES) for name in ("url", "payload"))
    sample = sorted(
        payloads.where(id_hash <= max_hash)
        .select("page_id", *prefixes)
        .limit(max_pages)
        .collect()
    )
    records = [_record(date, *page, None, None) for page in sample]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, records, k=200, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return None


def _record(
    date: str, page_id, url: str, payload: bytes, original_id, original_url
) -> bytes:
    is_revisit = original_id not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(date, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _make_target_uri(page_id, url),
        "WARC-Page-ID": quote(str(page_id)),
        "WARC-Payload-Digest": warc_format.compute_labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(date, original_id, original_url),
            "WARC-Refers-To-Target-URI": _make_target_uri(original_id, original_url),
            "WARC-Refers-To-Date": date,
        }
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    return warc_format.encode_record(headers, block)


def _make_record_id(date: str, page_id, url: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {page_id} {url}')}>"


def _make_target_uri(page_id, url: str) -> str:
    return quote(url or f"urn:page:{page_id}", safe=_URI_SAFE_CHARS)
