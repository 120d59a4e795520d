"""Tests for WARC round trips and deliberately corrupted archives. All pages are synthetic."""

import io
import random
import struct
import tracemalloc

import pytest
import zstandard

from contrail.llm import warc_format
from contrail.llm.warc import read_archives, write_archives
from tests.llm.texts import random_text, with_conflicting_columns
from tests.rows import make_df, session_setting

PAGES_SCHEMA = "page_id long, url string, html string"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2025-01-01T00:00:00Z",
}
VALID_RECORD = warc_format.encode_record(HEADERS, b"good")


def page(number):
    return (
        number,
        f"https://example.org/{number}",
        f"<html><p>{random_text(number, 100)}</p></html>",
    )


def decoded(archive, limit=1000):
    """Return each record's error or payload, asserting that bulk and bytewise decoding agree."""
    records = list(warc_format.decode_archive([archive], limit))
    assert (
        list(warc_format.decode_archive((bytes([byte]) for byte in archive), limit))
        == records
    )
    return [record.error or record.payload for record in records]


def compress_records(*records):
    return b"".join(
        map(zstandard.ZstdCompressor(write_checksum=True).compress, records)
    )


def test_round_trip_with_revisits_and_edge_case_rows(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [page(n) for n in range(300)] + [
        page(0),
        (None, "u", "no id"),
        (310, None, None),
    ]
    rows += [(n, f"u{n}", large_html) for n in (301, 303, 302)] + [
        (n, "", small_html) for n in (304, 305)
    ]
    rows += [
        (306, "a b\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\0"),
        (307, "u", random_text(1, 300_000)),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, rows, PAGES_SCHEMA), "original_id"
    ).repartition(2)
    write_archives(pages_df, str(tmp_path), archive_bytes=30_000)

    records = read_archives(spark, str(tmp_path)).collect()
    assert not any(record.error for record in records)
    records_by_page = {
        int(record.headers["warc-page-id"]): record for record in records
    }
    actual = sorted(
        (int(r.headers["warc-page-id"]), r.record_type, r.payload) for r in records
    )
    assert actual == sorted(
        (
            (n, "revisit", b"")
            if n in (301, 302)
            else (n, "response", (html or "").encode())
        )
        for n, _, html in rows
        if n is not None
    )
    assert (
        records_by_page[301].headers["warc-refers-to"] == records_by_page[303].record_id
    )
    assert (
        records_by_page[306].headers["warc-target-uri"] == "a%20b%0D%0AWARC-Type:%20x"
    )
    assert records_by_page[310].headers["warc-target-uri"] == "urn:page:310"

    # Any Zstandard reader can read the same records when given the dictionary.
    archives = [path.read_bytes() for path in tmp_path.glob("*.warc.zst")]
    date_header_count = 0
    assert len(archives) > 2
    for archive in archives:
        magic, size = struct.unpack_from("<II", archive)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + size])
        )
        reader = zstandard.ZstdDecompressor(dictionary).stream_reader
        decompressed = reader(io.BytesIO(archive), read_across_frames=True).read()
        date_header_count += decompressed.count(b"WARC-Date: ")
    assert date_header_count == len(records)


@pytest.mark.parametrize("count", [0, 1])
def test_round_trip_with_too_few_pages_to_train_dictionary(spark, tmp_path, count):
    write_archives(make_df(spark, map(page, range(count)), PAGES_SCHEMA), str(tmp_path))
    records = read_archives(spark, str(tmp_path)).collect()
    assert [record.error for record in records] == [None] * count


def test_rejects_non_empty_output_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_archives(make_df(spark, [page(1)], PAGES_SCHEMA), str(tmp_path))


@pytest.mark.parametrize(
    "old, new, complaint",
    [
        (b"WARC/1.1", b"HTTP/1.1", "no WARC header"),
        (b"WARC-Date:", b"WARC-Date", "malformed"),
        (b"WARC-Type", b"Kind", "missing warc-type"),
        (b"Length: 4", b"Length: 3", "Content-Length"),
        (b"Length: 4", b"Length: 5", "Content-Length"),
        (b"Length: 4", b"Length: -4", "Content-Length"),
        (b"good\r\n\r\n", b"good\r\n\r\n" + VALID_RECORD, "Content-Length"),
        (b"good", b"evil", "Digest"),
        (b"good", b"x" * 2000, "more than"),
    ],
    ids=range(9),
)
def test_reports_invalid_record_and_reads_adjacent_records(old, new, complaint):
    before, error, after = decoded(
        compress_records(VALID_RECORD, VALID_RECORD.replace(old, new), VALID_RECORD)
    )
    assert before == after == b"good" and complaint in error


def test_validates_payload_digest_unless_truncated():
    headers = HEADERS | {
        "WARC-Payload-Digest": warc_format.compute_labelled_digest(b"whole")
    }
    cases = [({}, b"whole"), ({}, b"who"), ({"WARC-Truncated": "length"}, b"who")]
    records = (
        warc_format.encode_record(headers | extra_headers, block)
        for extra_headers, block in cases
    )
    complete, error, truncated = decoded(compress_records(*records))
    assert (complete, truncated) == (
        b"whole",
        b"who",
    ) and "WARC-Payload-Digest" in error


def test_reports_corrupt_frames():
    frame = compress_records(VALID_RECORD)
    bit_flipped = frame[:30] + bytes([frame[30] ^ 1]) + frame[31:]
    for corrupt_frame in (bit_flipped, frame[:40], b"junk"):
        before, error, after = decoded(frame + corrupt_frame + frame)
        assert before == after == b"good" and error.startswith("frame")
    assert all(
        decoded(frame[:size])[0].startswith("frame") for size in range(1, len(frame))
    )
    assert decoded(warc_format.encode_dictionary_frame(b"words")[:-1])[0].startswith(
        "dictionary"
    )


def test_handles_uncompressed_dictionary_folded_headers_and_unknown_skippable_frames():
    samples = [
        warc_format.encode_record(HEADERS, random_text(n, 50).encode())
        for n in range(200)
    ]
    dictionary = zstandard.train_dictionary(2000, samples)
    dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    record = compressor.compress(
        VALID_RECORD.replace(b"WARC-Type: ", b"warc-type:\r\n\t")
    )
    skippable_frame = struct.pack("<II", 0x184D2A51, 4) + warc_format.FRAME_MAGIC
    assert decoded(dictionary_frame + record + skippable_frame + record) == [
        b"good",
        b"good",
    ]
    assert decoded(record)[0].startswith("frame")


def test_streaming_preserves_arbitrary_file_bytes(spark, tmp_path):
    rng = random.Random(1)
    magic = warc_format.FRAME_MAGIC
    frame = compress_records(VALID_RECORD)
    # Random bytes are incompressible, so the embedded magic numbers also appear inside the frames.
    random_blocks = [
        magic.join(rng.randbytes(rng.randrange(3000)) for _ in range(3))
        for _ in range(300)
    ]
    large_archive = compress_records(
        *(warc_format.encode_record(HEADERS, block) for block in random_blocks)
    )
    assert large_archive.count(magic) > len(random_blocks)
    archives = [
        large_archive,
        b"",
        b"junk\r\n" + frame,
        magic * 2 + frame,
        frame + b"(" + frame,
    ]
    archives += [frame + frame[:size] for size in range(1, 7)]
    for index, archive in enumerate(archives):
        (tmp_path / f"{index:02}.warc.zst").write_bytes(archive)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "50000"):
        rows = read_archives(spark, str(tmp_path)).collect()
    actual = [(int(r.archive[-11:-9]), r.offset, r.payload, r.error) for r in rows]
    assert [payload for index, _, payload, _ in actual if index == 0] == random_blocks
    assert sorted(actual) == [
        (index, record.offset, record.payload, record.error)
        for index, archive in enumerate(archives)
        for record in warc_format.decode_archive([archive], 256 << 20)
    ]


def test_memory_does_not_grow_with_archive_size():
    frame = compress_records(
        warc_format.encode_record(HEADERS, random.Random(2).randbytes(50_000))
    )
    oversized_frame_header = struct.pack("<II", 0x184D2A51, 2**32 - 1)
    chunks = [frame] * 500 + [oversized_frame_header] + [bytes(50_000)] * 500 + [frame]
    tracemalloc.start()
    errors = [record.error for record in warc_format.decode_archive(chunks, 100_000)]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert errors == [None] * 500 + ["frame: more than 100000 bytes", None]
    assert peak_bytes < 2 << 20
