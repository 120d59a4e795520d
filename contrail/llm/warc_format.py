"""Encoding and decoding of WARC 1.1 records and Zstandard-compressed WARC archives.

An archive may start with a skippable frame containing its dictionary, raw or compressed. Each record
is a separate frame, so records can be read independently and a corrupt one doesn't affect the rest.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import zstandard

# Magic numbers from RFC 8878, including the skippable one that WARC uses for the dictionary frame.
FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
SKIPPABLE_FRAME_MAGICS = range(0x184D2A50, 0x184D2A60)
EMPTY_FRAME = struct.pack("<II", SKIPPABLE_FRAME_MAGICS[0], 0)

VERSIONS = (b"WARC/1.0", b"WARC/1.1")
REQUIRED_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
MAX_DICTIONARY_BYTES = 8 << 20

_HEADER_TERMINATOR = b"\r\n\r\n"
_HEADER_FIELD_RE = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):[ \t]*(.*?)[ \t]*", re.DOTALL)
_LINE_FOLD_RE = re.compile(r"\r\n[ \t]+")
_CONTENT_LENGTH_RE = re.compile(r"[0-9]{1,18}")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_PARTIAL_RECORD_FIELDS = frozenset({"warc-truncated", "warc-segment-number"})
_RLE_BLOCK_TYPE = 1
_MAX_FRAME_HEADER_BYTES = 18


class FormatError(ValueError):
    """Raised when data violates the WARC or Zstandard format."""


@dataclass(frozen=True)
class Record:
    """The decoded frame at `offset`: `headers` (with lower-case names) and `payload`, or an `error`."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


class _ArchiveBuffer:
    """Streaming buffer over an archive's chunks. Retains only the bytes since the last `release`."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = iter(chunks)
        self._held = bytearray()
        self._origin = 0

    def reaches(self, end: int) -> bool:
        """Buffer up to offset `end` and return whether the archive has at least that many bytes."""
        while self._origin + len(self._held) < end:
            if (chunk := next(self._chunks, None)) is None:
                return False
            self._held += chunk
        return True

    def read(self, offset: int, size: int) -> bytes:
        """Read `size` bytes at `offset`, or fewer at the end of the archive."""
        self.reaches(offset + size)
        start = offset - self._origin
        return bytes(self._held[start : start + size])

    def number(self, offset: int, size: int) -> int:
        return int.from_bytes(self.read(offset, size), "little")

    def release(self, offset: int) -> None:
        """Discard the bytes before `offset`, which must already have been buffered."""
        del self._held[: offset - self._origin]
        self._origin = offset

    def next_frame(self, offset: int) -> int:
        """Return the offset of the first frame magic number at or after `offset`, or the archive's end."""
        while True:
            self.release(offset)
            if (index := self._held.find(FRAME_MAGIC)) >= 0:
                return offset + index
            end = offset + len(self._held)
            if not self.reaches(end + 1):
                return end
            offset = max(offset, end - len(FRAME_MAGIC) + 1)


def compute_labelled_digest(data: bytes) -> str:
    """Return the SHA-1 digest of `data` in the WARC header format, `sha1:<base32>`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the block's digest and length to the given headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": compute_labelled_digest(block),
        "Content-Length": len(block),
    }
    header_bytes = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items()
    ).encode()
    return b"".join(
        [VERSIONS[-1], header_bytes, _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]
    )


def decode_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse exactly one record into headers and payload, validating its fields, length and digests."""
    header_bytes, terminator, body = record.partition(_HEADER_TERMINATOR)
    version, _, header_lines = header_bytes.partition(b"\r\n")
    if version not in VERSIONS or not terminator:
        raise FormatError("no WARC header")
    headers = {}
    for line in _LINE_FOLD_RE.sub(" ", header_lines.decode(errors="replace")).split(
        "\r\n"
    ):
        if not (match := _HEADER_FIELD_RE.fullmatch(line)):
            raise FormatError("malformed header line")
        headers.setdefault(match[1].lower(), match[2])
    if missing := [name for name in REQUIRED_FIELDS if not headers.get(name)]:
        raise FormatError(f"missing {', '.join(missing)}")
    length = headers["content-length"]
    if (
        not _CONTENT_LENGTH_RE.fullmatch(length)
        or body[int(length) :] != _HEADER_TERMINATOR
    ):
        raise FormatError("Content-Length does not match the block")
    block = body[: int(length)]
    _check_digest(headers, "Block", block)
    http_headers, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = block.partition(_HEADER_TERMINATOR)
    # The digest covers the full decoded payload, so skip it for partial or transfer-encoded records.
    is_partial = headers[
        "warc-type"
    ] == "revisit" or not _PARTIAL_RECORD_FIELDS.isdisjoint(headers)
    if not is_partial and b"\r\ntransfer-encoding:" not in http_headers.lower():
        _check_digest(headers, "Payload", payload)
    return headers, payload


def encode_dictionary_frame(dictionary: bytes) -> bytes:
    """Encode a compression dictionary as the skippable frame that starts an archive."""
    compressed = zstandard.compress(dictionary)
    return struct.pack("<II", DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed


def decode_archive(chunks: Iterable[bytes], max_record_bytes: int) -> Iterator[Record]:
    """Yield every record in an archive. After a corrupt frame, reading resumes at the next one.

    Chunk boundaries may fall anywhere, and only the current frame is kept in memory.
    """
    archive = _ArchiveBuffer(chunks)
    try:
        decompressor, offset = _load_dictionary(archive)
    except (FormatError, zstandard.ZstdError) as error:
        yield Record(0, error=f"dictionary: {error}")
        return
    while archive.reaches(offset + 1):
        archive.release(offset)
        try:
            frame = _read_frame(archive, offset, max_record_bytes)
            is_record = frame.startswith(FRAME_MAGIC)
            content = is_record and _decompress(decompressor, frame, max_record_bytes)
        except (FormatError, zstandard.ZstdError) as error:
            yield Record(offset, error=f"frame: {error}")
            offset = archive.next_frame(offset + 1)
            continue
        if is_record:
            try:
                yield Record(offset, *decode_record(content))
            except FormatError as error:
                yield Record(offset, error=f"record: {error}")
        offset += len(frame)


def _load_dictionary(archive: _ArchiveBuffer) -> tuple[zstandard.ZstdDecompressor, int]:
    """Return a decompressor using the archive's dictionary, if any, and the offset where records start."""
    default_decompressor = zstandard.ZstdDecompressor()
    if archive.number(0, 4) != DICTIONARY_FRAME_MAGIC:
        return default_decompressor, 0
    frame = _read_frame(archive, 0, MAX_DICTIONARY_BYTES)
    content = frame[len(EMPTY_FRAME) :]
    if content.startswith(FRAME_MAGIC):
        content = _decompress(default_decompressor, content, MAX_DICTIONARY_BYTES)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content)), len(
        frame
    )


def _read_frame(archive: _ArchiveBuffer, offset: int, max_bytes: int) -> bytes:
    """Read the frame at `offset`, finding its end from the block headers without decompressing."""
    header = archive.read(offset, _MAX_FRAME_HEADER_BYTES)
    # Allow for frame and block header overhead, which makes incompressible content slightly larger.
    max_frame_bytes = max_bytes + max_bytes // 128 + 64
    if header.startswith(FRAME_MAGIC):
        length = zstandard.frame_header_size(header)
        is_last = False
        while (
            not is_last
            and length <= max_frame_bytes
            and archive.reaches(offset + length)
        ):
            block_header = archive.number(offset + length, 3)
            is_last = block_header & 1
            block_type = (block_header >> 1) & 3
            block_size = block_header >> 3
            length += 3 + (1 if block_type == _RLE_BLOCK_TYPE else block_size)
        length += 4 * zstandard.get_frame_parameters(header).has_checksum
    elif archive.number(offset, 4) in SKIPPABLE_FRAME_MAGICS:
        length = len(EMPTY_FRAME) + archive.number(offset + 4, 4)
    else:
        raise FormatError("no frame starts here")
    if length > max_frame_bytes:
        raise FormatError(f"more than {max_bytes} bytes")
    if not archive.reaches(offset + length):
        raise FormatError("cut off")
    return archive.read(offset, length)


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise FormatError(f"more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _check_digest(headers: Mapping[str, str], digest_type: str, data: bytes) -> None:
    algorithm, _, expected = (
        headers.get(f"warc-{digest_type.lower()}-digest", "").lower().partition(":")
    )
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, data).digest()
        encoded_digests = digest.hex(), base64.b32encode(
            digest
        ).decode().lower().rstrip("=")
        if expected.rstrip("=") not in encoded_digests:
            raise FormatError(
                f"WARC-{digest_type}-Digest does not match the {digest_type.lower()}"
            )
