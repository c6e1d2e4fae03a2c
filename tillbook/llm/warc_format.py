"""Serialization and parsing of Zstandard-compressed WARC files.

A file consists of an optional skippable frame containing a dictionary, followed by one frame per
record. See "The WARC Format 1.1" and "Zstandard Compression for WARC Files" (IIPC), and RFC 8878.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import zstandard

FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
EMPTY_SKIPPABLE_FRAME = b"\x50\x2a\x4d\x18\x00\x00\x00\x00"
BLANK_LINE = b"\r\n\r\n"

_SKIPPABLE_FRAME_PATTERN = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18(.{4})", re.DOTALL)
_SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
_FIELD_NAME_PATTERN = re.compile(r"[!#$%&'*+.^_`|~0-9A-Za-z-]+")
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
# Headers that must appear exactly once per record, and the patterns their values must match.
_REQUIRED_HEADERS = {
    "warc-type": re.compile(r"\S+"),
    "warc-record-id": re.compile(r"<\S+:\S+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?"),
    "content-length": re.compile(r"[0-9]{1,18}"),
}
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})\b", re.IGNORECASE
)


class WarcError(ValueError):
    """An archive or one of its records is corrupt."""


class WarcRecord(NamedTuple):
    """A parsed record, with lowercase ``headers`` keys and a ``payload`` without HTTP headers.

    A revisit record stores no payload; its size and digest are those it declares for the original.
    """

    headers: dict[str, str]
    payload: bytes
    payload_bytes: int | None
    payload_digest: str | None


class _ArchiveBuffer:
    """A lookahead buffer over an archive, positioned at ``offset``. Chunks are fetched lazily."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = filter(None, chunks)
        self._held = bytearray()
        self.offset = 0

    def peek(self, start: int, count: int) -> bytes:
        self.holds(start + count)
        return bytes(self._held[start : start + count])

    def holds(self, count: int) -> bool:
        while len(self._held) < count and (chunk := next(self._chunks, None)):
            self._held += chunk
        return len(self._held) >= count

    def skip(self, count: int) -> None:
        del self._held[:count]
        self.offset += count

    def skip_to(self, marker: bytes) -> None:
        """Advance to the next ``marker``, or to the end of the archive if there is none."""
        while self.holds(len(marker)) and marker not in self._held:
            self.skip(len(self._held) - len(marker) + 1)
        self.skip(self._held.index(marker) if marker in self._held else len(self._held))


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting any ``headers`` whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = (
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [f"WARC/1.1{''.join(lines)}".encode(), BLANK_LINE, block, BLANK_LINE]
    )


def build_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.compress(dictionary)
    return DICTIONARY_MAGIC + struct.pack("<I", len(compressed)) + compressed


def read_archive(
    chunks: Iterable[bytes], max_bytes: int
) -> Iterator[tuple[int, WarcRecord | WarcError]]:
    """Yield each frame's offset with its parsed record, or with an error if it is corrupt.

    ``chunks`` may have arbitrary boundaries, and only the current frame is buffered. After a
    corrupt frame, reading resumes at the next one. ``max_bytes`` limits both the compressed and the
    decompressed size of a frame.
    """
    buffer = _ArchiveBuffer(chunks)
    try:
        decompressor = _build_decompressor(buffer, max_bytes)
    except (WarcError, zstandard.ZstdError) as error:
        yield 0, WarcError(f"unreadable dictionary: {error}")
        return
    while buffer.holds(1):
        offset = buffer.offset
        try:
            if length := _skippable_length(buffer, max_bytes):
                buffer.skip(length)
                continue
            length = _frame_length(buffer, max_bytes)
            raw = _decompress_frame(decompressor, buffer.peek(0, length), max_bytes)
        except (WarcError, zstandard.ZstdError) as error:
            yield offset, WarcError(f"unreadable frame: {error}")
            buffer.skip(1)
            buffer.skip_to(FRAME_MAGIC)
            continue
        buffer.skip(length)
        try:
            yield offset, parse_record(raw)
        except WarcError as error:
            yield offset, error


def parse_record(raw: bytes) -> WarcRecord:
    """Parse a single record from ``raw``, validating its headers, length and digests."""
    raw_headers, _, rest = raw.partition(BLANK_LINE)
    headers = _parse_headers(raw_headers)
    length = int(headers["content-length"])
    if rest[length:] != BLANK_LINE:
        raise WarcError(f"the record does not end after its Content-Length of {length}")
    block = payload = rest[:length]
    _check_digest(headers, "warc-block-digest", block)

    http_headers = b""
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = block.partition(BLANK_LINE)
    if headers["warc-type"] == "revisit":
        length_match = _CONTENT_LENGTH_PATTERN.search(http_headers)
        algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
        size = int(length_match[1]) if length_match else None
        return WarcRecord(
            headers, payload, size, digest if algorithm == "sha1" else None
        )
    if headers.keys().isdisjoint(("warc-truncated", "warc-segment-number")):
        _check_digest(headers, "warc-payload-digest", payload)
    return WarcRecord(headers, payload, len(payload), sha1_base32(payload))


def _parse_headers(raw: bytes) -> dict[str, str]:
    version, *lines = _HEADER_FOLD_PATTERN.sub(" ", raw.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in _SUPPORTED_VERSIONS:
        raise WarcError(f"unknown version line {version[:20]!r}")
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon or not _FIELD_NAME_PATTERN.fullmatch(name):
            raise WarcError(f"malformed header line {line[:40]!r}")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    for name, pattern in _REQUIRED_HEADERS.items():
        if not pattern.fullmatch(headers.get(name, "")):
            raise WarcError(f"missing or malformed {name}")
    return headers


def _check_digest(headers: dict[str, str], name: str, data: bytes) -> None:
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        base32 = base64.b32encode(digest).decode().lower().rstrip("=")
        if expected.rstrip("=") not in (base32, digest.hex()):
            raise WarcError(f"the content does not match its {name}")


def _build_decompressor(
    buffer: _ArchiveBuffer, max_bytes: int
) -> zstandard.ZstdDecompressor:
    default_decompressor = zstandard.ZstdDecompressor()
    if buffer.peek(0, 4) != DICTIONARY_MAGIC:
        return default_decompressor
    _require_bytes(buffer, 8, max_bytes)
    dictionary = buffer.peek(8, _skippable_length(buffer, max_bytes) - 8)
    if dictionary.startswith(FRAME_MAGIC):
        dictionary = _decompress_frame(default_decompressor, dictionary, max_bytes)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _skippable_length(buffer: _ArchiveBuffer, max_bytes: int) -> int:
    """Return the length of the next frame if it is skippable, otherwise 0."""
    header = _SKIPPABLE_FRAME_PATTERN.match(buffer.peek(0, 8))
    length = 8 + int.from_bytes(header[1], "little") if header else 0
    _require_bytes(buffer, length, max_bytes)
    return length


def _frame_length(buffer: _ArchiveBuffer, max_bytes: int) -> int:
    """Compute the length of the next frame from its block headers."""
    header = buffer.peek(0, 18)
    if not header.startswith(FRAME_MAGIC):
        raise WarcError("it has no Zstandard magic number")
    length = zstandard.frame_header_size(header)
    is_last = False
    while not is_last:
        _require_bytes(buffer, length + 3, max_bytes)
        block_header = int.from_bytes(buffer.peek(length, 3), "little")
        is_last = block_header & 1
        is_rle = (block_header >> 1) & 3 == 1
        length += 3 + (1 if is_rle else block_header >> 3)
    length += 4 * zstandard.get_frame_parameters(header).has_checksum
    _require_bytes(buffer, length, max_bytes)
    return length


def _require_bytes(buffer: _ArchiveBuffer, length: int, max_bytes: int) -> None:
    if length > max_bytes:
        raise WarcError(f"it holds more than {max_bytes} bytes")
    if not buffer.holds(length):
        raise WarcError("it is cut off")


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise WarcError(f"it holds more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)
