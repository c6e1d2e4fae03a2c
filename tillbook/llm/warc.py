"""Read and write ``.warc.zst`` web archives on any file system that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.warc_format import (
    EMPTY_SKIPPABLE_FRAME,
    FRAME_MAGIC,
    WarcError,
    build_dictionary_frame,
    format_record,
    read_archive,
    sha1_base32,
)
from tillbook.operators.skew import lookup
from tillbook.storage.folders import Folder
from tillbook.storage.publish import materialize, staged

WARC_SUFFIX = ".warc.zst"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)
# These options make Spark's text reader stream an archive's raw bytes, roughly one row per frame.
# Otherwise it would decompress the file based on its extension, without the required dictionary.
_PASSTHROUGH_CODEC_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": WARC_SUFFIX,
    # The same setting under its name in the shaded Hadoop client bundled with Spark.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": WARC_SUFFIX,
    "pathGlobFilter": f"*{WARC_SUFFIX}",
    "lineSep": FRAME_MAGIC.decode("iso-8859-1"),
    "encoding": "iso-8859-1",
}
_BATCH_BYTES = 8 << 20
_TRAINING_BYTES = 1 << 20
_DICTIONARY_BYTES = 32 << 10


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = False,
    payloads: bool = True,
    max_record_bytes: int = 1 << 30,
) -> DataFrame:
    """Read the archives at ``path`` into one row per record, with its ``archive`` and ``offset``.

    A valid record has ``headers`` keyed by lowercase name, ``payload`` (unless ``payloads`` is
    false), ``payload_bytes``, and ``payload_digest``, a base32 SHA-1. A corrupt record has only an
    ``error``, or fails the job if ``strict`` is set. Empty files and directories produce no rows.

    Each archive is streamed through a single task in batches of frames, so it can be of any size.
    """
    raw_df = spark.read.options(**_PASSTHROUGH_CODEC_OPTIONS).format("text").load(path)
    fragment = F.col("value").cast("binary")
    fragments = raw_df.select("_metadata.file_path", "_metadata.file_size", fragment)
    read_partition = partial(_read, strict, payloads, max_record_bytes)
    return fragments.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def write_warc(
    pages: DataFrame,
    target: Folder,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 16 << 20,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to size-limited archives.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    ID is written as a response record and the rest as revisit records that refer to it. The IDs are
    stored in the ``Page-ID`` and ``Refers-To-Page-ID`` headers. Records are timestamped with
    ``captured_at``, which defaults to the current time.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and a page with a null
    ID is always a response. Duplicate rows each get a record. A large page is never truncated, even
    if its archive exceeds the size limit. Empty input produces a directory with no records. Other
    columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    payload_df = pages.select("page_id", "url", payload.alias("payload"))
    can_deduplicate = F.col("page_id").isNotNull() & (
        F.length("payload") >= min_revisit_bytes
    )
    # Deduplicate on SHA-256. SHA-1 collisions can be crafted, so it is only used to label payloads.
    hashed_df = payload_df.withColumn(
        "content", F.when(can_deduplicate, F.sha2("payload", 256))
    )
    originals = materialize(
        hashed_df.groupBy("content")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.count("content").alias("pages"),
        )
        .where(F.col("pages") > 1)
    )
    joined_df = lookup(hashed_df, originals, "content").select(
        *payload_df.columns, "original"
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    archives = joined_df.mapInArrow(
        partial(_write, date, archive_bytes), "archive binary"
    )

    # Spark's text writer passes bytes through and commits each task once, even after a retry. It
    # requires a line separator, so use an empty skippable frame, which readers ignore.
    writer = archives.select(F.col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    with staged(target) as staging_path:
        writer.text(
            staging_path, compression="none", lineSep=EMPTY_SKIPPABLE_FRAME.decode()
        )
        folder = Folder(target.spark, staging_path)
        for name in folder.children():
            if name.endswith(".txt"):
                (folder / name).rename(
                    folder / (name.removesuffix(".txt") + WARC_SUFFIX)
                )


def _read(
    strict: bool, payloads: bool, max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for archive, chunks in _iter_archives(batches):
        for offset, record in read_archive(chunks, max_bytes):
            row = {"archive": archive, "offset": offset}
            if not isinstance(record, WarcError):
                row |= (
                    record._asdict()
                    if payloads
                    else record._replace(payload=None)._asdict()
                )
            elif strict:
                raise WarcError(f"{archive} at byte {offset}: {record}")
            else:
                row["error"] = str(record)
            rows.append(row)
            buffered_bytes += 1024 + len(row.get("payload") or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _iter_archives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Group (path, size, fragment) rows by archive and yield each path with its byte chunks."""
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for (path, size), archive_rows in groupby(rows, key=lambda row: row[:2]):
        yield path, _restore_frame_magic(
            (fragment for *_, fragment in archive_rows), size
        )


def _restore_frame_magic(fragments: Iterator[bytes], size: int) -> Iterator[bytes]:
    """Restore the magic numbers stripped as line separators from a file of ``size`` bytes."""
    for fragment in fragments:
        chunk = (fragment + FRAME_MAGIC)[:size]
        size -= len(chunk)
        yield chunk


def _write(
    date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per archive, each compressed with a dictionary trained on its first records."""
    records = (_record(date, **page) for batch in batches for page in batch.to_pylist())
    while training_records := _take_chunks(
        records, min(_TRAINING_BYTES, archive_bytes)
    ):
        dictionary = _train_dictionary(training_records)
        compress = zstandard.ZstdCompressor(
            dict_data=dictionary, write_checksum=True
        ).compress
        frames = [build_dictionary_frame(dictionary.as_bytes())] if dictionary else []
        frames += map(compress, training_records)
        frames += _take_chunks(
            map(compress, records), archive_bytes - sum(map(len, frames))
        )
        yield pa.record_batch({"archive": [b"".join(frames)]})


def _take_chunks(chunks: Iterator[bytes], size: int) -> list[bytes]:
    """Consume chunks until they total at least ``size`` bytes or the iterator is exhausted."""
    taken = []
    while size > 0 and (chunk := next(chunks, None)):
        taken.append(chunk)
        size -= len(chunk)
    return taken


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train the optional compression dictionary, or return None if there are too few records."""
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, records, k=256, d=8)
    except zstandard.ZstdError:
        return None


def _record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    digest = sha1_base32(payload)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(date, digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    if original is None or original["page_id"] == page_id:
        return format_record(headers, http_headers + payload)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, digest, **original),
        "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return format_record(headers, http_headers)


def _record_id(date: str, digest: str, page_id: int | None, url: str | None) -> str:
    """Build a deterministic ID, so that a revisit in another task can reference its response."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {date} {digest}').urn}>"


def _escape_uri(url: str | None) -> str:
    """Percent-encode the URL to prevent header injection."""
    return quote(url, safe="%/:?#[]@!$&'()*+,;=") if url else "about:blank"
