import base64
import hashlib
import random
import struct
from itertools import accumulate, islice, repeat

import pytest
import zstandard

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    run_reference_sql,
    table,
    with_conflicting_columns,
)
from tests.support import make_large_scale_session, to_multiset, rows
from tillbook.llm.queries import archive_round_trip
from tillbook.llm.warc import read_warc, write_warc
from tillbook.llm.warc_format import FRAME_MAGIC, WarcError, format_record, read_archive
from tillbook.storage.folders import Folder

PAGE_SCHEMA = "page_id long, url string, html string"
MAX_RECORD_BYTES = 1 << 20
# A handwritten WARC record. All corrupt variants below are synthetic.
VALID_RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:test:1>\r\n"
    b"WARC-Date: 2024-05-06T07:08:09Z\r\nNote: folded\r\n\tline\r\n"
    b"WARC-Block-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)
VALID_FRAME = zstandard.ZstdCompressor(write_checksum=True).compress(VALID_RECORD)


def read_payloads_or_errors(data):
    """Return each frame's payload or error message, asserting that input chunking has no effect."""
    single_chunk_results, bytewise_results = (
        [
            (offset, str(record) if isinstance(record, WarcError) else record.payload)
            for offset, record in read_archive(chunks, MAX_RECORD_BYTES)
        ]
        for chunks in ([data], [bytes([byte]) for byte in data])
    )
    assert single_chunk_results == bytewise_results
    return [result for _, result in single_chunk_results]


def frame_of(payload):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:test:2>",
        "WARC-Date": "2024",
    }
    return zstandard.compress(format_record(headers, payload))


def round_trip(pages, output_dir, **write_options):
    write_warc(pages, Folder(pages.sparkSession, output_dir), **write_options)
    return read_warc(pages.sparkSession, str(output_dir), strict=True).collect()


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_loads_compressed_and_uncompressed_dictionaries(pack):
    samples = [VALID_RECORD + generate_text(seed).encode() for seed in range(50)]
    dictionary = zstandard.train_dictionary(2000, samples)
    dictionary_bytes = pack(dictionary.as_bytes())
    dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary_bytes)) + dictionary_bytes
    )
    frame = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress(VALID_RECORD)
    extension_frame = struct.pack("<II", 0x184D2A51, 3) + b"abc"
    (first_offset, record), (second_offset, _) = read_archive(
        [dictionary_frame, frame, b"", extension_frame, frame], MAX_RECORD_BYTES
    )
    assert (first_offset, second_offset) == (
        len(dictionary_frame),
        len(dictionary_frame + frame + extension_frame),
    )
    assert (record.payload, record.headers["note"]) == (b"hello", "folded line")
    assert "unreadable frame" in read_payloads_or_errors(frame)[0]
    assert read_payloads_or_errors(dictionary_frame[:-1]) == [
        "unreadable dictionary: it is cut off"
    ]


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"WARC/1.0", b"HTTP/1.0", "unknown version"),
        (b"Length: 5", b"Length: 4", "Content-Length of 4"),
        (b"Length: 5", b"Length: 50", "Content-Length of 50"),
        (b"Length: 5", b"Length: -5", "malformed content-length"),
        (b"Length: 5", b"Length: 5\r\nContent-Length: 5", "malformed content-length"),
        (b"WARC-Date", b"Some-Date", "malformed warc-date"),
        (b"<urn:test:1>", b"one", "malformed warc-record-id"),
        (b"Note:", b"Note", "malformed header line"),
        (b"hello", b"jello", "warc-block-digest"),
        (VALID_RECORD, VALID_RECORD + VALID_RECORD, "Content-Length of 5"),
        (VALID_RECORD, b"x" * (MAX_RECORD_BYTES + 1), "holds more than"),
    ],
    ids=lambda value: value[:20],
)
def test_reports_corrupt_record_and_reads_adjacent_records(old, new, complaint):
    previous_payload, error, next_payload = read_payloads_or_errors(
        VALID_FRAME + zstandard.compress(VALID_RECORD.replace(old, new)) + VALID_FRAME
    )
    assert previous_payload == next_payload == b"hello"
    assert complaint in error


def test_detects_flipped_byte_or_truncation_and_resumes_at_next_record():
    for offset in range(1, len(VALID_FRAME)):
        flipped_frame = (
            VALID_FRAME[:offset]
            + bytes([VALID_FRAME[offset] ^ 0xFF])
            + VALID_FRAME[offset + 1 :]
        )
        for corrupt_frame in (flipped_frame, VALID_FRAME[:offset]):
            error, next_payload = read_payloads_or_errors(corrupt_frame + VALID_FRAME)
            assert "unreadable frame" in error
            assert next_payload == b"hello"


def test_corrupt_frame_yields_error_row_or_raises_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(VALID_FRAME + VALID_FRAME[:-9])
    (tmp_path / "empty.warc.zst").touch()
    actual = rows(read_warc(spark, str(tmp_path)).select("offset", "payload", "error"))
    assert actual == [
        (0, b"hello", None),
        (len(VALID_FRAME), None, "unreadable frame: it is cut off"),
    ]
    with pytest.raises(Exception, match=f"cut.warc.zst at byte {len(VALID_FRAME)}"):
        read_warc(spark, str(tmp_path), strict=True).collect()


def test_streams_records_lazily():
    infinite_stream = read_archive(repeat(VALID_FRAME), MAX_RECORD_BYTES)
    assert [offset for offset, _ in islice(infinite_stream, 3)] == [
        0,
        len(VALID_FRAME),
        2 * len(VALID_FRAME),
    ]


def test_magic_numbers_in_payload_are_not_record_boundaries(spark, tmp_path):
    # Random bytes are incompressible, so the embedded frames and magic numbers are stored verbatim.
    rng = random.Random(3)
    markers = [
        VALID_FRAME,
        FRAME_MAGIC * 2,
        FRAME_MAGIC[:3],
        FRAME_MAGIC[:1] + FRAME_MAGIC,
    ] * 99
    payloads = [
        rng.randbytes(9000) + marker + rng.randbytes(n)
        for n, marker in enumerate(markers)
    ]
    frames = list(map(frame_of, payloads))
    assert VALID_FRAME in frames[0]
    (tmp_path / "nested.warc.zst").write_bytes(b"".join(frames) + FRAME_MAGIC)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    *valid_rows, error_row = rows(
        read_warc(session, str(tmp_path)).select("offset", "payload", "error")
    )
    *offsets, end_offset = accumulate(map(len, frames), initial=0)
    assert valid_rows == list(zip(offsets, payloads, repeat(None)))
    assert error_row[:2] == (end_offset, None)


def test_archives_are_size_bounded_and_readable_by_standard_zstd_reader(
    spark, tmp_path
):
    page_rows = [
        (i, f"https://example.org/{i}", generate_text(i, 200)) for i in range(400)
    ]
    pages = table(spark, page_rows, PAGE_SCHEMA).coalesce(1)
    records = round_trip(pages, tmp_path / "crawl", archive_bytes=60_000)
    assert sorted(row.payload for row in records) == sorted(
        html.encode() for *_, html in page_rows
    )
    archives = [
        path.read_bytes() for path in sorted((tmp_path / "crawl").glob("*.warc.zst"))
    ]
    assert len(archives) > 3
    assert max(map(len, archives)) < 62_000
    magic, dictionary_size = struct.unpack_from("<II", archives[0])
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archives[0][8 : 8 + dictionary_size])
    )
    decompressor = zstandard.ZstdDecompressor(dictionary)
    decompressed = decompressor.stream_reader(
        archives[0][8 + dictionary_size :], read_across_frames=True
    ).read()
    assert magic == 0x184D2A5D
    assert decompressed.startswith(b"WARC/1.1\r\nWARC-Type: response")
    assert decompressed.endswith(b"\r\n\r\n")


def test_deduplicates_hot_payload_but_not_payloads_below_min_revisit_bytes(
    spark, tmp_path
):
    page_rows = [
        (i, f"https://example.org/{i}", "tiny" if i < 3 else "x" * 5)
        for i in range(300)
    ]
    pages = table(make_large_scale_session(spark), page_rows, PAGE_SCHEMA)
    records = round_trip(pages, tmp_path / "crawl", min_revisit_bytes=5)
    records.sort(key=lambda row: int(row.headers["page-id"]))
    assert [row.headers["warc-type"] for row in records] == ["response"] * 4 + [
        "revisit"
    ] * 296
    original = records[3]
    assert {
        (
            row.headers["warc-refers-to"],
            row.payload,
            row.payload_bytes,
            row.payload_digest,
        )
        for row in records[4:]
    } == {(original.headers["warc-record-id"], b"", 5, original.payload_digest)}


def test_handles_edge_case_rows(spark, tmp_path):
    html_bodies = [*EDGE_CASE_TEXTS, VALID_RECORD.decode(), generate_text(1, 400_000)]
    page_rows = [(i, None, html) for i, html in enumerate(html_bodies)]
    page_rows += [
        *[(20, "http://é.example/a b\r\nWARC-Type: x", "twice")] * 2,
        (None, "", "twice"),
    ]
    pages = with_conflicting_columns(
        table(spark, page_rows, PAGE_SCHEMA), "payload", "content", "original"
    )
    records = round_trip(pages, tmp_path / "crawl")

    def build_expected_record(page_id, html):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return str(page_id), "revisit" if page_id == 1 else "response", payload, digest

    assert to_multiset(
        (
            str(row.headers.get("page-id")),
            row.headers["warc-type"],
            row.payload,
            row.payload_digest,
        )
        for row in records
    ) == to_multiset(
        build_expected_record(page_id, html) for page_id, _, html in page_rows
    )
    assert {row.headers["warc-target-uri"] for row in records} == {
        "about:blank",
        "http://%C3%A9.example/a%20b%0D%0AWARC-Type:%20x",
    }


def test_handles_empty_table(spark, tmp_path):
    assert round_trip(table(spark, [], PAGE_SCHEMA), tmp_path / "crawl") == []


def test_archive_round_trip_matches_reference_sql(spark, data_dir):
    corpus_dir = data_dir / "sf0.1"
    assert to_multiset(archive_round_trip(spark, corpus_dir)) == to_multiset(
        run_reference_sql(corpus_dir, "archive_round_trip")
    )
