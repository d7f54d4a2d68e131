import hashlib
import io
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard

from cohortfuse.llm.seekable import FrameReader, FrameWriter
from cohortfuse.llm.warc import fetch_records, read_archive, read_index, write_archive
from tests.llm.made_up import generate_text, table

NOON = datetime(2024, 5, 6, 12, tzinfo=UTC)
# All pages are synthetic. One payload mimics a WARC record, and one URL attempts header injection.
LARGE = "é" * 500
SMALL = "x" * 999
IMPOSTOR = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
PAGES = [
    *(
        (page_id, f"https://example.org/{page_id}", generate_text(page_id * 9, page_id))
        for page_id in range(10, 60)
    ),
    *(
        (page_id, f"https://example.org/copy/{page_id}", LARGE)
        for page_id in (1, 1, 2, 300, 300, None)
    ),
    (3, "https://example.org/small", SMALL),
    (4, "https://example.org/small", SMALL),
    (5, None, None),
    (6, "", ""),
    (7, "https://example.org/ü b\r\nWARC-Type: revisit", IMPOSTOR),
    (8, "https://example.org/long", generate_text(400_000, 8)),
]


def pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    write_archive(
        pages(spark, PAGES), str(archive_dir), NOON, frame_bytes=8000, bundle_bytes=6000
    )
    return archive_dir


def assert_records_match_pages(records_df):
    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        is_revisit = page_id in (1, 2)
        record = ("revisit", 300, None) if is_revisit else ("response", None, payload)
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record

    actual_df = records_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(
        build_expected_row(page_id, html) for page_id, _, html in PAGES
    )


def test_pages_round_trip_with_large_duplicates_as_revisit_records(spark, archive):
    records_df = read_archive(spark, str(archive))
    assert_records_match_pages(records_df)
    urls = dict(records_df.select("page_id", "url").collect())
    assert (urls[5], urls[6]) == ("about:blank", "about:blank")
    assert urls[7] == "https://example.org/%C3%BC%20b%0D%0AWARC-Type:%20revisit"


def test_deduplicates_payloads_without_broadcast_join(spark, no_broadcasts, tmp_path):
    write_archive(pages(spark, PAGES), str(tmp_path), NOON)
    assert_records_match_pages(read_archive(spark, str(tmp_path)))


def test_index_locates_records_in_standard_zstd_frames(spark, archive):
    index = (
        read_index(spark, str(archive)).orderBy("bundle", "frame", "offset").collect()
    )
    assert (
        len(index)
        > len({(row.bundle, row.frame) for row in index})
        > len({row.bundle for row in index})
        > 3
    )
    for bundle in archive.glob("bundles/*.warc.zst"):
        reader = FrameReader(pa.BufferReader(bundle.read_bytes()))
        records = []
        for row in (row for row in index if row.bundle == bundle.name):
            records.append(reader.read(row.frame)[row.offset : row.offset + row.length])
            assert records[-1].startswith(b"WARC/1.1\r\n") and records[-1].endswith(
                b"\r\n\r\n"
            )
            assert (
                f"WARC-Record-ID: <{row.record_id}>\r\nWARC-Date: 2024-05-06T12:00:00Z".encode()
                in records[-1]
            )
        zstd_reader = zstandard.ZstdDecompressor().stream_reader(
            bundle.read_bytes(), read_across_frames=True
        )
        assert zstd_reader.read() == b"".join(records)


def test_revisit_records_resolve_to_original_payloads(spark, archive):
    fetched_df = fetch_records(
        read_archive(spark, str(archive)), str(archive), record_id="refers_to_record"
    )
    assert {(row.page_id, row.payload) for row in fetched_df.collect()} == {
        (300, LARGE.encode())
    }


def test_corrupt_frame_fails_checksum_and_other_frames_remain_readable():
    stream = io.BytesIO()
    writer = FrameWriter(stream, level=3)
    assert [writer.add(b"first frame"), writer.add(b"second frame")] == [0, 1]
    writer.finish()
    # Simulate corruption by replacing bytes; frames this short are stored uncompressed.
    reader = FrameReader(pa.BufferReader(stream.getvalue().replace(b"first", b"worst")))
    assert reader.read(1) == b"second frame"
    with pytest.raises(ValueError, match="checksum"):
        reader.read(0)


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archive(pages(spark, []), str(tmp_path), NOON)
    assert read_archive(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_archive(pages(spark, []), str(tmp_path), NOON)
