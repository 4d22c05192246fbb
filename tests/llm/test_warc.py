import gzip
import zlib
from itertools import chain, islice, repeat
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rowferry.jobs import get_reference_sql
from rowferry.llm import warc_records
from rowferry.llm.queries import archive_round_trip
from rowferry.llm.warc import (
    ArchiveLayout,
    read_captures,
    summarize_captures,
    write_archives,
)
from tests.llm.support import sha256
from tests.support import to_multiset, losing_shuffle_files, run_sql

PAGES_SCHEMA = "page_id bigint, url string, html string"
DATE = "2020-01-01T00:00:00Z"


def build_segmented_records(page_id, html="<p>made up</p>" * 20):
    capture = warc_records.build_capture_fields(page_id, "http://example.org/", DATE)
    return list(
        warc_records.build_response_records(
            capture, sha256(html), html.encode(), 50, 120
        )
    )


def test_round_trip_matches_reference_sql(spark, corpus_dir):
    columns, expected = run_sql(corpus_dir, get_reference_sql(archive_round_trip))
    report_df = archive_round_trip(spark, corpus_dir)
    assert report_df.columns == columns and to_multiset(report_df) == to_multiset(
        expected
    )


def test_round_trip_recovers_from_shuffle_file_loss(spark, corpus_dir, no_broadcast):
    _, expected = run_sql(corpus_dir, get_reference_sql(archive_round_trip))
    with losing_shuffle_files(spark):
        assert to_multiset(archive_round_trip(spark, corpus_dir)) == to_multiset(
            expected
        )


def test_reassembles_segments_across_files(spark, frame, work, either_join):
    # Synthetic payloads that mimic record framing or are near the revisit size threshold.
    framing_html = "é\0\r\n0\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n😀" * 20
    long_html = "😀 long" * 5000
    threshold_html = "é" * 50
    short_html = "x" * 99
    pages = [
        (5, framing_html, 3),
        (3, framing_html, None),
        (3, framing_html, None),
        (None, framing_html, 3),
        (1, long_html, None),
    ]
    pages += [
        (6, threshold_html, None),
        (7, threshold_html, 6),
        (8, short_html, None),
        (9, short_html, None),
    ]
    pages += [(10, None, None), (11, "", None), (None, "alone" * 99, None)]
    urls = [None, "http://example.org/é\r\nWARC-Type: forged"] * len(pages)
    pages_df = frame(
        PAGES_SCHEMA,
        [(page_id, url, html) for (page_id, html, _), url in zip(pages, urls)],
    )
    layout = ArchiveLayout(chunk_bytes=7, segment_bytes=301, records_per_file=40)
    write_archives(pages_df.withColumn("digest", F.lit(0)), f"{work}/out", layout)

    captures_df = read_captures(spark, f"{work}/out")
    expected_payloads = [
        (page_id, None if original_id else (html or "").encode())
        for page_id, html, original_id in pages
    ]
    assert to_multiset(captures_df.select("page_id", "payload")) == to_multiset(
        expected_payloads
    )

    def build_expected_summary(page_id, html, original_id):
        record_type = "revisit" if original_id else "response"
        return (
            page_id,
            len((html or "").encode()),
            sha256(html or ""),
            record_type,
            original_id,
            None,
        )

    assert to_multiset(summarize_captures(captures_df)) == to_multiset(
        build_expected_summary(*page) for page in pages
    )
    archives = [path.read_bytes() for path in Path(work, "out").glob("*.warc.gz")]
    assert len(archives) > 5 and b"\nWARC-Type: forged" not in b"".join(
        map(gzip.decompress, archives)
    )
    first_member = zlib.decompressobj(wbits=31).decompress(max(archives, key=len))
    assert len(list(warc_records.parse_archive([first_member]))) == 1


def test_reports_corrupt_records_without_affecting_valid_records(spark, tmp_path):
    # These records are intentionally corrupted.
    capture = warc_records.build_capture_fields(8, None, DATE)
    records = [
        *reversed(build_segmented_records(1)),
        build_segmented_records(1)[2],
        *build_segmented_records(2)[:-1],
        *build_segmented_records(3)[:1] + build_segmented_records(3)[2:],
        *build_segmented_records(4)[1:],
        *(
            record.replace(b"Total-Length: 4", b"Total-Length: 5")
            for record in build_segmented_records(5)
        ),
        *(
            record.replace(b"\r\n32\r\n", b"\r\n31\r\n")
            for record in build_segmented_records(6)
        ),
        *(record.replace(b"made", b"fake") for record in build_segmented_records(7)),
        warc_records.build_revisit_record(capture, sha256("gone"), 99),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(
            b"".join(build_segmented_records(9)) + build_segmented_records(10)[0][:-9]
        )
    )
    summaries = summarize_captures(read_captures(spark, str(tmp_path))).collect()
    assert to_multiset(
        (row.page_id, row.fault and row.fault.split(": ")[-1]) for row in summaries
    ) == to_multiset(
        [
            (1, None),
            (2, "last segment is missing"),
            (3, "segment numbers do not count up"),
            (None, "continuation without a first segment"),
            (5, "total length differs"),
            (6, "broken chunked framing"),
            (7, "payload digest differs"),
            (8, "no response to revisit"),
            (9, None),
            (None, "archive ends inside a record"),
        ]
    )


def test_corrupt_gzip_fails_read_unless_salvage_is_enabled(spark, tmp_path):
    # These files are intentionally corrupted.
    def build_gzip_members(page_id):
        return b"".join(map(gzip.compress, build_segmented_records(page_id)))

    (tmp_path / "cut.warc.gz").write_bytes(
        build_gzip_members(1) + build_gzip_members(2)[:200]
    )
    (tmp_path / "not gzip.warc.gz").write_bytes(
        b"made-up bytes that are no gzip member"
    )
    (tmp_path / "sound.warc.gz").write_bytes(build_gzip_members(3))
    (tmp_path / "unmarked.warc").write_bytes(build_gzip_members(4))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_captures(spark, str(tmp_path))
    captures = read_captures(spark, str(tmp_path), salvage=True).collect()
    assert to_multiset(
        (row.page_id, row.fault and row.fault.split("/")[-1]) for row in captures
    ) == to_multiset(
        [
            *((page_id, None) for page_id in (1, 3, 4)),
            (None, "cut.warc.gz: archive breaks off after a record"),
            (None, "not%20gzip.warc.gz: no record can be read"),
        ]
    )


def test_parses_unbounded_archive_lazily():
    # Synthetic page whose body embeds a complete WARC record.
    html = b"\r\n\r\n" + build_segmented_records(2)[0]
    capture = warc_records.build_capture_fields(1, None, DATE)
    (record,) = warc_records.build_response_records(capture, "digest", html, 4096, 4096)
    first_fragment, *repeated_fragments, _ = (record * 2).split(
        warc_records.RECORD_DELIMITER
    )
    parsed = warc_records.parse_archive(
        chain([first_fragment], chain.from_iterable(repeat(repeated_fragments)))
    )
    assert [
        warc_records.extract_http_payload(block) for _, block in islice(parsed, 5)
    ] == [html] * 5


def test_handles_chunk_extensions_trailers_and_unchunked_bodies():
    headers = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    chunked_body = b"A;note=1\r\n0123456789\r\n1\r\n!\r\n0\r\nExpires: 0\r\n\r\n"
    assert warc_records.extract_http_payload(headers + chunked_body) == b"0123456789!"
    assert (
        warc_records.extract_http_payload(b"HTTP/1.0 200 OK\r\n\r\n" + chunked_body)
        == chunked_body
    )
    with pytest.raises(warc_records.MalformedRecordError):
        warc_records.extract_http_payload(headers + b"1\r\n!\r\n")


def test_empty_input_returns_no_rows(spark, frame, work):
    write_archives(frame(PAGES_SCHEMA, []), f"{work}/out")
    assert summarize_captures(read_captures(spark, f"{work}/out")).collect() == []
