"""Round-trip tests for WARC archives of synthetic pages, covering full reads and single-record lookups."""

import datetime as dt
import io

import pyarrow as pa
import pytest
import zstandard

from launchlens.llm import queries, queries_sql
from launchlens.llm.seekable_zstd import SeekableReader, SeekableWriter
from launchlens.llm.warc_bundles import (
    fetch_records,
    read_archive,
    read_index,
    write_archive,
)
from launchlens.llm.warc_records import Capture, format_record, parse_record
from tests.llm.support import pages, prose, run_sql, with_clashing_columns
from tests.support import assert_same_rows, data_folder


def test_frames_are_independent_and_seek_table_matches_spec():
    stream = pa.BufferOutputStream()
    writer = SeekableWriter(stream, frame_bytes=6)
    locations = [
        writer.append(record) for record in (b"abc", b"def", b"longer one", b"g")
    ]
    assert locations == [(0, 0), (0, 3), (1, 0), (2, 0)]
    writer.finish()
    data = stream.getvalue().to_pybytes()
    assert (
        data[-41:-33].hex() == "5e2a4d1821000000"
        and data[-9:].hex() == "0300000000b1ea928f"
    )
    assert SeekableReader(pa.BufferReader(data)).frame(1) == b"longer one"
    standard_reader = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(data), read_across_frames=True
    )
    assert standard_reader.read() == b"abcdeflonger oneg"
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(data[:-1]))


def test_corrupted_payload_fails_digest_check():
    _, record = format_record(
        Capture(1, "http://a.example/"), b"hello", "2020-01-01T00:00:00Z", None
    )
    assert record.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    ) and record.endswith(b"\r\n\r\nhello\r\n\r\n")
    assert (
        parse_record(record, 0)[0].payload_digest == "VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N"
    )
    with pytest.raises(ValueError, match="digest"):
        parse_record(record.replace(b"hello", b"jello"), 0)


def test_edge_case_pages_round_trip_and_duplicates_refer_to_largest_id(
    spark, tmp_path, either_route
):
    warc_like_text = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    long_text = prose(100_000)
    rows = [
        (1, "u1", "copy"),
        (9, "u9", "copy"),
        (9, "u9", "copy"),
        (None, "u0", "copy"),
        (2, None, None),
    ]
    rows += [
        (3, "", ""),
        (-4, "a b\r\nWARC-Type: x", warc_like_text),
        (5, "u5", long_text),
    ]
    folder = str(tmp_path / "an archive")
    write_archive(
        with_clashing_columns(pages(spark, rows), "payload", "content", "original"),
        folder,
    )
    records = read_archive(spark, folder)
    actual = records.select(
        "page_id", "url", "record_type", "refers_to", "payload_bytes", "payload"
    ).collect()
    assert sorted(map(tuple, actual), key=str) == [
        (
            -4,
            "a b%0D%0AWARC-Type: x",
            "response",
            None,
            len(warc_like_text.encode()),
            warc_like_text.encode(),
        ),
        (1, "u1", "revisit", 9, 4, None),
        (2, None, "revisit", 3, 0, None),
        (3, "", "response", None, 0, b""),
        (5, "u5", "response", None, len(long_text), long_text.encode()),
        *[(9, "u9", "response", None, 4, b"copy")] * 2,
        (None, "u0", "revisit", 9, 4, None),
    ]
    originals = fetch_records(
        records.selectExpr("refers_to_record AS record_id"), folder
    )
    assert {row.page_id for row in originals.collect()} == {3, 9}


def test_fetches_records_by_index_without_reading_other_bundles(spark, tmp_path):
    rows = [(n, f"http://a.example/{n}", prose(200, n)) for n in range(100)] + [
        (100, "u", "ab"),
        (101, "u", "ab"),
    ]
    capture_time = dt.datetime(2020, 1, 1, tzinfo=dt.UTC)
    write_archive(
        pages(spark, rows).coalesce(1),
        str(tmp_path),
        capture_time,
        3,
        frame_bytes=5_000,
        bundle_bytes=20_000,
    )
    index = read_index(spark, str(tmp_path))
    records = read_archive(spark, str(tmp_path))
    locations = index.toPandas()
    assert (
        locations["bundle"].nunique() > 1
        and locations["frame"].max() > 1
        and 0 < locations["offset"].max() < 5_000
    )
    # Simulate a partial file left behind by a lost executor.
    (tmp_path / "bundles" / "unfinished.warc.zst").write_bytes(b"\x28\xb5")
    assert [row.record_type for row in records.collect()] == ["response"] * 102

    [target_bundle] = locations.query("page_id == 77")["bundle"]
    for other_bundle in set(locations["bundle"]) - {target_bundle}:
        (tmp_path / "bundles" / other_bundle).write_bytes(b"")
    [record] = fetch_records(index.where("page_id = 77"), str(tmp_path)).collect()
    assert record.payload.decode() == prose(200, 77)


def test_empty_input_yields_empty_archive(spark, tmp_path):
    write_archive(pages(spark, []), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).collect() == []


def test_query_matches_reference_sql(spark):
    folder = data_folder("sf0.01")
    assert_same_rows(
        queries.warc_round_trip(spark, folder),
        run_sql(queries_sql.WARC_ROUND_TRIP, folder),
    )
