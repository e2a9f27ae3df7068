"""Tests for ARC and WARC parsing and conversion. All archives, including the corrupt ones, are synthetic."""

import gzip
import zlib
from base64 import b32encode
from hashlib import sha1

import pytest

from dealmill.llm.archive_formats import read_arc, read_warc, warc_record
from dealmill.llm.archives import convert_arc_to_warc, read_warc_files

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
FAKE_HEADER_PAYLOAD = b"\xff\x00\r\n\r\nhttp://fake.test/ 192.0.2.9 19990101000000 text/html 5\nWARC/1.1\n"


def record(
    url: str, block: bytes, version: int = 1, date: str = "19961104142103"
) -> bytes:
    v2_fields = " 200 - - 0 crawl.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} text/html{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_filedesc_record(version: int) -> bytes:
    return record(
        "filedesc://crawl.arc",
        b"%d 0 Test\nURL IP-address Archive-date\n" % version,
        version,
    )


def sha1_base32(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


@pytest.mark.parametrize(
    "pack", [b"".join, lambda records: b"".join(map(gzip.compress, records))]
)
def test_splits_arc_v1_and_v2_records_by_declared_length(pack):
    records = [
        make_filedesc_record(1),
        record("http://a.test/two words", HTTP_HEADER + FAKE_HEADER_PAYLOAD),
    ]
    records += [make_filedesc_record(2), record("dns:b.test", b"", 2)]
    captures = list(read_arc(pack(records)))
    assert [capture.record_type for capture in captures] == [
        "warcinfo",
        "response",
        "warcinfo",
        "resource",
    ]
    assert [capture.offset for capture in captures] == [
        len(b"".join(records[:n])) for n in range(4)
    ]
    assert captures[1][1:5] == (
        "http://a.test/two%20words",
        "192.0.2.7",
        "1996-11-04T14:21:03Z",
        "text/html",
    )
    assert captures[1].block == HTTP_HEADER + FAKE_HEADER_PAYLOAD


def test_reports_corrupt_records_and_resumes_parsing():
    valid_record = record("http://a.test/", b"x", 2)
    bad_date_record = record("http://b.test/", b"x", 2, "19961399000000")
    content = (
        make_filedesc_record(2)
        + b"junk\n"
        + record("http://v1.test/", b"x")
        + valid_record
        + bad_date_record
        + valid_record
        + valid_record[:-2]
    )
    expected_errors = [
        None,
        "not a header line",
        None,
        "impossible date",
        None,
        "shorter than its declared length",
    ]
    assert [capture.problem for capture in read_arc(content)] == expected_errors
    assert (
        list(read_arc(gzip.compress(valid_record) + gzip.compress(valid_record)[:20]))[
            -1
        ].problem
        == "broken compression"
    )
    assert list(read_arc(b"")) == []
    with pytest.raises(ValueError, match="shorter"):
        list(read_warc(warc_record({"WARC-Type": "resource"}, b"0123456789")[:-8]))


@pytest.fixture
def crawl(tmp_path):
    (folder := tmp_path / "arc").mkdir()
    newer_records = [
        record(
            f"http://copy.test/{n}",
            HTTP_HEADER + FAKE_HEADER_PAYLOAD,
            2,
            "20010101000000",
        )
        for n in range(300)
    ]
    (folder / "a.arc.gz").write_bytes(
        gzip.compress(make_filedesc_record(2) + b"".join(newer_records))
    )
    older_records = [
        record("http://first.test/", b"HTTP/1.1 200 OK\n\n" + FAKE_HEADER_PAYLOAD)
    ]
    older_records += [record("http://empty.test/", HTTP_HEADER)] * 2
    (folder / "b.arc").write_bytes(
        make_filedesc_record(1) + b"".join(older_records) + b"junk\n"
    )
    (folder / "c.arc").touch()
    return str(folder)


def test_deduplicates_payloads_across_files(spark, crawl, tmp_path, as_if_large):
    conversion = convert_arc_to_warc(spark, crawl, str(tmp_path / "warc"))
    assert [row.problem for row in conversion.damaged.collect()] == [
        "not a header line"
    ]
    rows = (
        read_warc_files(spark, conversion.folder)
        .where("record_type != 'warcinfo'")
        .collect()
    )
    responses_by_id = {
        row.record_id: row for row in rows if row.record_type == "response"
    }
    payloads_by_url = {row.url: row.payload for row in responses_by_id.values()}
    assert payloads_by_url == {
        "http://first.test/": FAKE_HEADER_PAYLOAD,
        "http://empty.test/": b"",
    }
    assert (
        len({row.record_id for row in rows}) == len(rows) == 303
        and len(responses_by_id) == 2
    )
    for row in rows:
        payload = responses_by_id[row.refers_to or row.record_id].payload
        assert (row.payload_digest, row.payload_bytes) == (
            sha1_base32(payload),
            len(payload),
        )


def test_small_payloads_skip_deduplication_and_record_ids_are_stable(
    spark, crawl, tmp_path
):
    conversions = (
        convert_arc_to_warc(
            spark, crawl, f"{tmp_path}/{min_bytes}", min_revisit_bytes=min_bytes
        )
        for min_bytes in (0, 1)
    )
    baseline_df, thresholded_df = (
        read_warc_files(spark, conversion.folder) for conversion in conversions
    )
    assert thresholded_df.where("record_type = 'response'").count() == 3
    assert sorted(baseline_df.select("record_id").collect()) == sorted(
        thresholded_df.select("record_id").collect()
    )


def test_writes_one_gzip_member_per_record_including_large_records(spark, tmp_path):
    block = HTTP_HEADER + b"page " * (4 << 20)
    (tmp_path / "big.arc").write_bytes(
        make_filedesc_record(1)
        + record("http://a.test/", block)
        + record("ftp://b.test/", b"x")
    )
    convert_arc_to_warc(spark, str(tmp_path / "big.arc"), str(tmp_path / "warc"))
    content = b"".join(
        file.read_bytes() for file in (tmp_path / "warc").glob("*.warc.gz")
    )
    gzip_members = []
    while content:
        gzip_members.append(
            (decompressor := zlib.decompressobj(31)).decompress(content)
        )
        content = decompressor.unused_data
    warcinfo, response, resource = filter(None, gzip_members)
    assert (
        b"WARC-Type: warcinfo\r\n" in warcinfo
        and b"WARC-Type: resource\r\n" in resource
    )
    header, _, body = response.partition(b"\r\n\r\n")
    expected_header_lines = {
        "WARC/1.1",
        "WARC-Date: 1996-11-04T14:21:03Z",
        f"WARC-Block-Digest: sha1:{sha1_base32(block)}",
    }
    assert body == block + b"\r\n\r\n" and expected_header_lines | {
        f"Content-Length: {len(block)}"
    } < set(header.decode().split("\r\n"))
