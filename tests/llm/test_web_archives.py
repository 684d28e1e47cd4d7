"""Test ARC parsing and WARC conversion. All captures are synthetic, and some files are deliberately corrupted."""

import base64
import gzip
import hashlib
import zlib

import pytest

from orderlake.errors import DataError
from orderlake.llm.web_archives import (
    convert_arc_to_warc,
    compress_gzip_member,
    parse_arc,
    parse_warc,
    read_warc,
    build_warc_record,
)

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
ADVERSARIAL_PAYLOAD = b"\xff\x00\nhttp://fake/ 1.1.1.1 19990101000000 text/html 3\nabc\r\n\r\nWARC/1.1\r\n"


def record(url, block, date="19961104142103", version=1):
    v2_fields = " 200 - - 0 a.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} text/html{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def version_block(version):
    return record(
        "filedesc://a.arc",
        f"{version} 0 Test\nURL IP-address ...\n".encode(),
        version=version,
    )


@pytest.mark.parametrize("version", [1, 2])
def test_parses_header_lines_and_declared_lengths(version):
    raw_records = [
        version_block(version),
        record(
            "http://a.example/x y",
            HTTP_HEADERS + ADVERSARIAL_PAYLOAD,
            "199611041421",
            version,
        ),
        record("ftp://a.example/f", b"plain", version=version),
    ]
    warcinfo, response, resource = parse_arc("a.arc", b"".join(raw_records))
    assert [parsed["record_type"] for parsed in (warcinfo, response, resource)] == [
        "warcinfo",
        "response",
        "resource",
    ]
    assert (response["url"], response["date"], response["payload"]) == (
        "http://a.example/x%20y",
        "1996-11-04T14:21:00Z",
        ADVERSARIAL_PAYLOAD,
    )
    assert (response["version"], response["offset"], resource["payload"]) == (
        version,
        len(raw_records[0]),
        b"plain",
    )
    assert (
        response["payload_digest"]
        == base64.b32encode(hashlib.sha1(ADVERSARIAL_PAYLOAD).digest()).decode()
    )
    assert list(parse_arc("a.arc", b"".join(map(gzip.compress, raw_records)))) == [
        warcinfo,
        response,
        resource,
    ]


def test_reports_corrupt_records_and_continues_parsing():
    valid_record = record("http://a.example/", HTTP_HEADERS)
    invalid_date_record = record("http://b/", b"", "19961399000000")
    content = (
        version_block(1)
        + b"junk\nmore junk\n"
        + valid_record
        + invalid_date_record
        + valid_record
        + valid_record[:-9]
    )
    assert [parsed.get("fault") for parsed in parse_arc("a", content)] == [
        None,
        "unreadable header line",
        None,
        "unreadable header line",
        None,
        "shorter than its declared length",
    ]
    assert (
        list(parse_arc("a", gzip.compress(valid_record)[:-12]))[-1]["fault"]
        == "broken compression"
    )
    with pytest.raises(DataError, match="damaged"):
        list(
            parse_warc(
                "a",
                build_warc_record(next(parse_arc("a", valid_record))).replace(
                    b"200 OK", b"201 OK"
                ),
            )
        )


def test_large_record_compresses_to_valid_gzip_member():
    assert compress_gzip_member(bytes(2**24)).endswith(b"\0") and gzip.decompress(
        compress_gzip_member(bytes(2**24))
    ) == bytes(2**24)


def test_conversion_deduplicates_payloads(large_table_spark, tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/one.arc").write_bytes(
        b"".join(
            [
                version_block(1),
                record(
                    "http://late/", HTTP_HEADERS + ADVERSARIAL_PAYLOAD, "20010101000000"
                ),
                record("http://tiny/1", HTTP_HEADERS),
                record("http://long/", HTTP_HEADERS + bytes(range(256)) * 20_000),
                b"junk\n",
            ]
        )
    )
    (tmp_path / "arc/two.arc.gz").write_bytes(
        b"".join(
            map(
                gzip.compress,
                [
                    version_block(2),
                    *[
                        record(
                            "http://early/",
                            HTTP_HEADERS + ADVERSARIAL_PAYLOAD,
                            version=2,
                        )
                    ]
                    * 2,
                    record("http://tiny/2", HTTP_HEADERS, version=2),
                ],
            )
        )
    )
    errors_df = convert_arc_to_warc(
        large_table_spark,
        str(tmp_path / "arc"),
        str(tmp_path / "warc"),
        min_revisit_bytes=1,
    )
    assert [row.fault for row in errors_df.collect()] == ["unreadable header line"]

    records = {
        row.record_id: row
        for row in read_warc(large_table_spark, str(tmp_path / "warc")).collect()
    }
    assert sorted(
        (row.url, row.record_type, row.payload_bytes)
        for row in records.values()
        if row.url
    ) == [
        ("http://early/", "response", len(ADVERSARIAL_PAYLOAD)),
        ("http://early/", "revisit", None),
        ("http://late/", "revisit", None),
        ("http://long/", "response", 5_120_000),
        ("http://tiny/1", "response", 0),
        ("http://tiny/2", "response", 0),
    ]
    for revisit in (row for row in records.values() if row.refers_to):
        original = records[revisit.refers_to]
        assert (original.payload, revisit.http_headers) == (
            ADVERSARIAL_PAYLOAD,
            HTTP_HEADERS,
        )
        assert original.payload_digest == revisit.payload_digest
    content = max(
        (file.read_bytes() for file in (tmp_path / "warc").glob("part-*.warc.gz")),
        key=len,
    )
    first_member = zlib.decompressobj(31).decompress(content)
    assert (
        first_member.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        and first_member.count(b"WARC/1.1") == 1
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    assert (
        convert_arc_to_warc(
            spark, str(tmp_path / "arc"), str(tmp_path / "warc")
        ).collect()
        == []
    )
    assert read_warc(spark, str(tmp_path / "warc")).collect() == []
