"""Conversion of legacy ARC files (version 1 or 2) to WARC 1.1, with payload deduplication."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count, min_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.errors import DataError
from orderlake.llm import arrays
from orderlake.llm.binary_files import FRAME_END, read_files, write_frames
from orderlake.operators.salted_join import salted_join
from orderlake.storage.scratch import Scratch, materialize

# Header line fields for each ARC version.
ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: (
        "url",
        "ip",
        "date",
        "content_type",
        "status",
        "checksum",
        "location",
        "offset",
        "file_name",
        "length",
    ),
}
RESPONSE = "response"
REVISIT = "revisit"
RESOURCE = "resource"
WARCINFO = "warcinfo"

_SHARED_COLUMNS = """path string, record_id string, record_type string, url string, date string, http_headers binary,
    payload_bytes long, payload_digest string"""
_VERSION_BLOCK = b"filedesc://"
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")
_BATCH_BYTES = 2**22


def compress_gzip_member(record: bytes) -> bytes:
    """Compress a record as a standalone gzip member so that readers can seek to it.

    A member ends with the most significant byte of its uncompressed size. For records of 16 MB or more that byte may
    be nonzero, in which case an empty member is appended so that the output ends with ``FRAME_END``.
    """
    member = gzip.compress(record, compresslevel=1, mtime=0)
    return (
        member if member.endswith(FRAME_END) else member + gzip.compress(b"", mtime=0)
    )


def parse_arc(path: str, content: bytes) -> Iterator[dict]:
    """Yield the records of an uncompressed or gzipped ARC file, mapped to WARC fields.

    Each corrupt section yields one row with a ``fault``, and parsing resumes at the next valid header line, if any.
    """
    stream = _open_stream(content)
    version = None
    offset = 0
    in_corrupt_section = False
    try:
        while line := stream.readline():
            start, offset = offset, offset + len(line)
            if not line.strip():
                continue
            is_version_block = line.startswith(_VERSION_BLOCK)
            versions = (
                sorted(ARC_FIELDS, reverse=True)
                if is_version_block or not version
                else [version]
            )
            header = next(
                filter(
                    None, (_parse_arc_header(line, candidate) for candidate in versions)
                ),
                None,
            )
            if not header and not in_corrupt_section:
                yield {"path": path, "offset": start, "fault": "unreadable header line"}
            if in_corrupt_section := not header:
                continue
            block = _read_up_to(stream, header["length"])
            offset, version = offset + len(block), header["version"]
            if len(block) < header["length"]:
                yield {
                    "path": path,
                    "offset": start,
                    "fault": "shorter than its declared length",
                }
            else:
                yield _build_record_row(
                    header | {"path": path, "offset": start}, block, is_version_block
                )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {"path": path, "offset": offset, "fault": "broken compression"}


def build_warc_record(record: dict, original: dict | None = None) -> bytes:
    """Serialize a ``parse_arc`` row as WARC. If ``original`` is given, build a revisit with only the HTTP headers."""
    block = record["http_headers"] + (b"" if original else record["payload"])
    fields = {
        "WARC-Type": REVISIT if original else record["record_type"],
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": record["date"],
        "WARC-Block-Digest": f"sha1:{_sha1_digest(block)}",
    }
    if record["record_type"] != WARCINFO:
        fields["WARC-Target-URI"] = record["url"]
        fields["WARC-IP-Address"] = record["ip"]
        fields["WARC-Payload-Digest"] = f"sha1:{record['payload_digest']}"
    if original:
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        fields["WARC-Refers-To"] = original["record_id"]
        fields["WARC-Refers-To-Target-URI"] = original["url"]
        fields["WARC-Refers-To-Date"] = original["date"]
    fields["Content-Type"] = (
        "application/http;msgtype=response"
        if record["http_headers"]
        else record["content_type"]
    )
    fields["Content-Length"] = len(block)
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def parse_warc(path: str, content: bytes) -> Iterator[dict]:
    """Yield the records of an uncompressed or gzipped WARC file.

    Raise ``DataError`` on a length or SHA-1 block digest mismatch.
    """
    stream = _open_stream(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise DataError(f"{path} has bytes outside any record")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        block = _read_up_to(stream, int(fields["content-length"]))
        block_digest = fields.get("warc-block-digest", "")
        digest_mismatch = (
            block_digest.startswith("sha1:")
            and block_digest != f"sha1:{_sha1_digest(block)}"
        )
        if digest_mismatch or len(block) < int(fields["content-length"]):
            raise DataError(f"record {fields['warc-record-id']} of {path} is damaged")
        record = _split_block(
            block,
            may_be_http=fields.get("content-type", "").startswith("application/http"),
        )
        if fields["warc-type"] == REVISIT:
            record |= {
                "payload": None,
                "payload_bytes": None,
                "payload_digest": fields.get("warc-payload-digest", "").removeprefix(
                    "sha1:"
                ),
            }
        yield record | {
            "path": path,
            "record_id": fields["warc-record-id"],
            "record_type": fields["warc-type"],
            "url": fields.get("warc-target-uri"),
            "date": fields["warc-date"],
            "refers_to": fields.get("warc-refers-to"),
        }


def read_warc(
    spark: SparkSession, path: str, include_payloads: bool = True
) -> DataFrame:
    """Read ``*.warc`` and ``*.warc.gz`` files into a DataFrame with one row per record.

    Revisit records have no payload and reference the original record through ``refers_to``.
    """
    schema = f"{_SHARED_COLUMNS}, refers_to string" + (
        ", payload binary" if include_payloads else ""
    )
    return _map_files(read_files(spark, path, "*.{warc,warc.gz}"), parse_warc, schema)


def convert_arc_to_warc(
    spark: SparkSession,
    arc_path: str,
    warc_path: str,
    *,
    min_revisit_bytes: int = 0,
    dedup_order: Column | None = None,
) -> DataFrame:
    """Convert ``*.arc`` and ``*.arc.gz`` files to WARC in a new directory and return any parse errors.

    Version blocks become ``warcinfo`` records, HTTP captures become ``response``, and the rest become ``resource``.
    Record ids are derived from the file path and offset, so task retries write identical bytes.

    Responses with payloads of at least ``min_revisit_bytes`` (including empty payloads when it is 0) are deduplicated:
    the first by ``dedup_order`` keeps the payload and the rest become revisits. ``dedup_order`` defaults to the capture
    date, with ties broken by path and offset. Duplicate records are all converted, and empty input produces an empty
    archive. Errors are returned as ``path, offset, fault``.

    Deduplication compares digests only. Each file is read a second time for conversion to avoid shuffling individual
    payloads.
    """
    files = read_files(spark, arc_path, "*.{arc,arc.gz}")
    with Scratch(spark) as scratch:
        index = scratch.materialize(
            _map_files(
                files, parse_arc, f"{_SHARED_COLUMNS}, offset long, fault string"
            )
        )
        responses = index.where(
            (col("record_type") == RESPONSE)
            & (col("payload_bytes") >= min_revisit_bytes)
        )
        sort_key = struct(
            col("date") if dedup_order is None else dedup_order, "path", "offset"
        )
        originals = responses.groupBy("payload_digest").agg(
            min_by(struct("record_id", "url", "date"), sort_key).alias("original"),
            count("*").alias("copies"),
        )
        matches = salted_join(
            responses,
            scratch.materialize(originals.where("copies > 1")),
            "payload_digest",
            "inner",
            spread_by="record_id",
        )
        revisits = (
            matches.where("record_id != original.record_id")
            .groupBy("path")
            .agg(collect_list(struct("offset", "original")).alias("revisits"))
        )
        files_with_revisits = files.join(scratch.materialize(revisits), "path", "left")
        write_frames(
            _map_files(files_with_revisits, _convert_arc_file, "frame binary"),
            warc_path,
            ".warc.gz",
        )
        return materialize(
            index.where("fault is not null").select("path", "offset", "fault")
        )


def _convert_arc_file(
    path: str, content: bytes, revisits: list[dict] | None
) -> Iterator[dict]:
    originals = {revisit["offset"]: revisit["original"] for revisit in revisits or []}
    for record in parse_arc(path, content):
        if "fault" not in record:
            yield {
                "frame": compress_gzip_member(
                    build_warc_record(record, originals.get(record["offset"]))
                )
            }


def _map_files(
    files: DataFrame, map_fn: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``map_fn`` to each file and emit the resulting rows in batches of a few megabytes."""
    arrays.ensure_importable_on_workers(files.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            for row in map_fn(**file):
                rows.append(row)
                buffered_bytes += sum(
                    len(value)
                    for value in row.values()
                    if isinstance(value, bytes | str)
                )
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files.mapInArrow(map_partition, schema)


def _parse_arc_header(line: bytes, version: int) -> dict | None:
    """Parse an ARC header line, or return ``None`` if it is invalid.

    Fields are split from the right because older crawlers left spaces in URLs. Timestamps may be truncated.
    """
    field_names = ARC_FIELDS[version]
    values = (
        line.decode(errors="replace").rstrip("\r\n").rsplit(" ", len(field_names) - 1)
    )
    header = dict(zip(field_names, values, strict=False))
    if not re.fullmatch(
        r"[0-9]{8,17} [0-9]{1,18}", f"{header.get('date')} {header.get('length')}"
    ):
        return None
    try:
        date = datetime.fromisoformat(
            f"{header['date'][:8]}T{header['date'][8:14]:0<6}"
        )
    except ValueError:
        return None
    url = re.sub(r"[\x00-\x20]", lambda match: f"%{ord(match[0]):02X}", header["url"])
    return header | {
        "version": version,
        "url": url,
        "date": f"{date.isoformat()}Z",
        "length": int(header["length"]),
    }


def _build_record_row(header: dict, block: bytes, is_version_block: bool) -> dict:
    record = header | _split_block(block, may_be_http=not is_version_block)
    record_uuid = uuid.uuid5(uuid.NAMESPACE_URL, f"{header['path']}#{header['offset']}")
    record_type = (
        WARCINFO
        if is_version_block
        else RESPONSE if record["http_headers"] else RESOURCE
    )
    return record | {"record_id": f"<{record_uuid.urn}>", "record_type": record_type}


def _split_block(block: bytes, may_be_http: bool) -> dict:
    payload_start = 0
    if may_be_http and block.startswith(b"HTTP/"):
        blank_line = _END_OF_HTTP_HEADERS.search(block)
        payload_start = blank_line.end() if blank_line else len(block)
    payload = block[payload_start:]
    return {
        "http_headers": block[:payload_start],
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": _sha1_digest(payload),
    }


def _sha1_digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _open_stream(content: bytes) -> BinaryIO:
    return (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so that a corrupt length field cannot trigger a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
