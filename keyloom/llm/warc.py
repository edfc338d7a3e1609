"""Read and write pages as WARC 1.1 archives. The same rows always produce byte-identical output.

Records are range-partitioned into shards and sorted by ``page_id``. Each task gzips records
individually and rolls over to a new file before exceeding the size limit. Ids, lengths and digests
are derived from the content, never from the clock or cluster state. Files get their final names
only when complete, and are considered committed only once listed in the manifest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import count, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from keyloom.llm.batches import SLICE_BYTES, iter_text_slices
from keyloom.llm.columns import null_to_empty
from keyloom.llm.sharding import compute_shard_bounds, sort_into_shards, shard_sort_key
from keyloom.llm.storage import (
    commit,
    iter_manifest_entries,
    create_manifest_tasks,
    open_input_stream,
    published,
    require_uncommitted,
)
from keyloom.plans.lineage import materialize
from keyloom.plans.skew import LookupTable

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n"
_WARCINFO_BLOCK = b"software: keyloom\r\nformat: WARC File Format 1.1\r\n"
_LINE_END = b"\r\n"
_DEFAULT_URL = "about:blank"
_HEADER_BYTES = 500
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")

_FILE_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "file": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    file_bytes: int = 32 << 20,
    shard_bytes: int = 128 << 20,
    min_revisit_bytes: int = 0,
    date: datetime = EPOCH,
    compression_level: int = 4,
) -> None:
    """Write one record per ``page_id, url, html`` row to a folder that has no manifest yet.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` (nulls first) becomes the
    ``response``, and every other row, including exact duplicates, becomes a ``revisit`` of it.
    A missing URL defaults to ``about:blank``; spaces and control characters are percent-encoded.
    A file exceeds ``file_bytes`` only if a single record does. Each task handles about
    ``shard_bytes`` of payload. Empty input produces no archive files.
    """
    require_uncommitted(folder)
    payload = null_to_empty("html").cast("binary")
    records = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    ).withColumn("place", shard_sort_key("page_id", "url", "sha1"))
    size = F.octet_length("payload") + _HEADER_BYTES
    sizes = materialize(records.withColumn("bytes", size).drop("payload"))
    originals = LookupTable.stored(
        sizes.where(F.col("bytes") >= min_revisit_bytes + _HEADER_BYTES)
        .groupBy("sha1")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
        .drop("copies")
    )
    shards = sort_into_shards(
        originals.join(records, ["sha1"], "left"),
        compute_shard_bounds(sizes, shard_bytes),
        *("page_id", "url", "sha1"),
    )
    warc_date = date.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    writer = _ShardWriter(folder, file_bytes, warc_date, compression_level)
    files = shards.mapInArrow(writer.write, from_arrow_schema(_FILE_SCHEMA)).toArrow()
    commit(folder, files.sort_by("file").to_pylist())


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``response`` and ``revisit`` records from a committed folder, one task per file.

    Returns ``page_id``, ``url``, ``record_type``, ``record_id``, ``payload`` (null for a revisit),
    the full payload's ``payload_bytes`` and ``payload_digest`` (Base32 SHA-1), ``refers_to``
    and ``refers_to_record`` (the revisited page and record) and ``file``. The job fails on a length
    or digest mismatch, or if a file's record count differs from the manifest.
    """
    return create_manifest_tasks(spark, folder).mapInArrow(
        lambda batches: _batch_records(
            record
            for entry in iter_manifest_entries(batches)
            for record in _read_file(folder, entry)
        ),
        from_arrow_schema(_RECORD_SCHEMA),
    )


@dataclass(frozen=True)
class _ShardWriter:
    folder: str
    file_bytes: int
    date: str
    compression_level: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["payload"])
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        for shard, pages in groupby(rows, key=itemgetter("shard")):
            duplicate_groups = groupby(pages, key=itemgetter("page_id", "url", "sha1"))
            records = (
                self._page(page, i)
                for _, group in duplicate_groups
                for i, page in enumerate(group)
            )
            yield pa.RecordBatch.from_pylist(
                list(self._roll(shard, records)), _FILE_SCHEMA
            )

    def _roll(self, shard: int, records: Iterator[bytes]) -> Iterator[dict]:
        record = next(records)
        for part in count():
            name = f"pages-{shard:06d}-{part:06d}.warc.gz"
            warcinfo = self._file_info(name)
            size = len(warcinfo)
            written = 0
            checksum = hashlib.sha256(warcinfo)
            with published(f"{self.folder}/{name}") as stream:
                stream.write(warcinfo)
                while record and (not written or size + len(record) <= self.file_bytes):
                    stream.write(record)
                    checksum.update(record)
                    size, written, record = (
                        size + len(record),
                        written + 1,
                        next(records, None),
                    )
            yield {
                "file": name,
                "records": written,
                "bytes": size,
                "sha256": checksum.hexdigest(),
            }
            if not record:
                return

    def _file_info(self, name: str) -> bytes:
        fields = {"WARC-Filename": name, "Content-Type": "application/warc-fields"}
        return self._record("warcinfo", self._record_id(name), fields, _WARCINFO_BLOCK)

    def _page(self, page: dict, duplicate_index: int) -> bytes:
        original = page["original"] or page
        record_id = self._record_id(
            page["page_id"], page["url"], page["sha1"], duplicate_index
        )
        original_id = self._record_id(
            original["page_id"], original["url"], page["sha1"], 0
        )
        http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"]) + _LINE_END
        fields = {
            "WARC-Target-URI": _format_target_uri(page["url"]),
            "WARC-Payload-Digest": _format_digest(bytes.fromhex(page["sha1"])),
            "Page-ID": page["page_id"],
            "Content-Type": "application/http;msgtype=response",
        }
        if record_id == original_id:
            return self._record(
                "response", record_id, fields, http_header + page["payload"]
            )
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": self.date,
            "Refers-To-Page-ID": original["page_id"],
        }
        return self._record("revisit", record_id, fields, http_header)

    def _record(self, kind: str, record_id: str, fields: dict, block: bytes) -> bytes:
        header = {
            "WARC-Type": kind,
            "WARC-Record-ID": record_id,
            "WARC-Date": self.date,
        } | fields
        header |= {
            "WARC-Block-Digest": _compute_digest(block),
            "Content-Length": len(block),
        }
        lines = (
            f"{name}: {value}".encode()
            for name, value in header.items()
            if value is not None
        )
        record = _LINE_END.join([b"WARC/1.1", *lines, b"", block, b"", b""])
        return gzip.compress(record, self.compression_level, mtime=0)

    def _record_id(self, *key_parts: object) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii((self.date, *key_parts))).urn}>"


def _format_target_uri(url: str | None) -> str:
    return _UNSAFE_HEADER_CHARS.sub(
        lambda match: f"%{ord(match[0]):02X}", url or _DEFAULT_URL
    )


def _format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def _compute_digest(data: bytes) -> str:
    return _format_digest(hashlib.sha1(data).digest())


def _read_file(folder: str, entry: dict) -> Iterator[dict]:
    name, record_count = entry["file"], 0
    with open_input_stream(f"{folder}/{name}") as file, gzip.GzipFile(
        fileobj=file, mode="rb"
    ) as stream:
        for header, block in _parse_records(stream, name):
            if header["WARC-Type"] != "warcinfo":
                record_count += 1
                yield _record_to_row(header, block, name)
    if record_count != entry["records"]:
        raise ValueError(
            f"{name} has {record_count} records, but the manifest says {entry['records']}"
        )


def _parse_records(
    stream: BinaryIO, name: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        lines = iter(lambda: stream.readline().removesuffix(_LINE_END), b"")
        header = dict(line.decode().split(": ", 1) for line in lines)
        block = stream.read(int(header["Content-Length"]))
        has_valid_framing = (
            version.startswith(b"WARC/") and stream.read(4) == 2 * _LINE_END
        )
        if (
            not has_valid_framing
            or _compute_digest(block) != header["WARC-Block-Digest"]
        ):
            raise ValueError(f"record {header['WARC-Record-ID']} of {name} is damaged")
        yield header, block


def _record_to_row(header: dict[str, str], block: bytes, name: str) -> dict:
    http_header, _, payload = block.partition(2 * _LINE_END)
    is_response = header["WARC-Type"] == "response"
    if is_response and _compute_digest(payload) != header["WARC-Payload-Digest"]:
        raise ValueError(
            f"the payload of {header['WARC-Record-ID']} in {name} is damaged"
        )
    page_id, refers_to = (
        header.get(field) for field in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": header["WARC-Target-URI"],
        "record_type": header["WARC-Type"],
        "record_id": header["WARC-Record-ID"],
        "payload": payload if is_response else None,
        "payload_bytes": (
            len(payload) if is_response else int(http_header.rpartition(b" ")[2])
        ),
        "payload_digest": header["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to": refers_to and int(refers_to),
        "refers_to_record": header.get("WARC-Refers-To"),
        "file": name,
    }


def _batch_records(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for record in records:
        buffer.append(record)
        size += _HEADER_BYTES + len(record["payload"] or b"")
        if size >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
