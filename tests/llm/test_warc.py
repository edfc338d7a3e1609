"""Tests for WARC files: lossless round trips, deterministic output, file rollover and commits."""

import base64
import gzip
import hashlib
import re
from unittest.mock import patch

import pytest
from pyspark.errors import PythonException

from keyloom import settings
from keyloom.llm import sql, warc
from keyloom.llm.queries import archived_pages
from keyloom.llm.storage import published, read_manifest
from keyloom.llm.warc import read_warc, write_warc
from tests.llm.corpus import edge_case_texts, pages, generate_text
from tests.support import TINY_LIMITS, assert_matches_sql, to_multiset

# Synthetic test pages. The last one attempts WARC header injection.
ROWS = [
    *(
        (n, f"http://example.com/{n}", generate_text(n, 300) if n % 3 else "same")
        for n in range(1, 120)
    ),
    *((page_id, None, html) for page_id, html in edge_case_texts()),
    (
        500,
        "http://example.com/é b\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n",
    ),
]


def read_files(directory):
    return {path.name: path.read_bytes() for path in directory.iterdir()}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc")
    write_warc(pages(spark, ROWS), str(archive_dir), file_bytes=4000)
    return archive_dir


def test_round_trip(spark, archive):
    expected, first_id_by_payload = [], {}
    for page_id, _, html in sorted(ROWS, key=lambda row: (row[0] is not None, row[0])):
        payload = (html or "").encode()
        size_and_digest = (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        if payload in first_id_by_payload:
            expected.append(
                (
                    page_id,
                    "revisit",
                    None,
                    *size_and_digest,
                    first_id_by_payload[payload],
                )
            )
        else:
            expected.append((page_id, "response", payload, *size_and_digest, None))
            first_id_by_payload[payload] = page_id
    records_df = read_warc(spark, str(archive))
    assert to_multiset(
        records_df.drop("url", "record_id", "refers_to_record", "file")
    ) == to_multiset(expected)

    by_id = {record.record_id: record for record in records_df.collect()}
    assert len(by_id) == len(ROWS)
    assert "http://example.com/é%20b%0D%0AWARC-Type:%20x" in {
        r.url for r in by_id.values()
    }
    for revisit in (
        record for record in by_id.values() if record.record_type == "revisit"
    ):
        original = by_id[revisit.refers_to_record]
        assert (original.record_type, original.page_id) == (
            "response",
            revisit.refers_to,
        )


def test_files_are_sorted_rolled_over_and_listed_in_manifest(archive):
    manifest = read_manifest(str(archive))
    page_ids = []
    assert {entry["file"] for entry in manifest} == read_files(archive).keys() - {
        "manifest.json"
    }
    assert any(entry["file"].endswith("-000001.warc.gz") for entry in manifest)
    for entry in manifest:
        data = (archive / entry["file"]).read_bytes()
        assert (entry["bytes"], entry["sha256"]) == (
            len(data),
            hashlib.sha256(data).hexdigest(),
        )
        assert len(data) <= 4000 or entry["records"] == 1
        assert gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        page_ids += map(int, re.findall(rb"\nPage-ID: (\S+)", gzip.decompress(data)))
    assert page_ids == sorted(row[0] for row in ROWS if row[0] is not None)


def test_output_bytes_are_independent_of_input_layout_and_plan(
    spark, archive, tmp_path
):
    with settings.overridden(spark, TINY_LIMITS | {settings.SHUFFLE_PARTITIONS: 7}):
        write_warc(
            pages(spark, ROWS[::-1], partitions=5), str(tmp_path), file_bytes=4000
        )
    assert read_files(tmp_path) == read_files(archive)


def test_write_can_be_retried_after_failed_commit(spark, archive, tmp_path):
    with patch.object(
        warc, "commit", side_effect=OSError("made-up crash")
    ), pytest.raises(OSError):
        write_warc(pages(spark, ROWS), str(tmp_path), file_bytes=4000)
    assert read_files(tmp_path).keys() == read_files(archive).keys() - {"manifest.json"}
    write_warc(pages(spark, ROWS), str(tmp_path), file_bytes=4000)
    assert read_files(tmp_path) == read_files(archive)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(n, "u", html) for n, html in enumerate(["abc", "abc", "abcd", "abcd"])]
    write_warc(pages(spark, rows), f"file://{tmp_path}", min_revisit_bytes=4)
    revisits_df = read_warc(spark, str(tmp_path)).filter("record_type = 'revisit'")
    assert to_multiset(revisits_df.select("page_id", "refers_to")) == {(3, 2): 1}


def test_reads_only_committed_files_and_fails_on_corruption(spark, tmp_path):
    with pytest.raises(ZeroDivisionError), published(f"{tmp_path}/broken") as stream:
        stream.write(b"half" * (1 // 0))
    assert read_files(tmp_path) == {}
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))

    pages_df = pages(spark, [(1, "u", "payload")])
    write_warc(pages_df, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))
    (warc_path,) = tmp_path.glob("*.gz")
    (tmp_path / "left-by-a-lost-task.warc.gz").write_bytes(warc_path.read_bytes())
    assert read_warc(spark, str(tmp_path)).count() == 1

    # Simulate a corrupt payload.
    warc_path.write_bytes(
        gzip.compress(
            gzip.decompress(warc_path.read_bytes()).replace(b"\npay", b"\nway")
        )
    )
    with pytest.raises(PythonException, match="damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    write_warc(pages(spark, []), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).collect() == []


def test_sample_pages_match_reference_sql(spark, sample_dir):
    records_df = archived_pages(spark, sample_dir).drop("payload_digest", "file")
    assert_matches_sql(records_df, sample_dir, sql.PAYLOAD_REVISITS)
