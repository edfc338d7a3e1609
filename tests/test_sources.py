"""Tests for input readers and idempotent writes to tables and topics."""

import gzip
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from keyloom import settings
from keyloom.sources import schemas, stored
from keyloom.sources.files import OwnFolder
from keyloom.sources.loads import split_by_offset
from keyloom.sources.log_files import read_log_lines
from keyloom.sources.stored import KeyedTable, StoredTable
from keyloom.sources.tables import read_records, read_table, stream_table
from keyloom.sources.workspace import new_work_dir
from keyloom.streaming.runner import run_foreach_batch
from keyloom.streaming.state import open_state_table
from tests.support import to_multiset


def pairs(spark, *rows):
    return spark.createDataFrame(rows, "key string, n bigint")


@pytest.mark.parametrize("read", [read_table, stream_table])
def test_rejects_input_with_mismatched_schema(spark, tmp_path, read):
    spark.range(1).selectExpr("string(id) AS doc_id").write.parquet(
        f"{tmp_path}/documents"
    )
    with pytest.raises(
        schemas.SchemaError, match="doc_id must be bigint.*text must be string"
    ):
        read(spark, f"{tmp_path}/documents", schemas.DOCUMENTS)


def test_append_is_idempotent(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"), "key string, n bigint")
    assert table.read().count() == 0
    for write_id in ["load 1/a=*", "load-2", "load 1/a=*"]:
        table.append(pairs(spark, (write_id, 1)), write_id)
    assert to_multiset(table.read()) == to_multiset([("load 1/a=*", 1), ("load-2", 1)])
    assert to_multiset(table.read(before="load-2")) == to_multiset([("load 1/a=*", 1)])


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key string, n bigint", ["key"])
    table.upsert(pairs(spark, ("a", 1)), "first")
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "string(id) key", "1 DIV (7 - id) n"
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df, "second")
    assert table.write_ids() == ["first"]
    assert to_multiset(table.read()) == to_multiset([("a", 1)])

    table.merge(pairs(spark, ("a", 2), ("b", 5)), "second", n=F.sum("n"))
    assert to_multiset(table.read()) == to_multiset([("a", 3), ("b", 5)])


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_merge_aggregates_changes_with_current_rows_only(
    spark, tmp_path, broadcast_rows
):
    table = KeyedTable(spark, str(tmp_path), "key string, n bigint", ["key"])
    table.upsert(
        pairs(spark, *((key, 1) for key in ("a", "b", "c", "d", "", None))), "first"
    )
    table.upsert(
        pairs(spark, ("a", 2), ("b", 0), ("d", 0)), "second", delete=F.col("n") == 0
    )
    changes_df = pairs(
        spark, ("a", 10), ("a", 10), ("b", 10), ("", None), ("e", 10), (None, 10)
    )
    expected = [("a", 22), ("b", 10), ("", 1), ("e", 10), (None, 10)]
    with settings.overridden(spark, {settings.BROADCAST_ROWS: broadcast_rows}):
        for _ in range(2):
            assert to_multiset(
                table.merge(changes_df, "third", n=F.sum("n"))
            ) == to_multiset(expected)
        for i, empty_df in enumerate(
            [changes_df.limit(0), changes_df.filter("n < 0").distinct()]
        ):
            assert table.merge(empty_df, f"empty-{i}", n=F.sum("n")).count() == 0
    assert to_multiset(table.read()) == to_multiset([*expected, ("c", 1)])


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "COMPACT_AFTER", 2)
    table = KeyedTable(spark, str(tmp_path), "key string, n bigint", ["key"])
    changes = [
        [("a", 1), ("b", 1), ("c", 1)],
        [("a", 0)],
        [("b", 0)],
        [("b", 7)],
        [("c", 2)],
    ]
    for i, rows in [*enumerate(changes), (0, changes[0])]:
        table.upsert(pairs(spark, *rows), f"write-{i}", delete=F.col("n") == 0)
    assert to_multiset(table.read()) == to_multiset([("b", 7), ("c", 2)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert to_multiset(table.read(before="write-3")) == to_multiset([("c", 1)])


def test_state_table_expires_only_versions_written_by_same_instance(spark, tmp_path):
    open_state_table(spark, str(tmp_path), "t", "id bigint").replace(
        spark.range(1), "earlier start"
    )
    table = open_state_table(spark, str(tmp_path), "t", "id bigint")
    for size in (2, 3, 4, 5):
        table.replace(spark.range(size), f"batch {size}")
    retained_write_ids = [segment.write_id for segment in table.segments()]
    assert retained_write_ids == ["earlier start", "batch 4", "batch 5"]
    assert (table.read(before="batch 5").count(), table.read().count()) == (4, 5)


def test_partition_directories_support_arbitrary_values(spark, tmp_path):
    rows = [("plain-1", 1), ("", 2), ("a/b=c", 3), ("x" * 700, 4), ("007", 5)]
    table = StoredTable(spark, str(tmp_path), "key string, n bigint", folder_by="key")
    assert to_multiset(table.replace(pairs(spark, *rows))) == to_multiset(rows)
    assert len(list(tmp_path.glob("segment=*/by_key=*"))) == len(rows)
    assert list(tmp_path.glob("segment=*/by_key=plain-1"))


def test_managed_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnFolder(spark, str(tmp_path))


def make_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_work_dir_uses_configured_checkpoint_dir():
    session = make_session("yarn", "hdfs:///shared/")
    assert new_work_dir(session, "job").startswith("hdfs:///shared/keyloom/")
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_work_dir_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_dir(make_session("yarn", None), "job")


def test_streams_table_partitioned_by_day(spark, sample_dir, tmp_path):
    records_df = read_records(spark, sample_dir, "orgs")
    records_df.withColumn("day", F.to_date("ts")).write.partitionBy("day").parquet(
        f"{tmp_path}/in"
    )
    output_table = StoredTable(spark, f"{tmp_path}/copy", schemas.TEXT_RECORDS)
    stream_df = stream_table(spark, f"{tmp_path}/in", schemas.TEXT_RECORDS)
    run_foreach_batch(stream_df, output_table.append, f"{tmp_path}/checkpoint")
    assert to_multiset(output_table.read()) == to_multiset(records_df)


def test_split_by_offset_preserves_order_within_partitions(spark, sample_dir):
    records_df = read_records(spark, sample_dir, "orgs")
    loads = [load_df.collect() for load_df in split_by_offset(records_df, 3)]
    assignments = sorted(
        (*row[:2], load_index) for load_index, load in enumerate(loads) for row in load
    )
    assert assignments == sorted(assignments, key=lambda row: (row[0], row[2]))
    assert (
        len({row[:2] for row in assignments}) == len(assignments) == records_df.count()
    )
    assert min(map(len, loads)) > len(assignments) / 4


def test_log_reader_preserves_line_order_across_file_splits(spark, tmp_path):
    texts = [f"line {number} «é»" if number % 9 else "" for number in range(1, 3000)]
    (tmp_path / "run-17.log").write_text("\r\n".join(texts) + "\r\n", encoding="utf-8")
    (tmp_path / "4.log.gz").write_bytes(gzip.compress(b"one\ntwo"))
    (tmp_path / "host-a.log").write_text("only")
    with settings.overridden(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        lines_df = read_log_lines(spark, f"files:{tmp_path}")
    assert to_multiset(lines_df.filter("run_id IN (4, 17)")) == to_multiset(
        [
            (4, 1, "one"),
            (4, 2, "two"),
            *((17, line_no, text) for line_no, text in enumerate(texts, 1)),
        ]
    )
    assert to_multiset(
        lines_df.filter("run_id NOT IN (4, 17)").drop("run_id")
    ) == to_multiset([(1, "only")])


def test_log_reader_rejects_duplicate_run_ids(spark, tmp_path):
    for name in ("7.log", "run-7.log"):
        (tmp_path / name).write_text("line")
    with pytest.raises(ValueError, match="both stand for run 7"):
        read_log_lines(spark, f"files:{tmp_path}")
