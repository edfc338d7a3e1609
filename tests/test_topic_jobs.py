"""Tests for topic jobs that cannot be expressed in SQL, checked against pure Python references."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from keyloom.jobs.health.keys import rescale_gain
from keyloom.jobs.topics import groups, transfer, wire
from keyloom.sources import schemas
from keyloom.sources.stored import StoredTable
from keyloom.sources.tables import read_table, stream_table, table_path
from keyloom.streaming.runner import run_foreach_batch
from tests.support import add_file, to_multiset, load, records, time_order


def repaired(data):
    return None if data is None else data.decode(errors="replace")


def wire_records(data_dir, counts):
    formats = {
        row["topic"]: row["value_format"] for row in load(data_dir, "topic_formats")
    }
    rows = {tuple(row.values()) for row in load(data_dir, "wire_records")}
    return [row for row in rows if (formats.get(row[0]) == "long") == counts]


def text_records(data_dir):
    return [
        (
            *row[:4],
            *map(repaired, row[4:]),
            all(repaired(b).encode() == b for b in row[4:] if b),
        )
        for row in wire_records(data_dir, counts=False)
    ]


def count_records(data_dir):
    rows = []
    for topic, partition, offset, _, key, value in wire_records(data_dir, counts=True):
        if value is None or len(value) == 8:
            decoded = repaired(key), value and int.from_bytes(value, "big", signed=True)
            display_values = ["null" if field is None else field for field in decoded]
            line = "Consumed message from topic {}: key = {} value = {}".format(
                topic, *display_values
            )
            rows.append((topic, partition, offset, *decoded, line))
    return rows


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_decodes_text_topics(spark, data_dir):
    assert to_multiset(wire.record_scan(spark, data_dir)) == to_multiset(
        text_records(data_dir)
    )


def test_decodes_text_topics_from_stream(spark, odd_dir, tmp_path):
    stream_df = stream_table(
        spark, table_path(odd_dir, "wire_records"), schemas.WIRE_RECORDS
    )
    formats_df = read_table(
        spark, table_path(odd_dir, "topic_formats"), schemas.TOPIC_FORMATS
    )
    decoded_df = wire.decode_text_records(stream_df, formats_df)
    output_table = StoredTable(spark, f"{tmp_path}/out", decoded_df.schema.toDDL())
    run_foreach_batch(decoded_df, output_table.append, f"{tmp_path}/checkpoint")
    assert to_multiset(output_table.read()) == to_multiset(text_records(odd_dir))
    with pytest.raises(schemas.SchemaError, match="key_bytes"):
        wire.decode_text_records(stream_df.drop("key_bytes"), formats_df)


def test_streaming_scan_deduplicates_across_batches(spark, odd_dir, tmp_path):
    rows = pq.read_table(table_path(odd_dir, "wire_records"))
    paths = (
        table_path(odd_dir, "topic_formats"),
        f"{tmp_path}/out",
        f"{tmp_path}/checkpoint",
    )
    for overlapping_batch in (rows[:200], rows[100:]):
        decoded_df = wire.run_record_scan(
            spark, add_file(tmp_path / "in", overlapping_batch), *paths
        )
    assert to_multiset(decoded_df) == to_multiset(text_records(odd_dir))
    assert list(tmp_path.glob("out/*/by_topic=notes"))


def test_decodes_count_topics(spark, data_dir):
    assert to_multiset(wire.count_topic_consume(spark, data_dir)) == to_multiset(
        count_records(data_dir)
    )


def test_each_count_record_is_decoded_or_quarantined_once(spark, odd_dir, tmp_path):
    rows = pq.read_table(table_path(odd_dir, "wire_records"))
    output_paths = [
        f"{tmp_path}/{name}" for name in ("counts", "quarantine", "checkpoint")
    ]
    for overlapping_batch in (rows[:200], rows[100:]):
        source_path = add_file(tmp_path / "in", overlapping_batch)
        counts_df = wire.run_count_consumer(
            spark, source_path, table_path(odd_dir, "topic_formats"), *output_paths
        )
    malformed = [
        r for r in wire_records(odd_dir, True) if r[5] is not None and len(r[5]) != 8
    ]
    assert to_multiset(counts_df) == to_multiset(count_records(odd_dir))
    assert to_multiset(
        StoredTable(spark, output_paths[1], schemas.WIRE_RECORDS).read()
    ) == to_multiset(malformed)


def test_group_delivery_is_idempotent_and_commits_offsets(spark, odd_dir, tmp_path):
    source_paths = table_path(odd_dir, "wire_records"), table_path(
        odd_dir, "offset_commits"
    )
    paths = *source_paths, f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    delivered = to_multiset(groups.run_group_delivery(spark, *paths))
    assert to_multiset(groups.run_group_delivery(spark, *paths)) == delivered
    assert {row[1:] for row in delivered} <= {
        tuple(row.values()) for row in load(odd_dir, "wire_records")
    }
    end_offsets = {
        row[:3]: row[3] + 1 for row in sorted(delivered, key=lambda row: row[3])
    }
    offsets_df = groups.get_offset_state(spark, f"{tmp_path}/out").read()
    assert to_multiset(offsets_df) == to_multiset(
        (*group_partition, offset) for group_partition, offset in end_offsets.items()
    )


def test_rekey_assigns_offsets_in_time_order(spark, data_dir, tiny_limits):
    source_rows = load(data_dir, "orgs")
    rekeyed_df = transfer.rekey_through_topic(spark, data_dir)
    assert to_multiset(rekeyed_df.drop("new_partition", "new_offset")) == to_multiset(
        (
            row["partition_id"],
            row["log_offset"],
            row["ts"],
            row["msg_value"],
            row["msg_key"],
        )
        for row in source_rows
        if row["msg_key"] is not None and row["msg_value"] is not None
    )
    offsets_by_partition = defaultdict(list)
    partitions_by_key = defaultdict(set)
    for row in sorted(rekeyed_df.toArrow().to_pylist(), key=time_order):
        offsets_by_partition[row["new_partition"]].append(row["new_offset"])
        partitions_by_key[row["new_key"]].add(row["new_partition"])
    assert set(offsets_by_partition) <= set(
        range(len({row["partition_id"] for row in source_rows}))
    )
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert all(len(partitions) == 1 for partitions in partitions_by_key.values())


def test_estimated_rescale_gain_matches_actual_rekey(spark, data_dir, tmp_path):
    estimate_df = rescale_gain(spark, data_dir)
    assert estimate_df.count() == 3 * 8
    rekeyed_df = transfer.run_rekey(
        spark, table_path(data_dir, "orgs"), str(tmp_path), "all", 24
    )
    partition_sizes = to_multiset(rekeyed_df.select("new_partition"))
    max_size = max(partition_sizes.values())
    assert to_multiset(
        estimate_df.filter("topic = 'orgs' AND partitions = 24")
    ) == to_multiset(
        [
            (
                "orgs",
                24,
                24 - len(partition_sizes),
                max_size,
                partition_sizes.total() / max_size,
            )
        ]
    )


def test_rekey_continues_offsets_and_ignores_retries(spark, tmp_path):
    rng = random.Random(0)
    for load_id in ("a", "b"):
        add_file(
            tmp_path / load_id,
            records(*((i, "org", f"{rng.random()}") for i in range(300))),
        )
    for load_id in ("a", "b", "a"):
        rekeyed_df = transfer.run_rekey(
            spark, f"{tmp_path}/{load_id}", f"{tmp_path}/out", load_id, 3
        )
    partition_offsets = to_multiset(rekeyed_df.select("new_partition", "new_offset"))
    partition_sizes = Counter(
        partition for partition, _ in partition_offsets.elements()
    )
    assert (
        partition_sizes.total() == 600
        and min(partition_sizes[partition] for partition in range(3)) > 150
    )
    assert partition_offsets == to_multiset(
        (p, offset) for p, size in partition_sizes.items() for offset in range(size)
    )
