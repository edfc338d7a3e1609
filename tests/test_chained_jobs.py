"""Tests for jobs that consume other jobs' output topics."""

from collections import defaultdict

from keyloom.jobs.placement.changes import run_index_changes
from keyloom.jobs.topics import chained, transfer, wire
from keyloom.jobs.topics import sql as topics_sql
from keyloom.jobs.words.totals import run_word_count
from tests.support import add_file, assert_matches_sql, to_multiset, records


def test_count_consumer_reads_word_count_output(spark, tmp_path):
    topic = f"topic:{tmp_path}/word_count_out"
    output_paths = [
        f"{tmp_path}/{name}" for name in ("lines", "quarantine", "consumer")
    ]
    for text in ("a b c d e f g h", "a h h"):
        source = add_file(tmp_path / "in", records((0, "k", text)))
        run_word_count(spark, source, topic, f"{tmp_path}/job")
        lines_df = wire.run_count_consumer(spark, topic, wire.ALL_TOPICS, *output_paths)

    offsets_by_partition = defaultdict(list)
    updates = defaultdict(list)
    for row in sorted(lines_df.collect()):
        offsets_by_partition[row.topic, row.partition_id].append(row.log_offset)
        updates[row.msg_key, row.partition_id].append(row.count_value)
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert {name for name, _ in offsets_by_partition} == {"word_count_out"} and len(
        offsets_by_partition
    ) > 1
    assert [counts for _, counts in sorted(updates.items())] == [
        [1, 2],
        *[[1]] * 6,
        [1, 3],
    ]


def test_offsets_follow_per_key_update_order_within_one_write(spark, tmp_path):
    source = add_file(tmp_path / "in", records(*((n, f"o{n}", "p") for n in range(12))))
    topic = f"topic:{tmp_path}/lists"
    run_index_changes(spark, source, f"{tmp_path}/through", topic, f"{tmp_path}/job")
    lines_df = transfer.run_consume(
        spark, topic, f"{tmp_path}/lines", f"{tmp_path}/consumer", "lists"
    )
    assert to_multiset(
        (row.log_offset, row.display_line.count(",")) for row in lines_df.collect()
    ) == to_multiset((n, n) for n in range(12))


def test_consumers_receive_output_of_all_three_jobs(spark, odd_dir):
    consumed_df = chained.consume_job_outputs(spark, odd_dir)
    position_counts = to_multiset(
        consumed_df.select("topic", "partition_id", "log_offset")
    )
    assert all(
        min(position[1:]) >= 0 and count == 1
        for position, count in position_counts.items()
    )
    actual_df = consumed_df.drop("partition_id", "log_offset")
    assert_matches_sql(actual_df, odd_dir, topics_sql.CONSUMED_JOB_OUTPUTS)
