"""Tests for processors with stream-time callbacks, checked against a pure Python reference."""

from collections import defaultdict
from datetime import timedelta

import pytest

from keyloom import settings
from keyloom.jobs.health.silence import process_with_ticks
from keyloom.operators.ticks import TickingProcessor
from keyloom.sources.topics import stream_records
from keyloom.streaming.processing import process_stream_with_ticks
from tests.support import TEXT_RECORD_SCHEMA, add_file, at, to_multiset, load, table


def silent_senders(rows):
    stores, stream_times = defaultdict(dict), {}
    for row in sorted(rows, key=lambda row: row["log_offset"]):
        partition, ts = row["partition_id"], row["ts"]
        store = stores[partition]
        previous_time = stream_times.get(partition)
        stream_times[partition] = stream_time = max(ts, previous_time or ts)
        if row["msg_key"] is not None:
            store.setdefault(row["msg_key"], []).append(ts)
        if previous_time is None or stream_time.replace(
            microsecond=0
        ) > previous_time.replace(microsecond=0):
            for sender, timestamps in list(store.items()):
                if stream_time - max(timestamps) > timedelta(seconds=10):
                    yield partition, stream_time, sender, len(store.pop(sender)), max(
                        timestamps
                    )


@pytest.mark.parametrize(
    "tables, most_records", [("sample_dir", 10**9), ("odd_dir", 60)]
)
def test_detects_inactive_senders(spark, request, tables, most_records):
    data_dir = request.getfixturevalue(tables)
    with settings.overridden(spark, {settings.RECORDS_PER_BATCH: most_records}):
        actual = to_multiset(process_with_ticks(spark, data_dir))
    assert actual and actual == to_multiset(
        silent_senders(load(data_dir, "word_stream_in"))
    )


def test_callback_state_updates_persist_across_restarts(spark, tmp_path):
    class HalvingProcessor(TickingProcessor):
        store_name, entry_schema, output_schema = (
            "sums",
            "n bigint",
            "key string, n bigint",
        )

        def process(self, record, store):
            store.setdefault(record.key, {"n": 0})["n"] += int(record.value)

        def on_tick(self, stream_micros, store):
            for key, entry in store.items():
                entry["n"] //= 2
                yield key, entry["n"]

    batches = [
        [(0, 0, at(1), "a", "16"), (1, 0, at(1), "a", "4")],
        [(0, 1, at(59), "b", "6")],
        [(0, 2, at(300), "a", "2"), (1, 1, at(60), "c", "0")],
    ]
    for batch in batches:
        stream_df = stream_records(
            spark,
            add_file(tmp_path / "in", table(TEXT_RECORD_SCHEMA, batch)),
            uncut=True,
        )
        paths = f"{tmp_path}/out", f"{tmp_path}/checkpoint"
        output_df = process_stream_with_ticks(
            stream_df, HalvingProcessor(), timedelta(minutes=1), *paths
        )
    expected_initial = [(0, at(1), "a", 8), (1, at(1), "a", 2)]
    expected_after_restart = [
        (0, at(300), "a", 5),
        (0, at(300), "b", 3),
        (1, at(60), "a", 1),
        (1, at(60), "c", 0),
    ]
    assert to_multiset(output_df) == to_multiset(
        expected_initial + expected_after_restart
    )
