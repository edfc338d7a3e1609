"""Tests for user-defined mappers, folds and processors."""

from collections import defaultdict
from hashlib import sha256

import pytest

from keyloom import settings
from keyloom.jobs.topics import keyed
from keyloom.operators.processors import (
    Fold,
    Processor,
    fold_in_order,
    process_in_order,
)
from keyloom.operators.records import flat_map, from_python
from keyloom.sources.stored import StoredTable
from keyloom.sources.tables import read_records, table_path
from keyloom.sources.topics import stream_records
from keyloom.streaming.processing import process_stream, open_processor_state
from keyloom.streaming.runner import run_foreach_batch
from tests.support import add_file, at, to_multiset, load, records, time_order


def values_by_key(data_dir):
    values = defaultdict(list)
    for row in sorted(load(data_dir, "word_stream_in"), key=time_order):
        if row["msg_key"] is not None:
            values[row["msg_key"]].append(row["msg_value"])
    return values


def make_echo_processor():
    class EchoProcessor(Processor):
        state_schema = "seen array<string>"
        output_schema = "earlier string, ts timestamp"

        def initial_state(self):
            return {"seen": []}

        def process(self, record, state):
            for previous_value in state["seen"]:
                yield previous_value, record.ts
            state["seen"].append(record.value)

    return EchoProcessor()


def test_streaming_python_mapper_matches_column_mapper(spark, odd_dir, tmp_path):
    def emit_both_directions(key, value):
        if key is not None:
            yield key, value
            if value is not None:
                yield value, key

    stream_df = stream_records(spark, table_path(odd_dir, "orgs"))
    mapped_df = flat_map(stream_df, from_python(emit_both_directions))
    output_table = StoredTable(spark, f"{tmp_path}/out", mapped_df.schema.toDDL())
    run_foreach_batch(mapped_df, output_table.append, f"{tmp_path}/checkpoint")
    expected_df = flat_map(read_records(spark, odd_dir, "orgs"), keyed.both_directions)
    assert to_multiset(output_table.read()) == to_multiset(expected_df)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_fold_by_key_computes_hash_chains(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for key, values in values_by_key(data_dir).items():
        if texts := [value for value in values if value is not None]:
            digest = ""
            for text in texts:
                digest = sha256(digest.encode() + text.encode()).hexdigest()
            expected.append((key, len(texts), digest))
    assert to_multiset(keyed.fold_by_key(spark, data_dir)) == to_multiset(expected)


def test_hot_key_is_folded_in_order_across_slices_and_batches(
    spark, odd_dir, tiny_limits
):
    def append_in_place(values, value):
        values.append(value)
        return values

    records_df = read_records(spark, odd_dir, "word_stream_in")
    with settings.overridden(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}
    ):
        folded_df = fold_in_order(records_df, [], append_in_place, "array<string>")
    assert to_multiset(folded_df) == to_multiset(
        (k, len(values), values) for k, values in values_by_key(odd_dir).items()
    )


def test_processor_receives_records_in_time_order_and_can_emit_multiple_rows(spark):
    records_df = spark.createDataFrame(
        records((3, "k", "c"), (1, "k", "a"), (2, "k", "b"), (0, "", "z"))
    )
    result = process_in_order(records_df, make_echo_processor())
    assert to_multiset(result.outputs) == to_multiset(
        [("k", "a", at(2)), ("k", "a", at(3)), ("k", "b", at(3))]
    )
    assert to_multiset(result.states) == to_multiset(
        [("k", ["a", "b", "c"]), ("", ["z"])]
    )


def test_processor_state_persists_across_restarts(spark, tmp_path):
    checkpoint_path = f"{tmp_path}/checkpoint"
    for batch in (records((1, "k", "a"), (1, "idle", "x")), records((2, "k", "b"))):
        stream_df = stream_records(spark, add_file(tmp_path / "in", batch))
        output_df = process_stream(
            stream_df, make_echo_processor(), f"{tmp_path}/out", checkpoint_path
        )
    assert to_multiset(output_df) == to_multiset([("k", "a", at(2))])
    state_df = open_processor_state(
        spark, make_echo_processor(), checkpoint_path
    ).read()
    assert to_multiset(state_df) == to_multiset([("k", ["a", "b"]), ("idle", ["x"])])


def test_fold_resumes_from_checkpoint(spark, tmp_path):
    fold = Fold(">", lambda acc, value: acc + value, "string")
    checkpoint_path = f"{tmp_path}/c"
    for batch in (records((2, "k", "b"), (1, "k", "a")), records((3, "k", "c"))):
        stream_df = stream_records(spark, add_file(tmp_path / "in", batch))
        process_stream(stream_df, fold, f"{tmp_path}/out", checkpoint_path)
    assert to_multiset(
        open_processor_state(spark, fold, checkpoint_path).read()
    ) == to_multiset([("k", 3, ">abc")])
