"""Tests that results are independent of file layout and out-of-order records are detected."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from keyloom import settings
from keyloom.jobs.links import live, sessions
from keyloom.jobs.links import sql as links_sql
from keyloom.jobs.placement import changes, index, moves
from keyloom.jobs.placement import sql as placement_sql
from keyloom.jobs.topics import keyed
from keyloom.jobs.topics import sql as topics_sql
from keyloom.jobs.words import partitions, windows
from keyloom.jobs.words import sql as words_sql
from keyloom.sources import schemas
from keyloom.sources.tables import table_path
from keyloom.sources.topics import stream_records
from keyloom.streaming.order import (
    offset_order,
    quarantine,
    rough_time_order,
    run_ordered_query,
    time_order,
)
from tests.odd_tables import generate_edge_case_tables
from tests.support import add_file, assert_matches_sql, to_multiset, load, records

CASES = {
    partitions.word_count_periodic: words_sql.WORD_COUNT_PERIODIC,
    live.two_hop_join: links_sql.TWO_HOP_JOIN,
    windows.windowed_word_count: words_sql.WINDOWED_WORD_COUNT,
    index.distinct_list_snapshots: placement_sql.DISTINCT_LIST_SNAPSHOTS,
    changes.first_seen_filter: placement_sql.FIRST_SEEN_FILTER,
    changes.inverted_index_changes: placement_sql.INVERTED_INDEX_CHANGES,
    moves.process_by_key: placement_sql.ORG_MOVES,
    keyed.drop_resends: topics_sql.DROP_RESENDS,
    live.org_to_lkc_index: links_sql.ORG_TO_LKC_INDEX,
    live.join_unmatched: links_sql.JOIN_UNMATCHED,
    sessions.org_sessions: links_sql.ORG_SESSIONS,
}
LIMITS = {"whole": {}, "a file at a time": {settings.FILES_PER_BATCH: 1}}


@pytest.fixture(scope="module")
def dealt_dir(tmp_path_factory):
    """Write each edge-case table with its shuffled rows split round-robin across three files."""
    data_dir = tmp_path_factory.mktemp("dealt")
    for table_name, rows in generate_edge_case_tables().items():
        for file_index in range(3):
            add_file(data_dir / f"{table_name}.parquet", rows[file_index::3])
    return str(data_dir)


@pytest.fixture(scope="module")
def dealt_comparisons(request, spark, dealt_dir):
    """Run the selected comparisons in a thread pool, since small queries are latency-bound."""

    def compare_with_sql(query, limit):
        session = spark.newSession()
        with settings.overridden(session, LIMITS[limit]):
            assert_matches_sql(query(session, dealt_dir), dealt_dir, CASES[query])

    pool = ThreadPoolExecutor(4)
    yield {
        item.nodeid: pool.submit(compare_with_sql, **item.callspec.params)
        for item in request.session.items
        if "dealt_comparisons" in item.fixturenames
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", CASES, ids=lambda query: query.__name__)
@pytest.mark.parametrize("limit", LIMITS)
def test_unordered_files_give_the_same_result(request, dealt_comparisons, query, limit):
    dealt_comparisons[request.node.nodeid].result()


def test_large_micro_batch_resumes_from_failed_chunk(spark, dealt_dir, tmp_path):
    processed_chunks, write_ids = [], []

    def process_batch(batch_df, write_id):
        write_ids.append(write_id)
        if len(write_ids) == 3:
            raise RuntimeError("made-up crash")
        processed_chunks.append(
            sorted(batch_df.select("ts", "partition_id", "log_offset").collect())
        )

    def run_query():
        stream = stream_records(spark, table_path(dealt_dir, "orgs"), uncut=True)
        run_ordered_query(stream, time_order(), process_batch, str(tmp_path))

    with settings.overridden(spark, {settings.RECORDS_PER_BATCH: 20}):
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            run_query()
    run_query()
    sort_keys = sum(processed_chunks, [])
    assert sort_keys == sorted(set(sort_keys)) and len(sort_keys) == len(
        load(dealt_dir, "orgs")
    )
    assert (
        write_ids[2] == write_ids[3]
        and len(processed_chunks) > 10
        and max(map(len, processed_chunks)) <= 40
    )


@pytest.mark.parametrize(
    "order, behind",
    [
        (offset_order(), ["a", "b"]),
        (time_order(), ["a", "b"]),
        (rough_time_order(timedelta(seconds=1)), ["a"]),
    ],
    ids=["offsets", "times", "rough times"],
)
def test_out_of_order_policy_rejects_quarantines_or_accepts_records(
    spark, tmp_path, order, behind
):
    rows = records(*((second, "k", value) for second, value in enumerate("abcd")))
    processed_rows = []

    def run_query():
        stream = stream_records(spark, f"{tmp_path}/in", uncut=True)
        run_ordered_query(
            stream,
            order,
            lambda batch_df, _: processed_rows.extend(batch_df.collect()),
            str(tmp_path),
        )

    add_file(tmp_path / "in", rows[2:3])
    run_query()
    add_file(tmp_path / "in", rows.take([0, 1, 3]))
    with pytest.raises(
        StreamingQueryException, match=f"{len(behind)} records arrived behind"
    ):
        run_query()
    with settings.overridden(spark, {settings.OUT_OF_ORDER: "quarantine"}):
        run_query()
    quarantined_df = quarantine(spark, str(tmp_path), schemas.TEXT_RECORDS).read()
    assert to_multiset(quarantined_df.select("msg_value")) == to_multiset(behind)
    assert sorted([row.msg_value for row in processed_rows] + behind) == list("abcd")

    add_file(tmp_path / "in", rows[:1])
    with settings.overridden(spark, {settings.OUT_OF_ORDER: "accept"}):
        run_query()
    assert processed_rows[-1].msg_value == "a"
