"""Tests that streaming jobs match an uninterrupted run after restarts and crashes.

The edge-case tables arrive in three batches, and the job is started after each. During the second
batch, a crash is injected after every write, forcing a replay of that write's micro-batch.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from keyloom import settings
from keyloom.jobs.links import live, sessions
from keyloom.jobs.links import sql as links_sql
from keyloom.jobs.logs import alerts
from keyloom.jobs.logs import sql as logs_sql
from keyloom.jobs.placement import changes, index, moves
from keyloom.jobs.placement import sql as placement_sql
from keyloom.jobs.topics import groups, keyed, transfer, wire
from keyloom.jobs.topics import sql as topics_sql
from keyloom.jobs.words import partitions, totals, windows
from keyloom.jobs.words import sql as words_sql
from keyloom.sources import stored
from keyloom.sources.files import OwnFolder
from keyloom.sources.tables import table_path
from tests.support import add_file, to_multiset, query_duckdb

ANY_ORDER = []
OFFSET_ORDER = ["log_offset"]
TIME_ORDER = ["ts", "partition_id", "log_offset"]
WORD_SOURCES = {"source": "word_stream_in"}
ORG_SOURCES = {"source": "orgs"}
RAW_RECORD_SOURCES = {"source": "wire_records"}
LOG_LINE_SOURCES = {"source": "client_log_lines"}
LINK_SOURCES = {"org_source": "org_to_env", "lkc_source": "env_to_lkc"}
ZERO_LATENESS = {"lateness": timedelta(0)}


@dataclass(frozen=True)
class RestartCase:
    """A streaming job with its input tables, their arrival order and its reference SQL."""

    job: Callable
    streams: dict[str, str]
    order: list[str]
    sql: str
    tables: dict[str, str] = field(default_factory=dict)
    outputs: tuple[str, ...] = ()
    options: dict = field(default_factory=dict)
    last_options: dict = field(default_factory=dict)
    columns: tuple[str, ...] = ("*",)


CASES = [
    RestartCase(totals.run_word_count, WORD_SOURCES, ANY_ORDER, words_sql.WORD_COUNT),
    RestartCase(
        totals.run_word_count_bootstrap,
        WORD_SOURCES,
        ANY_ORDER,
        words_sql.WORD_COUNT_BOOTSTRAP,
        tables={"documents": "documents"},
    ),
    RestartCase(
        partitions.run_word_count_periodic,
        WORD_SOURCES,
        OFFSET_ORDER,
        words_sql.WORD_COUNT_PERIODIC,
    ),
    RestartCase(
        windows.run_windowed_word_count,
        WORD_SOURCES,
        OFFSET_ORDER,
        words_sql.WINDOWED_WORD_COUNT,
        outputs=("late_target",),
    ),
    RestartCase(
        windows.run_top_words, WORD_SOURCES, ANY_ORDER, words_sql.TOP_WORDS_BY_WINDOW
    ),
    RestartCase(
        index.run_inverted_index,
        ORG_SOURCES,
        ANY_ORDER,
        placement_sql.RESUME_AND_RESCALE,
        last_options={"parallelism": 8},
    ),
    RestartCase(
        index.run_index_snapshots,
        ORG_SOURCES,
        TIME_ORDER,
        placement_sql.DISTINCT_LIST_SNAPSHOTS,
    ),
    RestartCase(
        changes.run_index_changes,
        ORG_SOURCES,
        TIME_ORDER,
        placement_sql.INVERTED_INDEX_CHANGES,
        outputs=("through",),
    ),
    RestartCase(
        changes.run_first_seen_filter,
        ORG_SOURCES,
        TIME_ORDER,
        placement_sql.FIRST_SEEN_FILTER,
        columns=("msg_key", "msg_value", *TIME_ORDER),
    ),
    RestartCase(
        moves.run_current_index, ORG_SOURCES, ANY_ORDER, placement_sql.CURRENT_INDEX
    ),
    RestartCase(
        moves.run_move_reports, ORG_SOURCES, TIME_ORDER, placement_sql.ORG_MOVES
    ),
    RestartCase(
        live.run_two_hop_join, LINK_SOURCES, OFFSET_ORDER, links_sql.TWO_HOP_JOIN
    ),
    RestartCase(
        live.run_two_hop_join,
        LINK_SOURCES,
        OFFSET_ORDER,
        links_sql.TWO_HOP_JOIN,
        options={"org_partitions": 3, "lkc_partitions": 3},
    ),
    RestartCase(
        live.run_org_to_lkc_index,
        LINK_SOURCES,
        TIME_ORDER,
        links_sql.ORG_TO_LKC_INDEX,
        options=ZERO_LATENESS,
    ),
    RestartCase(
        live.run_unmatched_report,
        LINK_SOURCES,
        TIME_ORDER,
        links_sql.JOIN_UNMATCHED,
        options=ZERO_LATENESS,
        last_options={"input_ends": True},
    ),
    RestartCase(
        live.run_lkc_owners, LINK_SOURCES, ANY_ORDER, links_sql.CURRENT_LKC_OWNERS
    ),
    RestartCase(
        sessions.run_org_sessions,
        {"source": "org_to_env"},
        TIME_ORDER,
        links_sql.ORG_SESSIONS,
        options=ZERO_LATENESS,
    ),
    RestartCase(
        keyed.run_count_by_key, WORD_SOURCES, ANY_ORDER, topics_sql.COUNT_BY_KEY
    ),
    RestartCase(
        keyed.run_drop_resends,
        WORD_SOURCES,
        TIME_ORDER,
        topics_sql.DROP_RESENDS,
        options=ZERO_LATENESS,
    ),
    RestartCase(
        transfer.run_consume,
        ORG_SOURCES,
        OFFSET_ORDER,
        topics_sql.PRODUCE_AND_CONSUME,
        options={"topic_name": "orgs"},
    ),
    RestartCase(
        wire.run_changelog_table,
        RAW_RECORD_SOURCES,
        ANY_ORDER,
        topics_sql.CHANGELOG_TO_TABLE,
    ),
    RestartCase(
        groups.run_group_delivery,
        RAW_RECORD_SOURCES,
        ANY_ORDER,
        topics_sql.INCREMENTAL_CONSUME,
        tables={"commits": "offset_commits"},
        columns=("group_id", "topic", "partition_id", "log_offset", "ts"),
    ),
    RestartCase(
        alerts.run_alert_counts, LOG_LINE_SOURCES, ANY_ORDER, logs_sql.LOG_ALERT_COUNTS
    ),
]


def split_into_three_batches(data_dir, table_name, order):
    """Split a table in three. The two link topics use different boundaries so one runs ahead."""
    rows = pq.read_table(table_path(data_dir, table_name))
    if order:
        rows = rows.sort_by([(column, "ascending") for column in order])
    split_fractions = (
        [0, 0.15, 0.8, 1] if table_name == "env_to_lkc" else [0, 0.35, 0.7, 1]
    )
    return [
        rows[start:end]
        for start, end in pairwise(
            int(len(rows) * fraction) for fraction in split_fractions
        )
    ]


def build_job_arguments(case, data_dir, work_dir):
    dir_params = [*case.streams, *case.outputs, "target", "checkpoint"]
    table_paths = {
        name: table_path(data_dir, table) for name, table in case.tables.items()
    }
    return (
        {name: str(work_dir / name) for name in dir_params} | table_paths | case.options
    )


def crash_after_each_write(run_job, monkeypatch):
    original_rename = OwnFolder.rename_to

    def rename_and_crash(folder, target):
        original_rename(folder, target)
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch:
        patch.setattr(OwnFolder, "rename_to", rename_and_crash)
        for crash_count in range(10):
            try:
                run_job()
                return crash_count
            except StreamingQueryException as error:
                assert "made-up crash" in str(error)
    pytest.fail("the job keeps writing")


@pytest.mark.parametrize("case", CASES, ids=lambda case: case.job.__name__)
def test_result_matches_sql_after_restarts_and_crashes(
    spark, odd_dir, tmp_path, monkeypatch, case
):
    job_kwargs = build_job_arguments(case, odd_dir, tmp_path)

    def write_input_batch(batch_index):
        for name, table in case.streams.items():
            add_file(
                job_kwargs[name],
                split_into_three_batches(odd_dir, table, case.order)[batch_index],
            )

    write_input_batch(0)
    case.job(spark, **job_kwargs)
    write_input_batch(1)
    assert (
        crash_after_each_write(lambda: case.job(spark, **job_kwargs), monkeypatch) > 0
    )
    write_input_batch(2)
    result_df = case.job(spark, **job_kwargs, **case.last_options)

    assert to_multiset(result_df.select(*case.columns)) == to_multiset(
        query_duckdb(odd_dir, case.sql)
    )


COMPACTING_JOBS = (
    moves.run_current_index,
    changes.run_first_seen_filter,
    live.run_two_hop_join,
)
WRITTEN_ONCE_PER_BATCH = {"marks", "loads"}


@pytest.mark.parametrize(
    "case",
    {case.job: case for case in CASES if case.job in COMPACTING_JOBS}.values(),
    ids=lambda case: case.job.__name__,
)
def test_result_matches_sql_after_compaction_in_single_run(
    spark, odd_dir, tmp_path, monkeypatch, case
):
    monkeypatch.setattr(stored, "COMPACT_AFTER", 2)
    job_kwargs = build_job_arguments(case, odd_dir, tmp_path)
    for name, table in case.streams.items():
        for batch in split_into_three_batches(odd_dir, table, case.order):
            add_file(job_kwargs[name], batch[:10])
            add_file(job_kwargs[name], batch[10:])
    with settings.overridden(spark, {settings.FILES_PER_BATCH: 1}):
        result_df = case.job(spark, **job_kwargs)

    assert to_multiset(result_df.select(*case.columns)) == to_multiset(
        query_duckdb(odd_dir, case.sql)
    )
    first_segment_paths = tmp_path.glob("checkpoint/tables/*/segment=0000000001-*")
    assert {path.parent.name for path in first_segment_paths} <= WRITTEN_ONCE_PER_BATCH
