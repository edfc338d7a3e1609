"""Check every query that can be expressed in SQL against its reference SQL.

Each query runs on the sample tables, and on the edge-case tables with skew-aware plans.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from keyloom import settings
from keyloom.jobs.health import keys, traffic
from keyloom.jobs.health import partitions as partition_health
from keyloom.jobs.health import sql as health_sql
from keyloom.jobs.links import history, impact, live, sessions
from keyloom.jobs.links import sql as links_sql
from keyloom.jobs.logs import alerts, events, ownership, progress, rebalances
from keyloom.jobs.logs import sql as logs_sql
from keyloom.jobs.placement import changes, index, moves, overlap
from keyloom.jobs.placement import sql as placement_sql
from keyloom.jobs.topics import groups, keyed, mirror, transfer, wire
from keyloom.jobs.topics import sql as topics_sql
from keyloom.jobs.words import occurrences, partitions, totals, windows
from keyloom.jobs.words import sql as words_sql
from tests.support import TINY_LIMITS, assert_matches_sql, query_duckdb

CASES = [
    (occurrences.flat_map_words, words_sql.FLAT_MAP_WORDS),
    (occurrences.key_by_value, words_sql.KEY_BY_VALUE),
    (occurrences.count_changelog, words_sql.COUNT_CHANGELOG),
    (occurrences.word_postings, words_sql.WORD_POSTINGS),
    (partitions.partition_word_count, words_sql.PARTITION_WORD_COUNT),
    (partitions.state_scan, words_sql.STATE_SCAN),
    (partitions.word_count_periodic, words_sql.WORD_COUNT_PERIODIC),
    (totals.word_count, words_sql.WORD_COUNT),
    (totals.count_topic_roundtrip, words_sql.COUNT_TOPIC_ROUNDTRIP),
    (totals.word_count_bootstrap, words_sql.WORD_COUNT_BOOTSTRAP),
    (totals.word_count_merge, words_sql.WORD_COUNT_MERGE),
    (windows.windowed_word_count, words_sql.WINDOWED_WORD_COUNT),
    (windows.top_words_by_window, words_sql.TOP_WORDS_BY_WINDOW),
    (changes.inverted_index_changes, placement_sql.INVERTED_INDEX_CHANGES),
    (changes.first_seen_filter, placement_sql.FIRST_SEEN_FILTER),
    (changes.distinct_list_on_change, placement_sql.INVERTED_INDEX_CHANGES),
    (changes.distinct_list_changelog, placement_sql.DISTINCT_LIST_CHANGELOG),
    (index.inverted_index, placement_sql.INVERTED_INDEX),
    (index.resume_and_rescale, placement_sql.RESUME_AND_RESCALE),
    (index.distinct_list_snapshots, placement_sql.DISTINCT_LIST_SNAPSHOTS),
    (index.inverted_index_merge, placement_sql.INVERTED_INDEX_MERGE),
    (moves.current_index, placement_sql.CURRENT_INDEX),
    (moves.stale_index_entries, placement_sql.STALE_INDEX_ENTRIES),
    (moves.placement_history, placement_sql.PLACEMENT_HISTORY),
    (moves.count_snapshots, placement_sql.COUNT_SNAPSHOTS),
    (moves.process_by_key, placement_sql.ORG_MOVES),
    (overlap.similar_pkcs, placement_sql.SIMILAR_PKCS),
    (overlap.placement_components, placement_sql.PLACEMENT_COMPONENTS),
    (history.windowed_join, links_sql.WINDOWED_JOIN),
    (history.join_late_backfill, links_sql.JOIN_LATE_BACKFILL),
    (history.join_window_coverage, links_sql.JOIN_WINDOW_COVERAGE),
    (history.lkc_owner_as_of, links_sql.LKC_OWNER_AS_OF),
    (history.distinct_list_by_key, links_sql.DISTINCT_LIST_BY_KEY),
    (history.render_list, links_sql.ENV_LISTS),
    (impact.pkc_blast_radius, links_sql.PKC_BLAST_RADIUS),
    (impact.impact_hops, links_sql.IMPACT_HOPS),
    (live.two_hop_join, links_sql.TWO_HOP_JOIN),
    (live.org_to_lkc_index, links_sql.ORG_TO_LKC_INDEX),
    (live.join_unmatched, links_sql.JOIN_UNMATCHED),
    (live.current_lkc_owners, links_sql.CURRENT_LKC_OWNERS),
    (sessions.org_sessions, links_sql.ORG_SESSIONS),
    (groups.incremental_consume, topics_sql.INCREMENTAL_CONSUME),
    (groups.consumer_lag, topics_sql.CONSUMER_LAG),
    (groups.commit_latency, topics_sql.COMMIT_LATENCY),
    (groups.reread_records, topics_sql.REREAD_RECORDS),
    (keyed.swap_key_value, topics_sql.SWAP_KEY_VALUE),
    (keyed.map_records, topics_sql.BOTH_DIRECTIONS),
    (keyed.count_by_key, topics_sql.COUNT_BY_KEY),
    (keyed.drop_resends, topics_sql.DROP_RESENDS),
    (transfer.record_sink, topics_sql.RECORD_SINK),
    (transfer.produce_and_consume, topics_sql.PRODUCE_AND_CONSUME),
    (mirror.raw_topic_mirror, topics_sql.RAW_TOPIC_MIRROR),
    (wire.changelog_to_table, topics_sql.CHANGELOG_TO_TABLE),
    (wire.compaction_savings, topics_sql.COMPACTION_SAVINGS),
    (keys.hot_keys, health_sql.HOT_KEYS),
    (keys.split_keys, health_sql.SPLIT_KEYS),
    (partition_health.topic_audit, health_sql.TOPIC_AUDIT),
    (traffic.traffic_forecast, health_sql.TRAFFIC_FORECAST),
    (alerts.log_alert_counts, logs_sql.LOG_ALERT_COUNTS),
    (events.client_log_events, logs_sql.CLIENT_LOG_EVENTS),
    (ownership.partition_ownership, logs_sql.PARTITION_OWNERSHIP),
    (ownership.ownership_conflicts, logs_sql.OWNERSHIP_CONFLICTS),
    (ownership.assignment_balance, logs_sql.ASSIGNMENT_BALANCE),
    (progress.member_state_durations, logs_sql.MEMBER_STATE_DURATIONS),
    (progress.offset_progress, logs_sql.OFFSET_PROGRESS),
    (progress.offset_rewinds, logs_sql.OFFSET_REWINDS),
    (rebalances.partition_pauses, logs_sql.PARTITION_PAUSES),
    (rebalances.rebalance_impact, logs_sql.REBALANCE_IMPACT),
    (rebalances.rebalance_storms, logs_sql.REBALANCE_STORMS),
    (rebalances.protocol_comparison, logs_sql.PROTOCOL_COMPARISON),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir):
    """Run the selected comparisons in a thread pool, since small queries are latency-bound."""
    datasets = {"sample": (sample_dir, {}), "odd": (odd_dir, TINY_LIMITS)}

    def compare_with_sql(tables, query, sql):
        (data_dir, limits), session = datasets[tables], spark.newSession()
        with settings.overridden(session, limits):
            assert_matches_sql(query(session, data_dir), data_dir, sql)

    pool = ThreadPoolExecutor(4)
    yield {
        item.nodeid: pool.submit(compare_with_sql, **item.callspec.params)
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_query_matches_reference_sql(request, comparisons, tables, query, sql):
    comparisons[request.node.nodeid].result()


def test_every_reference_query_returns_rows_on_edge_case_tables(odd_dir):
    assert [
        query.__name__
        for query, sql in CASES
        if not query_duckdb(odd_dir, sql).num_rows
    ] == []
