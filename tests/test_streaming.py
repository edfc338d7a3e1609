"""Tests for streaming job output, state retention and eviction, using small hand-computed cases."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from keyloom import settings
from keyloom.jobs.links import history, live, sessions
from keyloom.jobs.links.inputs import ALLOWED_LATENESS, JOIN_WINDOW
from keyloom.jobs.placement import changes, index, moves
from keyloom.jobs.topics import keyed
from keyloom.jobs.words import partitions, totals, windows
from keyloom.operators.joins import interval_join
from keyloom.sources import schemas
from keyloom.sources.stored import StoredTable
from keyloom.sources.topics import from_text_topic, open_topic, stream_records
from keyloom.streaming.joins import StreamingIntervalJoin
from keyloom.streaming.runner import run_foreach_batch
from tests.support import (
    DOCUMENTS_SCHEMA,
    TEXT_RECORD_SCHEMA,
    add_file,
    at,
    to_multiset,
    records,
    table,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture
def places(tmp_path):
    """Return the output and checkpoint paths."""
    return f"{tmp_path}/out", f"{tmp_path}/checkpoint"


def test_word_count_publishes_only_changed_counts_as_int64(spark, tmp_path, places):
    for text in ("a b", "a"):
        totals.run_word_count(
            spark, add_file(tmp_path / "in", records((0, "k", text))), *places
        )
    assert to_multiset(open_topic(spark, places[0]).read()) == to_multiset(
        (word, count.to_bytes(8, "big"))
        for word, count in [(b"a", 1), (b"b", 1), (b"a", 2)]
    )


def test_job_resumes_after_state_scan(spark, tmp_path, places):
    for text, expected in [
        ("a b", [(0, "a", 1), (0, "b", 1)]),
        ("a", [(0, "a", 2), (0, "b", 1)]),
    ]:
        source_path = add_file(tmp_path / "in", records((0, "k", text)))
        partitions.run_partition_word_count(spark, source_path, *places)
        assert to_multiset(partitions.run_state_scan(spark, places[1])) == to_multiset(
            expected
        )


def test_ticks_follow_stream_time(spark, tmp_path, places):
    texts = [(0.1, "a b"), (0.6, "a"), (1.2, "c"), (0.9, "b"), (5.3, "a"), (5.4, "d")]
    source_path = add_file(
        tmp_path / "in", records(*((second, "k", text) for second, text in texts))
    )
    snapshots = {0.1: "ab", 1.2: "aabc", 5.3: "aaabbc"}
    assert to_multiset(
        partitions.run_word_count_periodic(spark, source_path, *places)
    ) == to_multiset(
        (0, at(tick), word, words.count(word))
        for tick, words in snapshots.items()
        for word in set(words)
    )


def test_late_records_are_routed_to_side_output(spark, tmp_path, places):
    texts = records((40, "k", "a"), (10, "k", "a"), (9.999, "k", "late"))
    source_path = add_file(tmp_path / "in", texts)
    late_path = f"{tmp_path}/late"
    counts_df = windows.run_windowed_word_count(
        spark, source_path, places[0], late_path, places[1]
    )
    assert to_multiset(counts_df) == to_multiset([(at(40), "a", 1), (at(10), "a", 1)])
    late_df = StoredTable(spark, late_path, schemas.TEXT_RECORDS).read()
    assert to_multiset(late_df) == to_multiset([(0, 2, at(9.999), "k", "late")])


def test_index_publishes_affected_lists_even_if_unchanged(spark, tmp_path, places):
    batches = records((0, "o1", "p1"), (1, "o2", "p2")), records((2, "o1", "p1"))
    for batch, parallelism in zip(batches, (2, 6)):
        index.run_inverted_index(
            spark, add_file(tmp_path / "in", batch), *places, parallelism
        )
    published_df = from_text_topic(open_topic(spark, places[0]).read())
    assert to_multiset(published_df) == to_multiset(
        [("p1", "[o1]"), ("p2", "[o2]"), ("p1", "[o1]")]
    )


def test_rescaling_repartitions_state_without_new_input(spark, tmp_path, places):
    source_path = add_file(
        tmp_path / "in", records(*((i, f"o{i}", "p") for i in range(200)))
    )
    before = to_multiset(
        index.run_inverted_index(spark, source_path, *places, parallelism=3)
    )
    assert (
        to_multiset(
            index.run_inverted_index(spark, source_path, *places, parallelism=6)
        )
        == before
    )
    assert len(index.get_pair_state(spark, places[1]).read().inputFiles()) == 6
    assert settings.get_shuffle_partitions(spark) == 4


def test_current_index_deletes_empty_pkc_and_ignores_stale_updates(
    spark, tmp_path, places
):
    for second, pkc in [(5, "p1"), (9, "p2"), (7, "p3")]:
        source_path = add_file(tmp_path / "in", records((second, "org", pkc)))
        index_df = moves.run_current_index(spark, source_path, *places)
    assert to_multiset(index_df) == to_multiset([("p2", ["org"], 1)])


def test_join_includes_window_bounds_and_skips_nulls(spark, tmp_path, places):
    event_times = {
        "early": 299.999,
        "first": 300,
        "last": 900,
        "late": 900.001,
        None: 600,
    }
    orgs_path = add_file(
        tmp_path / "orgs", records(*((s, org, "env") for org, s in event_times.items()))
    )
    lkcs_path = add_file(
        tmp_path / "lkcs", records((600, "env", "lkc"), (600, "env", None))
    )
    assert to_multiset(
        live.run_two_hop_join(spark, orgs_path, lkcs_path, *places)
    ) == to_multiset([("env", "lkc: first", at(600)), ("env", "lkc: last", at(900))])


def test_join_evicts_state_only_when_no_partition_can_match_it(spark, tmp_path, places):
    orgs_path = add_file(
        tmp_path / "orgs",
        records(
            (0, "gone", "e"),
            (3 * SECONDS_PER_DAY, "held", "e"),
            (9 * SECONDS_PER_DAY, "new", "e"),
        ),
    )
    lkcs_path = add_file(
        tmp_path / "lkcs",
        table(
            TEXT_RECORD_SCHEMA,
            [
                (0, 0, at(9 * SECONDS_PER_DAY), "x", "ahead"),
                (1, 0, at(4 * SECONDS_PER_DAY), "x", "behind"),
            ],
        ),
    )
    partition_counts = {"org_partitions": 1, "lkc_partitions": 2}
    live.run_two_hop_join(spark, orgs_path, lkcs_path, *places, **partition_counts)
    buffered_df = StreamingIntervalJoin(
        spark, places[1], JOIN_WINDOW, ALLOWED_LATENESS
    ).held.read()
    assert {row.value for row in buffered_df.collect()} == {"held", "new", "ahead"}

    same_ts_rows = [
        (0, 1, at(3 * SECONDS_PER_DAY), "e", "late"),
        (1, 1, at(3 * SECONDS_PER_DAY), "e", "fine"),
    ]
    add_file(lkcs_path, table(TEXT_RECORD_SCHEMA, same_ts_rows))
    links_df = live.run_two_hop_join(
        spark, orgs_path, lkcs_path, *places, **partition_counts
    )
    assert to_multiset(links_df.select("link")) == to_multiset([("fine: held",)])
    for _ in range(2):
        backfilled_df = history.run_late_backfill(
            spark, orgs_path, lkcs_path, f"{tmp_path}/backfill"
        )
    assert to_multiset(backfilled_df.select("link")) == to_multiset([("late: held",)])


@pytest.mark.parametrize(
    "options, pairs",
    [
        ({}, 1),
        ({"lkc_partitions": 2}, 1),
        ({"lkc_partitions": 2, "idle_after": timedelta(days=2)}, 1),
        ({"lkc_partitions": 2, "idle_after": timedelta(days=1)}, 0),
        ({"lkc_partitions": 1}, None),
    ],
    ids=["undeclared", "declared", "not yet idle", "given up as idle", "one too many"],
)
def test_join_handles_delayed_first_record_from_partition(
    spark, tmp_path, places, options, pairs
):
    orgs_path = add_file(
        tmp_path / "orgs", records((0, "org", "e"), (3 * SECONDS_PER_DAY, "other", "x"))
    )
    lkcs_path = add_file(
        tmp_path / "lkcs", records((3 * SECONDS_PER_DAY, "y", "other"))
    )
    live.run_two_hop_join(spark, orgs_path, lkcs_path, *places, **options)
    add_file(lkcs_path, table(TEXT_RECORD_SCHEMA, [(1, 0, at(10), "e", "lkc")]))
    if pairs is None:
        with pytest.raises(
            StreamingQueryException, match="has 2 partitions, but 1 are declared"
        ):
            live.run_two_hop_join(spark, orgs_path, lkcs_path, *places, **options)
    else:
        assert (
            live.run_two_hop_join(
                spark, orgs_path, lkcs_path, *places, **options
            ).count()
            == pairs
        )


def test_interval_join_supports_watermarked_streams(spark, tmp_path, places):
    def make_watermarked_stream(name, rows):
        stream_df = stream_records(spark, add_file(tmp_path / name, rows))
        return stream_df.selectExpr("msg_key", f"ts AS {name}").withWatermark(
            name, "1 hour"
        )

    left_df = make_watermarked_stream("a", records((600, "k", "")))
    right_df = make_watermarked_stream(
        "b", records((299, "k", ""), (300, "k", ""), (900, "k", ""))
    )
    joined_df = interval_join(left_df, right_df, "msg_key", "a", "b", JOIN_WINDOW)
    output_table = StoredTable(spark, places[0], "b timestamp")
    run_foreach_batch(joined_df, output_table.append, places[1])
    assert to_multiset(output_table.read()) == to_multiset([(at(300),), (at(900),)])


def test_dedup_state_expires_after_allowed_lateness(spark, tmp_path, places):
    batches = records((1, None, "a"), (8, None, "a"), (9, "", "a")), records(
        (8, None, "a")
    )
    for batch in batches:
        source_path = add_file(tmp_path / "in", batch)
        deduplicated_df = keyed.run_drop_resends(
            spark, source_path, *places, lateness=timedelta(seconds=1)
        )
    assert deduplicated_df.count() == 3
    state_df = keyed.get_dedup_state(spark, places[1]).read()
    assert to_multiset(state_df) == to_multiset([(at(8), None, "a"), (at(9), "", "a")])


def test_late_record_merges_two_open_sessions(spark, tmp_path, places):
    batches = records((0, "o", "a"), (9000, "o", "a"), (9600, "o", "b")), records(
        (9300, "o", "a")
    )
    for batch in batches:
        source_path = add_file(tmp_path / "in", batch)
        sessions_df = sessions.run_org_sessions(
            spark, source_path, *places, lateness=timedelta(minutes=10)
        )
    assert to_multiset(sessions_df) == to_multiset(
        [("o", at(0), at(0), 1, 1), ("o", at(9000), at(9600), 3, 2)]
    )
    assert sessions.get_session_state(spark, places[1]).read().count() == 2


def test_word_count_merge_is_idempotent(spark, tmp_path):
    texts = {"first": "a a b", "second": "a c"}
    for load_id, text in texts.items():
        add_file(tmp_path / load_id, table(DOCUMENTS_SCHEMA, [(1, text)]))
    for load_id in ("first", "second", "first"):
        counts_df = totals.run_word_count_merge(
            spark, f"{tmp_path}/{load_id}", f"{tmp_path}/out", load_id
        )
    assert to_multiset(counts_df) == to_multiset(
        [("a", 3, 2), ("b", 1, 1), ("c", 1, 1)]
    )


def test_index_merge_reorders_orgs_on_late_data(spark, tmp_path):
    add_file(tmp_path / "first", records((5, "o1", "p"), (6, "o2", "p")))
    add_file(tmp_path / "second", records((1, "o2", "p")))
    for load_id in ("first", "second", "second"):
        index_df = index.run_index_merge(
            spark, f"{tmp_path}/{load_id}", f"{tmp_path}/out", load_id
        )
    assert to_multiset(index_df) == to_multiset(
        [("p", "o2", at(1), at(6), 2, 1), ("p", "o1", at(5), at(5), 1, 2)]
    )


def test_stages_run_concurrently_with_processing_time_trigger(spark, tmp_path, places):
    (tmp_path / "in").mkdir()
    output_topic = open_topic(spark, places[0])

    def wait_for(condition):
        deadline = time.monotonic() + 90
        while not condition():
            assert not job.done(), job.result()
            assert time.monotonic() < deadline
            time.sleep(0.3)

    trigger_override = settings.overridden(
        spark, {settings.TRIGGER_INTERVAL: "200 milliseconds"}
    )
    with trigger_override, ThreadPoolExecutor() as pool:
        paths = f"{tmp_path}/in", f"{tmp_path}/through", *places
        job = pool.submit(changes.run_index_changes, spark, *paths)
        try:
            wait_for(lambda: len(spark.streams.active) == 2)
            add_file(
                tmp_path / "in", records((0, "o1", "p"), (1, "o2", "p"), (2, "o1", "p"))
            )
            wait_for(lambda: output_topic.read().count() == 2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
            for query in spark.streams.active:
                query.stop()
    assert to_multiset(job.result().select("org_list")) == to_multiset(
        [("[o1]",), ("[o1, o2]",)]
    )
