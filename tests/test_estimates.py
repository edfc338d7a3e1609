"""Tests that approximate results stay within their error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest

from keyloom import settings
from keyloom.jobs.health.partitions import lateness_quantiles
from keyloom.jobs.placement import activity
from keyloom.jobs.words import estimates
from keyloom.jobs.words import sql as words_sql
from keyloom.operators.sketches import SUMMARY_SCHEMA
from keyloom.sources.stored import StoredTable
from keyloom.sources.tables import TEXT_TOPICS
from tests.support import add_file, to_multiset, query_duckdb, load, records


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def near(expected):
    return pytest.approx(expected, rel=0.05, abs=2)


def assert_frequent(estimated_counts, exact_counts, one_in):
    threshold = exact_counts.total() / one_in
    assert {
        word for word, count in exact_counts.items() if count >= threshold
    } <= estimated_counts.keys()
    for word, estimate in estimated_counts.items():
        assert exact_counts[word] >= threshold * 3 / 4
        assert abs(estimate - exact_counts[word]) <= threshold / 4


def test_approx_active_orgs_is_within_tolerance(spark, data_dir):
    day_org_pairs = {
        (row["ts"].date(), row["msg_key"])
        for row in load(data_dir, "orgs")
        if row["msg_key"] is not None and row["msg_value"] is not None
    }

    def count_active_orgs(last_day, days):
        return len(
            {
                org
                for day, org in day_org_pairs
                if last_day - timedelta(days) < day <= last_day
            }
        )

    assert sorted(activity.approx_active_orgs(spark, data_dir).collect()) == [
        (day, near(count_active_orgs(day, 1)), near(count_active_orgs(day, 7)))
        for day in sorted({day for day, _ in day_org_pairs})
    ]


def test_active_orgs_ignore_duplicates_and_batch_boundaries(spark, tmp_path):
    rows = records(*((i, f"org-{i % 90_000}", "pkc") for i in range(150_000)))

    def estimate_active_orgs(name, *batches):
        for batch_id, batch_rows in enumerate(batches):
            source = add_file(tmp_path / f"{name}-{batch_id}", batch_rows)
            result_df = activity.run_active_orgs(
                spark, source, f"{tmp_path}/{name}", str(batch_id)
            )
        return sorted(tuple(row[1:]) for row in result_df.collect())

    single_batch_result = estimate_active_orgs("whole", rows)
    assert single_batch_result == [
        (near(63_600), near(90_000)),
        (near(86_400), near(86_400)),
    ]
    assert (
        estimate_active_orgs("overlapping", rows[40_000:], rows[:100_000])
        == single_batch_result
    )


def test_approx_state_size_is_within_tolerance(spark, data_dir):
    counts_sql = words_sql.STATE_SCAN
    exact_sql = (
        f"SELECT partition_id, sum(word_count), count(*) FROM ({counts_sql}) GROUP BY 1"
    )
    assert sorted(estimates.approx_state_size(spark, data_dir).collect()) == [
        (partition, word_count, near(distinct_count))
        for partition, word_count, distinct_count in sorted(
            to_multiset(query_duckdb(data_dir, exact_sql))
        )
    ]


def test_state_size_accumulates_across_restarts(spark, tmp_path):
    for start in (0, 30_000):
        rows = records(*((0, "k", f" w{i}") for i in range(start, start + 50_000)))
        source = add_file(tmp_path / "in", rows)
        sizes_df = estimates.run_state_size_estimate(
            spark, source, f"{tmp_path}/out", f"{tmp_path}/c"
        )
    assert sizes_df.collect() == [(0, 200_000, near(80_001))]


def test_approx_frequent_words_is_within_bounds(spark, data_dir):
    exact_counts = Counter(
        dict(to_multiset(query_duckdb(data_dir, words_sql.WORD_COUNT)).keys())
    )
    assert_frequent(
        dict(estimates.approx_frequent_words(spark, data_dir).collect()),
        exact_counts,
        1000,
    )


def test_frequent_words_stay_within_bounds_across_batches(spark, tmp_path):
    rng, exact_counts = random.Random(3), Counter()
    for batch_id in range(6):
        words = ["steady"] * 60 + [f"burst{batch_id}"] * 200
        words += [f"w{rng.randrange(150)}" for _ in range(900)]
        exact_counts.update(words)
        source = add_file(tmp_path / "in", records((0, "k", " ".join(words))))
        if batch_id % 3 == 2:
            with settings.overridden(spark, {settings.FILES_PER_BATCH: 1}):
                paths = source, f"{tmp_path}/summary", f"{tmp_path}/checkpoint"
                result_df = estimates.run_frequent_words(spark, *paths, one_in=20)
            assert_frequent(dict(result_df.collect()), exact_counts, 20)
    summary_table = StoredTable(spark, f"{tmp_path}/summary", SUMMARY_SCHEMA)
    assert [segment.number for segment in summary_table.segments()] == [2, 3, 5, 6]
    total, error_bound, counters = summary_table.read().first()
    assert total == exact_counts.total() and error_bound > 0 and len(counters) <= 80


def test_lateness_quantiles_are_within_rank_error(spark, data_dir):
    lateness_by_topic = {topic: [] for topic in TEXT_TOPICS}
    for topic, lateness_ms in lateness_by_topic.items():
        max_ts_by_partition = {}
        for row in sorted(load(data_dir, topic), key=lambda row: row["log_offset"]):
            max_ts = max(
                max_ts_by_partition.get(row["partition_id"], row["ts"]), row["ts"]
            )
            max_ts_by_partition[row["partition_id"]] = max_ts
            lateness_ms.append((max_ts - row["ts"]) // timedelta(milliseconds=1))
        lateness_ms.sort()

    rows = lateness_quantiles(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (topic, per_mille)
        for topic in TEXT_TOPICS
        for per_mille in (500, 950, 990, 999)
    )
    for topic, per_mille, value in rows:
        lateness_ms = lateness_by_topic[topic]
        quantile = per_mille / 1000
        assert value in lateness_ms
        assert (
            bisect_left(lateness_ms, value)
            <= (quantile + 0.0002) * len(lateness_ms) + 1
        )
        assert (
            bisect_right(lateness_ms, value)
            >= (quantile - 0.0002) * len(lateness_ms) - 1
        )
