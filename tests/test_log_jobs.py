"""Tests for the log jobs, covering hand-computed results, persisted output and trained models.

All log lines in this module are synthetic.
"""

import math
import random
from collections import defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from keyloom.jobs.logs import anomalies, events, rebalances, settling, templates
from keyloom.jobs.logs import sql as logs_sql
from keyloom.jobs.logs.events import ClientLog
from keyloom.sources import schemas
from keyloom.sources.stored import StoredTable
from keyloom.sources.tables import table_path
from tests.support import (
    LOG_LINES_SCHEMA,
    add_file,
    to_multiset,
    query_duckdb,
    load,
    table,
)

SUBSCRIBE = "Subscribed to topic(s): t"
REBALANCE_SCHEMA = (
    "run_id bigint, rebalance_no bigint, protocol string, revoked bigint, moved bigint,"
    " settle_ms bigint"
)


def line(elapsed_ms, message, thread="A", logger="ClassicConsumer", level="INFO"):
    return f"{level}\t2026-03-02T09:05:07,042\t{elapsed_ms}\t{logger}\t[{thread}]\t{message}"


def position(elapsed_ms, topic_partition):
    template = "Setting offset for partition {} to the committed offset FetchPosition{{offset=7, x}}"
    return line(elapsed_ms, template.format(topic_partition))


def make_classic_rebalance_log(pause_ms=300):
    """Build a log in which a second member joins, both partitions are revoked and one moves."""
    return [
        line(0, SUBSCRIBE),
        line(100, "Adding newly assigned partitions: t-0, t-1"),
        position(150, "t-0"),
        position(150, "t-1"),
        line(1000, SUBSCRIBE),
        line(2000, "Revoke previously assigned partitions t-0, t-1"),
        line(2200, "Adding newly assigned partitions: t-0"),
        line(2200, "Adding newly assigned partitions: t-1", thread="B"),
        position(2000 + pause_ms, "t-0"),
        position(2000 + pause_ms, "t-1"),
    ]


def make_log_lines_table(lines_by_run):
    return table(
        LOG_LINES_SCHEMA,
        [
            (run_id, *row)
            for run_id, lines in lines_by_run.items()
            for row in enumerate(lines, 1)
        ],
    )


def test_rebalance_metrics_when_second_member_joins(spark):
    log = ClientLog(
        spark.createDataFrame(make_log_lines_table({1: make_classic_rebalance_log()}))
    )
    assert to_multiset(rebalances.measure_rebalances(log)) == to_multiset(
        [(1, 1, "classic", 0, 0, 0, 0, 150), (1, 2, "classic", 2, 1, 300, 600, 1300)]
    )


def test_every_line_is_in_one_event_or_quarantined(spark, odd_dir, tmp_path):
    source = table_path(odd_dir, "client_log_lines")
    events_df = events.run_log_events(
        spark, source, f"{tmp_path}/events", f"{tmp_path}/stray"
    )
    quarantined_df = StoredTable(spark, f"{tmp_path}/stray", schemas.LOG_LINES).read()
    output_rows = sorted(
        quarantined_df.union(events_df.select("run_id", "line_no", "message")).collect()
    )
    output_lines = [
        (run_id, output_text)
        for run_id, _, text in output_rows
        for output_text in text.split("\n")
    ]
    distinct_rows = {tuple(row.values()) for row in load(odd_dir, "client_log_lines")}
    input_lines = sorted(row for row in distinct_rows if row[2] is not None)
    for (run_id, _, text), (output_run_id, output_text) in zip(
        input_lines, output_lines, strict=True
    ):
        assert output_run_id == run_id and output_text in (
            text,
            text.split("\t", 5)[-1],
        )


def test_protocol_comparison_reads_log_files_and_overwrites_on_rerun(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    paths = f"files:{tmp_path}/logs", f"{tmp_path}/out"
    for run_id, pause_ms in [(1, 300), (2, 500)]:
        (tmp_path / "logs" / f"{run_id}.log").write_text(
            "\n".join(["stray", *make_classic_rebalance_log(pause_ms)])
        )
        result_df = rebalances.run_protocol_comparison(spark, *paths)
    assert to_multiset(result_df) == to_multiset(
        [("classic", 2, 4, 4, 0, 400.0, 300, 500, 500)]
    )
    quarantined_df = StoredTable(
        spark, f"{tmp_path}/out/quarantine", schemas.LOG_LINES
    ).read()
    assert to_multiset(quarantined_df) == to_multiset(
        [(1, 1, "stray"), (2, 1, "stray")]
    )
    pauses_df = StoredTable(
        spark, f"{tmp_path}/out/pauses", "run_id bigint, pause_ms bigint"
    ).read()
    assert to_multiset(pauses_df) == to_multiset([(1, 300), (2, 500)] * 2)


def test_held_out_predictions_beat_group_mean_baseline(spark, large_dir):
    impact_rows = to_multiset(query_duckdb(large_dir, logs_sql.REBALANCE_IMPACT))
    settled_rows = [row for row in impact_rows if row[7] is not None]
    times_by_group = defaultdict(list)
    for row in settled_rows:
        times_by_group[row[2], row[3] == 0].append(row[7])
    group_means = {group: mean(times) for group, times in times_by_group.items()}
    baseline_mae = mean(
        abs(settle_ms - group_means[group])
        for group, times in times_by_group.items()
        for settle_ms in times
    )

    predictions = settling.settle_time_model(spark, large_dir).collect()
    assert to_multiset(row[:3] for row in predictions) == to_multiset(
        (*row[:2], row[7]) for row in settled_rows
    )
    assert (
        mean(abs(row.predicted_ms - row.settle_ms) for row in predictions)
        < baseline_mae
    )


@pytest.mark.parametrize(
    ("settle_times", "expected"),
    [({}, {}), ({5: 100}, {5: None}), ({5: 100, 6: -40}, {5: 0.0, 6: 100.0})],
)
def test_cross_validation_excludes_predicted_run_from_training(
    spark, settle_times, expected
):
    rows = [
        (run_id, 1, f"protocol-{run_id}", 0, 0, settle_ms)
        for run_id, settle_ms in settle_times.items()
    ]
    _, predictions_df = settling.train_and_validate(
        spark.createDataFrame(rows, REBALANCE_SCHEMA)
    )
    assert {
        row.run_id: row.predicted_ms for row in predictions_df.collect()
    } == expected


def test_saved_model_scores_new_logs(spark, tmp_path):
    training_source = add_file(
        tmp_path / "old",
        make_log_lines_table(
            {run_id: make_classic_rebalance_log() for run_id in range(50)}
        ),
    )
    scoring_source = add_file(
        tmp_path / "new", make_log_lines_table({99: make_classic_rebalance_log()[:-2]})
    )
    settling.run_settle_training(spark, training_source, f"{tmp_path}/trained")
    scores_df = settling.run_settle_scoring(
        spark, scoring_source, f"{tmp_path}/trained/model", f"{tmp_path}/out"
    )
    assert to_multiset(scores_df) == to_multiset(
        [(99, 1, 150, 150.0), (99, 2, None, 1300.0)]
    )


def test_templates_mask_variables_and_flag_new_messages(spark, tmp_path):
    names = ["fares", "tolls", "gates", "tides", "dock_7"]
    common_lines = [
        line(0, f"Refreshed {name} at revision {i}.")
        for i in range(100)
        for name in names
    ]
    common_lines += [
        line(0, "Holding " + ", ".join(["t-1"] * (1 + i % 5))) for i in range(600)
    ]
    common_lines += [line(0, f"Link is {state}") for state in ("up", "down")] * 10
    first_source = add_file(
        tmp_path / "first",
        make_log_lines_table({1: common_lines + [line(0, "Refreshed fares at rev")]}),
    )
    second_source = add_file(
        tmp_path / "second",
        make_log_lines_table({2: common_lines + [line(0, "Disk 3 is on fire")]}),
    )

    report_df = templates.run_log_templates(
        spark, first_source, f"{tmp_path}/out", "first"
    )
    assert dict(report_df.select("template", "event_count").collect()) == {
        "Refreshed <*> at revision <*>.": 500,
        "Holding <*>": 600,
        "Link is up": 10,
        "Link is down": 10,
        "Refreshed <*> at rev": 1,
    }
    assert to_multiset(report_df.filter("maybe_cut").select("template")) == to_multiset(
        [("Refreshed <*> at rev",)]
    )
    report_df = templates.run_log_templates(
        spark, second_source, f"{tmp_path}/out", "second"
    )
    assert to_multiset(
        report_df.filter("is_new OR is_rare").select("template", "example")
    ) == to_multiset([("Disk <*> is on fire", "Disk 3 is on fire")])


def test_new_template_is_flagged_even_if_prefix_of_common_template(spark, tmp_path):
    common_lines = [line(0, "Commit failed, will retry")] * 25
    new_lines = [line(0, "Commit failed"), line(0, "Disk 3 is on fire")]
    add_file(
        tmp_path / "client_log_lines.parquet",
        make_log_lines_table({1: common_lines, 2: common_lines + new_lines}),
    )
    report_df = templates.log_templates(spark, str(tmp_path))
    assert to_multiset(
        report_df.filter("is_new").select("template", "maybe_cut")
    ) == to_multiset([("Commit failed", True), ("Disk <*> is on fire", False)])


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_templates_account_for_every_event_and_line(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    totals_df = templates.log_templates(spark, data_dir).agg(
        F.sum("event_count"), F.sum("line_count")
    )
    distinct_rows = {tuple(row.values()) for row in load(data_dir, "client_log_lines")}
    line_count = sum(text is not None for _, _, text in distinct_rows)
    assert totals_df.first() == (
        query_duckdb(data_dir, logs_sql.CLIENT_LOG_EVENTS).num_rows,
        line_count,
    )


def test_injected_anomalies_rank_highest_with_expected_reasons(spark):
    rng = random.Random(4)
    lines_by_run = {
        run_id: make_classic_rebalance_log(rng.randrange(250, 400))
        for run_id in range(60)
    }
    for run_id in range(60, 120):
        long_pause_lines = make_classic_rebalance_log(rng.randrange(4000, 6000))
        lines_by_run[run_id] = [
            text.replace("Classic", "Async") for text in long_pause_lines
        ]
    lines_by_run[7] = make_classic_rebalance_log(5000)
    lines_by_run[8] += [line(3000, "Gave up", level="ERROR")] * 12
    lines_by_run[70] += [
        line(9000, "Member m with epoch 1 transitioned from A to B.")
    ] * 25
    log = ClientLog(spark.createDataFrame(make_log_lines_table(lines_by_run)))
    ranked_df = anomalies.rank_runs(anomalies.profile_runs(log))
    reasons = dict(
        ranked_df.filter("run_rank <= 3").select("run_id", "reason").collect()
    )
    assert reasons == {7: "typical_pause_ms", 8: "errors", 70: "state_changes"}


def test_every_run_with_an_event_is_ranked(spark, odd_dir, tiny_limits):
    ranked_rows = sorted(anomalies.unusual_runs(spark, odd_dir).collect())
    expected_run_ids = set(
        query_duckdb(odd_dir, logs_sql.CLIENT_LOG_EVENTS)["run_id"].to_pylist()
    )
    assert {row.run_id for row in ranked_rows} == expected_run_ids
    assert [row.run_rank for row in ranked_rows] == list(
        range(1, len(expected_run_ids) + 1)
    )
    scores = [row.score for row in ranked_rows]
    assert scores == sorted(scores, reverse=True) and all(map(math.isfinite, scores))
