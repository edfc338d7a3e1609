"""Tests that cost scales with a batch's affected rows and result size, not state or burst size."""

from datetime import timedelta
from pathlib import Path

from pyspark.sql import functions as F

from keyloom import settings
from keyloom.jobs.health.storage import run_obsolete_state
from keyloom.jobs.links.inputs import JOIN_WINDOW
from keyloom.jobs.links.live import run_org_to_lkc_index
from keyloom.operators.joins import interval_join
from keyloom.plans.lineage import materialize
from keyloom.sources import stored
from keyloom.sources.stored import KeyedTable
from keyloom.sources.tables import write_parquet
from keyloom.streaming.state import RunningAggregates, open_state_table
from tests.support import add_file, at, to_multiset, records

NUM_KEYS = 1_000_000


def counts(spark, *range_args):
    """Return one row per ID in the range, with a hashed key and a count of 1."""
    return spark.range(*range_args, numPartitions=1).selectExpr(
        "hex(xxhash64(id)) key", "1 n"
    )


def count_scanned_rows(df, column):
    """Execute ``df`` and sum the output rows of the Parquet scans that read ``column``."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    matching_scans = (scan for scan in scans if column in scan.schema().fieldNames())
    return sum(scan.metrics().apply("numOutputRows").value() for scan in matching_scans)


def test_small_batches_avoid_full_state_scan_and_rewrite(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "COMPACT_AFTER", 3)
    totals = RunningAggregates(
        spark, str(tmp_path), "key string, n bigint", {"n": F.sum("n")}
    )
    base_files = totals.add(counts(spark, NUM_KEYS), "history").inputFiles()
    for batch_id in range(9):
        totals.add(counts(spark, 3), f"batch-{batch_id}")

    current_files = totals.read().inputFiles()
    assert set(base_files) <= set(current_files) and len(current_files) <= 4
    assert len(list(tmp_path.glob("segment=*"))) <= 7
    with settings.overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = totals.read(matching=counts(spark, 3).select("key"))
        assert count_scanned_rows(matched_df, "n") < NUM_KEYS / 10
    assert to_multiset(matched_df.select("n")) == {(10,): 3}


def test_large_merge_scans_shuffles_and_sorts_once(
    spark, tmp_path, monkeypatch, tiny_limits
):
    def capture_plan_and_write(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write_parquet(df, path)

    table = KeyedTable(spark, str(tmp_path), "key string, n bigint", ["key"])
    plans = []
    monkeypatch.setattr(stored, "write_parquet", capture_plan_and_write)
    for batch_id in range(3):
        table.merge(counts(spark, 100), f"load-{batch_id}", n=F.sum("n"))
    expected_counts = {
        "FileScan": 2,
        "Exchange": 1,
        "Sort [": 1,
        "Join": 0,
        "HashAggregate": 0,
    }
    assert {
        operator: plans[-1].count(operator) for operator in expected_counts
    } == expected_counts
    assert to_multiset(table.read().select("n")) == {(3,): 100}


def test_tombstones_survive_partial_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "COMPACT_AFTER", 2)
    monkeypatch.setattr(stored, "SMALL_BYTES", 10_000)
    table = KeyedTable(spark, str(tmp_path), "key string, n bigint", ["key"])
    base_files = table.upsert(counts(spark, 5000), "history").inputFiles()
    for batch_id in range(4):
        table.upsert(
            counts(spark, batch_id, batch_id + 1),
            f"batch-{batch_id}",
            delete=F.lit(True),
        )
    assert set(base_files) <= set(table.read().inputFiles()) and list(
        tmp_path.glob("*-since*")
    )
    assert to_multiset(
        table.read(matching=counts(spark, 30).select("key"))
    ) == to_multiset(counts(spark, 4, 30))


def test_obsolete_state_from_previous_runs_is_listed_but_not_read(spark, tmp_path):
    for run_id in range(6):
        table = open_state_table(spark, str(tmp_path), "t", "id bigint")
        table.replace(spark.range(1, numPartitions=1), f"start{run_id}")
    obsolete_entries = run_obsolete_state(spark, str(tmp_path)).collect()
    assert [Path(row.folder).name[-6:] for row in obsolete_entries] == [
        f"start{n}" for n in range(4)
    ]
    assert len(table.read().inputFiles()) == 1


def test_interval_join_spreads_hot_key_across_tasks(spark):
    def make_burst(ts_col, num_rows):
        return materialize(
            spark.range(num_rows).withColumns(
                {"env": F.lit("hot"), ts_col: F.lit(at(0))}
            )
        )

    with settings.overridden(spark, {settings.TASK_ROWS: 10_000}):
        joined_df = interval_join(
            make_burst("a", 300), make_burst("b", 900), "env", "a", "b", JOIN_WINDOW
        )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 300 * 900
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


def test_index_counts_burst_without_materializing_join_pairs(spark, tmp_path):
    num_rows = 100_000
    # Materializing all ten billion join pairs would take hours.
    orgs = records(*((n / 1000, f"o{n % 2}", "hot") for n in range(num_rows)))
    lkcs = records(
        *((n / 1000, "hot", f"l{2 - 3 * n // num_rows}") for n in range(num_rows))
    )
    sources = add_file(tmp_path / "orgs", orgs), add_file(tmp_path / "lkcs", lkcs)
    index_df = run_org_to_lkc_index(
        spark, *sources, f"{tmp_path}/out", f"{tmp_path}/c", timedelta(0)
    )
    assert to_multiset(index_df) == to_multiset(
        (org, ["l2", "l1", "l0"], num_rows * num_rows // 2) for org in ("o0", "o1")
    )
