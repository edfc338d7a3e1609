"""Tests that skew-aware plans return the same rows as standard plans and distribute hot keys."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keyloom import settings
from keyloom.jobs.health.keys import hot_keys
from keyloom.jobs.links.history import windowed_join
from keyloom.jobs.words.partitions import partition_word_count
from keyloom.plans import ordered, skew
from keyloom.plans.lineage import materialize, scratch_scope
from keyloom.plans.ordered import BLOCK_COLUMN, OrderedGroups
from keyloom.plans.search import with_upper_bound_index
from keyloom.sources.files import Folder
from keyloom.sources.workspace import get_shared_dir
from tests.support import to_multiset

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a third of its rows on one hot key and long runs of null values."""
    with settings.overridden(spark, {settings.BLOCK_ROWS: 500}):
        yield spark.range(NUM_ROWS).selectExpr(
            "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 4 = 0 THEN '😀' ELSE string(id % 50) END key",
            "id AS place",
            "timestamp_seconds(id DIV 20000) AS coarse_ts",
            "if(id % 9000 < 4000 AND id % 7 > 0, hash(id) % 1000, NULL) AS value",
        )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("order", [["place"], ["coarse_ts", "place"]])
def test_scan_matches_window_functions(skewed, order):
    asc_window = Window.partitionBy("key").orderBy("place")
    desc_window = Window.partitionBy("key").orderBy(F.desc("place"))
    preceding, following = (
        w.rowsBetween(Window.unboundedPreceding, -1) for w in (asc_window, desc_window)
    )
    expr_pairs = {
        "row_no": (ordered.row_no(), F.row_number().over(asc_window)),
        "rows_left": (ordered.rows_left(), F.row_number().over(desc_window)),
        "running_sum": (ordered.running_sum("value"), F.sum("value").over(asc_window)),
        "sum_after": (ordered.sum_after("value"), F.sum("value").over(following)),
        "max_before": (ordered.max_before("value"), F.max("value").over(preceding)),
        "min_after": (ordered.min_after("value"), F.min("value").over(following)),
        "max_after": (ordered.max_after("value"), F.max("value").over(following)),
        "latest": (ordered.latest("value"), F.last("value", True).over(asc_window)),
        "previous": (ordered.previous("value"), F.last("value", True).over(preceding)),
        "following": (
            ordered.following("value"),
            F.last("value", True).over(following),
        ),
    }
    groups = OrderedGroups(skewed, ["key"], order)
    assert groups.block_count > 5
    actual_df = groups.scan(
        skewed, **{name: pair[0] for name, pair in expr_pairs.items()}
    )
    expected_df = skewed.withColumns(
        {name: pair[1] for name, pair in expr_pairs.items()}
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)


@pytest.mark.parametrize("order", [["place"], ["coarse_ts", "place"]])
def test_block_size_is_bounded(skewed, order):
    block_sizes_df = (
        OrderedGroups(skewed, ["key"], order)
        .label(skewed)
        .groupBy("key", BLOCK_COLUMN)
        .count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] < NUM_ROWS / 8


def test_scan_without_skew_uses_one_shuffle_and_no_join(skewed):
    balanced_df = skewed.filter("key NOT IN ('hot', '😀')")
    plan = get_executed_plan(
        ordered.scan(balanced_df, ["key"], ["place"], no=ordered.row_no())
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_filter_on_upper_bound_index_keeps_plan_small(spark):
    df = spark.range(-1, 9).selectExpr(
        "id", "array(0L, 2L, 2L, 5L, id * id + 9) AS sorted"
    )
    result_df = with_upper_bound_index(df, "n", "sorted", "id", longest=2**30).filter(
        "n IN (0, 3)"
    )
    assert len(get_executed_plan(result_df)) < 20_000
    assert to_multiset(result_df.select("id", "n")) == to_multiset(
        [(-1, 0), (2, 3), (3, 3), (4, 3)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("7", 3), (None, 4)], ["key", "x"]
    )
    joined_df = skew.salted_join(skewed, lookup_df, ["key"], how)
    assert "_salt" in get_executed_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(skewed.join(lookup_df, "key", how))


def test_lookup_join_broadcasts_only_below_threshold(spark, skewed):
    lookup_df = skewed.select("key").distinct()
    assert "BroadcastHashJoin" in get_executed_plan(
        skew.lookup_join(skewed, lookup_df, ["key"])
    )
    with settings.overridden(spark, {settings.BROADCAST_ROWS: 10}):
        assert "Broadcast" not in get_executed_plan(
            skew.lookup_join(skewed, lookup_df, ["key"])
        )


def test_explode_range_distributes_long_range_across_partitions(spark):
    ranges_df = spark.createDataFrame(
        [("long", 1, 20_000), ("none", 3, 2)], ["key", "a", "b"]
    )
    exploded_df = skew.explode_range(ranges_df, ["key"], "no", F.col("a"), F.col("b"))
    assert to_multiset(exploded_df.select("key", "no")) == to_multiset(
        ("long", n) for n in range(1, 20_001)
    )
    assert (
        exploded_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 10_000
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        (scratch_file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
        assert get_shared_dir(spark).removeprefix("file:") in scratch_file
    assert not Folder(spark, scratch_file).is_file()
    assert outer_df.count() == 3


def test_partition_word_count_prunes_unused_columns(spark, sample_dir):
    plan = get_executed_plan(partition_word_count(spark, sample_dir))
    assert "ReadSchema: struct<partition_id:bigint,msg_value:string>" in plan
    assert "partial_count" in plan and "Python" not in plan


def test_windowed_join_uses_equi_join_on_time_buckets(spark, sample_dir):
    plan = get_executed_plan(windowed_join(spark, sample_dir))
    assert "Join [_cell" in plan and "IsNotNull(msg_key)" in plan


def test_hot_keys_applies_partial_top_k_before_shuffle(spark, sample_dir):
    assert "row_number(), 20, Partial" in get_executed_plan(hot_keys(spark, sample_dir))
