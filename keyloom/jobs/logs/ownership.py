"""Partition ownership intervals, ownership conflicts and assignment balance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.jobs.logs.events import (
    PARTITION_KEY,
    ClientLog,
    is_kind,
    explode_partitions,
)
from keyloom.jobs.logs.layout import ASSIGN, REVOKE, SUBSCRIBE
from keyloom.plans.lineage import materialize
from keyloom.plans.ordered import following, max_after, previous, running_sum
from keyloom.plans.skew import explode_range


def partition_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which each member owned each partition.

    An interval starts with an assign and ends with the partition's next assign or revoke, if any.
    """
    log = ClientLog.in_folder(spark, data_dir)
    ownership_events = explode_partitions(log.group_events(ASSIGN, REVOKE))
    return (
        log.scan(ownership_events, *PARTITION_KEY, to_ms=following("elapsed_ms"))
        .filter(is_kind(ASSIGN))
        .selectExpr(
            "run_id",
            *PARTITION_KEY,
            "line_no AS from_line",
            "member",
            "elapsed_ms AS from_ms",
            "to_ms",
        )
    )


def ownership_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partitions assigned while another member owned them, which may cause duplicate reads."""
    log = ClientLog.in_folder(spark, data_dir)
    ownership_events = explode_partitions(log.group_events(ASSIGN, REVOKE))
    return (
        _with_previous_owner(log, ownership_events)
        .filter(F.col("member") != F.col("previous.member"))
        .selectExpr(
            "run_id",
            *PARTITION_KEY,
            "line_no",
            "elapsed_ms",
            "previous.member AS old_member",
            "member AS new_member",
        )
    )


def assignment_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return owned and unowned partition counts, and owner loads, at the end of each rebalance.

    Listing every partition at every rebalance would be quadratic in a long run, so deltas are
    tracked instead. An ownership change updates the *load* (partition count) of two owners, and
    hence the owner count per load. Only the few distinct loads are forward-filled across rebalances.
    """
    log = ClientLog.in_folder(spark, data_dir)
    events = log.scan(
        log.rebalance_events(ASSIGN, REVOKE), last_no=max_after("rebalance_no")
    )
    events = materialize(
        events.withColumn("last_no", F.greatest("last_no", "rebalance_no"))
    )
    load_histogram = _count_owners_by_load(
        log, _compute_load_changes(log, explode_partitions(events))
    )
    snapshots = explode_range(
        load_histogram,
        ["run_id"],
        "rebalance_no",
        F.greatest("since_no", F.lit(1)),
        F.coalesce(F.col("next_no") - 1, "last_no"),
    )
    load, owner_count = (
        F.when(F.col("is_member"), F.col(name)) for name in ("load", "owners")
    )
    return (
        events.filter(is_kind(SUBSCRIBE))
        .select("run_id", "rebalance_no")
        .unionByName(snapshots, allowMissingColumns=True)
        .groupBy("run_id", "rebalance_no")
        .agg(
            F.zeroifnull(F.sum(load * owner_count)).alias("owned"),
            F.zeroifnull(F.sum(F.when(~F.col("is_member"), F.col("load")))).alias(
                "unowned"
            ),
            F.zeroifnull(F.sum(owner_count)).alias("owners"),
            F.min(load).alias("min_owned"),
            F.max(load).alias("max_owned"),
        )
    )


def _with_previous_owner(log: ClientLog, ownership_events: DataFrame) -> DataFrame:
    """Add ``previous``, which is null for a partition's first event and has a null member after a revoke."""
    return log.scan(
        ownership_events, *PARTITION_KEY, previous=previous(F.struct("member"))
    )


def _compute_load_changes(log: ClientLog, ownership_events: DataFrame) -> DataFrame:
    """Compute ``load`` and ``change`` per line and owner. A null member represents unowned partitions."""
    previous_owner_delta = F.when(F.isnotnull("previous"), -1).otherwise(0)
    changes = _sum_net_changes(
        _with_previous_owner(log, ownership_events),
        F.struct(F.col("member"), F.lit(1).alias("change")),
        F.struct(
            F.col("previous.member").alias("member"),
            previous_owner_delta.alias("change"),
        ),
    )
    return log.scan(changes, "member", load=running_sum("change"))


def _count_owners_by_load(log: ClientLog, loads: DataFrame) -> DataFrame:
    """Count ``owners`` per load, valid from rebalance ``since_no`` up to but excluding ``next_no``."""
    is_member = F.isnotnull("member").alias("is_member")
    old_load = (F.col("load") - F.col("change")).alias("load")
    changes = _sum_net_changes(
        loads,
        F.struct(is_member, F.col("load"), F.lit(1).alias("change")),
        F.struct(is_member, old_load, F.lit(-1).alias("change")),
    )
    load_histogram = log.scan(
        changes.filter("load > 0"),
        "is_member",
        "load",
        owners=running_sum("change"),
        next_no=following("rebalance_no"),
    )
    return load_histogram.filter("owners > 0").withColumnRenamed(
        "rebalance_no", "since_no"
    )


def _sum_net_changes(df: DataFrame, *deltas: Column) -> DataFrame:
    """Explode the delta structs and sum ``change`` by line and remaining fields, dropping zero sums."""
    exploded = df.select(
        "run_id", "line_no", "rebalance_no", "last_no", F.inline(F.array(*deltas))
    )
    return (
        exploded.groupBy(exploded.columns[:-1])
        .agg(F.sum("change").alias("change"))
        .filter("change <> 0")
    )
