"""Consumer group member state durations and committed offset progress per partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.jobs.logs.events import PARTITION_KEY, ClientLog, explode_partitions
from keyloom.jobs.logs.layout import POSITION, STATE_CHANGE
from keyloom.plans.ordered import following, previous


def member_state_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit count and total duration per member and state.

    A member's final visit has no end time, so it adds nothing to the duration.
    """
    log = ClientLog.in_folder(spark, data_dir)
    transitions = log.scan(
        log.group_events(STATE_CHANGE), "member", left_ms=following("elapsed_ms")
    )
    return transitions.groupBy("run_id", "member", "state").agg(
        F.count("*").alias("visits"),
        F.zeroifnull(F.sum(F.col("left_ms") - F.col("elapsed_ms"))).alias("total_ms"),
    )


def offset_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return committed offset progress per run and partition, to spot skewed or idle partitions."""
    return (
        explode_partitions(ClientLog.in_folder(spark, data_dir).group_events(POSITION))
        .groupBy("run_id", *PARTITION_KEY)
        .agg(
            F.count("*").alias("positions"),
            F.min_by("committed_offset", "line_no").alias("first_offset"),
            F.max_by("committed_offset", "line_no").alias("last_offset"),
        )
        .withColumn("advanced", F.col("last_offset") - F.col("first_offset"))
    )


def offset_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events where a partition resumed below its previous offset, reprocessing records."""
    log = ClientLog.in_folder(spark, data_dir)
    positions = explode_partitions(log.group_events(POSITION))
    return (
        log.scan(positions, *PARTITION_KEY, old_offset=previous("committed_offset"))
        .filter("committed_offset < old_offset")
        .selectExpr(
            "run_id",
            "line_no",
            *PARTITION_KEY,
            "old_offset",
            "committed_offset AS new_offset",
            "old_offset - committed_offset AS rewound",
        )
    )
