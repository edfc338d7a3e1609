"""Rebalance cost metrics and a comparison of the two consumer group protocols.

A *pause* is the interval from a partition's revoke event to its next position event. It is
unfinished if no position event follows, or if another revoke comes first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.jobs.logs.events import (
    PARTITION_KEY,
    ClientLog,
    is_kind,
    explode_partitions,
)
from keyloom.jobs.logs.layout import ASSIGN, POSITION, REVOKE, SUBSCRIBE
from keyloom.operators.quantiles import exact_quantiles
from keyloom.plans.lineage import materialize, scratch_scope
from keyloom.plans.ordered import RunningAggregate, following, latest, previous
from keyloom.plans.skew import lookup_join
from keyloom.sources.log_files import read_log_lines
from keyloom.sources.stored import replace_table
from keyloom.sources.tables import table_path
from keyloom.sources.workspace import new_work_dir

_STORM_GAP_MS = 60_000
_MIN_STORM_REBALANCES = 3


def partition_pauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pause with the partition's previous and new owner."""
    log = ClientLog.in_folder(spark, data_dir)
    scanned = log.scan(
        explode_partitions(log.group_events(ASSIGN, REVOKE, POSITION)),
        *PARTITION_KEY,
        old_member=previous("member"),
        next_handover=following(F.when(is_kind(ASSIGN, REVOKE), F.struct("member"))),
        pause_end=_pause_end(),
    )
    return scanned.filter(is_kind(REVOKE)).select(
        "run_id",
        *PARTITION_KEY,
        F.col("line_no").alias("revoke_line"),
        "old_member",
        F.col("next_handover.member").alias("new_member"),
        _pause_ms().alias("pause_ms"),
    )


def measure_pauses(log: ClientLog, events: DataFrame) -> DataFrame:
    """Compute ``pause_ms`` per revoke and partition.

    ``events`` must include revoke and position events.
    """
    return (
        log.scan(explode_partitions(events), *PARTITION_KEY, pause_end=_pause_end())
        .filter(is_kind(REVOKE))
        .select("run_id", *PARTITION_KEY, "line_no", _pause_ms().alias("pause_ms"))
    )


def measure_rebalances(log: ClientLog) -> DataFrame:
    """Compute ``revoked`` and ``moved`` partition counts, pauses and settle time per rebalance.

    A pause is attributed to the rebalance it starts in. A rebalance is considered settled at its
    last position event.
    """
    events = explode_partitions(
        log.rebalance_events(ASSIGN, REVOKE, POSITION), keep_others=True
    )
    scanned = log.scan(
        events, *PARTITION_KEY, old_member=previous("member"), pause_end=_pause_end()
    )
    partition_stats = scanned.groupBy("run_id", "rebalance_no", *PARTITION_KEY).agg(
        F.max(F.col("protocol") == "classic").alias("is_classic"),
        F.max(F.when(is_kind(SUBSCRIBE), F.col("elapsed_ms"))).alias("opened_ms"),
        F.max(is_kind(REVOKE)).alias("revoked"),
        F.max(F.col("member") != F.col("old_member")).alias("moved"),
        F.max(_pause_ms()).alias("max_pause_ms"),
        F.sum(_pause_ms()).alias("total_pause_ms"),
        F.max(F.when(is_kind(POSITION), F.col("line_no"))).alias("settled_line"),
        F.max_by("elapsed_ms", F.when(is_kind(POSITION), F.col("line_no"))).alias(
            "settled_ms"
        ),
    )
    return (
        partition_stats.filter("rebalance_no > 0")
        .groupBy("run_id", "rebalance_no")
        .agg(
            F.when(F.max("is_classic"), "classic")
            .otherwise("consumer")
            .alias("protocol"),
            F.count(F.when(F.col("revoked"), F.col("topic"))).alias("revoked"),
            F.count(F.when(F.col("moved"), F.col("topic"))).alias("moved"),
            F.zeroifnull(F.max("max_pause_ms")).alias("max_pause_ms"),
            F.zeroifnull(F.sum("total_pause_ms")).alias("total_pause_ms"),
            (F.max_by("settled_ms", "settled_line") - F.max("opened_ms")).alias(
                "settle_ms"
            ),
        )
    )


def rebalance_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost metrics for every rebalance in ``client_log_lines``."""
    return measure_rebalances(ClientLog.in_folder(spark, data_dir))


def rebalance_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of three or more rebalances, each starting within a minute of the previous."""
    log = ClientLog.in_folder(spark, data_dir)
    subscribes = log.scan(log.group_events(SUBSCRIBE), before_ms=previous("elapsed_ms"))
    starts_burst = F.isnull("before_ms") | (
        F.col("elapsed_ms") - F.col("before_ms") > _STORM_GAP_MS
    )
    return (
        log.scan(subscribes, first_line=latest(F.when(starts_burst, F.col("line_no"))))
        .groupBy("run_id", "first_line")
        .agg(
            F.min_by("elapsed_ms", "line_no").alias("from_ms"),
            F.max_by("elapsed_ms", "line_no").alias("to_ms"),
            F.count("*").alias("rebalances"),
        )
        .filter(F.col("rebalances") >= _MIN_STORM_REBALANCES)
    )


def run_protocol_comparison(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Compare partition pause durations by group protocol across a fleet's logs.

    A run's protocol is taken from its first subscribe event. Writes ``quarantine`` (lines that
    belong to no event), ``pauses`` and ``comparison`` under ``target``; a rerun overwrites them.
    Returns the comparison.
    """
    with scratch_scope():
        log = ClientLog(read_log_lines(spark, source))
        orphan_lines, events = log.strays_and_events(SUBSCRIBE, REVOKE, POSITION)
        replace_table(orphan_lines, f"{target}/quarantine")
        pauses = replace_table(measure_pauses(log, events), f"{target}/pauses")
        comparison = _compare_protocols(materialize(_get_run_protocols(events)), pauses)
        return replace_table(comparison, f"{target}/comparison")


def protocol_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pauses under the classic and consumer protocols in ``client_log_lines``."""
    source = table_path(data_dir, "client_log_lines")
    return run_protocol_comparison(
        spark, source, new_work_dir(spark, "protocol_comparison")
    )


def _get_run_protocols(events: DataFrame) -> DataFrame:
    """Return the first ``protocol`` and ``subscribes`` count of each run with a subscribe event."""
    return (
        events.filter(is_kind(SUBSCRIBE))
        .groupBy("run_id")
        .agg(
            F.min_by("protocol", "line_no").alias("protocol"),
            F.count("*").alias("subscribes"),
        )
    )


def _pause_end() -> RunningAggregate:
    """Build the aggregate that finds a partition's next position or revoke event.

    :func:`_pause_ms` expects the result in a ``pause_end`` column.
    """
    resumed_ms = F.when(is_kind(POSITION), F.col("elapsed_ms")).alias("resumed_ms")
    return following(F.when(is_kind(POSITION, REVOKE), F.struct(resumed_ms)))


def _pause_ms() -> Column:
    """Return a revoke event's pause duration, or null for unfinished pauses and other events."""
    return F.when(is_kind(REVOKE), F.col("pause_end.resumed_ms") - F.col("elapsed_ms"))


def _compare_protocols(runs: DataFrame, pauses: DataFrame) -> DataFrame:
    pauses = lookup_join(pauses, runs.select("run_id", "protocol"), ["run_id"])
    quantiles = exact_quantiles(pauses, ["protocol"], "pause_ms", median=50, p95=95)
    return (
        runs.unionByName(pauses, allowMissingColumns=True)
        .unionByName(quantiles, allowMissingColumns=True)
        .groupBy("protocol")
        .agg(
            F.count("subscribes").alias("runs"),
            F.sum("subscribes").alias("subscribes"),
            F.count("pause_ms").alias("pauses"),
            (F.count("line_no") - F.count("pause_ms")).alias("unfinished"),
            F.avg("pause_ms").alias("mean_pause_ms"),
            F.max("median").alias("median_pause_ms"),
            F.max("p95").alias("p95_pause_ms"),
            F.max("pause_ms").alias("max_pause_ms"),
        )
    )
