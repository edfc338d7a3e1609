"""Sessionization of each org's env records by inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.times import micros, slot
from keyloom.operators.intervals import with_session_start
from keyloom.operators.records import drop_incomplete_records
from keyloom.plans.lineage import materialize
from keyloom.plans.skew import lookup_join
from keyloom.sources.stored import StoredTable
from keyloom.sources.tables import table_path
from keyloom.sources.topics import stream_records
from keyloom.sources.workspace import new_work_dir
from keyloom.streaming.order import rough_time_order, run_ordered_query
from keyloom.streaming.state import open_state_table

_SESSION_FIELDS = "first_ts timestamp, last_ts timestamp, records bigint"


def run_org_sessions(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    lateness: timedelta,
    gap: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Append each org's sessions to a table once they have been inactive for more than ``gap``.

    The input must be in event-time order to within ``lateness``. Returns both closed and open
    sessions.

    ``session_window`` would send all of an org's records, and its set of envs, through a single
    task. Instead, records are pre-aggregated by org, env and time bucket. Buckets are one gap wide,
    so they never span two sessions. Each open session is stored as one row per env.
    """
    closed_sessions = StoredTable(
        spark, target, f"org string, {_SESSION_FIELDS}, env_count bigint"
    )
    open_sessions = get_session_state(spark, checkpoint)

    def process_batch(batch: DataFrame, write_id: str) -> None:
        buckets = batch.groupBy("org", "env", slot("ts", gap).alias("stretch")).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("records"),
        )
        intervals = materialize(
            buckets.drop("stretch").unionByName(open_sessions.read(before=write_id))
        )
        env_sessions = materialize(
            with_session_start(intervals, "org", gap, ties=["env"])
            .groupBy("org", F.col("session_ts").alias("first_ts"), "env")
            .agg(F.max("last_ts").alias("last_ts"), F.sum("records").alias("records"))
        )
        max_ts_micros = env_sessions.agg(
            F.zeroifnull(F.max(F.unix_micros("last_ts")))
        ).first()[0]
        is_open = F.unix_micros("last_ts") >= max_ts_micros - micros(gap + lateness)
        closed_sessions.append(
            _aggregate_sessions(env_sessions).filter(~is_open), write_id
        )
        open_keys = env_sessions.filter(is_open).select("org", "first_ts").distinct()
        open_sessions.replace(
            lookup_join(env_sessions, open_keys, open_keys.columns, "left_semi"),
            write_id,
        )

    records = drop_incomplete_records(
        stream_records(spark, source, uncut=True), "org", "env"
    )
    run_ordered_query(records, rough_time_order(lateness), process_batch, checkpoint)
    return closed_sessions.read().unionByName(_aggregate_sessions(open_sessions.read()))


def get_session_state(spark: SparkSession, checkpoint: str) -> StoredTable:
    """Return the state table: one row per open session and env, with the session's ``first_ts``."""
    return open_state_table(
        spark, checkpoint, "open", f"org string, env string, {_SESSION_FIELDS}"
    )


def org_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize ``org_to_env``, splitting on gaps of more than five minutes."""
    work_dir = new_work_dir(spark, "org_sessions")
    source = table_path(data_dir, "org_to_env")
    return run_org_sessions(
        spark, source, f"{work_dir}/sessions", f"{work_dir}/checkpoint", timedelta(0)
    )


def _aggregate_sessions(env_sessions: DataFrame) -> DataFrame:
    return env_sessions.groupBy("org", "first_ts").agg(
        F.max("last_ts").alias("last_ts"),
        F.sum("records").alias("records"),
        F.count("*").alias("env_count"),
    )
