"""Track org moves between pkcs: current placements, placement history and stale index entries."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.times import DAY
from keyloom.operators import snapshots
from keyloom.operators.intervals import stays
from keyloom.operators.lists import latest_value_aggregates, get_latest_per_key
from keyloom.operators.processors import Processor, Record
from keyloom.operators.records import (
    POSITION_TYPE,
    drop_incomplete_records,
    named,
    position,
)
from keyloom.plans.lineage import materialize
from keyloom.plans.shipping import register_pickle_by_value
from keyloom.plans.skew import lookup_join
from keyloom.sources.tables import read_records, table_path
from keyloom.sources.topics import stream_records
from keyloom.sources.workspace import new_work_dir
from keyloom.streaming.processing import process_stream
from keyloom.streaming.runner import run_foreach_batch
from keyloom.streaming.state import open_keyed_state, open_result_table

register_pickle_by_value(__name__)

_LIST_SCHEMA = "pkc string, org_ids array<string>, org_count bigint"


def run_current_index(
    spark: SparkSession, source: str, target: str, checkpoint: str
) -> DataFrame:
    """Maintain a table of the orgs currently on each pkc, based on each org's latest record.

    Each micro-batch rebuilds the lists for its orgs' current and previous pkcs, and deletes
    any that become empty. Records may arrive out of order.
    """
    schema = f"org string, last {POSITION_TYPE}, pkc string"
    placement_state = open_keyed_state(spark, checkpoint, "placements", schema, ["org"])
    index = open_result_table(spark, target, _LIST_SCHEMA, ["pkc"])

    def process_batch(batch: DataFrame, write_id: str) -> None:
        latest = placement_state.merge(
            get_latest_per_key(batch, ["org"], "pkc"),
            write_id,
            **latest_value_aggregates("pkc"),
        )
        previous = placement_state.read(before=write_id, matching=latest.select("org"))
        affected_pkcs = materialize(
            latest.unionByName(previous).select("pkc").dropna().distinct()
        )
        existing_lists = index.read(before=write_id, matching=affected_pkcs)
        unchanged = existing_lists.select(
            "pkc", F.explode("org_ids").alias("org")
        ).join(latest, "org", "anti")
        current_placements = unchanged.unionByName(latest.select("pkc", "org").dropna())
        org_lists = (
            current_placements.unionByName(affected_pkcs, allowMissingColumns=True)
            .groupBy("pkc")
            .agg(
                F.sort_array(F.collect_list("org")).alias("org_ids"),
                F.count("org").alias("org_count"),
            )
        )
        index.upsert(org_lists, write_id, delete=F.col("org_count") == 0)

    run_foreach_batch(
        _placements_with_tombstones(stream_records(spark, source)),
        process_batch,
        checkpoint,
    )
    return index.read()


def current_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orgs on each pkc after processing all of ``orgs``."""
    work_dir = new_work_dir(spark, "current_index")
    source = table_path(data_dir, "orgs")
    return run_current_index(
        spark, source, f"{work_dir}/index", f"{work_dir}/checkpoint"
    )


def stale_index_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return insert-only index entries whose org was later tombstoned or moved to ``current_pkc``."""
    records = _placements_with_tombstones(read_records(spark, data_dir, "orgs"))
    pairs = materialize(
        records.groupBy("org", "pkc").agg(F.max(position()).alias("last"))
    )
    moved_orgs = (
        pairs.groupBy("org")
        .agg(F.max_by("pkc", "last").alias("current_pkc"), F.count("*").alias("places"))
        .filter("places > 1")
    )
    return (
        lookup_join(pairs, materialize(moved_orgs), ["org"])
        .filter("pkc IS NOT NULL AND pkc IS DISTINCT FROM current_pkc")
        .selectExpr("pkc", "org", "last.ts AS last_ts", "current_pkc")
    )


def placement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per continuous placement of an org on a pkc, with its validity interval."""
    return stays(
        _placements_with_tombstones(read_records(spark, data_dir, "orgs")), "org", "pkc"
    )


def count_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative record counts per ``orgs`` partition and pkc, once per stream-time day."""
    records = drop_incomplete_records(
        read_records(spark, data_dir, "orgs"), "org", "pkc"
    )
    counts = snapshots.count_snapshots(records, F.array("pkc"), DAY)
    return counts.snapshots.withColumnsRenamed({"item": "pkc", "item_count": "records"})


class MoveDetector(Processor):
    """Stateful processor that tracks each org's last pkc and emits a move when it changes."""

    state_schema = "last_pkc string, moves bigint"
    output_schema = "move_no bigint, old_pkc string, new_pkc string, ts timestamp"

    def initial_state(self) -> dict[str, Any]:
        """Return the state for an org with no previous placement."""
        return {"last_pkc": None, "moves": 0}

    def process(self, record: Record, state: dict[str, Any]) -> list[tuple] | None:
        """Emit a move if the record's pkc differs from the org's previous pkc."""
        old_pkc, state["last_pkc"] = state["last_pkc"], record.value
        if old_pkc is None or old_pkc == record.value:
            return None
        state["moves"] += 1
        return [(state["moves"], old_pkc, record.value, record.ts)]


def run_move_reports(
    spark: SparkSession, source: str, target: str, checkpoint: str
) -> DataFrame:
    """Publish a report whenever an org moves to another pkc. Returns all reports so far."""
    records = drop_incomplete_records(stream_records(spark, source, uncut=True))
    moves = process_stream(records, MoveDetector(), target, checkpoint)
    return moves.withColumnRenamed("msg_key", "org")


def process_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect every move in ``orgs`` using a stateful processor keyed by org."""
    work_dir = new_work_dir(spark, "moves")
    source = table_path(data_dir, "orgs")
    return run_move_reports(
        spark, source, f"{work_dir}/moves", f"{work_dir}/checkpoint"
    )


def _placements_with_tombstones(records: DataFrame) -> DataFrame:
    return named(records, "org", "pkc").filter("org IS NOT NULL")
