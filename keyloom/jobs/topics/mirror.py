"""Mirror raw topics to another location and migrate their consumer groups.

A location holds multiple topics: either a folder at ``topic:<folder>`` whose records carry their
topic name, or all topics matching ``broker:<prefix>*``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.jobs.topics.groups import get_committed_offsets, run_group_delivery
from keyloom.jobs.topics.wire import RECORD_ID
from keyloom.plans.lineage import scratch_scope
from keyloom.plans.skew import lookup_join
from keyloom.sources.loads import split_by_offset
from keyloom.sources.stored import replace_table
from keyloom.sources.tables import table_path
from keyloom.sources.topics import (
    FOLDER_SCHEME,
    RAW_RECORD_FIELDS,
    NextOffsets,
    open_topic,
    read_raw_records,
    stream_raw_records,
)
from keyloom.sources.workspace import new_work_dir
from keyloom.streaming.order import offset_order, run_ordered_query
from keyloom.streaming.state import state_path

_MIRRORED_FIELDS = f"{RAW_RECORD_FIELDS}, source_offset bigint"
_PARTITION_KEY = ["topic", "partition_id"]


def run_raw_mirror(
    spark: SparkSession, source: str, target: str, checkpoint: str
) -> DataFrame:
    """Incrementally copy raw records, byte for byte, to the same topics and partitions in ``target``.

    Target offsets are contiguous from 0, and each record keeps its ``source_offset``. Duplicate
    rows within a micro-batch are copied once. Returns all records in the target.
    """
    mirror_topic = open_topic(spark, target, _MIRRORED_FIELDS)
    partition_schema = "topic string, partition_id bigint"
    offsets = NextOffsets(spark, state_path(checkpoint, "offsets"), partition_schema)

    def process_batch(batch: DataFrame, write_id: str) -> None:
        records = batch.distinct().withColumnRenamed("log_offset", "source_offset")
        mirror_topic.publish(
            offsets.assign(records, write_id, ["source_offset"]), write_id
        )

    run_ordered_query(
        stream_raw_records(spark, source, uncut=True),
        offset_order("topic"),
        process_batch,
        checkpoint,
    )
    return mirror_topic.read()


@scratch_scope()
def run_move_groups(
    spark: SparkSession, commits: str, mirror: str, target: str
) -> DataFrame:
    """Translate each group's committed offsets to mirror offsets and write them as a commits table.

    A translated offset is the number of mirrored records below the original offset, so the mirror
    should be caught up first. Records are counted map-side and never shuffled.
    """
    committed_offsets = get_committed_offsets(spark, commits)
    mirror_topic = open_topic(spark, mirror, _MIRRORED_FIELDS)
    records = mirror_topic.read().select(*_PARTITION_KEY, "source_offset")
    consumed = lookup_join(records, committed_offsets, _PARTITION_KEY).filter(
        "source_offset < next_offset"
    )
    translated_offsets = (
        consumed.unionByName(committed_offsets, allowMissingColumns=True)
        .groupBy("group_id", *_PARTITION_KEY, "commit_ts")
        .agg(F.count("source_offset").alias("next_offset"))
    )
    return replace_table(translated_offsets, target)


def raw_topic_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror ``wire_records`` in two loads, and list the groups that consume each mirrored record."""
    work_dir = new_work_dir(spark, "raw_topic_mirror")
    source, target = (
        f"{FOLDER_SCHEME}{work_dir}/{name}" for name in ("source", "target")
    )
    loads = split_by_offset(
        read_raw_records(spark, table_path(data_dir, "wire_records")), 2
    )
    for i, load in enumerate(loads):
        open_topic(spark, source, RAW_RECORD_FIELDS).publish(load, f"half-{i}")
        mirrored = run_raw_mirror(
            spark, source, target, f"{work_dir}/checkpoints/mirror"
        )

    run_move_groups(
        spark, table_path(data_dir, "offset_commits"), target, f"{work_dir}/commits"
    )
    locations = (
        target,
        f"{work_dir}/commits",
        f"{work_dir}/delivered",
        f"{work_dir}/checkpoints/groups",
    )
    deliveries = run_group_delivery(spark, *locations).groupBy(RECORD_ID)
    groups_per_record = deliveries.agg(
        F.sort_array(F.collect_list("group_id")).alias("groups")
    )
    return mirrored.join(groups_per_record, RECORD_ID, "left").selectExpr(
        *_PARTITION_KEY,
        "source_offset",
        "log_offset AS target_offset",
        "ts",
        "hex(key_bytes) AS key_hex",
        "hex(value_bytes) AS value_hex",
        "coalesce(groups, array()) AS delivered_to",
    )
