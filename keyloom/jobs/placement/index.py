"""Inverted index from each pkc to its distinct orgs, ordered by each pair's earliest record.

Ordering uses event time, so a late record can move an org up the list, and the result is
independent of arrival order. The index is insert-only: an org that moves appears under both pkcs.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom import settings
from keyloom.functions.text import list_text
from keyloom.functions.times import DAY
from keyloom.operators.lists import first_seen, collect_ordered_lists, rank_pairs
from keyloom.operators.records import POSITION_TYPE, drop_incomplete_records, position
from keyloom.operators.snapshots import list_snapshots, time_order_ticks
from keyloom.plans.lineage import materialize, scratch_scope
from keyloom.sources import schemas
from keyloom.sources.loads import split_by_offset
from keyloom.sources.stored import KeyedTable, StoredTable
from keyloom.sources.tables import read_records, read_table, table_path
from keyloom.sources.topics import (
    from_text_topic,
    open_topic,
    stream_records,
    to_text_topic,
)
from keyloom.sources.workspace import new_work_dir
from keyloom.streaming.order import run_ordered_query, time_order
from keyloom.streaming.runner import run_foreach_batch
from keyloom.streaming.state import RunningAggregates, state_path, open_state_table

_PAIR_SCHEMA = (
    f"pkc string, org string, first {POSITION_TYPE}, last_ts timestamp, records bigint"
)


def run_inverted_index(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    parallelism: int | None = None,
) -> DataFrame:
    """Maintain each pkc's org list, and publish the list for every pkc in a micro-batch.

    ``parallelism`` may change between runs. The pair state is then repartitioned across that many
    tasks, and the query resumes from its checkpoint. Returns the latest ``org_list`` published
    for each pkc, with the number of ``records`` ingested for it.
    """
    pair_state = get_pair_state(spark, checkpoint)
    topic = open_topic(spark, target, "records bigint")
    shuffle_conf = {
        settings.SHUFFLE_PARTITIONS: parallelism
        or settings.get_shuffle_partitions(spark)
    }
    if parallelism is not None:
        _repartition_state(
            pair_state,
            open_state_table(spark, checkpoint, "width", "tasks int"),
            parallelism,
        )

    def process_batch(batch: DataFrame, write_id: str) -> None:
        # The checkpoint pins the micro-batch session to the first run's shuffle partition count.
        with settings.overridden(batch.sparkSession, shuffle_conf):
            affected_pairs = pair_state.add_to_groups(_aggregate_pairs(batch), write_id)
            org_lists = collect_ordered_lists(
                affected_pairs, "pkc", "org", F.sum("records").alias("records")
            )
            topic.publish(
                to_text_topic(org_lists, "pkc", list_text("values")), write_id
            )

    with settings.overridden(spark, shuffle_conf):
        run_foreach_batch(stream_records(spark, source), process_batch, checkpoint)
    return from_text_topic(topic.latest(), "pkc", "org_list")


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pkc's org list built from ``orgs``, as published to ``pkcs_to_orgs``."""
    work_dir = new_work_dir(spark, "inverted_index")
    source = table_path(data_dir, "orgs")
    org_lists = run_inverted_index(
        spark, source, f"{work_dir}/pkcs_to_orgs", f"{work_dir}/checkpoint"
    )
    return org_lists.drop("records")


def resume_and_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index ``orgs`` in three runs: initial, resumed, and resumed with double the parallelism."""
    work_dir = new_work_dir(spark, "resume_and_rescale")
    source_table = StoredTable(spark, f"{work_dir}/orgs", schemas.TEXT_RECORDS)
    loads = split_by_offset(read_records(spark, data_dir, "orgs"), 3)
    num_partitions = settings.get_shuffle_partitions(spark)
    for i, parallelism in enumerate(
        [num_partitions, num_partitions, 2 * num_partitions]
    ):
        source_table.append(loads[i], f"stretch-{i}")
        org_lists = run_inverted_index(
            spark,
            source_table.path,
            f"{work_dir}/pkcs_to_orgs",
            f"{work_dir}/checkpoint",
            parallelism,
        )
    return org_lists


def run_index_snapshots(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    interval: timedelta = DAY,
) -> DataFrame:
    """Publish every pkc's list after the first record of each interval, even if unchanged.

    Records are processed in event-time order. Returns all snapshots published so far.
    """
    pair_state = get_pair_state(spark, checkpoint)
    tick_schema = f"slot bigint, tick_no bigint, tick {POSITION_TYPE}"
    tick_state = open_state_table(spark, checkpoint, "ticks", tick_schema)
    topic = open_topic(spark, target, "tick_ts timestamp")

    def process_batch(batch: DataFrame, write_id: str) -> None:
        pair_state.add(_aggregate_pairs(batch), write_id)
        tick_state.compact()
        last_slot = tick_state.read(before=write_id).agg(F.max("slot")).first()[0]
        ticks = tick_state.append(
            time_order_ticks(batch, interval, last_slot), write_id
        )
        if not ticks.isEmpty():
            snapshots = list_snapshots(
                collect_ordered_lists(pair_state.read(), "pkc", "org"), "pkc", ticks
            )
            topic.publish(
                to_text_topic(snapshots, "pkc", list_text("values")), write_id
            )

    records = drop_incomplete_records(stream_records(spark, source, uncut=True))
    run_ordered_query(records, time_order(), process_batch, checkpoint)
    return from_text_topic(topic.read(), "pkc", "org_list").select(
        "tick_ts", "pkc", "org_list"
    )


def distinct_list_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a full snapshot of the ``orgs`` index after the first record of each UTC day."""
    work_dir = new_work_dir(spark, "index_snapshots")
    source = table_path(data_dir, "orgs")
    return run_index_snapshots(
        spark, source, f"{work_dir}/snapshots", f"{work_dir}/checkpoint"
    )


def merge_placements(records: DataFrame, target: str, load_id: str) -> DataFrame:
    """Upsert a load of records into an index table keyed by pkc and org, and return the index.

    Orgs are re-ranked for every pkc in the load, since a late record may change their order.
    The merge is idempotent: the table tracks load IDs, so replaying a load is a no-op.
    """
    schema = f"{_PAIR_SCHEMA}, list_position bigint"
    index = KeyedTable(records.sparkSession, target, schema, ["pkc", "org"])
    if not index.has(load_id):
        with scratch_scope():
            pairs = _aggregate_pairs(records)
            if index.write_ids():
                pairs = materialize(pairs)
                combined_pairs = pairs.unionByName(
                    index.read(matching=pairs.select("pkc").distinct()).drop(
                        "list_position"
                    )
                )
                agg_exprs = [
                    column.alias(name) for name, column in _pair_aggregates().items()
                ]
                pairs = combined_pairs.groupBy("pkc", "org").agg(*agg_exprs)
            index.upsert(
                rank_pairs(pairs, "pkc").withColumn("first", position()), load_id
            )
    return index.read().selectExpr(
        "pkc", "org", "first.ts AS first_ts", "last_ts", "records", "list_position"
    )


def run_index_merge(
    spark: SparkSession, source: str, target: str, load_id: str
) -> DataFrame:
    """Merge the records at ``source`` into a stored index table, once per load ID."""
    return merge_placements(
        read_table(spark, source, schemas.TEXT_RECORDS), target, load_id
    )


def inverted_index_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored index after merging ``orgs`` in three loads, in arrival order."""
    target = new_work_dir(spark, "index")
    for i, load in enumerate(split_by_offset(read_records(spark, data_dir, "orgs"), 3)):
        index = merge_placements(load, target, f"load-{i}")
    return index


def get_pair_state(spark: SparkSession, checkpoint: str) -> RunningAggregates:
    """Return the state of the streaming index jobs, with one row per pkc and org."""
    return RunningAggregates(
        spark, state_path(checkpoint, "pairs"), _PAIR_SCHEMA, _pair_aggregates()
    )


def _aggregate_pairs(records: DataFrame) -> DataFrame:
    agg_exprs = F.max("ts").alias("last_ts"), F.count("*").alias("records")
    return first_seen(
        drop_incomplete_records(records, "org", "pkc"), "pkc", "org", *agg_exprs
    )


def _pair_aggregates() -> dict[str, Column]:
    return {
        "first": F.min("first"),
        "last_ts": F.max("last_ts"),
        "records": F.sum("records"),
    }


def _repartition_state(
    pair_state: RunningAggregates, parallelism_state: StoredTable, parallelism: int
) -> None:
    """Rewrite the pair state into ``parallelism`` partitions, unless the last run used that count."""
    if parallelism_state.read().first() != (parallelism,):
        pair_state.spread_over(parallelism)
        parallelism_state.replace(
            parallelism_state.spark.sql(
                "SELECT :tasks AS tasks", {"tasks": parallelism}
            )
        )
