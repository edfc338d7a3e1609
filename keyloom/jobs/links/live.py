"""Streaming jobs over the two link topics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.text import list_text
from keyloom.jobs.links.inputs import (
    ALLOWED_LATENESS,
    JOIN_WINDOW,
    link_sources,
    format_link,
)
from keyloom.operators.lists import (
    collect_ordered_lists,
    latest_value_aggregates,
    get_latest_per_key,
)
from keyloom.operators.records import POSITION_TYPE, position, swap_key_value
from keyloom.plans.lineage import materialize
from keyloom.plans.skew import lookup_join
from keyloom.sources.topics import (
    RECORD_FIELDS,
    count_partitions,
    from_text_topic,
    open_topic,
    stream_records,
    to_text_topic,
)
from keyloom.sources.workspace import new_work_dir
from keyloom.streaming.joins import (
    StreamingIntervalJoin,
    UnmatchedRecords,
    union_join_sides,
)
from keyloom.streaming.order import offset_order, rough_time_order, run_ordered_query
from keyloom.streaming.runner import run_foreach_batch
from keyloom.streaming.state import RunningAggregates, open_result_table, state_path


def run_two_hop_join(
    spark: SparkSession,
    org_source: str,
    lkc_source: str,
    target: str,
    checkpoint: str,
    window: timedelta = JOIN_WINDOW,
    lateness: timedelta = ALLOWED_LATENESS,
    org_partitions: int | None = None,
    lkc_partitions: int | None = None,
    idle_after: timedelta | None = None,
) -> DataFrame:
    """Join org and lkc records on env where their timestamps are within ``window``.

    Each pair is appended to ``target``, keyed by env. Records more than ``lateness`` behind their
    own partition are dropped; the backfill job recovers their pairs. Returns all pairs so far.

    A record is evicted from state once every partition of the other topic has advanced past it.
    This requires a declared partition count; the job fails if that count is exceeded. With
    ``idle_after``, a partition that lags its topic's latest timestamp by more than that duration
    is treated as idle and no longer blocks eviction.
    """
    partition_counts = org_partitions, lkc_partitions
    join = StreamingIntervalJoin(
        spark, checkpoint, window, lateness, partition_counts, idle_after
    )
    topic = open_topic(spark, target, "ts timestamp", ordered=False)

    def process_batch(batch: DataFrame, write_id: str) -> None:
        pairs = join.admit(batch, write_id).pairs()
        link = format_link("right_value", "left_value")
        topic.publish(to_text_topic(pairs, "key", link), write_id)

    run_ordered_query(
        _read_streams_by_env(spark, org_source, lkc_source),
        offset_order("is_left"),
        process_batch,
        checkpoint,
    )
    return from_text_topic(topic.read(), "env", "link")


def read_partition_counts(spark: SparkSession, data_dir: str) -> dict[str, int]:
    """Return the partition counts for :func:`run_two_hop_join`. The tables must be complete."""
    counts = (count_partitions(spark, source) for source in link_sources(data_dir))
    return dict(zip(("org_partitions", "lkc_partitions"), counts))


def two_hop_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five-minute interval join and return the links published to ``org_to_lkc``."""
    work_dir = new_work_dir(spark, "two_hop_join")
    paths = *link_sources(data_dir), f"{work_dir}/org_to_lkc", f"{work_dir}/checkpoint"
    return run_two_hop_join(spark, *paths, **read_partition_counts(spark, data_dir))


def run_org_to_lkc_index(
    spark: SparkSession,
    org_source: str,
    lkc_source: str,
    target: str,
    checkpoint: str,
    lateness: timedelta,
    window: timedelta = JOIN_WINDOW,
) -> DataFrame:
    """Index the join results by org, and publish the lkc list of each org with new pairs.

    Lkcs are ordered by the time of their earliest pair with the org, then by id. Pairs are counted
    without being materialized, so the cost of a burst scales with its distinct orgs and lkcs. Each
    input must be in event-time order to within ``lateness``. Returns the latest list per org.
    """
    join = StreamingIntervalJoin(spark, checkpoint, window, lateness)
    # Each org's pair count is stored in a separate row with a null lkc.
    schema = "org string, lkc string, first timestamp, pairs bigint"
    aggregates = {"first": F.min("first"), "pairs": F.sum("pairs")}
    links = RunningAggregates(
        spark, state_path(checkpoint, "links"), schema, aggregates
    )
    topic = open_topic(spark, target, "lkcs array<string>, pairs bigint")

    def process_batch(batch: DataFrame, write_id: str) -> None:
        join_batch = join.admit(batch, write_id)
        earliest_pairs = join_batch.earliest_pairs()
        pair_counts = join_batch.pair_counts()
        updates = earliest_pairs.unionByName(pair_counts, allowMissingColumns=True)
        updated_groups = links.add_to_groups(
            updates.toDF("org", "lkc", "first", "pairs"), write_id
        )
        lkc_lists = collect_ordered_lists(
            updated_groups, "org", "lkc", F.sum("pairs").alias("pairs")
        )
        lkc_lists = lkc_lists.withColumn("lkcs", F.array_compact("values"))
        topic.publish(to_text_topic(lkc_lists, "org", list_text("lkcs")), write_id)

    order = rough_time_order(lateness, "is_left")
    run_ordered_query(
        _read_streams_by_env(spark, org_source, lkc_source),
        order,
        process_batch,
        checkpoint,
    )
    return from_text_topic(topic.latest(), "org").select("org", "lkcs", "pairs")


def org_to_lkc_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each org's lkcs and pair count from the five-minute interval join."""
    work_dir = new_work_dir(spark, "org_to_lkc_index")
    paths = *link_sources(data_dir), f"{work_dir}/org_lkcs", f"{work_dir}/checkpoint"
    return run_org_to_lkc_index(spark, *paths, lateness=timedelta(0))


def run_unmatched_report(
    spark: SparkSession,
    org_source: str,
    lkc_source: str,
    target: str,
    checkpoint: str,
    lateness: timedelta,
    window: timedelta = JOIN_WINDOW,
    input_ends: bool = False,
) -> DataFrame:
    """Publish the records that the join drops because they have no match within ``window``.

    Each input must be in event-time order to within ``lateness``. With ``input_ends``, the input
    is treated as complete and pending records are flushed too. Returns all records reported so far.
    """
    unmatched = UnmatchedRecords(spark, checkpoint, window, lateness)
    topic = open_topic(spark, target, f"topic string, {RECORD_FIELDS}")

    def publish_unmatched(records: DataFrame, write_id: str) -> None:
        source_topic = F.when(F.col("is_left"), "org_to_env").otherwise("env_to_lkc")
        topic.publish(
            to_text_topic(records.withColumn("topic", source_topic), "key", "value"),
            write_id,
        )

    def process_batch(batch: DataFrame, write_id: str) -> None:
        publish_unmatched(unmatched.expired(batch, write_id), write_id)

    order = rough_time_order(lateness, "is_left")
    run_ordered_query(
        _read_streams_by_env(spark, org_source, lkc_source),
        order,
        process_batch,
        checkpoint,
    )
    if input_ends:
        unmatched.give_up(publish_unmatched)
    reported = from_text_topic(topic.read(), "env", "other_id")
    return reported.select(
        "topic", "partition_id", "log_offset", "ts", "env", "other_id"
    )


def join_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of either link topic with no match in the five-minute interval join."""
    work_dir = new_work_dir(spark, "join_unmatched")
    paths = *link_sources(data_dir), f"{work_dir}/unmatched", f"{work_dir}/checkpoint"
    return run_unmatched_report(spark, *paths, lateness=timedelta(0), input_ends=True)


def run_lkc_owners(
    spark: SparkSession, org_source: str, lkc_source: str, target: str, checkpoint: str
) -> DataFrame:
    """Maintain a table of each lkc's current env and that env's current org, with no time bound.

    Each micro-batch upserts the lkcs it contains, plus all lkcs of the envs for which it has an
    ownership record. Records may arrive in any order, with the two inputs interleaved arbitrarily.
    """
    common_fields = f"env string, last {POSITION_TYPE}"
    lkcs = open_result_table(
        spark, target, f"lkc string, {common_fields}, org string", ["lkc"]
    )
    owners_path, members_path = (
        state_path(checkpoint, name) for name in ("owners", "members")
    )
    owners = RunningAggregates(
        spark,
        owners_path,
        f"{common_fields}, org string",
        latest_value_aggregates("org"),
    )
    members = RunningAggregates(
        spark, members_path, f"{common_fields}, lkc string", {"last": F.max("last")}
    )

    def process_batch(batch: DataFrame, write_id: str) -> None:
        owner_records = batch.filter("is_left").withColumnRenamed("value", "org")
        updated_owners = owners.add(
            get_latest_per_key(owner_records, ["env"], "org"), write_id
        )
        lkc_groups = batch.filter("NOT is_left").groupBy(
            "env", F.col("value").alias("lkc")
        )
        updated_members = members.add(
            lkc_groups.agg(F.max(position()).alias("last")), write_id
        )
        historical_members = members.read(
            before=write_id, matching=updated_owners.select("env")
        )
        affected_lkcs = materialize(
            updated_members.unionByName(historical_members).select("lkc").distinct()
        )
        existing = lkcs.read(before=write_id, matching=affected_lkcs).drop("org")
        candidates = updated_members.unionByName(existing).select(
            "lkc", "env", "last.*"
        )
        latest_envs = materialize(get_latest_per_key(candidates, ["lkc"], "env"))
        env_owners = owners.read(matching=latest_envs.select("env").distinct()).drop(
            "last"
        )
        lkcs.upsert(
            lookup_join(latest_envs, materialize(env_owners), ["env"], "left"), write_id
        )

    records = _read_streams_by_env(
        spark, org_source, lkc_source, uncut=False
    ).withColumnRenamed("key", "env")
    run_foreach_batch(
        records.dropna(subset=["env", "value"]), process_batch, checkpoint
    )
    return lkcs.read().select("lkc", "env", "org")


def current_lkc_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lkc's env and org after consuming both link topics in full."""
    work_dir = new_work_dir(spark, "lkc_owners")
    return run_lkc_owners(
        spark, *link_sources(data_dir), f"{work_dir}/lkcs", f"{work_dir}/checkpoint"
    )


def _read_streams_by_env(
    spark: SparkSession, org_source: str, lkc_source: str, uncut: bool = True
) -> DataFrame:
    """Union both topics into one stream keyed by env, with orgs as the left side and lkcs as the right."""
    orgs, lkcs = (
        stream_records(spark, source, uncut=uncut)
        for source in (org_source, lkc_source)
    )
    return union_join_sides(swap_key_value(orgs), lkcs)
