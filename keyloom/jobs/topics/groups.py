"""Consumer group jobs: delivery of unread records, consumer lag and commit latency.

A group is subscribed to every partition of each topic for which it has committed an offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.functions.times import utc_day
from keyloom.jobs.topics.wire import RECORD_ID
from keyloom.plans.lineage import materialize, scratch_scope
from keyloom.plans.ordered import (
    OrderedGroups,
    max_before,
    min_after,
    previous,
    running_sum,
    scan,
)
from keyloom.plans.skew import broadcast_if_small
from keyloom.sources import schemas
from keyloom.sources.stored import KeyedTable, StoredTable
from keyloom.sources.tables import read_table, table_path
from keyloom.sources.topics import stream_raw_records
from keyloom.sources.workspace import new_work_dir
from keyloom.streaming.runner import run_foreach_batch
from keyloom.streaming.state import open_result_table

_PARTITION_KEY = ["topic", "partition_id"]
_GROUP_PARTITION_KEY = ["group_id", *_PARTITION_KEY]
_DELIVERY_KEY = ["group_id", *RECORD_ID]


@scratch_scope()
def run_group_delivery(
    spark: SparkSession, source: str, commits: str, target: str, checkpoint: str
) -> DataFrame:
    """Deliver records exactly once to each consumer group, starting at its committed offset.

    A group starts each partition at its latest commit, or at the earliest record if it has none.
    Records are written to ``<target>/records``, partitioned by group, and the next offsets to
    ``<target>/positions``. Returns all deliveries so far, including the raw bytes.
    """
    start_offsets = get_committed_offsets(spark, commits)
    subscriptions = broadcast_if_small(_get_subscriptions(start_offsets))
    start_offsets = broadcast_if_small(start_offsets)
    schema = f"group_id string, {schemas.WIRE_RECORDS}"
    delivery_table = StoredTable(
        spark, f"{target}/records", schema, folder_by="group_id"
    )
    offset_state = get_offset_state(spark, target)

    def process_batch(batch: DataFrame, write_id: str) -> None:
        saved_offsets = offset_state.read(before=write_id).withColumnRenamed(
            "next_offset", "saved_offset"
        )
        candidates = (
            batch.join(subscriptions, "topic")
            .join(start_offsets, _GROUP_PARTITION_KEY, "left")
            .filter("next_offset IS NULL OR log_offset >= next_offset")
            .join(broadcast_if_small(saved_offsets), _GROUP_PARTITION_KEY, "left")
            .distinct()
        )
        # Only records below the saved offset can be duplicates of earlier deliveries.
        is_late = F.coalesce(F.col("log_offset") < F.col("saved_offset"), F.lit(False))
        new_late_records = delivery_table.unknown(
            candidates.filter(is_late), _DELIVERY_KEY, before=write_id, time="ts"
        )
        delivered = delivery_table.append(
            candidates.filter(~is_late).unionByName(new_late_records), write_id
        )
        next_offsets = delivered.groupBy(_GROUP_PARTITION_KEY).agg(
            (F.max("log_offset") + 1).alias("next_offset")
        )
        offset_state.merge(next_offsets, write_id, next_offset=F.max("next_offset"))

    run_foreach_batch(stream_raw_records(spark, source), process_batch, checkpoint)
    return delivery_table.read()


def get_committed_offsets(spark: SparkSession, commits: str) -> DataFrame:
    """Materialize the latest commit's ``next_offset`` and ``commit_ts`` per group and partition."""
    grouped_commits = read_table(spark, commits, schemas.OFFSET_COMMITS).groupBy(
        _GROUP_PARTITION_KEY
    )
    return materialize(
        grouped_commits.agg(
            _last_committed_offset(), F.max("commit_ts").alias("commit_ts")
        )
    )


def get_offset_state(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table of next offsets to read, for each group and partition with a delivery."""
    schema = "group_id string, topic string, partition_id bigint, next_offset bigint"
    return open_result_table(spark, f"{target}/positions", schema, _GROUP_PARTITION_KEY)


def incremental_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records in ``wire_records`` not yet consumed by each group in ``offset_commits``."""
    work_dir = new_work_dir(spark, "incremental_consume")
    sources = table_path(data_dir, "wire_records"), table_path(
        data_dir, "offset_commits"
    )
    delivered = run_group_delivery(
        spark, *sources, f"{work_dir}/delivered", f"{work_dir}/checkpoint"
    )
    return delivered.drop("key_bytes", "value_bytes")


def compute_daily_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each group's offset and backlog per partition at the end of every day with a commit.

    Offsets have gaps, so the backlog has to be counted. The end-of-day offsets of all groups split
    a partition into offset ranges, and records are counted once, by range and day. The backlog is
    then a running sum over those ranges, in a table whose size is independent of the record count.
    """
    end_of_day_offsets = materialize(
        commits.groupBy(
            *_GROUP_PARTITION_KEY, utc_day("commit_ts").alias("lag_day")
        ).agg(_last_committed_offset())
    )
    boundaries = end_of_day_offsets.select(
        *_PARTITION_KEY, F.col("next_offset").alias("log_offset")
    ).distinct()
    markers_and_records = _union_markers_and_records(
        boundaries, _deduplicate_records(records)
    )
    boundary_offset = F.when(~F.col("is_record"), F.col("log_offset"))
    range_counts = materialize(
        OrderedGroups(records, _PARTITION_KEY, ["log_offset"])
        .scan(
            markers_and_records, ties=["is_record"], stretch=max_before(boundary_offset)
        )
        .filter("is_record")
        .groupBy(*_PARTITION_KEY, "stretch", utc_day("ts").alias("record_day"))
        .count()
    )

    days = [
        row.lag_day for row in end_of_day_offsets.select("lag_day").distinct().collect()
    ]
    exploded_days = F.explode(F.lit(days).cast("array<date>"))
    forward_fill_window = Window.partitionBy(_GROUP_PARTITION_KEY).orderBy("lag_day")
    daily_offsets = (
        range_counts.select(_PARTITION_KEY)
        .distinct()
        .join(_get_subscriptions(end_of_day_offsets), "topic")
        .withColumn("lag_day", exploded_days)
        .join(end_of_day_offsets, [*_GROUP_PARTITION_KEY, "lag_day"], "left")
        .withColumn(
            "next_offset",
            F.last("next_offset", ignorenulls=True).over(forward_fill_window),
        )
    )
    counts_as_of_day = range_counts.withColumn("lag_day", exploded_days).filter(
        "record_day <= lag_day"
    )
    backlog_window = Window.partitionBy(*_PARTITION_KEY, "lag_day").orderBy(
        F.desc_nulls_last("stretch")
    )
    return (
        daily_offsets.withColumn("stretch", F.col("next_offset"))
        .unionByName(counts_as_of_day, allowMissingColumns=True)
        .withColumn("backlog", F.zeroifnull(F.sum("count").over(backlog_window)))
        .filter("group_id IS NOT NULL")
        .select(*_GROUP_PARTITION_KEY, "lag_day", "next_offset", "backlog")
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily lag of each group in ``offset_commits``, to identify slow or stalled groups."""
    return compute_daily_lag(*_read_records_and_commits(spark, data_dir))


def compute_commit_latency(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Summarize the latency from each record to the first commit past it, per group and topic.

    Commits and records are interleaved by offset; a record's completion time is the earliest
    timestamp of any commit that follows it in that order.
    """
    subscriptions = materialize(_get_subscriptions(commits))
    markers_and_records = _union_markers_and_records(
        commits.withColumnRenamed("next_offset", "log_offset")
        .groupBy(*_GROUP_PARTITION_KEY, "log_offset")
        .agg(F.min("commit_ts").alias("commit_ts")),
        _deduplicate_records(records).join(broadcast_if_small(subscriptions), "topic"),
    )
    with_done_ts = OrderedGroups(
        _get_referenced_offsets(records, commits), _PARTITION_KEY, ["log_offset"]
    ).scan(
        markers_and_records,
        within=["group_id"],
        ties=["is_record"],
        done_ts=min_after("commit_ts"),
    )
    raw_latency_micros = F.unix_micros("done_ts") - F.unix_micros("ts")
    latency_micros = F.when(raw_latency_micros < 0, 0).otherwise(raw_latency_micros)
    latency_stats = (
        with_done_ts.filter("is_record")
        .groupBy("group_id", "topic")
        .agg(
            F.count("done_ts").alias("done_records"),
            F.count_if(F.isnull("done_ts")).alias("pending_records"),
            (F.avg(latency_micros) / 1000).alias("mean_wait_ms"),
            (F.max(latency_micros) / 1000).alias("max_wait_ms"),
        )
    )
    with_empty_topics = subscriptions.join(latency_stats, ["group_id", "topic"], "left")
    return with_empty_topics.fillna(0, ["done_records", "pending_records"])


def commit_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's commit latency for the records in ``wire_records``."""
    return compute_commit_latency(*_read_records_and_commits(spark, data_dir))


def count_reread_records(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Count offset rewinds and the records reprocessed after them, per group and partition.

    The number of records between two offsets is the difference of their cumulative record counts,
    which avoids a range join between rewinds and records.
    """
    committed_offsets = materialize(
        commits.groupBy(*_GROUP_PARTITION_KEY, "commit_ts").agg(
            _last_committed_offset()
        )
    )
    endpoints_expr = "stack(2, old_offset, 1, next_offset, -1) AS (log_offset, sign)"
    rewinds = (
        scan(
            committed_offsets,
            _GROUP_PARTITION_KEY,
            ["commit_ts"],
            old_offset=previous("next_offset"),
        )
        .filter("next_offset < old_offset")
        .selectExpr(*_GROUP_PARTITION_KEY, endpoints_expr)
    )
    cumulative_counts = OrderedGroups(
        _get_referenced_offsets(records, commits), _PARTITION_KEY, ["log_offset"]
    ).scan(
        _union_markers_and_records(materialize(rewinds), _deduplicate_records(records)),
        ties=["is_record"],
        below=running_sum(F.col("is_record").cast("int")),
    )
    return (
        cumulative_counts.filter("NOT is_record")
        .groupBy(_GROUP_PARTITION_KEY)
        .agg(
            F.count_if(F.col("sign") > 0).alias("rewinds"),
            F.sum(F.col("sign") * F.col("below")).alias("reread_records"),
        )
    )


def reread_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in ``wire_records`` that each group reprocessed after offset rewinds."""
    return count_reread_records(*_read_records_and_commits(spark, data_dir))


def _read_records_and_commits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, table_path(data_dir, "wire_records"), schemas.WIRE_RECORDS),
        read_table(
            spark, table_path(data_dir, "offset_commits"), schemas.OFFSET_COMMITS
        ),
    )


def _get_subscriptions(commits: DataFrame) -> DataFrame:
    return commits.select("group_id", "topic").distinct()


def _last_committed_offset() -> Column:
    """Select the latest commit's offset, even if an earlier one was higher; ties use the highest."""
    return F.max(F.struct("commit_ts", "next_offset"))["next_offset"].alias(
        "next_offset"
    )


def _get_referenced_offsets(records: DataFrame, commits: DataFrame) -> DataFrame:
    return records.select(RECORD_ID).union(
        commits.select(*_PARTITION_KEY, "next_offset")
    )


def _deduplicate_records(records: DataFrame) -> DataFrame:
    return records.select(*RECORD_ID, "ts").distinct()


def _union_markers_and_records(markers: DataFrame, records: DataFrame) -> DataFrame:
    """Union markers and records, adding ``is_record`` so that markers sort first at equal offsets."""
    return markers.withColumn("is_record", F.lit(False)).unionByName(
        records.withColumn("is_record", F.lit(True)), allowMissingColumns=True
    )
