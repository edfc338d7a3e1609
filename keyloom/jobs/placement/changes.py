"""Changelogs of the inverted index, emitted per new pair, per list change or per input record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from keyloom.functions.text import list_text
from keyloom.operators.lists import (
    first_seen,
    collect_ordered_lists,
    list_versions,
    lists_after_each_record,
)
from keyloom.operators.records import drop_incomplete_records, named, swap_key_value
from keyloom.sources.tables import read_records, table_path
from keyloom.sources.topics import (
    RECORD_FIELDS,
    from_text_topic,
    open_topic,
    stream_records,
    to_text_topic,
)
from keyloom.sources.workspace import new_work_dir
from keyloom.streaming.order import run_ordered_query, start_ordered_query, time_order
from keyloom.streaming.pairs import SeenPairs
from keyloom.streaming.runner import run_stages


def run_index_changes(
    spark: SparkSession, source: str, through: str, target: str, checkpoint: str
) -> DataFrame:
    """Publish a pkc's full org list only when a new org is added to it.

    The first stage rekeys records by pkc and writes them to the repartition topic ``through``,
    which other jobs may also consume. The second builds the lists from that topic. Returns all
    changes published so far.
    """
    rekey_topic = open_topic(spark, through, RECORD_FIELDS)
    topic = open_topic(spark, target, "list_size bigint, ts timestamp")
    seen = SeenPairs(spark, f"{checkpoint}/lists", "pkc", "org")

    def start_rekey_query() -> StreamingQuery:
        swapped = swap_key_value(
            drop_incomplete_records(stream_records(spark, source, uncut=True))
        )
        records = to_text_topic(swapped).drop("msg_key", "msg_value")
        return start_ordered_query(
            records, time_order(), rekey_topic.publish, f"{checkpoint}/rekey"
        )

    def publish_changes(batch: DataFrame, write_id: str) -> None:
        updated_lists = seen.grow_lists(batch, write_id)
        topic.publish(
            to_text_topic(updated_lists, "pkc", list_text("values")), write_id
        )

    def start_list_query() -> StreamingQuery:
        records = from_text_topic(rekey_topic.stream(), "pkc", "org")
        return start_ordered_query(
            records, time_order(), publish_changes, f"{checkpoint}/lists"
        )

    run_stages(spark, start_rekey_query, start_list_query)
    changes = from_text_topic(topic.read(), "pkc", "org_list")
    return changes.select("pkc", "list_size", "org_list", "ts")


def inverted_index_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the list changes from ``orgs`` to ``pkcs_to_orgs`` and return them."""
    work_dir = new_work_dir(spark, "index_changes")
    return run_index_changes(
        spark,
        table_path(data_dir, "orgs"),
        f"{work_dir}/pkcs_to_orgs_repartition",
        f"{work_dir}/pkcs_to_orgs",
        f"{work_dir}/checkpoint",
    )


def run_first_seen_filter(
    spark: SparkSession, source: str, target: str, checkpoint: str
) -> DataFrame:
    """Deduplicate the stream by key and value, publishing the first record of each pair.

    Deduplication state never expires. Returns all records published so far.
    """
    topic = open_topic(spark, target, RECORD_FIELDS)
    seen = SeenPairs(spark, checkpoint, "msg_key", "msg_value")

    def publish_new_pairs(batch: DataFrame, write_id: str) -> None:
        topic.publish(
            to_text_topic(seen.add(batch, write_id).select("*", "first.*")), write_id
        )

    records = drop_incomplete_records(stream_records(spark, source, uncut=True))
    run_ordered_query(records, time_order(), publish_new_pairs, checkpoint)
    return from_text_topic(topic.read())


def first_seen_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record for each (org, pkc) pair."""
    work_dir = new_work_dir(spark, "first_seen")
    source = table_path(data_dir, "orgs")
    deduped = run_first_seen_filter(
        spark, source, f"{work_dir}/first_seen", f"{work_dir}/checkpoint"
    )
    return named(deduped, "org", "pkc").select(
        "org", "pkc", "ts", "partition_id", "log_offset"
    )


def distinct_list_on_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the output of :func:`run_index_changes` from stored history in a single batch."""
    placements = drop_incomplete_records(
        read_records(spark, data_dir, "orgs"), "org", "pkc"
    )
    versions = list_versions(
        collect_ordered_lists(first_seen(placements, "pkc", "org"), "pkc", "org"), "pkc"
    )
    return versions.select(
        "pkc", "list_size", list_text("values").alias("org_list"), "first.ts"
    )


def distinct_list_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pkc's full org list after each record in ``orgs``, even if it is unchanged."""
    placements = drop_incomplete_records(
        read_records(spark, data_dir, "orgs"), "org", "pkc"
    )
    return lists_after_each_record(placements, "pkc", "org").select(
        "partition_id",
        "log_offset",
        "ts",
        "pkc",
        list_text("values").alias("org_list"),
        "changed",
    )
