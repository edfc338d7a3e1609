"""Global word counts over the live topic, the document archive, or both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.counts import count_words, count_words_and_documents
from keyloom.operators.records import split_words
from keyloom.plans.lineage import scratch_scope
from keyloom.sources import schemas
from keyloom.sources.loads import split_by_hash
from keyloom.sources.stored import KeyedTable
from keyloom.sources.tables import read_table, table_path
from keyloom.sources.topics import (
    FolderTopic,
    from_count_topic,
    open_topic,
    stream_records,
    to_count_topic,
)
from keyloom.sources.workspace import new_work_dir
from keyloom.streaming.runner import publish_stream
from keyloom.streaming.state import state_path


def run_word_count(
    spark: SparkSession, source: str, target: str, checkpoint: str
) -> DataFrame:
    """Maintain running word counts and publish each update to a count topic.

    Returns the latest published count for each word.
    """
    counts = count_words(stream_records(spark, source, spread=True))
    topic = open_topic(spark, target)
    publish_stream(
        to_count_topic(counts, "word", "word_count"), topic, checkpoint, "update"
    )
    return from_count_topic(topic.latest(), "word", "word_count")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in ``word_stream_in`` and return the totals published to ``word_count_out``."""
    work_dir = new_work_dir(spark, "word_count")
    source = table_path(data_dir, "word_stream_in")
    return run_word_count(
        spark, source, f"{work_dir}/word_count_out", f"{work_dir}/checkpoint"
    )


def run_archive_word_count(
    spark: SparkSession, documents: str, target: str, load_id: str
) -> DataFrame:
    """Count words in a document table in one batch and publish the totals to a count topic.

    Returns the topic's latest count for each word, with its serialized bytes in ``count_hex``.
    """
    topic = open_topic(spark, target)
    topic.publish(_count_archive_words(spark, documents), load_id)
    latest_records = topic.latest().withColumn("count_hex", F.hex("value_bytes"))
    return from_count_topic(latest_records, "word", "word_count")


def count_topic_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the word counts of ``documents`` through a count topic."""
    target = new_work_dir(spark, "count_topic")
    return run_archive_word_count(
        spark, table_path(data_dir, "documents"), target, "archive"
    )


def run_word_count_bootstrap(
    spark: SparkSession, documents: str, source: str, target: str, checkpoint: str
) -> DataFrame:
    """Run the word count on a live topic, bootstrapped with totals from archived documents.

    The archive totals are written once and unioned into the aggregation as a second stream. The
    checkpoint tracks that stream, so a restart does not recompute or double-count the archive.
    """
    archive = FolderTopic(spark, state_path(checkpoint, "archive_totals"))
    if not archive.has("archive"):
        archive.publish(_count_archive_words(spark, documents), "archive")

    history = from_count_topic(archive.stream(), "word", "archived").withColumn(
        "live", F.lit(0)
    )
    live = split_words(stream_records(spark, source, spread=True)).select(
        "word", F.lit(0).alias("archived"), F.lit(1).alias("live")
    )
    counts = (
        history.unionByName(live)
        .groupBy("word")
        .agg(
            F.sum("archived").alias("history_count"),
            F.sum(F.col("archived") + F.col("live")).alias("word_count"),
        )
    )
    topic = open_topic(spark, target, "history_count bigint")
    publish_stream(
        to_count_topic(counts, "word", "word_count"), topic, checkpoint, "update"
    )
    published = from_count_topic(topic.latest(), "word", "word_count")
    return published.select("word", "history_count", "word_count")


def word_count_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words across ``documents`` and ``word_stream_in``, with an archive subtotal."""
    work_dir = new_work_dir(spark, "word_count_bootstrap")
    return run_word_count_bootstrap(
        spark,
        table_path(data_dir, "documents"),
        table_path(data_dir, "word_stream_in"),
        f"{work_dir}/word_count_out",
        f"{work_dir}/checkpoint",
    )


def merge_documents(documents: DataFrame, target: str, load_id: str) -> DataFrame:
    """Merge the word counts of a batch of documents into a stored table, and return the table.

    The table tracks load IDs, so replaying a load is a no-op.
    """
    schema = "word string, word_count bigint, doc_count bigint"
    table = KeyedTable(documents.sparkSession, target, schema, ["word"])
    with scratch_scope():
        table.merge(
            count_words_and_documents(documents, "text"),
            load_id,
            word_count=F.sum("word_count"),
            doc_count=F.sum("doc_count"),
        )
    return table.read()


def run_word_count_merge(
    spark: SparkSession, documents: str, target: str, load_id: str
) -> DataFrame:
    """Read documents and merge their word counts into a stored table. Idempotent per load ID."""
    return merge_documents(_read_documents(spark, documents), target, load_id)


def word_count_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge ``documents`` in three loads, replay the second, and return the stored word counts."""
    target = new_work_dir(spark, "word_counts")
    loads = split_by_hash(
        _read_documents(spark, table_path(data_dir, "documents")), "doc_id", 3
    )
    for index, load in enumerate(loads):
        merge_documents(load, target, f"load-{index}")
    return merge_documents(loads[1], target, "load-1")


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.DOCUMENTS, spread=True)


def _count_archive_words(spark: SparkSession, documents: str) -> DataFrame:
    counts = count_words(_read_documents(spark, documents), text="text")
    return to_count_topic(counts, "word", "word_count")
