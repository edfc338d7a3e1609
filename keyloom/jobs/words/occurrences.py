"""Jobs over individual word occurrences: positions, running counts and posting lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.counts import running_word_counts
from keyloom.operators.lists import first_seen, rank_pairs
from keyloom.operators.records import drop_incomplete_records, key_by, split_words
from keyloom.sources.tables import read_records


def flat_map_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode ``word_stream_in`` into one record per word, keeping the source key and timestamp."""
    occurrences = split_words(
        read_records(spark, data_dir, "word_stream_in", spread=True)
    )
    return occurrences.select(
        "partition_id", "log_offset", "word_no", "ts", "msg_key", "word"
    )


def key_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per word in ``word_stream_in``, keyed by word for downstream grouping."""
    occurrences = flat_map_words(spark, data_dir).withColumnRenamed("word", "msg_value")
    return key_by(occurrences, lambda key, value: value)


def count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full word count changelog, with the running total after each occurrence."""
    return running_word_counts(
        read_records(spark, data_dir, "word_stream_in", spread=True)
    )


def word_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a posting list of senders (``msg_key``) for each word, ranked by first occurrence.

    Postings are returned as rows, since a common word's list includes nearly every sender.
    """
    records = drop_incomplete_records(
        read_records(spark, data_dir, "word_stream_in", spread=True)
    )
    pairs = first_seen(
        split_words(records), "word", "msg_key", F.count("*").alias("occurrences")
    )
    return rank_pairs(pairs, "word").selectExpr(
        "word", "msg_key", "occurrences", "ts AS first_ts", "list_position"
    )
