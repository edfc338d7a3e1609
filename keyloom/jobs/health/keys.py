"""Key distribution checks: hot keys and keys split across partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.functions.partitioning import partition_for_key
from keyloom.operators.records import drop_incomplete_records, swap_key_value
from keyloom.sources.tables import ID_TOPICS, read_topics


def find_hot_keys(
    records: DataFrame, rekeyed_topics: Sequence[str], top: int
) -> DataFrame:
    """Return the most frequent keys per ``topic`` and most frequent values per re-keyed topic."""
    value = F.when(F.col("topic").isin(*rekeyed_topics), F.col("msg_value"))
    unpivoted = F.stack(F.lit(2), F.lit("key"), F.col("msg_key"), F.lit("value"), value)
    # Filtering on row_number lets Spark keep only each task's top rows before the shuffle.
    rank_window = Window.partitionBy("topic", "side").orderBy(
        F.desc("records"), "hot_key"
    )
    return (
        records.select("topic", unpivoted.alias("side", "hot_key"))
        .filter("hot_key IS NOT NULL")
        .groupBy("topic", "side", "hot_key")
        .agg(F.count("*").alias("records"))
        .withColumn("key_rank", F.row_number().over(rank_window))
        .filter(F.col("key_rank") <= top)
        .join(records.groupBy("topic").count(), "topic")
        .selectExpr(
            "topic",
            "side",
            "key_rank",
            "hot_key",
            "records",
            "records / count AS record_share",
        )
    )


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent keys per text topic, before and after swapping key and value."""
    return find_hot_keys(read_topics(spark, data_dir), ID_TOPICS, top=20)


def estimate_load_by_partition_count(
    records: DataFrame, partition_counts: Sequence[int]
) -> DataFrame:
    """Estimate the partition load of each ``topic`` for each candidate partition count.

    ``speedup`` is the maximum speedup of one consumer per partition over a single consumer. It
    plateaus once the hottest key has a partition to itself.
    """
    partition_loads = (
        records.groupBy("topic", "msg_key")
        .count()
        .withColumn("partitions", F.explode(F.lit(list(partition_counts))))
        .groupBy(
            "topic", "partitions", partition_for_key("msg_key", F.col("partitions"))
        )
        .agg(F.sum("count").alias("load"))
    )
    return partition_loads.groupBy("topic", "partitions").agg(
        (F.col("partitions") - F.count("*")).alias("idle_partitions"),
        F.max("load").alias("busiest_records"),
        (F.sum("load") / F.max("load")).alias("speedup"),
    )


def rescale_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the speedup at each doubling of partitions for the ID topics, re-keyed by value."""
    rekeyed = swap_key_value(
        drop_incomplete_records(read_topics(spark, data_dir, ID_TOPICS))
    )
    return estimate_load_by_partition_count(
        rekeyed, [3 * 2**exponent for exponent in range(8)]
    )


def find_split_keys(records: DataFrame) -> DataFrame:
    """Find keys that span partitions of a ``topic``, which breaks per-key ordering and state."""
    main_partition = F.min(F.struct((-F.col("count")).alias("fewest"), "partition_id"))
    return (
        records.filter("msg_key IS NOT NULL")
        .groupBy("topic", "msg_key", "partition_id")
        .count()
        .groupBy("topic", "msg_key")
        .agg(
            F.count("*").alias("partition_count"),
            main_partition["partition_id"].alias("main_partition"),
            F.sum("count").alias("records"),
            (F.sum("count") - F.max("count")).alias("stray_records"),
        )
        .filter("partition_count > 1")
    )


def split_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of the four text topics that appear in more than one partition."""
    return find_split_keys(read_topics(spark, data_dir))
