"""Session settings used by the library. All can be set with ``spark-submit --conf``."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BLOCK_ROWS = "spark.keyloom.blockRows"
TASK_ROWS = "spark.keyloom.taskRows"
BROADCAST_ROWS = "spark.keyloom.broadcastRows"
FILES_PER_BATCH = "spark.keyloom.filesPerBatch"
RECORDS_PER_BATCH = "spark.keyloom.recordsPerBatch"
OUT_OF_ORDER = "spark.keyloom.outOfOrder"
TOPIC_PARTITIONS = "spark.keyloom.topicPartitions"
TRIGGER_INTERVAL = "spark.keyloom.triggerInterval"
BROKER_PREFIX = "spark.keyloom.broker."
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def get_block_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group is not worth splitting across tasks."""
    return int(spark.conf.get(BLOCK_ROWS, "131072"))


def get_task_rows(spark: SparkSession) -> int:
    """Return the maximum rows per task for work that cannot be parallelized."""
    return int(spark.conf.get(TASK_ROWS, "2000000"))


def broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow lookup table."""
    return int(spark.conf.get(BROADCAST_ROWS, "200000"))


def get_topic_partitions(spark: SparkSession) -> int:
    """Return a topic folder's partition count, which must not change while the topic is in use."""
    return int(spark.conf.get(TOPIC_PARTITIONS, "6"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, defaulting to one per core in local mode."""
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None and is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def set_default_conf(spark: SparkSession, key: str, value: object) -> None:
    """Set a Spark config value for the rest of the session, unless it is already set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(value))


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
