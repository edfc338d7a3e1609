"""Per-partition checks of size, offsets and event-time ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.functions.times import floor_div
from keyloom.operators.stream_time import lateness_micros, with_stream_time
from keyloom.sources.tables import read_topics

_PARTITION_KEY = ("topic", "partition_id")
_QUANTILES_PER_MILLE = (500, 950, 990, 999)

# The relative rank error of each quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def audit_partitions(records: DataFrame) -> DataFrame:
    """Report record share, nulls, missing offsets and out-of-order records per topic partition."""
    offset_span = F.max("log_offset") - F.min("log_offset") + 1
    stats = (
        with_stream_time(
            records.select(
                *_PARTITION_KEY,
                "log_offset",
                "ts",
                F.isnull("msg_key").alias("no_key"),
                F.isnull("msg_value").alias("no_value"),
            ),
            _PARTITION_KEY,
        )
        .groupBy(*_PARTITION_KEY)
        .agg(
            F.count("*").alias("records"),
            F.count_if("no_key").alias("null_keys"),
            F.count_if("no_value").alias("null_values"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            (offset_span - F.count("*")).alias("missing_offsets"),
            F.count_if(lateness_micros() > 0).alias("out_of_order"),
        )
    )
    record_share = F.col("records") / F.sum("records").over(Window.partitionBy("topic"))
    return stats.select(
        *stats.columns[:3], record_share.alias("record_share"), *stats.columns[3:]
    )


def topic_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every partition of the four text topics."""
    return audit_partitions(read_topics(spark, data_dir))


def estimate_lateness_by_topic(records: DataFrame) -> DataFrame:
    """Compute approximate quantiles of lateness relative to stream time for each ``topic``."""
    quantiles = F.percentile_approx(
        floor_div(lateness_micros(), 1000),
        [n / 1000 for n in _QUANTILES_PER_MILLE],
        _PERCENTILE_ACCURACY,
    )
    return (
        with_stream_time(records, _PARTITION_KEY)
        .groupBy("topic")
        .agg(
            F.lit(list(_QUANTILES_PER_MILLE)).alias("per_mille"),
            quantiles.alias("lateness_ms"),
        )
        .select("topic", F.inline(F.arrays_zip("per_mille", "lateness_ms")))
    )


def lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lateness quantiles for the four text topics, to help tune allowed lateness."""
    return estimate_lateness_by_topic(read_topics(spark, data_dir))
