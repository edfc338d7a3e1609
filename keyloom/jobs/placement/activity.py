"""Approximate distinct counts of active orgs, computed from compact daily sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom import settings
from keyloom.functions.times import utc_day
from keyloom.operators.records import drop_incomplete_records
from keyloom.plans.lineage import scratch_scope
from keyloom.sources import schemas
from keyloom.sources.stored import KeyedTable
from keyloom.sources.tables import read_table, table_path
from keyloom.sources.workspace import new_work_dir

# A sketch keeps the 2**14 smallest hashes: at most 128 KB, with a standard error below 1%.
_SKETCH_LG_K = 14
_DAYS_PER_WEEK = 7


def run_active_orgs(
    spark: SparkSession, source: str, target: str, load_id: str
) -> DataFrame:
    """Merge a batch of records into the stored daily sketches and estimate active orgs.

    A theta sketch depends only on the set of orgs, so estimates are unaffected by duplicates
    or by how records are split across loads.
    """
    sketch_table = KeyedTable(
        spark, target, "active_day date, orgs binary", ["active_day"]
    )
    records = drop_incomplete_records(
        read_table(spark, source, schemas.TEXT_RECORDS), "org", "pkc"
    )
    # Hash the ids first: the sketch ignores empty strings, but an empty id is still valid.
    sketch_agg = F.theta_sketch_agg(F.xxhash64("org"), _SKETCH_LG_K)
    union_agg = F.theta_union_agg("orgs", _SKETCH_LG_K)
    # Salt and aggregate in two stages so that no task receives all of a day's partial sketches.
    salt = F.spark_partition_id() % settings.get_shuffle_partitions(spark)
    daily_sketches = (
        records.select("org", utc_day("ts").alias("active_day"), salt.alias("lot"))
        .groupBy("active_day", "lot")
        .agg(sketch_agg.alias("orgs"))
        .groupBy("active_day")
        .agg(union_agg.alias("orgs"))
    )
    with scratch_scope():
        sketch_table.merge(daily_sketches, load_id, orgs=union_agg)
    return estimate_active_orgs(sketch_table.read())


def estimate_active_orgs(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing-week distinct org counts for each day that has a sketch."""
    day_offset = F.explode(F.sequence(F.lit(0), F.lit(_DAYS_PER_WEEK - 1)))
    daily_estimate = F.when(F.col("days_later") == 0, F.theta_sketch_estimate("orgs"))
    return (
        daily_sketches.withColumn("days_later", day_offset)
        .groupBy(F.date_add("active_day", F.col("days_later")).alias("active_day"))
        .agg(
            F.max(daily_estimate).alias("day_orgs"),
            F.theta_sketch_estimate(F.theta_union_agg("orgs", _SKETCH_LG_K)).alias(
                "week_orgs"
            ),
        )
        .filter("day_orgs IS NOT NULL")
    )


def approx_active_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct org counts in ``orgs`` per UTC day and per trailing week."""
    target = new_work_dir(spark, "daily_orgs")
    return run_active_orgs(spark, table_path(data_dir, "orgs"), target, "history")
