"""Deterministic range partitioning and sorting, independent of the cluster and the input layout.

Spark's range partitioner draws a new sample on every run. Here rows are sampled by hash, with
probability proportional to size, so the same input always yields the same, roughly balanced shards.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.plans.search import with_upper_bound_index

MIN_SHARDS = 12
MAX_SHARDS = 1 << 17

_SAMPLES_PER_SHARD = 256
_MAX_SAMPLES = 1 << 20
_MIN_ID = -(1 << 63)


def shard_sort_key(id_col: str, *content_cols: Column | str) -> Column:
    """Build a sort key from the id (nulls first) and a content hash, so skewed ids span shards."""
    non_null_id = F.coalesce(F.col(id_col).cast("long"), F.lit(_MIN_ID))
    return F.struct(
        non_null_id.alias("id"), F.xxhash64(id_col, *content_cols).alias("hash")
    )


def compute_shard_bounds(row_sizes: DataFrame, shard_bytes: int) -> list[dict]:
    """Return the sort keys that start a new shard, given a materialized ``place, bytes`` table."""
    total_bytes = row_sizes.agg(F.sum("bytes")).first()[0] or 0
    num_shards = min(max(MIN_SHARDS, math.ceil(total_bytes / shard_bytes)), MAX_SHARDS)
    bytes_per_sample = max(
        1, total_bytes // min(num_shards * _SAMPLES_PER_SHARD, _MAX_SAMPLES)
    )
    sample = (
        row_sizes.filter(
            F.pmod(F.col("place.hash"), F.lit(bytes_per_sample)) < F.col("bytes")
        )
        .groupBy("place.id", "place.hash")
        .agg(F.sum(F.greatest("bytes", F.lit(bytes_per_sample))).alias("weight"))
        .toArrow()
        .sort_by([("id", "ascending"), ("hash", "ascending")])
    )
    if not sample.num_rows:
        return []
    cum_weights = np.cumsum(sample["weight"].to_numpy())
    bound_indices = np.unique(
        np.searchsorted(
            cum_weights, np.arange(1, num_shards) * (cum_weights[-1] / num_shards)
        )
    )
    return sample.select(["id", "hash"]).take(bound_indices).to_pylist()


def sort_into_shards(df: DataFrame, bounds: list[dict], *order: str) -> DataFrame:
    """Range-partition on ``place``, add the partition id as ``shard`` and sort each partition."""
    bounds_array = F.from_json(
        F.lit(json.dumps(bounds)), "array<struct<id: bigint, hash: bigint>>"
    )
    with_shard_id = with_upper_bound_index(
        df.withColumn("bounds", bounds_array), "shard", "bounds", "place", len(bounds)
    )
    partitioned = with_shard_id.drop("bounds").repartitionById(len(bounds) + 1, "shard")
    return partitioned.sortWithinPartitions(*order).drop("place")
