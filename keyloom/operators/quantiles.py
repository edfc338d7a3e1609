"""Exact quantiles of large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.plans.lineage import materialize
from keyloom.plans.ordered import running_sum, scan, sum_after


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, **percentiles: int
) -> DataFrame:
    """Compute nearest-rank percentiles of the non-null values for each key.

    Each result is the value at rank ``ceil(n * percentile / 100)``. Ranks come from a cumulative
    histogram, so unlike Spark's ``percentile``, no task holds all the values of a group.
    """
    histogram = materialize(
        df.filter(F.isnotnull(value_col)).groupBy(*keys, value_col).count()
    )
    ranked = scan(
        histogram,
        keys,
        [value_col],
        _rank=running_sum("count"),
        _above=sum_after("count"),
    )
    total_count = F.col("_rank") + F.zeroifnull("_above")
    return ranked.groupBy(*keys).agg(
        *(
            F.min(
                F.when(
                    F.col("_rank") * 100 >= total_count * percentile, F.col(value_col)
                )
            ).alias(name)
            for name, percentile in percentiles.items()
        )
    )
