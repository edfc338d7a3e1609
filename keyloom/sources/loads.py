"""Split historical data into loads (batches) to replay through an incremental job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.plans.search import with_upper_bound_index
from keyloom.plans.skew import LookupTable


def with_load_no(
    df: DataFrame, group_cols: Sequence[str], order_expr: str, num_loads: int
) -> DataFrame:
    """Add ``load_no``, bucketing each group into similarly sized loads by ``order_expr``.

    ``order_expr`` is a numeric SQL expression. Within a group, equal values share a load, and a
    higher value is never assigned to an earlier load.
    """
    fractions = [i / num_loads for i in range(1, num_loads)]
    quantiles = F.percentile_approx(
        F.expr(order_expr), fractions, 100 + 4 * num_loads
    ).alias("_cuts")
    keyed_df = df.withColumn(
        "_group", F.xxhash64(F.expr(order_expr).isNull(), *group_cols)
    )
    # Materialize the approximate quantiles so every load uses identical boundaries.
    boundaries = LookupTable.stored(keyed_df.groupBy("_group").agg(quantiles))
    joined_df = boundaries.join(keyed_df, ["_group"])
    bucketed_df = with_upper_bound_index(
        joined_df, "load_no", "_cuts", f"{order_expr} - 1", num_loads - 1
    )
    return bucketed_df.select(*df.columns, "load_no")


def split_by_offset(records: DataFrame, num_loads: int) -> list[DataFrame]:
    """Split records into similarly sized loads, in offset order within each partition."""
    if num_loads == 1:
        return [records]
    partition_cols = [
        name for name in ("topic", "partition_id") if name in records.columns
    ]
    bucketed_df = with_load_no(records, partition_cols, "log_offset", num_loads)
    return [
        bucketed_df.filter(F.col("load_no") == i).drop("load_no")
        for i in range(num_loads)
    ]


def split_by_hash(df: DataFrame, column: str, num_loads: int) -> list[DataFrame]:
    """Split rows into similarly sized loads by hashing ``column``, for order-independent jobs."""
    return [
        df.filter(F.pmod(F.xxhash64(column), F.lit(num_loads)) == i)
        for i in range(num_loads)
    ]
