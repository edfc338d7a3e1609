"""Interval and as-of joins, plus join statistics computed without materializing matched pairs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom import settings
from keyloom.functions.times import floor_div, micros
from keyloom.operators.records import TIME_ORDER
from keyloom.plans.ordered import latest, max_before, min_after, scan
from keyloom.plans.skew import LookupTable


def interval_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    left_ts: str,
    right_ts: str,
    window: timedelta,
) -> DataFrame:
    """Join rows with the same key whose timestamps are at most ``window`` apart (inclusive).

    The shuffle key includes a time bucket two windows wide, and each right row is replicated to the
    two buckets it can match. This spreads a hot key across its buckets and avoids comparing rows
    far apart in time. In batch joins, a bucket that would still produce too many pairs for one
    task is salted across several. Also supports streams with watermarks.
    """
    window_micros = micros(window)
    bucket_width = 2 * max(window_micros, 1)
    first_bucket = floor_div(F.unix_micros(right_ts) - window_micros, bucket_width)
    if left.isStreaming:
        # Spark only evicts state by watermark if the condition uses the event-time columns directly.
        in_window = F.col(left_ts).between(
            F.col(right_ts) - window, F.col(right_ts) + window
        )
    else:
        in_window = (
            F.abs(F.unix_micros(left_ts) - F.unix_micros(right_ts)) <= window_micros
        )
    left = left.withColumn("_cell", floor_div(F.unix_micros(left_ts), bucket_width))
    right = right.withColumn(
        "_cell", F.explode(F.array(first_bucket, first_bucket + 1))
    )
    join_keys = ["_cell", on]
    joined = (
        left.join(right, join_keys)
        if left.isStreaming
        else _skew_aware_join(left, right, join_keys)
    )
    return joined.filter(in_window).drop("_cell")


def keep_window_endpoints(df: DataFrame, window: timedelta) -> DataFrame:
    """Keep the first and last row per tumbling window among rows that differ only in ``ts``.

    This is enough to find the earliest interval join match for any two values: it pairs either the
    first rows of one window, or the last row of one window with the first row of the next.
    """
    bucket = floor_div(F.unix_micros("ts"), max(micros(window), 1))
    endpoints = F.array_distinct(F.array(F.min("ts"), F.max("ts"))).alias("ts")
    grouped = df.groupBy(*df.drop("ts").columns, bucket).agg(endpoints)
    return grouped.withColumn("ts", F.explode("ts")).select(df.columns)


def count_new_pairs(df: DataFrame, window: timedelta) -> DataFrame:
    """Count interval join ``pairs`` involving a new row, per left ``value``, without joining.

    ``df`` contains both sides, with columns ``is_left, is_new, key, value, ts``.
    """
    window_micros = micros(window)
    is_left = F.col("is_left")
    is_new = F.col("is_new")
    conditions = {
        "new_lefts": is_left & is_new,
        "old_lefts": is_left & ~is_new,
        "rights": ~is_left,
        "new_rights": ~is_left & is_new,
    }
    counts_by_ts = (
        _assign_time_spans(
            df.withColumn("value", F.when(is_left, F.col("value"))), window_micros
        )
        .groupBy("key", "span", "at", "is_home", "value")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    right_count, new_right_count = (
        _within(name, "key", window_micros) for name in ("rights", "new_rights")
    )
    pair_count = F.col("new_lefts") * right_count + F.col("old_lefts") * new_right_count
    with_pairs = counts_by_ts.withColumn("pairs", pair_count).filter(
        "is_home AND pairs > 0"
    )
    return with_pairs.groupBy("value").agg(F.sum("pairs").alias("pairs"))


def as_of_join(
    records: DataFrame, changes: DataFrame, on: str, **value_cols: str
) -> DataFrame:
    """Enrich each record from its key's latest change at or before its timestamp, or with nulls.

    ``value_cols`` maps output column names to columns of ``changes``. Both inputs are merged into
    one ordered sequence per key, so each record matches at most one change.
    """
    change = F.struct(
        *(F.col(column).alias(name) for name, column in value_cols.items())
    )
    merged = records.unionByName(
        changes.select(on, *TIME_ORDER, change.alias("_change")),
        allowMissingColumns=True,
    ).withColumn("_is_record", F.isnull("_change"))
    order = ["ts", "_is_record", "partition_id", "log_offset"]
    forward_filled = scan(merged, [on], order, _change=latest("_change"))
    return forward_filled.filter("_is_record").select(*records.columns, "_change.*")


def with_match_flag(
    df: DataFrame, on: str, is_left_col: str, window: timedelta
) -> DataFrame:
    """Add ``has_partner``, which flags rows on either side of an interval join that have a match.

    ``is_left_col`` names the boolean column that identifies the side. Only the nearest preceding
    and following rows from the other side are checked.
    """
    ts_micros = F.unix_micros("ts")
    left_ts = F.when(F.col(is_left_col), ts_micros)
    right_ts = F.when(~F.col(is_left_col), ts_micros)
    nearest = {
        "_left_before": max_before(left_ts),
        "_left_after": min_after(left_ts),
        "_right_before": max_before(right_ts),
        "_right_after": min_after(right_ts),
    }

    def gap_to(side: str) -> Column:
        return F.least(
            ts_micros - F.col(f"_{side}_before"), F.col(f"_{side}_after") - ts_micros
        )

    gap = F.when(F.col(is_left_col), gap_to("right")).otherwise(gap_to("left"))
    has_match = F.coalesce(gap <= micros(window), F.lit(False))
    scanned = scan(df, [on], [*TIME_ORDER, is_left_col], **nearest)
    return scanned.withColumn("has_partner", has_match).drop(*nearest)


def window_coverage(
    left: DataFrame, right: DataFrame, on: str, windows: Sequence[timedelta]
) -> DataFrame:
    """Compute interval join cardinality for several window sizes without running the join.

    Returns one row per window: ``window_micros, pairs, matched_left, matched_right``.
    """
    window_sizes = sorted({micros(window) for window in windows})

    def tag_side(df: DataFrame, is_left: bool) -> DataFrame:
        return df.select(on, "ts", F.lit(is_left).alias("is_left"))

    counts_by_ts = (
        _assign_time_spans(
            tag_side(left, True).unionByName(tag_side(right, False)), window_sizes[-1]
        )
        .groupBy(on, "span", "at", "is_home")
        .agg(
            F.count_if("is_left").alias("left"),
            F.count_if(~F.col("is_left")).alias("right"),
        )
    )
    sides = "left", "right"
    count_cols = {
        f"{side}_{size}": _within(side, on, size)
        for side in sides
        for size in window_sizes
    }
    window_counts = counts_by_ts.withColumns(count_cols).filter("is_home")

    def build_metrics(window_micros: int) -> Column:
        left_count = F.col(f"left_{window_micros}")
        right_count = F.col(f"right_{window_micros}")
        return F.struct(
            F.lit(window_micros).cast("bigint").alias("window_micros"),
            F.zeroifnull(F.sum(F.col("left") * right_count)).alias("pairs"),
            F.zeroifnull(F.sum(F.when(right_count > 0, F.col("left")))).alias(
                "matched_left"
            ),
            F.zeroifnull(F.sum(F.when(left_count > 0, F.col("right")))).alias(
                "matched_right"
            ),
        )

    return window_counts.agg(
        F.array(*map(build_metrics, window_sizes)).alias("figures")
    ).select(F.inline("figures"))


def _assign_time_spans(df: DataFrame, margin: int) -> DataFrame:
    """Assign rows to time buckets padded by ``margin``, bounding a key's time range per task.

    Adds ``at`` (the timestamp in microseconds), ``span`` (the bucket id) and ``is_home``, which
    is false for rows replicated into an adjacent bucket's margin.
    """
    ts_micros = F.col("at")
    bucket_width = 8 * max(margin, 1)
    buckets = F.sequence(
        floor_div(ts_micros - margin, bucket_width),
        floor_div(ts_micros + margin, bucket_width),
    )
    exploded = df.withColumn("at", F.unix_micros("ts")).withColumn(
        "span", F.explode(buckets)
    )
    return exploded.withColumn(
        "is_home", F.col("span") == floor_div(ts_micros, bucket_width)
    )


def _within(column: str, on: str, window_micros: int) -> Column:
    """Sum a column within ``window_micros`` of each row, as the difference of two running sums."""
    window_spec = Window.partitionBy("span", on).orderBy("at")
    sum_through_end, sum_before_start = (
        F.zeroifnull(
            F.sum(column).over(
                window_spec.rangeBetween(Window.unboundedPreceding, offset)
            )
        )
        for offset in (window_micros, -window_micros - 1)
    )
    return sum_through_end - sum_before_start


def _skew_aware_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join with salting, so no key produces much more than ``taskRows`` pairs in one task.

    Adaptive query execution detects skew by input size, so it misses small inputs with huge
    outputs. The larger side of such a key is salted, and the smaller side is replicated per salt.
    """
    spark = left.sparkSession
    num_partitions = settings.get_shuffle_partitions(spark)
    left_count = F.count("_left")
    right_count = F.count("*") - F.count("_left")
    num_salts = F.ceil(
        left_count.cast("double") * right_count / settings.get_task_rows(spark)
    )
    hot_keys = (
        left.select(*keys, F.lit(True).alias("_left"))
        .unionByName(right.select(keys), allowMissingColumns=True)
        .groupBy(keys)
        .agg(
            F.least(num_salts, F.lit(4 * num_partitions)).alias("_hands"),
            (left_count >= right_count).alias("_by_left"),
        )
        .filter("_hands > 1")
    )
    if hot_keys.isEmpty():
        return left.join(right, keys)
    hot_keys = LookupTable.stored(hot_keys)

    def add_salt(df: DataFrame, is_larger_side: Column) -> DataFrame:
        row_salt = F.array(F.pmod(F.xxhash64(*df.columns), "_hands"))
        all_salts = F.sequence(F.lit(0), F.coalesce(F.col("_hands") - 1, F.lit(0)))
        salt = F.explode(F.when(is_larger_side, row_salt).otherwise(all_salts)).alias(
            "_hand"
        )
        salted = hot_keys.join(df, keys, "left").select(*df.columns, salt)
        return salted.repartition(num_partitions, *keys, "_hand").hint("merge")

    sides = add_salt(left, F.col("_by_left")), add_salt(right, ~F.col("_by_left"))
    return sides[0].join(sides[1], [*keys, "_hand"]).drop("_hand")
