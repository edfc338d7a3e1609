"""Stream time: the maximum event time seen so far in a partition, in offset order.

Unlike Spark's watermark, it is tracked per partition and advances per record rather than
between micro-batches, so results never depend on batch boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.times import micros
from keyloom.plans.ordered import max_before, scan
from keyloom.plans.skew import broadcast_if_small


def with_stream_time(
    records: DataFrame,
    keys: Sequence[str] = ("partition_id",),
    initial_times: DataFrame | None = None,
) -> DataFrame:
    """Add ``stream_ts``, the partition's stream time before each record (null for the first).

    ``keys`` identify a partition. ``initial_times`` optionally holds each partition's
    ``stream_ts`` from earlier input.
    """
    df = scan(records, keys, ["log_offset"], stream_ts=max_before("ts"))
    return df if initial_times is None else resume_stream_time(df, keys, initial_times)


def resume_stream_time(
    df: DataFrame, keys: Sequence[str], initial_times: DataFrame
) -> DataFrame:
    """Advance ``stream_ts`` to at least the stream time reached by earlier input."""
    joined = df.join(
        broadcast_if_small(initial_times.withColumnRenamed("stream_ts", "_start")),
        list(keys),
        "left",
    )
    return joined.withColumn("stream_ts", F.greatest("stream_ts", "_start")).drop(
        "_start"
    )


def lateness_micros() -> Column:
    """Return how far a record lags ``stream_ts`` in microseconds, or 0 if it is on time."""
    return F.greatest(F.unix_micros("stream_ts") - F.unix_micros("ts"), F.lit(0))


def is_late(allowed_lateness: timedelta) -> Column:
    """Return whether a record lags ``stream_ts`` by more than ``allowed_lateness``."""
    return lateness_micros() > micros(allowed_lateness)
