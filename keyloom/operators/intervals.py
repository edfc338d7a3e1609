"""Collapse each key's records into intervals: runs of the same value, and activity sessions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.times import micros
from keyloom.operators.records import TIME_ORDER
from keyloom.plans.ordered import (
    OrderedGroups,
    following,
    latest,
    max_before,
    previous,
    rows_left,
    running_sum,
)


def stays(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return one row per run of a key's consecutive records with the same non-null value.

    Outputs ``stay_no`` (1-based), ``valid_from``, ``valid_to`` (the timestamp of the record that
    ends the run, or null if still open) and the ``records`` count. A null value ends the current
    run without starting a new one.
    """
    groups = OrderedGroups(df, [key], TIME_ORDER)
    with_previous = groups.scan(
        df, _before=previous(F.struct(value)), _left=rows_left()
    )
    changes = with_previous.filter(
        F.isnull("_before") | ~F.col("_before")[value].eqNullSafe(F.col(value))
    )
    numbered = groups.scan(
        groups.settle(changes.drop("_before")),
        stay_no=running_sum(F.when(F.isnotnull(value), 1)),
        _next=following(F.struct("ts", "_left")),
    )
    return numbered.filter(F.isnotnull(value)).select(
        key,
        "stay_no",
        value,
        F.col("ts").alias("valid_from"),
        F.col("_next.ts").alias("valid_to"),
        (F.col("_left") - F.zeroifnull("_next._left")).alias("records"),
    )


def with_session_start(
    intervals: DataFrame, key: str, gap: timedelta, ties: Sequence[str] = ()
) -> DataFrame:
    """Sessionize activity intervals (``first_ts`` to ``last_ts``) by adding ``session_ts``.

    An interval opens a session if it starts more than ``gap`` after all earlier intervals for its
    key have ended. ``ties`` lists tie-breaker columns for intervals with the same start time.
    """
    groups = OrderedGroups(intervals, [key], ["first_ts", *ties, "last_ts"])
    with_prior_end = groups.settle(
        groups.scan(intervals, _reached=max_before("last_ts"))
    )
    idle_micros = F.unix_micros("first_ts") - F.unix_micros("_reached")
    session_start = F.when(
        F.isnull("_reached") | (idle_micros > micros(gap)), F.col("first_ts")
    )
    return groups.scan(
        with_prior_end, ties=["_reached"], session_ts=latest(session_start)
    ).drop("_reached")
