"""Inverted index operators: distinct values per key, in first-seen order.

Records are first deduplicated into *pairs*, one row per key and value, which spreads a hot key
across all tasks. Only pairs are collected into a list, and only when the list itself is the result.
:func:`rank_pairs` returns the same ordering as separate rows, for lists too large for a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.records import TIME_ORDER, position
from keyloom.plans.lineage import materialize
from keyloom.plans.ordered import row_no, scan
from keyloom.plans.search import with_upper_bound_index
from keyloom.plans.skew import explode_range, salted_join


def first_seen(df: DataFrame, key: str, value: str, *aggregates: Column) -> DataFrame:
    """Return one row per key-value pair, with the position of its earliest record as ``first``."""
    return df.groupBy(key, value).agg(F.min(position()).alias("first"), *aggregates)


def get_latest_per_key(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the position (``last``) and value of the latest record for each key."""
    latest = F.max(F.struct(position().alias("last"), value))
    return df.groupBy(*keys).agg(latest.alias("_newest")).select(*keys, "_newest.*")


def latest_value_aggregates(value: str) -> dict[str, Column]:
    """Return aggregates that merge :func:`get_latest_per_key` rows, keeping the latest value."""
    return {"last": F.max("last"), value: F.max_by(value, "last")}


def rank_pairs(pairs: DataFrame, key: str) -> DataFrame:
    """Add a 1-based ``list_position`` per key, and flatten ``first`` into its three columns."""
    flattened = materialize(pairs.select("*", "first.*").drop("first"))
    return scan(flattened, [key], TIME_ORDER, list_position=row_no())


def collect_ordered_lists(
    pairs: DataFrame, key: str, value: str, *aggregates: Column
) -> DataFrame:
    """Collect each key's ``values`` ordered by ``first``, with their positions in ``firsts``."""
    entries = F.sort_array(F.collect_list(F.struct("first", value)))
    lists = pairs.groupBy(key).agg(entries.alias("_entries"), *aggregates)
    array_cols = {
        "values": F.col("_entries")[value],
        "firsts": F.col("_entries")["first"],
    }
    return lists.withColumns(array_cols).drop("_entries")


def max_list_size(lists: DataFrame) -> int:
    """Return the length of the longest collected list."""
    return lists.agg(F.zeroifnull(F.max(F.array_size("values")))).first()[0]


def lists_as_of(lists: DataFrame, position_col: str, max_size: int) -> DataFrame:
    """Truncate ``values`` to the ``list_size`` entries seen at or before ``position_col``."""
    with_size = with_upper_bound_index(
        lists, "list_size", "firsts", position_col, max_size
    )
    return with_size.withColumn("values", F.slice("values", 1, F.col("list_size")))


def list_versions(
    lists: DataFrame, key: str, published: Column | None = None
) -> DataFrame:
    """Return the version history of each collected list, with one row per added value.

    Each row has ``list_size``, the ``values`` at that version and the added value's ``first``.
    Versions up to and including size ``published`` are skipped.
    """
    start = F.lit(1) if published is None else published.cast("int") + 1
    versions = explode_range(lists, [key], "list_size", start, F.array_size("values"))
    return versions.select(
        key,
        F.col("list_size").cast("bigint"),
        F.slice("values", 1, F.col("list_size")).alias("values"),
        F.get("firsts", F.col("list_size") - 1).alias("first"),
    )


def lists_after_each_record(df: DataFrame, key: str, value: str) -> DataFrame:
    """Add the key's cumulative ``values`` to each record, and whether it ``changed`` the list."""
    lists = materialize(collect_ordered_lists(first_seen(df, key, value), key, value))
    joined = salted_join(df, lists, [key]).withColumn("_position", position())
    changed = F.get("firsts", F.col("list_size") - 1) == F.col("_position")
    snapshots = lists_as_of(joined, "_position", max_list_size(lists))
    return snapshots.select(*df.columns, "values", changed.alias("changed"))
