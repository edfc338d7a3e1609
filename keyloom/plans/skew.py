"""Skewed key detection, plus joins and explodes that distribute skewed keys across tasks.

Sampling only affects how rows are partitioned. It never affects the result.
"""

from __future__ import annotations

import math
import operator
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from keyloom import settings
from keyloom.plans.lineage import materialize

# A share is the row count above which a group is skewed (see find_skewed_groups). The input spans
# at most MAX_SHARES shares, and about SAMPLES_PER_SHARE rows are sampled per share.
MAX_SHARES = 2048
SAMPLES_PER_SHARE = 128

_SALTS_PER_SHARE = 8


@dataclass(frozen=True)
class SkewedGroup:
    """A group too large for one task, with its key, size in shares and sampled sort values."""

    key: tuple
    shares: float
    sample: list[tuple]


@dataclass(frozen=True)
class LookupTable:
    """A narrow lookup table with a precomputed row count, reusable across joins."""

    rows: DataFrame
    size: int

    @classmethod
    def stored(cls, df: DataFrame) -> LookupTable:
        """Create a lookup table by materializing and counting a DataFrame."""
        df = materialize(df)
        return cls(df, df.count())

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size <= settings.broadcast_rows(self.rows.sparkSession)

    def selecting(self, *expressions: str) -> LookupTable:
        """Return a projection of the table, reusing its row count."""
        return LookupTable(self.rows.selectExpr(*expressions), self.size)

    def join(self, df: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Join skewed ``df`` to this table: broadcast the table if small, else salt the join."""
        if self.is_small:
            return df.join(F.broadcast(self.rows), list(on), how)
        return salted_join(df, self.rows, on, how)


def to_sortable_value(df: DataFrame, name: str) -> Column:
    """Convert a column to a number or string that sorts identically in Python and Spark."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, TimestampType):
        return F.unix_micros(name)
    return F.hex(name) if data_type.typeName() == "binary" else F.col(name)


def find_skewed_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    *,
    rate: float = 1.0,
    least_rows: int | None = None,
) -> list[SkewedGroup]:
    """Return groups larger than one *share*, each with a sorted sample of its ``order`` values.

    A share is half the rows per task in an even shuffle, with a minimum of ``least_rows``. The
    sample size depends only on the number of shares, not on the input size. If ``df`` is already
    a sample, ``rate`` is its sampling fraction.
    """
    spark = df.sparkSession
    least_rows = least_rows or settings.get_block_rows(spark)
    total_rows = df.count() / rate
    if total_rows <= least_rows:
        return []
    threshold = (
        max(
            least_rows,
            total_rows / min(2 * settings.get_shuffle_partitions(spark), MAX_SHARES),
        )
        * rate
    )
    fraction = min(1.0, SAMPLES_PER_SHARE / threshold)
    columns = [to_sortable_value(df, name) for name in (*keys, *order)]
    samples = defaultdict(list)
    for row in df.select(columns).sample(fraction, seed=0).collect():
        samples[row[: len(keys)]].append(row[len(keys) :])
    return [
        SkewedGroup(key, len(sample) / (threshold * fraction), sorted(sample))
        for key, sample in samples.items()
        if len(sample) > threshold * fraction and None not in key
    ]


def skewed_group_filter(
    df: DataFrame, keys: Sequence[str], groups: Iterable[SkewedGroup]
) -> Column:
    """Build a Parquet pushdown filter that matches every skewed group and never splits a group."""
    key_values = zip(*(group.key for group in groups))
    predicates = [
        to_sortable_value(df, name).isin(set(values))
        for name, values in zip(keys, key_values)
    ]
    return reduce(operator.and_, predicates, F.lit(True))


def is_small(df: DataFrame) -> bool:
    """Return whether a narrow DataFrame is small enough to broadcast."""
    return df.count() <= settings.broadcast_rows(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it is small enough."""
    return F.broadcast(df) if is_small(df) else df


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed ``df`` to a narrow lookup: broadcast the lookup if small, else salt the join."""
    return LookupTable(lookup_df, lookup_df.count()).join(df, on, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join that spreads the skewed keys of ``df`` across tasks.

    Rows with a skewed key are salted by row hash, and the matching lookup rows are replicated for
    each salt value. Other keys are joined as usual.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    skewed_groups = find_skewed_groups(df, on)
    if not skewed_groups:
        return df.join(lookup_df, list(on), how)
    num_salts = math.ceil(
        _SALTS_PER_SHARE * max(group.shares for group in skewed_groups)
    )

    def get_salt_count(side_df: DataFrame) -> Column:
        return F.when(
            skewed_group_filter(side_df, on, skewed_groups), num_salts
        ).otherwise(1)

    hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*hashable_cols), get_salt_count(df)).cast("int")
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), get_salt_count(lookup_df) - 1))
    )
    join_keys = [*on, "_salt"]
    salted_df = salted_df.repartition(
        settings.get_shuffle_partitions(df.sparkSession), *join_keys
    )
    return salted_df.join(replicated_df.hint("merge"), join_keys, how).drop("_salt")


def explode_range(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    first: Column,
    last: Column,
    chunk: int = 256,
) -> DataFrame:
    """Explode each row over the integers from ``first`` to ``last`` inclusive, as ``output_col``.

    Ranges are split into chunks and repartitioned before being exploded, so neither a long range
    nor a small input with a large output ends up in a single task.
    """
    num_partitions = settings.get_shuffle_partitions(df.sparkSession)
    start = F.col("_chunk_start")
    return (
        df.filter(first <= last)
        .withColumn("_chunk_start", F.explode(F.sequence(first, last, F.lit(chunk))))
        .repartition(num_partitions, *keys, start)
        .withColumn(
            output_col, F.explode(F.sequence(start, F.least(start + (chunk - 1), last)))
        )
        .drop("_chunk_start")
    )
