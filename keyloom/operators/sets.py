"""Similarity joins on sets stored as one row per set and member, without collecting the sets."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom import settings
from keyloom.plans.lineage import materialize
from keyloom.plans.ordered import row_no, rows_left, scan
from keyloom.plans.skew import lookup_join

_SETS_PER_TASK = 256


def find_similar_sets(
    members: DataFrame, key_col: str, member_col: str, threshold: float
) -> DataFrame:
    """Find every pair of sets with an exact Jaccard similarity of at least ``threshold``.

    ``members`` must be deduplicated. Returns ``key_a < key_b``, ``shared`` and ``similarity``.

    Uses prefix filtering: with members sorted by ascending frequency, two sets can only meet the
    threshold if their prefixes overlap. Very frequent members sort last, so they do not inflate
    the number of candidate pairs. Each candidate is then verified by its exact intersection size.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, got {threshold}"
        )
    min_ratio = Fraction(threshold).limit_denominator(1_000_000)

    def meets_threshold(overlap_col: str, size_col: str, other_size_col: str) -> Column:
        size_sum = F.col(size_col) + F.col(other_size_col)
        return (
            F.col(overlap_col) * (min_ratio.numerator + min_ratio.denominator)
            >= size_sum * min_ratio.numerator
        )

    ranked = _rank_members_by_frequency(
        members.select(F.col(key_col).alias("key"), F.col(member_col).alias("member"))
    )
    small, large = (
        ranked.toDF("member", "sets", side, f"{side}_size", f"{side}_rest")
        for side in ("small", "large")
    )
    candidates = (
        _join_on_member(
            small.filter(meets_threshold("small_rest", "small_size", "small_size")),
            large.filter(meets_threshold("large_rest", "large_size", "large_rest")),
        )
        .filter(F.struct("small_size", "small") < F.struct("large_size", "large"))
        .filter(meets_threshold("small_rest", "small_size", "large_size"))
        .filter(meets_threshold("large_rest", "small_size", "large_size"))
        .select("small", "large", "small_size", "large_size")
        .distinct()
    )
    candidate_members = lookup_join(
        small.select("small", "member"), materialize(candidates), ["small"]
    )
    overlaps = (
        candidate_members.join(
            large.select("large", "member"), ["large", "member"], "left_semi"
        )
        .groupBy("small", "large", "small_size", "large_size")
        .agg(F.count("*").alias("shared"))
    )
    union_size = F.col("small_size") + F.col("large_size") - F.col("shared")
    return overlaps.filter(
        meets_threshold("shared", "small_size", "large_size")
    ).select(
        F.least("small", "large").alias("key_a"),
        F.greatest("small", "large").alias("key_b"),
        "shared",
        (F.col("shared") / union_size).alias("similarity"),
    )


def _join_on_member(small: DataFrame, large: DataFrame) -> DataFrame:
    """Join on ``member``, salting the key to spread frequent members across more tasks."""
    num_partitions = settings.get_shuffle_partitions(small.sparkSession)
    num_salts = F.least(
        F.ceil(F.col("sets") / _SETS_PER_TASK), F.lit(4 * num_partitions)
    )
    small = small.withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    large = large.withColumn("salt", F.pmod(F.xxhash64("large"), num_salts))
    join_keys = ["member", "salt"]
    return large.repartition(num_partitions, *join_keys).join(
        small.repartition(num_partitions, *join_keys), join_keys
    )


def _rank_members_by_frequency(members: DataFrame) -> DataFrame:
    """Rank each set's members by ascending frequency, keeping those found in multiple sets.

    ``size`` is the size of the set, and ``rest`` is the length of the suffix starting at the member.
    """
    members = materialize(members)
    frequencies = (
        members.groupBy("member").agg(F.count("*").alias("sets")).filter("sets > 1")
    )
    with_frequency = lookup_join(
        members, materialize(frequencies), ["member"], "left"
    ).fillna(1, "sets")
    ranked = scan(
        materialize(with_frequency),
        ["key"],
        ["sets", "member"],
        no=row_no(),
        rest=rows_left(),
    )
    return materialize(
        ranked.filter("sets > 1").selectExpr(
            "member", "sets", "key", "no + rest - 1 size", "rest"
        )
    )
