"""Mix data sources to target weights by Poisson resampling, using only DataFrame functions."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom import settings
from keyloom.functions.evaluation import evaluate_once
from keyloom.llm.columns import wrap_in_struct, null_safe_join_key, null_to_empty
from keyloom.plans.lineage import materialize
from keyloom.plans.skew import lookup_join

# Truncate the distribution this many standard deviations (plus the same number of counts) from the
# mean. The remaining tail probability is negligible at double precision.
_POISSON_TAIL_STDDEVS = 12


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the sampling rate each source needs to reach its target weight.

    Returns ``source, size, weight, rate``. A source's size is its character count plus one per
    document. Weights are fractions of the mixture size (``epochs`` times the corpus size) and are
    normalized over the sources that have documents. Sources missing from ``weights`` get zero
    weight. By default, weights are proportional to ``size ** (1 / temperature)``, which upweights
    small sources and downweights large ones.
    """
    if epochs <= 0 or temperature <= 0 or any(w < 0 for w in (weights or {}).values()):
        raise ValueError(
            "epochs and temperature must be positive, and no weight negative"
        )
    size = F.sum(F.length(null_to_empty("text")) + 1).alias("size")
    raw_weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _configured_weight(weights)
    )
    source_stats = materialize(
        documents.groupBy("source").agg(size).withColumn("wanted", raw_weight)
    )
    total_size, total_weight = source_stats.agg(F.sum("size"), F.sum("wanted")).first()
    weight = F.col("wanted") / (total_weight or 1.0)
    rate = weight * (epochs * (total_size or 0)) / F.col("size")
    return source_stats.select(
        "source", "size", weight.alias("weight"), rate.alias("rate")
    )


def mix_sources(documents: DataFrame, rates: DataFrame, *, seed: int = 0) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times and shuffle globally.

    The mean is the source's ``rate``; sources without a rate are dropped. Sampling is deterministic
    given the id, text and ``seed``, so task retries and duplicate rows get the same draw. Adds
    ``target_weight``, ``rate``, ``copy`` (zero-based) and ``shuffle_key``, which orders the result
    within and across partitions. The key is derived from the draw, so texts with duplicate or null
    ids are still evenly distributed.
    """
    source_rates = rates.select(
        null_safe_join_key("source").alias("source"), "weight", "rate"
    )
    uniform_draw = _hash_to_uniform(
        F.xxhash64(F.lit(seed), "doc_id", null_to_empty("text"))
    )
    keyed_df = wrap_in_struct(
        documents, source=null_safe_join_key("source"), chance=uniform_draw
    )
    replicated_df = (
        lookup_join(keyed_df, source_rates, ["source"])
        .withColumn(
            "copies", evaluate_once(poisson_quantile(F.col("rate"), F.col("chance")))
        )
        .filter("copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    )
    added_cols = {
        "target_weight": F.col("weight"),
        "rate": F.col("rate"),
        "copy": F.col("copy"),
        "shuffle_key": _hash_to_uniform(F.xxhash64("chance", "copy")),
    }
    passthrough_cols = {
        name: F.col("row")[name]
        for name in documents.columns
        if name.lower() not in added_cols
    }
    mixed_df = replicated_df.select(
        *(value.alias(name) for name, value in (passthrough_cols | added_cols).items())
    )
    # The key is uniform, so equal-width ranges give balanced partitions without a sampling pass.
    num_partitions = settings.get_shuffle_partitions(documents.sparkSession)
    partitioned_df = mixed_df.repartitionById(
        num_partitions, F.floor(F.col("shuffle_key") * num_partitions).cast("int")
    )
    return partitioned_df.sortWithinPartitions("shuffle_key")


def poisson_quantile(rate: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson(``rate``) CDF exceeds ``probability``.

    The PMF is summed from the first count with non-negligible mass. For large means, this avoids
    underflow and keeps the number of steps proportional to the standard deviation.
    """
    half_width = _POISSON_TAIL_STDDEVS * (F.sqrt(rate) + 1)
    min_count = F.greatest(F.lit(0), F.floor(rate - half_width))
    max_count = F.ceil(rate + half_width)
    initial_pmf = F.exp(
        F.when(
            min_count > 0, min_count * F.log(rate) - _log_factorial(min_count)
        ).otherwise(0)
        - rate
    )

    def make_state(pmf: Column, cdf: Column, count: Column) -> Column:
        return F.struct(pmf.alias("mass"), cdf.alias("below"), count.alias("count"))

    def update_state(acc: Column, count: Column) -> Column:
        cdf = acc["below"] + acc["mass"]
        increment = (cdf <= probability).cast("long")
        return make_state(
            acc["mass"] * rate / (count + 1), cdf, acc["count"] + increment
        )

    return F.aggregate(
        F.sequence(min_count, max_count),
        make_state(initial_pmf, F.lit(0.0), min_count),
        update_state,
    )["count"]


def _log_factorial(count: Column) -> Column:
    """Compute ``log(count!)``, exactly up to 20 and with Stirling's series above that."""
    n = count.cast("double")
    series = (
        n * F.log(n)
        - n
        + F.log(2 * math.pi * n) / 2
        + 1 / (12 * n)
        - 1 / (360 * n * n * n)
    )
    return F.when(count <= 20, F.log(F.factorial(count))).otherwise(series)


def _hash_to_uniform(hash_col: Column) -> Column:
    return F.shiftrightunsigned(hash_col, 11) / float(1 << 53)


def _configured_weight(weights: Mapping[str | None, float]) -> Column:
    weight = F.when(F.lit(False), 0.0)
    for source, value in weights.items():
        weight = weight.when(F.col("source").eqNullSafe(source), float(value))
    return weight.otherwise(0.0)
