"""Tests for Poisson resampling: the inverse CDF, resulting source proportions and shuffling."""

import math
from collections import Counter
from itertools import accumulate, count, product

import pytest
from pyspark.sql import functions as F

from keyloom import settings
from keyloom.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from keyloom.llm.queries import mixed_corpus
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_native_plan,
    documents,
    edge_case_texts,
    plan_of,
)
from tests.support import TINY_LIMITS, to_multiset


def reference_poisson_quantile(rate, probability):
    if not rate:
        return 0
    pmf = (math.exp(n * math.log(rate) - rate - math.lgamma(n + 1)) for n in count())
    return next(n for n, cdf in enumerate(accumulate(pmf)) if cdf > probability)


def test_poisson_quantile_with_small_and_large_means(spark):
    cases = list(
        product(
            [0.0, 0.01, 1.0, 7.5, 180.0, 900.0, 20_000.5], [1e-9, 0.2, 0.5, 0.999999]
        )
    )
    df = spark.createDataFrame(cases, "rate double, chance double")
    actual_df = df.withColumn("n", poisson_quantile(F.col("rate"), F.col("chance")))
    assert to_multiset(actual_df) == to_multiset(
        (*case, reference_poisson_quantile(*case)) for case in cases
    )


def test_mix_matches_target_weights_and_shuffles_deterministically(spark):
    sources = ["web"] * 14 + ["books"] * 3 + [None, "code", "unwanted"]
    rows = [(n, "x" * (5 + n % 20), "en", sources[n % 20]) for n in range(20_000)]
    weights = {"web": 2, "books": 4, None: 1, "code": 3, "absent": 5}

    def collect_mixed_rows(df):
        return mix_sources(df, compute_sampling_rates(df, weights, epochs=2)).collect()

    mixed_rows = collect_mixed_rows(documents(spark, rows))
    proportions = Counter()
    for row in mixed_rows:
        proportions[row.source] += (len(row.text) + 1) / (2 * 15.5 * len(rows))
    assert proportions == pytest.approx(
        {"web": 0.2, "books": 0.4, None: 0.1, "code": 0.3}, abs=0.01
    )
    assert [row.shuffle_key for row in mixed_rows] == sorted(
        row.shuffle_key for row in mixed_rows
    )
    assert len({(row.doc_id, row.copy) for row in mixed_rows}) == len(mixed_rows)
    assert len({row.source for row in mixed_rows[:100]}) == 4
    with settings.overridden(spark, TINY_LIMITS | {settings.SHUFFLE_PARTITIONS: 7}):
        assert (
            collect_mixed_rows(documents(spark, rows[::-1], partitions=5)) == mixed_rows
        )


def test_temperature_downweights_large_source(spark):
    df = documents(spark, [(1, "x" * 899, "en", "large"), (2, "x" * 99, "en", "small")])
    expected = [("large", 900, 0.75, 5 / 6), ("small", 100, 0.25, 2.5)]
    assert to_multiset(compute_sampling_rates(df)) == to_multiset(expected)


def test_preserves_edge_case_rows_and_extra_columns(spark):
    df = documents(spark, edge_case_texts()).withColumn("Rate", F.lit("replaced"))
    result_df = mix_sources(df, compute_sampling_rates(df, epochs=15))
    assert result_df.columns == [
        *df.columns[:-1],
        "target_weight",
        "rate",
        "copy",
        "shuffle_key",
    ]
    assert set(to_multiset(result_df.drop("copy", "shuffle_key"))) == {
        (*row, None, None, *CONFLICTING_COLUMNS, 1.0, 15.0) for row in edge_case_texts()
    }


@pytest.mark.parametrize("doc_id", [None, 7])
def test_shuffle_keys_are_unique_with_duplicate_or_null_ids_and_map_column(
    spark, tiny_limits, doc_id
):
    df = documents(
        spark, [(doc_id, f"text {n}", "en", "ab"[n % 9 == 0]) for n in range(200)]
    )
    df = df.selectExpr("*", "map('k', 'v') AS details")
    mixed_rows = mix_sources(df, compute_sampling_rates(df)).collect()
    assert len({row.shuffle_key for row in mixed_rows}) == len(mixed_rows) > 100


def test_empty_documents_or_weights_yield_no_rows(spark):
    for df, weights in [
        (documents(spark, []), None),
        (documents(spark, [(1, "a")]), {}),
    ]:
        assert mix_sources(df, compute_sampling_rates(df, weights)).collect() == []


def test_corpus_is_shuffled_once(spark, sample_dir):
    assert_native_plan(mixed_corpus(spark, sample_dir))
    df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert plan_of(mix_sources(df, compute_sampling_rates(df))).count("- Exchange") == 1
