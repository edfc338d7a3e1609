"""Tests for Kneser-Ney perplexity and text statistics (against pure Python) and quality rules."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyloom.llm import quality
from keyloom.llm.batches import WHITE_SPACE, split_words
from keyloom.llm.ngrams.chunks import tokenize_into_chunks
from keyloom.llm.ngrams.kneser_ney import (
    estimate_discounts,
    train_kneser_ney,
    with_counts,
)
from keyloom.llm.quality import (
    is_prose,
    apply_quality_rules,
    measure_quality,
    compute_perplexity_bands,
)
from keyloom.llm.queries import quality_verdicts, read_corpus_table
from tests.llm.corpus import (
    documents,
    ngram_plans,
    edge_case_texts,
    generate_text,
    split_on_whitespace,
)
from tests.support import to_multiset

BOUNDARY_TOKEN = " "


class ReferenceKneserNey:
    def __init__(self, texts, order, min_count):
        self.order = order
        self.min_count = min_count
        self.levels = []
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for size in range(order, 0, -1):
            count_of_counts, discounted_counts, lower_order_counts = (
                Counter(counts.values()),
                defaultdict(dict),
                Counter(),
            )
            discounts = estimate_discounts(*(count_of_counts[n] for n in (1, 2, 3, 4)))
            totals = Counter()
            for ngram, count in counts.items():
                totals[ngram[:-1]] += count
                if count >= min_count or size == 1:
                    discounted_counts[ngram[:-1]][ngram[-1]] = (
                        count - discounts[min(count, 3) - 1]
                    )
                lower_order_counts[ngram[1:]] += (
                    count if size > 2 and ngram[1] == BOUNDARY_TOKEN else 1
                )
            backoff_mass = {
                c: total - sum(discounted_counts[c].values())
                for c, total in totals.items()
            }
            self.levels.insert(0, (totals, discounted_counts, backoff_mass))
            counts = lower_order_counts

    def ngrams(self, text):
        tokens = (
            [BOUNDARY_TOKEN] * (self.order - 1)
            + split_on_whitespace(text)
            + [BOUNDARY_TOKEN]
        )
        return [
            tuple(tokens[start : start + self.order])
            for start in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram):
        prob = 1 / (len(self.levels[0][1][()]) + 1)
        for size, (totals, discounted_counts, backoff_mass) in enumerate(
            self.levels, 1
        ):
            if total := totals[context := ngram[-size:-1]]:
                prob = (
                    discounted_counts[context].get(ngram[-1], 0)
                    + backoff_mass[context] * prob
                ) / total
        return prob

    def log_perplexity(self, text):
        ngrams = self.ngrams(text)
        return -math.fsum(
            math.log10(self.probability(ngram)) for ngram in ngrams
        ) / len(ngrams)


def reference_text_stats(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    window_counts = Counter(windows)
    repeated_positions = {
        start + n
        for start, window in enumerate(windows)
        if window_counts[window] > 1
        for n in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_estimate_discounts():
    assert estimate_discounts(100, 50, 25, 10) == pytest.approx((0.5, 1.25, 2.2))
    assert (
        estimate_discounts(3, 0, 0, 0)
        == estimate_discounts(1, 1, 100, 1)
        == (0.5, 1.0, 1.5)
    )


@pytest.mark.parametrize(
    "order, min_count, plans", [(2, 2, "largest"), (4, 1, "usual")]
)
def test_quality_metrics_match_reference(spark, tmp_path, order, min_count, plans):
    training_rows = [
        (n, "the " + generate_text(n, 200, 9000).replace(" ", " the "))
        for n in range(60)
    ]
    training_rows += edge_case_texts()
    rows = training_rows[55:] + [
        (1000, "a b\n\n \na b\na b \n \nA b\na b\r\na b"),
        (1001, "<#> 100% $ & * | " + "ha " * 9),
        (
            1002,
            f"{generate_text(1, 8)} then {generate_text(1, 8)} and {generate_text(1, 7)}",
        ),
    ]
    with ngram_plans(spark, plans):
        model = train_kneser_ney(
            documents(spark, training_rows),
            str(tmp_path),
            order=order,
            min_count=min_count,
            shard_bytes=20_000,
        )
        metrics_df = measure_quality(documents(spark, rows), model).drop(
            "lang", "standard_error"
        )
    reference = ReferenceKneserNey(
        [text for _, text in training_rows], order, min_count
    )
    assert to_multiset(metrics_df) == to_multiset(
        (i, *reference_text_stats(t), reference.log_perplexity(t)) for i, t in rows
    )

    vocabulary = [*reference.levels[0][1][()], "unseen"]
    context = ("the", "w1", "the")[1 - order :]
    assert sum(
        reference.probability((*context, word)) for word in vocabulary
    ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_model_trained_only_on_prose_scores_all_rows(spark, tmp_path, order):
    # Add synthetic non-prose rows.
    rows = edge_case_texts() + [(1, "$$$ w1 w2 !!!")] * 2
    df = documents(spark, rows)
    model = train_kneser_ney(df, str(tmp_path), where=is_prose(), order=order)
    reference = ReferenceKneserNey([text for _, text in edge_case_texts()], order, 2)
    metrics_df = measure_quality(df, model).drop("lang", "standard_error")
    assert to_multiset(metrics_df) == to_multiset(
        (i, *reference_text_stats(t), reference.log_perplexity(t)) for i, t in rows
    )


def test_training_filter_is_evaluated_on_one_pass_plus_a_sample(spark, tmp_path):
    call_count = spark.sparkContext.accumulator(0)
    is_even = F.udf(lambda doc_id: call_count.add(1) or doc_id % 2 == 0, "boolean")
    df = documents(spark, [(n, f"w{n}") for n in range(4000)])
    model = train_kneser_ney(df, str(tmp_path), where=is_even("doc_id"), order=1)
    assert model.counts[0].entries == 2000 + 1
    assert 4000 <= call_count.value < 5000


def test_unigram_lookups_are_deduplicated(spark, tmp_path):
    df = documents(spark, [(1, "a b c " * 100)], partitions=1)
    model = train_kneser_ney(df, str(tmp_path))

    def count_lookups(chunks):
        for chunk in chunks:
            yield pa.record_batch(
                {"n": [chunk[key].shape[1] for key in ("counts1", "contexts2")]}
            )

    chunks = with_counts(tokenize_into_chunks(df, [], lower=False), model)
    assert to_multiset(chunks.to_rows(count_lookups, "n long")) == {(3 + 1,): 2}


def test_only_windows_with_equal_hashes_are_compared_exactly(monkeypatch):
    passage = " ".join(f"p{n}" for n in range(8))
    texts = [f"{passage} and {passage}", "", passage, "p7 p7", generate_text(1, 500)]
    words = split_words(pa.array(texts), WHITE_SPACE, lower=False)
    assert quality._find_candidate_windows(words.codes, words.owners).tolist() == [0, 9]

    monkeypatch.setattr(quality, "_HASH_MULTIPLIER", np.uint64(0))
    assert words.sum_by_text(quality._repeated_window_mask(words)).tolist() == [
        16,
        0,
        0,
        0,
        0,
    ]


def test_each_language_has_lower_and_upper_perplexity_bounds(spark):
    typical_cases = [
        (lang, 100, 0, log_perplexity, 0.0, True)
        for lang, log_perplexity in [("en", 2.0), (None, 4.0)]
    ] * 20
    cases = typical_cases + [
        ("en", 100, 0, 4.0, 0.1, False),
        ("en", 100, 0, 2.6, 0.1, True),
        ("en", 100, 0, 0.7, 0.0, True),
        (None, 100, 0, 0.7, 0.0, False),
        ("en", 20, 6, 2.0, 0.0, True),
        ("en", 100, 31, 2.0, 0.0, False),
        ("xx", 19, 0, 2.0, 0.0, False),
    ]
    metrics_df = spark.createDataFrame(
        cases,
        "lang string, n_words long, n_repeat_words long, log_perplexity double, "
        "standard_error double, wanted boolean",
    ).selectExpr("*", "0 AS n_symbols", "5 * n_words AS word_chars")
    actual_rows = apply_quality_rules(
        metrics_df, compute_perplexity_bands(metrics_df)
    ).collect()
    assert [row.kept for row in actual_rows] == [row.wanted for row in actual_rows]
    assert len(actual_rows) == len(cases)


def test_duplicates_do_not_make_other_documents_perplexity_outliers(spark, tmp_path):
    df = documents(
        spark, [(n, generate_text(min(n, 100), 150, 9000), "en") for n in range(250)]
    )
    metrics_df = measure_quality(df, train_kneser_ney(df, str(tmp_path)))
    result_df = apply_quality_rules(metrics_df, compute_perplexity_bands(metrics_df))
    assert result_df.filter("doc_id < 100 AND kept").count() == 100


def test_empty_tables(spark, tmp_path):
    model = train_kneser_ney(documents(spark, []), str(tmp_path))
    for rows in [], [(1, generate_text(1, 30))]:
        metrics_df = measure_quality(documents(spark, rows), model)
        result_df = apply_quality_rules(
            metrics_df, compute_perplexity_bands(metrics_df)
        )
        assert [row.kept for row in result_df.collect()] == [True] * len(rows)


def test_quality_verdicts_agree_with_unseen_labels(spark, medium_dir):
    labels_df = read_corpus_table(spark, medium_dir, "labels")
    joined_df = (
        quality_verdicts(spark, medium_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = to_multiset(joined_df.select("quality", "kept"))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= 4 * confusion_matrix[0, True]
