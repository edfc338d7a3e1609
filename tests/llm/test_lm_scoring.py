"""Tests for Elias-Fano encoding and for trie scores against a dictionary-based reference."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from keyloom.llm import sql
from keyloom.llm.lm_scoring import score_documents, train_language_model
from keyloom.llm.ngrams.elias_fano import EliasFano
from keyloom.llm.ngrams.tallies import KeyedCounts, combine
from keyloom.llm.ngrams.trie import PROBABILITY_OF_CODE, quantise
from keyloom.llm.queries import language_model_scores, read_corpus_table
from tests.llm.corpus import (
    documents,
    lower_ascii,
    ngram_plans,
    edge_case_texts,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_matches_sql, to_multiset

END_TOKEN = " "


def tokenize(text):
    return [*split_on_whitespace(lower_ascii(text)), END_TOKEN]


def stored(probability):
    return PROBABILITY_OF_CODE[quantise(np.float64(probability))]


def reference_scores(training_rows, rows, order, discount=0.9, concentration=20.0):
    def iter_ngrams_per_token(text):
        tokens = [END_TOKEN, *tokenize(text)]
        for end in range(1, len(tokens)):
            yield [
                tuple(tokens[end - context_len : end + 1])
                for context_len in range(min(order, end + 1))
            ]

    counts = Counter(
        ngram
        for _, text in training_rows
        for ngrams in iter_ngrams_per_token(text)
        for ngram in ngrams
    )
    totals = Counter()
    distinct_counts = Counter(ngram[:-1] for ngram in counts)
    for ngram, count in counts.items():
        totals[ngram[:-1]] += count

    def compute_probability(ngrams):
        prob = 1 / (distinct_counts[()] + 1)
        for ngram in (ngram for ngram in ngrams if totals[ngram[:-1]]):
            denominator = totals[ngram[:-1]] + concentration
            prob *= stored(
                (discount * distinct_counts[ngram[:-1]] + concentration) / denominator
            )
            prob += counts[ngram] and stored((counts[ngram] - discount) / denominator)
        return prob

    for doc_id, text in rows:
        unigram_counts = [counts[token,] for token in tokenize(text)]
        unigram_log_probs = (
            math.log10((c + 0.5) / (totals[()] + 0.5 * (distinct_counts[()] + 1)))
            for c in unigram_counts
        )
        score = math.fsum(
            math.log10(compute_probability(ngrams))
            for ngrams in iter_ngrams_per_token(text)
        )
        yield doc_id, len(unigram_counts), sum(map(bool, unigram_counts)), math.fsum(
            unigram_log_probs
        ), score


@trials(database=None, deadline=None)
@given(
    st.lists(
        st.integers(0, 9) | st.integers(0, 10**4) | st.integers(0, 2**60), min_size=1
    )
)
def test_elias_fano_round_trip_and_successor_lookup(values):
    values = np.sort(values)
    encoded = EliasFano.encode(values)
    assert (
        encoded.decode().tolist()
        == encoded.at(np.arange(len(values))).tolist()
        == values.tolist()
    )
    targets = np.concatenate([values, values + 1, values // 2, [0, 2**62]])
    positions, is_equal = encoded.successor(targets)
    assert positions.tolist() == np.searchsorted(values, targets).tolist()
    assert is_equal.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_is_compact():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2000, 200_000))
    encoded = EliasFano.encode(values)
    assert np.array_equal(encoded.at(np.arange(len(values))), values)
    assert 8 * sum(
        array.nbytes for array in encoded.to_arrays("x").values()
    ) < 16 * len(values)


def test_8_bit_quantization_error_is_within_ten_percent():
    probabilities = np.logspace(-6, 0, 999)
    assert stored(probabilities) == pytest.approx(probabilities, rel=0.1)


def test_counts_keys_wider_than_a_machine_word():
    keys = np.random.default_rng(1).choice(np.uint32([0, 7, 2**32 - 1]), (5, 3000))
    partial_counts = list(
        combine(
            (KeyedCounts.of(batch) for batch in np.split(keys, 30, axis=1)),
            most_keys=200,
        )
    )
    merged_counts = KeyedCounts.merged(partial_counts)
    assert len(partial_counts) > 1
    assert list(zip(map(tuple, merged_counts.keys.T), merged_counts.sums[0])) == sorted(
        Counter(map(tuple, keys.T)).items()
    )


@pytest.mark.parametrize("order, plans", [(1, "usual"), (3, "usual"), (4, "largest")])
def test_scores_match_reference_when_prefix_spans_shards(spark, tmp_path, order, plans):
    skewed_rows = [
        (n, "of the " + generate_text(n, 900).replace(" ", " of the "))
        for n in range(40)
    ]
    training_rows = skewed_rows + edge_case_texts()
    rows = [
        *training_rows[35:],
        (1000, "Of THE unseen w1 w2 of the w1"),
        (1001, generate_text(1001, 300, 900)),
    ]
    with ngram_plans(spark, plans):
        model = train_language_model(
            documents(spark, training_rows),
            str(tmp_path),
            order=order,
            shard_bytes=30_000,
        )
        scores_df = score_documents(documents(spark, rows), model)
    assert to_multiset(scores_df) == to_multiset(
        reference_scores(training_rows, rows, order)
    )
    assert order == 1 or max(Counter(map(tuple, model.trie.bounds[:2].T)).values()) > 1


def test_empty_tables(spark, tmp_path):
    model = train_language_model(documents(spark, []), str(tmp_path))
    assert score_documents(documents(spark, []), model).collect() == []
    assert to_multiset(score_documents(documents(spark, [(1, "a b")]), model)) == {
        (1, 3, 0, 0.0, 0.0): 1
    }


def test_sample_unigram_scores_match_sql(spark, sample_dir, tmp_path):
    df = read_corpus_table(spark, sample_dir)
    scores_df = score_documents(df, train_language_model(df, str(tmp_path), order=2))
    actual_df = scores_df.select("doc_id", "n_tokens", "unigram_score")
    assert_matches_sql(actual_df, sample_dir, sql.UNIGRAM_SCORES)


def test_model_outperforms_baseline_on_held_out_documents(spark, medium_dir):
    rows = language_model_scores(spark, medium_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 1) for row in rows
    )
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
