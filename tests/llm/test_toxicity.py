"""Tests for the toxicity classifier chain: held-out accuracy, chained features and edge cases."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyloom.llm.linear import SparseMatrix, fit_logistic
from keyloom.llm.queries import train_chain_from_labels, read_corpus_table
from keyloom.llm.toxicity import (
    drop_toxic,
    sample_labelled_examples,
    score_toxicity,
    train_chain,
)
from tests.llm.corpus import documents, edge_case_texts, generate_text
from tests.support import to_multiset

LABELS_SCHEMA = "doc_id long, toxic int"


def make_synthetic_text(doc_id):
    """Generate text, adding synthetic abuse to every fifth document (half with an invented word)."""
    toxic_suffixes = {0: " you idiot", 5: f" grumbx{doc_id % 7} grumbx{doc_id}"}
    return generate_text(doc_id, 40) + toxic_suffixes.get(doc_id % 10, "")


@pytest.fixture(scope="module")
def chain(spark):
    rows = [
        (doc_id, make_synthetic_text(doc_id)) for doc_id in range(200)
    ] + edge_case_texts()
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
    labels += [(None, 1), (900, 0), (903, None), (906, 0), (906, 0), (0, 0), (12345, 1)]
    return train_chain_from_labels(
        documents(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    )


def test_logistic_fit_converges_to_optimum():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(400, 3))
    labels = dense @ [2, -1, 0] + rng.logistic(size=400) > 0
    features = SparseMatrix(dense.shape, *np.nonzero(dense), dense.ravel())
    model = fit_logistic(features, labels, np.ones(400, bool), penalty=0.5)
    gradient = dense.T @ (model.probabilities(features) - labels) + 0.5 * model.weights
    assert np.abs(gradient).max() < 0.5
    assert model.weights == pytest.approx([2, -1, 0], abs=0.4)


def test_generalizes_to_unseen_texts_and_word_variants(spark, chain):
    docs_df = documents(
        spark, [(doc_id, make_synthetic_text(doc_id)) for doc_id in range(200, 300)]
    )
    for row in score_toxicity(docs_df, chain).collect():
        assert row.rejected == (row.doc_id % 5 == 0)
        assert (row.p_insult > 0.5) == (row.doc_id % 10 == 0)
        assert (row.p_veiled > 0.5) == (row.doc_id % 10 == 5)
        assert row.p_threat < 0.1


def test_final_model_uses_earlier_category_predictions(chain):
    category_weights = dict(
        zip(chain.models, chain.models["toxic"].weights[2 * len(chain.terms) :])
    )
    assert len(category_weights) == len(chain.models) - 1
    assert category_weights["insult"] > 0.5 and category_weights["veiled"] > 0.5


def test_later_models_train_on_out_of_fold_predictions(spark):
    # Each word occurs in only two texts: enough to be selected when training on all rows, but not
    # when either is held out. With in-sample predictions, the chain would over-rely on the first model.
    positives = [(f"{n // 2:03d}", True, True) for n in range(60)]
    negatives = [(f"plain {n}x", False, False) for n in range(1800)]
    examples_df = spark.createDataFrame(
        positives + negatives, "text string, early boolean, late boolean"
    )
    chain = train_chain(examples_df, ["early", "late"])
    assert chain.predict(pa.array(["007"]))[0]["early"].as_py() > 0.5
    assert chain.models["late"].weights[-1] < 0.5


def train_and_flag_toxic(spark, toxic_texts, test_texts):
    rows = [(generate_text(n, 40), False) for n in range(100)] + [
        (text, True) for text in toxic_texts
    ]
    chain = train_chain(
        spark.createDataFrame(rows, "text string, toxic boolean"), ["toxic"]
    )
    return [
        row["toxic"] > 0.5 for row in chain.predict(pa.array(test_texts)).to_pylist()
    ]


def test_learns_word_repeated_in_two_documents_but_not_in_one(spark):
    # The abusive text is synthetic test data.
    toxic_suffixes = [" idiot"] * 30 + [" grumbx" * 5] * 2 + [" idiot" + " teapot" * 50]
    toxic_texts = [
        generate_text(n, 40) + suffix for n, suffix in enumerate(toxic_suffixes, 100)
    ]
    test_texts = [generate_text(200, 40) + word * 5 for word in (" grumbx", " teapot")]
    assert train_and_flag_toxic(spark, toxic_texts, test_texts) == [True, False]


def test_benign_words_sharing_a_prefix_with_toxic_words_are_not_flagged(spark):
    # The abusive text is synthetic test data.
    toxic_texts = [generate_text(n, 40) + " moron" for n in range(100, 120)]
    test_texts = ["More mortar, more morale: one more morning.", "what a moron"]
    assert train_and_flag_toxic(spark, toxic_texts, test_texts) == [False, True]


def test_edge_case_rows_pass_through_unchanged(spark, chain):
    docs_df = documents(
        spark, [*edge_case_texts(), *[(None, make_synthetic_text(1000))] * 2]
    )
    filtered_df = drop_toxic(docs_df, chain)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        edge_case_texts()
    )
    assert score_toxicity(documents(spark, []), chain).collect() == []


def test_chain_trained_without_labels_rejects_nothing(spark):
    docs_df = documents(spark, [(1, make_synthetic_text(0)), (2, None)])
    untrained_chain = train_chain_from_labels(
        docs_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert drop_toxic(docs_df, untrained_chain).count() == 2


def test_training_sample_is_bounded_and_deduplicated(spark):
    rows = [(doc_id, generate_text(min(doc_id, 30), 40)) for doc_id in range(100)]
    labels_df = spark.createDataFrame(
        [(doc_id, 0) for doc_id in range(100)], LABELS_SCHEMA
    )
    assert sample_labelled_examples(documents(spark, rows), labels_df).count() == 31
    assert (
        sample_labelled_examples(
            documents(spark, rows), labels_df, max_examples=9
        ).count()
        <= 9
    )


def test_held_out_accuracy(spark, large_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    scores_df = score_toxicity(
        docs_df, train_chain_from_labels(docs_df, labels_df.filter(~is_held_out))
    )
    confusion = to_multiset(
        labels_df.filter(is_held_out)
        .join(scores_df, "doc_id")
        .select("toxic", "rejected")
    )
    assert confusion[1, True] >= 0.9 * (
        confusion[1, True] + confusion[1, False]
    ), confusion
    assert confusion[0, True] <= 0.01 * confusion[0, False], confusion
