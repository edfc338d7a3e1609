"""Toxicity classification with a classifier chain (Read et al., 2011).

Each category has a linear model whose features are *terms* (words and word stems) and the predicted
probabilities of all preceding categories. Training uses out-of-fold predictions for those
probabilities, so later models learn how reliable they are on unseen text. The last category
determines the final classification.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.batches import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    hash_texts,
    apply_text_udf,
    split_words,
)
from keyloom.llm.columns import null_to_empty
from keyloom.llm.linear import LinearModel, SparseMatrix, fit_logistic
from keyloom.plans.lineage import materialize

MAX_EXAMPLES = 20_000
MAX_TERMS = 1024
THRESHOLD = 0.5

# Keywords that assign a category to texts already labelled toxic. They never make a text toxic.
CATEGORY_KEYWORDS = {
    "insult": "clown disgusting dumb fool idiot loser moron pathetic scum stupid trash worthless",
    "obscene": "asshole bastard bitch bullshit fuck fucking shit",
    "threat": "die hurt kill murder shoot stab",
}
CATEGORIES = (*CATEGORY_KEYWORDS, "veiled", "toxic")

_STEM_LENGTHS = (3, 5, 7)
_PHRASE_WORDS = 5
_WILSON_Z_SCORE = 2.0
_MIN_LIFT = 0.3

# Cap on the occurrences of a term that a single text contributes to feature selection.
_MAX_REPEATS = 6

# Term density is the count per _DENSITY_WORDS words, smoothed by adding _PADDING_WORDS to the length.
_DENSITY_WORDS, _PADDING_WORDS = 200, 50


@dataclass(frozen=True)
class ClassifierChain:
    """A term vocabulary and one model per category, in chain order."""

    terms: pa.Array
    models: dict[str, LinearModel]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the probability of each category for each text."""
        tokens = _tokenize(texts)
        features = _build_features(_count_terms(tokens, self.terms), tokens.lengths)
        predictions = []
        for model in self.models.values():
            predictions.append(model.probabilities(features))
            features = features.with_column(predictions[-1])
        return pa.StructArray.from_arrays(predictions, list(self.models))


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, *, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return ``text`` and label columns for up to ``max_examples`` documents, sampled by id hash.

    ``labels`` has ``doc_id`` and one column per category holding 0, 1 or null. Rows with no id or
    no labels are dropped, and conflicting labels for an id resolve to positive. Near-duplicates
    are reduced to one example; otherwise all their rare words would appear predictive.
    """
    label_cols = [name for name in labels.columns if name != "doc_id"]
    sampled_labels = (
        labels.dropna(subset="doc_id")
        .dropna(how="all", subset=label_cols)
        .groupBy("doc_id")
        .agg(*(F.max(F.col(name).cast("boolean")).alias(name) for name in label_cols))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = documents.select("doc_id", null_to_empty("text").alias("text"))
    return (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .select(
            F.struct("*").alias("example"),
            apply_text_udf(_min_shingle_hash, "long").alias("phrase"),
        )
        .groupBy("phrase")
        .agg(F.min("example").alias("example"))
        .groupBy("example.doc_id")
        .agg(F.min("example").alias("example"))
        .select("example.*")
        .drop("doc_id")
    )


def with_category_labels(examples: DataFrame) -> DataFrame:
    """Derive ``CATEGORIES`` from the ``toxic`` label; ``veiled`` is toxic with no keyword match."""
    keyword_matches = {
        category: F.col("text").rlike(rf"(?i)\b({keywords.replace(' ', '|')})s?\b")
        for category, keywords in CATEGORY_KEYWORDS.items()
    }
    labelled = examples.withColumns(
        {name: F.col("toxic") & match for name, match in keyword_matches.items()}
    )
    return labelled.withColumn(
        "veiled", F.col("toxic") & ~F.greatest(*CATEGORY_KEYWORDS)
    )


def train_chain(
    examples: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    *,
    folds: int = 4,
    max_terms: int = MAX_TERMS,
    penalty: float = 0.1,
) -> ClassifierChain:
    """Fit a chain on a bounded :func:`sample_labelled_examples` table with one column per category.

    Spark selects up to ``max_terms`` terms associated with a positive label, and only their counts
    are collected to the driver. A null label excludes its row from that category's fit. A category
    with no positive examples scores at most 0.5 for every text.
    """
    any_positive = F.exists(F.array(*categories), lambda label: label).eqNullSafe(True)
    examples = materialize(
        examples.select("text", *categories, any_positive.alias("is_marked"))
    )
    terms = _select_predictive_terms(examples, max_terms)
    counts_schema = "struct<length: long, found: array<struct<term: int, count: int>>>"
    term_counts = apply_text_udf(
        partial(_build_term_rows, terms=terms), counts_schema
    ).alias("described")
    sample = examples.select(
        *categories, "is_marked", term_counts, F.xxhash64("text").alias("hash")
    )
    sample = sample.toArrow().sort_by("hash")

    lengths, entries = sample["described"].combine_chunks().flatten()
    columns, values = (field.to_numpy() for field in entries.flatten().flatten())
    rows = pc.list_parent_indices(entries).to_numpy()
    counts = SparseMatrix((len(sample), len(terms)), rows, columns, values)
    features = _build_features(counts, lengths.to_numpy())
    is_positive = sample["is_marked"].to_numpy()
    fold_ids = np.arange(len(sample)) % folds

    def fit(labels: np.ndarray, train_mask: np.ndarray) -> LinearModel:
        term_mask = _predictive_term_mask(counts, is_positive, train_mask)
        feature_mask = np.concatenate(
            [term_mask, term_mask, np.ones(len(models), bool)]
        )
        return fit_logistic(
            features.only(feature_mask[features.columns]), labels, train_mask, penalty
        )

    models = {}
    for category in categories:
        labels = sample[category].fill_null(False).to_numpy()
        has_label = sample[category].is_valid().to_numpy()
        models[category] = fit(labels, has_label)
        fold_probs = [
            fit(labels, has_label & (fold_ids != f)).probabilities(features)
            for f in range(folds)
        ]
        features = features.with_column(np.choose(fold_ids, fold_probs))
    return ClassifierChain(terms, models)


def score_toxicity(
    documents: DataFrame, chain: ClassifierChain, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Score every document, returning ``doc_id``, ``p_<category>`` columns and ``rejected``.

    A document is rejected if the last category's probability exceeds ``threshold``. Null or empty
    text is scored as text that contains none of the chain's terms.
    """
    scored = documents.select("doc_id", _predict_probabilities(chain).alias("p"))
    probs = [F.col("p")[category] for category in chain.models]
    prob_cols = (p.alias(f"p_{category}") for p, category in zip(probs, chain.models))
    return scored.select(
        "doc_id", *prob_cols, (probs[-1] > threshold).alias("rejected")
    )


def drop_toxic(
    documents: DataFrame, chain: ClassifierChain, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop the documents that :func:`score_toxicity` rejects, in one pass without a shuffle."""
    *_, final_category = chain.models
    return documents.filter(_predict_probabilities(chain)[final_category] <= threshold)


def _predict_probabilities(chain: ClassifierChain) -> Column:
    fields = ", ".join(f"`{category}`: double" for category in chain.models)
    return apply_text_udf(chain.predict, f"struct<{fields}>")


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, NOT_ALPHANUMERIC, lower=True)


def _words_and_stems(words: pa.Array) -> list[pa.Array]:
    """Return the words and their ``*``-suffixed stems. A stem is null if the word is too short."""
    word_lengths = pc.utf8_length(words)
    stems = (
        pc.utf8_replace_slice(words, length, 1 << 30, "*") for length in _STEM_LENGTHS
    )
    long_enough = (pc.greater_equal(word_lengths, length) for length in _STEM_LENGTHS)
    return [
        words,
        *(pc.if_else(mask, stem, None) for mask, stem in zip(long_enough, stems)),
    ]


def _count_terms(tokens: TokenizedTexts, terms: pa.Array) -> SparseMatrix:
    """Build the sparse document-term count matrix."""
    text_ids, flat_indices = tokens.owners, []
    for form in _words_and_stems(tokens.distinct):
        columns = (
            pc.index_in(form, value_set=terms).fill_null(-1).to_numpy()[tokens.codes]
        )
        flat_indices.append((text_ids * len(terms) + columns)[columns >= 0])
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    shape = len(tokens.lengths), len(terms)
    return SparseMatrix(shape, *np.divmod(flat_indices, max(1, len(terms))), counts)


def _build_features(counts: SparseMatrix, lengths: np.ndarray) -> SparseMatrix:
    """Build the feature matrix: log-scaled term counts followed by log-scaled term densities.

    Counts detect abuse in long texts, while densities detect a single abusive word in short ones.
    """
    num_texts, num_terms = counts.shape
    densities = counts.values * (
        _DENSITY_WORDS / (lengths[counts.rows] + _PADDING_WORDS)
    )
    return SparseMatrix(
        (num_texts, 2 * num_terms),
        np.tile(counts.rows, 2),
        np.append(counts.columns, counts.columns + num_terms),
        np.log1p(np.append(counts.values, densities)),
    )


def _build_term_rows(texts: pa.Array, terms: pa.Array) -> pa.Array:
    tokens = _tokenize(texts)
    counts = _count_terms(tokens, terms)
    term_counts = _group_terms_by_row(counts, pa.array(counts.columns, pa.int32()))
    return pa.StructArray.from_arrays(
        [tokens.lengths, term_counts], ["length", "found"]
    )


def _count_all_terms(texts: pa.Array) -> pa.Array:
    tokens = _tokenize(texts)
    terms = pa.concat_arrays(_words_and_stems(tokens.distinct)).drop_null().unique()
    counts = _count_terms(tokens, terms)
    return _group_terms_by_row(counts, terms.take(counts.columns).cast(pa.string()))


def _group_terms_by_row(counts: SparseMatrix, terms: pa.Array) -> pa.Array:
    """Return a list of ``term, count`` structs per text, given the term for each matrix entry."""
    entries = pa.StructArray.from_arrays(
        [terms, counts.values.astype(np.int32)], ["term", "count"]
    )
    offsets = np.searchsorted(counts.rows, np.arange(counts.shape[0] + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    """Return the MinHash of each text's word shingles, which near-duplicates usually share."""
    tokens = _tokenize(texts)
    hashes = hash_texts(tokens.distinct).view(np.int64)[tokens.codes]
    text_ids = tokens.owners
    remaining_tokens = tokens.starts[1:][text_ids] - np.arange(len(text_ids))
    shingle_hashes = np.zeros_like(hashes)
    for offset in range(_PHRASE_WORDS):
        shingle_hashes = shingle_hashes * 31 + np.roll(hashes, -offset) * (
            offset < remaining_tokens
        )
    is_complete = (
        remaining_tokens >= np.minimum(tokens.lengths, _PHRASE_WORDS)[text_ids]
    )
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, text_ids[is_complete], shingle_hashes[is_complete])
    return pa.array(min_hashes)


def _wilson_lower_bound(
    positives: Column | np.ndarray, total: Column | np.ndarray
) -> Column | np.ndarray:
    """Return the Wilson lower bound on the fraction of a term's occurrences in positive texts."""
    z_squared = _WILSON_Z_SCORE**2
    margin = (
        _WILSON_Z_SCORE
        * (positives * (total - positives) / total + z_squared / 4) ** 0.5
    )
    return (positives + z_squared / 2 - margin) / (total + z_squared)


def _select_predictive_terms(examples: DataFrame, max_terms: int) -> pa.Array:
    """Select the terms most predictive of a positive label. Each fit refilters on its own rows."""
    is_positive = F.col("is_marked").cast("int")
    capped_count = F.least("count", F.lit(_MAX_REPEATS))
    base_rate = examples.agg(F.avg(is_positive)).first()[0] or 0.0
    # Explode the UDF result directly: for a named column, Catalyst adds a filter that reruns the UDF.
    exploded_terms = F.inline(
        apply_text_udf(_count_all_terms, "array<struct<term: string, count: int>>")
    )
    top_terms = (
        examples.select("is_marked", exploded_terms)
        .groupBy("term")
        .agg(
            F.sum(is_positive).alias("texts"),
            F.sum(is_positive * capped_count).alias("marked"),
            F.sum(capped_count).alias("total"),
        )
        .withColumn("share", _wilson_lower_bound(F.col("marked"), F.col("total")))
        .filter(
            (F.col("texts") > 1)
            & (F.col("share") > base_rate + _MIN_LIFT / 2 * (1 - base_rate))
        )
        .orderBy(F.desc("share"), "term")
        .limit(max_terms)
    )
    positive_counts = {row.term: row.marked for row in top_terms.collect()}
    redundant = _find_redundant_stems(positive_counts)
    return pa.array(
        [term for term in positive_counts if term not in redundant], pa.large_string()
    )


def _find_redundant_stems(positive_counts: Mapping[str, int]) -> set[str]:
    """Find stems with the same positive count as a longer term. They only add false positives."""
    return {
        f"{term[:length]}*"
        for term, occurrences in positive_counts.items()
        for length in _STEM_LENGTHS
        if length < len(term.removesuffix("*"))
        and positive_counts.get(f"{term[:length]}*") == occurrences
    }


def _predictive_term_mask(
    counts: SparseMatrix, is_positive: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Flag terms that are predictive in the training rows and occur in multiple positive ones."""
    capped = replace(counts, values=np.minimum(counts.values, _MAX_REPEATS))
    positives = capped.column_sums(train_mask & is_positive)
    total = capped.column_sums(train_mask)
    positive_texts = replace(counts, values=np.ones(len(counts.values))).column_sums(
        train_mask & is_positive
    )
    base_rate = np.count_nonzero(train_mask & is_positive) / max(
        1, np.count_nonzero(train_mask)
    )
    lower_bound = _wilson_lower_bound(positives, np.maximum(total, 1))
    return (positive_texts > 1) & (
        lower_bound > base_rate + _MIN_LIFT * (1 - base_rate)
    )
