"""Detect licenses in documents by running template automata at every word position."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from keyloom.llm.batches import NOT_ALPHANUMERIC, apply_text_udf, split_words
from keyloom.llm.license_templates import TEMPLATES, Template
from keyloom.llm.token_automata import Automaton

MENTION_SCORE = 0.25

_MATCHES_SCHEMA = (
    "array<struct<label: string, is_mention: boolean, first_word: long, score: double>>"
)


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id, n_words, matches`` for every document, in one pass without a shuffle.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased.
    ``matches`` holds a ``label, is_mention, first_word, score`` struct for each template and each
    zero-based word position where it matches, sorted by position. Mentions score ``MENTION_SCORE``.
    Other matches score from 0.5 to 1 based on the fraction of the template's words matched,
    including optional sections. A null or empty text has no words and no matches.
    """
    if not templates:
        raise ValueError("there is no template to look for")
    automata = [Automaton.compile(template.markup) for template in templates]
    vocabulary = pa.array(
        sorted(set().union(*(automaton.vocabulary for automaton in automata)))
    )
    labels = pa.array([template.label for template in templates])
    is_mention = np.array([template.is_mention for template in templates])

    def scan_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
        known_codes = pc.indices_nonzero(pc.is_in(words.distinct, value_set=vocabulary))
        word_to_code = dict(
            zip(words.distinct.take(known_codes).to_pylist(), known_codes.to_pylist())
        )
        results = defaultdict(list)
        for template_id, automaton in enumerate(automata):
            positions, matched_word_counts = automaton.matches(words, word_to_code)
            results["places"].append(positions)
            results["templates"].append(np.full(len(positions), template_id))
            results["shares"].append(matched_word_counts / automaton.most_words)
        order = np.argsort(np.concatenate(results["places"]), kind="stable")
        positions, template_ids, coverage = (
            np.concatenate(arrays)[order] for arrays in results.values()
        )
        offsets = np.searchsorted(positions, words.starts).astype(np.int32)
        fields = {
            "label": labels.take(template_ids),
            "is_mention": is_mention[template_ids],
            "first_word": positions - np.repeat(words.starts[:-1], np.diff(offsets)),
            "score": np.where(
                is_mention[template_ids], MENTION_SCORE, (1 + coverage) / 2
            ),
        }
        matches = pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )
        return pa.record_batch(
            {"n_words": words.lengths, "matches": matches}
        ).to_struct_array()

    scan_result = apply_text_udf(
        scan_batch, f"struct<n_words: long, matches: {_MATCHES_SCHEMA}>"
    )
    return documents.select("doc_id", scan_result.alias("scanned")).select(
        "doc_id", "scanned.*"
    )
