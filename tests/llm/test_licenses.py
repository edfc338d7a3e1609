"""Tests for template automata (against regular expressions) and labels of synthetic notices."""

import random
import re

import pyarrow as pa
import pytest

from keyloom.llm.batches import NOT_ALPHANUMERIC, split_words
from keyloom.llm.license_templates import TEMPLATES
from keyloom.llm.licenses import scan_licenses
from keyloom.llm.queries import license_labels
from keyloom.llm.token_automata import Automaton
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    split_normalized_words,
    generate_text,
)
from tests.support import to_multiset, load

PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}


def render_license_text(label):
    """Render a license's longest template with no optional parts and a dummy copyright holder."""
    markup = max((t.markup for t in TEMPLATES if t.label == label), key=len)
    required_markup = re.sub("<<beginOptional>>.*?<<endOptional>>", "", markup)
    return re.sub("<<var.*?>>", "The Example Company, Inc.", required_markup)


@pytest.mark.parametrize(
    "markup, pattern",
    [
        ("a, B a", "aba"),
        (
            "a <<beginOptional>> b <<beginOptional>> c <<endOptional>><<endOptional>> a",
            "a(bc?)?a",
        ),
        ("<<beginOptional>> c c <<endOptional>> b a", "(cc)?ba"),
        ('a <<var;name="x";original="y";match=".{1,12}">> c c', "a.{1,3}cc"),
        (
            '<<var;name="x";match=".{0,4}">> c <<var;name="y";match="a b|b|">> c',
            ".?c(ab|b|)c",
        ),
        ('b b b <<var;name="x";match=".+">> a a a', "bbb.{1,24}aaa"),
    ],
)
def test_automaton_start_positions_match_regex(markup, pattern):
    rng = random.Random(0)
    texts = ["".join(rng.choices("abc", k=rng.randrange(50))) for _ in range(200)]
    words = split_words(pa.array(map(" ".join, texts)), NOT_ALPHANUMERIC, lower=True)
    codes = {word: code for code, word in enumerate(words.distinct.to_pylist())}
    positions, _ = Automaton.compile(markup).matches(words, codes)
    assert positions.tolist() == [
        start + match.start()
        for start, text in zip(words.starts, texts)
        for match in re.finditer(f"(?={pattern})", text)
    ]


@pytest.mark.parametrize(
    "markup",
    [
        "<<beginOptional>> a",
        "a <<endOptional>>",
        "a <<other>>",
        'a <<var;match="(b)+">>',
        "<<beginOptional>> a <<endOptional>>",
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        Automaton.compile(markup)


def test_labels_notices_and_edge_case_rows(spark):
    cases = [
        (render_license_text("mit").upper(), {"mit"}),
        (render_license_text("mit").replace("free of charge", "for a charge"), set()),
        (render_license_text("mit")[:-30], set()),
        (render_license_text("bsd-2-clause"), {"bsd-2-clause"}),
        (
            f"{generate_text(1, 80_000)}\n{render_license_text('bsd-3-clause')}",
            {"bsd-3-clause"},
        ),
        ("Licensed under the Apache License, Version 2.0.", {"apache", "apache-2.0"}),
        ("released under the terms of GPL v2", {"gpl-2.0"}),
        ("// SPDX-License-Identifier: AGPL-3.0-only", {"agpl-3.0"}),
        ("CC BY-NC-SA 4.0", {"cc-by", "cc-by-nc-sa"}),
        ("submit license, acc by the MIT", set()),
        ("License follows.", set()),
    ]
    rows = [(n, text) for n, (text, _) in enumerate(cases)] + edge_case_texts()
    expected_labels = [labels for _, labels in cases] + [set()] * len(edge_case_texts())
    actual_rows = scan_licenses(documents(spark, rows, partitions=1)).collect()
    assert to_multiset(
        (r.doc_id, r.n_words, sorted({m.label for m in r.matches})) for r in actual_rows
    ) == to_multiset(
        (n, len(split_normalized_words(text)), sorted(labels))
        for (n, text), labels in zip(rows, expected_labels)
    )
    assert scan_licenses(documents(spark, [])).collect() == []


def test_matching_optional_text_increases_score(spark):
    rows = [
        (1, "All rights reserved."),
        (2, "Copyright 2020 A. N. Other. All rights reserved."),
    ]
    scores_df = scan_licenses(documents(spark, rows)).selectExpr(
        "doc_id", "array_max(matches.score)"
    )
    assert to_multiset(scores_df) == to_multiset([(1, 0.875), (2, 1.0)])


def test_detects_license_names_in_sample_documents(spark, medium_dir):
    rows_by_doc_id = {
        row.doc_id: row for row in license_labels(spark, medium_dir).collect()
    }
    for document in load(medium_dir, "documents"):
        words, row = (
            split_normalized_words(document["text"]),
            rows_by_doc_id[document["doc_id"]],
        )
        mentions = [
            (start, label)
            for label, phrase in PHRASES.items()
            for start in range(len(words))
            if " ".join(words[start : start + phrase.count(" ") + 1]) == phrase
        ]
        positions = [start for start, _ in mentions]
        labels = sorted({label for _, label in mentions})
        position_bounds = min(positions, default=None), max(positions, default=None)
        assert row[1:6] == (
            len(words),
            len(mentions),
            *position_bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )
