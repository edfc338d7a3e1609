"""Tests for benchmark overlap (against brute force and SQL) and for document and span removal."""

import re

import pytest
from pyspark.sql import functions as F

from keyloom import settings
from keyloom.llm import decontamination, sql
from keyloom.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_spans,
)
from keyloom.llm.queries import benchmark_overlap
from keyloom.plans.lineage import materialize
from tests.llm.corpus import (
    assert_native_plan,
    documents,
    edge_case_texts,
    split_normalized_words,
    plan_of,
    generate_text,
    with_conflicting_columns,
)
from tests.support import TINY_LIMITS, assert_matches_sql, to_multiset

QUESTION = " ".join(f"q{n}" for n in range(20))
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (2, QUESTION),
    (10, "Now: " + QUESTION.upper()),
    (3, "short, item"),
    (4, "ÉCOLE"),
    (5, "la " * 14),
    (None, "nameless item"),
    (6, None),
    (7, "?!"),
]
TEXTS = [
    (1, f"Before. {QUESTION}. After"),
    (2, " ".join(QUESTION.split()[:12])),
    (3, "short item " + generate_text(3, 38)),
    (4, "short item " + generate_text(4, 39)),
    (5, "la " * 50 + "short-item short item"),
    *[(6, "a nameless item")] * 2,
    (None, "short item"),
    (907, "short item"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def reference_overlap(text):
    words = split_normalized_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = split_normalized_words(item)
        size = min(13, len(item))
        ngrams = [
            item[start : start + size] for start in range(len(item) - size + 1) if item
        ]
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                hit_positions |= set(range(start, start + size))
                item_ids |= {item_id} - {None}
    return (
        len(words),
        len(hit_positions),
        sorted(item_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("max_hashes, limits", [(5, TINY_LIMITS), (10**6, {})])
def test_overlap_matches_reference_with_whole_or_split_benchmark(
    spark, max_hashes, limits
):
    rows = TEXTS + edge_case_texts()
    df = documents(spark, rows)
    with settings.overridden(spark, limits):
        report_df = find_contamination(df, benchmark(spark), max_hashes=max_hashes)
        clean_df = drop_contaminated(df, report_df)
    actual_df = report_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert to_multiset(actual_df) == to_multiset(
        (doc_id, *reference_overlap(text)) for doc_id, text in rows
    )
    assert clean_df.columns == df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        r for r in rows if not reference_overlap(r[1])[-1]
    )


def test_remove_spans_preserves_remaining_text(spark):
    cases = [
        (1, f'"Before. {QUESTION}. Amid  Short\nitem! After', '"Before. Amid  After'),
        (2, QUESTION, ""),
        (3, " Clean_text ", " Clean_text "),
        (4, None, None),
    ]
    df = documents(spark, [case[:2] for case in cases]).withColumn(
        "n_chars", F.length("text")
    )
    clean_df = remove_spans(df, find_contamination(df, benchmark(spark)))
    assert clean_df.columns == df.columns
    assert to_multiset(clean_df.select("doc_id", "text", "n_chars")) == to_multiset(
        (doc_id, expected, None if expected is None else len(expected))
        for doc_id, _, expected in cases
    )


def test_empty_tables(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []
    report_df = find_contamination(documents(spark, TEXTS), benchmark(spark, []))
    assert to_multiset(report_df.select("n_hit", "contaminated")) == {
        (0, False): len(TEXTS)
    }


def test_word_splitting_and_lowercasing_are_ascii_only(spark):
    rows = [
        (code, f"SHORT{chr(code)}Item")
        for code in (*range(256), 0x2003, 0x212A, 0x1F600)
    ]
    rows += [
        (None, text) for text in ("École", "école", "ÉCOLE: Short ITEM", "short İtem")
    ] * 2
    rows += [(1, None), (1, ""), (None, None)]
    report_df = find_contamination(documents(spark, rows), benchmark(spark))
    actual_df = report_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert to_multiset(actual_df) == to_multiset(
        (doc_id, *reference_overlap(text)) for doc_id, text in rows
    )


def test_invalid_utf8_is_treated_as_replacement_characters(spark):
    # Synthetic text containing invalid UTF-8 bytes.
    raw_df = spark.createDataFrame(
        [(1, b"A\xffB \xe2 Item")], "doc_id long, text binary"
    )
    df = raw_df.withColumn("text", F.col("text").cast("string"))
    report_df = find_contamination(df, benchmark(spark, [(1, "a\ufffdb \ufffd item")]))
    assert to_multiset(report_df.select("n_words", "n_hit")) == {(3, 3): 1}


def test_scan_avoids_full_text_translate_and_regex_ranges(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    find_contamination(documents(spark, TEXTS), benchmark(spark))
    (plan,) = map(plan_of, materialized_dfs)
    assert re.search(
        r"regexp_extract_all\(coalesce\(text#\d+, \), \[\^(\\x\w\w)+\]", plan
    )
    assert "translate(coalesce(text" not in plan


def test_hash_collisions_do_not_count_as_matches(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination, "_word_hashes", lambda words: F.transform(words, F.length)
    )
    df = documents(spark, [(1, "short item"), (2, "other word")])
    actual_df = find_contamination(df, benchmark(spark)).select("doc_id", "n_hit")
    assert to_multiset(actual_df) == to_multiset([(1, 2), (2, 0)])


def test_sample_query_tokenizes_once_and_uses_broadcast_join(
    spark, sample_dir, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    result_df = benchmark_overlap(spark, sample_dir)
    (scan_df,) = materialized_dfs
    for query_df in scan_df, result_df:
        assert_native_plan(query_df)
    assert [
        plan_of(scan_df).count(op) for op in ("regexp_extract", "BroadcastHashJoin")
    ] == [1, 1]
    assert_matches_sql(result_df, sample_dir, sql.BENCHMARK_OVERLAP)
