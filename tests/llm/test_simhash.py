"""Tests for SimHash fingerprints, near-duplicate pairs and components against brute force."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from keyloom.llm.queries import near_duplicate_groups
from keyloom.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_near_pairs,
)
from tests.llm.corpus import (
    documents,
    lower_ascii,
    edge_case_texts,
    generate_text,
    split_on_whitespace,
)
from tests.support import to_multiset, load


def reference_simhash(text):
    words = split_on_whitespace(lower_ascii(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def groups(rows):
    """Yield ``(doc_id, fingerprint, component_id)`` by comparing all fingerprints pairwise."""
    fingerprints = [reference_simhash(text) for _, text in rows]
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        component = [fingerprint]
        for value in component:
            component += {
                fp for fp in fingerprints if (fp ^ value).bit_count() <= 2
            } - set(component)
        member_ids = [
            i
            for (i, _), fp in zip(rows, fingerprints)
            if fp in component and i is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


@pytest.mark.parametrize(
    "distance, cell_rows", [(0, 1024), (1, 8), (2, 1024), (2, 3), (3, 40)]
)
def test_finds_all_near_pairs_in_skewed_buckets(spark, distance, cell_rows):
    rng = random.Random(distance)
    center = rng.getrandbits(64)
    noisy_bits = rng.sample(range(64), 12)
    fingerprints = {
        center ^ sum(1 << b for b in noisy_bits if rng.random() < 0.3)
        for _ in range(500)
    }
    for base in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]:
        fingerprints |= {
            base ^ sum(1 << b for b in rng.sample(range(64), n)) for n in range(5)
        }
    df = spark.createDataFrame(
        [(signed(value),) for value in fingerprints], "fingerprint long"
    )
    expected_pairs = (
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    )
    assert set(to_multiset(find_near_pairs(df, distance, cell_rows))) == {
        tuple(sorted(map(signed, pair))) for pair in expected_pairs
    }


def test_deduplicates_edit_chains_exact_duplicates_and_edge_cases(spark):
    words = generate_text(1, 1500).split()
    rows = edge_case_texts()
    for doc_id in range(60):
        words[doc_id * 20] = "edited"
        rows.append((doc_id, " ".join(words)))
    rows += [(doc_id, generate_text(2, 50)) for doc_id in [None, *range(100, 150)]]
    df = documents(spark, rows)
    expected = list(groups(rows))
    fingerprints_per_group = Counter(
        group for _, group in {row[1:] for row in expected}
    )
    assert max(fingerprints_per_group.values()) > 2

    report_df = find_near_duplicates(df)
    actual_df = report_df.select("doc_id", "fingerprint", "component_id")
    assert to_multiset(actual_df) == to_multiset(
        (doc_id, signed(value), group) for doc_id, value, group in expected
    )

    deduplicated_df = drop_near_duplicates(df, report_df)
    assert deduplicated_df.columns == df.columns
    representatives = {
        (doc_id, value) for doc_id, value, group in expected if doc_id == group
    }
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        (doc_id,) for doc_id, _ in representatives
    )


def test_no_documents(spark):
    df = documents(spark, [])
    assert drop_near_duplicates(df, find_near_duplicates(df)).collect() == []


def test_sample_document_groups_match_reference(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in load(sample_dir, "documents")]
    assert to_multiset(near_duplicate_groups(spark, sample_dir)) == to_multiset(
        (doc_id, f"{value:016x}", group) for doc_id, value, group in groups(rows)
    )
