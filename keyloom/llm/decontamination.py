"""Detect and remove benchmark contamination in a corpus using only DataFrame functions.

Texts are tokenized into words: runs of ASCII letters, digits and any non-ASCII characters, with A-Z
lowercased. A *window* is an n-gram of ``window_words`` words from a benchmark item, or the entire
item if it is shorter. The 64-bit hashes of these n-grams are broadcast and probed at every word
position in every document. Only positions with a matching hash leave the task, and each match is
verified word by word to rule out hash collisions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.functions.evaluation import evaluate_once
from keyloom.llm.columns import wrap_in_struct, document_key, lower_ascii, null_to_empty
from keyloom.plans.lineage import materialize
from keyloom.plans.skew import LookupTable

WINDOW_WORDS = 13
WORDS_PER_HIT = 20
MAX_BROADCAST_HASHES = 4_000_000

# List characters individually: Java regex uses a lookup table for these but tests ranges in turn.
_SEPARATOR_CHARS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_SENTINEL_POSITION = -1


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    max_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Report each document's n-gram overlap with a benchmark of ``item_id, text`` rows.

    Returns ``doc_id``, ``key`` (see :func:`document_key`), ``n_words``, ``spans`` (matched word
    ranges as ``first, end``, end exclusive), ``n_hit`` (the matched word count), ``item_ids``
    (sorted) and ``contaminated`` (true if at least one word in ``words_per_hit`` is matched).

    Null and empty texts have no words in either input. Items with a null ID still match but are
    omitted from ``item_ids``. A benchmark with more than ``max_hashes`` n-grams is split into
    shards, each requiring one scan of the corpus.
    """
    ngrams = LookupTable.stored(_build_benchmark_ngrams(benchmark, window_words))
    sizes = ngrams.rows.select(F.size("window")).distinct().collect()
    lengths = sorted(size for (size,) in sizes) or [window_words]
    n_shards = max(1, math.ceil(ngrams.size / max_hashes))
    hashes = ngrams.rows.select("hash")
    shards = (
        hashes.filter(F.pmod("hash", F.lit(n_shards)) == i).distinct()
        for i in range(n_shards)
    )
    first_scan, *other_scans = (
        _probe_ngram_hashes(documents, shard, lengths) for shard in shards
    )
    scans = [
        first_scan,
        *(scan.filter(F.col("first") != _SENTINEL_POSITION) for scan in other_scans),
    ]
    hits = _verify_matches(reduce(DataFrame.union, map(materialize, scans)), ngrams)
    n_hit = F.col("n_hit")
    is_contaminated = (n_hit > 0) & (words_per_hit * n_hit >= F.col("n_words"))
    return _merge_hits_by_document(hits).withColumn("contaminated", is_contaminated)


def drop_contaminated(documents: DataFrame, report: DataFrame) -> DataFrame:
    """Drop the documents flagged as contaminated in a :func:`find_contamination` report."""
    contaminated_keys = LookupTable.stored(
        report.filter("contaminated").select("key").distinct()
    )
    keyed_df = wrap_in_struct(documents, key=document_key())
    return contaminated_keys.join(keyed_df, ["key"], "left_anti").select("row.*")


def remove_spans(documents: DataFrame, report: DataFrame) -> DataFrame:
    """Remove matched words and their trailing separators from every document.

    Texts with no match, including nulls, are unchanged. ``n_chars`` is updated if present.
    """
    spans = LookupTable.stored(
        report.filter("n_hit > 0").select("key", "spans").distinct()
    )
    df = spans.join(wrap_in_struct(documents, key=document_key()), ["key"], "left")
    has_spans = F.col("spans").isNotNull()
    token_pattern = F.lit(f"[^{_SEPARATOR_CHARS}]+[{_SEPARATOR_CHARS}]*")
    tokens = F.when(has_spans, F.regexp_extract_all("row.text", token_pattern, 0))
    clean_segments = F.zip_with(
        F.array_prepend(F.col("spans.end"), 0),
        F.array_append(F.col("spans.first"), F.size("pieces")),
        lambda start, end: F.array_join(F.slice("pieces", start + 1, end - start), ""),
    )
    leading_separators = F.regexp_extract("row.text", f"^[{_SEPARATOR_CHARS}]*", 0)
    clean_text = F.when(
        has_spans, F.concat(leading_separators, F.array_join(clean_segments, ""))
    )
    df = df.withColumn("pieces", evaluate_once(tokens)).withColumn(
        "rest", evaluate_once(clean_text)
    )
    row = F.col("row").withField("text", F.coalesce("rest", "row.text"))
    if "n_chars" in documents.columns:
        n_chars = F.length("rest").cast(documents.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(n_chars, "row.n_chars"))
    return df.select(row.alias("row")).select("row.*")


def _tokenize_text() -> Column:
    """Split the text into words, preserving case.

    Words are lowercased individually later so that most take the ASCII fast path.
    """
    return F.regexp_extract_all(
        null_to_empty("text"), F.lit(f"[^{_SEPARATOR_CHARS}]+"), 0
    )


def _lowercase_words(words: Column | str) -> Column:
    return F.transform(words, lower_ascii)


def _word_hashes(words: str) -> Column:
    return F.transform(words, lambda word: F.xxhash64(lower_ascii(word)))


def _build_benchmark_ngrams(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return ``window, item_ids, hash`` for each distinct benchmark n-gram."""
    last_start = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    return (
        benchmark.select("item_id", _lowercase_words(_tokenize_text()).alias("words"))
        .filter(F.size("words") > 0)
        .withColumn("place", F.explode(F.sequence(F.lit(1), last_start)))
        .groupBy(F.slice("words", F.col("place"), window_words).alias("window"))
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
        .withColumn("hash", F.xxhash64(_word_hashes("window")))
    )


def _probe_ngram_hashes(
    documents: DataFrame, hashes: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return one row per n-gram hash match, plus one per document at ``_SENTINEL_POSITION``.

    Positions are exploded, probed and filtered in a single codegen loop, so the per-word rows are
    never materialized.
    """
    start, length = F.col("first"), F.col("length")
    is_sentinel = start == _SENTINEL_POSITION
    in_bounds = start + length <= F.size("words")
    positions = (
        documents.select(
            "doc_id", document_key().alias("key"), _tokenize_text().alias("words")
        )
        .withColumn("hashes", _word_hashes("words"))
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(_SENTINEL_POSITION), F.size("words") - 1)),
        )
        .withColumn("length", F.explode(F.lit(lengths)))
        .filter(F.when(is_sentinel, length == lengths[0]).otherwise(in_bounds))
        .withColumn(
            "probe",
            F.when(~is_sentinel, F.xxhash64(F.slice("hashes", start + 1, length))),
        )
    )
    return (
        positions.join(F.broadcast(hashes), F.col("probe") == F.col("hash"), "left")
        .filter(is_sentinel | F.col("hash").isNotNull())
        .select(
            *(
                "doc_id",
                "key",
                F.size("words").cast("long").alias("n_words"),
                "first",
                "hash",
            ),
            F.when(~is_sentinel, F.slice("words", start + 1, length)).alias("found"),
        )
    )


def _verify_matches(probe_results: DataFrame, ngrams: LookupTable) -> DataFrame:
    """Filter out hash collisions and add ``end, item_ids`` to the hits, keeping sentinel rows."""
    candidates = ngrams.join(probe_results.filter("hash IS NOT NULL"), ["hash"])
    hits = candidates.filter(_lowercase_words("found") == F.col("window"))
    return (
        hits.withColumn("end", F.col("first") + F.size("window"))
        .unionByName(probe_results.filter("hash IS NULL"), allowMissingColumns=True)
        .drop("hash", "found", "window")
    )


def _merge_hits_by_document(hits: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent hits into spans.

    Rows are deduplicated before merging, and the duplicates are restored afterwards.
    """
    group_keys = ["doc_id", "key", "n_words"]
    window_spec = Window.partitionBy(group_keys).orderBy("first", "end")
    running_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_span_start = F.coalesce(
        F.col("first") > F.lag("reached").over(window_spec), F.lit(True)
    )
    is_span_end = F.coalesce(
        F.lead("first").over(window_spec) > F.col("reached"), F.lit(True)
    )
    is_hit = F.col("first") != _SENTINEL_POSITION
    merged = (
        hits.groupBy(hits.columns)
        .count()
        .withColumn("reached", running_max_end)
        .withColumns({"opens": is_hit & is_span_start, "closes": is_hit & is_span_end})
        .groupBy(group_keys)
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("opens"), F.col("first")))).alias(
                "first"
            ),
            F.sort_array(
                F.collect_list(F.when(F.col("closes"), F.col("reached")))
            ).alias("end"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
            F.max("count").alias("repeats"),
        )
        .withColumn("spans", F.arrays_zip("first", "end"))
    )
    n_hit = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span["end"] - span["first"]
    )
    with_duplicates = merged.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "repeats"))
    )
    return with_duplicates.select(
        *group_keys, "spans", n_hit.cast("long").alias("n_hit"), "item_ids"
    )
