"""Quality filter that rejects documents outside the typical perplexity band of their language.

Very high perplexity indicates noise or gibberish, and very low perplexity indicates boilerplate.
Words are split on ASCII whitespace and compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.batches import TokenizedTexts, as_bytes
from keyloom.llm.columns import null_safe_join_key, null_to_empty
from keyloom.llm.ngrams.chunks import Chunk, tokenize_into_chunks, token_counts
from keyloom.llm.ngrams.kneser_ney import KneserNey, with_counts
from keyloom.plans.lineage import materialize
from keyloom.plans.skew import LookupTable

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEATED_PERCENT = 30
SYMBOLS = "#*$%&|<>"

_CHARS_PER_SYMBOL = 50
_REFERENCE_QUANTILE = 0.85
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SURFACE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def is_prose() -> Column:
    """Return a predicate for texts with few enough symbols and exclamation marks to train on.

    A model trained on a corpus's noisy documents would assign high probability to noise.
    """
    text = null_to_empty("text")
    return _CHARS_PER_SYMBOL * F.regexp_count(text, F.lit(f"[!{SYMBOLS}]")) <= F.length(
        text
    )


def measure_quality(documents: DataFrame, model: KneserNey) -> DataFrame:
    """Compute and materialize surface counts and perplexity for each ``doc_id, lang, text`` row.

    Returns ``doc_id``, ``lang``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words in
    repeated windows of ``REPEAT_WINDOW`` words), ``log_perplexity`` (base 10, over the words and
    the end-of-text token) and its ``standard_error``. All counts are zero for null or empty text.
    """

    def compute_metrics(chunks: Iterator[Chunk]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            surprisal = -model.log_probabilities(chunk)
            num_tokens = token_counts(chunk)
            mean = np.add.reduceat(surprisal, chunk["starts"]) / num_tokens
            variance = (
                np.add.reduceat(surprisal**2, chunk["starts"]) / num_tokens - mean**2
            )
            yield pa.record_batch(
                {name: chunk["rows"][name] for name in ("doc_id", "lang")}
                | {name: chunk[name] for name in _SURFACE_COLUMNS}
                | {
                    "log_perplexity": mean,
                    "standard_error": np.sqrt(variance.clip(0) / num_tokens),
                }
            )

    columns = [
        documents.select("doc_id", "lang").schema.toDDL(),
        *(f"{n} long" for n in _SURFACE_COLUMNS),
    ]
    schema = ", ".join([*columns, "log_perplexity double", "standard_error double"])
    chunks = tokenize_into_chunks(
        documents, ["doc_id", "lang"], lower=False, describe=_compute_surface_counts
    )
    return materialize(with_counts(chunks, model).to_rows(compute_metrics, schema))


def compute_perplexity_bands(
    metrics: DataFrame, *, upper_factor: float = 3.0, lower_power: float = 0.2
) -> DataFrame:
    """Compute ``lang, min_perplexity, max_perplexity`` from documents passing the surface checks.

    A model trained on the corpus gives duplicated texts much lower perplexity, and duplicates may
    dominate a language. The reference perplexity is therefore a high quantile, not the median,
    computed from histograms pre-aggregated in each task. The band ranges from
    ``reference ** lower_power``, low enough to keep duplicates, to ``reference * upper_factor``.
    """
    log_reference = F.percentile(F.round("log_perplexity", 3), _REFERENCE_QUANTILE)
    has_few_symbols = _CHARS_PER_SYMBOL * F.col("n_symbols") <= F.col("word_chars")
    return (
        metrics.filter(has_few_symbols & ~_fails_surface_rules())
        .groupBy("lang")
        .agg(
            F.pow(10.0, log_reference * lower_power).alias("min_perplexity"),
            (F.pow(10.0, log_reference) * upper_factor).alias("max_perplexity"),
        )
    )


def apply_quality_rules(
    metrics: DataFrame, bands: DataFrame, *, z_threshold: float = 2.0
) -> DataFrame:
    """Add ``base_failed``, ``perplexity``, the language's perplexity band and the ``kept`` flag.

    ``base_failed`` flags documents with fewer than ``MIN_WORDS`` words or more than
    ``MAX_REPEATED_PERCENT`` percent repeated words. Other documents are kept unless they are more
    than ``z_threshold`` standard errors outside the band, which avoids rejecting short texts with a
    few rare words. Languages without a band skip the perplexity check.
    """
    band_lookup = LookupTable.stored(
        bands.withColumn("language", null_safe_join_key("lang")).drop("lang")
    )
    joined = band_lookup.join(
        metrics.withColumn("language", null_safe_join_key("lang")), ["language"], "left"
    )
    log_perplexity = F.col("log_perplexity")
    margin = z_threshold * F.col("standard_error")
    too_low = F.pow(10.0, log_perplexity + margin) < F.col("min_perplexity")
    too_high = F.pow(10.0, log_perplexity - margin) > F.col("max_perplexity")
    return joined.drop("language").withColumns(
        {
            "perplexity": F.pow(10.0, log_perplexity),
            "base_failed": _fails_surface_rules(),
            "kept": ~_fails_surface_rules() & ~(too_low | too_high).eqNullSafe(True),
        }
    )


def _fails_surface_rules() -> Column:
    num_words = F.col("n_words")
    return (num_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * num_words
    )


def _compute_surface_counts(texts: pa.Array, words: TokenizedTexts) -> Chunk:
    raw_texts = as_bytes(texts)
    symbols = SYMBOLS.encode()
    return {
        "n_words": words.lengths,
        "word_chars": words.sum_by_text(
            pc.utf8_length(words.distinct).to_numpy()[words.codes]
        ),
        "n_symbols": np.int64(
            [len(text) - len(text.translate(None, symbols)) for text in raw_texts]
        ),
        "n_dup_lines": np.int64([_count_duplicate_lines(text) for text in raw_texts]),
        "n_repeat_words": words.sum_by_text(_repeated_window_mask(words)),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _find_candidate_windows(codes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Return start offsets of windows that may repeat in their text. One hash sort prunes most."""
    hashes = owners[: 1 - REPEAT_WINDOW].astype(np.uint64)
    codes = codes.astype(np.uint64)
    for offset in range(REPEAT_WINDOW):
        hashes *= _HASH_MULTIPLIER
        hashes += codes[offset : offset + len(hashes)]
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = np.unique(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    return np.flatnonzero(pc.is_in(hashes, pa.array(duplicate_hashes)))


def _repeated_window_mask(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words covered by a window that repeats within its text.

    Candidates are extended one word at a time and dropped as soon as they are unique in their text.
    """
    text_indices = words.owners
    window_starts = _find_candidate_windows(words.codes, text_indices)
    window_starts = window_starts[
        window_starts + REPEAT_WINDOW <= words.starts[1:][text_indices[window_starts]]
    ]
    group_ids = text_indices[window_starts]
    for offset in range(REPEAT_WINDOW):
        prefix_keys = (
            group_ids * len(words.distinct) + words.codes[window_starts + offset]
        )
        _, group_ids, group_sizes = np.unique(
            prefix_keys, return_inverse=True, return_counts=True
        )
        repeated = np.flatnonzero(group_sizes[group_ids] > 1)
        window_starts = window_starts[repeated]
        group_ids = group_ids[repeated]
    mask = np.zeros(len(text_indices), bool)
    for offset in range(REPEAT_WINDOW):
        mask[window_starts + offset] = True
    return mask
