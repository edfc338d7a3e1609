"""Queries that run each corpus operator with default parameters on a data directory's tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom import settings
from keyloom.llm import (
    decontamination,
    lm_scoring,
    mixing,
    quality,
    simhash,
    toxicity,
    warc,
)
from keyloom.llm.licenses import scan_licenses
from keyloom.llm.main_text import extract_main_text
from keyloom.llm.ngrams.kneser_ney import train_kneser_ney
from keyloom.llm.token_files import (
    bundled_tokenizer_path,
    read_token_files,
    write_token_files,
)
from keyloom.sources.tables import repartition_for_parallelism, table_path
from keyloom.sources.workspace import new_work_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
FOLDS, HELD_OUT_FOLD = 5, 1

# Just under twice the slice size a task processes. Both the JVM and Python hold each batch.
ARROW_BATCH_BYTES = 7_500_000


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read all columns of the ``documents``, ``pages``, ``labels`` or ``benchmark`` table.

    Sets an Arrow batch size suited to long texts unless the session already configures one.
    """
    settings.set_default_conf(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES
    )
    df = spark.read.parquet(table_path(data_dir, table_name))
    return (
        repartition_for_parallelism(df) if table_name in ("documents", "pages") else df
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    report = simhash.find_near_duplicates(read_corpus_table(spark, data_dir))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return report.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with benchmark passages and a digest of the item ids."""
    report = decontamination.find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability per toxicity category and whether it is rejected."""
    documents = read_corpus_table(spark, data_dir)
    chain = train_chain_from_labels(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    return toxicity.score_toxicity(documents, chain)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model with one fold held out."""
    documents = read_corpus_table(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    model = lm_scoring.train_language_model(
        documents.filter(~is_held_out), new_work_dir(spark, "trie")
    )
    return lm_scoring.score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.total).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and return the records read back from them."""
    output_dir = new_work_dir(spark, "warc")
    warc.write_warc(read_corpus_table(spark, data_dir, "pages"), output_dir)
    return warc.read_warc(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each document's offset and checksum."""
    return round_trip_token_files(read_corpus_table(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's surface counts, perplexity and quality filter result."""
    documents = read_corpus_table(spark, data_dir)
    model = train_kneser_ney(
        documents, new_work_dir(spark, "kneser-ney"), where=quality.is_prose()
    )
    metrics = quality.measure_quality(documents, model)
    return quality.apply_quality_rules(
        metrics, quality.compute_perplexity_bands(metrics)
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(
            "base_failed",
            "kept",
            "lang",
            "perplexity",
            "min_perplexity",
            "max_perplexity",
        ),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions by name (the *base* columns) and all matches."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir))
    return scanned.withColumn(
        "named", F.filter("matches", lambda m: m["is_mention"])
    ).select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min("named.first_word").alias("first_word"),
        F.array_max("named.first_word").alias("last_word"),
        _join_distinct_labels("named.label").alias("base_labels"),
        _join_distinct_labels("matches.label").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch with each source weighted by the square root of its size."""
    documents = read_corpus_table(spark, data_dir)
    return mixing.mix_sources(documents, mixing.compute_sampling_rates(documents))


def train_chain_from_labels(
    documents: DataFrame, labels: DataFrame
) -> toxicity.ClassifierChain:
    """Train a classifier chain for all categories from a table with only the ``toxic`` label."""
    examples = toxicity.sample_labelled_examples(
        documents, labels.select("doc_id", "toxic")
    )
    return toxicity.train_chain(toxicity.with_category_labels(examples))


def round_trip_token_files(
    documents: DataFrame, *, keep_order: bool = False
) -> DataFrame:
    """Write token files to a new shared directory and read them back.

    Returns ``doc_id, start, n_tokens, ids_crc32``.
    """
    spark = documents.sparkSession
    output_dir = new_work_dir(spark, "tokens")
    tokenizer_path = bundled_tokenizer_path(TOKENIZER_FILE)
    write_token_files(
        documents,
        output_dir,
        tokenizer_path,
        end_id=EOS_TOKEN_ID,
        keep_order=keep_order,
    )
    tokenized = read_token_files(spark, output_dir, packed=True)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _join_distinct_labels(labels_col: str) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels_col)), ",")
