"""Pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the data directory containing the ``documents``, ``labels`` and ``benchmark`` tables.
Every stage except the last preserves the columns of ``docs``. Edge-case rows are handled as
described in :mod:`keyloom.llm`, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm import decontamination, mixing, simhash, toxicity
from keyloom.llm.queries import (
    train_chain_from_labels,
    read_corpus_table,
    round_trip_token_files,
)
from keyloom.plans.lineage import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a filter chain trained on the labelled data. Keep null texts."""
    training_tables = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return toxicity.drop_toxic(docs, train_chain_from_labels(*training_tables))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster. Null, empty and blank texts form a single cluster."""
    return simhash.drop_near_duplicates(docs, simhash.find_near_duplicates(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Keep null texts."""
    report = decontamination.find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, report)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents by source weight. Null is treated as a separate source."""
    rows = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    return mixing.mix_sources(rows, mixing.compute_sampling_rates(docs)).select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including repeats, to token files in mixture order and read them back.

    A null or empty text is encoded as just the end-of-document token ID.
    """
    return round_trip_token_files(docs, keep_order=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
