"""Record and word counts. Partial aggregation before every shuffle keeps hot keys cheap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.text import words
from keyloom.operators.records import TIME_ORDER, split_words
from keyloom.plans.ordered import OrderedGroups, row_no

# Fraction of records sampled to detect high-frequency words.
_PLANNING_SAMPLE_RATE = 0.02


def count_words(df: DataFrame, *keys: str, text: str = "msg_value") -> DataFrame:
    """Compute ``word_count`` per ``word`` and any additional keys, for batch or streaming input."""
    return (
        split_words(df, text)
        .groupBy(*keys, "word")
        .agg(F.count("*").alias("word_count"))
    )


def count_words_and_documents(df: DataFrame, text: str) -> DataFrame:
    """Compute total occurrences (``word_count``) and document frequency (``doc_count``) per word.

    Each row emits its distinct words followed by all its words, which avoids a shuffle by row.
    """
    tokenized = df.select(words(text).alias("all")).select(
        "all", F.array_distinct("all").alias("distinct")
    )
    exploded = tokenized.select(
        F.array_size("distinct").alias("distinct_words"),
        F.posexplode(F.concat("distinct", "all")).alias("place", "word"),
    )
    return exploded.groupBy("word").agg(
        F.count_if(F.col("place") >= F.col("distinct_words")).alias("word_count"),
        F.count_if(F.col("place") < F.col("distinct_words")).alias("doc_count"),
    )


def running_word_counts(records: DataFrame) -> DataFrame:
    """Return one row per word occurrence, with the word's running count in time order."""
    sampled = split_words(records.sample(_PLANNING_SAMPLE_RATE, seed=0))
    groups = OrderedGroups(sampled, ["word"], TIME_ORDER, rate=_PLANNING_SAMPLE_RATE)
    occurrences = split_words(records).select("word", *TIME_ORDER)
    return groups.scan(occurrences, word_count=row_no()).select(
        "word", "word_count", *TIME_ORDER
    )
