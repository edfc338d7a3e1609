"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
import re
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import functions as F

from keyloom import settings
from keyloom.llm.ngrams import counting
from keyloom.llm.ngrams.chunks import MAPPED_BYTES

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
PAGES_SCHEMA = "page_id long, url string, html string"

# Column names the operators use internally, plus one that looks like a nested struct field.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "words",
        "first",
        "count",
        "place",
        "shard",
        "fingerprint",
        "spans",
        "chance",
    ),
    *("score", "weight", "copies", "sha1", "payload", "p", "language", "a.b"),
)


def generate_text(seed: int, num_words: int, vocab_size: int = 400) -> str:
    """Generate random words from a long-tailed distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def edge_case_texts() -> list[tuple]:
    """Return ``(id, text)`` rows with nulls, blanks, non-ASCII text, long text and duplicates."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "One"),
        (904, "ÉCOLE École İstanbul 東京 都 😀 a_b\x00c\x1fd"),
        (905, generate_text(905, 60_000)),
        (906, generate_text(906, 40)),
        (906, generate_text(906, 40)),
        (907, generate_text(907, 30)),
        (907, generate_text(1907, 30)),
        (None, generate_text(908, 25)),
        (None, None),
        (-5, generate_text(909, 25)),
    ]


def documents(spark, rows, partitions: int = 3):
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])``, adding conflicting columns."""
    padded = [(*row, None, None)[:4] for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(padded, DOCUMENTS_SCHEMA).repartition(partitions)
    )


def pages(spark, rows, partitions: int = 3):
    """Build a DataFrame from ``(page_id, url, html)``, adding conflicting columns."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA).repartition(partitions)
    )


def with_conflicting_columns(rows):
    return rows.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


@contextmanager
def ngram_plans(spark, plans: str):
    """Use the default plans (``usual``) or force relays and shuffle lookups (``largest``)."""
    if plans == "usual":
        yield
        return
    limits = {MAPPED_BYTES: 0, "spark.sql.execution.arrow.maxRecordsPerBatch": 5}
    with settings.overridden(spark, limits), patch.object(counting, "MAX_FAN_OUT", 4):
        yield


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def plan_of(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(rows) -> None:
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plan_of(rows)
    )
