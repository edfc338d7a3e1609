"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_to_empty(name: str) -> Column:
    """Replace nulls in a text column with empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged.

    ``translate`` is many times slower than ``lower``, so it is only used for non-ASCII text.
    """
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def null_safe_join_key(name: str) -> Column:
    """Encode a column as a non-null string join key so that nulls match each other."""
    return F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit(""))


def document_key() -> Column:
    """Build a key from the ID and text hash to distinguish documents with null or duplicate IDs."""
    return F.concat_ws(":", F.col("doc_id"), F.hex(F.xxhash64(null_to_empty("text"))))


def wrap_in_struct(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct to avoid name collisions with ``extra_columns``."""
    return df.select(
        F.struct("*").alias("row"),
        *(c.alias(name) for name, c in extra_columns.items()),
    )
