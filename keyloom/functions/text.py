"""Word tokenization and text formatting of records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a run of ASCII word characters. Also matches the empty string at the start of the input
# if the input is empty or has leading separators followed by a word.
WORD_PATTERN = r"\w+|\A(?=\z|\W++\w)"

# Consumer output format for a single record: topic, key and value.
DISPLAY_FORMAT = "Consumed message from topic %s: key = %s value = %s"


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words, preserving order and duplicates.

    A word is a maximal run of ``a-z``, ``0-9`` and ``_``. As with splitting on separators,
    leading separators produce one empty token and trailing separators produce none:
    ``" Hi, hi!"`` gives ``["", "hi", "hi"]``, ``""`` gives ``[""]`` and ``"?!"`` gives ``[]``.
    """
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def list_text(values: Column | str) -> Column:
    """Format an array as ``[a, b]``. Values are not escaped, so use this for display only."""
    return F.concat(F.lit("["), F.array_join(values, ", ", "null"), F.lit("]"))


def display_line(topic: Column | str, key: Column | str, value: Column | str) -> Column:
    """Format a consumed record as a single line. Nulls are rendered as ``null``."""
    return F.format_string(DISPLAY_FORMAT, topic, key, value)
