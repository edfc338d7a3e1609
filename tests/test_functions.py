"""Tests for the tokenization, text formatting, binary codec and time column expressions."""

import random
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from keyloom.functions import codecs, text, times


def evaluate(spark, data_type, values, *functions):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    results = df.select([function(F.col("x")) for function in functions]).collect()
    return [row[0] if len(functions) == 1 else tuple(row) for row in results]


def test_words_tokenizes_text(spark):
    expected = {
        "a_value": ["a_value"],
        "Hello, hello!": ["hello", "hello"],
        " hi": ["", "hi"],
        "": [""],
        "!!!": [],
        "\n": [],
        "Café über": ["caf", "ber"],
        "\N{KELVIN SIGN}ey": ["key"],
        "don't 3.14": ["don", "t", "3", "14"],
        " " * 100_000 + "end": ["", "end"],
        None: None,
    }
    assert evaluate(spark, "string", expected, text.words) == list(expected.values())


def test_list_text_does_not_escape_elements(spark):
    arrays = [[], [""], ["a", "b, [c]"], ["a", None]]
    assert evaluate(spark, "array<string>", arrays, text.list_text) == [
        "[]",
        "[]",
        "[a, b, [c]]",
        "[a, null]",
    ]


def test_counts_round_trip_as_big_endian_int64(spark):
    counts = [0, 1, 256, -1, 2**63 - 1, -(2**63)]
    encoded = [count.to_bytes(8, "big", signed=True) for count in counts]
    assert evaluate(spark, "bigint", counts, codecs.encode_count) == encoded
    assert evaluate(spark, "binary", encoded, codecs.decode_count) == counts


def test_encoded_count_must_be_null_or_eight_bytes(spark):
    values = [None, b"", b"\x01" * 7, b"\x01" * 9]
    assert evaluate(spark, "binary", values, codecs.is_count, codecs.decode_count) == [
        (True, None),
        *[(False, None)] * 3,
    ]


def test_invalid_utf8_replacement_matches_python(spark):
    # Generate deliberately malformed sequences from the boundaries of the UTF-8 byte ranges.
    boundary_bytes = bytes.fromhex("00417f808f909fa0bdbfc0c2dfe0e1edeff0f1f4f5ff")
    rng = random.Random(0)
    values = [
        bytes(rng.choices(boundary_bytes, k=rng.randrange(7))) for _ in range(5000)
    ]
    expected_texts = [value.decode(errors="replace") for value in values]
    assert evaluate(spark, "binary", values, codecs.decode_text, codecs.is_text) == [
        (decoded, decoded.encode() == value)
        for decoded, value in zip(expected_texts, values)
    ]


def test_utc_day_floors_timestamps_before_and_after_epoch(spark):
    timestamps = [
        datetime(2026, 3, 2, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
    ]
    assert evaluate(spark, "timestamp", timestamps, times.utc_day) == [
        date(2026, 3, 2),
        date(1969, 12, 31),
    ]


@pytest.mark.parametrize("length", [timedelta(0), timedelta(seconds=-1)])
def test_slot_rejects_non_positive_interval(spark, length):
    with pytest.raises(ValueError):
        times.slot("ts", length)
