"""Patterns and column expressions for parsing consumer log lines from ``line_text``."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.evaluation import evaluate_once

SUBSCRIBE = "subscribe"
ASSIGN = "assign"
RECONCILE = "reconcile"
REVOKE = "revoke"
STATE_CHANGE = "state_change"
POSITION = "position"

DETAIL_COLUMNS = ("protocol", "member", "state", "partitions", "committed_offset")

_NUMBER_PATTERN = r"\d{1,18}"
_NAME_PATTERN = r"[\w.-]+"

# A header line: level, local time, elapsed ms, logger and [thread], each followed by a tab, and
# then the message, which may start with a prefix containing the client id and group id.
HEADER_START_PATTERN = r"\A(?:TRACE|DEBUG|INFO|WARN|ERROR|FATAL)\t"
_LOCAL_TIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d,\d{3}"
_HEADER_FIELDS_PATTERN = rf"{HEADER_START_PATTERN}{_LOCAL_TIME_PATTERN}\t{_NUMBER_PATTERN}\t[^\t]*+\t\[[^\t]*\]\t"
_CLIENT_PREFIX_PATTERN = (
    r"\[(?:Consumer clientId=[^,\]]*+, groupId=[^,\]]*+|Producer clientId=[^,\]]*+)\] "
)

# Leading text of each kind of group membership message, after any client prefix.
_EVENT_PREFIXES = {
    SUBSCRIBE: ["Subscribed to topic(s): "],
    ASSIGN: ["Adding newly assigned partitions: "],
    RECONCILE: ["Reconciling assignment with local epoch "],
    REVOKE: [
        "Revoke previously assigned partitions ",
        "Revoking previously assigned partitions ",
    ],
    STATE_CHANGE: ["Member "],
    POSITION: ["Setting offset for partition "],
}

# Patterns that these two event kinds must match in addition to their prefix.
_EVENT_PATTERNS = {
    STATE_CHANGE: (
        rf"\AMember ({_NAME_PATTERN}) with epoch {_NUMBER_PATTERN} transitioned from [A-Z_]+ to ([A-Z_]+)\."
    ),
    POSITION: (
        rf"\ASetting offset for partition ({_NAME_PATTERN}-{_NUMBER_PATTERN})"
        rf" to the committed offset FetchPosition\{{offset=({_NUMBER_PATTERN}),"
    ),
}

# Continuation lines of a reconcile message that contain the member and its added partitions.
_MEMBER_LINE_PATTERN = rf"\A\tMember: +({_NAME_PATTERN})\z"
_ADDED_PARTITIONS_PATTERN = (
    r"(?s)\A\tAdded partitions \(assigned - owned\): +\[(.*)\]\z"
)

# One complete entry in a partition list: topic, hyphen and partition number.
_TOPIC_PARTITION_PATTERN = rf"(?:\A|(?<=, )){_NAME_PATTERN}-{_NUMBER_PATTERN}(?=, |\z)"


def parse_headers(lines: DataFrame) -> DataFrame:
    """Parse header fields into columns, which are null for other lines. Null lines are dropped.

    Adds ``level, local_time, elapsed_ms, logger, thread``, the message's ``prefix`` (or ``''``)
    and the remaining ``body``.
    """
    header = _group(
        F.col("line_text"), f"{_HEADER_FIELDS_PATTERN}(?:{_CLIENT_PREFIX_PATTERN})?", 0
    )
    split_lines = (
        lines.filter("line_text IS NOT NULL")
        .withColumn("_head", evaluate_once(header))
        .withColumn(
            "body", evaluate_once(F.expr("substr(line_text, length(_head) + 1)"))
        )
        .withColumn("_fields", F.split("_head", "\t", 6))
    )
    return split_lines.selectExpr(
        *lines.columns,
        "_fields[0] AS level",
        "_fields[1] AS local_time",
        "bigint(_fields[2]) AS elapsed_ms",
        "_fields[3] AS logger",
        "substr(_fields[4], 2, length(_fields[4]) - 2) AS thread",
        "_fields[5] AS prefix",
        "body",
    )


def is_header() -> Column:
    """Return whether a row from :func:`parse_headers` starts an event."""
    return F.isnotnull("body")


def local_ts() -> Column:
    """Parse a header's local timestamp. Invalid dates and times, including year 0, become null."""
    parsed = F.translate("local_time", ",", ".").try_cast("timestamp_ntz")
    return F.when(~F.col("local_time").startswith("0000"), parsed)


def client_id() -> Column:
    """Extract the client id from a header's prefix, or null if absent."""
    return _group(F.col("prefix"), r"\A\[\w+ clientId=([^,\]]*)")


def group_id() -> Column:
    """Extract the consumer group id from a header's prefix, or null if absent."""
    return _group(F.col("prefix"), r", groupId=([^,\]]*)")


def may_match_kind(kinds: Iterable[str]) -> Column:
    """Return a cheap prefilter on ``line_text`` that every header of these kinds passes."""
    prefixes = [prefix for kind in kinds for prefix in _EVENT_PREFIXES[kind]]
    return reduce(
        operator.or_, (F.col("line_text").contains(prefix) for prefix in prefixes)
    )


def classify_headers(headers: DataFrame) -> DataFrame:
    """Add each header's group event ``kind`` (or null) and its :data:`DETAIL_COLUMNS`.

    A ``RECONCILE`` header counts as an assign if its event has both a member and an added line.
    """
    body = F.col("body")
    kind, partition_list = F.lit(None), F.lit(None)
    for kind_name, prefixes in _EVENT_PREFIXES.items():
        for prefix in prefixes:
            matches = body.startswith(prefix)
            if kind_name in _EVENT_PATTERNS:
                matches &= body.rlike(_EVENT_PATTERNS[kind_name])
            kind = F.when(matches, kind_name).otherwise(kind)
            if kind_name in (ASSIGN, REVOKE):
                partition_list = F.when(
                    matches, F.substr(body, F.lit(len(prefix) + 1))
                ).otherwise(partition_list)

    def extract_field(kind_name: str, group_index: int) -> Column:
        return F.when(
            F.col("kind") == kind_name,
            _group(body, _EVENT_PATTERNS[kind_name], group_index),
        )

    protocol = F.when(F.col("logger").contains("Classic"), "classic").otherwise(
        "consumer"
    )
    return headers.withColumn("kind", evaluate_once(kind)).withColumns(
        {
            "protocol": F.when(F.col("kind") == SUBSCRIBE, protocol),
            "member": F.when(F.col("kind") == ASSIGN, F.col("thread")).otherwise(
                extract_field(STATE_CHANGE, 1)
            ),
            "state": extract_field(STATE_CHANGE, 2),
            "partitions": F.coalesce(extract_field(POSITION, 1), partition_list),
            "committed_offset": extract_field(POSITION, 2).cast("bigint"),
        }
    )


def member_line() -> Column:
    """Extract the member from a reconcile continuation line, or null if absent."""
    return F.when(~is_header(), _group(F.col("line_text"), _MEMBER_LINE_PATTERN))


def added_line() -> Column:
    """Extract the list of added partitions from a reconcile continuation line, or null if absent."""
    return F.when(~is_header(), _group(F.col("line_text"), _ADDED_PARTITIONS_PATTERN))


def parse_topic_partitions(partition_list: Column | str) -> Column:
    """Parse a list like ``a-0, b-c-1`` into distinct ``topic, partition_no``, skipping invalid entries."""

    def parse_entry(entry: Column) -> Column:
        partition_no = F.substring_index(entry, "-", -1)
        topic = F.left(entry, F.length(entry) - F.length(partition_no) - 1)
        return F.struct(
            topic.alias("topic"), partition_no.cast("bigint").alias("partition_no")
        )

    return F.array_distinct(
        F.transform(
            F.regexp_extract_all(partition_list, F.lit(_TOPIC_PARTITION_PATTERN), 0),
            parse_entry,
        )
    )


def _group(text: Column, pattern: str, group_index: int = 1) -> Column:
    """Extract a capture group from the first match. Unlike ``regexp_extract``, null if no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group_index), 0)
