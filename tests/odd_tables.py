"""Small test tables with a high density of edge cases. All data is synthetic."""

import random
from datetime import timedelta

import pyarrow as pa

from tests.support import (
    COMMITS_SCHEMA,
    DOCUMENTS_SCHEMA,
    FORMATS_SCHEMA,
    LOG_LINES_SCHEMA,
    TEXT_RECORD_SCHEMA,
    RAW_RECORD_SCHEMA,
    at,
    table,
)

# The last two IDs sort differently by code point than by UTF-16 code unit.
_EDGE_CASE_IDS = [
    None,
    "",
    "null",
    "a",
    "A",
    " a",
    "x, [y]",
    "é" * 700,
    "k:v",
    "￮",
    "😀",
]
_TEXTS = [
    None,
    "",
    " ",
    "?!",
    " Hi, hi!",
    "3.14 x_y",
    "Café über",
    "a\tb\nc\n",
    "\n",
    "K k",
    "'q' Q",
    "hot",
    "hot hot HOT a",
    "z " * 40,
    "日本 hot 😀",
]
_BYTES = [
    None,
    b"",
    b"k",
    b"K",
    b"\xff",
    b"\xe2\x82",
    b"\xed\xa0\x80",
    b"\xf0\x9f\x98\x80",
    b"\xef\xbf\xbd",
    b"\x00" * 8,
    b"\xff" * 8,
    b"\x80" + b"\x00" * 7,
    b"\x7f" + b"\xff" * 7,
    b"\x01" * 9,
]
_TOPICS = ["notes", "totals", "Totals", "unlisted/topic=1", ""]
_HOUR, _DAY = 3600, 86_400


def generate_edge_case_tables(seed: int = 0) -> dict[str, pa.Table]:
    """Generate all input tables, with up to a few hundred rows each."""
    rng = random.Random(seed)
    sample_org = _ids(rng, "org", 25)
    sample_pkc = _ids(rng, "pkc", 30)
    sample_env = _ids(rng, "env", 8)
    sample_lkc = _ids(rng, "lkc", 30)
    slow_timing = [0, 0, 1e-6, 1, 59, 300, 300, 300.001, 6 * _HOUR], [
        300,
        _DAY,
        _DAY + 1e-6,
        2 * _DAY,
    ]
    fast_timing = [0, 0, 0.001, 0.25, 1, 5], [0.5, 30, 30.000001, 60 * 365 * _DAY]
    link_timestamps = _generate_timestamps(rng, 200, *slow_timing)
    raw_records = [
        (rng.choice(_TOPICS), *row)
        for row in _generate_records(
            rng,
            _generate_timestamps(rng, 300, *slow_timing),
            *[lambda: rng.choice(_BYTES)] * 2,
        )
    ]
    text_records = _generate_records(
        rng,
        _generate_timestamps(rng, 150, *fast_timing),
        sample_org,
        lambda: rng.choice(_TEXTS),
    )
    return {
        "word_stream_in": table(TEXT_RECORD_SCHEMA, text_records),
        "orgs": table(
            TEXT_RECORD_SCHEMA,
            _generate_records(
                rng,
                _generate_timestamps(rng, 200, *slow_timing),
                sample_org,
                sample_pkc,
            )
            + _generate_graph_components(),
        ),
        "org_to_env": table(
            TEXT_RECORD_SCHEMA,
            _generate_records(rng, link_timestamps, sample_org, sample_env),
        ),
        "env_to_lkc": table(
            TEXT_RECORD_SCHEMA,
            _generate_records(rng, link_timestamps, sample_env, sample_lkc),
        ),
        "wire_records": table(
            RAW_RECORD_SCHEMA,
            raw_records + rng.sample(raw_records, 30) + raw_records[:1] * 100,
        ),
        "topic_formats": table(
            FORMATS_SCHEMA, [("notes", "text"), ("totals", "long"), ("gone", "long")]
        ),
        "offset_commits": table(COMMITS_SCHEMA, _generate_commits(rng, raw_records)),
        "client_log_lines": table(LOG_LINES_SCHEMA, _generate_log_lines(rng)),
        "documents": table(
            DOCUMENTS_SCHEMA, [(i, rng.choice([*_TEXTS, "old"])) for i in range(60)]
        ),
    }


def _ids(rng, prefix, count):
    """Return a skewed ID sampler in which one hot key accounts for a third of the samples."""
    pool = _EDGE_CASE_IDS + [f"{prefix}-{i}" for i in range(count)]
    return lambda: f"{prefix}-hot" if rng.random() < 1 / 3 else rng.choice(pool)


def _generate_timestamps(rng, count, steps, delays):
    now, timestamps = at(0), []
    for _ in range(count):
        now += timedelta(seconds=rng.choice(steps))
        timestamps.append(
            now - timedelta(seconds=rng.choice(delays) if rng.random() < 0.2 else 0)
        )
    return timestamps


def _generate_records(rng, timestamps, sample_key, sample_value):
    offsets, rows = {0: -1, 1: 2**32, 5: 70}, []
    for ts in timestamps:
        partition = rng.choice([0, 0, 0, 1, 1, 5])
        content = ts, sample_key(), sample_value()
        for _ in range(2 if rng.random() < 0.1 else 1):
            offsets[partition] += rng.choice([1, 1, 1, 4, 10**7])
            rows.append((partition, offsets[partition], *content))
    rng.shuffle(rows)
    return rows


def _generate_graph_components():
    """Generate a long chain linked to the hot pkc, an isolated chain, and two pkcs sharing one org."""
    edges = [
        ("near-0", "pkc-hot"),
        ("twin", "twin-a"),
        ("twin", "twin-b"),
        ("lone", "lone"),
    ]
    for prefix in ("near", "far"):
        edges += [
            (f"{prefix}-{i}", f"{prefix}-{i + step}")
            for i in range(9)
            for step in (0, 1)
        ]
    return [(9, offset, at(offset), *edge) for offset, edge in enumerate(edges)]


def _generate_commits(rng, raw_records):
    rows = [("idle", "gone", 0, 5, at(0)), ("g", "notes", 77, 5, at(9 * _DAY))]
    for topic, partition, offset, ts, *_ in rng.sample(raw_records, 70):
        for _ in range(rng.choice([1, 1, 2])):
            delay = timedelta(seconds=rng.choice([-5, 0, 0.0005, _DAY]))
            group = rng.choice(["g", "G", ""])
            rows.append(
                (group, topic, partition, offset + rng.randrange(3), ts + delay)
            )
    return rows + rows[-5:]


def _generate_log_lines(rng):
    rows = [
        (4, 1, "no header at all"),
        (5, 1, None),
        (6, 2, _header(rng, 0, "Only this")),
    ]
    for run_id, num_events in [(2**40, 260), (-1, 60), (0, 40), (3, 25)]:
        lines = ["\tat the end of a lost event"]
        elapsed = 0
        for _ in range(num_events):
            elapsed = max(0, elapsed + rng.choice([0, 0, 7, 900, 20_000, -3]))
            message, *continuation_lines = _generate_log_event(rng)
            lines += [_header(rng, elapsed, message), *continuation_lines]
        for line_no, text in enumerate(lines, 1):
            text = rng.choices([text, None, text[: len(text) * 9 // 10]], [94, 2, 4])[0]
            rows += [(run_id, line_no, text)] * rng.choices([1, 2, 0], [90, 7, 3])[0]
    rng.shuffle(rows)
    return rows


def _header(rng, elapsed, message):
    level = rng.choice(
        ["INFO"] * 12 + ["TRACE", "WARN", "WARN", "ERROR", "FATAL", "info"]
    )
    timestamp = rng.choice(
        ["2026-03-08T02:30:07,042"] * 4
        + [
            "2026-02-30T00:00:00,000",
            "2026-03-02T23:59:60,000",
            "2026-03-02T25:00:00,000",
        ]
    )
    logger = rng.choice(["bus.ClassicConsumer", "bus.classic", ""])
    thread = rng.choice(["reader-1", "reader-2", "reader-3", "[odd] one", ""])
    prefix = rng.choice(
        ["", "[Consumer clientId=c, groupId=g] "] * 5
        + [
            "[Producer clientId=p] ",
            "[Consumer clientId=, groupId=] ",
            "[Consumer clientId=c] ",
        ]
    )
    return f"{level}\t{timestamp}\t{elapsed}\t{logger}\t[{thread}]\t{prefix}{message}"


def _generate_log_event(rng):
    partition_names = [
        "t-0",
        "t-1",
        "t-01",
        "T-1",
        "a-b.c-2",
        "t-",
        "-1",
        " t-3",
        "t-1,t-2",
        f"t-{10**18}",
    ]
    partition_list = ", ".join(
        rng.choices(partition_names, [6, 6, 1, 3, 3, 1, 1, 1, 1, 1], k=rng.randrange(5))
    )
    partition = rng.choice(partition_names[:6])
    member = rng.choice(["m1", "M1", "m-2.x", "reader-1", "not one"])
    member_line = f"\tMember:   {member}"
    added_line = f"\tAdded partitions (assigned - owned): [{partition_list}]"
    reconcile_message = "Reconciling assignment with local epoch 1"
    offset_message = (
        f"Setting offset for partition {partition} to the committed offset"
        f" FetchPosition{{offset={rng.choice([0, 5, 9, 2**40])}, leader=none}}"
    )
    state = rng.choice(["STEADY", "NOT_YET", "lower"])
    return rng.choice(
        [
            ["Subscribed to topic(s): t"],
            ["Subscribed to topic(s): t", "", member_line, added_line],
            [f"Adding newly assigned partitions: {partition_list}"],
            [f"Adding newly assigned partitions: {partition_list}", "t-7"],
            [reconcile_message, member_line, "\tOther: []", added_line, ""],
            [reconcile_message, added_line, member_line, "\tMember: second"],
            [reconcile_message, member_line],
            [f"Revoke previously assigned partitions {partition_list}"],
            [f"Revoking previously assigned partitions {partition_list}"],
            [
                f"Slow after 'Revoking previously assigned partitions {partition_list}'\ttook=3"
            ],
            [f"Member {member} with epoch 3 transitioned from OLD to {state}."],
            [offset_message],
            [offset_message],
            [offset_message],
        ]
    )
