"""Inactive sender detection, using a processor that scans its state store on stream-time ticks."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from keyloom.functions.times import SECOND, micros
from keyloom.operators.processors import Record
from keyloom.operators.ticks import Store, TickingProcessor
from keyloom.plans.shipping import register_pickle_by_value
from keyloom.sources.tables import table_path
from keyloom.sources.topics import stream_records
from keyloom.sources.workspace import new_work_dir
from keyloom.streaming.processing import process_stream_with_ticks

register_pickle_by_value(__name__)


class SilenceDetector(TickingProcessor):
    """Counts records per sender, and emits and evicts senders after an inactivity timeout."""

    store_name = "senders"
    entry_schema = "records bigint, last_micros bigint"
    output_schema = "msg_key string, records bigint, last_ts timestamp"

    def __init__(self, silence_micros: int):
        self._silence_micros = silence_micros

    def process(self, record: Record, store: Store) -> None:
        """Update the sender's record count and latest timestamp. Skip records with a null key."""
        if record.key is not None:
            entry = store.setdefault(
                record.key, {"records": 0, "last_micros": record.micros}
            )
            entry["records"] += 1
            entry["last_micros"] = max(entry["last_micros"], record.micros)

    def on_tick(self, stream_micros: int, store: Store) -> Iterator[tuple]:
        """Emit and evict senders whose latest record is older than the inactivity timeout."""
        cutoff = stream_micros - self._silence_micros
        for sender in [
            sender for sender, entry in store.items() if entry["last_micros"] < cutoff
        ]:
            entry = store.pop(sender)
            yield sender, entry["records"], entry["last_micros"]


def run_silence_reports(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    silence: timedelta = 10 * SECOND,
    interval: timedelta = SECOND,
) -> DataFrame:
    """Publish each sender that has been inactive in a partition for longer than ``silence``.

    Each partition is checked once per ``interval`` of its stream time. A sender's count restarts
    if it becomes active again. Returns all reports published so far.
    """
    records = stream_records(spark, source, uncut=True)
    detector = SilenceDetector(micros(silence))
    return process_stream_with_ticks(records, detector, interval, target, checkpoint)


def process_with_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ``word_stream_in`` senders inactive for over ten seconds, checking every second."""
    work_dir = new_work_dir(spark, "silent_senders")
    source = table_path(data_dir, "word_stream_in")
    return run_silence_reports(
        spark, source, f"{work_dir}/silent", f"{work_dir}/checkpoint"
    )
