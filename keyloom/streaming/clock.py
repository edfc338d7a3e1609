"""Per-partition stream time, persisted across micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.stream_time import with_stream_time
from keyloom.streaming.state import open_state_table


class StreamClock:
    """Tracks the maximum ``ts`` seen per key. ``key_schema`` declares the key columns as DDL."""

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        key_schema: str = "partition_id bigint",
    ):
        self._table = open_state_table(
            spark, checkpoint, "clock", f"{key_schema}, stream_ts timestamp"
        )
        self._keys = self._table.schema.names[:-1]

    def before(self, write_id: str) -> DataFrame:
        """Return the stream times at the start of a micro-batch."""
        return self._table.read(before=write_id)

    def stamp(self, batch: DataFrame, write_id: str) -> DataFrame:
        """Add ``stream_ts``, the stream time just before each record in the micro-batch."""
        return with_stream_time(batch, self._keys, self.before(write_id))

    def advance(self, batch: DataFrame, write_id: str) -> DataFrame:
        """Save and return the stream times at the end of a micro-batch."""
        event_times = batch.select(*self._keys, F.col("ts").alias("stream_ts"))
        grouped = event_times.unionByName(self.before(write_id)).groupBy(self._keys)
        return self._table.replace(
            grouped.agg(F.max("stream_ts").alias("stream_ts")), write_id
        )
