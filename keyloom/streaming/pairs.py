"""Inverted index state: the distinct key-value pairs seen in a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.lists import first_seen, collect_ordered_lists, list_versions
from keyloom.operators.records import POSITION_TYPE
from keyloom.streaming.state import open_state_table


class SeenPairs:
    """Stores distinct key-value pairs in arrival order.

    Pairs are never evicted or reordered, so each key's list is append-only. Records within a
    micro-batch are ordered by time, so time-ordered input produces the same lists regardless of
    batch boundaries.
    """

    def __init__(self, spark: SparkSession, checkpoint: str, key: str, value: str):
        schema = f"{key} string, {value} string, arrival bigint, first {POSITION_TYPE}"
        self._table = open_state_table(spark, checkpoint, "pairs", schema, key)
        self._key = key
        self._value = value

    def add(self, batch: DataFrame, write_id: str) -> DataFrame:
        """Store and return the previously unseen pairs in a micro-batch."""
        self._table.compact()
        prior_segments = self._table.segments(before=write_id)
        pairs = first_seen(batch, self._key, self._value)
        new_pairs = self._table.unknown(
            pairs, [self._key, self._value], before=write_id
        )
        arrival_seq = F.lit(prior_segments[-1].number if prior_segments else 0)
        return self._table.append(
            new_pairs.withColumn("arrival", arrival_seq), write_id
        )

    def grow_lists(self, batch: DataFrame, write_id: str) -> DataFrame:
        """Add a micro-batch and return the key and ``list_size, values, ts`` after each new pair."""
        new_pairs = self.add(batch, write_id)
        existing_pairs = self._table.read(
            before=write_id, matching=new_pairs.select(self._key).distinct()
        )
        pairs = (
            existing_pairs.withColumn("known", F.lit(True))
            .unionByName(new_pairs, allowMissingColumns=True)
            .withColumn("first", F.struct("arrival", "first.*"))
        )
        lists = collect_ordered_lists(
            pairs, self._key, self._value, F.count("known").alias("known")
        )
        versions = list_versions(lists, self._key, published=F.col("known"))
        return versions.withColumn("ts", F.col("first.ts")).drop("first")
