"""Hash partitioning of keys within a topic directory."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def partition_for_key(key: Column | str, num_partitions: Column | int) -> Column:
    """Return the zero-based partition ID, determined only by the key and the partition count."""
    return F.pmod(F.xxhash64(key), F.lit(num_partitions))
