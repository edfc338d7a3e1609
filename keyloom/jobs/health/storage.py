"""What a job's earlier starts have left behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.sources.files import Folder
from keyloom.sources.stored import StoredTable
from keyloom.streaming.state import state_path


def run_obsolete_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """List a job's state directories that no future run will read, for a retention policy.

    A running job cleans up its own superseded state, but never state written by previous runs.
    The listed directories are safe to delete at any time. This job is read-only.
    """
    names = Folder(spark, state_path(checkpoint, "")).children()
    tables = (
        StoredTable(spark, state_path(checkpoint, name), "unread int") for name in names
    )
    paths = [
        f"{table.path}/{segment.name}"
        for table in tables
        for segment in table.obsolete()
    ]
    sizes = [(path, Folder(spark, path).size()) for path in paths]
    return spark.createDataFrame(sizes, "folder string, bytes bigint")
