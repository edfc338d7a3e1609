"""Materialization of intermediate results, so they are computed once and survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame

from keyloom.sources.files import OwnFolder
from keyloom.sources.tables import write_parquet
from keyloom.sources.workspace import get_shared_dir, new_work_dir

_scoped_folders: ContextVar[list[OwnFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the cluster's shared directory as Parquet and read it back.

    This truncates lineage like ``checkpoint()``, but downstream steps can still prune columns,
    count rows from file footers and plan joins with accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, "step")
    if (scratch_folders := _scoped_folders.get()) is not None:
        scratch_folders.append(OwnFolder(spark, path))
    write_parquet(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, defaulting to the shared directory.

    Use instead of :func:`materialize` when rows are too large for the Parquet reader to load
    thousands per batch.
    """
    shared_dir = get_shared_dir(rows.sparkSession)
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return rows.checkpoint()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete everything that :func:`materialize` wrote within the context.

    Use around steps that persist their results, so a long-running job does not fill the shared
    directory.
    """
    scratch_folders: list[OwnFolder] = []
    token = _scoped_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in scratch_folders:
            folder.remove()
