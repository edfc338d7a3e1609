"""Direct file I/O from Spark tasks to storage shared across the cluster.

A location is either a path on a file system mounted on every node or a URI that PyArrow can open.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

MANIFEST = "manifest.json"


def is_mounted(location: str) -> bool:
    """Return whether files at ``location`` can be memory-mapped."""
    return urlsplit(location).scheme in ("", "file")


@contextmanager
def published(location: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``location`` on success.

    Repeated task attempts write identical bytes, so it does not matter which one finishes last.
    """
    filesystem, path = _resolve_filesystem(location)
    directory, _, filename = path.rpartition("/")
    temp_path = f"{directory}/.{filename}.{uuid.uuid4().hex}.tmp"
    filesystem.create_dir(directory)
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def open_input_stream(location: str) -> pa.NativeFile:
    """Open a file for reading as a raw byte stream."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_stream(path, compression=None)


def read_buffer(location: str) -> pa.Buffer:
    """Return a file's contents, memory-mapped if on a mounted file system, otherwise downloaded."""
    filesystem, path = _resolve_filesystem(location)
    with (
        pa.memory_map(path)
        if is_mounted(location)
        else filesystem.open_input_file(path)
    ) as file:
        return file.read_buffer()


def write_arrays(location: str, arrays: Mapping[str, np.ndarray]) -> int:
    """Write named arrays to a single uncompressed Arrow IPC file and return its size in bytes."""
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(a)], a)
            for name, a in arrays.items()
        }
    )
    with published(location) as stream:
        with pa.ipc.new_file(stream, batch.schema) as writer:
            writer.write(batch)
        return stream.tell()


def map_arrays(location: str) -> dict[str, np.ndarray]:
    """Load the arrays written by :func:`write_arrays` as views of the memory-mapped file."""
    batch = pa.ipc.open_file(read_buffer(location)).get_batch(0)
    return {
        name: column.values.to_numpy()
        for name, column in zip(batch.column_names, batch.columns)
    }


def require_uncommitted(directory: str) -> None:
    """Raise ``FileExistsError`` if ``directory`` already contains a committed output."""
    filesystem, path = _resolve_filesystem(f"{directory}/{MANIFEST}")
    if filesystem.get_file_info(path).type != fs.FileType.NotFound:
        raise FileExistsError(f"{directory} already holds a committed output")


def commit(directory: str, entries: list[dict]) -> None:
    """Commit an output by writing its manifest. Readers ignore any files it does not list."""
    with published(f"{directory}/{MANIFEST}") as stream:
        stream.write(json.dumps(entries, indent=1, sort_keys=True).encode())


def read_manifest(directory: str) -> list[dict]:
    """Return the manifest entries of a committed output."""
    with open_input_stream(f"{directory}/{MANIFEST}") as stream:
        return json.loads(stream.read())


def create_manifest_tasks(spark: SparkSession, directory: str) -> DataFrame:
    """Return a DataFrame with one manifest entry per partition, as JSON in the ``entry`` column."""
    entries = pa.array(map(json.dumps, read_manifest(directory)), pa.string())
    table = pa.table(
        {"place": np.arange(len(entries), dtype=np.int32), "entry": entries}
    )
    return spark.createDataFrame(table).repartitionById(max(1, len(entries)), "place")


def iter_manifest_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over the entries that :func:`create_manifest_tasks` assigned to this task."""
    return (
        json.loads(entry) for batch in batches for entry in batch["entry"].to_pylist()
    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if not is_mounted(location):
        return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
    path = location.removeprefix("file://").removeprefix("file:")
    return fs.LocalFileSystem(), os.path.abspath(path)
