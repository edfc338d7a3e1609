"""Batch and streaming reads of plain Parquet tables, always with an explicit schema."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom import settings
from keyloom.sources import schemas
from keyloom.sources.files import Folder, count_files

ID_TOPICS = ("orgs", "org_to_env", "env_to_lkc")
TEXT_TOPICS = ("word_stream_in", *ID_TOPICS)
SOURCE_FILE = "_source_file"

_TIMESTAMP_TYPE_CONF = "spark.sql.parquet.outputTimestampType"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, either a Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that Catalyst optimizes out of joins and unions."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).limit(0)


def read_table(
    spark: SparkSession, path: str, schema: str, *, spread: bool = False
) -> DataFrame:
    """Validate a table against ``schema`` and read the declared columns.

    Use ``spread`` when per-row processing is expensive: a table with too few row groups to keep
    the cores busy is repartitioned first. Larger tables are left unchanged.
    """
    df = spark.read.schema(schema).parquet(path)
    _validate_and_count_files(df, path, schema)
    df = df.select(StructType.fromDDL(schema).names)
    return repartition_for_parallelism(df) if spread else df


def stream_table(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    spread: bool = False,
    files_per_batch: int | None = None,
    uncut: bool = False,
) -> DataFrame:
    """Read a table like :func:`read_table`, but as a stream that also picks up new files.

    Rows in files are unordered, so order-dependent jobs set ``uncut`` to read all available files
    in one micro-batch. If a files-per-batch limit is also set, a ``SOURCE_FILE`` column is added,
    which :mod:`keyloom.streaming.order` uses to size its own ordered loads instead.
    """
    static_df = spark.read.schema(schema).parquet(path)
    num_files = _validate_and_count_files(static_df, path, schema)
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    columns = StructType.fromDDL(schema).names
    limit = files_per_batch or spark.conf.get(settings.FILES_PER_BATCH, None)
    if limit and uncut:
        columns.append(F.xxhash64("_metadata.file_path").alias(SOURCE_FILE))
    elif limit:
        reader = reader.option("maxFilesPerTrigger", limit)
    df = reader.parquet(
        _to_glob_pattern(path) if Folder(spark, path).is_file() else path
    )
    df = df.select(columns)
    return (
        _repartition_to_default_parallelism(df)
        if spread and _is_underpartitioned(static_df, num_files)
        else df
    )


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file-backed DataFrame if it has too few row groups for the available cores."""
    return (
        _repartition_to_default_parallelism(df)
        if _is_underpartitioned(df, count_files(df))
        else df
    )


def read_records(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a table of text records from ``data_dir``."""
    return read_table(
        spark, table_path(data_dir, name), schemas.TEXT_RECORDS, spread=spread
    )


def read_topics(
    spark: SparkSession, data_dir: str, names: Sequence[str] = TEXT_TOPICS
) -> DataFrame:
    """Union several text record tables, adding the source table name as ``topic``."""
    topic_dfs = [
        read_records(spark, data_dir, name).withColumn("topic", F.lit(name))
        for name in names
    ]
    return reduce(DataFrame.union, topic_dfs)


def write_parquet(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Append rows to a Parquet directory.

    Defaults the session's Parquet timestamp type to ``TIMESTAMP_MICROS`` so scans can skip files.
    """
    settings.set_default_conf(df.sparkSession, _TIMESTAMP_TYPE_CONF, "TIMESTAMP_MICROS")
    df.write.mode("append").partitionBy(*partition_cols).parquet(path)


def _validate_and_count_files(df: DataFrame, path: str, schema: str) -> int:
    num_files = count_files(df)
    if num_files:
        schemas.require_schema(df.sparkSession.read.parquet(path).schema, schema, path)
    return num_files


def _to_glob_pattern(file_path: str) -> str:
    """Build a glob matching one file, as the file source only accepts directories and globs."""
    parent_dir, sep, name = file_path.rpartition("/")
    return parent_dir + sep + "{" + re.sub(r"([\\,{}\[\]*?])", r"\\\1", name) + "}"


def _is_underpartitioned(df: DataFrame, num_files: int) -> bool:
    min_partitions = df.sparkSession.sparkContext.defaultParallelism // 2
    return (
        0 < num_files < min_partitions
        and df.select(F.spark_partition_id()).distinct().count() < min_partitions
    )


def _repartition_to_default_parallelism(df: DataFrame) -> DataFrame:
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
