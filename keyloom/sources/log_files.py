"""Read a directory of plain-text log files, one per run, as a table of numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.plans.lineage import materialize
from keyloom.plans.skew import lookup_join
from keyloom.sources import schemas
from keyloom.sources.tables import read_table

FILES_SCHEME = "files:"

_NUMBERED_FILE = r"\A(?:run-)?(\d{1,18})(?:\.[A-Za-z]\w*)*\z"


def read_log_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read log lines from a Parquet table, or from the text files in ``files:<directory>``."""
    if location.startswith(FILES_SCHEME):
        return read_log_files(spark, location.removeprefix(FILES_SCHEME))
    return read_table(spark, location, schemas.LOG_LINES, spread=True)


def read_log_files(spark: SparkSession, log_dir: str) -> DataFrame:
    """Return ``run_id, line_no, line_text`` for every line of every file in a directory.

    A file named ``17.log`` or ``run-17.log`` gets run ID 17; any other file name is hashed.
    Multiple files for one run raise ``ValueError``. Large files are read as parallel splits: each
    task numbers its own lines, which are then offset by the line count of the preceding splits.
    """
    file_name = F.col("_metadata.file_name")
    parsed_run_id = F.regexp_extract(file_name, _NUMBERED_FILE, 1).try_cast("bigint")
    lines_df = materialize(
        spark.read.text(log_dir).select(
            F.coalesce(parsed_run_id, F.xxhash64(file_name)).alias("run_id"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("piece"),
            F.monotonically_increasing_id().alias("serial"),
            F.make_valid_utf8("value").alias("line_text"),
        )
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lines_before = F.coalesce(F.sum("lines").over(preceding_window), F.lit(0))
    splits_df = materialize(
        lines_df.groupBy("run_id", "file", "piece")
        .agg(F.min("serial").alias("first"), F.count("*").alias("lines"))
        .withColumn("shift", lines_before - F.col("first") + 1)
    )
    _require_one_file_per_run(splits_df)
    joined_df = lookup_join(
        lines_df, splits_df.select("run_id", "piece", "shift"), ["run_id", "piece"]
    )
    line_no = F.col("serial") + F.col("shift")
    return joined_df.select("run_id", line_no.alias("line_no"), "line_text")


def _require_one_file_per_run(splits_df: DataFrame) -> None:
    files_df = splits_df.groupBy("run_id").agg(
        F.min("file").alias("one"), F.max("file").alias("other")
    )
    if conflict := files_df.filter("one <> other").first():
        raise ValueError(
            f"{conflict.one} and {conflict.other} both stand for run {conflict.run_id}"
        )
