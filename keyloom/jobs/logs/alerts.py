"""Running counts of the warnings and errors in a fleet's logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.jobs.logs import layout
from keyloom.sources import schemas
from keyloom.sources.stored import StoredTable
from keyloom.sources.tables import stream_table, table_path
from keyloom.sources.workspace import new_work_dir
from keyloom.streaming.runner import run_foreach_batch
from keyloom.streaming.state import RunningAggregates, open_state_table

_ALERT_PREFIX_PATTERN = r"\A(?:WARN|ERROR|FATAL)\t"
_SOURCE_SCHEMA = "group_id string, level string, logger string"
_SOURCE_RUN_SCHEMA = f"{_SOURCE_SCHEMA}, run_id bigint"


def run_alert_counts(
    spark: SparkSession, source: str, target: str, checkpoint: str
) -> DataFrame:
    """Maintain warning and error counts, and distinct run counts, per group, level and logger.

    Lines may arrive in any order. Each alert is stored in state so that rows are deduplicated
    across micro-batches.
    """
    aggregates = {name: F.sum(name) for name in ("event_count", "run_count")}
    counts = RunningAggregates(
        spark,
        target,
        f"{_SOURCE_SCHEMA}, event_count bigint, run_count bigint",
        aggregates,
    )
    line_schema = f"{_SOURCE_RUN_SCHEMA}, line_no bigint"
    seen_lines = open_state_table(spark, checkpoint, "lines", line_schema, "run_id")
    seen_runs = open_state_table(
        spark, checkpoint, "runs", _SOURCE_RUN_SCHEMA, "run_id"
    )

    def append_new_rows(state: StoredTable, df: DataFrame, write_id: str) -> DataFrame:
        state.compact()
        distinct_rows = df.select(state.schema.names).distinct()
        return state.append(
            state.unknown(distinct_rows, distinct_rows.columns, before=write_id),
            write_id,
        )

    def process_batch(batch: DataFrame, write_id: str) -> None:
        new_lines = append_new_rows(seen_lines, batch, write_id)
        new_runs = append_new_rows(seen_runs, new_lines, write_id)
        increments = (
            new_lines.unionByName(new_runs, allowMissingColumns=True)
            .groupBy(counts.keys)
            .agg(
                F.count("line_no").alias("event_count"),
                F.count_if(F.isnull("line_no")).alias("run_count"),
            )
        )
        counts.add(increments, write_id)

    lines = stream_table(spark, source, schemas.LOG_LINES)
    alerts = (
        layout.parse_headers(
            lines.filter(F.col("line_text").rlike(_ALERT_PREFIX_PATTERN))
        )
        .filter(layout.is_header())
        .withColumn("group_id", F.coalesce(layout.group_id(), F.lit("")))
    )
    run_foreach_batch(alerts.select(seen_lines.schema.names), process_batch, checkpoint)
    return counts.read()


def log_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the warnings and errors in ``client_log_lines``; a missing group id becomes ``''``."""
    work_dir = new_work_dir(spark, "alert_counts")
    source = table_path(data_dir, "client_log_lines")
    return run_alert_counts(
        spark, source, f"{work_dir}/counts", f"{work_dir}/checkpoint"
    )
