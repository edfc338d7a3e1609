"""Batch jobs over the stored history of the two link topics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.text import list_text
from keyloom.jobs.links.inputs import (
    ALLOWED_LATENESS,
    JOIN_WINDOW,
    link_sources,
    format_link,
    read_lkcs,
    read_owners,
)
from keyloom.operators.joins import as_of_join, interval_join, window_coverage
from keyloom.operators.lists import first_seen, collect_ordered_lists
from keyloom.operators.records import drop_incomplete_records
from keyloom.operators.stream_time import is_late, with_stream_time
from keyloom.plans.lineage import materialize, scratch_scope
from keyloom.sources import schemas
from keyloom.sources.stored import StoredTable
from keyloom.sources.tables import read_table
from keyloom.sources.workspace import new_work_dir

_PAIR_ID = ["org_partition", "org_offset", "lkc_partition", "lkc_offset"]
_COVERAGE_SECONDS = (1, 10, 60, 300, 3600)


def join_with_lineage(
    owners: DataFrame, lkcs: DataFrame, window: timedelta
) -> DataFrame:
    """Interval-join owners and lkcs on ``env``, keeping both records' partitions and offsets."""

    def prefix_cols(records: DataFrame, entity: str) -> DataFrame:
        return records.selectExpr(
            f"partition_id AS {entity}_partition",
            f"log_offset AS {entity}_offset",
            f"ts AS {entity}_ts",
            "env",
            entity,
        )

    pairs = interval_join(
        prefix_cols(owners, "org"),
        prefix_cols(lkcs, "lkc"),
        "env",
        "org_ts",
        "lkc_ts",
        window,
    )
    return pairs.select(
        *_PAIR_ID, "env", "org", "lkc", F.greatest("org_ts", "lkc_ts").alias("ts")
    )


def windowed_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five-minute interval join over stored history, including late-arriving records."""
    return join_with_lineage(
        read_owners(spark, data_dir), read_lkcs(spark, data_dir), JOIN_WINDOW
    )


def run_late_backfill(
    spark: SparkSession,
    org_source: str,
    lkc_source: str,
    target: str,
    window: timedelta = JOIN_WINDOW,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Backfill a stored table with pairs that the streaming join missed due to late records.

    Only the late records of each topic are joined against the full history of the other. Pairs
    already in the table are skipped, so the job is idempotent. Returns the updated table.
    """
    id_schema = ", ".join(f"{name} bigint" for name in _PAIR_ID)
    table = StoredTable(
        spark, target, f"{id_schema}, env string, link string, ts timestamp"
    )

    def read_all_and_late(
        source: str, key: str, value: str
    ) -> tuple[DataFrame, DataFrame]:
        records = read_table(spark, source, schemas.TEXT_RECORDS)
        late = with_stream_time(records).filter(is_late(lateness))
        return drop_incomplete_records(records, key, value), materialize(
            drop_incomplete_records(late, key, value)
        )

    with scratch_scope():
        owners, late_owners = read_all_and_late(org_source, "org", "env")
        lkcs, late_lkcs = read_all_and_late(lkc_source, "env", "lkc")
        late_pairs = join_with_lineage(late_owners, lkcs, window).unionByName(
            join_with_lineage(owners, late_lkcs, window)
        )
        new_pairs = table.unknown(late_pairs.distinct(), _PAIR_ID)
        table.append(new_pairs.withColumn("link", format_link("lkc", "org")))
    return table.read()


def join_late_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs that the five-minute join misses because a record arrived over 24 hours late."""
    return run_late_backfill(
        spark, *link_sources(data_dir), new_work_dir(spark, "late_pairs")
    )


def join_window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs and matched records to compare join windows from one second to one hour."""
    windows = [timedelta(seconds=seconds) for seconds in _COVERAGE_SECONDS]
    owners = read_owners(spark, data_dir)
    lkcs = read_lkcs(spark, data_dir)
    return window_coverage(owners, lkcs, "env", windows).selectExpr(
        "int(window_micros DIV 1000000) AS window_s",
        "pairs",
        "matched_left AS matched_org_records",
        "matched_right AS matched_lkc_records",
    )


def lkc_owner_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each lkc record to its env's owning org and the ownership record's timestamp."""
    lkcs = read_lkcs(spark, data_dir)
    owners = read_owners(spark, data_dir)
    return as_of_join(lkcs, owners, "env", org="org", owner_ts="ts")


def distinct_list_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each env's distinct lkcs in first-seen order, as an array and as text."""
    lists = collect_ordered_lists(
        first_seen(read_lkcs(spark, data_dir), "env", "lkc"), "env", "lkc"
    )
    return lists.select(
        "env", F.col("values").alias("lkcs"), list_text("values").alias("lkc_list")
    )


def render_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each org's distinct envs in first-seen order, formatted as text for a list topic."""
    lists = collect_ordered_lists(
        first_seen(read_owners(spark, data_dir), "org", "env"), "org", "env"
    )
    return lists.select("org", list_text("values").alias("env_list"))
