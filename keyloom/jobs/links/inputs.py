"""Readers for the two link topics that rename the key and value columns."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.records import drop_incomplete_records
from keyloom.sources.tables import read_records, table_path

JOIN_WINDOW = timedelta(minutes=5)
ALLOWED_LATENESS = timedelta(hours=24)


def link_sources(data_dir: str) -> tuple[str, str]:
    """Return the paths of ``org_to_env`` and ``env_to_lkc`` in a data directory."""
    return table_path(data_dir, "org_to_env"), table_path(data_dir, "env_to_lkc")


def read_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``org_to_env`` with ``org`` and ``env`` columns, dropping incomplete records."""
    return drop_incomplete_records(
        read_records(spark, data_dir, "org_to_env"), "org", "env"
    )


def read_lkcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``env_to_lkc`` with ``env`` and ``lkc`` columns, dropping incomplete records."""
    return drop_incomplete_records(
        read_records(spark, data_dir, "env_to_lkc"), "env", "lkc"
    )


def format_link(lkc: Column | str, org: Column | str) -> Column:
    """Format a link for publishing as ``<lkc>: <org>``."""
    return F.concat(lkc, F.lit(": "), org)
