"""Helpers to avoid repeated evaluation of expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column | str) -> Column:
    """Wrap an expensive expression in a single-row generator for use with ``withColumn``.

    During predicate pushdown, Catalyst inlines the expressions a filter references, regardless of
    cost. It cannot push the filter past a generator, so the expression is evaluated once per row.
    """
    return F.explode(F.array(expr))
