"""Binary search in sorted arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.evaluation import evaluate_once


def with_upper_bound_index(
    df: DataFrame, output_col: str, array_col: str, value_expr: str, longest: int
) -> DataFrame:
    """Add ``output_col``, the number of elements in ``array_col`` that are at most ``value_expr``.

    Arrays must be sorted in ascending order and have at most ``longest`` elements. Each search
    step is a separate projection so it uses codegen; a higher-order function would be interpreted.
    """
    df = df.withColumn(output_col, F.lit(0))
    for bit in reversed(range(longest.bit_length())):
        next_index = f"{output_col} + {1 << bit}"
        step_expr = f"if(get({array_col}, {next_index} - 1) <= {value_expr}, {next_index}, {output_col})"
        df = df.withColumn(output_col, F.expr(step_expr))
    # Block predicate pushdown, which would triple the size of a filter expression at each step.
    return df.withColumn(output_col, evaluate_once(output_col))
