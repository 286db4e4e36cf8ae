"""Aggregate expressions for the reports.

All of them are declarative aggregates with a partial (map-side) phase,
so a hot group is collapsed in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_count() -> Column:
    """Rows in the group, NULL measures included."""
    return F.count(F.lit(1))


def share(condition: Column) -> Column:
    """Fraction of the group's rows for which ``condition`` is true.

    A NULL condition counts as false and stays in the denominator.
    """
    return F.count_if(condition) / F.count(F.lit(1))


def mean(column: str | Column) -> Column:
    """Mean of the non-NULL values; NULL when there are none, NaN if any is NaN."""
    return F.avg(_col(column))


def total(column: str | Column) -> Column:
    """Sum of the non-NULL values, 0 when there are none."""
    return F.coalesce(F.sum(_col(column)), F.lit(0.0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator, denominator)
