"""Aggregate expressions shared by the pipelines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_aware_sum(column: str, skip_nulls: bool = True) -> Column:
    """``sum(column)`` skipping NULLs, or NULL when any value of the group is NULL.

    SQL sums skip NULLs; ``skip_nulls=False`` gives the result of a sum
    without NULL removal, where one missing value makes the total missing.
    """
    if skip_nulls:
        return F.sum(column)
    return F.when(F.count(column) == F.count(F.lit(1)), F.sum(column))
