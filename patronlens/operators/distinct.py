"""Distinct counts per key from one sketch aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_count(df: DataFrame, key: str, value: str, out: str, lg_entries: int = 14) -> DataFrame:
    """Distinct non-NULL ``value`` per ``key`` in column ``out``.

    A theta sketch keeps the smallest ``2 ** lg_entries`` hashes it has seen. It
    grows with its key, counts exactly until it is full, and then errs by about
    ``1 / sqrt(2 ** lg_entries)`` (0.8%).
    """
    counted = F.theta_sketch_estimate(F.theta_sketch_agg(value, lg_entries))
    return df.groupBy(key).agg(F.coalesce(counted, F.lit(0)).cast("long").alias(out))
