"""Whole-table ranks, tiles and order statistics without a single-task window.

A window with no partition key moves every row to one task. Here the rows
are range-partitioned on the sort key instead; each range is ranked by its
own task and shifted by the number of rows in earlier ranges. The range
assignment is frozen with a reliable checkpoint, so every later use sees the
same ranges even when a task is retried on another executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronlens.session import ensure_checkpoint_dir, shuffle_partitions

_PART = "_range_part"
_BEFORE = "_weight_before"


def _as_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def cumulative_before(df: DataFrame, order: Sequence[Column | str],
                      weight: Column | str | None = None,
                      out: str = "before", partitions: int | None = None,
                      total_out: str | None = None, bucket: Column | None = None) -> DataFrame:
    """Add ``out`` = total weight of all rows strictly earlier in ``order``.

    With unit weights and a total order this is ``row_number() - 1``. The
    order should be total (end it with a unique key) so that the result does
    not depend on how rows arrive. ``total_out`` adds the grand total weight
    as a constant column; it is known from the per-range totals, so callers
    need no second pass over the input to count it.

    ``bucket`` is an optional integer expression that never decreases along
    ``order`` (for a key spread uniformly over [0, 1), ``floor(key * n)``).
    It replaces the sampled range boundaries, so the input is computed once
    instead of once for sampling and once for the shuffle.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order_cols = _as_cols(order)
    w_col = F.lit(1).cast("long") if weight is None else (
        F.col(weight) if isinstance(weight, str) else weight).cast("long")
    n_parts = partitions or shuffle_partitions(spark)
    if bucket is not None:
        ranged = df.withColumn("_w", w_col).withColumn(_PART, bucket.cast("int"))
    else:
        ranged = (df.withColumn("_w", w_col)
                  .repartitionByRange(n_parts, *order_cols)
                  .withColumn(_PART, F.spark_partition_id()))
    ranged = ranged.checkpoint(eager=True)
    # One row per range partition: bounded by the partition count, not the data.
    totals = sorted(ranged.groupBy(_PART).agg(F.sum("_w").alias("t")).collect())
    offsets, running = [], 0
    for row in totals:
        offsets.append((row[_PART], running))
        running += row["t"] or 0
    offsets_df = spark.createDataFrame(offsets or [(0, 0)], f"{_PART} int, _offset long")
    within = (Window.partitionBy(_PART).orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, -1))
    result = (ranged.join(F.broadcast(offsets_df), _PART)
              .withColumn(out, F.col("_offset") + F.coalesce(F.sum("_w").over(within), F.lit(0)))
              .drop(_PART, "_offset", "_w"))
    return result.withColumn(total_out, F.lit(running).cast("long")) if total_out else result


def global_row_number(df: DataFrame, order: Sequence[Column | str], out: str = "row_number",
                      partitions: int | None = None, total_out: str | None = None,
                      bucket: Column | None = None) -> DataFrame:
    """``row_number()`` over the whole table for a total ``order``."""
    return (cumulative_before(df, order, None, _BEFORE, partitions, total_out, bucket)
            .withColumn(out, (F.col(_BEFORE) + 1).cast("long")).drop(_BEFORE))


def competition_rank(df: DataFrame, value: str, descending: bool = False,
                     out: str = "rank") -> DataFrame:
    """``1 + number of rows with a strictly better value``; ties share a rank.

    Rows are first collapsed to distinct values with their counts, so a value
    held by a third of the table costs one row here; ranks are then joined
    back on the value.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    key = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    ranked = (cumulative_before(counts, [key], "_n", _BEFORE)
              .select(value, (F.col(_BEFORE) + 1).cast("int").alias(out)))
    return df.join(ranked, df[value].eqNullSafe(ranked[value]), "left").drop(ranked[value])


def tile_of(row_number: Column, n: Column, tiles: int) -> Column:
    """Bucket 1..tiles of a 1-based row number among n rows, as ``ntile``.

    With n = tiles*q + r the first r buckets hold q + 1 rows and the rest q.
    """
    q = F.floor(n / tiles)
    r = n - q * tiles
    big = r * (q + 1)
    return F.when(row_number <= big, F.floor((row_number - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((row_number - 1 - big) / q) + 1).cast("int")


def global_ntile(df: DataFrame, order: Sequence[Column | str], tiles: int,
                 out: str = "tile") -> DataFrame:
    """``ntile(tiles)`` over the whole table for a total ``order``."""
    numbered = global_row_number(df, order, "_rn", total_out="_total")
    return (numbered.withColumn(out, tile_of(F.col("_rn"), F.col("_total"), tiles))
            .drop("_rn", "_total"))


def _covers(k: Column) -> Column:
    """A distinct value with count n covers positions before+1 .. before+n."""
    return (F.col(_BEFORE) < k) & (k <= F.col(_BEFORE) + F.col("_n"))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float]) -> DataFrame:
    """Linearly interpolated quantiles (the default of R's ``quantile``).

    The p-quantile of sorted x1..xn sits at position 1 + p(n - 1). Values are
    collapsed to distinct values with counts, ranked by range, and only the
    order statistics that are needed are kept. One row per p: ``p``, ``value``.
    """
    spark = df.sparkSession
    vals = df.select(value).where(F.col(value).isNotNull())
    counts = vals.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    cum = cumulative_before(counts, [F.col(value).asc()], "_n", _BEFORE)
    n = vals.agg(F.count(F.lit(1)).alias("_total"))
    p_df = spark.createDataFrame([(float(p),) for p in probs], "p double")
    pos = (p_df.crossJoin(F.broadcast(n))
           .withColumn("_h", F.lit(1.0) + F.col("p") * (F.col("_total") - 1))
           .withColumn("_lo", F.floor("_h")).withColumn("_hi", F.ceil("_h")))
    # One row per requested p, so broadcasting it is bounded by len(probs).
    pos = F.broadcast(pos)
    lo = cum.join(pos, _covers(pos["_lo"])).select("p", "_h", "_lo", F.col(value).alias("_xlo"))
    hi = cum.join(pos, _covers(pos["_hi"])).select("p", F.col(value).alias("_xhi"))
    return (lo.join(hi, "p")
            .select("p", (F.col("_xlo") + (F.col("_h") - F.col("_lo"))
                          * (F.col("_xhi") - F.col("_xlo"))).alias("value")))
