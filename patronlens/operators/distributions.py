"""Histograms, kernel density and five-number summaries as tables.

These return the numbers behind distribution plots. Each works on distinct
values with their counts first, so the per-row cost is one map-side partial
aggregation and the rest scales with the number of distinct values.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.operators.ranking import exact_quantiles
from patronlens.session import ensure_checkpoint_dir


def _assign_bins(x, origin, width, bins: int):
    """Right-closed bin index of x, consistent with the reported bounds.

    ``ceil((x - origin) / width)`` can land one bin off when x sits exactly
    on a bound; comparing with the bounds as they are reported settles it.
    """
    k0 = F.ceil((x - origin) / width)
    upper = origin + k0 * width
    lower = origin + (k0 - 1) * width
    k = F.when(x > upper, k0 + 1).when(x <= lower, k0 - 1).otherwise(k0)
    return F.least(F.greatest(k, F.lit(1)), F.lit(bins)).cast("int")


def equal_width_histogram(df: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """``bins`` right-closed bins of width (max - min) / (bins - 1), centred on the ends.

    Bin k covers (a - w/2 + (k-1) w, a - w/2 + k w]. All bins are returned,
    empty ones with n = 0. When every value is equal there is one bin.
    """
    spark = df.sparkSession
    x = df.select(F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull())
    stats = x.agg(F.min("x").alias("_a"), F.max("x").alias("_b"))
    params = stats.select("_a", "_b", ((F.col("_b") - F.col("_a")) / (bins - 1)).alias("_w"),
                          (F.col("_a") - (F.col("_b") - F.col("_a")) / (bins - 1) / 2).alias("_o"))
    binned = (x.crossJoin(F.broadcast(params))
              .withColumn("bin", F.when(F.col("_w") == 0, F.lit(1))
                          .otherwise(_assign_bins(F.col("x"), F.col("_o"), F.col("_w"), bins))))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = (spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
            .crossJoin(F.broadcast(params))
            .where((F.col("_w") > 0) | (F.col("bin") == 1)))
    return (grid.join(counts, "bin", "left")
            .select("bin",
                    F.when(F.col("_w") == 0, F.col("_a"))
                    .otherwise(F.col("_o") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
                    F.when(F.col("_w") == 0, F.col("_a"))
                    .otherwise(F.col("_o") + F.col("bin") * F.col("_w")).alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def pretty_unit(low: float, high: float, n: int) -> float:
    """A round bin width (1, 2 or 5 times a power of ten) for about n bins.

    Follows the rule of R's ``pretty``: the base unit is the power of ten
    below the raw cell size, and a larger round unit is taken when it is
    close enough, with high bias 1.5.
    """
    span = high - low
    if span <= 0:
        span = abs(high) or 1.0
    cell = span / n
    base = 10 ** math.floor(math.log10(cell))
    h, h5 = 1.5, 0.5 + 1.5 * 1.5
    unit = base
    if 2 * base - cell < h * (cell - unit):
        unit = 2 * base
        if 5 * base - cell < h5 * (cell - unit):
            unit = 5 * base
            if 10 * base - cell < h * (cell - unit):
                unit = 10 * base
    return unit


def pretty_histogram(df: DataFrame, value: str, bins_hint: int = 30) -> DataFrame:
    """Histogram on round break points, about ``bins_hint`` right-closed bins.

    The first bin also holds its left end. Returns bin, lower, upper, n and
    density (n / (total * width)); empty bins are included.
    """
    spark = df.sparkSession
    x = df.select(F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull())
    stats = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("total")).first()
    if not stats["total"]:
        return spark.createDataFrame([], "bin int, lower double, upper double, n long, density double")
    unit = pretty_unit(stats["lo"], stats["hi"], bins_hint)
    start = math.floor(stats["lo"] / unit + 1e-10) * unit
    n_bins = max(1, math.ceil((stats["hi"] - start) / unit - 1e-10))
    binned = x.withColumn("bin", _assign_bins(F.col("x"), F.lit(start), F.lit(unit), n_bins))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, n_bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.lit(start) + (F.col("bin") - 1) * unit).alias("lower"),
                    (F.lit(start) + F.col("bin") * unit).alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
            .withColumn("density", F.col("n") / F.lit(stats["total"] * unit)))


def five_number_summary(df: DataFrame, value: str) -> DataFrame:
    """n, min, interpolated quartiles, mean and max of the non-null values."""
    vals = df.where(F.col(value).isNotNull())
    quart = exact_quantiles(vals, value, [0.25, 0.5, 0.75]).agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(name)
          for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))])
    basic = vals.agg(F.count(F.lit(1)).alias("n"), F.min(value).cast("double").alias("min_value"),
                     F.avg(value).alias("mean_value"), F.max(value).cast("double").alias("max_value"))
    return basic.crossJoin(quart).select("n", "min_value", "q1", "median", "mean_value", "q3", "max_value")


def gaussian_density(df: DataFrame, value: str, points: int = 512, cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced points.

    Bandwidth ``0.9 min(sd, IQR / 1.34) n^-0.2`` (falling back to sd, then
    |x|, then 1 when that is 0); the grid runs from min - cut h to
    max + cut h. Each distinct value adds its weighted kernel to every grid
    point, and the sums are combined map-side. Quartiles, spread and counts
    are separate passes over the values, so these are kept in a checkpoint
    and ``df`` is computed once.
    """
    ensure_checkpoint_dir(df.sparkSession)
    x = df.select(F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull()).checkpoint()
    quart = exact_quantiles(x, "x", [0.25, 0.75]).agg(
        (F.max(F.when(F.col("p") == 0.75, F.col("value")))
         - F.max(F.when(F.col("p") == 0.25, F.col("value")))).alias("_iqr"))
    basic = x.agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("x").alias("_sd"),
                  F.min("x").alias("_min"), F.max("x").alias("_max"))
    lo = F.least(F.col("_sd"), F.col("_iqr") / 1.34)
    base = (F.when(lo > 0, lo).when(F.col("_sd") > 0, F.col("_sd"))
            .when(F.abs(F.col("_min")) > 0, F.abs(F.col("_min"))).otherwise(F.lit(1.0)))
    params = (basic.crossJoin(quart)
              .withColumn("_h", F.lit(0.9) * base * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
              .withColumn("_from", F.col("_min") - cut * F.col("_h"))
              .withColumn("_step", (F.col("_max") + cut * F.col("_h") - F.col("_from")) / (points - 1))
              .select("_n", "_h", "_from", "_step"))
    counts = x.groupBy("x").agg(F.count(F.lit(1)).alias("_c"))
    inv_sqrt_2pi = 1.0 / math.sqrt(2.0 * math.pi)
    contrib = (counts.crossJoin(F.broadcast(params))
               .select("x", "_c", "_n", "_h", "_from", "_step",
                       F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
               .withColumn("_gx", F.col("_from") + (F.col("point") - 1) * F.col("_step"))
               .withColumn("_k", F.col("_c") * inv_sqrt_2pi
                           * F.exp(-0.5 * ((F.col("_gx") - F.col("x")) / F.col("_h")) ** 2)))
    return (contrib.groupBy("point")
            .agg(F.first("_gx").alias("x"), (F.sum("_k") / F.first(F.col("_n") * F.col("_h"))).alias("density"))
            .select(F.col("point").cast("int").alias("point"), "x", "density"))
