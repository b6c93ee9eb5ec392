"""Mix document sources to target shares of the total size.

Every source gets a share of all words by its weight. A source that would have
to be repeated more than ``max_epochs`` times stops there, and what it leaves
is shared out again among the others. A source whose target exceeds its size is
taken whole as often as it fits; the rest is a weighted sample without
replacement after Efraimidis and Spirakis: each document draws the key
``-ln(u) / weight``, and documents enter by rising key until the budget is
spent. ``u`` is a hash that names the document, so a rerun takes the same documents.

The budget's cut is found from sums over slices of the key range; only the one
slice per source that holds the cut is ever sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                   max_epochs: int = 3) -> DataFrame:
    """Target size of every source: ``source, source_size, target``.

    ``sizes`` holds ``source`` and ``size`` per document. Sources in code-point
    order, null last, take the weights in turn. The result has a row per source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(ordered) - 1) % len(weights) + 1
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("w", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
               .withColumn("most", F.col("source_size") * float(max_epochs)))
    # With sources by rising most / w, those before a row capped and the others
    # sharing by weight, a unit of weight gets `level`; its maximum is the fixed point.
    before = (Window.orderBy(F.col("most") / F.col("w"), F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / (F.sum("w").over(everything) - F.coalesce(F.sum("w").over(before), F.lit(0.0))))
    return (sources.withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("most", F.col("level") * F.col("w")).alias("target")))


def sampling_key(document: Column, weight: Column, seed: int = 0) -> Column:
    """Position of a document in its source's sample, from 0 (first) to 1.

    ``document`` tells documents apart. Those that it doesn't are taken together,
    so where ids are missing or repeated it should be a hash of id and text.
    """
    u = (F.xxhash64(document, F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    return 1.0 - F.pow(u, 1.0 / weight)


def source_cuts(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """Per source its target, whole epochs, and where the sample of the rest ends.

    ``docs`` holds ``source``, ``size`` and ``key`` (see ``sampling_key``).
    """
    size = F.col("source_size")
    targets = (source_targets(docs, weights, max_epochs)
               .withColumn("epochs", F.when(size > 0, F.floor(F.col("target") / size)).otherwise(0))
               .withColumn("rest", F.col("target") - F.col("epochs") * size))
    sliced = docs.withColumn("slice", F.floor(F.col("key") * SLICES))
    so_far = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    t = F.broadcast(targets.withColumnRenamed("source", "of"))  # one row per source
    cut = (sliced.groupBy("source", "slice").agg(F.sum("size").alias("held"))
           .withColumn("through", F.sum("held").over(so_far))
           .join(t, F.col("source").eqNullSafe(F.col("of")))
           .withColumn("before", F.col("through") - F.col("held"))
           .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("through")))
           .select("of", F.col("slice").alias("cut_slice"), "before", "rest"))
    by_key = Window.partitionBy("of").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    last = (sliced.join(F.broadcast(cut), F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("cut_slice")))
            .withColumn("middle", F.col("before") + F.sum("size").over(by_key) - F.col("size") / 2)
            .groupBy("of", "cut_slice")
            # The document across the budget's end enters if that ends nearer to it.
            .agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("key"))).alias("cut_key"))
            .select("of", F.coalesce("cut_key", F.col("cut_slice") / SLICES).alias("cut"),
                    F.col("cut_key").isNotNull().alias("cut_inside")))
    return (targets.join(last, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "source_size", "target", "epochs", "cut", "cut_inside"))


def mix(docs: DataFrame, cuts: DataFrame) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``: how often the mix takes each document.

    ``docs`` holds ``source`` and ``key`` besides any other columns, but none of
    the three added. Empty tables give an empty result; a document without
    words is taken with its neighbours and adds nothing.
    """
    c = F.broadcast(cuts.withColumnRenamed("source", "of"))  # one row per source
    sampled = F.when(F.col("cut_inside"), F.col("key") <= F.col("cut")).otherwise(F.col("key") < F.col("cut"))
    return (docs.join(c, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("copies", F.col("epochs") + F.coalesce(sampled, F.lit(False)).cast("long"))
            .drop("of", "epochs", "cut", "cut_inside"))


def quality_weight(quality: Column) -> Column:
    """Sampling weight of a document: labelled good 2, bad 0.5, unlabelled 1."""
    return F.when(quality == 1, 2.0).when(quality == 0, 0.5).otherwise(1.0)
