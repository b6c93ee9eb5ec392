"""Which brand a customer is likeliest to take up next, from the brands others hold together.

Both steps depend only on which brands a customer holds. Customers with the same
brands are therefore counted first, and pairs and recommendations are worked out
once for each distinct set of brands, however many customers have it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronlens.sources.sales import normalise


def customer_brands(sales: DataFrame) -> DataFrame:
    """``customer_id, brands``: the sorted set of brands that a customer has any row for."""
    return normalise(sales).groupBy("customer_id").agg(F.sort_array(F.collect_set("brand")).alias("brands"))


def brand_pairs(holdings: DataFrame) -> DataFrame:
    """Per ordered pair of brands held together: customers of both, of the first, and their ratio ``strength``.

    Brands that no customer holds together have strength 0 and no row.
    """
    sets = holdings.groupBy("brands").agg(F.count(F.lit(1)).alias("n"))
    both = (sets.withColumn("brand", F.explode("brands")).withColumn("other", F.explode("brands"))
            .groupBy("brand", "other").agg(F.sum("n").alias("n_both")))
    alone = both.where("brand = other").select("brand", F.col("n_both").alias("n_brand"))
    return (both.where("brand <> other").join(alone, "brand")
            .select("brand", "other", "n_brand", "n_both", (F.col("n_both") / F.col("n_brand")).alias("strength")))


def recommendations(holdings: DataFrame, pairs: DataFrame, k: int = 3) -> DataFrame:
    """Per customer, up to ``k`` brands it lacks, by the strongest pair that leads from one it holds.

    ``because`` is the held brand of that pair, the first by name on ties.
    """
    sets = holdings.select("brands").distinct()
    scored = (sets.withColumn("brand", F.explode("brands")).join(pairs, "brand")
              .where(~F.array_contains("brands", F.col("other"))).groupBy("brands", "other")
              .agg(F.max("strength").alias("score"), F.min(F.struct(-F.col("strength"), "brand"))["brand"].alias("because")))
    best = Window.partitionBy("brands").orderBy(F.desc("score"), "other")
    top = scored.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
    return holdings.join(top, "brands").select("customer_id", "rank", F.col("other").alias("brand"), "because", "score")
