"""Two-word phrases of reviews and how firmly their words belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.functions.text import word_tokens
from patronlens.session import ensure_checkpoint_dir


def neighbours(reviews: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """``review_id, overall, first, second, n``: neighbouring words, neither a stop word, and how often a review has them.

    A review's pairs are sorted and counted within its row, so that no task holds
    the pairs of many reviews.
    """
    words = reviews.select("review_id", "overall", F.transform(word_tokens(F.col("text")), F.lower).alias("words"))
    pair = F.transform("words", lambda word, i: F.struct(word.alias("first"), F.get("words", i + 1).alias("second")))
    pairs = words.select("review_id", "overall", F.sort_array(F.filter(pair, lambda p: p["second"].isNotNull())).alias("pairs"))
    new = F.filter(F.transform("pairs", lambda p, i: F.when((i == 0) | (p != F.get("pairs", i - 1)), i)), F.isnotnull)
    counted = F.transform("starts", lambda at, i: F.struct(
        F.get("pairs", at)["first"].alias("first"), F.get("pairs", at)["second"].alias("second"),
        (F.coalesce(F.get("starts", i + 1), F.size("pairs")) - at).cast("long").alias("n")))
    found = pairs.select("*", new.alias("starts")).select("review_id", "overall", F.inline(counted))
    stops = stop_terms.select("term")
    return (found.join(stops, F.col("first") == F.col("term"), "left_anti")
            .join(stops, F.col("second") == F.col("term"), "left_anti"))


def phrases(pairs: DataFrame) -> DataFrame:
    """Per phrase: occurrences, reviews, their mean rating, and the log odds ratio of its two words.

    ``pairs`` has one row for each phrase of a review, with its number ``n`` there, as
    ``neighbours`` gives them; without ``n``, one row for each occurrence.
    """
    ensure_checkpoint_dir(pairs.sparkSession)
    per_review = pairs if "n" in pairs.columns else pairs.groupBy("review_id", "first", "second").agg(
        F.count(F.lit(1)).alias("n"), F.max("overall").alias("overall"))
    found = per_review.groupBy("first", "second").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("n_reviews"), F.avg("overall").alias("mean_rating")).checkpoint()
    starts = found.groupBy("first").agg(F.sum("count").alias("_starts"))
    ends = found.groupBy("second").agg(F.sum("count").alias("_ends"))
    everything = found.agg(F.sum("count").alias("_all"))
    a, b, c = F.col("count"), F.col("_starts") - F.col("count"), F.col("_ends") - F.col("count")
    d = F.col("_all") - a - b - c
    return (found.join(starts, "first").join(ends, "second").crossJoin(F.broadcast(everything))
            .select(F.concat_ws(" ", "first", "second").alias("phrase"), "count", "n_reviews", "mean_rating",
                    F.log((a + 0.5) * (d + 0.5) / ((b + 0.5) * (c + 0.5))).alias("strength")))
