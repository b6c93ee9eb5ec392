"""Review mining: tokens, term counts, stem trends, sentiment and keyness.

Tokenising is a JVM regular-expression job over all reviews. Stemming runs
in a pandas UDF over the corpus's distinct vocabulary only, and is joined
back to the (review, term) counts. Every model is a set of aggregations over
the long (review, stem, count) table; nothing is collected per document.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronlens.functions import porter2
from patronlens.functions.text import raw_tokens, word_tokens
from patronlens.operators.distinct import distinct_count
from patronlens.session import ensure_checkpoint_dir, ship_package

POSITIVE_RATING = 4.0
TARGET_RATING = 1.0
TRACKED_STEM = "love"


@F.pandas_udf(T.StringType())
def stem_terms(terms: pd.Series) -> pd.Series:
    """Porter2 stem of each (lower-case) term."""
    return terms.map(porter2.stem, na_action="ignore")


def token_rows(reviews: DataFrame, raw: bool = False) -> DataFrame:
    """One row per token occurrence: review_id, position (1-based), token."""
    tokens = raw_tokens(F.col("text")) if raw else word_tokens(F.col("text"))
    return (reviews.select("review_id", F.posexplode(tokens).alias("position", "token"))
            .select("review_id", (F.col("position") + 1).cast("int").alias("position"), "token"))


def document_length(reviews: DataFrame) -> DataFrame:
    """Word tokens per review, stop words included (0 for empty text)."""
    return reviews.select("review_id", F.size(word_tokens(F.col("text"))).cast("int").alias("n_tokens"))


def document_terms(reviews: DataFrame, stop_terms: DataFrame, raw: bool = False) -> DataFrame:
    """Lower-cased term counts per review, stop words removed."""
    terms = token_rows(reviews, raw).select("review_id", F.lower("token").alias("term"))
    kept = terms.join(stop_terms.select("term"), "term", "left_anti")
    return kept.groupBy("review_id", "term").agg(F.count(F.lit(1)).cast("int").alias("count"))


def stem_vocabulary(terms: DataFrame) -> DataFrame:
    """Distinct terms with their stems: the only rows Python sees.

    The table is written to the checkpoint folder before use. That keeps
    the optimizer from inferring a predicate on the stem (say, one tracked
    stem) and pushing the stemmer through the join onto every token row,
    and a retried task reads the stored stems instead of rerunning Python.
    """
    spark = terms.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    vocab = terms.select("term").distinct().withColumn("stem", stem_terms(F.col("term")))
    return vocab.checkpoint(eager=True)


def stemmed_terms(doc_terms: DataFrame) -> DataFrame:
    """Counts per review and stem: counts of terms sharing a stem are added.

    The (review, term) counts feed both the vocabulary and the join, so they
    are stored in the checkpoint folder once; the corpus is tokenized once.
    """
    ensure_checkpoint_dir(doc_terms.sparkSession)
    doc_terms = doc_terms.checkpoint(eager=True)
    vocab = stem_vocabulary(doc_terms)
    return (doc_terms.join(vocab, "term").groupBy("review_id", "stem")
            .agg(F.sum("count").cast("int").alias("count")))


def term_count(reviews: DataFrame, stems: DataFrame, stem: str = TRACKED_STEM) -> DataFrame:
    """Count of one stem in every review, 0 where it is absent."""
    hits = stems.where(F.col("stem") == stem).select("review_id", F.col("count").alias("_c"))
    return (reviews.select("review_id").join(hits, "review_id", "left")
            .select("review_id", F.coalesce("_c", F.lit(0)).cast("int").alias("count")))


def top_stems(stems: DataFrame, k: int = 10) -> DataFrame:
    """The k stems with the highest total count (ties by stem), ranked 1..k."""
    totals = stems.groupBy("stem").agg(F.sum("count").cast("long").alias("count"))
    top = totals.orderBy(F.desc("count"), F.asc("stem")).limit(k)
    w = Window.partitionBy(F.lit(1)).orderBy(F.desc("count"), F.asc("stem"))
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "stem", "count")


def term_trend(reviews: DataFrame, stems: DataFrame, stem: str = TRACKED_STEM) -> DataFrame:
    """Per review date: hits of the stem over all tokens written that day.

    Each review contributes its token count (stop words included) and its
    count of the stem; both are summed per date, so the share is a ratio of
    sums. Date and token count come from one projection of the review row.
    """
    per_review = reviews.select(
        "review_id", "date", F.size(word_tokens(F.col("text"))).cast("long").alias("n_tokens"))
    hits = stems.where(F.col("stem") == stem).select("review_id", F.col("count").alias("_c"))
    return (per_review.join(hits, "review_id", "left")
            .groupBy("date")
            .agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("hits"),
                 F.sum("n_tokens").cast("long").alias("total"))
            .withColumn("pct", F.try_divide(F.col("hits").cast("double"),
                                            F.when(F.col("total") > 0, F.col("total")))))


def naive_bayes_fit(reviews: DataFrame, stems: DataFrame, threshold: float = POSITIVE_RATING) -> DataFrame:
    """Multinomial naive Bayes with add-one smoothing over every corpus stem.

    prob(w, c) = (n_wc + 1) / (N_c + V), V = distinct stems of the corpus;
    reviews without a rating do not train but their stems are in V.
    """
    labels = reviews.where(F.col("overall").isNotNull()).select(
        "review_id", (F.col("overall") >= threshold).cast("int").alias("label"))
    labelled = stems.join(labels, "review_id", "left")
    per_stem = labelled.groupBy("stem").agg(
        F.sum(F.when(F.col("label") == 1, F.col("count")).otherwise(0)).alias("n1"),
        F.sum(F.when(F.col("label") == 0, F.col("count")).otherwise(0)).alias("n0"))
    totals = per_stem.agg(F.sum("n1").alias("_tot1"), F.sum("n0").alias("_tot0"),
                          F.count(F.lit(1)).alias("_vocab"))
    both = per_stem.crossJoin(F.broadcast(totals))
    return both.select("stem", F.explode(F.array(
        F.struct(F.lit(1).alias("label"), ((F.col("n1") + 1) / (F.col("_tot1") + F.col("_vocab"))).alias("prob")),
        F.struct(F.lit(0).alias("label"), ((F.col("n0") + 1) / (F.col("_tot0") + F.col("_vocab"))).alias("prob")),
    )).alias("p")).select("stem", "p.label", "p.prob")


def naive_bayes_predict(reviews: DataFrame, stems: DataFrame, model: DataFrame) -> DataFrame:
    """Score = sum of count x log-probability ratio; sentiment 1 when score > 0."""
    ratio = model.groupBy("stem").agg(
        (F.log(F.max(F.when(F.col("label") == 1, F.col("prob"))))
         - F.log(F.max(F.when(F.col("label") == 0, F.col("prob"))))).alias("_lr"))
    scores = (stems.join(ratio, "stem").groupBy("review_id")
              .agg(F.sum(F.col("count") * F.col("_lr")).alias("_s")))
    return (reviews.select("review_id").join(scores, "review_id", "left")
            .select("review_id", F.coalesce("_s", F.lit(0.0)).alias("score"))
            .withColumn("sentiment", (F.col("score") > 0).cast("int")))


def keyness(reviews: DataFrame, stems: DataFrame, target: float = TARGET_RATING) -> DataFrame:
    """Signed chi-square of each stem in target reviews against all others.

    Yates' correction (N/2) applies when an expected cell is below 5. The
    products are taken in double precision, since they overflow a long.
    """
    flagged = stems.join(reviews.select("review_id", F.coalesce(F.col("overall") == target, F.lit(False))
                                        .alias("_t")), "review_id")
    per_stem = flagged.groupBy("stem").agg(
        F.sum(F.when(F.col("_t"), F.col("count")).otherwise(0)).cast("long").alias("n_target"),
        F.sum(F.when(~F.col("_t"), F.col("count")).otherwise(0)).cast("long").alias("n_reference"))
    totals = per_stem.agg(F.sum("n_target").alias("_A"), F.sum("n_reference").alias("_B"))
    a, b = F.col("n_target").cast("double"), F.col("n_reference").cast("double")
    big_a, big_b = F.col("_A").cast("double"), F.col("_B").cast("double")
    c, d = big_a - a, big_b - b
    n = big_a + big_b
    expected = [F.try_divide(row * column, n) for row in (a + b, c + d) for column in (big_a, big_b)]
    small = expected[0] < 5
    for e in expected[1:]:
        small = small | (e < 5)
    yates = F.when(small, n / 2).otherwise(F.lit(0.0))
    # Without target or other reviews, or with a single stem, there is nothing to compare: NULL.
    chi2 = F.try_divide(n * (F.abs(a * d - b * c) - yates) ** 2, (a + b) * (c + d) * (a + c) * (b + d))
    signed = F.when(a * big_b < b * big_a, -chi2).otherwise(chi2)
    return (per_stem.crossJoin(F.broadcast(totals))
            .select("stem", "n_target", "n_reference", signed.alias("chi2")))


def keyness_extremes(scores: DataFrame, k: int = 20) -> DataFrame:
    """The k strongest stems on each side; rank 1 is the most extreme."""
    top = scores.orderBy(F.desc("chi2"), F.asc("stem")).limit(k).withColumn("side", F.lit("target"))
    bottom = scores.orderBy(F.asc("chi2"), F.asc("stem")).limit(k).withColumn("side", F.lit("reference"))
    w = Window.partitionBy("side").orderBy(
        F.when(F.col("side") == "target", -F.col("chi2")).otherwise(F.col("chi2")), F.asc("stem"))
    return (top.unionByName(bottom).withColumn("rank", F.row_number().over(w).cast("int"))
            .select("side", "rank", "stem", "chi2"))


def product_positive_share(reviews: DataFrame, threshold: float = POSITIVE_RATING) -> DataFrame:
    """Share of rated reviews at or above the threshold per product, worst first."""
    from patronlens.operators.ranking import competition_rank

    rated = reviews.where(F.col("overall").isNotNull())
    shares = (rated.groupBy("sku").agg(F.count_if(F.col("overall") >= threshold).alias("pos"),
                                       F.count(F.lit(1)).alias("tot"))
              .withColumn("pct", F.col("pos") / F.col("tot")))
    return competition_rank(shares, "pct", descending=False, out="rank")


def product_top_terms(reviews: DataFrame, stop_terms: DataFrame, k: int = 10) -> DataFrame:
    """Per product, its k most frequent raw terms without stop words (count desc, then term)."""
    terms = reviews.select("sku", F.explode(raw_tokens(F.col("text"))).alias("token")).select("sku", F.lower("token").alias("term"))
    per = (terms.join(stop_terms.select("term"), "term", "left_anti")
           .groupBy("sku", "term").agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy("sku").orderBy(F.desc("count"), F.asc("term"))
    return (per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("sku", "rank", "term", "count"))


def product_reviewers(df: DataFrame, key: str, value: str) -> DataFrame:
    """Distinct reviewers per product; exact for all but the very largest."""
    return distinct_count(df, key, value, "reviewers")


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer: reviews, distinct products, rated reviews, mean rating and
    the first and last review date, to tell heavy reviewers from one-off ones
    before sentiment work. The distinct product count is aggregated on
    (reviewer, product) first, so a prolific reviewer is split over tasks.
    """
    return reviews.groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("sku").alias("n_products"),
        F.count("overall").alias("n_rated"),
        F.avg("overall").alias("mean_rating"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))


def rating_trend(reviews: DataFrame) -> DataFrame:
    """Per product and review month: reviews, rated reviews and mean rating,
    with the product's linear trend of mean rating per month.

    Months are numbered year * 12 + month, so the slope is rating points per
    month. Reviews without a valid date form a NULL month that the trend
    skips. A product has at most one row per month, so the trend is a window
    over the product rather than an aggregate joined back.
    """
    monthly = reviews.groupBy("sku", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count("overall").alias("n_rated"),
        F.avg("overall").alias("mean_rating"))
    month_number = (F.year("month") * 12 + F.month("month")).cast("double")
    return monthly.withColumn("rating_slope",
                              F.regr_slope("mean_rating", month_number).over(Window.partitionBy("sku")))
