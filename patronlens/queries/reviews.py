"""Review-mining queries over ``product_reviews`` and ``stop_terms``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.operators.smoothing import loess_smooth
from patronlens.plans import phrases, sentiment_validation, topics
from patronlens.plans import reviews as plan
from patronlens.queries import read_table
from patronlens.sources import reviews as src


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.review_table(read_table(spark, tables_dir, "product_reviews"))


def _stop_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_terms")


def _stems(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    reviews = _reviews(spark, tables_dir)
    return reviews, plan.stemmed_terms(plan.document_terms(reviews, _stop_terms(spark, tables_dir)))


def first_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.first_reviews(read_table(spark, tables_dir, "product_reviews"), 2000)


def review_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.token_rows(_reviews(spark, tables_dir))


def review_tokens_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.token_rows(_reviews(spark, tables_dir), raw=True)


def document_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.document_length(_reviews(spark, tables_dir))


def document_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.document_terms(_reviews(spark, tables_dir), _stop_terms(spark, tables_dir)).select(
        "review_id", "term", "count")


def stemmed_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stems(spark, tables_dir)[1].select("review_id", "stem", "count")


def term_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews, stems = _stems(spark, tables_dir)
    return plan.term_count(reviews, stems)


def top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.top_stems(_stems(spark, tables_dir)[1], 10)


def _term_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews, stems = _stems(spark, tables_dir)
    return plan.term_trend(reviews, stems)


def term_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _term_trend(spark, tables_dir).select("date", "hits", "total", "pct")


def term_trend_smooth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span 0.05 smooth of the daily stem share, with a 95% band."""
    daily = _term_trend(spark, tables_dir).where(F.col("date").isNotNull()).withColumn(
        "_day", F.unix_date("date"))
    smooth = loess_smooth(daily, [], "_day", "pct", span=0.05)
    return smooth.select("point", F.date_from_unix_date(F.round("x").cast("int")).alias("date"),
                         "fit", "se", "lower", "upper")


def sentiment_nb_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews, stems = _stems(spark, tables_dir)
    return plan.naive_bayes_fit(reviews, stems)


def sentiment_nb_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews, stems = _stems(spark, tables_dir)
    return plan.naive_bayes_predict(reviews, stems, plan.naive_bayes_fit(reviews, stems))


def keyness(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews, stems = _stems(spark, tables_dir)
    return plan.keyness(reviews, stems)


def keyness_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.keyness_extremes(keyness(spark, tables_dir), 20)


def product_positive_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.product_positive_share(_reviews(spark, tables_dir)).select("sku", "pos", "tot", "pct", "rank")


def product_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.product_top_terms(_reviews(spark, tables_dir), _stop_terms(spark, tables_dir), 10)


def product_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reviews(spark, tables_dir).agg(F.count(F.lit(1)).alias("n_reviews"),
                                           F.count_distinct("sku").alias("n_products"))


def reviews_per_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reviews(spark, tables_dir).groupBy("overall").agg(F.count(F.lit(1)).alias("n"))


def product_mean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reviews(spark, tables_dir).groupBy("sku").agg(
        F.count("overall").alias("n_rated"), F.avg("overall").alias("mean_rating"))


def approx_product_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "product_reviews")
    return plan.product_reviewers(raw, "asin", "reviewerID")


def reviewer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews, products, ratings and active dates per reviewer."""
    return plan.reviewer_activity(_reviews(spark, tables_dir)).select(
        "reviewer_id", "n_reviews", "n_products", "n_rated", "mean_rating", "first_date", "last_date")


def review_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly review count and mean rating per product, with its rating trend."""
    return plan.rating_trend(_reviews(spark, tables_dir)).select(
        "sku", "month", "n_reviews", "n_rated", "mean_rating", "rating_slope")


def review_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-word phrases: occurrences, reviews, their mean rating and how firmly the words belong together."""
    return phrases.phrases(phrases.neighbours(_reviews(spark, tables_dir), _stop_terms(spark, tables_dir)))


def sentiment_cross_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the sentiment classifier does on each fifth of the reviews when trained on the others."""
    return sentiment_validation.fold_metrics(sentiment_validation.held_out_scores(*_stems(spark, tables_dir)))


def complaint_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten recurring topics in reviews rated below 4, with their typical stems and share."""
    return topics.topics(topics.complaint_stems(*_stems(spark, tables_dir)))
