"""How well the sentiment classifier does on reviews it has not seen.

The counts behind a naive Bayes model add up, so the model without a fold is the
model of everything minus that fold: all folds come from one pass over the reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.plans.churn import ratio
from patronlens.plans.reviews import POSITIVE_RATING
from patronlens.session import ensure_checkpoint_dir


def held_out_scores(reviews: DataFrame, stems: DataFrame, folds: int = 5, threshold: float = POSITIVE_RATING) -> DataFrame:
    """``review_id, fold, label, score`` of every rated review, by the model of the other folds.

    ``score`` is positive for a positive review. Stems and their number come from
    all reviews, rated or not.
    """
    ensure_checkpoint_dir(reviews.sparkSession)
    labels = reviews.select("review_id", F.pmod("review_id", F.lit(folds)).cast("int").alias("fold"),
                            (F.col("overall") >= threshold).cast("int").alias("label"))
    counted = stems.join(labels, "review_id").checkpoint()
    per_fold = counted.groupBy("stem", "fold").agg(*[
        F.sum(F.when(F.col("label") == c, F.col("count")).otherwise(0)).alias(f"n{c}") for c in (0, 1)])
    per_stem = per_fold.groupBy("stem").agg(F.sum("n0").alias("all0"), F.sum("n1").alias("all1"))
    corpus = per_stem.agg(F.sum("all0").alias("corpus0"), F.sum("all1").alias("corpus1"), F.count(F.lit(1)).alias("stems"))
    held = per_fold.groupBy("fold").agg(F.sum("n0").alias("held0"), F.sum("n1").alias("held1"))

    def log_chance(c: int):
        return F.log((F.col(f"all{c}") - F.col(f"n{c}") + 1) / (F.col(f"corpus{c}") - F.col(f"held{c}") + F.col("stems")))
    # Only stems that occur in a fold are ever asked for by its reviews.
    model = (per_fold.join(per_stem, "stem").join(F.broadcast(held), "fold").crossJoin(F.broadcast(corpus))
             .select("stem", "fold", (log_chance(1) - log_chance(0)).alias("weight")))
    scores = (counted.where("label is not null").join(model, ["stem", "fold"])
              .groupBy("review_id").agg(F.sum(F.col("count") * F.col("weight")).alias("score")))
    return (labels.where("label is not null").join(scores, "review_id", "left")
            .select("review_id", "fold", "label", F.coalesce("score", F.lit(0.0)).alias("score")))


def fold_metrics(scores: DataFrame) -> DataFrame:
    """Confusion counts and ratios per fold, positive reviews as the positive class."""
    hit = lambda label, positive: F.count_if((F.col("label") == label) & ((F.col("score") > 0) == F.lit(positive)))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return (scores.groupBy("fold").agg(hit(1, True).alias("tp"), hit(0, True).alias("fp"), hit(1, False).alias("fn"), hit(0, False).alias("tn"))
            .select("fold", "tp", "fp", "fn", "tn", ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"), ratio(tp, tp + fp).alias("precision"),
                    ratio(tp, tp + fn).alias("recall"), ratio(tn, tn + fp).alias("specificity")))
