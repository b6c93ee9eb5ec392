"""Looking back: what earlier forecasts, labels and values would have said, beside what happened."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.operators.ranking import global_ntile
from patronlens.plans import churn, demand

FORECAST_PERIODS = 5
YEAR = 52


def forecast_errors(indexed: DataFrame, horizon: int = FORECAST_PERIODS) -> DataFrame:
    """Per brand and model, how far forecasts of the last ``horizon`` periods miss the doses.

    Three models see the earlier periods only: the trend of the customer-brand
    pair, the trend of the brand, and the pair's mean. Rows of pairs without a
    trend are left out for all three.
    """
    known = indexed.where(F.col("doses").isNotNull()).crossJoin(F.broadcast(demand.last_period(indexed).toDF("last_t")))
    past, later = known.where(F.col("t") <= F.col("last_t") - horizon), known.where(F.col("t") > F.col("last_t") - horizon)
    pairs = demand.series_trend(past).where("slope is not null").select(
        "customer_id", "brand", F.col("intercept").alias("a"), F.col("slope").alias("b"), F.col("_my").alias("mean"))
    brands = demand.brand_trend(past).select("brand", F.col("intercept").alias("brand_a"), F.col("slope").alias("brand_b"))
    t = F.col("t")
    models = {"series": F.col("a") + F.col("b") * t, "brand": F.col("brand_a") + F.col("brand_b") * t, "mean": F.col("mean")}
    errors = later.join(pairs, ["customer_id", "brand"]).join(brands, "brand").select("brand", F.inline(F.array(*[
        F.struct(F.lit(model).alias("model"), (value - F.col("doses")).alias("error")) for model, value in models.items()])))
    return errors.groupBy("brand", "model").agg(
        F.count("error").alias("n"), F.avg(F.abs("error")).alias("mae"), F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"),
        F.avg("error").alias("bias"))


def since_then(panel: DataFrame, today: int, horizon: int = YEAR) -> DataFrame:
    """Per customer, active weeks and spend in the last ``horizon`` weeks up to ``today``."""
    return panel.where(F.col("week") > today - horizon).groupBy("custKey").agg(
        F.count(F.lit(1)).cast("int").alias("later_weeks"), F.sum("gross").alias("actual_value"))


def judged_then(customers: DataFrame, clv: DataFrame, later: DataFrame) -> DataFrame:
    """Labels and value of the customers known then, beside what each has bought since."""
    labels = customers.select("custKey", churn.fixed_label().alias("fixed_churned"), churn.adaptive_label().alias("adaptive_churned"))
    return (labels.join(clv.select("custKey", "clv"), "custKey", "left").join(later, "custKey", "left")
            .select("custKey", "fixed_churned", "adaptive_churned", "clv", F.coalesce("later_weeks", F.lit(0)).alias("later_weeks"),
                    F.col("later_weeks").isNotNull().cast("int").alias("returned"),
                    F.coalesce("actual_value", F.lit(0.0)).alias("actual_value")))


def returned_by_label(judged: DataFrame) -> DataFrame:
    """Share of customers that bought again, per churn rule and label."""
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(f"{rule}_churned").alias("churned")) for rule in ("fixed", "adaptive")])
    return judged.select("returned", F.inline(rules)).groupBy("rule", "churned").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("returned").alias("returned"))


def value_by_tenth(judged: DataFrame) -> DataFrame:
    """Mean predicted and actual value per tenth of customers by predicted value, 10 highest."""
    valued = judged.where(F.col("clv").isNotNull())
    return global_ntile(valued, [F.col("clv"), F.col("custKey")], 10, "tenth").groupBy("tenth").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("clv").alias("mean_clv"), F.avg("actual_value").alias("mean_actual_value"))
