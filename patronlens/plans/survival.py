"""How long customers stay: a product-limit (Kaplan-Meier) curve under both churn rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronlens.plans.churn import adaptive_label, fixed_label


def lifetimes(customers: DataFrame) -> DataFrame:
    """``rule, weeks, churned`` for every customer: its lifetime if it churned, else its age so far."""
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), label.alias("churned"))
                      for rule, label in (("fixed", fixed_label()), ("adaptive", adaptive_label()))])
    age = F.col("lifetime") + F.when(F.col("churned") == 1, 0).otherwise(F.col("currentperiod"))
    return customers.select("lifetime", "currentperiod", F.inline(rules)).select("rule", age.cast("int").alias("weeks"), "churned")


def survival_curve(times: DataFrame) -> DataFrame:
    """Share still alive after each number of weeks at which someone churned.

    Customers that have not churned count as alive for as long as they were seen.
    ``std_error`` is Greenwood's; it is NULL once nobody is left. After the first
    aggregation there is one row per rule and week, so the windows are small.
    """
    later = Window.partitionBy("rule").orderBy(F.desc("weeks"))
    so_far = Window.partitionBy("rule").orderBy("weeks")
    counts = (times.groupBy("rule", "weeks").agg(F.count(F.lit(1)).alias("_n"), F.sum("churned").cast("long").alias("churned"))
              .withColumn("at_risk", F.sum("_n").over(later)).where(F.col("churned") > 0))
    left = F.col("at_risk") - F.col("churned")
    survival = F.when(F.min(left).over(so_far) == 0, 0.0).otherwise(
        F.exp(F.sum(F.log(F.when(left > 0, left / F.col("at_risk")))).over(so_far)))
    spread = F.sqrt(F.sum(F.try_divide(F.col("churned").cast("double"), F.col("at_risk").cast("double") * left)).over(so_far))
    return (counts.withColumn("survival", survival)
            .withColumn("std_error", F.when(F.col("survival") > 0, F.col("survival") * spread))
            .select("rule", "weeks", "at_risk", "churned", "survival", "std_error"))
