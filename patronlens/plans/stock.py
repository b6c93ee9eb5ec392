"""How many doses to hold per brand and state for the coming quarter.

A spare dose costs one, a missing one nine, so the stock to hold is what demand
exceeds one time in ten. A new quarter exceeds the largest of n earlier ones one
time in n + 1; the plan holds the largest three-month demand of the last year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.sources.sales import normalise

QUARTER = 3
#: Three-month demands compared, each beginning a month after the one before.
COMPARED = 12


def stock_plan(sales: DataFrame) -> DataFrame:
    """Per brand and state: ``stock`` for the next quarter, ``hindsight`` and ``actual`` for the last one.

    ``hindsight`` is the stock that the same rule would have set three months ago;
    both are null where nothing was sold before. Missing doses and months add nothing,
    and a stock is never negative. One pass over the sales sums each month of a pair.
    """
    latest = sales.agg(F.max("date").alias("day")).first().day
    rows = normalise(sales).withColumn("age", F.months_between(F.trunc(F.lit(latest).cast("date"), "month"), "month").cast("int"))
    ages = range(QUARTER + COMPARED + QUARTER - 1)
    monthly = rows.groupBy("brand", "customer_state").agg(
        *[F.coalesce(F.sum(F.when(F.col("age") == age, F.col("doses"))), F.lit(0.0)).alias(f"age_{age}") for age in ages],
        F.max("age").alias("oldest"))
    demand = lambda age: sum((F.col(f"age_{a}") for a in range(age + 1, age + QUARTER)), F.col(f"age_{age}"))

    def held(newest: int) -> Column:
        return F.greatest(F.lit(0.0), *[demand(age) for age in range(newest, newest + COMPARED)])

    known = F.col("oldest") >= QUARTER
    return monthly.select("brand", "customer_state", held(0).alias("stock"), F.when(known, held(QUARTER)).alias("hindsight"),
                          F.when(known, demand(0)).alias("actual"))
