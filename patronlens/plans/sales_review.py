"""What changed in sales from one year to the next: by cause per brand, and from brand to brand.

The last twelve calendar months, up to that of the table's latest date, are
compared with the twelve before. The latest date is looked up first, so that the
scan of the sales itself only reads these two years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.sources.sales import normalise

PARTS = ["new_customers", "lost_customers", "volume", "price", "other"]
#: Moved doses below this are rounding.
LEAST_MOVE = 1e-6


def last_two_years(sales: DataFrame) -> DataFrame:
    """Normalised sales of both years; ``recent`` tells whether a row belongs to the later one."""
    latest = sales.agg(F.max("date").alias("day")).first().day
    month = F.trunc(F.lit(latest).cast("date"), "month")
    rows = sales.where(F.col("date") >= F.add_months(month, -23))
    return normalise(rows).withColumn("recent", F.col("date") >= F.add_months(month, -11))


def customer_changes(sales: DataFrame) -> DataFrame:
    """Per brand and customer, gross of both years and the parts that make up its change.

    A customer of one year only is new or lost. For one of both years, ``volume`` is
    the change in doses at the earlier price and ``price`` the rest; if there was less
    than one dose to take a price from, the whole change is ``other``. Rows without
    doses or gross are left out.
    """
    rows = last_two_years(sales).where("doses is not null and gross is not null")
    of_year = lambda value, recent: F.sum(F.when(F.col("recent") == recent, F.col(value)))
    totals = rows.groupBy("brand", "customer_id").agg(
        of_year("doses", False).alias("q0"), of_year("gross", False).alias("g0"),
        of_year("doses", True).alias("q1"), of_year("gross", True).alias("g1"))
    # A year without rows has null sums.
    q0, g0, q1, g1 = (F.col(c) for c in ("q0", "g0", "q1", "g1"))
    both, priced = g0.isNotNull() & g1.isNotNull(), q0 >= 1
    part = lambda condition, value: F.when(condition, value).otherwise(0.0)
    return totals.select(
        "brand", "customer_id", F.coalesce(g0, F.lit(0.0)).alias("earlier_gross"), F.coalesce(g1, F.lit(0.0)).alias("recent_gross"),
        part(g0.isNull(), g1).alias("new_customers"), part(g1.isNull(), -g0).alias("lost_customers"),
        part(both & priced, F.try_divide((q1 - q0) * g0, q0)).alias("volume"),
        part(both & priced, g1 - F.try_divide(q1 * g0, q0)).alias("price"), part(both & ~priced, g1 - g0).alias("other"))


def brand_changes(customers: DataFrame) -> DataFrame:
    """The same split summed per brand."""
    return customers.groupBy("brand").agg(*[F.sum(c).alias(c) for c in ("earlier_gross", "recent_gross", *PARTS)])


def brand_switches(sales: DataFrame) -> DataFrame:
    """Doses that customers moved from one brand to another, and how many customers did.

    What a customer takes less of one brand is spread over the brands it takes more
    of, in proportion to their rises. A null brand stands for the doses that the
    customer gained or gave up altogether. A customer has at most one entry per brand.
    """
    doses = F.coalesce("doses", F.lit(0.0))
    changes = last_two_years(sales).groupBy("customer_id", "brand").agg(F.sum(F.when(F.col("recent"), doses).otherwise(-doses)).alias("change"))
    customers = changes.groupBy("customer_id").agg(
        F.collect_list(F.struct("brand", "change")).alias("changes"), F.sum("change").alias("net"))
    # With the null brand taking up the difference, falls and rises have the same sum.
    balanced = F.concat("changes", F.array(F.struct(F.lit(None).cast("string").alias("brand"), (-F.col("net")).alias("change"))))
    sides = customers.select(balanced.alias("changes")).select(
        F.filter("changes", lambda c: c["change"] < 0).alias("falls"), F.filter("changes", lambda c: c["change"] > 0).alias("rises"))
    moves = (sides.withColumn("total", F.aggregate("rises", F.lit(0.0), lambda sum_, c: sum_ + c["change"]))
             .withColumn("fall", F.explode("falls")).withColumn("rise", F.explode("rises"))
             .select(F.col("fall.brand").alias("from_brand"), F.col("rise.brand").alias("to_brand"),
                     (-F.col("fall.change") * F.col("rise.change") / F.col("total")).alias("doses")))
    return (moves.where(F.col("doses") >= LEAST_MOVE).groupBy("from_brand", "to_brand")
            .agg(F.sum("doses").alias("doses"), F.count(F.lit(1)).alias("customers")))
