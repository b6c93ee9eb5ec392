"""Who should get an offer to stay, and who is left without one to compare with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.operators.ranking import global_row_number
from patronlens.plans.churn import discounted_value
from patronlens.sources.purchases import unit_hash

#: One customer in this many belongs to the audience.
AUDIENCE = 5


def offer_groups(customers: DataFrame, seed: int = 11) -> DataFrame:
    """The fifth of the customers whose churn risk costs most, half of them with ``offer`` 1.

    ``value_at_risk`` is what a customer would be worth beyond ``clv`` if it were sure
    to stay. Customers without a value are left out. The halves depend only on the
    seed and the keys in the audience.
    """
    stays = discounted_value(F.col("mupurchase"), F.col("remaining"), F.lit(0.0))
    valued = (customers.where("clv is not null").select("custKey", "mupurchase", "remaining", "alive", "clv")
              .withColumn("value_at_risk", stays - F.col("clv")))
    ranked = global_row_number(valued, [F.desc("value_at_risk"), "custKey"], "rank", total_out="n")
    audience = ranked.where(F.col("rank") * AUDIENCE <= F.col("n")).drop("n").withColumn("draw", unit_hash(seed, F.col("custKey")))
    drawn = global_row_number(audience, ["draw", "custKey"], "turn", total_out="n")
    return drawn.select("custKey", F.col("rank").cast("int").alias("rank"), "mupurchase", "remaining", "alive", "clv",
                        "value_at_risk", (F.col("turn") * 2 <= F.col("n")).cast("int").alias("offer"))
