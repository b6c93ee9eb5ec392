"""Survival curve and purchase forecast on customers made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronlens.plans import repeat_purchases as forecast
from patronlens.plans import survival


def test_open_ended_times_stay_at_risk(spark):
    times = spark.createDataFrame([("fixed", 1, 1), ("fixed", 2, 0), ("fixed", 3, 1)], "rule string, weeks int, churned int")
    rows = [tuple(r) for r in survival.survival_curve(times).orderBy("weeks").collect()]
    assert rows == [("fixed", 1, 3, 1, pytest.approx(2 / 3), pytest.approx(2 / 3 * (1 / 6) ** 0.5)), ("fixed", 3, 1, 1, 0.0, None)]


def simulated(draw, customers, weeks, buy=(1.2, 4.0), leave=(0.8, 12.0)):
    """Active weeks of each customer, the first one included."""
    found = []
    for customer in range(customers):
        p, q = draw.beta(*buy), draw.beta(*leave)
        first = int(draw.integers(1, weeks - 5))
        end = min(weeks, first + int(draw.geometric(max(q, 1e-9))) - 1)
        found += [(customer, week) for week in range(first, end + 1) if week == first or draw.random() < p]
    return found


def test_chances_of_all_histories_add_up():
    model = forecast.BuyingModel((1.2, 4.0), (0.8, 12.0))
    n = 7
    total, buys = 0.0, 0.0
    for history in range(2**n):
        weeks = [w + 1 for w in range(n) if history >> w & 1]
        x, last, seen = (np.array([v]) for v in (len(weeks), max(weeks, default=0), n))
        chance = np.exp(model.log_likelihood(x, last, seen))[0]
        total += chance
        buys += chance * model.expected(x, last, seen, 3)[0]
    # Before anything is seen, the same weeks are expected to hold as many purchases.
    none = np.array([0])
    ahead = model.expected(none, none, none, n + 3) - model.expected(none, none, none, n)
    assert total == pytest.approx(1) and buys == pytest.approx(ahead[0])


def test_forecast_of_simulated_customers(spark):
    draw = np.random.default_rng(7)
    weeks = 130
    panel = spark.createDataFrame(simulated(draw, 4000, weeks), "custKey long, week int")
    today = spark.range(1).select(F.lit(weeks).alias("today"))
    rows = forecast.purchase_forecast(panel, today).toPandas()
    seen = rows.dropna(subset=["hindsight"])
    assert len(rows) == 4000 and rows.forecast.between(0, 26).all() and seen.hindsight.between(0, 26).all()
    assert rows.actual.isna().equals(rows.hindsight.isna()) and 0 < rows.hindsight.isna().sum() < 1000
    assert ((seen.hindsight - seen.actual) ** 2).mean() < 0.6 * seen.actual.var()
    assert seen.hindsight.mean() == pytest.approx(seen.actual.mean(), rel=0.1)
    # Later rows change nothing in hindsight.
    fewer = panel.where(f"week <= {weeks - 26} or (custKey % 2 = 0 and week % 3 = 0)")
    again = forecast.purchase_forecast(fewer, today).toPandas().set_index("custKey").hindsight
    assert np.allclose(again.reindex(seen.custKey), seen.hindsight)


def test_forecast_without_rows_or_past(spark):
    today = spark.range(1).select(F.lit(5).alias("today"))
    panel = spark.createDataFrame([(1, 3), (1, 5)], "custKey long, week int")
    (row,) = forecast.purchase_forecast(panel, today).collect()
    assert 0 < row.forecast < 26 and (row.hindsight, row.actual) == (None, None)
    assert forecast.purchase_forecast(panel.limit(0), today).count() == 0
