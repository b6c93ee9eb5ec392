"""Model and audience tables against NumPy, on generated rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronlens.plans import churn, demand, reviews, targeting


def least_squares(x, y):
    estimate = np.linalg.lstsq(x, y, rcond=None)[0]
    rest = y - x @ estimate
    error = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * (rest @ rest) / (len(y) - x.shape[1]))
    return estimate, error


def test_brand_trend_pools_its_errors(spark):
    draw = np.random.default_rng(0)
    rows = [(b, t, 5.0 * k + (k - 1) * t + draw.normal()) for k, b in enumerate("ABC") for t in range(1, 9 + k)]
    got = {r.brand: r for r in demand.brand_trend(spark.createDataFrame(rows, "brand string, t int, doses double")).collect()}
    x = np.array([[float(b == c) for c in "ABC"] + [t * float(b == c) for c in "ABC"] for b, t, _ in rows])
    estimate, error = least_squares(x, np.array([y for *_, y in rows]))
    for k, b in enumerate("ABC"):
        assert (got[b].intercept, got[b].slope, got[b].slope_se) == pytest.approx((estimate[k], estimate[3 + k], error[3 + k]))
        assert got[b].t_value == pytest.approx(estimate[3 + k] / error[3 + k])


def test_brand_trend_with_a_brand_of_one_period(spark):
    rows = [("A", 1, 1.0), ("A", 2, 3.0), ("A", 3, 4.0), ("A", 4, 6.0), ("B", 2, 5.0), ("B", 2, 6.0), ("C", 1, None)]
    got = {r.brand: r for r in demand.brand_trend(spark.createDataFrame(rows, "brand string, t int, doses double")).collect()}
    x = np.array([[b == "A", b == "B", t * (b == "A")] for b, t, y in rows if y], float)
    estimate, error = least_squares(x, np.array([y for *_, y in rows if y]))
    assert got.keys() == {"A", "B"} and got["B"].intercept == pytest.approx(5.5)
    assert (got["A"].slope, got["A"].slope_se) == pytest.approx((estimate[2], error[2]))
    assert (got["B"].slope, got["B"].slope_se, got["B"].t_value, got["B"].p_value) == (None,) * 4
    exact = demand.brand_trend(spark.createDataFrame(rows[:2] + rows[4:5], "brand string, t int, doses double")).collect()
    assert {(r.brand, r.slope, r.slope_se, r.p_value) for r in exact} == {("A", 2.0, None, None), ("B", None, None, None)}


def test_last_quantity_model(spark):
    draw = np.random.default_rng(1)
    rows = [(*(float(v) for v in draw.uniform(1, 9, 5)), "XY"[i % 2], ["CLINIC", "HOSPITAL", "PHARMACY"][i % 3], float(draw.uniform(0, 50)))
            for i in range(60)]
    names = ["num_periods", "num_trans", "mu_doses", "last_t", "first_t", "brand", "customer_type", "last_doses"]
    left_out = [(1.0,) * 5 + ("X", "CLINIC", -1.0)]  # no logarithm
    fit = demand.last_quantity_model(spark.createDataFrame(rows + left_out, names))
    x = np.array([[1.0, *r[:5], r[5] == "Y", r[6] == "HOSPITAL", r[6] == "PHARMACY"] for r in rows], float)
    estimate, error = least_squares(x, np.log1p([r[7] for r in rows]))
    assert fit.n == 60 and sorted(fit.estimate) == pytest.approx(sorted(estimate))
    assert sorted(fit.std_error) == pytest.approx(sorted(error))


@pytest.fixture(scope="module")
def campaign(spark):
    draw = np.random.default_rng(2)
    rows = []
    for i in range(100):
        views, decile = float(draw.integers(1, 50)), float(draw.integers(1, 11))
        y0 = 3 + 2 * views - decile + draw.normal()
        rows.append((i, y0 + 4, y0, y0 + 4, 1, i % 2, views, decile))
    return rows, spark.createDataFrame(rows, "CUSTID long, CART_TOTAL double, CART_TOTAL_Y0 double, CART_TOTAL_Y1 double, "
                                       "ASSIGNED_DISPLAY_AD int, ATTRIB_DISPLAY_AD int, PAGE_VIEWS double, ESTIMATED_INCOME_DECILE double")


def test_potential_outcome_models(campaign):
    rows, customers = campaign
    x = np.array([[1.0, *r[6:]] for r in rows])
    got = targeting.potential_outcome_models(customers).collect()
    for outcome, column in (("Y0", 2), ("Y1", 3)):
        estimate, error = least_squares(x, np.array([r[column] for r in rows]))
        own = [r for r in got if r.outcome == outcome]
        assert [r.estimate for r in own] == pytest.approx(list(estimate))
        assert [r.std_error for r in own] == pytest.approx(list(error))


def test_audience_and_budget(campaign):
    rows, customers = campaign
    quintiles = customers.withColumn("quintile", (F.col("CUSTID") / 20).cast("int") + 1)
    profile = {r.quintile: r for r in targeting.quintile_profile(quintiles).collect()}
    assert profile[5].n == 20 and profile[5].mean_cart_total == pytest.approx(np.mean([r[1] for r in rows[80:]]))
    flagged = targeting.target_top_quintile(quintiles).where("new_target = 1").select("CUSTID").collect()
    assert sorted(r.CUSTID for r in flagged) == list(range(80, 100))
    spend = {r.quintile: (r.attributed, r.share, r.spend) for r in targeting.budget_allocation(
        quintiles.withColumn("ATTRIB_DISPLAY_AD", F.when(F.col("quintile") > 3, F.col("ATTRIB_DISPLAY_AD")).otherwise(0))).collect()}
    assert spend[5] == (10, 0.5, 5000.0) and spend[1] == (0, 0.0, 0.0)


def test_alive_probability_is_the_rescaled_last_score(spark):
    class Fit:
        def probability(self):
            return F.col("p")
    panel = spark.createDataFrame([(1, 1, 2, 0.1), (1, 2, 2, 0.5), (2, 4, 4, 0.9), (3, 5, 5, None)],
                                  "custKey long, week int, last_week int, p double")
    got = {r.custKey: r.alive for r in churn.alive_probability(panel, Fit()).collect()}
    assert got == {1: pytest.approx(0.5), 2: pytest.approx(0.0), 3: None}


def test_stem_counts_and_top_stems(spark):
    all_reviews = spark.createDataFrame([(1,), (2,), (3,)], "review_id long")
    stems = spark.createDataFrame([(1, "love", 2), (2, "dog", 2), (3, "cat", 1)], "review_id long, stem string, count int")
    assert dict(reviews.term_count(all_reviews, stems).collect()) == {1: 2, 2: 0, 3: 0}
    assert [tuple(r) for r in reviews.top_stems(stems, 2).orderBy("rank").collect()] == [(1, "dog", 2), (2, "love", 2)]
