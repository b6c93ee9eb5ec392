"""Token rules, keyness edge cases, smoothing and retention, on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronlens.functions.text import raw_tokens, word_tokens
from patronlens.operators.smoothing import loess_fit
from patronlens.plans import churn, reviews


@pytest.mark.parametrize("text, tokens", [
    ("Awww. so cute", ["Awww", "so", "cute"]),
    ("www.shop.example nice", ["nice"]),
    ("SEE WWW.X.TEST NOW", ["SEE", "NOW"]),
    ("Https://a.example Fine", ["Fine"]),
    ("see\nhttps://a.example/x?y http://b.example now", ["see", "now"]),
])
def test_urls_start_a_run(spark, text, tokens):
    assert spark.range(1).select(word_tokens(F.lit(text))).first()[0] == tokens


def test_raw_tokens_keep_inner_marks(spark):
    assert spark.range(1).select(raw_tokens(F.lit("great--toy, isn't -it"))).first()[0] == ["great--toy", ",", "isn't", "-", "it"]


def test_keyness_is_null_without_a_side_or_a_second_stem(spark):
    stems = spark.createDataFrame([(1, "a", 2), (1, "b", 1), (2, "a", 1)], "review_id long, stem string, count int")
    rated = lambda *stars: spark.createDataFrame(list(enumerate(stars, 1)), "review_id long, overall double")
    assert [r.chi2 for r in reviews.keyness(rated(5.0, 4.0), stems).collect()] == [None, None]
    assert [r.chi2 for r in reviews.keyness(rated(1.0, 4.0), stems.where("stem = 'a'")).collect()] == [None]


def test_keyness_extremes_break_ties_by_stem(spark):
    scores = spark.createDataFrame([("c", 2.0), ("b", 2.0), ("a", -1.0), ("d", -1.0)], "stem string, chi2 double")
    got = {(r.side, r["rank"]): r.stem for r in reviews.keyness_extremes(scores, 2).collect()}
    assert got == {("target", 1): "b", ("target", 2): "c", ("reference", 1): "a", ("reference", 2): "d"}


def test_smoother_reproduces_a_quadratic():
    x = np.arange(30.0)
    y = 3 - 2 * x + 0.5 * x ** 2
    fit = loess_fit(x, np.ones(30), y, y ** 2, np.linspace(0, 29, 7), 0.75).fit
    assert fit.to_numpy() == pytest.approx(3 - 2 * np.linspace(0, 29, 7) + 0.5 * np.linspace(0, 29, 7) ** 2)


@pytest.mark.parametrize("points", [2, 3, 4, 5, 12])
def test_smoother_stays_near_short_series(points):
    y = np.random.default_rng(points).uniform(0, 0.1, points)
    x = np.arange(float(points))
    fit = loess_fit(x, np.ones(points), y, y ** 2, np.linspace(0, points - 1, 20), 0.75).fit.dropna()
    assert fit.between(-0.2, 0.3).all()


def test_retention_leaves_out_customers_not_yet_observable(spark):
    # The data end in week 3: customer 2, who enters in week 3, has no offset 1 or 2.
    features = spark.createDataFrame([(1, 1, 1), (1, 1, 2), (1, 1, 3), (2, 3, 3)], "custKey long, first_week int, week int")
    got = {r.offset_weeks: (r.active, r.cohort_size) for r in churn.cohort_retention(features).collect()}
    assert got == {0: (2, 2), 1: (1, 1), 2: (1, 1)}
