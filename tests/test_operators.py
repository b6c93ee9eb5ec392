"""Small exact cases for the operators, on rows built here."""

import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from patronlens.functions.dates import parse_mdy, parse_ymd, week_of_year
from patronlens.functions.distributions import t_quantile, t_two_sided_p
from patronlens.functions.text import raw_tokens, word_tokens
from patronlens.operators import distributions as dist
from patronlens.operators.ranking import competition_rank, exact_quantiles, global_ntile, global_row_number
from patronlens.operators.regression import fit_logistic, fit_ols
from patronlens.plans import churn, demand, reviews, targeting
from patronlens.sources.purchases import unit_hash


def test_parse_ymd_rejects_impossible_days(spark):
    df = spark.createDataFrame([("20200131",), ("20200230",), ("junk",), (" 20180714",), ("2018-07-14",),
                                ("2019-11-02 00:00:00",), ("14/07/2018",), ("20181301",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_ymd(F.col("s"))).collect()]
    assert [str(d) if d else None for d in got] == [
        "2020-01-31", None, None, "2018-07-14", "2018-07-14", None, None, None, None]


def test_parse_mdy_and_week_of_year(spark):
    df = spark.createDataFrame([("01 9, 2014",), ("12 31, 2013",), ("13 45, 2013",), ("unknown",),
                                ("2013-05-06",)], "s string")
    got = [r[0] for r in df.select(parse_mdy(F.col("s"))).collect()]
    assert [str(d) if d else None for d in got] == ["2014-01-09", "2013-12-31", None, None, None]
    days = spark.createDataFrame([("2021-01-01",), ("2021-01-07",), ("2021-01-08",), ("2019-12-31",)], "d string")
    weeks = [r[0] for r in days.select(week_of_year(F.to_date("d"))).collect()]
    assert weeks == [1, 1, 2, 53]


# Customers A-F with their active weeks; the latest week in the data is 20.
ACTIVE_WEEKS = {"A": [1, 2, 3], "B": [1, 5, 10, 20], "C": [2], "D": [10, 16], "E": [11, 12, 14], "F": [8, 15]}


@pytest.fixture
def customers(spark):
    ids = {k: i + 1 for i, k in enumerate(ACTIVE_WEEKS)}
    rows = [(ids[k], w, 10.0, 1) for k, ws in ACTIVE_WEEKS.items() for w in ws]
    panel = spark.createDataFrame(rows, "custKey long, week int, gross double, num_sku long")
    table = churn.customer_table(churn.customer_week_features(panel))
    return {r["custKey"]: r for r in churn.remaining_lifetime(table).select(
        "*", churn.fixed_label().alias("fixed"), churn.adaptive_label().alias("adaptive")).collect()}, ids


def test_churn_figures(customers):
    table, ids = customers
    expected = {  # lifetime, currentperiod, muperiod, sdperiod, fixed, adaptive, remaining
        "A": (3, 17, 1, 0.0, 1, 1, 5), "B": (20, 0, 6, 3.214550, 0, 0, 32), "C": (1, 18, 0, 116.0, 1, 0, 7),
        "D": (7, 4, 6, 116.0, 0, 0, 1), "E": (4, 6, 1, 0.707107, 1, 1, 4), "F": (8, 5, 7, 116.0, 1, 0, 0)}
    for key, (life, cur, mu, sd, fixed, adaptive, remaining) in expected.items():
        r = table[ids[key]]
        assert (r["lifetime"], r["currentperiod"], r["muperiod"]) == (life, cur, mu)
        assert r["sdperiod"] == pytest.approx(sd, abs=1e-6)
        assert (r["fixed"], r["adaptive"], r["remaining"]) == (fixed, adaptive, remaining)


def test_discounted_value_matches_explicit_sum(spark):
    df = spark.createDataFrame([(100.0, 12, 0.112), (100.0, 1, 0.112), (100.0, 0, 0.112)], "m double, n int, p double")
    got = [r[0] for r in df.select(churn.discounted_value(F.col("m"), F.col("n"), F.col("p"))).collect()]
    g = 1.05 * 1.112
    assert got[0] == pytest.approx(sum(100 / g ** t for t in range(1, 13)))
    assert got[0] == pytest.approx(503.719935, abs=1e-6)
    assert got[1] == pytest.approx(85.645769, abs=1e-6)
    assert got[2] == 0.0


def test_classification_metrics_example(spark):
    rows = [(0, 0)] * 6 + [(0, 1)] * 2 + [(1, 0)] + [(1, 1)] + [(1, None)]
    scores = spark.createDataFrame(rows, "churned int, predicted int")
    r = churn.classification_metrics(scores).first()
    assert (r.tp, r.fp, r.fn, r.tn) == (1, 2, 1, 6)
    assert (r.accuracy, r.recall, r.specificity) == pytest.approx((0.7, 0.5, 0.75))
    assert r.precision == pytest.approx(1 / 3)
    assert r.f1 == pytest.approx(0.4)
    assert r.recall_specificity_hmean == pytest.approx(0.6)


def test_cross_table_has_all_cells(spark):
    scores = spark.createDataFrame([(0, 1), (0, 1), (1, 1)], "churned int, predicted int")
    cells = {(r.churned, r.predicted): r for r in churn.cross_table(scores).collect()}
    assert set(cells) == {(0, 0), (0, 1), (1, 0), (1, 1)}
    assert cells[(0, 0)].n == 0 and cells[(0, 0)].col_share is None
    assert cells[(0, 1)].row_share == 1.0 and cells[(0, 1)].table_share == pytest.approx(2 / 3)


def test_train_test_split_is_exact_and_reproducible(spark):
    panel = spark.range(0, 1001).select(F.col("id").alias("custKey"), (F.col("id") % 7).cast("int").alias("week"))
    first = churn.train_test_split(panel, 0.7, seed=5)
    counts = dict(first.groupBy("split").count().collect())
    assert counts == {"train": math.ceil(0.7 * 1001), "test": 1001 - math.ceil(0.7 * 1001)}
    again = churn.train_test_split(panel.repartition(3), 0.7, seed=5)
    assert first.exceptAll(again).count() == 0


def test_exact_cut_for_round_shares(spark):
    panel = spark.range(0, 10).select(F.col("id").alias("custKey"), F.lit(1).alias("week"))
    counts = dict(churn.train_test_split(panel, 0.7).groupBy("split").count().collect())
    assert counts["train"] == 7


def test_only_rows_near_the_cut_are_numbered(spark, monkeypatch):
    panel = spark.range(4000).select(F.col("id").alias("custKey"), F.lit(1).alias("week"))
    number, numbered = churn.global_row_number, []
    monkeypatch.setattr(churn, "global_row_number",
                        lambda df, *args, **kw: numbered.append(df.count()) or number(df, *args, **kw))
    got = churn.train_test_split(panel, 0.7, seed=5)
    assert 0 < sum(numbered) < 1000
    # The whole table ordered and cut in one window.
    order = Window.orderBy(unit_hash(5, F.col("custKey"), F.col("week")), "custKey", "week")
    plain = panel.withColumn("split", F.when(F.row_number().over(order) <= 2800, "train").otherwise("test"))
    assert got.columns == plain.columns
    assert got.exceptAll(plain).count() == 0 and got.count() == 4000


def test_split_is_exact_for_repeated_null_and_no_keys(spark):
    rows = [(None, 1)] * 30 + [(7, None)] * 50 + [(k, 2) for k in range(21)]
    for some in (rows, [(7, 1)] * 10, [(None, None)], []):
        panel = spark.createDataFrame(some, "custKey long, week int")
        got = churn.train_test_split(panel, 0.7)
        train = -(-7 * len(some) // 10)
        assert got.where("split = 'train'").count() == train
        assert got.where("split = 'test'").count() == len(some) - train
        assert got.drop("split").exceptAll(panel).count() == 0


def test_global_ntile_equals_window_ntile(spark):
    for n in (1, 2, 5, 7, 13, 60):
        df = spark.range(n).select(F.col("id"), ((F.col("id") * 37) % 11).alias("score"))
        ours = global_ntile(df, [F.col("score"), F.col("id")], 5, "tile")
        ref = df.withColumn("ref", F.ntile(5).over(Window.orderBy("score", "id")))
        joined = ours.join(ref, "id")
        assert joined.where(F.col("tile") != F.col("ref")).count() == 0


def test_global_row_number_is_dense_and_ordered(spark):
    df = spark.range(500).select(((F.col("id") * 7919) % 500).alias("k"))
    numbered = global_row_number(df, [F.col("k")], "rn").collect()
    assert sorted(r.rn for r in numbered) == list(range(1, 501))
    assert all(r.rn == r.k + 1 for r in numbered)


def test_competition_rank_shares_ties(spark):
    df = spark.createDataFrame([("a", 5), ("b", 3), ("c", 5), ("d", 1), ("e", 3)], "k string, n long")
    ranks = dict(competition_rank(df, "n", descending=True).select("k", "rank").collect())
    assert ranks == {"a": 1, "c": 1, "b": 3, "e": 3, "d": 5}


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    got = dict(exact_quantiles(df, "x", [0.25, 0.5, 0.75]).collect())
    assert got == pytest.approx({0.25: 1.75, 0.5: 2.5, 0.75: 4.75})
    summary = dist.five_number_summary(df, "x").first()
    assert (summary.n, summary.min_value, summary.max_value) == (4, 1.0, 10.0)
    assert summary.mean_value == pytest.approx(4.0)


def test_rolling_stock_counts_rows(spark):
    rows = [("c", "B", "T", "S", f"2020-0{i + 1}-01", d) for i, d in enumerate([10.0, 20.0, 30.0, 60.0])]
    df = spark.createDataFrame(rows, "customer_id string, brand string, customer_type string, "
                                     "customer_state string, m string, doses double").withColumn("month", F.to_date("m"))
    got = [r.doses3 for r in demand.rolling_stock(df).orderBy("month").collect()]
    assert got == [None, None, 60.0, 110.0]


def test_series_trend_example(spark):
    df = spark.createDataFrame([("c", "B", t, y) for t, y in [(1, 10.0), (2, 20.0), (4, 30.0), (5, 60.0)]],
                               "customer_id string, brand string, t int, doses double")
    r = demand.series_trend(df).first()
    assert (r.slope, r.intercept, r.r2) == pytest.approx((11.0, -3.0, 0.864286), abs=1e-6)
    x, y = np.array([1, 2, 4, 5.0]), np.array([10, 20, 30, 60.0])
    resid = y - (-3 + 11 * x)
    assert r.sigma == pytest.approx(math.sqrt(resid @ resid / 2))


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(200, 2))
    level = rng.choice(["a", "b", "c"], size=200)
    y = 1.0 + x @ np.array([2.0, -1.0]) + (level == "b") * 0.5 + rng.normal(scale=0.3, size=200)
    rows = [(float(y[i]), float(x[i, 0]), float(x[i, 1]), str(level[i])) for i in range(200)]
    df = spark.createDataFrame(rows, "y double, x1 double, x2 double, f string")
    fit = fit_ols(df, "y", ["x1", "x2"], ["f"])
    design = np.column_stack([np.ones(200), level == "b", level == "c", x]).astype(float)
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert fit.terms == ["intercept", "f=b", "f=c", "x1", "x2"]
    assert fit.estimate == pytest.approx(list(beta), abs=1e-9)
    resid = y - design @ beta
    sigma2 = resid @ resid / (200 - 5)
    se = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * sigma2)
    assert fit.std_error == pytest.approx(list(se), rel=1e-7)
    assert fit.r2 == pytest.approx(1 - resid @ resid / np.sum((y - y.mean()) ** 2))


def test_ols_without_intercept_is_group_mean(spark):
    df = spark.createDataFrame([(1.0, 1), (3.0, 1), (10.0, 0), (5.0, 1)], "y double, flag int")
    fit = fit_ols(df, "y", ["flag"], intercept=False)
    assert fit.estimate[0] == pytest.approx(3.0)
    rss = (1 - 3) ** 2 + 0 + 100 + (5 - 3) ** 2
    assert fit.std_error[0] == pytest.approx(math.sqrt(rss / 3 / 3))


def test_logistic_matches_newton(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 2))
    p = 1 / (1 + np.exp(-(-0.5 + x @ np.array([1.2, -0.7]))))
    y = (rng.uniform(size=400) < p).astype(float)
    df = spark.createDataFrame([(float(y[i]), float(x[i, 0]), float(x[i, 1])) for i in range(400)],
                               "y double, a double, b double")
    fit = fit_logistic(df, "y", ["a", "b"])
    design = np.column_stack([np.ones(400), x])
    beta = np.zeros(3)
    for _ in range(50):
        mu = 1 / (1 + np.exp(-design @ beta))
        hess = design.T @ (design * (mu * (1 - mu))[:, None])
        beta = beta + np.linalg.solve(hess, design.T @ (y - mu))
    mu = 1 / (1 + np.exp(-design @ beta))
    se = np.sqrt(np.diag(np.linalg.inv(design.T @ (design * (mu * (1 - mu))[:, None]))))
    assert fit.estimate == pytest.approx(list(beta), abs=1e-6)
    assert fit.std_error == pytest.approx(list(se), rel=1e-5)
    deviance = -2 * np.sum(y * np.log(mu) + (1 - y) * np.log(1 - mu))
    assert fit.residual_deviance == pytest.approx(deviance, rel=1e-8)
    assert fit.aic == pytest.approx(deviance + 6, rel=1e-8)


def test_t_distribution_helpers():
    assert t_two_sided_p(2.0, 10) == pytest.approx(0.07338803, abs=1e-7)
    assert t_quantile(0.975, 10) == pytest.approx(2.228139, abs=1e-5)


def test_roi_example(spark):
    quintiles = spark.createDataFrame([(5,)] * 575 + [(1,)] * 5, "quintile int")
    budget = spark.createDataFrame([(5, 3329.0)], "quintile int, spend double")
    r = targeting.segment_roi(quintiles, budget, 62.563).first()
    assert r.roi == pytest.approx(9.806166, abs=1e-6)
    assert r.roi_pct == pytest.approx(980.6166, abs=1e-4)


def test_keyness_examples(spark):
    # Totals: target 100 and reference 200 stem tokens over three stems and filler.
    counts = [("s1", 30, 10), ("s2", 4, 1), ("s3", 5, 40), ("filler", 61, 149)]
    rows = [(1, s, a) for s, a, _ in counts] + [(2, s, b) for s, _, b in counts]
    stems = spark.createDataFrame(rows, "review_id long, stem string, count int")
    revs = spark.createDataFrame([(1, 1.0), (2, 5.0)], "review_id long, overall double")
    got = dict(reviews.keyness(revs, stems).select("stem", "chi2").collect())
    assert got["s1"] == pytest.approx(36.057692, abs=1e-6)
    assert got["s2"] == pytest.approx(3.076271, abs=1e-6)
    assert got["s3"] == pytest.approx(-11.764706, abs=1e-6)


def test_tokenizers(spark):
    df = spark.createDataFrame([("Great toy!! 10/10, see www.x.test",), ("Fun!! 3-pack",),
                                ("'quoted' don't -dash- e-mail",), (None,)], "t string")
    words = [r[0] for r in df.select(word_tokens(F.col("t"))).collect()]
    assert words[0] == ["Great", "toy", "see"]
    assert words[2] == ["quoted", "don't", "dash", "e-mail"]
    assert words[3] == []
    raw = [r[0] for r in df.select(raw_tokens(F.col("t"))).collect()]
    assert raw[1] == ["Fun", "!", "!", "3-pack"]


def test_stemmed_counts_merge(spark):
    revs = spark.createDataFrame([(1, "love loved LOVES loving the toy")], "review_id long, text string")
    stops = spark.createDataFrame([("the",)], "term string")
    stems = dict(reviews.stemmed_terms(reviews.document_terms(revs, stops)).select("stem", "count").collect())
    assert stems == {"love": 4, "toy": 1}


def test_naive_bayes_brute_force(spark):
    texts = [(1, "good fun toy", 5.0), (2, "bad broken toy", 1.0), (3, "fun fun", 4.0), (4, "broken", None)]
    revs = spark.createDataFrame(texts, "review_id long, text string, overall double")
    stops = spark.createDataFrame([("the",)], "term string")
    stems = reviews.stemmed_terms(reviews.document_terms(revs, stops))
    model = {(r.stem, r.label): r.prob for r in reviews.naive_bayes_fit(revs, stems).collect()}
    vocab = {"good", "fun", "toy", "bad", "broken"}
    pos = {"good": 1, "fun": 3, "toy": 1}
    neg = {"bad": 1, "broken": 1, "toy": 1}
    for w in vocab:
        assert model[(w, 1)] == pytest.approx((pos.get(w, 0) + 1) / (5 + 5))
        assert model[(w, 0)] == pytest.approx((neg.get(w, 0) + 1) / (3 + 5))
    scores = {r.review_id: r for r in reviews.naive_bayes_predict(revs, stems,
                                                                  reviews.naive_bayes_fit(revs, stems)).collect()}
    assert scores[3].sentiment == 1 and scores[4].sentiment == 0


def test_equal_width_histogram(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 0, 1, 2, 29, 29]], "x double")
    bins = {r.bin: r for r in dist.equal_width_histogram(df, "x", 30).collect()}
    assert len(bins) == 30 and sum(r.n for r in bins.values()) == 6
    assert bins[1].n == 2 and bins[30].n == 2 and bins[2].n == 1
    same = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    assert [tuple(r) for r in dist.equal_width_histogram(same, "x", 30).collect()] == [(1, 2.0, 2.0, 2)]


def test_gaussian_density_matches_numpy(spark):
    values = [1.0, 2.0, 2.0, 3.5, 7.0, 8.25]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = sorted(dist.gaussian_density(df, "x", points=16).collect())
    x = np.array(values)
    q1, q3 = np.quantile(x, [0.25, 0.75])
    h = 0.9 * min(x.std(ddof=1), (q3 - q1) / 1.34) * len(x) ** -0.2
    grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 16)
    dens = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
    assert [r.x for r in got] == pytest.approx(list(grid))
    assert [r.density for r in got] == pytest.approx(list(dens), rel=1e-9)


def test_density_computes_its_input_once(spark):
    computed = spark.sparkContext.accumulator(0)
    once = F.udf(lambda v: computed.add(1) or v, "double").asNondeterministic()
    values = [None, 1.0, 2.0, 2.0, None, 3.5, 7.0, 8.25]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = sorted(dist.gaussian_density(df.select(once("x").alias("x")), "x", points=16).collect())
    assert computed.value == len(values)
    assert got == sorted(dist.gaussian_density(df.where("x IS NOT NULL"), "x", points=16).collect())


def test_density_of_equal_and_of_no_values(spark):
    same = spark.createDataFrame([(0.1,)] * 3, "x double")
    h = 0.9 * 0.1 * 3 ** -0.2
    got = sorted(dist.gaussian_density(same, "x", points=3).collect())
    assert [r.x for r in got] == pytest.approx([0.1 - 3 * h, 0.1, 0.1 + 3 * h])
    assert got[1].density == pytest.approx(1 / (h * math.sqrt(2 * math.pi)))
    assert dist.gaussian_density(same.where("x IS NULL"), "x", points=3).collect() == []


def test_small_distinct_counts_are_exact(spark):
    rows = [("p1", f"r{i % 37}") for i in range(500)] + [("p2", "x"), ("p2", "x")]
    df = spark.createDataFrame(rows, "asin string, reviewerID string")
    got = dict(reviews.product_reviewers(df, "asin", "reviewerID").collect())
    assert got == {"p1": 37, "p2": 1}
