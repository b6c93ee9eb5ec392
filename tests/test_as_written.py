"""Options that reproduce the original analysis where its choices differ."""

import datetime as dt
import math

from pyspark.sql import functions as F

from patronlens.plans import churn, demand
from patronlens.sources import purchases as src


def _purchases(spark):
    rows = [(1, "20180102", 10.0), (1, "20180103", None), (2, "20180102", 5.0), (2, " 2018-01-20", 1.0),
            (3, "NA", 4.0)]
    return spark.createDataFrame(rows, "custKey bigint, dtKey string, gross double")


def test_weekly_sum_with_and_without_null_removal(spark):
    dated = src.dated_purchases(_purchases(spark), origin="2018-01-01")
    skip = {(r.custKey, r.week): r.gross for r in churn.weekly_panel(dated).collect()}
    keep = {(r.custKey, r.week): r.gross for r in churn.weekly_panel(dated, skip_nulls=False).collect()}
    assert skip == {(1, 1): 10.0, (2, 1): 5.0, (2, 3): 1.0}
    assert keep == {(1, 1): None, (2, 1): 5.0, (2, 3): 1.0}


def test_monthly_sum_without_null_removal(spark):
    sales = spark.createDataFrame(
        [("a", "X", dt.date(2018, 1, 5), "CLINIC", "NY", 2.0, 20.0),
         ("a", "X", dt.date(2018, 1, 9), "CLINIC", "NY", None, 10.0)],
        "customer_id string, brand string, date date, customer_type string, customer_state string, "
        "doses double, gross double")
    assert demand.monthly_resample(sales).first()["doses"] == 2.0
    row = demand.monthly_resample(sales, skip_nulls=False).first()
    assert row["doses"] is None and row["gross"] == 30.0


def test_zero_remaining_life_as_the_loop_counts_it(spark):
    df = spark.createDataFrame([(100.0, 0, 0.112), (100.0, 1, 0.112), (100.0, 12, 0.112)],
                               "m double, n int, p double")
    default = [r[0] for r in df.select(churn.discounted_value(F.col("m"), F.col("n"), F.col("p"))).collect()]
    loop = [r[0] for r in df.select(churn.discounted_value(F.col("m"), F.col("n"), F.col("p"),
                                                           zero_life_as_loop=True)).collect()]
    g = 1.05 * 1.112
    assert default[0] == 0.0
    assert math.isclose(loop[0], 100.0 / g + 100.0, rel_tol=1e-12)
    for values in (default, loop):
        assert math.isclose(values[1], 85.645769, rel_tol=1e-7)
        assert math.isclose(values[2], 503.719935, rel_tol=1e-7)


def test_churn_judged_as_of_a_chosen_week(spark):
    panel = churn.weekly_panel(src.dated_purchases(_purchases(spark), origin="2018-01-01"))
    latest = {r.custKey: r.currentperiod for r in churn.customer_table(churn.customer_week_features(panel)).collect()}
    chosen = {r.custKey: r.currentperiod
              for r in churn.customer_table(churn.customer_week_features(panel, today=10)).collect()}
    assert latest == {1: 2, 2: 0}
    assert chosen == {1: 9, 2: 7}


def test_brand_grid_scored_with_the_busiest_series(spark):
    days = [dt.date(2018, 1, 5), dt.date(2018, 2, 5), dt.date(2018, 3, 5), dt.date(2018, 3, 6)]
    rows = [("a", "X", d, "CLINIC", "NY", q, 1.0) for d, q in zip(days, [1.0, 2.0, 3.0, 0.0])]
    rows += [("b", "Y", dt.date(2018, 1, 10), "PHARMACY", "CA", 7.0, 1.0),
             ("b", "Y", dt.date(2018, 2, 10), "PHARMACY", "CA", 9.0, 1.0)]
    sales = spark.createDataFrame(rows, "customer_id string, brand string, date date, customer_type string, "
                                        "customer_state string, doses double, gross double")
    indexed = demand.with_period_index(demand.monthly_resample(sales))
    got = sorted((r.brand, r.t, r.yhat) for r in demand.brand_forecast_single_series(indexed).collect())
    assert [(b, t) for b, t, _ in got] == [(b, t) for b in ("X", "Y") for t in range(4, 9)]
    for _, t, yhat in got:
        assert math.isclose(yhat, float(t), abs_tol=1e-9)
