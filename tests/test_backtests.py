"""Looking back on customers, and small ad tests, on rows made up for the tests."""

import datetime
import random

import pytest

from patronlens.plans import jobs, targeting


def test_later_purchases_never_change_what_was_judged(spark, tmp_path):
    draw = random.Random(13)
    day = lambda week: (datetime.date(2016, 1, 3) + datetime.timedelta(weeks=week - 1)).strftime("%Y%m%d")
    past = [(c, day(w), 5.0 + c % 7) for c in range(60) for w in sorted(draw.sample(range(1, 59), 2 + c % 9))]
    later = [(c, day(w), 2.0) for c in range(0, 80, 3) for w in (70, 70, 90)]
    last = [(1000, day(110), 1.0)]
    run = lambda name, rows: {r.custKey: r for r in jobs.churn_clv_backtest_job(
        spark, spark.createDataFrame(rows, "custKey long, dtKey string, gross double"), str(tmp_path / name)).collect()}
    with_later, without = run("a", past + later + last), run("b", past + last)
    assert with_later.keys() == without.keys() == set(range(60))
    for c, row in with_later.items():
        assert (row.fixed_churned, row.adaptive_churned) == (without[c].fixed_churned, without[c].adaptive_churned)
        assert row.clv == pytest.approx(without[c].clv)
        assert (row.later_weeks, row.returned, row.actual_value) == ((2, 1, 6.0) if c % 3 == 0 else (0, 0, 0.0))
    shares = spark.read.parquet(str(tmp_path / "a" / "returned_by_label")).where("rule = 'fixed'").collect()
    assert sum(r.customers for r in shares) == 60 and sum(r.customers * r.returned for r in shares) == pytest.approx(20)
    assert run("c", last) == {}


@pytest.mark.parametrize("n", [3, 10, 47])
def test_gain_curves_equal_sorted_lists(spark, n):
    draw = random.Random(n)
    rows = [(i, float(draw.randrange(5)), draw.random(), draw.uniform(-1, 3)) for i in range(n)]
    got = {(r.policy, r.tenth): r for r in targeting.gain_curves(
        spark.createDataFrame(rows, "CUSTID long, effect double, cart double, gain double")).collect()}
    assert len(got) == 20
    for column, policy in ((1, "effect"), (2, "cart")):
        ranked = sorted(rows, key=lambda r: (-r[column], r[0]))
        for tenth in range(1, 11):
            size = -(-tenth * n // 10)
            row = got[policy, tenth]
            assert row.customers == size and row.gain == pytest.approx(sum(r[3] for r in ranked[:size]))
            assert row.random_gain == pytest.approx(size * sum(r[3] for r in rows) / n)


def test_ad_groups_of_none_and_one(spark):
    schema = ", ".join(f"{c} double" for c in ["ASSIGNED_DISPLAY_AD", *targeting.TEST_MEASURES])
    read = lambda *rows: {r.measure: tuple(r)[1:] for r in targeting.ad_test_readout(spark.createDataFrame(list(rows), schema)).collect()}
    one = read((1.0, 5.0, 1.0, 1.0, 1.0, None), (0.0, 3.0, 1.0, 1.0, 1.0, 2.0), (0.0, 1.0, 1.0, 1.0, 1.0, 4.0))
    assert one["CART_TOTAL"] == (1, 2, 5.0, 2.0, 3.0, None, None, None, None)
    assert one["ESTIMATED_INCOME_DECILE"] == (0, 2, None, 3.0, None, None, None, None, None)
    assert read()["PAGE_VIEWS"] == (0, 0, *[None] * 7)
