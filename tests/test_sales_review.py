"""Yearly sales review, segments and retention offer on rows made up for the tests."""

import datetime
import itertools
import random

import numpy as np
import pytest

from patronlens.plans import jobs, retention_offer, sales_review, segments, stock

SALES = "customer_id string, brand string, date date, customer_type string, customer_state string, doses double, gross double"


def sold(spark, *rows):
    return spark.createDataFrame([(c, b, datetime.date(y, 5, 2), None, None, d, g) for c, b, y, d, g in rows], SALES)


def test_causes_of_a_change_add_up(spark, tmp_path):
    sales = sold(spark, ("a", "x ", 2017, 10.0, 100.0), ("a", "X", 2018, 12.0, 132.0), ("b", "X", 2018, 1.0, 9.0), ("c", "X", 2017, 2.0, 20.0),
                 ("d", "X", 2017, 0.0, 5.0), ("d", "X", 2018, 3.0, 30.0), ("d", "X", 2018, None, 7.0), ("e", "OLD", 2016, 5.0, 50.0))
    (row,) = jobs.sales_change_job(spark, sales, str(tmp_path / "out")).collect()
    assert tuple(row) == ("X", 125.0, 171.0, 9.0, -20.0, pytest.approx(20), pytest.approx(12), 25.0)
    assert spark.read.parquet(str(tmp_path / "out" / "customers")).count() == 4
    assert sales_review.customer_changes(sales.limit(0)).count() == 0


def test_moves_between_brands(spark):
    sales = sold(spark, ("a", "X", 2017, 10.0, 1.0), ("a", "X", 2018, 4.0, 1.0), ("a", "Y", 2018, 8.0, None), ("b", "Y", 2017, 3.0, 1.0),
                 ("c", "Y", 2018, None, 1.0))
    got = {(r.from_brand, r.to_brand): (r.doses, r.customers) for r in sales_review.brand_switches(sales).collect()}
    assert got == {("X", "Y"): (pytest.approx(6), 1), (None, "Y"): (pytest.approx(2), 1), ("Y", None): (3.0, 1)}
    assert sales_review.brand_switches(sales.limit(0)).count() == 0


def cost(points, own):
    return sum(((points[own == c] - points[own == c].mean(axis=0)) ** 2).sum() for c in set(own))


@pytest.mark.parametrize("few", [True, False])
def test_segments_are_close_to_the_best(spark, monkeypatch, few):
    if not few:
        monkeypatch.setattr(segments, "MOST_POINTS", 5)  # from a grid's cells instead of the customers
    draw = random.Random(2)
    rows = [(i, draw.randrange(60), 1 + draw.randrange(40), draw.uniform(-5, 900)) for i in range(9)]
    rows.append((9, *rows[0][1:]))
    found = segments.segmented(segments.with_features(
        spark.createDataFrame(rows, "custKey long, currentperiod int, npurchases int, histvalue double")), k=3).toPandas().sort_values("custKey")
    points, own = found[segments.FEATURES].to_numpy(), found.segment.to_numpy()
    assert np.allclose(points.mean(axis=0), 0) and np.allclose(points.std(axis=0), 1) and own[0] == own[9]
    best = min(cost(points, np.array(split)) for split in itertools.product(range(3), repeat=10))
    assert cost(points, own) <= 1.05 * best
    assert found.groupby("segment").histvalue.mean().is_monotonic_decreasing and set(own) == {1, 2, 3}


def test_fewer_customers_than_segments(spark):
    rows = spark.createDataFrame([(1, 3, 2, 5.0), (2, 3, 2, 5.0), (3, 3, 2, 80.0)], "custKey long, currentperiod int, npurchases int, histvalue double")
    assert {r.custKey: r.segment for r in segments.segmented(segments.with_features(rows)).collect()} == {1: 2, 2: 2, 3: 1}
    assert segments.segmented(segments.with_features(rows.limit(0))).count() == 0


def test_offer_groups(spark):
    customers = [(i, 100.0, 1, 0.888, 100 / 1.05 / 1.112) if i < 3 else (i, 10.0, 1, 0.9, 10 / 1.05 / 1.1) for i in range(35)]
    schema = "custKey long, mupurchase double, remaining int, alive double, clv double"
    rows = spark.createDataFrame([*customers, (99, None, 1, 0.5, None)], schema)
    got = sorted(tuple(r) for r in retention_offer.offer_groups(rows).select("rank", "custKey", "value_at_risk", "offer").collect())
    assert [r[:2] for r in got] == [(i + 1, i) for i in range(7)] and got[0][2] == pytest.approx(9.592326)
    assert sum(r[3] for r in got) in (3, 4)
    assert retention_offer.offer_groups(rows.limit(0)).count() == 0


def test_stock_plan_never_looks_ahead(spark):
    draw = random.Random(5)
    month = lambda n: datetime.date(2016 + n // 12, n % 12 + 1, 9)
    rows = [("a", b, month(n), None, s, float(draw.randrange(-2, 20)), 1.0) for b in "XY" for s in ("NY", None) for n in range(30)]
    rows.append(("a", "NEW", month(29), None, "NY", 4.0, 1.0))
    plan = lambda kept: {(r.brand, r.customer_state): r for r in stock.stock_plan(spark.createDataFrame(kept, SALES)).collect()}
    full = plan(rows)
    changed = plan([(*r[:5], r[5] * 3, r[6]) if r[2] >= month(27) else r for r in rows])
    assert tuple(full["NEW", "NY"]) == ("NEW", "NY", 4.0, None, None)
    for key in full:
        assert changed[key].hindsight == full[key].hindsight
    months = [r[5] for r in rows if (r[1], r[4]) == ("X", None)]
    sums = [sum(months[i:i + 3]) for i in range(28)]
    assert tuple(full["X", None])[2:] == (max(sums[-12:]), max(sums[-15:-3]), sums[-1])


def test_stock_plan_costs_less_than_the_largest_demand(spark, medium_dir):
    sales = spark.read.parquet(f"{medium_dir}/dose_orders.parquet")
    plan = stock.stock_plan(sales).toPandas().dropna(subset=["hindsight"])
    rows = sales.select("brand", "customer_state", "date", "doses").toPandas()
    rows["brand"], rows["month"] = rows.brand.str.strip().str.upper(), [d.year * 12 + d.month for d in rows.date]
    rows["customer_state"] = rows.customer_state.fillna("")
    months = range(rows.month.min(), rows.month.max() - 2)
    past = rows.pivot_table(index=["brand", "customer_state"], columns="month", values="doses", aggfunc="sum", fill_value=0).reindex(columns=months, fill_value=0)
    largest = past.T.rolling(3).sum().max().clip(lower=0)
    held = largest.reindex(list(zip(plan.brand, plan.customer_state.fillna("")))).fillna(0).to_numpy()
    cost = lambda stock_: sum(max(9 * (a - s), s - a) for a, s in zip(plan.actual, stock_))
    assert cost(plan.hindsight) <= cost(held)
