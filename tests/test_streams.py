"""Stream tables: restarts, half-written batches, late rows. All rows are made up for the tests."""

import datetime
import os
import random

import pytest

from patronlens.streaming import panels


@pytest.fixture
def folders(tmp_path):
    return [str(tmp_path / name) for name in ("landing", "table", "progress")]


def land(spark, landing, name, rows):
    spark.createDataFrame(rows, "custKey bigint, dtKey string, gross double").coalesce(1).write.parquet(f"{landing}/{name}")


def run(spark, folders):
    landing, table, progress = folders
    panels.purchases_weekly_stream(spark, f"{landing}/*", table, progress).awaitTermination()
    return sorted(map(tuple, panels.read_panel(spark, table, panels.WEEKLY_PURCHASES).collect()))


def test_first_batch_of_invalid_days_then_rows(spark, folders):
    land(spark, folders[0], "a", [(1, "junk", 5.0)])
    assert run(spark, folders) == []
    land(spark, folders[0], "b", [(1, "20160105", 5.0)])
    assert [(r[0], r[2], r[3]) for r in run(spark, folders)] == [(1, 5.0, 1)]


def test_late_rows_update_their_old_week_only(spark, folders):
    land(spark, folders[0], "a", [(1, "20160105", 5.0), (2, "20160105", 7.0)])
    run(spark, folders)
    land(spark, folders[0], "b", [(1, "20190105", 1.0)])
    run(spark, folders)
    land(spark, folders[0], "c", [(1, "20160105", 2.5)])
    assert sorted((r[0], r[2], r[3]) for r in run(spark, folders)) == [(1, 1.0, 1), (1, 7.5, 2), (2, 7.0, 1)]


def day(week):
    """A purchase day in this week, counted from 1 January 2016."""
    return (datetime.date(2016, 1, 3) + datetime.timedelta(weeks=week - 1)).strftime("%Y%m%d")


def returning(spark, folders):
    landing, table, progress = folders
    panels.returning_customers_stream(spark, f"{landing}/*", table, progress).awaitTermination()
    return sorted(map(tuple, panels.read_panel(spark, table, panels.RETURNING_CUSTOMERS).collect()))


def test_late_purchases_correct_and_withdraw_returns(spark, folders):
    land(spark, folders[0], "a", [(1, day(w), float(w)) for w in (18, 1, 9, 3, 14)] + [(2, day(1), 1.0), (2, day(30), None), (3, "junk", 1.0)])
    assert returning(spark, folders) == [(1, 9, 6, 9.0), (1, 14, 5, 14.0), (2, 30, 29, None)]
    # Week 11 fills the gap before week 14; week 10 shortens the absence before week 30.
    land(spark, folders[0], "b", [(1, day(11), 1.0), (2, day(10), 2.0), (2, day(30), 3.0)])
    assert returning(spark, folders) == [(1, 9, 6, 9.0), (2, 10, 9, 2.0), (2, 30, 20, 3.0)]
    land(spark, folders[0], "c", [(2, day(30), 0.5)])
    assert returning(spark, folders) == [(1, 9, 6, 9.0), (2, 10, 9, 2.0), (2, 30, 20, 3.5)]
    panels.compact(spark, folders[1], panels.RETURNING_CUSTOMERS)
    assert returning(spark, folders) == [(1, 9, 6, 9.0), (2, 10, 9, 2.0), (2, 30, 20, 3.5)]


def test_order_of_arrival_does_not_matter(spark, folders, tmp_path):
    draw = random.Random(6)
    rows = [(draw.randrange(5), day(draw.randrange(1, 80)), float(draw.randrange(9))) for _ in range(90)]
    spend = {}
    for customer, text, gross in rows:
        week = (datetime.datetime.strptime(text, "%Y%m%d").date() - datetime.date(2016, 1, 1)).days // 7 + 1
        spend.setdefault(customer, {}).setdefault(week, []).append(gross)
    want = []
    for customer, weeks in spend.items():
        for week in weeks:
            last = max((w for w in weeks if w < week), default=week)
            want += [(customer, week, week - last, sum(weeks[week]))] if week - last > 4 else []
    for i in range(3):
        land(spark, folders[0], str(i), rows[i::3])
        got = returning(spark, folders)
    assert got == sorted(want) and want


def test_half_written_batch_is_ignored_and_replaced(spark, folders):
    _, table, _ = folders
    handle = panels.write_changes(table, panels.DAILY_TERM_SHARE)
    schema = panels.DAILY_TERM_SHARE.schema
    rows = lambda *r: spark.sql("SELECT * FROM VALUES " + ", ".join(
        f"(DATE'2014-01-0{d}', {h}L, {t}L, {h / t}D) v(date, hits, total, pct)" if len(r) == 1 else
        f"(DATE'2014-01-0{d}', {h}L, {t}L, {h / t}D)" for d, h, t in r) + ("" if len(r) == 1 else " v(date, hits, total, pct)"))
    read = lambda: sorted((r.date.day, r.hits, r.total) for r in panels.read_panel(spark, table, panels.DAILY_TERM_SHARE).collect())
    handle(rows((1, 1, 10), (2, 2, 10)), 0)
    handle(rows((1, 3, 20)), 1)
    os.remove(f"{table}/batch=1/_SUCCESS")  # as after a crash before the commit
    assert read() == [(1, 1, 10), (2, 2, 10)]
    handle(rows((1, 3, 20)), 1)
    assert read() == [(1, 3, 20), (2, 2, 10)]
    panels.compact(spark, table, panels.DAILY_TERM_SHARE)
    handle(rows((2, 4, 40)), 2)
    assert read() == [(1, 3, 20), (2, 4, 40)]
    assert panels.read_panel(spark, table, panels.DAILY_TERM_SHARE).columns == [c.split()[0] for c in schema.split(", ")]
