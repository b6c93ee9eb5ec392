"""Approximate and capped queries checked against exact answers."""

import bisect
import os

import duckdb
import pyarrow.parquet as pq
import pytest
from patronlens.queries import reviews

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_product_reviewers_exact_when_small(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    path = os.path.join(tables_dir, "product_reviews.parquet")
    exact = dict(duckdb.sql(f"SELECT asin, count(DISTINCT reviewerID) FROM '{path}' GROUP BY asin").fetchall())
    got = {r.asin: r.reviewers for r in reviews.approx_product_reviewers(spark, tables_dir).collect()}
    assert got.keys() == exact.keys()
    for asin, n in exact.items():
        if n < 100:
            assert got[asin] == n, (asin, got[asin], n)
        else:
            assert abs(got[asin] - n) <= 0.05 * n, (asin, got[asin], n)


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_first_reviews_in_stored_order(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    table = pq.read_table(os.path.join(tables_dir, "product_reviews.parquet"))
    expected, seen = [], set()
    for row in table.to_pylist():
        if row["review_id"] not in seen:
            seen.add(row["review_id"])
            expected.append(row)
        if len(expected) == 2000:
            break
    got = reviews.first_reviews(spark, tables_dir)
    assert got.columns == ["review_id", "overall", "reviewTime", "reviewText", "asin", "reviewerID"]
    rows = {r.review_id: r.asDict() for r in got.collect()}
    assert len(rows) == len(expected)
    for want in expected:
        assert rows[want["review_id"]] == {c: want[c] for c in got.columns}
