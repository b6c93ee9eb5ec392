"""Segment tables checked against a brute-force recomputation in pandas."""

import math
import os

import pandas as pd
import pytest

from patronlens.plans import churn as churn_plan


def _band(weeks: int) -> str:
    for upper, name in ((1, "1 week"), (13, "2-13 weeks"), (52, "14-52 weeks"), (104, "53-104 weeks")):
        if weeks <= upper:
            return name
    return "105+ weeks"


def _close(a, b):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return (a is None or (isinstance(a, float) and math.isnan(a))) and (
            b is None or (isinstance(b, float) and math.isnan(b)))
    return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)


def test_tenure_band_edges(spark):
    weeks = [1, 2, 13, 14, 52, 53, 104, 105, 400]
    df = spark.createDataFrame(pd.DataFrame({"lifetime": weeks}))
    got = [r[0] for r in df.select(churn_plan.tenure_band(df["lifetime"])).collect()]
    assert got == [_band(w) for w in weeks]
