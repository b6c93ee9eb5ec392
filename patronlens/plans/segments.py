"""Customer segments by how recently, how often and for how much customers bought.

Segments minimise the squared distances of customers to their segment's centre
(k-means). Good starting centres are looked for among a summary of bounded size:
the distinct customers or, where these are many, the cells of a grid with their
means. From there the centres settle on all customers.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ["currentperiod", "npurchases", "histvalue"]
FEATURES = ["recency", "frequency", "money"]
#: Slices per feature of the grid, and the most distinct customers that need none.
GRID = 24
MOST_POINTS = GRID**3
STARTS = 25
#: Centres have settled when none moves further, in standard deviations.
SETTLED = 5e-4


def with_features(customers: DataFrame) -> DataFrame:
    """``custKey``, the three measures, and the logarithm of each in standard deviations from its mean."""
    logs = customers.select("custKey", *MEASURES, *[
        F.log1p(F.greatest(F.col(m).cast("double"), F.lit(0.0))).alias(f) for m, f in zip(MEASURES, FEATURES)])
    spread = logs.agg(*[F.struct(F.avg(f).alias("mean"), F.stddev_pop(f).alias("sd")).alias(f) for f in FEATURES]).first()
    scaled = lambda f: (F.col(f) - spread[f].mean) / spread[f].sd if spread[f].sd else F.lit(0.0)
    return logs.select("custKey", *MEASURES, *[scaled(f).alias(f) for f in FEATURES])


def summary(rows: DataFrame) -> np.ndarray:
    """Points with their number of customers in the last column; at most ``MOST_POINTS`` or a grid's cells."""
    counted = rows.groupBy(*FEATURES).agg(F.count(F.lit(1)).alias("n"))
    points = counted.limit(MOST_POINTS + 1).collect()
    if len(points) > MOST_POINTS:
        ends = rows.agg(*[F.struct(F.min(f).alias("low"), F.max(f).alias("high")).alias(f) for f in FEATURES]).first()
        cells = [F.floor((F.col(f) - ends[f].low) * (GRID / ((ends[f].high - ends[f].low) or 1.0))) for f in FEATURES]
        points = (rows.groupBy(*[c.alias(f"cell_{f}") for c, f in zip(cells, FEATURES)])
                  .agg(*[F.avg(f).alias(f) for f in FEATURES], F.count(F.lit(1)).alias("n")).select(*FEATURES, "n").collect())
    return np.array(sorted(map(tuple, points)), dtype=float).reshape(-1, len(FEATURES) + 1)


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres[None]) ** 2).sum(axis=2)


def starting_centres(summed: np.ndarray, k: int, seed: int = 3) -> np.ndarray:
    """The best of ``STARTS`` solutions, each begun from points drawn far from one another."""
    points, weights = summed[:, :-1], summed[:, -1]
    draw = np.random.default_rng(seed)
    best, least = None, np.inf
    for _ in range(STARTS):
        centres = points[draw.choice(len(points), 1, p=weights / weights.sum())]
        while len(centres) < k:
            far = _squares(points, centres).min(axis=1) * weights
            centres = np.vstack([centres, points[draw.choice(len(points), p=far / far.sum())]])
        moved = np.inf
        while moved > SETTLED:
            own = _squares(points, centres).argmin(axis=1)
            means = np.array([np.average(points[own == c], axis=0, weights=weights[own == c]) if (own == c).any() else centres[c]
                              for c in range(k)])
            moved, centres = np.abs(means - centres).max(), means
        cost = (_squares(points, centres).min(axis=1) * weights).sum()
        if cost < least:
            best, least = centres, cost
    return best


def nearest(centres: np.ndarray) -> Column:
    """Index of the centre closest to a row; of equally close ones the first."""
    square = lambda centre: sum((F.col(f) - float(x)) * (F.col(f) - float(x)) for f, x in zip(FEATURES, centre))
    return F.array_min(F.array(*[F.struct(square(c).alias("far"), F.lit(i).alias("at")) for i, c in enumerate(centres)]))["at"]


def settled_centres(rows: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Move every centre to the mean of its customers until none moves noticeably."""
    moved = np.inf
    while moved > SETTLED:
        means = centres.copy()
        for row in rows.groupBy(nearest(centres).alias("at")).agg(*[F.avg(f).alias(f) for f in FEATURES]).collect():
            means[row["at"]] = [row[f] for f in FEATURES]
        moved, centres = np.abs(means - centres).max(), means
    return centres


def segmented(rows: DataFrame, k: int = 5) -> DataFrame:
    """Add ``segment``, 1 for the highest mean ``histvalue``; takes the rows of ``with_features``.

    There are ``k`` segments, or as many as there are different customers if fewer. A
    table without rows gives none.
    """
    summed = summary(rows)
    if not len(summed):
        return rows.withColumn("segment", F.lit(None).cast("int"))
    centres = settled_centres(rows, starting_centres(summed, min(k, len(summed))))
    values = rows.groupBy(nearest(centres).alias("at")).agg(F.avg("histvalue").alias("value")).collect()
    ranked = [row["at"] for row in sorted(values, key=lambda row: (-row.value, row["at"]))]
    return rows.withColumn("segment", F.array_position(F.lit(ranked), nearest(centres)).cast("int"))


def segment_profile(customers: DataFrame) -> DataFrame:
    """Number of customers and mean figures per segment."""
    return customers.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"), *[F.avg(m).alias(f"mean_{m}") for m in MEASURES])
