"""Expected number of active weeks per customer, from a model of repeat buying with dropout.

Each week an active customer buys with a chance of its own and leaves for good with
another (the beta-geometric/beta-binomial model). Both chances vary over customers
as beta distributions. What a customer has shown is then fully described by three
numbers: weeks since its first active week, later active weeks, and when the last
of these was. So Spark counts customers per combination, the four parameters are
fitted to these counts, and every customer's forecast is an expression of its own
three numbers.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.session import ensure_checkpoint_dir, ship_package

HALF_YEAR = 26


def _log_gamma(start: float, count: int) -> np.ndarray:
    """log Gamma(start + k) for k = 0 .. count - 1."""
    return math.lgamma(start) + np.r_[0.0, np.cumsum(np.log(start + np.arange(count - 1)))]


@dataclass(frozen=True)
class BuyingModel:
    """``buy`` and ``leave``: both parameters of the beta distributions of the weekly chances."""

    buy: tuple[float, float]
    leave: tuple[float, float]

    def _stay(self, weeks: int, left: int) -> np.ndarray:
        """Log chance to stay for m weeks and, with ``left`` = 1, to leave in the next."""
        c, d = self.leave
        m = np.arange(weeks)
        return (math.lgamma(c + left) - math.lgamma(c) + math.lgamma(c + d) - math.lgamma(d)
                + _log_gamma(d, weeks)[m] - _log_gamma(c + d + left, weeks)[m])

    def _buys(self, x: np.ndarray, m: np.ndarray, more: int = 0) -> np.ndarray:
        """Log chance to buy in ``x`` given weeks out of ``m``, and in ``more`` weeks after them."""
        a, b = self.buy
        size = int(m.max(initial=0)) + more + 2
        return (_log_gamma(a, size)[x + more] + _log_gamma(b, size)[m - x] - _log_gamma(a + b, size)[m + more]
                + math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b))

    def log_likelihood(self, x: np.ndarray, last: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Log chance of ``x`` active weeks out of ``n``, the last of them in week ``last``."""
        weeks = int(n.max(initial=0)) + 1
        grid_x, grid_m = np.ogrid[: int(x.max(initial=0)) + 1, :weeks]
        possible = grid_m >= grid_x
        left = np.where(possible, self._buys(np.minimum(grid_x, grid_m), grid_m + 0 * grid_x) + self._stay(weeks, 1)[grid_m], -np.inf)
        scale = left.max(axis=1, keepdims=True)
        # Summed from the end, so that the small late terms are not lost.
        from_week = np.c_[np.cumsum(np.exp(left - scale)[:, ::-1], axis=1)[:, ::-1], np.zeros(len(left))]
        gone = np.maximum(from_week[x, last] - from_week[x, n], 0)
        stayed = np.exp(self._buys(x, n) + self._stay(weeks, 0)[n] - scale[x, 0])
        return np.log(gone + stayed) + scale[x, 0]

    def expected(self, x: np.ndarray, last: np.ndarray, n: np.ndarray, horizon: int) -> np.ndarray:
        """Expected active weeks among the ``horizon`` weeks after the ``n`` seen."""
        stay = np.exp(self._stay(int(n.max(initial=0)) + horizon + 1, 0))
        ahead = np.r_[0.0, np.cumsum(stay)]
        return np.exp(self._buys(x, n, 1) - self.log_likelihood(x, last, n)) * (ahead[n + horizon + 1] - ahead[n + 1])


def _lowest(cost, start: np.ndarray, steps: int = 600, tolerance: float = 1e-7) -> np.ndarray:
    """Minimum of ``cost`` by the Nelder-Mead simplex method."""
    points = [start, *(start + 0.7 * row for row in np.eye(len(start)))]
    values = [cost(p) for p in points]
    for _ in range(steps):
        order = np.argsort(values, kind="stable")
        points, values = [points[i] for i in order], [values[i] for i in order]
        if values[-1] - values[0] < tolerance * (abs(values[0]) + tolerance):
            break
        centre = np.mean(points[:-1], axis=0)

        def tried(factor: float) -> tuple[np.ndarray, float]:
            point = centre + factor * (points[-1] - centre)
            return point, cost(point)

        point, value = tried(-1.0)
        if value < values[0]:
            point, value = min((point, value), tried(-2.0), key=lambda t: t[1])
        elif value >= values[-2]:
            point, value = tried(-0.5 if value < values[-1] else 0.5)
        if value < values[-1]:
            points[-1], values[-1] = point, value
        else:
            points = [points[0], *((points[0] + p) / 2 for p in points[1:])]
            values = [values[0], *(cost(p) for p in points[1:])]
    return points[int(np.argmin(values))]


def fit(counts: pd.DataFrame) -> BuyingModel:
    """Most likely parameters for ``x, last, n, customers``.

    A slight pull towards even distributions keeps them finite where the data say nothing.
    """
    x, last, n = (counts[c].to_numpy() for c in ("x", "last", "n"))
    weight = counts["customers"].to_numpy(float)

    def model(p: np.ndarray) -> BuyingModel:
        a, b, c, d = np.exp(np.clip(p, -7, 9))
        return BuyingModel((a, b), (c, d))

    def cost(p: np.ndarray) -> float:
        return float(-(weight * model(p).log_likelihood(x, last, n)).sum() + 0.01 * (p**2).sum())
    return model(_lowest(cost, np.array([0.0, 1.0, 0.0, 2.0])))


def _seen(until: Column) -> Column:
    """A customer's three numbers from its active weeks up to ``until``; NULL if it has none."""
    week = F.when(F.col("week") <= until, F.col("week"))
    return F.when(F.count(week) > 0, F.struct(
        (F.count(week) - 1).cast("int").alias("x"), (F.max(week) - F.min(week)).cast("int").alias("last"),
        (F.first(until) - F.min(week)).cast("int").alias("n")))


def purchase_forecast(panel: DataFrame, today: DataFrame, horizon: int = HALF_YEAR) -> DataFrame:
    """Active weeks to expect in the next ``horizon`` weeks, and the same for the last ones beside what happened.

    ``panel`` has one row per customer and active week, ``today`` the latest week.
    ``hindsight`` and its parameters come from rows before the last ``horizon``
    weeks only. The driver receives one row per combination of the three numbers,
    whose number the calendar bounds, not the customers.
    """
    spark = panel.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    now, then = F.col("today"), F.col("today") - horizon
    customers = panel.crossJoin(F.broadcast(today)).groupBy("custKey").agg(
        _seen(now).alias("now"), _seen(then).alias("then"), F.count(F.when(F.col("week") > then, 1)).cast("int").alias("later"))
    customers = customers.checkpoint()

    def expected(column: str) -> Column:
        counts = (customers.where(F.col(column).isNotNull()).groupBy(f"{column}.x", f"{column}.last", f"{column}.n")
                  .agg(F.count(F.lit(1)).alias("customers")).orderBy("x", "last", "n").toPandas())
        if counts.empty:
            return F.lit(None).cast("double")
        model = fit(counts)

        @F.pandas_udf("double")
        def weeks(x: pd.Series, last: pd.Series, n: pd.Series) -> pd.Series:
            known = x.notna()
            out = pd.Series(np.nan, x.index)
            if known.any():
                out[known] = model.expected(*(s[known].to_numpy(int) for s in (x, last, n)), horizon)
            return out
        return F.nanvl(weeks(f"{column}.x", f"{column}.last", f"{column}.n"), F.lit(None))

    result = customers.select("custKey", expected("now").alias("forecast"), expected("then").alias("hindsight"), "later", "then")
    return result.select("custKey", "forecast", "hindsight", F.when(F.col("then").isNotNull(), F.col("later")).alias("actual"))
