"""Local quadratic regression (LOESS) with a confidence band, per series.

Points are first reduced in Spark to one row per series and distinct x with
the count, sum and sum of squares of y. That is enough for an exact fit: all
points at one x share the same tricube weight. Each series then goes to
``applyInPandas`` as one group whose size is the number of distinct x
values (months or days), whatever the number of rows behind them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.functions.distributions import t_quantile
from patronlens.session import ship_package


def _local_weights(x: np.ndarray, n: np.ndarray, x0: float, q: int) -> np.ndarray | None:
    """Tricube weights of the nearest q points (ties counted), per distinct x."""
    d = np.abs(x - x0)
    order = np.argsort(d, kind="stable")
    cum = np.cumsum(n[order])
    k = int(np.searchsorted(cum, q))
    h = d[order][min(k, len(order) - 1)]
    if h <= 0:
        h = d.max() if d.max() > 0 else 1.0
    u = np.clip(d / h, 0.0, 1.0)
    return (1.0 - u ** 3) ** 3


def _operator_row(x, n, x0, q, degree=2):
    """Weights l_x such that the fit at x0 is sum over x of l_x * (sum of y at x).

    Distances are scaled to the neighbourhood, so its width doesn't matter. Where
    its points don't determine the polynomial, one of a lower degree is fitted.
    """
    w = _local_weights(x, n, x0, q)
    u = (x - x0) / (np.abs(x - x0)[w > 0].max(initial=0) or 1.0)
    basis = np.vstack([u ** p for p in range(degree + 1)]).T
    values, vectors = np.linalg.eigh((basis * (w * n)[:, None]).T @ basis)
    if values[0] <= 1e-5 * values[-1]:
        return _operator_row(x, n, x0, q, degree - 1) if degree else None
    return w * (basis @ (vectors @ (vectors[0] / values)))


def loess_fit(x: np.ndarray, n: np.ndarray, sy: np.ndarray, syy: np.ndarray,
              grid: np.ndarray, span: float, level: float = 0.95) -> pd.DataFrame:
    """Fit, standard error and band on ``grid`` from per-x aggregates."""
    total = int(n.sum())
    q = max(int(np.floor(span * total)), 3)
    # Residuals and the traces of L and L'L, with L the operator at the data points, add up row by row.
    rss = trace_l = trace_ltl = 0.0
    for i, xi in enumerate(x):
        row = _operator_row(x, n, xi, q)
        if row is not None:
            fitted = float(row @ sy)
            rss += syy[i] - 2 * fitted * sy[i] + n[i] * fitted ** 2
            trace_l += n[i] * row[i]
            trace_ltl += n[i] * float(n @ row ** 2)
    resid_df = total - 2 * trace_l + trace_ltl
    sigma = np.sqrt(max(rss, 0.0) / resid_df) if resid_df > 1e-9 else np.nan
    tq = t_quantile(0.5 + level / 2, resid_df) if resid_df > 1e-9 else np.nan
    out = []
    for x0 in grid:
        row = _operator_row(x, n, x0, q)
        out.append((x0, np.nan, np.nan) if row is None
                   else (x0, float(row @ sy), float(sigma * np.sqrt(n @ row ** 2))))
    res = pd.DataFrame(out, columns=["x", "fit", "se"])
    res["lower"] = res["fit"] - tq * res["se"]
    res["upper"] = res["fit"] + tq * res["se"]
    return res


def loess_smooth(df: DataFrame, series: Sequence[str], x: str, y: str, span: float,
                 points: int = 80, level: float = 0.95) -> DataFrame:
    """Smooth y against numeric x for every series at once.

    Returns the series columns, ``point`` (1..points), ``x``, ``fit``, ``se``,
    ``lower`` and ``upper`` on an evenly spaced grid over each series' range.
    """
    series = list(series)
    ship_package(df.sparkSession)
    grouped = (df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
               .groupBy(*series, x)
               .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col(y).cast("double")).alias("_sy"),
                    F.sum(F.col(y).cast("double") ** 2).alias("_syy"))
               .withColumn(x, F.col(x).cast("double")))
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                           for f in df.select(*series).schema.fields)
    schema = (key_schema + ", " if key_schema else "") + (
        "point int, x double, fit double, se double, lower double, upper double")

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(x)
        xs = pdf[x].to_numpy(float)
        grid = np.linspace(xs.min(), xs.max(), points) if len(xs) > 1 else xs[:1]
        if len(xs) < 2:
            res = pd.DataFrame({"x": grid, "fit": np.nan, "se": np.nan, "lower": np.nan, "upper": np.nan})
        else:
            res = loess_fit(xs, pdf["_n"].to_numpy(float), pdf["_sy"].to_numpy(float),
                            pdf["_syy"].to_numpy(float), grid, span, level)
        res.insert(0, "point", np.arange(1, len(res) + 1, dtype="int32"))
        for c in reversed(series):
            res.insert(0, c, pdf[c].iloc[0])
        return res

    if series:
        return grouped.groupBy(*series).applyInPandas(smooth, schema)
    return grouped.withColumn("_one", F.lit(1)).groupBy("_one").applyInPandas(
        lambda pdf: smooth(pdf.drop(columns=["_one"])), schema)
