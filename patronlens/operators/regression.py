"""Least squares and logistic regression as distributed aggregations.

Only coefficient-sized results reach the driver: a least-squares fit is one
aggregation of the cross-products X'X and X'y (grouped by the factor levels,
so dummy columns cost nothing per row) plus one pass for the exact residual
sum of squares. Logistic regression uses MLlib's IRLS solver, which makes one
aggregation per iteration.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.functions.distributions import normal_two_sided_p, t_two_sided_p

INTERCEPT = "intercept"


@dataclass
class LinearFit:
    """A fitted linear model and its R-style summary."""

    terms: list[str]
    estimate: list[float | None]
    std_error: list[float | None]
    t_value: list[float | None]
    p_value: list[float | None]
    n: int
    df_resid: int
    rss: float | None
    r2: float | None
    adj_r2: float | None
    sigma: float | None
    f_stat: float | None
    columns: dict[str, Column] = field(default_factory=dict, repr=False)

    def linear_predictor(self) -> Column:
        """Column expression of the fitted value; NULL when an input is NULL."""
        parts = []
        for term, b in zip(self.terms, self.estimate):
            if b is None:
                continue
            parts.append(F.lit(b) if term == INTERCEPT else F.lit(b) * self.columns[term])
        return reduce(lambda a, c: a + c, parts) if parts else F.lit(None).cast("double")

    def coefficients_frame(self, spark: SparkSession, with_fit: bool = False) -> DataFrame:
        rows = []
        for i, term in enumerate(self.terms):
            row = [term, self.estimate[i], self.std_error[i], self.t_value[i], self.p_value[i]]
            if with_fit:
                row += [self.r2, self.adj_r2, self.sigma, self.f_stat]
            rows.append(tuple(_clean(v) for v in row))
        schema = "term string, estimate double, std_error double, t_value double, p_value double"
        if with_fit:
            schema += ", r2 double, adj_r2 double, sigma double, f_stat double"
        return spark.createDataFrame(rows, schema)


def _clean(v):
    if v is None:
        return None
    if isinstance(v, (np.floating, float)):
        v = float(v)
        return None if math.isnan(v) or math.isinf(v) else v
    return v


def _dummy_name(factor: str, level: str) -> str:
    return f"{factor}={level}"


def fit_ols(df: DataFrame, label: Column | str, numeric: Sequence[str],
            factors: Sequence[str] = (), intercept: bool = True,
            tol: float = 1e-9) -> LinearFit:
    """Least squares of ``label`` on numeric columns and dummy-coded factors.

    Rows with a NULL in any used column are left out. Each factor gets a 0/1
    column for every level present except the alphabetically first; columns
    without variation, and columns that are exact linear combinations of
    earlier ones, are reported with NULL estimates as R does.
    """
    y = F.col(label) if isinstance(label, str) else label
    numeric, factors = list(numeric), list(factors)
    used = df.select(y.cast("double").alias("_y"), *[F.col(c).cast("double").alias(c) for c in numeric],
                     *[F.col(c).cast("string").alias(c) for c in factors]).dropna()
    aggs = [F.count(F.lit(1)).alias("_n"), F.sum("_y").alias("_sy"), F.sum(F.col("_y") ** 2).alias("_syy")]
    for i, a in enumerate(numeric):
        aggs += [F.sum(a).alias(f"_s{i}"), F.sum(F.col(a) * F.col("_y")).alias(f"_sy{i}")]
        for j in range(i, len(numeric)):
            aggs.append(F.sum(F.col(a) * F.col(numeric[j])).alias(f"_s{i}_{j}"))
    # One row per combination of factor levels present: bounded by the design size.
    cells = (used.groupBy(*factors).agg(*aggs) if factors else used.agg(*aggs)).collect()
    cells = [c for c in cells if c["_n"]]

    levels = {f: sorted({c[f] for c in cells}) for f in factors}
    const_terms = ([INTERCEPT] if intercept else []) + [
        _dummy_name(f, lv) for f in factors for lv in levels[f][1:]]
    terms = const_terms + numeric
    p, k = len(terms), len(const_terms)
    xtx, xty = np.zeros((p, p)), np.zeros(p)
    n_total, sy_total, syy_total = 0, 0.0, 0.0
    for c in cells:
        n = c["_n"]
        z = np.zeros(k)
        if intercept:
            z[0] = 1.0
        for f in factors:
            name = _dummy_name(f, c[f])
            if name in const_terms:
                z[const_terms.index(name)] = 1.0
        sx = np.array([c[f"_s{i}"] for i in range(len(numeric))], dtype=float)
        sxy = np.array([c[f"_sy{i}"] for i in range(len(numeric))], dtype=float)
        sxx = np.zeros((len(numeric), len(numeric)))
        for i in range(len(numeric)):
            for j in range(i, len(numeric)):
                sxx[i, j] = sxx[j, i] = c[f"_s{i}_{j}"]
        xtx[:k, :k] += n * np.outer(z, z)
        xtx[:k, k:] += np.outer(z, sx)
        xtx[k:, :k] += np.outer(sx, z)
        xtx[k:, k:] += sxx
        xty[:k] += z * c["_sy"]
        xty[k:] += sxy
        n_total += n
        sy_total += c["_sy"]
        syy_total += c["_syy"]

    kept: list[int] = []
    for j in range(p):
        if xtx[j, j] <= 0:
            continue
        if kept:
            a = xtx[np.ix_(kept, kept)]
            v = xtx[kept, j]
            resid = xtx[j, j] - v @ np.linalg.solve(a, v)
        else:
            resid = xtx[j, j]
        if resid > tol * xtx[j, j]:
            kept.append(j)

    columns = {_dummy_name(f, lv): F.when(F.col(f).cast("string") == lv, 1.0).when(F.col(f).isNotNull(), 0.0)
               for f in factors for lv in levels[f]}
    columns.update({c: F.col(c).cast("double") for c in numeric})
    estimate: list[float | None] = [None] * p
    if kept and n_total:
        a = xtx[np.ix_(kept, kept)]
        beta = np.linalg.solve(a, xty[kept])
        inv = np.linalg.inv(a)
        for idx, j in enumerate(kept):
            estimate[j] = float(beta[idx])
    fit = LinearFit(terms, estimate, [None] * p, [None] * p, [None] * p, n_total,
                    n_total - len(kept), None, None, None, None, None, columns)
    if not n_total:
        return fit

    ybar = sy_total / n_total
    # Exact second pass: residual and total sums of squares around the fit.
    sums = used.agg(F.sum((F.col("_y") - fit.linear_predictor()) ** 2).alias("rss"),
                    F.sum((F.col("_y") - F.lit(ybar)) ** 2).alias("tss")).first()
    rss, tss = float(sums["rss"]), float(sums["tss"])
    total = tss if intercept else syy_total
    df_resid = fit.df_resid
    fit.rss = rss
    if total > 0:
        fit.r2 = 1.0 - rss / total
    df_model = len(kept) - (1 if intercept and 0 in kept else 0)
    if df_resid > 0:
        sigma2 = rss / df_resid
        fit.sigma = math.sqrt(sigma2)
        if fit.r2 is not None:
            fit.adj_r2 = 1.0 - (1.0 - fit.r2) * ((n_total - (1 if intercept else 0)) / df_resid)
        if df_model > 0 and rss > 0:
            fit.f_stat = ((total - rss) / df_model) / sigma2
        for idx, j in enumerate(kept):
            se = math.sqrt(max(inv[idx, idx], 0.0) * sigma2)
            fit.std_error[j] = se
            if se > 0:
                fit.t_value[j] = fit.estimate[j] / se
                fit.p_value[j] = t_two_sided_p(fit.t_value[j], df_resid)
    return fit


@dataclass
class LogisticFit:
    terms: list[str]
    estimate: list[float]
    std_error: list[float]
    z_value: list[float]
    p_value: list[float]
    null_deviance: float
    residual_deviance: float
    aic: float

    def linear_predictor(self) -> Column:
        eta = F.lit(self.estimate[0])
        for term, b in zip(self.terms[1:], self.estimate[1:]):
            eta = eta + F.lit(b) * F.col(term).cast("double")
        return eta

    def probability(self) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.linear_predictor()))

    def coefficients_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(t, _clean(b), _clean(s), _clean(z), _clean(p), _clean(self.null_deviance),
                 _clean(self.residual_deviance), _clean(self.aic))
                for t, b, s, z, p in zip(self.terms, self.estimate, self.std_error,
                                         self.z_value, self.p_value)]
        return spark.createDataFrame(
            rows, "term string, estimate double, std_error double, z_value double, p_value double, "
                  "null_deviance double, residual_deviance double, aic double")


def fit_logistic(df: DataFrame, label: str, features: Sequence[str],
                 max_iter: int = 100, tol: float = 1e-10) -> LogisticFit:
    """Unpenalised logistic regression with intercept (binomial GLM, logit link).

    Rows with a NULL in the label or a feature are left out. Standard errors
    come from the inverse information matrix at the optimum.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    features = list(features)
    rows = (df.select(F.col(label).cast("double").alias("_label"),
                      *[F.col(c).cast("double").alias(c) for c in features]).dropna())
    # IRLS passes over the rows once per iteration: keep them for the fit only.
    assembled = (VectorAssembler(inputCols=features, outputCol="_features").transform(rows)
                 .select("_label", "_features").persist(StorageLevel.MEMORY_AND_DISK))
    glm = GeneralizedLinearRegression(family="binomial", link="logit", featuresCol="_features",
                                      labelCol="_label", maxIter=max_iter, tol=tol, regParam=0.0,
                                      fitIntercept=True)
    try:
        model = glm.fit(assembled)
        summary = model.summary
        se = list(summary.coefficientStandardErrors)
        deviance, null_deviance = float(summary.deviance), float(summary.nullDeviance)
    finally:
        assembled.unpersist()
    # MLlib lists the intercept last.
    terms = [INTERCEPT] + features
    estimate = [float(model.intercept)] + [float(b) for b in model.coefficients]
    std_error = [se[-1]] + se[:-1]
    z_value = [b / s if s else None for b, s in zip(estimate, std_error)]
    p_value = [normal_two_sided_p(z) for z in z_value]
    return LogisticFit(terms, estimate, std_error, z_value, p_value,
                       null_deviance, deviance, deviance + 2.0 * len(terms))


def simple_trend_aggregates(x: str, y: str) -> list[Column]:
    """Per-group aggregates for y = a + b x, computed with stable centred sums.

    Returns n, intercept, slope, slope_se, r2 and sigma. Slope, intercept and
    r2 are NULL with fewer than two distinct x; slope_se and sigma are NULL
    with fewer than three points; r2 is NULL when y is constant.
    """
    ok = F.col(y).isNotNull() & F.col(x).isNotNull()
    xx, yy = F.when(ok, F.col(x).cast("double")), F.when(ok, F.col(y).cast("double"))
    return [F.count(yy).alias("n"), F.regr_sxx(yy, xx).alias("_sxx"), F.regr_syy(yy, xx).alias("_syy"),
            F.regr_sxy(yy, xx).alias("_sxy"), F.avg(xx).alias("_mx"), F.avg(yy).alias("_my")]


def finish_simple_trend(df: DataFrame) -> DataFrame:
    """Turn ``simple_trend_aggregates`` into the fitted line and its summary."""
    has_x = F.col("_sxx") > 0
    slope = F.when(has_x, F.col("_sxy") / F.col("_sxx"))
    rss = F.greatest(F.col("_syy") - F.col("_sxy") ** 2 / F.col("_sxx"), F.lit(0.0))
    sigma2 = F.when(has_x & (F.col("n") >= 3), rss / (F.col("n") - 2))
    return (df.withColumn("slope", slope)
            .withColumn("intercept", F.when(has_x, F.col("_my") - F.col("slope") * F.col("_mx")))
            .withColumn("slope_se", F.sqrt(sigma2 / F.col("_sxx")))
            .withColumn("r2", F.when(has_x & (F.col("_syy") > 0),
                                     F.col("_sxy") ** 2 / (F.col("_sxx") * F.col("_syy"))))
            .withColumn("sigma", F.sqrt(sigma2))
            .withColumn("_rss", F.when(has_x, rss)))
