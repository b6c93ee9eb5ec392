"""Distribution functions for model summaries.

Spark SQL has no error function or Student t distribution. Model summaries
are coefficient-sized (a handful of rows), so these small pure-Python
helpers run on the driver after the distributed fit has been aggregated.
"""

from __future__ import annotations

import math


def normal_two_sided_p(z: float | None) -> float | None:
    """P(|Z| > |z|) for a standard normal Z."""
    if z is None or math.isnan(z):
        return None
    return math.erfc(abs(z) / math.sqrt(2.0))


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_continued_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_continued_fraction(b, a, 1.0 - x) / b


def t_two_sided_p(t: float | None, df: float) -> float | None:
    """P(|T| > |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or math.isnan(t) or df is None or df <= 0:
        return None
    if math.isinf(t):
        return 0.0
    return regularized_beta(df / 2.0, 0.5, df / (df + t * t))


def t_quantile(p: float, df: float) -> float:
    """Inverse of Student's t CDF, by bisection on the two-sided tail."""
    if df <= 0:
        return float("nan")
    upper_tail = 1.0 - p if p >= 0.5 else p
    lo, hi = 0.0, 1.0
    while t_two_sided_p(hi, df) / 2.0 > upper_tail:
        hi *= 2.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if t_two_sided_p(mid, df) / 2.0 > upper_tail:
            lo = mid
        else:
            hi = mid
    q = (lo + hi) / 2.0
    return q if p >= 0.5 else -q
