"""Special functions Spark SQL lacks.

``digamma`` is a native Column expression (recurrence plus asymptotic series).
``chi2_sf_value`` is the chi-square survival function, evaluated in Python on the
small per-feature score tables (one row per feature).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of the asymptotic expansion psi(y) ~ ln y - 1/(2y) - sum B_2k / (2k y^2k):
# 1/12, -1/120, 1/252, -1/240, 1/132 for k = 1..5.
_DIGAMMA_SERIES = [1.0 / 12, -1.0 / 120, 1.0 / 252, -1.0 / 240, 1.0 / 132]
_SHIFT = 6


def digamma(x: Column) -> Column:
    """psi(x) for x > 0: shift to x + 6 with psi(x) = psi(x + 1) - 1/x, then the
    asymptotic series (absolute error below 1e-12 for the shifted argument)."""
    x = x.cast("double")
    shift = F.lit(0.0)
    for j in range(_SHIFT):
        shift = shift + F.lit(1.0) / (x + F.lit(float(j)))
    y = x + F.lit(float(_SHIFT))
    inv2 = F.lit(1.0) / (y * y)
    series = F.lit(0.0)
    power = inv2
    for coef in _DIGAMMA_SERIES:
        series = series + F.lit(coef) * power
        power = power * inv2
    return F.log(y) - F.lit(0.5) / y - series - shift


def _gammaincc(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x)."""
    if x <= 0:
        return 1.0
    if x < a + 1.0:
        # Series for P(a, x).
        term = 1.0 / a
        total = term
        n = a
        for _ in range(10_000):
            n += 1.0
            term *= x / n
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        p = total * math.exp(-x + a * math.log(x) - math.lgamma(a))
        return max(0.0, 1.0 - p)
    # Continued fraction (modified Lentz) for Q(a, x).
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return h * math.exp(-x + a * math.log(x) - math.lgamma(a))


def chi2_sf_value(stat: float | None, dof: float | None) -> float | None:
    """P(X > stat) for X chi-square with ``dof`` degrees of freedom."""
    if stat is None or dof is None or math.isnan(stat) or dof <= 0:
        return None
    if dof == 1:
        return math.erfc(math.sqrt(max(stat, 0.0) / 2.0))
    return _gammaincc(dof / 2.0, max(stat, 0.0) / 2.0)
