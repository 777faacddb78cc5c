"""Least-squares lines as aggregate queries, with R-squared and Student-t p-values.

The sums are Spark aggregates over the whole table; only the one-row result
reaches the driver, where the t distribution is evaluated.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIT_SCHEMA = "n bigint, slope double, intercept double, r2 double, p_slope double, df bigint"


_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(100)


def _integral(f: Callable[[np.ndarray], np.ndarray], end: float) -> float:
    """The integral of a smooth ``f`` from 0 to ``end``."""
    return float(end / 2 * (_WEIGHTS @ f(end / 2 * (_NODES + 1))))


def _centre(t: float, df: float) -> float:
    """The area under ``(1 + s^2/df) ** -((df + 1) / 2)``, the t density without its constant, from 0 to ``t``."""
    return _integral(lambda s: np.exp(-(df + 1) / 2 * np.log1p(s * s / df)), t)


def _tail(t: float, df: float) -> float:
    """The area under the same curve beyond ``t``, for ``t`` of at least 1.

    With ``log(1 + s^2/df) = log(1 + t^2/df) + 2z/df`` it falls like ``exp(-z)``, so it ends by ``z = 40``.
    """
    start = math.log1p(t * t / df)
    return math.exp(-df / 2 * start) * _integral(lambda z: np.exp(-z) / np.sqrt(-df * np.expm1(-start - 2 * z / df)), 40.0)


def t_two_sided_p(t: float, df: float) -> float | None:
    """Two-sided p-value of a Student-t statistic on ``df`` degrees of freedom."""
    if t is None or df is None or df <= 0 or math.isnan(t):
        return None
    if math.isinf(t):
        return 0.0
    t, half = abs(t), _centre(1.0, df) + _tail(1.0, df)
    return _tail(t, df) / half if t >= 1 else 1 - _centre(t, df) / half


def _stats(n, slope, sse, sxx, syy, df):
    if n is None or slope is None or sxx is None or sxx == 0 or df is None or df <= 0:
        return None, None
    r2 = None if not syy else 1.0 - sse / syy
    if sse <= 0:
        return r2, 0.0
    se = math.sqrt(sse / df / sxx)
    return r2, t_two_sided_p(slope / se, df)


def fit_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """``n, slope, intercept, r2, p_slope, df`` of ordinary least squares with an intercept."""
    m = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
    ).first()
    n = m["n"]
    if n == 0:
        return df.sparkSession.createDataFrame([(0, None, None, None, None, None)], FIT_SCHEMA)
    mx, my = m["mx"], m["my"]
    s = df.agg(
        F.sum((F.col(x) - mx) * (F.col(x) - mx)).alias("sxx"),
        F.sum((F.col(x) - mx) * (F.col(y) - my)).alias("sxy"),
        F.sum((F.col(y) - my) * (F.col(y) - my)).alias("syy"),
    ).first()
    sxx, sxy, syy = s["sxx"], s["sxy"], s["syy"]
    dof = n - 2
    if not sxx:
        return df.sparkSession.createDataFrame([(n, None, None, None, None, dof)], FIT_SCHEMA)
    slope = sxy / sxx
    intercept = my - slope * mx
    sse = df.agg(F.sum((F.col(y) - F.lit(intercept) - F.lit(slope) * F.col(x)) ** 2)).first()[0]
    r2, p = _stats(n, slope, sse, sxx, syy, dof) if n >= 3 else (None, None)
    return df.sparkSession.createDataFrame([(n, slope, intercept, r2, p, dof)], FIT_SCHEMA)


def _anchored(df: DataFrame, x: str, y: str, x0: float, y0: float):
    dx, dy = F.col(x) - F.lit(float(x0)), F.col(y) - F.lit(float(y0))
    s = df.agg(F.count(F.lit(1)).alias("n"), F.sum(dx * dy).alias("sxy"), F.sum(dx * dx).alias("sxx"), F.sum(dy * dy).alias("syy")).first()
    n, sxx, sxy, syy = s["n"], s["sxx"], s["sxy"], s["syy"]
    dof = n - 1
    if not sxx:
        return n, None, None, None, None, dof
    slope = sxy / sxx
    sse = df.agg(F.sum((dy - F.lit(slope) * dx) ** 2)).first()[0]
    r2, p = _stats(n, slope, sse, sxx, syy, dof)
    return n, slope, float(y0) - slope * float(x0), r2, p, dof


def fit_through_point(df: DataFrame, x: str, y: str, x0: float, y0: float) -> DataFrame:
    """Least squares forced through ``(x0, y0)``; R-squared is uncentred about the anchor."""
    n, slope, intercept, r2, p, dof = _anchored(df, x, y, x0, y0)
    return df.sparkSession.createDataFrame(
        [(float(x0), float(y0), n, slope, intercept, r2, p, dof)], "x0 double, y0 double, " + FIT_SCHEMA
    )


def fit_through_both(df: DataFrame, x: str, y: str, x0: float, y0: float) -> DataFrame:
    """Rescale the response by ``factor = (y0/x0) / slope`` so the anchored line meets the origin.

    The refit's slope is ``y0/x0`` and its intercept 0; R-squared, p-value and
    degrees of freedom are those of the anchored fit, so no second pass is needed.
    """
    n, slope, _, r2, p, dof = _anchored(df, x, y, x0, y0)
    schema = "factor double, slope double, intercept double, r2 double, p_slope double, df bigint"
    if not slope or not x0:
        return df.sparkSession.createDataFrame([(None, None, None, None, None, dof)], schema)
    factor = (float(y0) / float(x0)) / slope
    return df.sparkSession.createDataFrame([(factor, float(y0) / float(x0), 0.0, r2, p, dof)], schema)
