"""Distribution tails for test statistics, vectorized with NumPy.

Only the final statistic of a query passes through these helpers, inside a
pandas UDF on the executors; they replace a dependency on SciPy.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _beta_fraction(a: float, b: float, x: float, terms: int) -> float:
    """1 / (1 + d1 / (1 + d2 / (1 + ...))), evaluated from the last of ``terms`` terms upwards."""
    value = 1.0
    for n in range(terms, 0, -1):
        half = n // 2
        top = -(a + half) * (a + b + half) if n % 2 else half * (b - half)
        value = 1.0 + top * x / ((a + n - 1) * (a + n)) / value
    return 1.0 / value


def _converged_fraction(a: float, b: float, x: float) -> float:
    """The fraction with twice as many terms each time, until the value stands."""
    terms, last = 32, _beta_fraction(a, b, x, 16)
    while abs((value := _beta_fraction(a, b, x, terms)) - last) > 1e-14 * abs(value) and terms < 1 << 20:
        terms, last = 2 * terms, value
    return value


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularized incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    # The fraction converges fast below the mean of the distribution; above it, use the mirrored one.
    if x > (a + 1.0) / (a + b + 2.0):
        return 1.0 - regularized_beta(b, a, 1.0 - x)
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) / a * _converged_fraction(a, b, x)


def f_upper_tail(f: float, d1: float, d2: float) -> float:
    """P(F > f) for an F distribution with (d1, d2) degrees of freedom."""
    if f is None or d1 is None or d2 is None or not (d1 > 0 and d2 > 0):
        return float("nan")
    if f <= 0:
        return 1.0
    return regularized_beta(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


@F.pandas_udf(T.DoubleType())
def _f_upper_tail_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    out = [f_upper_tail(a, b, c) if not (pd.isna(a) or pd.isna(b) or pd.isna(c)) else np.nan
           for a, b, c in zip(f, d1, d2)]
    return pd.Series(out, dtype="float64")


def f_test_p_value(f: Column, d1: Column, d2: Column) -> Column:
    """Column of upper-tail F probabilities (null where inputs are null)."""
    p = _f_upper_tail_udf(f.cast("double"), d1.cast("double"), d2.cast("double"))
    return F.when(f.isNotNull() & d1.isNotNull() & d2.isNotNull(), F.nanvl(p, F.lit(None)))
