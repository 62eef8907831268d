"""Statistical models reduced to sufficient statistics on the executors.

Only small matrices (p by p) and tail probabilities are finished on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import RFormula
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.stats import f_upper_tail


def _xtx(df: DataFrame, cols: Sequence[str], y: str) -> tuple[np.ndarray, np.ndarray, float, float, int]:
    """X'X and X'y (with an intercept), plus sum y, sum y^2 and n, in one aggregation."""
    xs = [F.lit(1.0)] + [F.col(c).cast("double") for c in cols]
    aggs = [F.sum(a * b) for i, a in enumerate(xs) for b in xs[i:]]
    aggs += [F.sum(a * F.col(y)) for a in xs] + [F.sum(F.col(y)), F.sum(F.col(y) * F.col(y)), F.count(F.lit(1))]
    row = df.where(F.col(y).isNotNull()).agg(*aggs).first()
    p = len(xs)
    m, k = np.zeros((p, p)), 0
    for i in range(p):
        for j in range(i, p):
            m[i, j] = m[j, i] = row[k] or 0.0
            k += 1
    xy = np.array([row[k + i] or 0.0 for i in range(p)])
    return m, xy, row[k + p] or 0.0, row[k + p + 1] or 0.0, row[k + p + 2]


def residual_ss(df: DataFrame, cols: Sequence[str], y: str) -> tuple[float, int, int]:
    """Residual sum of squares, n and number of parameters of an OLS fit with intercept."""
    m, xy, sy, syy, n = _xtx(df, cols, y)
    beta = np.linalg.lstsq(m, xy, rcond=None)[0]
    rss = syy - 2 * beta @ xy + beta @ m @ beta
    return float(rss), int(n), int(np.linalg.matrix_rank(m))


def _dummies(df: DataFrame, factor: str) -> tuple[DataFrame, list[str]]:
    levels = [r[0] for r in df.select(factor).distinct().orderBy(factor).limit(10_001).collect()]
    if len(levels) > 10_000:
        raise ValueError(f"{factor} has more than 10000 levels; a dummy-coded model is not sensible")
    names = [f"__{factor}_{i}" for i in range(1, len(levels))]
    return df.withColumns({n: (F.col(factor) == F.lit(v)).cast("double") for n, v in zip(names, levels[1:])}), names


def anova_two_way(df: DataFrame, response: str, a: str, b: str) -> list[dict]:
    """Additive two-way ANOVA with sequential (type I) sums of squares: a, then b given a."""
    d, da = _dummies(df.where(F.col(a).isNotNull() & F.col(b).isNotNull()), a)
    d, db = _dummies(d, b)
    rss0, n, _ = residual_ss(d, [], response)
    rss_a, _, pa = residual_ss(d, da, response)
    rss_ab, _, pab = residual_ss(d, da + db, response)
    df_res = n - pab
    ms_res = rss_ab / df_res
    rows = []
    for name, ss, dof in ((a, rss0 - rss_a, pa - 1), (b, rss_a - rss_ab, pab - pa)):
        f = (ss / dof) / ms_res if dof > 0 else float("nan")
        rows.append({"term": name, "df": dof, "ss": ss, "f": f, "p_value": f_upper_tail(f, dof, df_res)})
    rows.append({"term": "residual", "df": df_res, "ss": rss_ab, "f": None, "p_value": None})
    return rows


def fit_logit_glm(df: DataFrame, formula: str) -> DataFrame:
    """Unpenalized binomial model with a coefficient table (estimate, standard error, z, p)."""
    data = RFormula(formula=formula).fit(df).transform(df)
    model = GeneralizedLinearRegression(family="binomial", link="logit", regParam=0.0).fit(data)
    s = model.summary
    names = ["intercept"] + [a["name"] for group in data.schema["features"].metadata["ml_attr"]["attrs"].values()
                             for a in sorted(group, key=lambda x: x["idx"])]
    est = [model.intercept] + list(model.coefficients)
    se = [s.coefficientStandardErrors[-1]] + list(s.coefficientStandardErrors[:-1])
    z = [s.tValues[-1]] + list(s.tValues[:-1])
    pv = [s.pValues[-1]] + list(s.pValues[:-1])
    rows = [(n, float(e), float(x), float(t), float(p)) for n, e, x, t, p in zip(names, est, se, z, pv)]
    return df.sparkSession.createDataFrame(rows, "term string, estimate double, std_error double, z double, p_value double")


def dispersion(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """Mean, population variance and their ratio per group (over-dispersion when the ratio exceeds 1)."""
    return df.groupBy(*by).agg(F.avg(col).alias("mean"), F.var_pop(col).alias("variance")).withColumn(
        "ratio", F.try_divide("variance", "mean"))


def corr_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    from lodestar.operators.profile import correlations
    return correlations(df, cols)
