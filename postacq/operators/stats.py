"""Column statistics, standardisation and least squares as Spark aggregates.

Every statistic here is one global aggregate over all rows, so executors do
the work with map-side partial aggregation and only a single row of moments
ever reaches the driver.  The least-squares solve that follows works on a
matrix whose size depends only on the number of predictors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Relative eigenvalue cut-off, on the unit-diagonal scaled normal matrix,
# below which a direction counts as collinear.
GRAM_RCOND = 1e-10


def column_moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean and population deviation of each column, NULLs skipped.

    Returns one row per column: ``(column, n, mean, std_pop)``; mean and
    deviation are NULL for a column with no values.
    """
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"n__{c}"), F.avg(c).alias(f"mean__{c}"),
                 F.stddev_pop(c).alias(f"std__{c}")]
    wide = df.agg(*aggs)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"n__{c}").alias("n"),
                 F.col(f"mean__{c}").alias("mean"), F.col(f"std__{c}").alias("std_pop"))
        for c in columns]))
    return wide.select(stacked)


def _deviation(c: str) -> Column:
    """Population deviation of a column, NULL when all its values are equal:
    merging partial results can leave a constant column a tiny one."""
    return F.when(F.min(c) < F.max(c), F.stddev_pop(c))


def zscores(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each column by ``(x - mean) / std_pop`` over its non-null values.

    A column with zero or undefined deviation becomes all NULL; NULL stays
    NULL.  The moments are one global aggregate whose single row is brought
    to the driver and applied as literals, so standardising adds no join and
    no shuffle of the data itself.
    """
    moments = df.agg(*[F.avg(c).alias(f"mean__{c}") for c in columns],
                     *[_deviation(c).alias(f"std__{c}") for c in columns]).first()
    out = []
    for c in df.columns:
        if c in columns:
            mean, std = moments[f"mean__{c}"], moments[f"std__{c}"]
            z = (F.col(c) - F.lit(mean)) / F.lit(std) if std else F.lit(None)
            out.append(z.cast("double").alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def _moment_columns(variables: list[str]) -> list:
    """Aggregates for the row count, means and all population covariances."""
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(v).alias(f"m{i}") for i, v in enumerate(variables)]
    for i, a in enumerate(variables):
        for j in range(i, len(variables)):
            aggs.append(F.covar_pop(a, variables[j]).alias(f"c{i}_{j}"))
    return aggs


def _gram_moments(df: DataFrame, targets: list[str], predictors: list[str]) -> dict:
    """The moments of all variables in one aggregate."""
    variables = list(dict.fromkeys(predictors + targets))
    return {"variables": variables, "row": df.agg(*_moment_columns(variables)).first().asDict()}


def _solve(moments: dict, target: str, predictors: list[str]) -> list[float]:
    """Minimum-norm least-squares coefficients ``[const, *predictors]``.

    The normal equations with an intercept, divided by n, are
    ``[[1, m'], [m, S + m m']] b = [ybar, s_xy + m ybar]`` where ``m`` are the
    predictor means and ``S`` their population covariance.  The covariances
    come from Spark's numerically stable ``covar_pop``; ``min_norm_solve``
    gives the minimum-norm solution when predictors are collinear.
    """
    variables, row = moments["variables"], moments["row"]
    idx = {v: i for i, v in enumerate(variables)}

    def cov(a, b):
        i, j = sorted((idx[a], idx[b]))
        return row[f"c{i}_{j}"]

    p = len(predictors)
    mean = np.array([row[f"m{idx[v]}"] for v in predictors], dtype=float)
    cov_xx = np.array([[cov(a, b) for b in predictors] for a in predictors], dtype=float)
    cov_xy = np.array([cov(a, target) for a in predictors], dtype=float)
    ybar = float(row[f"m{idx[target]}"])
    gram = np.empty((p + 1, p + 1))
    gram[0, 0] = 1.0
    gram[0, 1:] = gram[1:, 0] = mean
    gram[1:, 1:] = cov_xx + np.outer(mean, mean)
    rhs = np.concatenate([[ybar], cov_xy + mean * ybar])
    return list(min_norm_solve(gram, rhs))


def min_norm_solve(gram: np.ndarray, rhs: np.ndarray, rcond: float = GRAM_RCOND) -> np.ndarray:
    """Minimum-norm solution of the normal equations ``gram @ b = rhs``.

    Money columns make ``gram`` span many orders of magnitude, so collinear
    directions are found on the unit-diagonal scaling ``D^-1 gram D^-1``
    instead, where a relative cut-off is meaningful.  A particular solution
    comes from that scaled system; removing its component in the null space
    of ``gram`` (``D^-1`` times the scaled null space) leaves the unique
    solution orthogonal to the null space, i.e. the minimum-norm one.
    """
    d = np.sqrt(np.clip(np.diag(gram), 0, None))
    d[d == 0] = 1.0
    scaled = gram / np.outer(d, d)
    w, v = np.linalg.eigh(scaled)
    keep = w > rcond * max(w.max(), 0.0)
    inverse = (v[:, keep] / w[keep]) @ v[:, keep].T
    b = (inverse @ (rhs / d)) / d
    null = v[:, ~keep] / d[:, None]
    if null.shape[1]:
        q, _ = np.linalg.qr(null)
        b = b - q @ (q.T @ b)
    return b


COEFFICIENTS = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("coefficient", T.DoubleType()),
])


def ols_fit(df: DataFrame, targets: list[str], predictors: list[str]) -> DataFrame:
    """Least squares with an intercept of each target on the predictors.

    Rows must already be complete.  Both targets share one aggregate pass.
    Returns ``(target, term, coefficient)`` with term ``const`` first, then
    the predictors in the given order.  Raises ``ValueError`` on no rows.
    """
    moments = _gram_moments(df, targets, predictors)
    if not moments["row"]["n"]:
        raise ValueError("least-squares fit has no complete rows to work on")
    rows = []
    for target in targets:
        coef = _solve(moments, target, predictors)
        rows += [(target, term, float(b)) for term, b in zip(["const"] + predictors, coef)]
    spark = SparkSession.getActiveSession() or df.sparkSession
    return spark.createDataFrame(rows, COEFFICIENTS)


def _merged(rows: list[dict], size: int) -> dict:
    """The moments of several groups of rows taken together."""
    n = sum(r["n"] for r in rows)
    out = {"n": n} | {f"m{i}": sum(r["n"] * r[f"m{i}"] for r in rows) / n for i in range(size)}
    for i in range(size):
        for j in range(i, size):
            out[f"c{i}_{j}"] = sum(r["n"] * (r[f"c{i}_{j}"] + (r[f"m{i}"] - out[f"m{i}"]) * (r[f"m{j}"] - out[f"m{j}"]))
                                   for r in rows) / n
    return out


def group_holdout_errors(df: DataFrame, group: str, target: str, predictors: list[str]) -> DataFrame:
    """How well least squares on all other groups predicts each group.

    Per value of ``group`` (an integer): ``cases``, the root mean squared error
    ``rmse`` and ``baseline_rmse``, that of predicting the other groups' mean;
    both are null if there is no other group.  Rows must be complete.  One
    aggregate gives each group's moments; the fits and their errors follow
    from these, so the data is read once.  Groups must be few, such as years.
    """
    variables = list(dict.fromkeys(predictors + [target]))
    y, groups, out = len(variables) - 1, df.groupBy(group).agg(*_moment_columns(variables)).collect(), []
    for own in groups:
        others = [r.asDict() for r in groups if r[group] != own[group]]
        if not others:
            out.append((own[group], own["n"], None, None))
            continue
        rest = _merged(others, len(variables))
        fit = np.array(_solve({"variables": variables, "row": rest}, target, predictors))
        # The error's mean and variance over the group's own rows.
        weights = np.append(-fit[1:], 1.0)
        spread = np.array([[own[f"c{min(i, j)}_{max(i, j)}"] for j in range(y + 1)] for i in range(y + 1)])
        bias = weights @ np.array([own[f"m{i}"] for i in range(y + 1)]) - fit[0]
        squares = weights @ spread @ weights + bias ** 2, own[f"c{y}_{y}"] + (own[f"m{y}"] - rest[f"m{y}"]) ** 2
        out.append((own[group], own["n"], *(float(np.sqrt(max(s, 0.0))) for s in squares)))
    return df.sparkSession.createDataFrame(out, f"{group} int, cases long, rmse double, baseline_rmse double")


def standardized_ols_fit(df: DataFrame, columns: list[str], targets: list[str],
                         predictors: list[str]) -> DataFrame:
    """``ols_fit`` on z-scores of ``columns``, complete z-rows only, in one pass.

    Equivalent to ``zscores(df, columns)`` followed by dropping rows with a
    NULL in any of ``columns`` and ``ols_fit``.  Because standardising is
    affine per column, the z-space moments over the complete rows follow
    from raw moments: ``mean_z = (mean_cc(x) - mean(x)) / std(x)`` and
    ``cov_z(a, b) = cov_cc(a, b) / (std(a) std(b))``.  One aggregate over
    ``df`` computes the overall means and deviations and the complete-row
    means and covariances, so the input is read once and never joined back.
    """
    variables = list(dict.fromkeys(predictors + targets))
    complete = None
    for c in columns:
        cond = F.col(c).isNotNull()
        complete = cond if complete is None else complete & cond

    def cc(c):
        return F.when(complete, F.col(c))

    aggs = [F.count_if(complete).alias("n")]
    aggs += [F.avg(c).alias(f"mu__{c}") for c in columns]
    aggs += [_deviation(c).alias(f"sd__{c}") for c in columns]
    aggs += [F.avg(cc(v)).alias(f"m{i}") for i, v in enumerate(variables)]
    for i, a in enumerate(variables):
        for j in range(i, len(variables)):
            aggs.append(F.covar_pop(cc(a), cc(variables[j])).alias(f"c{i}_{j}"))
    raw = df.agg(*aggs).first().asDict()
    if not raw["n"] or any(not raw[f"sd__{c}"] for c in columns):
        # A zero or undefined deviation turns a whole column NULL, so no row
        # is complete once standardised.
        raise ValueError("least-squares fit has no complete rows to work on")
    sd = {v: raw[f"sd__{v}"] for v in variables}
    row = {"n": raw["n"]}
    for i, v in enumerate(variables):
        row[f"m{i}"] = (raw[f"m{i}"] - raw[f"mu__{v}"]) / sd[v]
        for j in range(i, len(variables)):
            row[f"c{i}_{j}"] = raw[f"c{i}_{j}"] / (sd[v] * sd[variables[j]])
    moments = {"variables": variables, "row": row}
    rows = []
    for target in targets:
        coef = _solve(moments, target, predictors)
        rows += [(target, term, float(b)) for term, b in zip(["const"] + predictors, coef)]
    spark = SparkSession.getActiveSession() or df.sparkSession
    return spark.createDataFrame(rows, COEFFICIENTS)
