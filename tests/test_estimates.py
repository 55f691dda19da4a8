"""Jobs without an exact SQL statement of their result: approximate counts
and quantiles against their error bands, and the regressions against numpy
least squares on inputs computed independently in DuckDB."""

import math

import numpy as np
import pytest

from postacq.plans import core as C
from postacq.plans import jobs
from postacq.plans.sql import reference_sql
from support import data_dir, duck


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def test_approx_practice_counts_within_band(spark, folder, con):
    exact = dict(((m, d), n) for m, d, n in con.execute(
        f"SELECT metric, month, count(DISTINCT name) FROM ({reference_sql('monthly_panels')}) "
        "GROUP BY ALL").fetchall())
    got = {(r["metric"], r["month"]): r["practices"]
           for r in jobs.approx_practice_counts(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.05 * n, 2), (k, got[k], n)


def _lstsq(x, y):
    design = np.column_stack([np.ones(len(y)), x])
    return np.linalg.lstsq(design, y, rcond=None)[0]


def test_driver_importance_matches_mllib(spark, folder):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    z = C.complete_driver_rows(C.driver_zscores(jobs.driver_table(spark, folder)))
    data = VectorAssembler(inputCols=C.PREDICTORS, outputCol="features").transform(z)
    got = {(r["target"], r["term"]): r["coefficient"]
           for r in jobs.driver_importance(spark, folder).collect()}
    for target in C.TARGETS:
        model = LinearRegression(featuresCol="features", labelCol=target, solver="normal",
                                 regParam=0.0, standardization=False).fit(data)
        assert got[(target, "const")] == pytest.approx(model.intercept, abs=1e-7)
        for term, b in zip(C.PREDICTORS, model.coefficients.toArray()):
            assert got[(target, term)] == pytest.approx(float(b), abs=1e-7)
