"""Least squares, standardisation and column functions against numpy and
hand-computed values, on small rows built here (including NULLs and a
collinear design)."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from postacq.functions.metrics import cagr
from postacq.functions.periods import anniversary, month_diff, relative_year
from postacq.operators.stats import column_moments, ols_fit, zscores


def _design(rng, n, collinear=False):
    x = rng.normal(size=(n, 3))
    if collinear:
        x[:, 2] = 2 * x[:, 0] - x[:, 1]
    y = 1.5 + x @ np.array([0.7, -1.2, 0.3]) + rng.normal(scale=0.1, size=n)
    return x, y


def _fit(spark, x, y):
    rows = [tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)]
    df = spark.createDataFrame(rows, ["a", "b", "c", "y"])
    got = {r["term"]: r["coefficient"] for r in ols_fit(df, ["y"], ["a", "b", "c"]).collect()}
    return np.array([got["const"], got["a"], got["b"], got["c"]])


@pytest.mark.parametrize("collinear", [False, True])
def test_ols_matches_minimum_norm_lstsq(spark, collinear):
    rng = np.random.default_rng(7)
    x, y = _design(rng, 200, collinear)
    design = np.column_stack([np.ones(len(y)), x])
    want = np.linalg.lstsq(design, y, rcond=None)[0]
    assert np.allclose(_fit(spark, x, y), want, atol=1e-8)


def test_ols_with_constant_predictor_is_minimum_norm(spark):
    rng = np.random.default_rng(3)
    x, y = _design(rng, 50)
    x[:, 2] = 4.0
    design = np.column_stack([np.ones(len(y)), x])
    want = np.linalg.lstsq(design, y, rcond=None)[0]
    assert np.allclose(_fit(spark, x, y), want, atol=1e-8)


def test_ols_on_no_rows_fails(spark):
    df = spark.createDataFrame([], "a double, y double")
    with pytest.raises(ValueError):
        ols_fit(df, ["y"], ["a"])


def test_zscores_population_deviation_and_nulls(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, None, 5.0), (4, 3.0, None)],
                               "k int, x double, c double")
    got = {r["k"]: r for r in zscores(df, ["x", "c"]).collect()}
    std = np.std([1.0, 2.0, 3.0])
    assert got[1]["x"] == pytest.approx((1 - 2) / std)
    assert got[3]["x"] is None
    assert all(r["c"] is None for r in got.values())  # zero deviation
    m = {r["column"]: r for r in column_moments(df, ["x", "c"]).collect()}
    assert m["x"]["n"] == 3 and m["x"]["std_pop"] == pytest.approx(std)


def test_calendar_functions(spark):
    df = spark.createDataFrame([(dt.date(2015, 1, 31), dt.date(2015, 2, 1)),
                                (dt.date(2015, 1, 31), dt.date(2014, 12, 31)),
                                (dt.date(2016, 2, 29), dt.date(2016, 2, 29))], "a date, b date")
    got = df.select(month_diff(F.col("a"), F.col("b")).alias("m"),
                    relative_year(month_diff(F.col("a"), F.col("b"))).alias("y"),
                    anniversary(F.col("a"), F.lit(1)).alias("ann")).collect()
    assert [(r["m"], r["y"]) for r in got] == [(1, 0), (-1, -1), (0, 0)]
    assert got[2]["ann"] == dt.date(2017, 2, 28)


def test_cagr_sign_rules(spark):
    df = spark.createDataFrame([(100.0, 144.0), (40.0, -90.0), (-40.0, -90.0), (None, 1.0),
                                (0.0, 5.0)], "a double, b double")
    flip = [r[0] for r in df.select(cagr(F.col("a"), F.col("b"), 2)).collect()]
    none = [r[0] for r in df.select(cagr(F.col("a"), F.col("b"), 2, on_sign_flip=None)).collect()]
    assert flip[0] == pytest.approx(0.2) and flip[1] == -1.0
    assert flip[2] == pytest.approx(0.5) and flip[3] is None and flip[4] is None
    assert none[1] is None


def test_one_pass_standardized_fit_equals_two_step(spark):
    from postacq.operators.stats import standardized_ols_fit
    rng = np.random.default_rng(11)
    rows = []
    for i in range(120):
        a, b, c = rng.normal(size=3)
        y = 2 + a - 0.5 * b + rng.normal(scale=0.2)
        # some rows miss a value: they count for the z-score moments only
        rows.append((None if i % 17 == 0 else float(a), float(b), float(c),
                     None if i % 23 == 0 else float(y)))
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    cols = ["a", "b", "c", "y"]
    two_step = ols_fit(zscores(df, cols).dropna(subset=cols), ["y"], ["a", "b", "c"])
    one_pass = standardized_ols_fit(df, cols, ["y"], ["a", "b", "c"])
    want = {r["term"]: r["coefficient"] for r in two_step.collect()}
    got = {r["term"]: r["coefficient"] for r in one_pass.collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], abs=1e-9) for k in want)


def test_ols_in_money_units(spark):
    rng = np.random.default_rng(5)
    x, y = _design(rng, 150)
    x = x * np.array([1e5, 1.0, 3e6]) + np.array([2e5, 0.4, 1e7])
    y = y * 1e5
    design = np.column_stack([np.ones(len(y)), x])
    want = np.linalg.lstsq(design, y, rcond=None)[0]
    got = _fit(spark, x, y)
    assert np.allclose(got, want, rtol=1e-6, atol=1e-9 * np.abs(want).max())


def _py_anniversary(d, years):
    y = d.year + years
    try:
        return d.replace(year=y)
    except ValueError:  # 29 February in a common year
        return d.replace(year=y, day=28)


def test_calendar_functions_against_python(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    dates = st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2030, 12, 31))
    samples = []

    @settings(max_examples=300, deadline=None)
    @given(dates, dates, st.integers(min_value=-3, max_value=8))
    def collect(a, b, n):
        samples.append((a, b, n))

    collect()
    df = spark.createDataFrame(samples, "a date, b date, n int")
    got = df.select(month_diff(F.col("a"), F.col("b")).alias("m"),
                    relative_year(month_diff(F.col("a"), F.col("b"))).alias("y"),
                    anniversary(F.col("a"), F.col("n")).alias("ann")).collect()
    for (a, b, n), r in zip(samples, got):
        m = (b.year - a.year) * 12 + b.month - a.month
        assert r["m"] == m and r["y"] == m // 12
        assert r["ann"] == _py_anniversary(a, n)


def test_null_keys_match_only_when_asked(spark):
    from postacq.operators.panel import revenue_deal_lines

    # made-up rows: a line without a name, a map row without a name, a deal without an ID
    panel = spark.createDataFrame([("REVENUE", None, None), ("REVENUE", "Alder", None)],
                                  "block string, name string, sheet_date date")
    name_map = spark.createDataFrame([(None, None), ("Alder", 1)], "name string, deal_id long")
    deals = spark.createDataFrame([(None, dt.date(2015, 1, 1)), (1, dt.date(2016, 1, 1))],
                                  "deal_id long, deal_date date")
    strict = revenue_deal_lines(panel, name_map, deals).collect()
    loose = revenue_deal_lines(panel, name_map, deals, null_keys_match=True).collect()
    assert [(r["name"], r["deal_id"]) for r in strict] == [("Alder", 1)]
    assert sorted((r["name"] or "", r["deal_date"]) for r in loose) == [
        ("", dt.date(2015, 1, 1)), ("Alder", dt.date(2016, 1, 1))]
    assert sorted(loose[0].asDict()) == sorted(strict[0].asDict())
