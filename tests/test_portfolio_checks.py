"""Registers merged, panel totals, survival and the driver model's holdout
errors on a few rows worked out by hand.  All figures are made up."""

import datetime as dt

import numpy as np
import pytest

from postacq.operators.stats import group_holdout_errors
from postacq.plans import jobs, performance, quality, repairs
from postacq.sources.tables import DEAL_TERMS
from support import data_dir

D = dt.date
NAN = float("nan")


def test_deals_on_which_registers_disagree_are_set_aside(spark, tmp_path):
    def row(deal, price, file, number, names="Alder", chairs=None):
        return (deal, D(2015, 1, 1), names, price, None, chairs, None, None, None, None, None, file, number)

    terms = spark.createDataFrame([
        row(1, 10.0, "a", 2), row(1, 10.0, "a", 2), row(1, 12.0, "a", 5, chairs=NAN), row(1, 12.0, "b", 9),  # corrected in a, then equal
        row(2, 10.0, "a", 3), row(2, 11.0, "b", 3),
        row(3, None, "a", 4), row(4, 1.0, "a", 1), row(None, 1.0, "a", 6)], DEAL_TERMS)
    path = str(tmp_path / "unsettled")
    found = {r["deal_id"]: r for r in repairs.set_aside_unsettled(terms, path).collect()}
    assert {k: (r["entries"], r["registers"], r["settled"], r["name"], r["total_consideration"]) for k, r in found.items()} == {
        1: (3, 2, True, "Alder", 12.0), 2: (2, 2, False, None, None), 3: (1, 1, True, "Alder", None)}
    aside = spark.read.parquet(path).select("deal_id", "source_file", "total_consideration").collect()
    assert sorted(map(tuple, aside)) == [(2, "a", 10.0), (2, "b", 11.0)]


def test_totals_against_lines(spark):
    lines = [("EBITDA", "TOTAL", None, None, 30.0, 5.0, None), ("EBITDA", "Alder", None, None, 10.0, NAN, 0.0),
             ("EBITDA", "Alder", None, None, 10.0, None, 0.0), ("EBITDA", "Alder", None, "Merged", 5.0, None, None),
             ("EBITDA", "total", None, None, 14.5, None, None), ("EBITDA", None, None, None, 99.0, 99.0, 99.0)]
    panel = spark.createDataFrame(lines, "block string, name string, sheet_date date, status string, "
                                         "m_2015_01 double, m_2015_02 double, m_2015_03 double")
    found = sorted(tuple(r)[1:] for r in quality.panel_total_check(panel).collect())
    assert found == [(D(2015, 1, 1), 30.0, 29.5, 0.5, 2), (D(2015, 2, 1), 5.0, None, None, 0), (D(2015, 3, 1), None, 0.0, None, 1)]
    # Lines move between tasks whole, not as one row per name and month.
    plan = quality.panel_total_check(panel)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert exchanges and not any("month#" in line and "name#" in line.split("hashpartitioning")[1] for line in exchanges)


def test_survival_counts_who_could_still_stop(spark):
    def reports(name, offsets, start):
        months = [(start.year * 12 + start.month - 1 + o, o) for o in offsets]
        return [("REVENUE", name, 1, start, D(m // 12, m % 12 + 1, 1), o, 0.0) for m, o in months]

    rows = (reports("stops at once", [0], D(2018, 1, 1)) * 2 + reports("stops later", [0, 3], D(2018, 1, 1))
            + reports("goes on", [-1, 0, 2], D(2020, 1, 1)) + reports("too late", [0], D(2020, 4, 1))
            + reports("never after", [-3], D(2018, 1, 1)))
    schema = "metric string, name string, deal_id long, acquisition_date date, month date, month_offset int, value double"
    found = performance.practice_survival(spark.createDataFrame(rows, schema)).orderBy("month_offset").collect()
    # "goes on" reports up to its month 2, March 2020; its last month before is 0.
    third = pytest.approx(2 / 3)
    assert [tuple(r) for r in found] == [(0, 3, 1, third), (1, 1, 0, third), (2, 1, 0, third), (3, 1, 1, 0.0)]
    assert performance.practice_survival(spark.createDataFrame([], schema)).count() == 0


def test_holdout_errors_equal_separate_fits(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(60, 2)) * [1.0, 1e5]
    x = np.column_stack([x, x[:, 0] * 2])  # collinear
    y = x @ [3.0, 1e-4, 0.0] + rng.normal(size=60)
    year = rng.integers(2010, 2014, 60)
    rows = [(int(g), *map(float, v), float(t)) for g, v, t in zip(year, x, y)]
    table = spark.createDataFrame(rows, "vintage int, a double, b double, c double, y double")
    for r in group_holdout_errors(table, "vintage", "y", ["a", "b", "c"]).collect():
        own = year == r["vintage"]
        design = np.column_stack([np.ones(60), x])
        fit = np.linalg.lstsq(design[~own], y[~own], rcond=1e-12)[0]
        assert r["cases"] == own.sum() and r["rmse"] == pytest.approx(np.sqrt(((design[own] @ fit - y[own]) ** 2).mean()), rel=1e-6)
        assert r["baseline_rmse"] == pytest.approx(np.sqrt(((y[own] - y[~own].mean()) ** 2).mean()))
    alone = group_holdout_errors(table.filter("vintage = 2010"), "vintage", "y", ["a"]).collect()
    assert [tuple(r)[2:] for r in alone] == [(None, None)]
    assert group_holdout_errors(table.limit(0), "vintage", "y", ["a"]).count() == 0


def test_backtest_runs_on_the_driver_table(spark):
    found = jobs.driver_model_backtest(spark, data_dir("sf0.01")).collect()
    assert len(found) > 2 and all(r["rmse"] is not None and r["cases"] for r in found)
