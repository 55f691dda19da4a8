"""Payback, like-for-like growth, forecasts and repairs on a few deals worked
out by hand.  Practices and figures are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postacq.plans import exporting, performance, repairs
from postacq.sources.csv import read_csv_lookup
from postacq.sources.exports import export_path
from postacq.sources.tables import NAME_MAP, SHEET_CELLS
from support import data_dir

D = dt.date
NAN = float("nan")


def panel(spark, lines, months=("m_2015_01", "m_2015_02", "m_2015_03", "m_2016_01", "m_2016_02", "m_2016_03")):
    schema = "block string, name string, sheet_date date, status string, " + ", ".join(f"{m} double" for m in months)
    return spark.createDataFrame([(b, n, None, s, *v) for b, n, s, v in lines], schema)


def test_payback_is_not_undone_by_later_losses(spark):
    lines = panel(spark, [
        ("EBITDA", "Alder", None, [99.0, 60.0, 40.0, -50.0, None, 5.0]),
        ("EBITDA", "Alder", None, [99.0, 60.0, 40.0, -50.0, None, 5.0]),  # a repeated line
        ("EBITDA", "Alder", "Merged", [None, None, None, NAN, 1.0, None]),
        ("EBITDA", "Birch", None, [0.0, None, 30.0, None, None, None]),
        ("REVENUE", "Alder", None, [900.0] * 6)])
    names = spark.createDataFrame([("Alder", 1), ("Alder", 1), ("Birch", 1), ("Birch", 2), (None, 3)], NAME_MAP)
    deals = spark.createDataFrame([
        (1, D(2015, 2, 28), 100.0), (1, D(2015, 2, 28), 100.0), (1, D(2015, 2, 28), 130.0), (2, D(2016, 1, 1), 10.0),
        (3, D(2015, 1, 1), 0.0), (4, None, 10.0), (None, D(2015, 1, 1), 10.0)],
        "deal_id long, deal_date date, total_consideration double")
    found = {(r[0], r[2]): tuple(r)[3:] for r in performance.deal_payback(lines, names, deals).collect()}
    # From February 2015 on, deal 1 earns 60, 40 + 30, -50, 1 and 5.
    assert found == {(1, 100.0): (86.0, 0.86, 1), (1, 130.0): (86.0, 86 / 130, 1), (2, 10.0): (0.0, 0.0, None)}


def test_only_practices_of_both_months_count(spark):
    lines = panel(spark, [
        ("REVENUE", "Alder", None, [100.0, 0.0, None, 110.0, 5.0, 7.0]),
        ("REVENUE", "Birch", None, [None, None, 50.0, 900.0, None, 40.0]),
        ("REVENUE", "Birch", "Merged", [NAN, None, 10.0, None, None, None]),
        ("REVENUE", "TOTAL", None, [1.0] * 6), ("REVENUE", None, None, [1.0] * 6)])
    found = {r["month"]: tuple(r)[2:] for r in performance.like_for_like_growth(lines).collect()}
    assert found[D(2016, 1, 1)] == (1, 110.0, 100.0, pytest.approx(0.1))
    assert found[D(2016, 2, 1)] == (1, 5.0, 0.0, None)
    assert found[D(2016, 3, 1)] == (1, 40.0, 60.0, pytest.approx(-1 / 3))
    assert len(found) == 3


def test_forecast_applies_the_model_outside_its_cohort(spark):
    model = spark.createDataFrame([("const", 10.0), ("chairs", 2.0), ("margin_y1", 100.0), ("revenue_y1", 0.5),
                                   ("revenue_split", 0.0), ("deferred_payment", -1.0), ("earn_out_period", 1.0)],
                                  "term string, coefficient double")
    deals = spark.createDataFrame([
        (1, D(2017, 3, 1), 4.0, 0.5, 3.0, 2.0), (2, D(2017, 2, 28), 4.0, 0.5, 3.0, 2.0), (3, D(2018, 1, 1), None, 0.5, 3.0, 2.0),
        (4, D(2018, 1, 1), 1.0, 1.0, 1.0, 1.0)],
        "deal_id long, deal_date date, chairs double, revenue_split double, deferred_payment double, earn_out_period double")
    read = [(1, "Alder", 20.0, None, 0.2, 100.0)] * 2 + [(2, "Birch", 20.0, 1.0, 0.2, 100.0), (3, "Cedar", 20.0, 30.0, 0.2, 100.0)]
    features = spark.createDataFrame(read, "deal_id long, name string, ebitda_y1 double, ebitda_y3 double, margin_y1 double, revenue_y1 double")
    found = sorted(map(tuple, performance.growth_forecast(model, deals, features).collect()))
    # 20 + 10 + 2 * 4 + 100 * 0.2 + 0.5 * 100 - 3 + 2
    assert found == [(1, "Alder", 20.0, None, pytest.approx(107)), (3, "Cedar", 20.0, 30.0, None)]


def test_names_alike_but_for_case_spacing_and_composition(spark):
    assert repairs.plain_name("  Café \t No 1　") == "café no 1" == repairs.plain_name("CAFÉ No\n1")
    assert repairs.plain_name("a\x1cb") == "a\x1cb" and repairs.plain_name("Cafe") != repairs.plain_name("Café")
    lines = panel(spark, [(b, n, None, [None] * 6) for b, n in [
        ("EBITDA", "ALDER"), ("REVENUE", "ALDER"), ("REVENUE", "alder "), ("REVENUE", "Alder"), ("REVENUE", "Elm"),
        ("REVENUE", "Birch"), ("REVENUE", "TOTAL"), ("REVENUE", None)]])
    names = spark.createDataFrame([("Alder", 2), ("Alder", 1), (" Alder", 1), ("aLDER", None), ("Birch", None)], NAME_MAP)
    found = {r["name"]: tuple(r)[1:] for r in repairs.panel_name_repairs(lines, names).collect()}
    alike = ([" Alder", "Alder"], [1, 2])
    assert found == {"ALDER": (2, *alike), "alder ": (1, *alike), "Elm": (1, [], []), "Birch": (1, [], [])}


def test_a_sheet_gets_a_deal_only_if_one_agrees(spark):
    sheets = spark.createDataFrame([("a.xlsx", s) for s in ("one", "two", "none", "blank")], "workbook string, sheet string")
    cells = spark.createDataFrame(
        [("a.xlsx", s, 4, 3, None, None, d) for s, d in (("one", D(2015, 1, 1)), ("two", D(2016, 1, 1)), ("none", D(2015, 1, 1)))]
        + [("a.xlsx", s, 5, 6, None, p, None) for s, p in (("one", 10.0), ("two", 20.0), ("none", 20.0))]
        + [("a.xlsx", "blank", 4, 3, "2015", None, None)], SHEET_CELLS)
    deals = spark.createDataFrame([(7, D(2015, 1, 1), 10.0), (7, D(2015, 1, 1), 10.0), (8, D(2016, 1, 1), 20.0), (9, D(2016, 1, 1), 20.0),
                                   (5, None, None)], "deal_id long, deal_date date, total_consideration double")
    found = {r["sheet"]: (r["deal_ids"], r["deal_id"]) for r in repairs.sheet_map_proposals(sheets, cells, deals).collect()}
    assert found == {"one": ([7], 7), "two": ([8, 9], None), "none": ([], None), "blank": ([], None)}


def test_certain_proposals_are_read_as_a_sheet_map(spark):
    folder = data_dir("odd")
    rows = exporting.sheet_map_proposals(spark, folder).filter(F.col("deal_id").isNotNull())
    path = export_path(spark, exporting.export_folder(spark, folder, "sheet_map_proposals"), "sheet_map")
    assert sorted(map(tuple, read_csv_lookup(spark, path).collect())) == sorted((r["sheet"], r["deal_id"]) for r in rows.collect())
    assert rows.count()
